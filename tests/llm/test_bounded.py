import pytest
from pyspark.sql.functions import lit, xxhash64

from filingmart.llm.bounded import (
    collect_in_blocks,
    estimate_hash_threshold,
    sample_rows,
)


@pytest.mark.parametrize("at_most", [1, 2000, 100_000])
def test_sample_matches_head_of_full_sort_on_skewed_data(spark, at_most):
    df = spark.range(90_000, numPartitions=7).selectExpr("least(id, 30000) AS id")
    assert (
        sample_rows(df, at_most, "id").toArrow()
        == df.orderBy(xxhash64("id")).toArrow()[:at_most]
    )


@pytest.mark.parametrize("distinct", [10_000, 3_000_000])
def test_row_count_below_hash_threshold_is_independent_of_table_size(spark, distinct):
    assert (
        3800
        < spark.range(distinct)
        .filter(xxhash64("id") <= estimate_hash_threshold(distinct, 2000))
        .count()
        < 4400
    )


def test_blocks_contain_each_distinct_row_once_and_respect_size_limit(spark):
    blocks = list(
        collect_in_blocks(spark.range(200).selectExpr("id % 100 AS id"), lit(3), 90)
    )
    assert sorted(
        value for block in blocks for value in block["id"].to_pylist()
    ) == list(range(100))
    assert max(map(len, blocks)) <= 30
