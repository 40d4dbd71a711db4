"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import count
from filingmart.model.feeds import FEEDS, LIFE_FINANCE
from filingmart.model.tables import FEED_PAGES
from filingmart.operators.joins import lookup_join
from filingmart.operators.sampling import sample_per_stratum
from filingmart.quality.gate import quality_duplicates, quality_nulls
from filingmart.quality.profile import column_profile
from filingmart.reports.balance_sheets import account_tree_check, figure_outliers
from filingmart.reports.companies import company_growth, market_concentration
from filingmart.reports.solvency import solvency_as_of
from filingmart.runtime.session import session_defaults
from filingmart.sources.items import clean_items
from filingmart.sources.pages import parse_pages
from filingmart.sources.stored import read_table
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        quality_nulls,
        quality_duplicates,
        column_profile,
        account_tree_check,
        figure_outliers,
        solvency_as_of,
    ],
)
def test_plan_has_no_python_udfs_or_joins(spark, tiny_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|Join|Cartesian", get_executed_plan(job(spark, tiny_dir))
    )


def test_all_feeds_are_parsed_and_cleaned_in_one_scan_without_a_shuffle(
    spark, tiny_dir
):
    pages_df = parse_pages(read_table(spark, tiny_dir, FEED_PAGES), FEEDS)
    plan = get_executed_plan(
        clean_items(
            pages_df.selectExpr("dataset", "explode_outer(items) AS item"), FEEDS
        )
    )
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Python")
    ] == [1, 0, 0]
    assert (
        len(re.findall(r"AS _document#", plan))
        == plan.count("StructField(tableList")
        == 2
    )


def test_null_counts_and_profiles_scan_each_table_once(spark, tiny_dir):
    assert [
        get_executed_plan(job(spark, tiny_dir)).count("FileScan")
        for job in (quality_nulls, column_profile)
    ] == [11, 11]


def test_date_and_account_filters_are_pushed_down(spark, tiny_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)], ReadSchema",
        get_executed_plan(company_growth(spark, tiny_dir)),
    )[1]
    assert "GreaterThanOrEqual(date_key,20200101)" in pushed_filters
    assert "EqualTo(account_name,총자산)" in pushed_filters


def test_reading_one_month_prunes_other_partitions(spark, tiny_dir, warehouse):
    table = warehouse.table(LIFE_FINANCE.table).replace(
        read_table(spark, tiny_dir, LIFE_FINANCE.table)
    )
    assert {Path(file).parent.name for file in table.read(["202203"]).inputFiles()} == {
        "part_month=202203"
    }


def test_top_n_limit_is_applied_before_the_shuffle(spark, tiny_dir):
    strata_df = spark.range(99).selectExpr("id", "id % 2 AS half")
    unfiltered_sample_df = sample_per_stratum(strata_df, ["half"], "id", 3, margin=0)
    for df in (market_concentration(spark, tiny_dir), unfiltered_sample_df):
        assert re.search("WindowGroupLimit.*Partial", get_executed_plan(df))


def test_skew_join_applies_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_defaults(spark, low_threshold_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").agg(count("*").alias("size")), ["key"]
        )
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_executed_plan(joined_df)
