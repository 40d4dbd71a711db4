"""Tests for the generic DataFrame operators, checked against brute-force results."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from filingmart.model.specs import QualityRule
from filingmart.operators.browse import head, filter_rows, tail
from filingmart.operators.components import find_connected_components
from filingmart.operators.groups import (
    SaltedGroups,
    UnsaltedGroups,
    add_row_numbers,
    apply_per_group,
)
from filingmart.operators.rules import (
    ConstraintViolation,
    enforce_checks,
    count_rule_violations,
)
from filingmart.operators.sampling import sample_per_stratum
from filingmart.operators.temporal import sum_within_window
from tests.support import count_values


def make_df_from_tuples(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_names, row, strict=True)) for row in rows]
        ),
        schema,
    )


@pytest.mark.usefixtures("hot_groups")
def test_salted_and_unsalted_groups_match_brute_force(spark):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + ["a", "a", "b", ""]
    data = [
        (key, position, rng.choice([None, -3, 5, 8]))
        for position, key in enumerate(rng.sample(keys, len(keys)))
    ]
    strategies_used = []

    def add_window_columns(df, group):
        strategies_used.append(type(group))
        df = group.running(df, [desc("place")], so_far=col("value"))
        return group.overall(
            group.previous(df, ["place"], before=col("place")), size=F.count("*")
        )

    def expected_row(key, position):
        group_rows = [row for row in data if row[0] == key]
        values = [
            value
            for _, other, value in group_rows
            if other >= position and value is not None
        ]
        previous_position = max(
            (other for _, other, _ in group_rows if other < position), default=None
        )
        return (
            position,
            sum(values) if values else None,
            previous_position,
            len(group_rows),
        )

    result = apply_per_group(
        make_df_from_tuples(spark, "key string, place bigint, value bigint", data),
        ["key"],
        add_window_columns,
    )
    assert count_values(result, "place", "so_far", "before", "size") == {
        expected_row(key, position): 1 for key, position, _ in data
    }
    assert strategies_used == [UnsaltedGroups, SaltedGroups]


@pytest.mark.usefixtures("hot_groups")
def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(1000).repartition(3), [desc("id")], "row_no"
    )
    assert count_values(numbered_df, "id", "row_no") == {
        (value, 1000 - value): 1 for value in range(1000)
    }
    assert len(count_values(numbered_df, spark_partition_id())) > 1


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(900, 950)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    roots_df = find_connected_components(
        make_df_from_tuples(spark, "a bigint, b bigint", edges)
    )
    expected = {
        (node, min(component)): 1
        for node, component in component_by_node.items()
        if node != min(component)
    }
    assert count_values(roots_df, "node", "root") == expected


@pytest.mark.usefixtures("hot_groups")
def test_sum_within_window_includes_both_bounds(spark):
    rng = random.Random(3)
    start = datetime(2024, 3, 9)
    radius = timedelta(hours=24)

    def generate_keyed_timestamps(count):
        for _ in range(count):
            yield rng.choice("aaab"), start + timedelta(
                hours=12 * rng.randrange(9), microseconds=rng.randrange(2)
            )

    probes = {*generate_keyed_timestamps(40), ("lonely", start)}
    events = [
        (*key_ts, rng.randrange(-5, 9)) for key_ts in generate_keyed_timestamps(80)
    ]
    result = sum_within_window(
        make_df_from_tuples(spark, "key string, at timestamp_ntz", probes),
        make_df_from_tuples(
            spark, "key string, at timestamp_ntz, value bigint", events
        ),
        ["key"],
        "at",
        radius,
        ["value"],
    )
    assert count_values(result, "key", "at", "value") == {
        (
            key,
            ts,
            sum(
                value
                for event_key, event_ts, value in events
                if event_key == key and abs(event_ts - ts) <= radius
            ),
        ): 1
        for key, ts in probes
    }


def test_stratified_sample_is_independent_of_margin(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2, NULL, id % 3) AS stratum")
    wide_margin_sample, narrow_margin_sample = (
        sorted(sample_per_stratum(df, ["stratum"], "id", 9, margin=m).collect())
        for m in (5, 0.3)
    )
    assert wide_margin_sample == narrow_margin_sample
    assert len(wide_margin_sample) == 3 * 9 + 2


def test_head_tail_and_filter_rows(spark):
    df = make_df_from_tuples(
        spark,
        "n bigint, tag string",
        [(3, "a"), (None, "a"), (1, "b"), (2, "c"), (4, "a")],
    )
    assert [row.n for row in head(df, ["n"], 2).collect()] == [1, 2]
    assert [row.n for row in tail(df, ["n"], 3).collect()] == [3, 4, None]
    assert count_values(
        filter_rows(df, one_of={"tag": ["a", "b"]}, between={"n": (1, 3)}), "n"
    ) == {1: 1, 3: 1}
    assert count_values(filter_rows(df, equal_to={"tag": "c"}), "n") == {2: 1}


def test_duplicate_key_counts_once_and_empty_string_is_not_null(spark):
    df = make_df_from_tuples(
        spark, "a string, b string", [("", None)] * 3 + [(None, "x"), ("", "")]
    )
    checks = {QualityRule("t", required=("a",), key=("a", "b")): df}
    assert count_values(count_rule_violations(checks), "check_name", "violations") == {
        ("not_null", 1): 1,
        ("unique", 1): 1,
    }
    with pytest.raises(
        ConstraintViolation, match=r"t\(a\) not_null=1, t\(a,b\) unique=1"
    ):
        enforce_checks(checks)


def test_overlapping_rules_count_each_violation_once(spark):
    df = make_df_from_tuples(spark, "a string, b string", [(None, "x"), ("y", "x")])
    rules = [QualityRule("t", ("a",), ("b",)), QualityRule("t", ("a", "b"), ("b",))]
    assert count_values(
        count_rule_violations(dict.fromkeys(rules, df)),
        "check_name",
        "column_names",
        "violations",
    ) == {
        ("not_null", "a", 1): 1,
        ("not_null", "b", 0): 1,
        ("unique", "b", 1): 1,
    }


def test_rule_with_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="unknown columns: ID, name"):
        count_rule_violations(
            {QualityRule("t", required=("name",), key=("ID",)): spark.range(1)}
        )
