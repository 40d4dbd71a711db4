"""The daily quality gate: no nulls in required columns and no duplicate business keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from filingmart.functions.text import decode
from filingmart.model.specs import QualityRule, TableSpec
from filingmart.model.tables import PAGE_KEY
from filingmart.operators.rules import (
    Checks,
    get_declared_checks,
    count_duplicate_keys,
    count_nulls,
    count_rule_violations,
)
from filingmart.runtime.scratch import collect_as_literal
from filingmart.sources.stored import read_table, read_tables

# Rules are declarative and can apply to any table. These cover an order system, an event log and the saved pages.
EXAMPLE_RULES = (
    QualityRule(
        "lineitem",
        required=("l_orderkey", "l_partkey", "l_shipdate"),
        key=("l_orderkey", "l_linenumber"),
    ),
    QualityRule(
        "orders",
        required=("o_custkey", "o_orderdate"),
        key=("o_custkey", "o_orderdate"),
    ),
    QualityRule("events", required=("ts", "user_id", "event_type"), key=("event_id",)),
    QualityRule("feed_pages", required=("payload",), key=PAGE_KEY),
)


class QualityGateError(ValueError):
    """Raised when the quality gate finds nulls or duplicates. The message lists every finding."""


def run_quality_checks(checks: Checks) -> DataFrame:
    """Return the null findings or, if there are none, the duplicate findings. An empty result means all checks passed."""
    return build_findings(
        list(checks), count_nulls(checks), lambda: count_duplicate_keys(checks)
    )


def build_findings(
    rules: Sequence[QualityRule],
    null_counts: DataFrame,
    count_duplicates: Callable[[], DataFrame],
) -> DataFrame:
    """Turn nonzero counts into findings numbered in ``rules`` order, at most one per rule and required column."""
    findings = collect_as_literal(
        null_counts.filter("null_count > 0").selectExpr(
            "'nulls' AS stage",
            "table_name",
            "column_name",
            "null_count AS failure_count",
            "concat(table_name, '.', column_name, ' null=', null_count) AS message",
        )
    )
    if findings.isEmpty():
        duplicates = count_duplicates().filter("duplicate_groups > 0")
        findings = duplicates.selectExpr(
            "'duplicates' AS stage",
            "table_name",
            "string(NULL) AS column_name",
            "duplicate_groups AS failure_count",
            "concat(table_name, ' duplicate_groups=', duplicate_groups) AS message",
        )
    check_keys = [
        f"{rule.table_name}.{column}"
        for rule in rules
        for column in ("", *rule.required)
    ]
    check_key_col = expr("concat(table_name, '.', coalesce(column_name, ''))")
    position_by_key = {key: position for position, key in enumerate(check_keys)}
    rule_order_window = Window.partitionBy("stage").orderBy(
        decode(check_key_col, position_by_key, "int")
    )
    return findings.select(
        row_number().over(rule_order_window).alias("finding_no"), "*"
    )


def raise_on_findings(findings: DataFrame) -> None:
    """Raise a single :class:`QualityGateError` listing all findings, if there are any."""
    if failures := sorted(findings.select("finding_no", "stage", "message").collect()):
        raise QualityGateError(
            f"the check for {failures[0].stage} failed: {', '.join(row.message for row in failures)}"
        )


def quality_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the eleven fact tables. Empty strings do not count as null."""
    return count_nulls(get_declared_checks(read_tables(spark, data_dir)))


def quality_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate business keys in each of the eleven fact tables."""
    return count_duplicate_keys(get_declared_checks(read_tables(spark, data_dir))).drop(
        "column_names"
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate findings for the stored fact tables without raising."""
    return run_quality_checks(get_declared_checks(read_tables(spark, data_dir)))


def custom_quality_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[QualityRule] = EXAMPLE_RULES
) -> DataFrame:
    """Count the violations of user-defined rules on any tables in the data directory."""
    return count_rule_violations(
        {
            rule: read_table(spark, data_dir, TableSpec(rule.table_name))
            for rule in rules
        }
    )
