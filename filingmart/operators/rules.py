"""Generic not-null, unique-key, column width and foreign-key checks. Parquet does not enforce these constraints."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from filingmart.functions.text import decode
from filingmart.model.specs import QualityRule, TableSpec
from filingmart.operators.joins import lookup_join, union_all
from filingmart.runtime.scratch import materialize

Checks = Mapping[QualityRule, DataFrame]


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


def get_declared_checks(tables: Mapping[TableSpec, DataFrame]) -> Checks:
    """Map the quality rule declared in each table spec to that table's DataFrame."""
    return {spec.rule: df for spec, df in tables.items()}


def count_nulls(checks: Checks) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``null_count`` for every required column.

    Filtering to rows with nulls lets the scan use Parquet statistics to skip row groups that have none.
    """
    _validate_rule_columns(checks)
    check_labels: list[tuple[str, str]] = []
    violation_dfs = []
    for rule, df in checks.items():
        null_exprs = []
        for name in rule.required:
            if (rule.table_name, name) not in check_labels:
                null_exprs.append(f"if(`{name}` IS NULL, {len(check_labels)}, NULL)")
                check_labels.append((rule.table_name, name))
        if null_exprs:
            violation_dfs.append(
                df.filter(has_required_null(rule)).selectExpr(
                    f"explode(array({', '.join(null_exprs)})) subject"
                )
            )
    return _count_by_subject(union_all(violation_dfs).dropna(), check_labels).toDF(
        "table_name", "column_name", "null_count"
    )


def count_duplicate_keys(checks: Checks) -> DataFrame:
    """Return ``table_name``, ``column_names`` and ``duplicate_groups``, the number of keys with more than one row."""
    _validate_rule_columns(checks)
    rules_by_label = {
        (rule.table_name, ",".join(rule.key)): rule for rule in checks if rule.key
    }
    keys_df = union_all(
        checks[rule].selectExpr(
            f"{index} AS subject", *alias_key_columns(checks[rule], rule.key)
        )
        for index, rule in enumerate(rules_by_label.values())
    )
    return _count_by_subject(
        find_duplicate_keys(keys_df, keys_df.columns), rules_by_label
    ).toDF("table_name", "column_names", "duplicate_groups")


def alias_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Alias key columns by position and type, so that keys from many tables can be unioned and share one shuffle."""
    dtypes = dict(df.dtypes)
    return [
        f"`{name}` AS key_{position}_{re.sub(r'[^a-z0-9]', '_', dtypes[name])}"
        for position, name in enumerate(key)
    ]


def count_rule_violations(checks: Checks) -> DataFrame:
    """Report not-null and unique-key checks as ``table_name``, ``check_name``, ``column_names`` and ``violations``."""
    reports = []
    if any(rule.required for rule in checks):
        reports.append(
            count_nulls(checks).selectExpr(
                "table_name",
                "'not_null' AS check_name",
                "column_name AS column_names",
                "null_count AS violations",
            )
        )
    if any(rule.key for rule in checks):
        reports.append(
            count_duplicate_keys(checks).selectExpr(
                "table_name",
                "'unique' AS check_name",
                "column_names",
                "duplicate_groups AS violations",
            )
        )
    return union_all(reports)


def enforce_checks(checks: Checks) -> None:
    """Run the checks and, if any fail, raise a :class:`ConstraintViolation` that lists them all."""
    failures = count_rule_violations(checks).filter("violations > 0").collect()
    if failures:
        raise ConstraintViolation(
            ", ".join(
                f"{row.table_name}({row.column_names}) {row.check_name}={row.violations}"
                for row in failures
            )
        )


def enforce_constraints(spec: TableSpec, df: DataFrame) -> None:
    """Validate one table's required columns, key and IDs in a single aggregation. See :func:`enforce_checks`."""
    id_columns = (spec.id_column,) if spec.id_column else ()
    count_exprs = {
        f"({name}) not_null": f"count_if(`{name}` IS NULL)"
        for name in (*id_columns, *spec.required)
    }
    for key in filter(None, (id_columns, spec.key)):
        count_exprs[f"({','.join(key)}) unique"] = (
            f"count(*) - count(DISTINCT struct({', '.join(key)}))"
        )
    results = zip(
        count_exprs, df.selectExpr(*count_exprs.values()).first(), strict=True
    )
    if failures := [
        f"{spec.name}{constraint}={violations}"
        for constraint, violations in results
        if violations
    ]:
        raise ConstraintViolation(", ".join(failures))


def primary_key_rule(spec: TableSpec) -> QualityRule:
    """Return a rule that requires the table's ID column to be non-null and unique."""
    return QualityRule(spec.name, required=(spec.id_column,), key=(spec.id_column,))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and any ``aggregates``. Nulls are treated as equal."""
    return (
        df.groupBy(*key)
        .agg(expr("count(*) AS row_count"), *aggregates)
        .filter("row_count > 1")
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key hash occurs more than once. Only the hashes are shuffled for the count.

    The result includes every true duplicate, so an exact check on it is equivalent to one on all of ``df``.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed_df, ["_key_hash"]).select("_key_hash")
    )
    return hashed_df.join(duplicate_hashes, "_key_hash", "left_semi").drop("_key_hash")


def has_required_null(rule: QualityRule) -> Column:
    """Return a predicate that is true if any required column is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in rule.required) or "false")


def null_column_names_sql(rule: QualityRule) -> str:
    """Return a SQL expression that lists the names of a row's required columns that are null."""
    name_exprs = ", ".join(
        f"if(`{name}` IS NULL, '{name}', NULL)" for name in rule.required
    )
    return f"array_compact(array({name_exprs}))"


def exceeds_column_width(spec: TableSpec) -> Column:
    """Return a predicate that is true if any string exceeds its column's width in code points."""
    conditions = (
        f"length(`{column.name}`) > {column.width}"
        for column in spec.columns
        if column.width
    )
    return expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")


def flag_dangling_keys(df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Add a ``dangling`` flag for non-null foreign keys missing from ``dimension_df``, which must be unique on ``key``."""
    joined_df = lookup_join(df, dimension_df.selectExpr(key, "true AS _known"), [key])
    return joined_df.selectExpr(
        *df.columns, f"`{key}` IS NOT NULL AND _known IS NULL AS dangling"
    )


def to_quarantine_rows(
    spec: TableSpec, rejected_df: DataFrame, reason_sql: str
) -> DataFrame:
    """Add ``table_name`` and ``reason`` to rejected rows so that they can be unioned into a quarantine table."""
    return rejected_df.selectExpr(
        f"'{spec.name}' AS table_name", f"{reason_sql} AS reason", "*"
    )


def _count_by_subject(
    violations_df: DataFrame, check_labels: Collection[tuple[str, str]]
) -> DataFrame:
    """Count violations per check, including zero counts. The ``subject`` column is an index into ``check_labels``."""
    zeros_df = violations_df.sparkSession.range(
        len(check_labels), numPartitions=1
    ).selectExpr("int(id)", "0")
    counts_df = (
        violations_df.selectExpr("subject", "1 AS found")
        .union(zeros_df)
        .groupBy("subject")
        .agg(F.sum("found").alias("n"))
    )
    label = decode(
        expr("string(subject)"), dict(enumerate(check_labels)), "array<string>"
    )
    return counts_df.select(label[0], label[1], "n")


def _validate_rule_columns(checks: Checks) -> None:
    for rule, df in checks.items():
        if unknown_columns := sorted({*rule.required, *rule.key} - set(df.columns)):
            raise ValueError(
                f"the rule for {rule.table_name} names unknown columns: {', '.join(unknown_columns)}"
            )
