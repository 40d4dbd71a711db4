"""Control totals that jobs use to report their changes to the fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from filingmart.operators.joins import union_all
from filingmart.sources.stored import FactFrames


def union_facts(facts: FactFrames) -> DataFrame:
    """Union the fact tables' common columns, adding ``table_name`` and the main ``measure`` cast to a wide decimal."""
    return union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name",
            "id",
            "source_id",
            "date_key",
            "created_at",
            f"CAST({spec.measure or 'NULL'} AS decimal(28,0)) AS measure",
        )
        for spec, df in facts.items()
    )


def target_table_name() -> Column:
    """Derive the target ``table_name`` from a fetch's ``dataset``."""
    return expr("concat('fact_', dataset) AS table_name")


def compute_change_counts(
    before: FactFrames, after: FactFrames, fetches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``rows_before``, ``rows_after`` and ``measure_total`` for each table and key with rows or fetches.

    ``fetches`` must contain ``dataset``, the ``keys`` and ``applied``. In the result, ``applied`` indicates whether any
    fetch in the group was applied, and is null for groups with no fetches.
    """
    combined = union_all(
        [
            union_facts(before).selectExpr("table_name", *keys, "true AS was_there"),
            union_facts(after).selectExpr(
                "table_name", *keys, "true AS is_there", "measure"
            ),
            fetches.select(target_table_name(), *keys, "applied"),
        ]
    )
    return combined.groupBy("table_name", *keys).agg(
        expr("bool_or(applied) AS applied"),
        expr("count(was_there) AS rows_before"),
        expr("count(is_there) AS rows_after"),
        expr("sum(measure) AS measure_total"),
    )
