"""The company and product dimensions, derived from the names in the fact tables.

Surrogate keys are generated by the write tasks, above the current maximum id. They are unique and stable but not
consecutive, which avoids a global sort. Every dimension write is validated against its key and not-null constraints.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from filingmart.functions.dates import utc_timestamp_lit
from filingmart.model.feeds import (
    AUTO_CONTRACT,
    AUTO_LOSS,
    LIFE_BUSINESS,
    NONLIFE_BUSINESS,
)
from filingmart.model.specs import TableSpec
from filingmart.model.tables import (
    COMPANY_FACT_TABLES,
    COMPANY_TYPES,
    DIM_COMPANY,
    DIM_PRODUCT,
    MOTOR_LABEL,
    COMPANY_NAME_WIDTH,
    SECTOR_LABELS,
    get_sector,
)
from filingmart.operators.joins import anti_join, lookup_join, union_all
from filingmart.operators.rules import ConstraintViolation, has_required_null
from filingmart.runtime.parallel import run_concurrently
from filingmart.runtime.scratch import materialize
from filingmart.sources.stored import FactFrames, read_tables
from filingmart.sources.warehouse import Table, Warehouse

OVERLONG_PRODUCTS_REPORT = "report_overlong_products"

# Maps each fact table to its product name column and product category.
PRODUCT_SOURCES = {
    AUTO_CONTRACT.table: ("ins_type", MOTOR_LABEL),
    AUTO_LOSS.table: ("ins_type", MOTOR_LABEL),
    LIFE_BUSINESS.table: ("contract_type_name", SECTOR_LABELS["life"]),
    NONLIFE_BUSINESS.table: ("ins_type_name", SECTOR_LABELS["nonlife"]),
}


class BatchResult(NamedTuple):
    """Outcome of a batch append. ``refusal`` lists the violated constraints, or is None if the batch was accepted."""

    offered_rows: int
    null_rows: int
    repeated_keys: int
    stored_keys: int
    refusal: str | None
    rows_after: int


def try_append_entries(
    warehouse: Warehouse, spec: TableSpec, entries: DataFrame
) -> BatchResult:
    """Append ``entries`` to a dimension. On a constraint violation, leave the table unchanged and report the reason.

    ``null_rows`` counts rows missing a required value. Among the remaining rows, ``repeated_keys`` counts keys
    duplicated within the batch and ``stored_keys`` counts keys already in the table.
    """
    table, entries = warehouse.table(spec), materialize(entries)
    key_counts = entries.groupBy(
        *spec.key, has_required_null(spec.rule).alias("incomplete")
    ).count()
    stats_df = lookup_join(
        key_counts, table.read().selectExpr(*spec.key, "true AS stored"), spec.key
    ).selectExpr(
        "coalesce(sum(count), 0)",
        "coalesce(sum(count) FILTER (WHERE incomplete), 0)",
        "count_if(NOT incomplete AND count > 1)",
        "count_if(NOT incomplete AND stored)",
    )

    def try_append() -> tuple[str | None, int]:
        try:
            return None, table.append(entries).read().count()
        except ConstraintViolation as error:
            return str(error), warehouse.read(spec).count()

    stats, append_result = run_concurrently(warehouse.spark, stats_df.first, try_append)
    return BatchResult(*stats, *append_result)


def get_product_expressions(spec: TableSpec) -> Sequence[str]:
    """Return the SQL expressions that select ``type_name`` and ``type_category`` from a fact table."""
    name_col, category = PRODUCT_SOURCES[spec]
    return f"{name_col} AS type_name", f"'{category}' AS type_category"


def merge_companies(warehouse: Warehouse, facts: FactFrames) -> Table:
    """Upsert the insurers in ``facts``: insert new ones and update the type of existing ones, preserving their ids.

    A name that occurs in both sectors gets a null type. Null and overlong names are skipped.
    """
    table = warehouse.table(DIM_COMPANY)
    run_number = _get_next_run_number(table)
    company_sectors = union_all(
        df.selectExpr("company_name", f"{get_sector(spec) == 'life'} AS in_life")
        for spec, df in facts.items()
    )
    company_type = when(F.min("in_life"), COMPANY_TYPES["life"]).when(
        ~F.max("in_life"), COMPANY_TYPES["nonlife"]
    )
    incoming = (
        company_sectors.filter(f"length(company_name) <= {COMPANY_NAME_WIDTH}")
        .groupBy("company_name")
        .agg(
            company_type.alias("seen_type"),
            utc_timestamp_lit(warehouse.load_time).alias("seen_at"),
        )
    )
    merged = (
        table.read()
        .join(incoming, "company_name", "full")
        .selectExpr(
            "company_id",
            "company_name",
            "if(seen_at IS NULL, company_type, seen_type) AS company_type",
            f"coalesce(added_in_run, {run_number}) AS added_in_run",
            "coalesce(created_at, seen_at) AS created_at",
        )
    )
    return table.replace(merged, mark=run_number)


def merge_products(warehouse: Warehouse, facts: FactFrames) -> Table:
    """Append new (product name, category) pairs. Overlong names are written to ``report_overlong_products``."""
    table = warehouse.table(DIM_PRODUCT)
    run_number = _get_next_run_number(table)
    products = materialize(
        union_all(
            df.selectExpr(*get_product_expressions(spec)) for spec, df in facts.items()
        ).distinct()
    )
    has_valid_length = length("type_name") <= COMPANY_NAME_WIDTH
    new_products = anti_join(
        products.filter(has_valid_length), table.read(), DIM_PRODUCT.key
    ).withColumn("added_in_run", lit(run_number))
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: table.append(new_products, mark=run_number),
        lambda: warehouse.table(OVERLONG_PRODUCTS_REPORT).replace(
            products.filter(~has_valid_length)
        ),
    )
    return merged


def dim_company_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Build the company dimension from the facts loaded before ``cutoff``, then merge in all facts."""
    facts = read_tables(spark, data_dir, COMPANY_FACT_TABLES)
    return _run_two_phase_merge(
        Warehouse.fresh(spark), merge_companies, facts, cutoff
    ).drop("created_at")


def dim_type_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Build the product dimension from the facts loaded before ``cutoff``, then merge in all facts."""
    facts = read_tables(spark, data_dir, PRODUCT_SOURCES)
    return _run_two_phase_merge(Warehouse.fresh(spark), merge_products, facts, cutoff)


def _run_two_phase_merge(
    warehouse: Warehouse,
    merge_fn: Callable[[Warehouse, FactFrames], Table],
    facts: FactFrames,
    cutoff: datetime,
) -> DataFrame:
    is_before_cutoff = col("created_at") < utc_timestamp_lit(cutoff)
    merge_fn(
        warehouse, {spec: df.filter(is_before_cutoff) for spec, df in facts.items()}
    )
    return merge_fn(warehouse, facts).read()


def _get_next_run_number(table: Table) -> int:
    return (table.version.mark or 0) + 1
