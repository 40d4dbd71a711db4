"""Star schema for the business facts of both sectors, keyed to the calendar, company and product dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from filingmart.model.feeds import LIFE_BUSINESS, NONLIFE_BUSINESS
from filingmart.model.specs import ColumnSpec, TableSpec
from filingmart.model.tables import DIM_COMPANY, DIM_DATE, DIM_PRODUCT
from filingmart.operators.joins import lookup_join, union_all
from filingmart.operators.rules import ConstraintViolation, flag_dangling_keys
from filingmart.plans.calendar import populate_calendar
from filingmart.plans.dimensions import (
    merge_companies,
    merge_products,
    get_product_expressions,
)
from filingmart.runtime.parallel import run_concurrently
from filingmart.sources.stored import FactFrames, read_tables
from filingmart.sources.warehouse import Table, Warehouse

BUSINESS_FACTS = (LIFE_BUSINESS.table, NONLIFE_BUSINESS.table)

BUSINESS_STAR = TableSpec(
    "fact_business_star",
    columns=(
        ColumnSpec("table_name", "string"),
        ColumnSpec("fact_id", "bigint"),
        ColumnSpec("date_key", "string", 8),
        ColumnSpec("company_id", "bigint"),
        ColumnSpec("type_id", "bigint"),
        ColumnSpec("measure", "bigint"),
    ),
    month_column="date_key",
)

_FOREIGN_KEYS = {
    "date_key": DIM_DATE,
    "company_id": DIM_COMPANY,
    "type_id": DIM_PRODUCT,
}


def build_business_star(warehouse: Warehouse, facts: FactFrames) -> Table:
    """Update the dimensions from ``facts`` and write ``fact_business_star``, replacing names with surrogate keys.

    No rows are dropped: a row with no matching date, company or product gets a null foreign key. Company type is
    derived from the given tables, so pass all company tables if the dimension is shared with other jobs.
    """
    business_facts = {spec: facts[spec] for spec in BUSINESS_FACTS}
    dates_df, companies_df, products_df = run_concurrently(
        warehouse.spark,
        lambda: populate_calendar(warehouse)
        .read()
        .selectExpr("date_key AS filed_key", "date_key"),
        lambda: merge_companies(warehouse, facts)
        .read()
        .select("company_id", *DIM_COMPANY.key),
        lambda: merge_products(warehouse, business_facts)
        .read()
        .select("type_id", *DIM_PRODUCT.key),
    )
    star_df = union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name",
            "id AS fact_id",
            "date_key AS filed_key",
            "company_name",
            *get_product_expressions(spec),
            f"{spec.measure} AS measure",
        )
        for spec, df in business_facts.items()
    )
    for dimension_df, join_key in (
        (dates_df, ["filed_key"]),
        (companies_df, DIM_COMPANY.key),
        (products_df, DIM_PRODUCT.key),
    ):
        star_df = lookup_join(star_df, dimension_df, join_key)
    draft = warehouse.table(BUSINESS_STAR).draft(star_df)
    verify_foreign_keys(warehouse, draft.read())
    return draft.publish()


def verify_foreign_keys(warehouse: Warehouse, star_df: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if a non-null foreign key in ``star_df`` is missing from its dimension."""
    dangling_df = union_all(
        flag_dangling_keys(star_df.select(key), warehouse.read(dimension), key)
        .filter("dangling")
        .selectExpr(f"'{key}' AS key")
        for key, dimension in _FOREIGN_KEYS.items()
    )
    if violated_keys := sorted(key for (key,) in dangling_df.distinct().collect()):
        raise ConstraintViolation(
            f"{BUSINESS_STAR.name} has values of {', '.join(violated_keys)} that are in no dimension"
        )


def summarize_quarterly_business(warehouse: Warehouse) -> DataFrame:
    """Aggregate the published star into row count, insurer count and new business by quarter, company type and product."""
    enriched_df = warehouse.read(BUSINESS_STAR)
    for key, dimension in _FOREIGN_KEYS.items():
        enriched_df = lookup_join(
            enriched_df,
            warehouse.read(dimension).drop("created_at", "added_in_run"),
            [key],
        )
    return enriched_df.groupBy(
        "year", "quarter", "company_type", "type_category", "type_name"
    ).agg(
        count("*").alias("row_count"),
        count_distinct("company_id").alias("company_count"),
        F.sum("measure").alias("measure_total"),
    )


def star_business_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the two stored business tables in a new warehouse and summarize it by quarter."""
    warehouse = Warehouse.fresh(spark)
    build_business_star(warehouse, read_tables(spark, data_dir, BUSINESS_FACTS))
    return summarize_quarterly_business(warehouse)
