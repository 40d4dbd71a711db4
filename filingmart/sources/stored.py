"""Readers that load input tables with their declared schemas.

A data directory holds each table either as plain Parquet under ``<table>.parquet`` or as a warehouse table, so every
report can run against either exported files or a live warehouse.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filingmart.model.specs import Feed, TableSpec
from filingmart.model.tables import (
    FACT_TABLES,
    FEED_PAGES,
    SECTORS,
    get_company_fact_table,
    get_sector,
)
from filingmart.operators.joins import union_all
from filingmart.runtime.files import HadoopFolder
from filingmart.runtime.parallel import ensure_min_partitions
from filingmart.sources.warehouse import UNDATED_MONTH, Warehouse, storage_month

FactFrames = dict[TableSpec, DataFrame]


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec] = FACT_TABLES
) -> FactFrames:
    """Read several tables, by default the eleven fact tables. Schemas are inferred only for specs without columns."""
    folder = HadoopFolder(spark, data_dir)

    def read_spec(spec: TableSpec) -> DataFrame:
        if folder.has(f"{spec.name}/versions"):
            return Warehouse(spark, data_dir).read(spec)
        reader = spark.read.schema(spec.ddl) if spec.columns else spark.read
        return reader.parquet(f"{data_dir}/{spec.name}.parquet")

    return {spec: read_spec(spec) for spec in specs}


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a single table."""
    return read_tables(spark, data_dir, [spec])[spec]


def union_sectors(facts: FactFrames) -> DataFrame:
    """Union life and non-life tables, adding a ``sector`` column that identifies the source."""
    return union_all(
        df.withColumn("sector", lit(get_sector(spec))) for spec, df in facts.items()
    )


def read_sectors(spark: SparkSession, data_dir: str, subject: str) -> DataFrame:
    """Read and union both sectors' tables for one subject: ``general``, ``finance``, ``business`` or ``kpi``."""
    return union_sectors(
        read_tables(
            spark,
            data_dir,
            (get_company_fact_table(sector, subject) for sector in SECTORS),
        )
    )


def scan_pages(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read the saved response pages, optionally filtered by feed and storage month.

    On a warehouse table, both filters prune partitions.
    """
    feed_names = None if feeds is None else [feed.name for feed in feeds]
    landing_table = Warehouse(spark, data_dir).table(FEED_PAGES)
    if landing_table.exists:
        return landing_table.read(months, feed_names)
    pages_df = read_table(spark, data_dir, FEED_PAGES)
    if months is not None:
        month_col = (
            storage_month(col("bas_ym")) if UNDATED_MONTH in months else col("bas_ym")
        )
        pages_df = pages_df.filter(month_col.isin(list(months)))
    return (
        pages_df
        if feed_names is None
        else pages_df.filter(col("dataset").isin(feed_names))
    )


def read_pages(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] | None = None
) -> DataFrame:
    """Read pages with :func:`scan_pages` and ensure enough partitions for parallel parsing.

    Pages compress tenfold, so even a small file benefits from using all cores.
    """
    return ensure_min_partitions(scan_pages(spark, data_dir, feeds))
