"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingmart.functions.dates import (
    calendar_columns,
    get_calendar_range,
    iso_week_columns,
)
from filingmart.model.tables import DIM_DATE
from filingmart.operators.merge import insert_if_absent
from filingmart.sources.warehouse import Table, Warehouse


def generate_calendar(
    spark: SparkSession, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Generate one row per day from ``first`` through ``last``, defaulting to the configured calendar range.

    The week is the ISO week, but the year is the calendar year.
    """
    first, last = (
        override or default
        for override, default in zip((first, last), get_calendar_range(), strict=True)
    )
    offsets = spark.range(0, max((last - first).days + 1, 0), numPartitions=1)
    days = offsets.selectExpr(f"date_add(DATE '{first}', int(id)) AS full_date")
    day = col("full_date")
    return days.withColumns(calendar_columns(day) | iso_week_columns(day)).select(
        [c.name for c in DIM_DATE.content]
    )


def populate_calendar(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> Table:
    """Append the dates missing from ``dim_date``. Existing rows are not modified, so the load is idempotent."""
    return insert_if_absent(
        warehouse.table(DIM_DATE), generate_calendar(warehouse.spark, first, last)
    )


def get_calendar_months(warehouse: Warehouse) -> list[str] | None:
    """Return the months whose last day (the date key of their facts) is in ``dim_date``, or None if it is empty."""
    calendar = warehouse.table(DIM_DATE)
    if calendar.is_empty:
        return None
    month_ends = calendar.read().filter("full_date = last_day(full_date)")
    return sorted(
        date_key[:6] for (date_key,) in month_ends.select("date_key").collect()
    )
