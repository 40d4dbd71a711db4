"""Helpers for date keys (YYYYMMDD), months (YYYYMM) and the reporting calendar.

Timestamps are timezone-naive UTC, and nothing here depends on the session time zone.
"""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    dayofmonth,
    expr,
    floor,
    hour,
    last_day,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    nullif,
    quarter,
    substring,
    try_to_date,
    weekofyear,
    when,
)

DEFAULT_START_DATE = date(2020, 1, 1)
DEFAULT_END_DATE = date(2030, 12, 31)
# Spark config keys that override the calendar's start and end dates, as YYYY-MM-DD.
START_DATE_CONF_KEY = "spark.filingmart.calendar.firstDay"
END_DATE_CONF_KEY = "spark.filingmart.calendar.lastDay"

# Statistics are published two months after the month they describe, in Seoul local time.
REPORTING_LAG_MONTHS = 2
SEOUL_OFFSET_HOURS = 9

# Matches every date except leap days: days 1-28 of any month, 29-30 outside February, and 31 in the seven long months.
_NON_LEAP_DATE_PATTERN = r"^\d{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)\z"
_MONTH_PATTERN = "(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])"


def get_calendar_range() -> tuple[date, date]:
    """Return the calendar's start and end dates from the session config, by default 2020 through 2030."""
    conf = SparkSession.active().conf
    start = conf.get(START_DATE_CONF_KEY, str(DEFAULT_START_DATE))
    end = conf.get(END_DATE_CONF_KEY, str(DEFAULT_END_DATE))
    return date.fromisoformat(start), date.fromisoformat(end)


def validate_month(ym: str) -> str:
    """Return a user-supplied month unchanged, or raise ``ValueError`` if it is not in YYYYMM format."""
    if not re.fullmatch(_MONTH_PATTERN, ym):
        raise ValueError(f"{ym!r} is no month; write it as YYYYMM")
    return ym


def latest_published_month(as_of: datetime | None = None) -> str:
    """Return the latest month published at ``as_of``, which defaults to now; see :func:`resolve_month`."""
    seoul_time = _to_naive_utc(as_of) + timedelta(hours=SEOUL_OFFSET_HOURS)
    year, month = divmod(
        seoul_time.year * 12 + seoul_time.month - 1 - REPORTING_LAG_MONTHS, 12
    )
    return f"{year:04d}{month + 1:02d}"


def to_date_key(day: date) -> str:
    """Format a date as a YYYYMMDD key."""
    return day.isoformat().replace("-", "")


def utc_timestamp_lit(timestamp: datetime | None = None) -> Column:
    """Return a UTC timestamp literal, by default the current time. Naive datetimes are treated as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(timestamp).isoformat()}'")


def is_valid_date_key(date_key: Column) -> Column:
    """Check whether a key is a valid date of exactly eight digits. Only leap days need the slow date parser."""
    is_leap_day = (
        date_key.rlike(r"^\d{4}0229\z") & try_to_date(date_key, "yyyyMMdd").isNotNull()
    )
    return date_key.rlike(_NON_LEAP_DATE_PATTERN) | is_leap_day


def parse_date_key(date_key: Column) -> Column:
    """Parse a date key into a date, or null if it is invalid."""
    parts = (
        substring(date_key, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return when(is_valid_date_key(date_key), make_date(*parts))


def is_in_calendar(date_key: Column) -> Column:
    """Check whether a key is a valid date in the calendar range. The range predicate is pushed down to Parquet scans."""
    return date_key.between(
        *map(to_date_key, get_calendar_range())
    ) & is_valid_date_key(date_key)


def filter_to_calendar(df: DataFrame) -> DataFrame:
    """Keep rows whose ``date_key`` is in the calendar, and add ``ym``, ``year`` and ``quarter`` columns."""
    return df.filter(is_in_calendar(col("date_key"))).selectExpr(
        "*",
        "substr(date_key, 1, 6) AS ym",
        "try_cast(substr(date_key, 1, 4) AS int) AS year",
        "int((try_cast(substr(date_key, 5, 2) AS int) + 2) div 3) AS quarter",
    )


def is_valid_month(ym: Column) -> Column:
    """Check whether a string is a valid YYYYMM month in 1900 or later."""
    return ym.rlike(rf"^{_MONTH_PATTERN}\z")


def is_month_in_calendar(ym: Column) -> Column:
    """Check whether a string is a valid month whose last day is in the calendar range."""
    start_date, end_date = get_calendar_range()
    return (
        is_valid_month(ym)
        & (ym >= f"{start_date:%Y%m}")
        & (ym < f"{end_date + timedelta(days=1):%Y%m}")
    )


def month_end_key(ym: Column) -> Column:
    """Return the date key of a month's last day, or null if ``ym`` is invalid."""
    first_day = make_date(
        substring(ym, 1, 4).cast("int"), substring(ym, 5, 2).cast("int"), lit(1)
    )
    return when(is_valid_month(ym), concat(ym, dayofmonth(last_day(first_day))))


def month_index(ym: Column) -> Column:
    """Convert a month to a consecutive integer index, for month arithmetic and window frames."""
    return (
        substring(ym, 1, 4).try_cast("int") * 12
        + substring(ym, 5, 2).try_cast("int")
        - 1
    )


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` back to YYYYMM."""
    return lpad((floor(index / 12) * 100 + index % 12 + 1).cast("string"), 6, "0")


def month_index_from_timestamp(timestamp: Column) -> Column:
    """Return the :func:`month_index` of a timestamp."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def seoul_month_index(timestamp: Column) -> Column:
    """Return the :func:`month_index` of a UTC timestamp in Seoul local time."""
    return month_index_from_timestamp(
        timestamp + expr(f"INTERVAL {SEOUL_OFFSET_HOURS} HOURS")
    )


def resolve_month(run_at: Column, *overrides: Column) -> Column:
    """Return a run's reporting month: the first non-null, non-empty override, else the latest published month."""
    latest_published = month_from_index(
        seoul_month_index(run_at) - REPORTING_LAG_MONTHS
    )
    return coalesce(
        *(nullif(override, lit("")) for override in overrides), latest_published
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def calendar_columns(day: Column) -> dict[str, Column]:
    """Return the date key, year, month, day and quarter columns for a date."""
    return {
        "date_key": date_format(day, "yyyyMMdd"),
        "year": F.year(day),
        "month": F.month(day),
        "day": dayofmonth(day),
        "quarter": quarter(day),
    }


def iso_week_columns(day: Column) -> dict[str, Column]:
    """Return the ISO week, ISO weekday (Monday = 1, Sunday = 7) and weekend flag columns for a date."""
    weekday = F.weekday(day) + 1
    return {
        "week_of_year": weekofyear(day),
        "day_of_week": weekday,
        "is_weekend": weekday.isin(6, 7),
    }


def _to_naive_utc(timestamp: datetime | None) -> datetime:
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
