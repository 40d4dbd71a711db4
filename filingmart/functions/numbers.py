"""Exact parsing of numeric strings from the feeds, and arithmetic helpers shared by reports.

Integer and decimal parsing avoids floating point, so 64-bit integers keep full precision. The parsers take column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    translate,
    try_divide,
    when,
)

# Placeholders that the feeds send for unreported numbers. Matching is exact, so " - " is invalid rather than missing.
MISSING_MARKERS = ("", "-")

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d{1,5}(?:\.\d{1,30})?\z"
_OVERFLOW_DIGITS = 20


def parse_integer(raw: str) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero; null if missing, invalid or out of range."""
    return _parse_number(
        raw, "bigint", _PLAIN_INTEGER_PATTERN, _scaled_digits_sql("numeral", 0)
    )


def parse_decimal(raw: str) -> Column:
    """Parse a numeric string as decimal(10,4), rounding half away from zero; null if missing, invalid or out of range."""
    return _parse_number(
        raw,
        "decimal(10,4)",
        _PLAIN_DECIMAL_PATTERN,
        f"concat({_scaled_digits_sql('numeral', 5)}, 'e-5')",
    )


def parse_error_reason(raw: str, parsed: str) -> Column:
    """Return why a value failed to parse: ``not_number`` or ``overflow``. Null if it is valid or missing."""
    reason_sql = f"if({_clean_number_sql(raw)} RLIKE r'{_NUMBER_PATTERN}', 'overflow', 'not_number')"
    return expr(
        f"if({parsed} IS NULL AND {raw} NOT IN {MISSING_MARKERS}, {reason_sql}, NULL)"
    )


def parse_percentage(raw: str) -> Column:
    """Parse a percentage such as ``1,234.5 %`` as a double; null for placeholders and free text."""
    cleaned = translate(raw, ", %", "")
    return when(cleaned.rlike(r"^-?\d+(?:\.\d+)?\z"), cleaned.cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null unless the denominator is positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def widen_integer(col_name: str) -> Column:
    """Cast an integer column to decimal(28,0) so that sums and differences cannot overflow."""
    return expr(f"CAST(`{col_name}` AS decimal(28,0))")


def _clean_number_sql(raw: str) -> str:
    return f"trim(replace({raw}, ','))"


def _parse_number(
    raw: str, sql_type: str, fast_path_pattern: str, fallback_sql: str
) -> Column:
    """Cast values matching ``fast_path_pattern`` directly, and normalize other numbers with ``fallback_sql`` first.

    The rarely used fallback is wrapped in a lambda to exclude it from codegen. Otherwise the generated method would
    exceed the JVM's size limit for JIT compilation.
    """
    return expr(f"""CASE
        WHEN {_clean_number_sql(raw)} RLIKE r'{fast_path_pattern}' THEN CAST({_clean_number_sql(raw)} AS {sql_type})
        WHEN {raw} IS NOT NULL THEN transform(
            array({_clean_number_sql(raw)}),
            numeral -> if(numeral RLIKE r'{_NUMBER_PATTERN}', try_cast({fallback_sql} AS {sql_type}), NULL)
        )[0]
    END""")


def _scaled_digits_sql(number_sql: str, scale: int) -> str:
    """Build SQL for the integer part of ``number_sql * 10 ** scale``, as a string.

    The decimal point is shifted by truncating or padding the digits, because a cast to decimal would round a long run
    of nines up to the next integer and fail on extreme exponents.
    """
    digits = rf"regexp_replace({number_sql}, r'^[+\-0.]+|\.|[eE].*', '')"
    fraction_length = rf"length(regexp_extract({number_sql}, r'\.(\d*)'))"
    exponent = (
        f"coalesce(try_cast(regexp_substr({number_sql}, '(?<=[eE]).+') AS double), 0)"
    )
    target_length = f"greatest(least(length({digits}) - {fraction_length} + {exponent} + {scale}, {_OVERFLOW_DIGITS}), 0)"
    return f"concat(if(startswith({number_sql}, '-'), '-0', '0'), rpad({digits}, int({target_length}), '0'))"
