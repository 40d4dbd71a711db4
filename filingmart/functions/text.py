"""Text helpers for company name normalization and small constant lookups."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    from_json,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    translate,
    try_element_at,
)

# The Korean abbreviation for "incorporated", which filers include in company names inconsistently.
LEGAL_FORM = "(주)"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalize_company_name(name: Column) -> Column:
    """Normalize a company name for matching: apply NFKC, remove whitespace and the legal form, and lowercase A-Z.

    Spark has no Unicode normalizer, so that step uses a pandas UDF. Apply this to distinct names, not to fact rows.
    """
    normalized = pandas_udf(lambda names: names.str.normalize("NFKC"), "string")(name)
    without_whitespace = regexp_replace(normalized, r"\p{IsWhite_Space}+", "")
    return translate(
        replace(without_whitespace, lit(LEGAL_FORM)),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def decode(
    key: Column, mapping: Mapping[Any, Any], value_type: str = "string"
) -> Column:
    """Look up a string ``key`` in a small mapping embedded in the query plan as one literal. Unknown keys return null."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), f"map<string,{value_type}>"), key
    )


def is_in_set(key: Column, values: Iterable[str]) -> Column:
    """Check whether a string ``key`` is in ``values``, which are embedded in the query plan as one literal."""
    return array_contains(
        from_json(lit(json.dumps(list(values))), "array<string>"), key
    )
