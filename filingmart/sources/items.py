"""Clean the items of multiple feeds in a single pass over the pages.

Feeds have different fields but share a few cleaning rules. Each feed's fields are mapped to shared generic columns
called *slots* (``text_0``, ``text_1``, ``integer_0``, ...), so one projection cleans the items of every feed and its
size does not grow with the number of feeds.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    transform_values,
    try_element_at,
    when,
)

from filingmart.functions.json_text import to_free_text, strip_literal_marker
from filingmart.functions.numbers import (
    parse_error_reason,
    parse_decimal,
    parse_integer,
)
from filingmart.functions.text import decode
from filingmart.model.specs import CleaningRule, DerivedColumn, Feed, MappedColumn

_NUMBER_PARSERS = {
    CleaningRule.INTEGER: parse_integer,
    CleaningRule.DECIMAL: parse_decimal,
}


def get_slot_mapping(feed: Feed) -> dict[MappedColumn, str]:
    """Return the slot of each mapped column. Columns with the same field, cleaning rule and width share a slot."""
    slot_counts: Counter[CleaningRule] = Counter()
    slots_by_key: dict[tuple, str] = {}
    slots = {}
    for column in feed.mapped:
        slot_key = (column.field, column.cleaning, column.width)
        if slot_key not in slots_by_key:
            slots_by_key[slot_key] = (
                f"{column.cleaning.value}_{slot_counts[column.cleaning]}"
            )
            slot_counts[column.cleaning] += 1
        slots[column] = slots_by_key[slot_key]
    return slots


def get_used_slots(feeds: Sequence[Feed]) -> dict[str, CleaningRule]:
    """Return the cleaning rule of every slot used by any of ``feeds``."""
    return {
        slot: column.cleaning
        for feed in feeds
        for column, slot in get_slot_mapping(feed).items()
    }


def field_name_for_slot(feeds: Sequence[Feed], slot: Column) -> Column:
    """Return the JSON field name that the row's ``dataset`` maps to ``slot``, or null if the slot is unused."""
    fields = {
        feed.name: {
            name: column.field for column, name in get_slot_mapping(feed).items()
        }
        for feed in feeds
    }
    return try_element_at(decode(col("dataset"), fields, "map<string,string>"), slot)


def raw_item_fields(item: Column) -> Column:
    """Return the raw values of all of an item's fields, including unmapped ones."""
    return transform_values(item, lambda _, value: strip_literal_marker(value))


def clean_items(items: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replace ``item`` with its slot columns and ``is_bad``. Missing numbers stay null to distinguish them from zero.

    ``faults`` (the error reason per slot) and ``raw_item`` (the original item) are only populated for invalid items.
    """
    slots = get_used_slots(feeds)
    layouts = {
        feed.name: {
            slot: {"field": column.field, "width": column.width}
            for column, slot in get_slot_mapping(feed).items()
        }
        for feed in feeds
    }
    layout_type = f"struct<{','.join(f'{slot}:struct<field:string,width:int>' for slot in slots)}>"
    raw_values, cleaned_values, errors = {}, {}, {}
    for slot, rule in slots.items():
        field = expr(f"item[_layout.{slot}.field]")
        if rule in _NUMBER_PARSERS:
            raw_col = f"_raw_{slot}"
            raw_values[raw_col] = strip_literal_marker(field)
            cleaned_values[slot] = _NUMBER_PARSERS[rule](raw_col)
            errors[slot] = parse_error_reason(raw_col, slot)
        else:
            cleaned_values[slot] = (
                to_free_text(field)
                if rule is CleaningRule.FREE_TEXT
                else strip_literal_marker(field)
            )
            errors[slot] = expr(
                f"if(length({slot}) > _layout.{slot}.width, 'too_long', NULL)"
            )
    is_bad = col("is_bad")
    return (
        items.withColumn("_layout", decode(col("dataset"), layouts, layout_type))
        .withColumns(raw_values)
        .withColumns(cleaned_values)
        .withColumn("is_bad", coalesce(*errors.values()).isNotNull())
        .select(
            expr(f"* EXCEPT ({', '.join(['item', '_layout', *raw_values])})"),
            when(
                is_bad, map_from_arrays(lit(list(errors)), array(*errors.values()))
            ).alias("faults"),
            when(is_bad, raw_item_fields(col("item"))).alias("raw_item"),
        )
    )


def select_feed_columns(
    cleaned_df: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and one feed's named columns, built from its slots. Missing numbers become 0."""
    mapped_exprs = (
        (
            f"CAST(coalesce({slot}, 0) AS {column.type}) AS `{column.name}`"
            if column.is_number
            else f"{slot} AS `{column.name}`"
        )
        for column, slot in get_slot_mapping(feed).items()
    )
    output_exprs = (
        (
            f"CAST({column.expression} AS {column.type}) AS `{column.name}`"
            if isinstance(column, DerivedColumn)
            else f"`{column.name}`"
        )
        for column in feed.columns
    )
    return (
        cleaned_df.filter(col("dataset") == feed.name)
        .selectExpr(*passthrough_cols, *mapped_exprs)
        .selectExpr(*passthrough_cols, *output_exprs)
    )
