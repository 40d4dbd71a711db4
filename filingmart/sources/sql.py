"""DuckDB common table expressions for paginating, cleaning and validating fetches."""

from collections.abc import Sequence

from filingmart.model.sql import FeedLayout, union_per_table

FETCH_KEY_SQL = "source_id, dataset, bas_ym, run_at"


def build_fetch_ctes(layouts: Sequence[FeedLayout], last_year: int = 2030) -> str:
    """Build the ``WITH`` clause that parses and validates the fetches of the given feeds.

    It defines ``requests`` (required pages), ``items`` (items of complete fetches), ``cleaned`` (their mapped values),
    ``verdicts`` (status per fetch) and ``rows_<feed>`` (typed rows of accepted fetches, with their ``status``).
    """
    titles = ", ".join(
        f"('{layout.feed}', {repr(layout.title) if layout.title else 'NULL::VARCHAR'})"
        for layout in layouts
    )
    mapping = ", ".join(
        sorted({entry for layout in layouts for entry in _field_mapping_values(layout)})
    )
    return rf"""
WITH RECURSIVE
titles(dataset, title) AS (VALUES {titles}),
mapping(dataset, field, kind, width) AS (VALUES {mapping}),
chosen AS MATERIALIZED (
    SELECT {FETCH_KEY_SQL}, page_no, received_at,
           list_filter(
               json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.response.body.tableList[*]'),
               lambda t: title IS NULL OR json_extract_string(t, '$.title') = title
           )[1] AS tbl
    FROM (SELECT DISTINCT * FROM feed_pages) JOIN titles USING (dataset)
),
unpacked AS MATERIALIZED (
    SELECT * EXCLUDE (tbl),
           CASE WHEN json_type(tbl) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN coalesce(json_type(tbl, '$.items'), 'OBJECT') != 'OBJECT' THEN NULL
                WHEN json_type(tbl, '$.items.item') IS NULL THEN []::JSON[]
                WHEN json_type(tbl, '$.items.item') = 'OBJECT' THEN [json_extract(tbl, '$.items.item')]
                WHEN json_type(tbl, '$.items.item') = 'ARRAY' THEN json_extract(tbl, '$.items.item[*]')
           END AS list,
           CASE WHEN json_type(tbl, '$.totalCount') IS NULL THEN 0
                WHEN regexp_full_match(json_extract(tbl, '$.totalCount')::VARCHAR, '-?[0-9]+|"[0-9]+"')
                THEN json_extract_string(tbl, '$.totalCount')::DOUBLE
           END AS total
    FROM chosen
),
saved AS MATERIALIZED (
    SELECT *, CASE WHEN total IS NOT NULL AND len(list_filter(list, lambda x: json_type(x) != 'OBJECT')) = 0
                   THEN len(list) END AS item_count
    FROM unpacked
),
asked({FETCH_KEY_SQL}, page_no, items_before) AS (
    SELECT DISTINCT {FETCH_KEY_SQL}, 1, 0::BIGINT FROM saved
    UNION ALL
    SELECT {FETCH_KEY_SQL}, page_no + 1, items_before + item_count
    FROM asked JOIN saved USING ({FETCH_KEY_SQL}, page_no)
    WHERE item_count > 0 AND items_before + item_count < total
),
requests AS MATERIALIZED (
    SELECT *, items_before + item_count AS running_count,
           CASE WHEN received_at IS NULL THEN 'missing' WHEN item_count IS NULL THEN 'broken'
                WHEN item_count = 0 THEN 'empty' WHEN running_count >= total THEN 'total_reached' ELSE 'more'
           END AS outcome
    FROM asked LEFT JOIN saved USING ({FETCH_KEY_SQL}, page_no)
),
endings AS (SELECT {FETCH_KEY_SQL}, outcome AS ending, running_count AS fetch_items FROM requests WHERE outcome != 'more'),
items AS MATERIALIZED (
    SELECT {FETCH_KEY_SQL}, page_no, items_before + generate_subscripts(list, 1) AS item_no, unnest(list) AS item
    FROM requests JOIN endings USING ({FETCH_KEY_SQL})
    WHERE ending IN ('empty', 'total_reached')
),
numerals AS MATERIALIZED (
    SELECT {FETCH_KEY_SQL}, item_no, field, kind, width, json_extract_string(item, '$.' || field) AS raw_value,
           coalesce(raw_value, '') IN ('', '-') AS missing, trim(replace(raw_value, ',', ''), ' ') AS numeral,
           regexp_full_match(numeral, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_numeral
    FROM items JOIN mapping USING (dataset)
),
cleaned AS MATERIALIZED (
    SELECT *,
           CASE WHEN NOT is_numeral THEN NULL
                WHEN kind = 'int' THEN try_cast(trunc(try_cast(numeral AS DECIMAL(38, 18))) AS BIGINT)::DECIMAL(38, 4)
                WHEN kind = 'dec' AND abs(round(try_cast(numeral AS DECIMAL(38, 18)), 4)) < 1000000
                THEN round(try_cast(numeral AS DECIMAL(38, 18)), 4)
           END AS number,
           CASE WHEN kind = 'text' THEN CASE WHEN length(raw_value) > width THEN 'too_long' END
                WHEN missing OR number IS NOT NULL THEN NULL
                WHEN is_numeral THEN 'overflow' ELSE 'not_number'
           END AS reason
    FROM numerals
),
rejections AS (
    SELECT {FETCH_KEY_SQL}, fetch_items,
           CASE WHEN NOT regexp_full_match(bas_ym, '20[2-9][0-9](0[1-9]|1[0-2])') THEN 'bad_month'
                WHEN bas_ym > '{last_year}12' THEN 'bad_month'
                WHEN ending IN ('missing', 'broken') THEN ending || '_page'
                WHEN bad THEN 'bad_value'
           END AS rejection
    FROM endings LEFT JOIN (SELECT DISTINCT {FETCH_KEY_SQL}, true AS bad FROM cleaned WHERE reason IS NOT NULL) USING ({FETCH_KEY_SQL})
),
verdicts AS MATERIALIZED (
    SELECT {FETCH_KEY_SQL}, fetch_items, 'fact_' || dataset AS table_name,
           strftime(last_day(try_strptime(bas_ym, '%Y%m')), '%Y%m%d') AS date_key,
           coalesce(rejection, CASE WHEN run_at = max(run_at) OVER (PARTITION BY source_id, dataset, bas_ym, rejection)
                                    THEN 'current' ELSE 'superseded' END) AS status
    FROM rejections
),
{", ".join(map(_typed_rows_cte, layouts))}"""


def fetched_measures_sql(layouts: Sequence[FeedLayout]) -> str:
    """Build a subquery selecting ``table_name``, ``source_id``, ``date_key`` and ``measure`` from current fetches."""
    union_sql = union_per_table(
        lambda layout: f"""SELECT '{layout.table}' AS table_name, source_id, date_key, {layout.measure} AS measure
            FROM rows_{layout.feed} WHERE status = 'current'""",
        layouts,
    )
    return f"({union_sql})"


def _field_mapping_values(layout: FeedLayout) -> list[str]:
    return [
        *(
            f"('{layout.feed}', '{field}', 'text', {width})"
            for field, width in layout.texts.values()
        ),
        *(
            f"('{layout.feed}', '{field}', 'int', NULL)"
            for field in layout.integers.values()
        ),
        *(
            f"('{layout.feed}', '{field}', 'dec', NULL)"
            for field in (layout.ratio or ())[1:]
        ),
        *(
            [f"('{layout.feed}', 'cpaqItemValCtt', 'text', NULL)"]
            if "kpi_value" in layout.text_columns
            else []
        ),
    ]


def _typed_rows_cte(layout: FeedLayout) -> str:
    def numeric_expr(field: str) -> str:
        return f"coalesce(max(number) FILTER (field = '{field}'), 0)"

    columns = [
        f"max(raw_value) FILTER (field = '{field}') AS {name}"
        for name, (field, _) in layout.texts.items()
    ]
    columns += [
        f"{numeric_expr(field)}::BIGINT AS {name}"
        for name, field in layout.integers.items()
    ]
    if layout.ratio:
        columns.append(
            f"{numeric_expr(layout.ratio[1])}::DECIMAL(10, 4) AS {layout.ratio[0]}"
        )
    if "title" in layout.text_columns:
        columns.insert(1, f"'{layout.title}' AS title")
    if "kpi_value" in layout.text_columns:
        json_type = "json_type(item, '$.cpaqItemValCtt')"
        value = "json_extract_string(item, '$.cpaqItemValCtt')"
        columns.append(f"""max(CASE
            WHEN {json_type} = 'VARCHAR' THEN {value}
            WHEN {value} IS NULL OR {value} = 'false' OR try_cast({value} AS DOUBLE) = 0 THEN ''
            WHEN {value} = 'true' THEN 'True' ELSE {value} END) AS kpi_value""")
    return f"""rows_{layout.feed} AS (
    SELECT status, bas_ym, run_at, item_no, source_id, date_key, {", ".join(columns)}
    FROM cleaned JOIN items USING ({FETCH_KEY_SQL}, item_no) JOIN verdicts USING ({FETCH_KEY_SQL})
    WHERE dataset = '{layout.feed}' AND status IN ('current', 'superseded')
    GROUP BY status, bas_ym, run_at, item_no, source_id, date_key
)"""
