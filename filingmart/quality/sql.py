"""DuckDB reference queries that define the expected output of the quality jobs."""

from filingmart.model.sql import (
    PARSED_DATE,
    IS_IN_CALENDAR,
    LAYOUTS,
    FeedLayout,
    union_fact_tables,
    filter_to_calendar,
    union_per_table,
    get_layouts,
    month_index_sql,
)
from filingmart.sources.sql import FETCH_KEY_SQL, build_fetch_ctes


def _key_columns_sql(layout: FeedLayout) -> str:
    return ", ".join(("date_key", *layout.key))


def _get_required_columns(layout: FeedLayout) -> tuple[str, ...]:
    return ("date_key", *layout.required)


def _any_null_sql(layout: FeedLayout) -> str:
    return " OR ".join(f"{name} IS NULL" for name in _get_required_columns(layout))


def _count_duplicate_keys_sql(table: str, key: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1))"


def _null_counts_sql(layout: FeedLayout) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{layout.table}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS null_count,
            {LAYOUTS.index(layout) * 10 + position} AS place FROM {layout.table}"""
        for position, name in enumerate(_get_required_columns(layout))
    )


def _duplicate_count_sql(layout: FeedLayout) -> str:
    return f"""SELECT '{layout.table}' AS table_name, {_count_duplicate_keys_sql(layout.table, _key_columns_sql(layout))} AS duplicate_groups,
        {LAYOUTS.index(layout)} AS place"""


QUALITY_NULLS_SQL = (
    f"SELECT * EXCLUDE (place) FROM ({union_per_table(_null_counts_sql)})"
)
QUALITY_DUPLICATES_SQL = (
    f"SELECT * EXCLUDE (place) FROM ({union_per_table(_duplicate_count_sql)})"
)

QUALITY_GATE_SQL = f"""
WITH found_nulls AS (FROM ({union_per_table(_null_counts_sql)}) WHERE null_count > 0)
SELECT row_number() OVER (ORDER BY place)::INT AS finding_no, * EXCLUDE (place)
FROM (
    SELECT place, 'nulls' AS stage, table_name, column_name, null_count AS failure_count,
           table_name || '.' || column_name || ' null=' || null_count AS message
    FROM found_nulls
    UNION ALL
    SELECT place, 'duplicates', table_name, NULL, duplicate_groups,
           table_name || ' duplicate_groups=' || duplicate_groups
    FROM ({union_per_table(_duplicate_count_sql)}) WHERE duplicate_groups > 0 AND NOT EXISTS (FROM found_nulls)
)
"""


def _rule_checks_sql(table: str, required: str, key: str) -> str:
    null_checks = [
        f"SELECT '{table}', 'not_null', '{c}', count(*) - count({c}) FROM {table}"
        for c in required.split(",")
    ]
    return " UNION ALL ".join(
        [
            *null_checks,
            f"SELECT '{table}', 'unique', '{key}', {_count_duplicate_keys_sql(table, key)}",
        ]
    )


CUSTOM_QUALITY_RULES_SQL = f"""
SELECT * FROM (
    {_rule_checks_sql("lineitem", "l_orderkey,l_partkey,l_shipdate", "l_orderkey,l_linenumber")}
    UNION ALL {_rule_checks_sql("orders", "o_custkey,o_orderdate", "o_custkey,o_orderdate")}
    UNION ALL {_rule_checks_sql("events", "ts,user_id,event_type", "event_id")}
    UNION ALL {_rule_checks_sql("feed_pages", "payload", "source_id,dataset,bas_ym,run_at,page_no")}
) AS report(table_name, check_name, column_names, violations)
"""


def _null_rows_sql(layout: FeedLayout) -> str:
    null_column_names = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END"
        for name in _get_required_columns(layout)
    )
    return f"""SELECT '{layout.table}' AS table_name, id, source_id, date_key, concat_ws(',', {null_column_names}) AS null_columns
        FROM {layout.table} WHERE {_any_null_sql(layout)}"""


def _duplicate_groups_sql(layout: FeedLayout) -> str:
    value_columns = ", ".join([*layout.text_columns, *layout.number_columns])
    return f"""SELECT '{layout.table}' AS table_name, max(id) AS kept_id, date_key, min(id) AS first_id,
        count(*) AS row_count, count(DISTINCT ({value_columns})) > 1 AS conflicting
        FROM {layout.table} GROUP BY {_key_columns_sql(layout)} HAVING count(*) > 1"""


def _snapshot_validation_sql(layout: FeedLayout) -> str:
    return f"""SELECT '{layout.table}' AS table_name, source_id, date_key, count(*) AS row_count,
        count(*) FILTER ({_any_null_sql(layout)}) AS null_rows, count(*) FILTER (nth = 2) AS duplicate_groups,
        CASE WHEN null_rows > 0 THEN 'nulls' WHEN duplicate_groups > 0 THEN 'duplicates'
             WHEN NOT {IS_IN_CALENDAR} THEN 'bad_date' ELSE 'published' END AS verdict
        FROM (SELECT *, row_number() OVER (PARTITION BY source_id, {_key_columns_sql(layout)}) AS nth FROM {layout.table})
        GROUP BY source_id, date_key"""


REQUIRED_NULL_ROWS_SQL = union_per_table(_null_rows_sql)
DUPLICATE_KEY_REPAIR_SQL = union_per_table(_duplicate_groups_sql)
GATED_PUBLISH_SQL = union_per_table(_snapshot_validation_sql)

CHECK_DATE_REFERENCE_SQL = f"""
SELECT table_name, date_key, if(year({PARSED_DATE}) >= 1900, 'out_of_range', 'not_a_date') AS reason,
       count(*) AS row_count, count(DISTINCT source_id) AS source_count, min(id) AS first_id
FROM {union_fact_tables()} WHERE date_key IS NOT NULL AND NOT {IS_IN_CALENDAR} GROUP BY ALL
"""

TABLE_HEAD_TAIL_SQL = f"""
WITH numbered AS (
    SELECT table_name, id, date_key, count(*) OVER (PARTITION BY table_name) AS table_rows,
           row_number() OVER (PARTITION BY table_name ORDER BY date_key NULLS LAST, id) AS row_no
    FROM {union_fact_tables()}
)
SELECT table_name, 'head' AS side, row_no, id, date_key, table_rows FROM numbered WHERE row_no <= 5
UNION ALL SELECT table_name, 'tail', row_no, id, date_key, table_rows FROM numbered WHERE row_no > table_rows - 5
"""


def _profile_sql(layout: FeedLayout) -> str:
    def build_column_query(name: str, *stat_exprs: str) -> str:
        empty_count, max_length, min_value, max_value = stat_exprs
        return f"""SELECT '{layout.table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            ({empty_count})::BIGINT AS empty_count, {max_length}::INT AS max_length,
            {min_value}::DECIMAL(38, 4) AS min_value, {max_value}::DECIMAL(38, 4) AS max_value FROM {layout.table}"""

    text_queries = [
        build_column_query(
            c, f"count(*) FILTER ({c} = '')", f"max(length({c}))", "NULL", "NULL"
        )
        for c in layout.text_columns
    ]
    numeric_queries = [
        build_column_query(c, "NULL", "NULL", f"min({c})", f"max({c})")
        for c in layout.number_columns
    ]
    return " UNION ALL ".join(text_queries + numeric_queries)


COLUMN_PROFILE_SQL = union_per_table(_profile_sql)

_FILINGS_SQL = union_per_table(
    lambda layout: f"SELECT '{layout.table}' AS table_name, company_name, date_key FROM {layout.table}",
    get_layouts("life", "nonlife"),
)

REPORTING_GAPS_SQL = f"""
WITH filed AS (
    SELECT DISTINCT table_name, company_name, date_trunc('month', {PARSED_DATE}) AS this
    FROM ({_FILINGS_SQL}) WHERE company_name IS NOT NULL AND {IS_IN_CALENDAR}
)
SELECT table_name, company_name, strftime(this + INTERVAL 1 MONTH, '%Y%m') AS first_missing_ym,
       strftime(later - INTERVAL 1 MONTH, '%Y%m') AS last_missing_ym,
       (date_diff('month', this, later) - 1)::INT AS missing_months
FROM (SELECT *, lead(this) OVER (PARTITION BY table_name, company_name ORDER BY this) AS later FROM filed)
WHERE missing_months > 0
"""

SNAPSHOT_MONITOR_SQL = f"""
WITH loads AS (
    SELECT table_name, source_id, ym, {month_index_sql("ym")} AS month_no, count(*) AS row_count, min(created_at) AS loaded
    FROM {filter_to_calendar(union_fact_tables())} GROUP BY ALL
)
SELECT a.table_name, a.source_id, a.ym, a.row_count, b.row_count AS previous_rows,
       coalesce(a.row_count < b.row_count / 2, false) AS shrunk, a.loaded AS first_loaded_at,
       date_diff('month', strptime(a.ym, '%Y%m'), a.loaded + INTERVAL 9 HOUR)::INT AS lag_months, lag_months > 2 AS late
FROM loads a
LEFT JOIN loads b ON a.table_name = b.table_name AND a.source_id = b.source_id AND a.month_no = b.month_no + 1
"""

FETCH_AUDIT_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT {FETCH_KEY_SQL}, coalesce(verdicts.status, 'unknown_feed') AS status,
       pages_saved, page_rows - pages_saved AS page_copies,
       CASE WHEN verdicts.status IN ('bad_value', 'superseded', 'current') THEN fetch_items END AS item_count
FROM (SELECT {FETCH_KEY_SQL}, count(DISTINCT page_no) AS pages_saved, count(*) AS page_rows FROM feed_pages GROUP BY ALL)
LEFT JOIN verdicts USING ({FETCH_KEY_SQL})
"""

REPORTING_MONTH_SQL = f"""
WITH runs AS (
    SELECT DISTINCT {FETCH_KEY_SQL}, date_trunc('month', run_at + INTERVAL 9 HOUR) - INTERVAL 2 MONTH AS due,
           CASE WHEN regexp_full_match(bas_ym, '[0-9]{{6}}') AND bas_ym >= '1900' THEN try_strptime(bas_ym, '%Y%m') END
               AS asked
    FROM feed_pages
)
SELECT {FETCH_KEY_SQL}, strftime(due, '%Y%m') AS default_ym, strftime(last_day(asked), '%Y%m%d') AS date_key,
       date_diff('month', asked, due)::INT AS months_behind,
       CASE WHEN asked IS NULL THEN 'invalid' WHEN asked = due THEN 'scheduled'
            WHEN asked < due THEN 'backfill' ELSE 'early' END AS run_kind
FROM runs
"""

NUMBER_CLEANING_REPORT_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT dataset, bas_ym, field, count(*) AS item_count, count(*) FILTER (missing) AS missing_count,
       count(reason) AS bad_count, count(*) FILTER (number = 0) AS zero_count,
       min(number) AS min_value, max(number) AS max_value, sum(number) AS total_value
FROM cleaned WHERE kind != 'text' GROUP BY ALL
"""

FEED_SCHEMA_DRIFT_SQL = f"""{build_fetch_ctes(LAYOUTS)},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(item) || mapped)) AS field
    FROM items JOIN (SELECT dataset, list(field) AS mapped FROM mapping GROUP BY ALL) USING (dataset)
)
SELECT dataset, field,
       CASE coalesce(json_type(item, '/' || field), 'absent')
           WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_type,
       list_contains(mapped, field) AS is_mapped, count(*) AS item_count, count(DISTINCT source_id) AS source_count,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM fields GROUP BY ALL
"""


def _reconciliation_sql(layout: FeedLayout) -> str:
    columns = ", ".join(["source_id", *layout.text_columns, *layout.number_columns])
    fetched = f"SELECT {columns} FROM rows_{layout.feed} WHERE status = 'current'"
    stored = f"SELECT {columns} FROM {layout.table}"
    queries_by_side = {
        "fetched": fetched,
        "stored": stored,
        "missing": f"{fetched} EXCEPT ALL {stored}",
        "surplus": f"{stored} EXCEPT ALL {fetched}",
    }
    return " UNION ALL ".join(
        f"SELECT '{layout.table}' AS table_name, source_id, date_key, '{side}' AS side FROM ({query})"
        for side, query in queries_by_side.items()
    )


LOAD_RECONCILIATION_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT table_name, source_id, date_key, run_at,
       count(*) FILTER (side = 'fetched') AS fetched_rows, count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'surplus') AS surplus_rows,
       if(missing_rows = 0 AND surplus_rows = 0, 'in_step', if(stored_rows = 0, 'not_loaded', 'differs')) AS verdict
FROM verdicts LEFT JOIN ({union_per_table(_reconciliation_sql)}) USING (table_name, source_id, date_key)
WHERE status = 'current' GROUP BY table_name, source_id, date_key, run_at
"""


def _fetch_violations_sql(layout: FeedLayout) -> str:
    return f"""SELECT source_id, '{layout.feed}' AS dataset, bas_ym, run_at, count(*) AS item_count,
        count(*) FILTER ({_any_null_sql(layout)}) AS null_rows, count(*) FILTER (nth = 1 AND uses > 1) AS duplicate_groups,
        count(*) FILTER (nth = 1 AND page_count > 1) AS across_pages,
        count(*) FILTER (nth = 1 AND source_count > 1) AS across_sources
        FROM (
            SELECT *, row_number() OVER same AS nth, count(DISTINCT page_no) OVER same AS page_count,
                   count(*) OVER anywhere AS uses, count(DISTINCT source_id) OVER anywhere AS source_count
            FROM rows_{layout.feed} JOIN items USING (source_id, bas_ym, run_at, item_no)
            WHERE status = 'current' AND dataset = '{layout.feed}'
            WINDOW same AS (PARTITION BY source_id, {_key_columns_sql(layout)}), anywhere AS (PARTITION BY {_key_columns_sql(layout)})
        ) GROUP BY source_id, bas_ym, run_at HAVING null_rows > 0 OR duplicate_groups > 0"""


PRELOAD_QUALITY_SQL = (
    f"{build_fetch_ctes(LAYOUTS)} {union_per_table(_fetch_violations_sql)}"
)

SOURCE_SCORECARD_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT source_id, dataset, count(*) AS fetch_count, count(*) FILTER (status = 'bad_month') AS bad_month,
       count(*) FILTER (status = 'missing_page') AS missing_page,
       count(*) FILTER (status = 'broken_page') AS broken_page,
       count(*) FILTER (status = 'bad_value') AS bad_value, count(*) FILTER (status = 'current') AS months_loaded,
       count(DISTINCT bas_ym) FILTER (status != 'bad_month') - months_loaded AS months_lacking,
       max(run_at) FILTER (status = 'current') AS last_accepted_at
FROM verdicts GROUP BY source_id, dataset
"""
