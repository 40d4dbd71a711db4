"""DuckDB reference queries that define the expected output of the warehouse jobs."""

from filingmart.model.sql import (
    COMPLAINTS_LAYOUT,
    PARSED_DATE,
    IS_IN_CALENDAR,
    LAYOUTS,
    FeedLayout,
    union_fact_tables,
    union_sectors,
    union_per_table,
    get_layouts,
)
from filingmart.sources.sql import FETCH_KEY_SQL, build_fetch_ctes, fetched_measures_sql

_MART_LAYOUTS = [
    layout
    for layout in LAYOUTS
    if layout.feed.endswith(("general", "finance", "business"))
]


def _exceeds_width_sql(layout: FeedLayout) -> str:
    widths = {name: width for name, (_, width) in layout.texts.items()}
    if "title" in layout.text_columns:
        widths["title"] = 200
    return " OR ".join(f"length({name}) > {width}" for name, width in widths.items())


def _row_outcomes_sql(layout: FeedLayout) -> str:
    return f"""SELECT '{layout.table}' AS table_name, source_id,
        CASE WHEN date_key IS NOT NULL AND NOT {IS_IN_CALENDAR} THEN 'bad_date'
             WHEN {_exceeds_width_sql(layout)} THEN 'too_long' ELSE 'loaded' END AS outcome
        FROM {layout.table}"""


CREATE_WAREHOUSE_SQL = f"""
SELECT table_name, source_id, count(*) AS rows_read, count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       count(*) FILTER (outcome = 'bad_date') AS bad_date, count(*) FILTER (outcome = 'too_long') AS too_long
FROM ({union_per_table(_row_outcomes_sql)}) GROUP BY ALL
"""


def _load_sql(layout: FeedLayout, derived_columns: str = "") -> str:
    return f"""{build_fetch_ctes([layout])}
SELECT * EXCLUDE (status, bas_ym, run_at, item_no){derived_columns} FROM rows_{layout.feed} WHERE status = 'current'"""


LOAD_AUTO_CONTRACT_SQL = _load_sql(*get_layouts("auto_contract"))
LOAD_AUTO_LOSS_SQL = _load_sql(*get_layouts("auto_loss"))
LOAD_AUTO_VICTIM_SQL = _load_sql(*get_layouts("auto_victim"))
LOAD_LIFE_GENERAL_SQL = _load_sql(*get_layouts("life_general"))
LOAD_LIFE_FINANCE_SQL = _load_sql(*get_layouts("life_finance"))
LOAD_LIFE_BUSINESS_SQL = _load_sql(*get_layouts("life_business"))
LOAD_LIFE_KPI_SQL = _load_sql(*get_layouts("life_kpi"))
LOAD_NONLIFE_GENERAL_SQL = _load_sql(*get_layouts("nonlife_general"))
LOAD_NONLIFE_FINANCE_SQL = _load_sql(*get_layouts("nonlife_finance"))
LOAD_NONLIFE_BUSINESS_SQL = _load_sql(*get_layouts("nonlife_business"))
LOAD_NONLIFE_KPI_SQL = _load_sql(*get_layouts("nonlife_kpi"))
CUSTOM_FEED_LOAD_SQL = _load_sql(
    COMPLAINTS_LAYOUT, ", upheld_ratio > 50 AS mostly_upheld"
)


def _daily_load_sql(layouts: list[FeedLayout], month: str) -> str:
    return f"""{build_fetch_ctes(layouts)},
stored AS (SELECT table_name, source_id, count(*) AS n, sum(measure) AS total FROM {union_fact_tables(layouts)} GROUP BY ALL),
tried AS (
    SELECT table_name, source_id, bool_or(status = 'current') AS ok FROM verdicts WHERE bas_ym = '{month}' GROUP BY ALL
),
fetched AS (
    SELECT table_name, source_id, count(*) AS n, sum(measure) AS total
    FROM {fetched_measures_sql(layouts)} WHERE date_key LIKE '{month}%' GROUP BY ALL
)
SELECT table_name, source_id, '{month}' AS bas_ym,
       CASE WHEN ok THEN 'replaced' WHEN NOT ok THEN 'failed' ELSE 'not_fetched' END AS outcome,
       coalesce(stored.n, 0) AS rows_before, coalesce(if(ok, fetched.n, stored.n), 0) AS rows_after,
       if(ok, fetched.total, stored.total)::DECIMAL(38, 0) AS measure_total
FROM stored FULL JOIN tried USING (table_name, source_id) LEFT JOIN fetched USING (table_name, source_id)"""


DAILY_LOAD_AUTO_SQL = _daily_load_sql(get_layouts("auto"), "202402")
DAILY_LOAD_LIFE_SQL = _daily_load_sql(get_layouts("life"), "202403")
DAILY_LOAD_NONLIFE_SQL = _daily_load_sql(get_layouts("nonlife"), "202312")


def _mart_sql(table_prefix: str, join_key: str = "date_key, company_name") -> str:
    def aggregate_sectors(subject: str, life_agg: str, nonlife_agg: str) -> str:
        return f"""(
            SELECT date_key, company_name, '생명' AS company_type, {life_agg} AS figure
            FROM {table_prefix}_life_{subject} GROUP BY ALL
            UNION ALL
            SELECT date_key, company_name, '손해', {nonlife_agg} FROM {table_prefix}_nonlife_{subject} GROUP BY ALL)"""

    total_assets_agg = "max(CASE account_name WHEN '총자산' THEN amount END)"
    return f"""
SELECT g.date_key, g.company_name, g.company_type, g.figure::BIGINT AS total_employee_cnt,
       coalesce(f.figure, 0) AS total_asset, coalesce(b.figure, 0)::BIGINT AS new_contract_cnt
FROM {aggregate_sectors("general", "sum(employee_cnt)", "sum(employee_cnt)")} g
LEFT JOIN {aggregate_sectors("finance", total_assets_agg, total_assets_agg)} f USING ({join_key})
LEFT JOIN {aggregate_sectors("business", "sum(quarter_cnt)", "sum(amount)")} b USING ({join_key})"""


MART_MONTHLY_SUMMARY_SQL = _mart_sql("fact")
MART_BY_SECTOR_SQL = _mart_sql("fact", "date_key, company_name, company_type")

MART_INPUT_FIGURES_SQL = f"""
SELECT sector, date_key, company_name, sum(staff)::BIGINT AS total_employee_cnt, max(assets) AS total_asset,
       sum(sold)::BIGINT AS new_contract_cnt
FROM (
    SELECT sector, date_key, company_name, employee_cnt AS staff FROM {union_sectors("general")}
    UNION ALL BY NAME
    SELECT sector, date_key, company_name, if(account_name = '총자산', amount, NULL) AS assets
    FROM {union_sectors("finance")}
    UNION ALL BY NAME
    SELECT sector, date_key, company_name, coalesce(quarter_cnt, amount) AS sold FROM {union_sectors("business")}
) GROUP BY ALL
"""

MART_COVERAGE_GAPS_SQL = f"""
WITH filed AS (
    SELECT sector, date_key, company_name, 'general' AS what FROM {union_sectors("general")}
    UNION SELECT sector, date_key, company_name, 'finance' FROM {union_sectors("finance")}
    UNION SELECT sector, date_key, company_name, 'business' FROM {union_sectors("business")}
    UNION SELECT sector, date_key, company_name, 'total' FROM {union_sectors("finance")}
          WHERE account_name = '총자산' AND amount IS NOT NULL
)
SELECT sector, date_key, company_name, bool_or(what = 'general') AS has_general,
       bool_or(what = 'finance') AS has_finance, bool_or(what = 'business') AS has_business,
       bool_or(what = 'total') AS has_total_asset, if(has_general, 'zero_filled', 'dropped') AS effect
FROM filed WHERE date_key IS NOT NULL AND company_name IS NOT NULL
GROUP BY sector, date_key, company_name HAVING count(*) < 4
"""

REFRESH_ALL_SQL = f"""{build_fetch_ctes(_MART_LAYOUTS)},
{", ".join(f"new_{layout.feed} AS (FROM rows_{layout.feed} WHERE status = 'current')" for layout in _MART_LAYOUTS)}
{_mart_sql("new")}
"""


def _refreshed_fact_cte(layout: FeedLayout) -> str:
    return f"""new_{layout.feed} AS (
    SELECT * FROM {layout.table}
    ANTI JOIN (FROM verdicts WHERE status = 'current' AND dataset = '{layout.feed}') USING (source_id, date_key)
    UNION ALL BY NAME FROM rows_{layout.feed} WHERE status = 'current')"""


MART_INCREMENTAL_REFRESH_SQL = f"""{build_fetch_ctes(_MART_LAYOUTS)}, {", ".join(map(_refreshed_fact_cte, _MART_LAYOUTS))}
SELECT *, EXISTS (FROM verdicts v WHERE status = 'current' AND v.date_key = m.date_key) AS refreshed
FROM ({_mart_sql("new")}) m
"""

REFRESH_MONTHS_SQL = f"""{build_fetch_ctes(LAYOUTS)},
stored AS (SELECT table_name, source_id, date_key, count(*) AS n, sum(measure) AS total FROM {union_fact_tables()} GROUP BY ALL),
applied AS (SELECT table_name, source_id, date_key, fetch_items FROM verdicts WHERE status = 'current'),
fetched AS (SELECT table_name, source_id, date_key, sum(measure) AS total FROM {fetched_measures_sql(LAYOUTS)} GROUP BY ALL)
SELECT table_name, source_id, date_key,
       CASE WHEN fetch_items IS NULL THEN 'kept' WHEN n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(n, 0) AS rows_before, coalesce(fetch_items, n) AS rows_after,
       if(fetch_items IS NULL, stored.total, fetched.total)::DECIMAL(38, 0) AS measure_total
FROM stored FULL JOIN applied USING (table_name, source_id, date_key)
LEFT JOIN fetched USING (table_name, source_id, date_key)
"""

FETCH_PAGED_REPLAY_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT {FETCH_KEY_SQL}, page_no,
       CASE WHEN dataset = 'auto_victim' THEN 'likeAtmbAcdnCnlsYm'
            WHEN dataset LIKE 'auto%' THEN 'likeIsuCmpyOfrYm' ELSE 'basYm' END AS month_param,
       title AS title_param, item_count, running_count, outcome
FROM requests JOIN titles USING (dataset)
"""

INGEST_PAGE_FILES_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT {FETCH_KEY_SQL}, item_no, page_no, len(json_keys(item))::INT AS field_count,
       item ->> 'basYm' AS item_ym, item ->> 'fncoCd' AS company_code, item ->> 'fncoNm' AS company_name
FROM items
"""

BAD_VALUE_QUARANTINE_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT {FETCH_KEY_SQL}, item_no, field, raw_value, reason FROM cleaned WHERE reason IS NOT NULL
"""

DATABASE_ROUNDTRIP_SQL = "SELECT * FROM fact_life_finance"

_VICTIM_KEY = "date_key, death_injury_type, is_disabled, injury_level, disability_level"

INSERT_ABSENT_FACTS_SQL = f"""{build_fetch_ctes(get_layouts("auto_victim"))}
SELECT id AS stored_id, source_id, {_VICTIM_KEY}, person_cnt
FROM (FROM fact_auto_victim UNION ALL BY NAME FROM rows_auto_victim)
QUALIFY id IS NOT NULL
     OR row_number() OVER (PARTITION BY {_VICTIM_KEY} ORDER BY run_at NULLS FIRST, source_id, item_no) = 1
"""

UPSERT_FACTS_SQL = f"""{build_fetch_ctes(get_layouts("life_finance"))},
incoming AS (
    FROM rows_life_finance WHERE status = 'current' AND company_name IS NOT NULL AND account_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date_key, company_name, account_code ORDER BY run_at DESC, source_id DESC, item_no DESC) = 1
)
SELECT id AS stored_id, date_key, company_name, account_code,
       if(status IS NULL, s.account_name, i.account_name) AS account_name,
       if(status IS NULL, s.amount, i.amount) AS amount, if(status IS NULL, s.ratio, i.ratio) AS ratio,
       CASE WHEN id IS NULL THEN 'inserted' WHEN status IS NULL THEN 'untouched'
            WHEN s.account_name IS NOT DISTINCT FROM i.account_name AND s.amount = i.amount AND s.ratio = i.ratio
            THEN 'unchanged' ELSE 'updated' END AS action
FROM fact_life_finance s FULL JOIN incoming i USING (date_key, company_name, account_code)
"""

_COMPANY_NAMES_SQL = union_per_table(
    lambda layout: f"SELECT company_name, created_at, {layout.feed.startswith('life')} AS life FROM {layout.table}",
    get_layouts("life", "nonlife"),
)

# The company and product dimensions, excluding their surrogate keys, whose values are arbitrary.
COMPANY_MEMBERS_SQL = f"""
SELECT company_name, CASE WHEN bool_and(life) THEN '생명보험' WHEN NOT bool_or(life) THEN '손해보험' END AS company_type,
       if(min(created_at) < DATE '2023-01-01', 1, 2) AS added_in_run
FROM ({_COMPANY_NAMES_SQL}) WHERE length(company_name) <= 100 GROUP BY company_name
"""

PRODUCT_MEMBERS_SQL = """
SELECT type_name, type_category, if(min(created_at) < DATE '2023-01-01', 1, 2) AS added_in_run
FROM (
    SELECT ins_type AS type_name, '자동차' AS type_category, created_at FROM fact_auto_contract
    UNION ALL SELECT ins_type, '자동차', created_at FROM fact_auto_loss
    UNION ALL SELECT contract_type_name, '생명', created_at FROM fact_life_business
    UNION ALL SELECT ins_type_name, '손해', created_at FROM fact_nonlife_business
) WHERE length(type_name) <= 100 GROUP BY type_name, type_category
"""

STAR_BUSINESS_FACT_SQL = f"""
WITH business AS (
    SELECT date_key, company_name, contract_type_name AS product, '생명' AS category, quarter_cnt AS measure
    FROM fact_life_business
    UNION ALL SELECT date_key, company_name, ins_type_name, '손해', amount FROM fact_nonlife_business
),
companies AS (
    SELECT company_name AS known, CASE WHEN count(DISTINCT category) = 1 THEN min(category) || '보험' END AS company_type
    FROM business WHERE length(company_name) <= 100 GROUP BY company_name
)
SELECT CASE WHEN {IS_IN_CALENDAR} THEN year({PARSED_DATE}) END::INT AS year,
       CASE WHEN {IS_IN_CALENDAR} THEN quarter({PARSED_DATE}) END::INT AS quarter, company_type,
       CASE WHEN length(product) <= 100 THEN category END AS type_category,
       CASE WHEN length(product) <= 100 THEN product END AS type_name,
       count(*) AS row_count, count(DISTINCT known) AS company_count, sum(measure)::BIGINT AS measure_total
FROM business LEFT JOIN companies ON company_name = known GROUP BY ALL
"""

RESTATEMENT_REPORT_SQL = f"""{build_fetch_ctes(get_layouts("life_finance", "nonlife_finance"))},
compared AS (
    SELECT split_part(dataset, '_', 1) AS sector, source_id, date_key FROM verdicts WHERE status = 'current'
    INTERSECT SELECT sector, source_id, date_key FROM {union_sectors("finance")}
),
fetched AS (SELECT 'life' AS sector, * FROM rows_life_finance UNION ALL SELECT 'nonlife', * FROM rows_nonlife_finance),
stored_lines AS (
    SELECT sector, source_id, date_key, [company_name, account_code] AS line, amount AS old_amount, id
    FROM {union_sectors("finance")} QUALIFY id = max(id) OVER (PARTITION BY sector, source_id, date_key, line)
),
fetched_lines AS (
    SELECT sector, source_id, date_key, [company_name, account_code] AS line, amount AS new_amount, item_no
    FROM fetched WHERE status = 'current'
    QUALIFY item_no = max(item_no) OVER (PARTITION BY sector, source_id, date_key, line)
)
SELECT sector, source_id, date_key, line[1] AS company_name, line[2] AS account_code,
       CASE WHEN id IS NULL THEN 'added' WHEN item_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_amount, new_amount, new_amount - old_amount AS difference
FROM stored_lines FULL JOIN fetched_lines USING (sector, source_id, date_key, line)
JOIN compared USING (sector, source_id, date_key)
WHERE item_no IS NULL OR old_amount IS DISTINCT FROM new_amount
"""

FIGURE_HISTORY_SQL = f"""{build_fetch_ctes(get_layouts("life_kpi"))},
runs AS (
    SELECT source_id, bas_ym, run_at, row_number() OVER w AS run_no, lead(run_at) OVER w AS next_run
    FROM verdicts WHERE status IN ('current', 'superseded') WINDOW w AS (PARTITION BY source_id, bas_ym ORDER BY run_at)
),
seen AS (
    SELECT source_id, bas_ym, run_at, company_name, kpi_code, arg_max(kpi_amount, item_no) AS kpi_amount
    FROM rows_life_kpi GROUP BY ALL
),
islands AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY source_id, bas_ym, company_name, kpi_code, kpi_amount ORDER BY run_at) AS island
    FROM seen JOIN runs USING (source_id, bas_ym, run_at)
)
SELECT source_id, bas_ym, company_name, kpi_code,
       row_number() OVER (PARTITION BY source_id, bas_ym, company_name, kpi_code ORDER BY min(run_at))::INT
           AS version_no,
       kpi_amount, min(run_at) AS valid_from, last(next_run ORDER BY run_at) AS valid_to, count(*) AS fetch_count
FROM islands GROUP BY source_id, bas_ym, company_name, kpi_code, kpi_amount, island
"""

HEADCOUNT_VINTAGES_SQL = f"""{build_fetch_ctes(get_layouts("life_general", "nonlife_general"))},
in_force AS (
    SELECT as_of_ym, split_part(dataset, '_', 1) AS sector, source_id, bas_ym, max(run_at) AS run_at
    FROM (SELECT DISTINCT strftime(run_at, '%Y%m') AS as_of_ym FROM feed_pages)
    JOIN verdicts ON strftime(run_at, '%Y%m') <= as_of_ym
    WHERE status IN ('current', 'superseded') GROUP BY ALL
),
staff AS (SELECT 'life' AS sector, * FROM rows_life_general UNION ALL SELECT 'nonlife', * FROM rows_nonlife_general)
SELECT as_of_ym, sector, bas_ym, count(DISTINCT source_id) AS source_count,
       count(DISTINCT company_name) AS company_count, coalesce(sum(employee_cnt), 0)::BIGINT AS total_employee_cnt
FROM in_force LEFT JOIN staff USING (sector, source_id, bas_ym, run_at) GROUP BY ALL
"""

FINANCE_EXTRACT_SQL = f"""
SELECT row_number() OVER (ORDER BY full_date, sector, id) AS row_no, sector, id, full_date,
       isodow(full_date) >= 6 AS is_weekend, company_name, account_name, amount, ratio
FROM (SELECT *, {PARSED_DATE} AS full_date FROM {union_sectors("finance")})
WHERE full_date BETWEEN DATE '2022-01-31' AND DATE '2023-06-30' AND account_name IN ('총자산', '운용자산', '특별계정자산')
"""

DATABASE_MART_ROWS_SQL = f"""
WITH mart AS (
    SELECT *, (date_key IS NULL OR {IS_IN_CALENDAR}) AND coalesce(length(company_name), 0) <= 100 AS fits
    FROM ({MART_MONTHLY_SUMMARY_SQL})
),
runs AS (
    SELECT run_no::INT AS run_no, run_no = 2 AND EXISTS (FROM mart WHERE NOT fits) AS refused FROM range(1, 4) r(run_no)
)
SELECT run_no, if(refused, 'refused', 'replaced') AS outcome, mart.* EXCLUDE (fits)
FROM runs JOIN mart ON fits AND (date_key < '2023' OR run_no > 1 AND NOT refused)
"""

CALENDAR_EXTENSION_LOAD_SQL = f"""{build_fetch_ctes(LAYOUTS, last_year=2031)},
loaded AS (
    SELECT table_name, source_id, date_key, count(*) AS n, sum(measure) AS total
    FROM {fetched_measures_sql(LAYOUTS)} GROUP BY ALL
)
SELECT table_name, source_id, bas_ym,
       CASE WHEN NOT regexp_full_match(bas_ym, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN 'malformed_month'
            WHEN bas_ym NOT BETWEEN '202001' AND '203112' THEN 'outside_calendar'
            WHEN bool_or(status = 'current') THEN 'loaded' ELSE 'rejected' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN if(bas_ym <= '202401', 1, 2) END AS loaded_in_run,
       max(run_at) FILTER (status = 'current') AS run_at,
       CASE WHEN outcome = 'loaded' THEN coalesce(max(n), 0) END AS row_count,
       max(total)::DECIMAL(38, 0) AS measure_total
FROM verdicts LEFT JOIN loaded USING (table_name, source_id, date_key) GROUP BY table_name, source_id, bas_ym
"""

COMPACT_LANDED_PAGES_SQL = f"""{build_fetch_ctes(LAYOUTS)},
fates AS (
    SELECT *, run_at < TIMESTAMP '2024-07-01' AND EXISTS (
        FROM verdicts v WHERE (v.source_id, v.dataset, v.bas_ym) = (p.source_id, p.dataset, p.bas_ym)
        AND v.run_at > p.run_at AND status IN ('current', 'superseded')
    ) AS archived
    FROM (
        SELECT {FETCH_KEY_SQL}, page_no, count(*) AS n, coalesce(max(strlen(payload)), 0) AS size FROM feed_pages GROUP BY ALL
    ) p
)
SELECT source_id, dataset, bas_ym, sum(n)::BIGINT AS rows_before, sum(n - 1)::BIGINT AS copies_removed,
       count(*) FILTER (archived) AS pages_archived, count(*) FILTER (NOT archived) AS pages_kept,
       sum(if(archived, size, 0))::BIGINT AS bytes_archived, sum(if(archived, 0, size))::BIGINT AS bytes_kept
FROM fates GROUP BY ALL
"""

UNSAVED_FEED_MONTHS_SQL = f"""{build_fetch_ctes(LAYOUTS)}
SELECT source_id, dataset, bas_ym FROM feed_sources, titles, (SELECT DISTINCT bas_ym FROM service_responses)
WHERE endpoint != ''
EXCEPT SELECT source_id, dataset, bas_ym FROM endings WHERE ending IN ('empty', 'total_reached')
"""
