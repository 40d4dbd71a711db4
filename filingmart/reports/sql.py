"""DuckDB reference queries that define the expected output of the reports."""

from filingmart.model.sql import (
    union_sectors,
    filter_to_calendar,
    get_layouts,
    month_index_sql,
)
from filingmart.sources.sql import build_fetch_ctes

_FINANCE_SQL = union_sectors("finance")

_ASSETS_CTE = f"""assets AS (
    SELECT sector, company_name, ym, {month_index_sql("ym")} AS month_no, max(amount) AS total_asset FROM {filter_to_calendar(_FINANCE_SQL)}
    WHERE company_name IS NOT NULL AND account_name = '총자산' AND amount IS NOT NULL GROUP BY ALL
)"""

COMPANY_GROWTH_SQL = f"""
WITH {_ASSETS_CTE}
SELECT sector, company_name, a.ym, a.total_asset,
       a.total_asset / max(b.total_asset) FILTER (b.month_no = a.month_no - 1 AND b.total_asset > 0) - 1
           AS month_growth,
       a.total_asset / max(b.total_asset) FILTER (b.month_no = a.month_no - 12 AND b.total_asset > 0) - 1
           AS year_growth,
       max(b.total_asset) AS peak_asset
FROM assets a JOIN assets b USING (sector, company_name)
WHERE b.ym <= a.ym GROUP BY sector, company_name, a.ym, a.total_asset
"""

COMPANY_QUARTERLY_SUMMARY_SQL = f"""
WITH filed AS (
    FROM {union_sectors("general")} UNION ALL BY NAME FROM {_FINANCE_SQL}
    UNION ALL BY NAME SELECT 'life' AS sector, * FROM fact_life_business
),
months AS (
    SELECT sector, company_name, year, quarter, ym, sum(employee_cnt) AS headcount,
           max(amount) FILTER (account_name = '총자산') AS assets, sum(quarter_cnt) AS contracts
    FROM {filter_to_calendar("filed")} WHERE company_name IS NOT NULL GROUP BY ALL
)
SELECT sector, company_name, year, quarter, count(*)::INT AS months_filed, avg(headcount) AS average_headcount,
       (last(headcount ORDER BY ym) FILTER (headcount IS NOT NULL))::BIGINT AS closing_headcount,
       last(assets ORDER BY ym) FILTER (assets IS NOT NULL) AS closing_asset, sum(contracts)::BIGINT AS new_contract_cnt
FROM months GROUP BY ALL
"""

MARKET_CONCENTRATION_SQL = f"""
WITH {_ASSETS_CTE},
shares AS (
    SELECT *, total_asset / sum(total_asset) OVER (PARTITION BY sector, ym) AS share FROM assets WHERE total_asset > 0
)
SELECT sector, ym, row_number() OVER ranked::INT AS position, company_name, total_asset, share,
       sum(share) OVER ranked AS cumulative_share, count(*) OVER market AS company_count,
       sum(share * share) OVER market AS hhi
FROM shares
WINDOW market AS (PARTITION BY sector, ym), ranked AS (PARTITION BY sector, ym ORDER BY total_asset DESC, company_name)
QUALIFY position <= 10
"""

WORKFORCE_MIX_SQL = f"""
WITH latest AS (
    FROM {union_sectors("general")} WHERE date_key IS NOT NULL AND company_name IS NOT NULL AND employee_type IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sector, date_key, company_name, employee_type)
)
SELECT sector, date_key, company_name,
       coalesce(sum(employee_cnt) FILTER (employee_type != '합계'), 0)::BIGINT AS headcount,
       coalesce(sum(employee_cnt) FILTER (employee_type LIKE '%설계사%'), 0)::BIGINT AS agent_cnt,
       CASE WHEN headcount > 0 THEN agent_cnt / headcount END AS agent_share,
       max(employee_cnt) FILTER (employee_type = '합계') AS filed_total, filed_total - headcount AS difference
FROM latest GROUP BY sector, date_key, company_name
"""

ACCOUNT_TREE_CHECK_SQL = f"""
WITH accounts AS (
    FROM {_FINANCE_SQL} WHERE date_key IS NOT NULL AND company_name IS NOT NULL AND account_code IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sector, date_key, company_name, account_code)
),
below AS (
    SELECT sector, date_key, company_name, a.id, a.account_code, a.amount, d.id AS lower_id, d.amount AS lower_amount
    FROM accounts a JOIN accounts d USING (sector, date_key, company_name)
    WHERE starts_with(d.account_code, a.account_code || '.')
)
SELECT sector, date_key, company_name, account_code, amount AS filed_amount, count(*) AS leaf_count,
       coalesce(sum(lower_amount), 0)::BIGINT AS leaf_total, amount - leaf_total AS difference
FROM below b WHERE NOT EXISTS (FROM below c WHERE c.sector = b.sector AND c.id = b.lower_id)
GROUP BY sector, date_key, company_name, account_code, amount
"""

ASSET_RATIO_CHECK_SQL = f"""
WITH lines AS (
    SELECT *, max(amount) FILTER (account_name = '총자산') OVER (PARTITION BY sector, date_key, company_name) AS total
    FROM {_FINANCE_SQL} WHERE date_key IS NOT NULL AND company_name IS NOT NULL
)
SELECT sector, id, date_key, company_name, account_code, amount, total AS total_asset, ratio,
       100 * amount::DOUBLE / total AS expected_ratio
FROM lines
WHERE total > 0 AND abs((ratio * 10000)::HUGEINT * total - amount::HUGEINT * 1000000) > total::HUGEINT * 5000
"""

FIGURE_OUTLIERS_SQL = f"""
WITH lines AS (
    SELECT *, median(amount::DECIMAL(38, 2)) OVER series AS middle, count(*) OVER series AS size FROM {_FINANCE_SQL}
    WHERE company_name IS NOT NULL AND account_code IS NOT NULL AND amount IS NOT NULL
    WINDOW series AS (PARTITION BY sector, company_name, account_code)
),
spread AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY sector, company_name, account_code) AS usual FROM lines
)
SELECT sector, id, date_key, company_name, account_code, amount, middle::DOUBLE AS median_amount,
       usual::DOUBLE AS median_deviation
FROM spread WHERE size >= 6 AND usual > 0 AND abs(amount - middle) > 10 * usual
"""


def _latest_kpi_sql(code: str, alias: str) -> str:
    return rf"""
SELECT sector, company_name, ym, arg_max(value, id) AS {alias}
FROM (
    SELECT *, regexp_replace(kpi_value, '[, %]', '', 'g') AS numeral,
           CASE WHEN regexp_full_match(numeral, '-?[0-9]+(\.[0-9]+)?') THEN numeral::DOUBLE ELSE kpi_amount END AS value
    FROM {filter_to_calendar(union_sectors("kpi"))} WHERE kpi_code = '{code}' AND company_name IS NOT NULL
) WHERE value IS NOT NULL GROUP BY ALL
"""


SOLVENCY_READINGS_SQL = _latest_kpi_sql("K3", "solvency_ratio")

SOLVENCY_RATIO_CHECK_SQL = f"""
SELECT *, 100 * available_capital / required_capital AS expected_ratio
FROM ({_latest_kpi_sql("K1", "available_capital")})
JOIN ({_latest_kpi_sql("K2", "required_capital")}) USING (sector, company_name, ym)
JOIN ({SOLVENCY_READINGS_SQL}) USING (sector, company_name, ym)
WHERE required_capital > 0 AND abs(solvency_ratio - expected_ratio) > 1
"""

SOLVENCY_AS_OF_SQL = f"""
SELECT f.sector, f.company_name, f.ym, solvency_ratio, r.ym AS reading_ym,
       {month_index_sql("f.ym")} - {month_index_sql("r.ym")} AS age_months
FROM (SELECT DISTINCT sector, company_name, ym FROM {filter_to_calendar(_FINANCE_SQL)} WHERE company_name IS NOT NULL) f
ASOF LEFT JOIN ({SOLVENCY_READINGS_SQL}) r ON f.sector = r.sector AND f.company_name = r.company_name AND f.ym >= r.ym
"""

SOLVENCY_BREACH_SPELLS_SQL = f"""
WITH readings AS (
    SELECT *, min(CASE WHEN solvency_ratio >= 150 THEN ym END)
                  OVER (PARTITION BY sector, company_name ORDER BY ym DESC) AS recovered_ym
    FROM ({SOLVENCY_READINGS_SQL})
)
SELECT sector, company_name, min(ym) AS first_ym, max(ym) AS last_ym, count(*) AS reading_count,
       min(solvency_ratio) AS lowest_ratio, recovered_ym
FROM readings WHERE solvency_ratio < 150 GROUP BY ALL
"""

_MOTOR_FACTS_SQL = filter_to_calendar(
    "(FROM fact_auto_contract UNION ALL BY NAME FROM fact_auto_loss)"
)
_SEGMENT_NOT_NULL_SQL = (
    "ins_type IS NOT NULL AND coverage IS NOT NULL AND car_type IS NOT NULL"
)

AUTO_MONTHLY_MART_SQL = f"""
SELECT *, CASE WHEN elapsed_premium > 0 THEN loss_amount / elapsed_premium END AS loss_ratio
FROM (
    SELECT ym, ins_type, coverage, coalesce(sum(join_cnt), 0)::BIGINT AS join_cnt,
           coalesce(sum(elapsed_premium), 0)::BIGINT AS elapsed_premium,
           coalesce(sum(loss_amount), 0)::BIGINT AS loss_amount, coalesce(sum(injury_cnt), 0)::BIGINT AS injury_cnt,
           coalesce(sum(death_cnt), 0)::BIGINT AS death_cnt
    FROM {_MOTOR_FACTS_SQL} GROUP BY ALL
)
"""

AUTO_TRAILING_LOSS_RATIO_SQL = f"""
WITH months AS (
    SELECT ins_type, coverage, car_type, ym, {month_index_sql("ym")} AS month_no,
           coalesce(sum(elapsed_premium), 0) AS premium, coalesce(sum(loss_amount), 0) AS loss
    FROM {_MOTOR_FACTS_SQL} WHERE {_SEGMENT_NOT_NULL_SQL} GROUP BY ALL
)
SELECT ins_type, coverage, car_type, a.ym, sum(b.premium)::BIGINT AS premium_12m, sum(b.loss)::BIGINT AS loss_12m,
       count(*)::INT AS months_present, CASE WHEN premium_12m > 0 THEN loss_12m / premium_12m END AS loss_ratio_12m
FROM months a JOIN months b USING (ins_type, coverage, car_type)
WHERE a.month_no - b.month_no BETWEEN 0 AND 11 GROUP BY ins_type, coverage, car_type, a.ym
"""

AUTO_PREMIUM_CUBE_SQL = f"""
SELECT *, CASE WHEN join_cnt > 0 THEN elapsed_premium / join_cnt END AS premium_per_vehicle
FROM (
    SELECT year, grouping(ins_type, sex, age_group, origin)::INT AS grouping_level, ins_type, sex, age_group, origin,
           coalesce(sum(join_cnt), 0)::BIGINT AS join_cnt, coalesce(sum(elapsed_premium), 0)::BIGINT AS elapsed_premium
    FROM {filter_to_calendar("fact_auto_contract")} GROUP BY year, CUBE (ins_type, sex, age_group, origin)
)
"""

VICTIM_SEVERITY_MIX_SQL = f"""
WITH grades AS (
    SELECT year, quarter, string_split(injury_level, '-')[1] AS grade, coalesce(sum(person_cnt), 0)::BIGINT AS persons,
           coalesce(sum(person_cnt) FILTER (death_injury_type = '사망'), 0)::BIGINT AS deaths,
           coalesce(sum(person_cnt) FILTER (death_injury_type = '부상'), 0)::BIGINT AS injured,
           coalesce(sum(person_cnt) FILTER (is_disabled = 'Y'), 0)::BIGINT AS disabled
    FROM {filter_to_calendar("fact_auto_victim")} GROUP BY ALL
)
SELECT *, CASE WHEN sum(persons) OVER q > 0 THEN persons / sum(persons) OVER q END AS share
FROM grades WINDOW q AS (PARTITION BY year, quarter)
"""

LIFE_PRODUCT_MIX_SQL = f"""
WITH products AS (
    SELECT year, company_name, contract_type_code, sum(quarter_amount)::BIGINT AS new_amount,
           coalesce(sum(quarter_cnt), 0)::BIGINT AS new_contracts
    FROM {filter_to_calendar("fact_life_business")} WHERE company_name IS NOT NULL AND contract_type_code IS NOT NULL
    GROUP BY ALL HAVING new_amount > 0
)
SELECT *, row_number() OVER ranked::INT AS position,
       sum(new_amount) OVER ranked / sum(new_amount) OVER whole AS cumulative_share,
       (sum(new_amount) OVER ranked - new_amount) * 5 < sum(new_amount) OVER whole * 4 AS is_core
FROM products
WINDOW whole AS (PARTITION BY year, company_name),
       ranked AS (PARTITION BY year, company_name ORDER BY new_amount DESC, contract_type_code)
"""

NONLIFE_PEER_RANKING_SQL = f"""
WITH filed AS (
    SELECT ym, ins_type_code, company_name, arg_max(amount, id) AS loss_ratio FROM {filter_to_calendar("fact_nonlife_business")}
    WHERE company_name IS NOT NULL AND ins_type_code IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, median(loss_ratio) OVER peers AS peer_median,
       rank() OVER ranked AS peer_rank, percent_rank() OVER ranked AS peer_percentile
FROM filed
WINDOW peers AS (PARTITION BY ym, ins_type_code), ranked AS (PARTITION BY ym, ins_type_code ORDER BY loss_ratio)
"""

COMPANY_IDENTITY_SQL = f"""{build_fetch_ctes(get_layouts("life", "nonlife"))},
mentions AS MATERIALIZED (
    SELECT item ->> 'fncoNm' AS name, nullif(item ->> 'fncoCd', '') AS code, max(run_at) AS seen
    FROM items WHERE name != '' GROUP BY ALL
),
reaches(company_name, other) AS (
    SELECT name, name FROM mentions
    UNION
    SELECT company_name, b.name FROM reaches JOIN mentions a ON a.name = other JOIN mentions b ON a.code = b.code
)
SELECT company_name, min(name) AS insurer_name, count(DISTINCT name) AS name_count, count(DISTINCT code) AS code_count,
       first(name ORDER BY seen DESC, name) AS latest_name
FROM reaches JOIN mentions ON name = other GROUP BY company_name
"""

APPROX_TOP_CLAIM_MODELS_SQL = f"""
SELECT ym, car_type, sum(greatest(injury_cnt, 0) + greatest(death_cnt, 0))::BIGINT AS claims_estimate,
       sum(claims_estimate) OVER (PARTITION BY ym)::BIGINT AS month_claims
FROM {filter_to_calendar("fact_auto_loss")} WHERE car_type IS NOT NULL
GROUP BY ym, car_type QUALIFY month_claims > 0 AND claims_estimate::HUGEINT * 100 >= month_claims
"""
