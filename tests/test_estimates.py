"""Tests for results that SQL cannot reproduce exactly, checked against error bounds or a brute-force reference."""

import bisect
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from filingmart.model.sql import (
    union_fact_tables,
    union_sectors,
    filter_to_calendar,
    union_per_table,
    get_layouts,
)
from filingmart.plans.dimensions import dim_company_merge, dim_type_merge
from filingmart.plans.sql import COMPANY_MEMBERS_SQL, PRODUCT_MEMBERS_SQL
from filingmart.quality.profile import audit_sample
from filingmart.reports.estimates import (
    QUANTILES,
    approx_account_quantiles,
    approx_distinct_rollup,
)
from filingmart.reports.names import company_name_variants
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, query_duckdb, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, sql):
    """Run ``sql`` in DuckDB and return the sorted values of the last column, grouped by the other columns."""
    groups = defaultdict(list)
    for row in query_duckdb(data_dir, sql).to_pylist():
        *key, value = row.values()
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT scope, period, count(*) AS size, count(DISTINCT company_name) AS companies,
                   count(DISTINCT (company_name, account_code)) AS lines
            FROM {filter_to_calendar(union_sectors("finance"))},
                 unnest([sector, 'all']) AS scopes(scope), unnest([ym, ym[1:4], 'all']) AS periods(period)
            WHERE company_name IS NOT NULL AND account_code IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    for row, expected in zip(
        sorted(approx_distinct_rollup(spark, data_dir).collect()),
        exact_counts.to_pylist(),
        strict=True,
    ):
        assert row[:3] == (expected["scope"], expected["period"], expected["size"])
        assert row[3:] == pytest.approx(
            (expected["companies"], expected["lines"]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = query_grouped_values(
        data_dir,
        f"""SELECT sector, year, array_to_string(string_split(account_code, '.')[1:2], '.') AS account_group, amount
            FROM {filter_to_calendar(union_sectors("finance"))} WHERE account_code IS NOT NULL AND amount IS NOT NULL""",
    )
    estimates = approx_account_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        amounts = groups[row[:3]]
        assert (row.value_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for name, fraction in QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            tolerance = 0.005 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(amounts) <= max_rank + tolerance
            )


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    strata = query_grouped_values(
        data_dir,
        f"SELECT table_name, ym, id FROM {filter_to_calendar(union_fact_tables())}",
    )
    sampled_rows = audit_sample(spark, data_dir).collect()
    expected_keys = [
        (*stratum, index + 1)
        for stratum, ids in strata.items()
        for index in range(min(len(ids), 20))
    ]
    assert sorted(row[:3] for row in sampled_rows) == sorted(expected_keys)
    assert len({(row.table_name, row.id) for row in sampled_rows}) == len(sampled_rows)
    for row in sampled_rows:
        stratum_size = len(strata[row[:2]])
        assert (row.stratum_rows, row.weight) == (
            stratum_size,
            stratum_size / min(stratum_size, 20),
        )
    ranks = [
        (strata[row[:2]].index(row.id) + 0.5) / row.stratum_rows for row in sampled_rows
    ]
    assert sum(ranks) / len(ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(ranks))
    )


def test_audit_sample_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    assert sorted(audit_sample(spark, reversed_dir).collect()) == sorted(
        audit_sample(spark, awkward_dir).collect()
    )


def test_name_variants_match_brute_force(spark, data_dir):
    company_names_sql = union_per_table(
        lambda t: f"SELECT company_name FROM {t.table}", get_layouts("life", "nonlife")
    )
    counts = Counter(
        query_duckdb(data_dir, company_names_sql).column(0).drop_null().to_pylist()
    )
    variants_by_key = defaultdict(list)
    for name in counts:
        normalized = regex.sub(
            r"\p{White_Space}", "", unicodedata.normalize("NFKC", name)
        ).replace("(주)", "")
        variants_by_key[normalized.encode().lower().decode()].append(name)
    assert sorted(
        map(tuple, company_name_variants(spark, data_dir).collect())
    ) == sorted(
        (
            name,
            key,
            counts[name],
            len(names),
            min(names, key=lambda variant: (-counts[variant], variant)),
        )
        for key, names in variants_by_key.items()
        for name in names
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [(dim_company_merge, COMPANY_MEMBERS_SQL), (dim_type_merge, PRODUCT_MEMBERS_SQL)],
    ids=["company", "product"],
)
def test_dimensions_have_expected_members_and_increasing_surrogate_keys(
    spark, data_dir, job, sql
):
    dimension_df = job(spark, data_dir)
    assert_matches_sql(dimension_df.drop(dimension_df.columns[0]), data_dir, sql)
    ids = [
        row[0]
        for row in dimension_df.orderBy(
            "added_in_run", dimension_df.columns[0]
        ).collect()
    ]
    assert ids == sorted(set(ids))
    assert ids[0] > 0
