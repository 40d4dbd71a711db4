"""Tests for each report against small hand-computed results, covering ties, gaps, nulls and thresholds."""

from calendar import monthrange
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from filingmart.quality import completeness, reconcile
from filingmart.reports import balance_sheets, companies, motor, products, solvency
from tests.support import RUN_AT, make_kpi_item, make_page, make_raw_page, write_tables


def row(ym="202301", company_name="a", **values):
    """Build a fact row dated at month end. If ``ym`` is not six characters long, use it as the date key unchanged."""
    date_key = (
        f"{ym}{monthrange(int(ym[:4]), int(ym[4:]))[1]}" if ym and len(ym) == 6 else ym
    )
    return {"date_key": date_key, "company_name": company_name, **values}


def make_assets_row(ym, amount, name="a", **values):
    return row(ym, name, account_name="총자산", amount=amount, **values)


def make_segment_row(ym, ins_type="t", **values):
    return row(ym, ins_type=ins_type, coverage="c", car_type="m", **values)


def make_kpi_row(ym, value, name="a", code="K3"):
    return row(
        ym,
        name,
        kpi_code=code,
        **{"kpi_value" if isinstance(value, str) else "kpi_amount": value},
    )


@pytest.fixture
def check(spark, tmp_path):
    def count_rounded_rows(rows):
        return Counter(
            tuple(round(x, 9) if isinstance(x, float) else x for x in values)
            for values in rows
        )

    def assert_report_matches(report, tables, expected):
        assert count_rounded_rows(
            report(spark, write_tables(tmp_path, **tables)).collect()
        ) == count_rounded_rows(expected)

    return assert_report_matches


def test_account_tree_check(check):
    line_items = [
        ("A", 1),
        ("A", 100),
        ("A.1", None),
        ("A.1.1", 30),
        ("A.1.2", None),
        ("A.10", 5),
        ("A.2.9", 60),
        (None, 7),
    ]
    check(
        balance_sheets.account_tree_check,
        {
            "fact_life_finance": [
                row(account_code=code, amount=amount) for code, amount in line_items
            ]
        },
        [
            ("life", "20230131", "a", "A", 100, 4, 95, 5),
            ("life", "20230131", "a", "A.1", None, 2, 30, None),
        ],
    )


def test_asset_ratio_check(check):
    line_items = [
        row(amount=50, ratio=ratio and Decimal(ratio))
        for ratio in ("25.5", "25.5001", "24.5", None)
    ]
    totals = [
        make_assets_row("202301", 100),
        make_assets_row("202301", 200),
        make_assets_row("202301", 0, "b", ratio=Decimal(9)),
    ]
    check(
        balance_sheets.asset_ratio_check,
        {"fact_nonlife_finance": line_items + totals},
        [("nonlife", 2, "20230131", "a", None, 50, 200, Decimal("25.5001"), 25.0)],
    )


def test_figure_outliers(check):
    series = {
        "beyond": [9, 10, 11, 12, 13, 27, None],
        "on the limit": [9, 10, 10, 11, 11, 12, 21],
        "too short": [9, 10, 11, 12, 9000],
        "constant": [5, 5, 5, 5, 5, 9000],
    }
    check(
        balance_sheets.figure_outliers,
        {
            "fact_life_finance": [
                row(account_code=code, amount=x)
                for code, amounts in series.items()
                for x in amounts
            ]
        },
        [("life", 6, "20230131", "a", "beyond", 27, 11.5, 1.5)],
    )


def test_company_growth(check):
    filings = [
        ("202201", 100),
        ("20220115", 80),
        ("202202", 150),
        ("202212", 0),
        ("202301", 120),
        ("202303", 60),
    ]
    check(
        companies.company_growth,
        {
            "fact_life_finance": [
                *(make_assets_row(*filing) for filing in filings),
                make_assets_row("20220230", 999),
                make_assets_row("202201", 9, None),
            ]
        },
        [
            ("life", "a", "202201", 100, None, None, 100),
            ("life", "a", "202202", 150, 0.5, None, 150),
            ("life", "a", "202212", 0, None, None, 150),
            ("life", "a", "202301", 120, None, 0.2, 150),
            ("life", "a", "202303", 60, None, None, 150),
        ],
    )


def test_company_quarterly_summary(check):
    headcounts = [("202301", 10), ("202301", 5), ("202302", 20), ("202303", None)]
    check(
        companies.company_quarterly_summary,
        {
            "fact_life_general": [
                row(ym, employee_cnt=count) for ym, count in headcounts
            ],
            "fact_life_finance": [
                make_assets_row("202301", 700),
                row("202303", amount=5),
            ],
            "fact_life_business": [
                row("202301", quarter_cnt=3),
                row("202303", quarter_cnt=4),
                row("202304"),
            ],
            "fact_nonlife_finance": [make_assets_row("202302", 9)],
        },
        [
            ("life", "a", 2023, 1, 3, 17.5, 20, 700, 7),
            ("life", "a", 2023, 2, 1, None, None, None, None),
            ("nonlife", "a", 2023, 1, 1, None, None, 9, None),
        ],
    )


def test_market_concentration(check):
    assets_by_company = {"z": 45, **dict.fromkeys("jihgfedcbaK", 5), "y": 0}
    asset_rows = [
        make_assets_row("202301", assets, name)
        for name, assets in assets_by_company.items()
    ]
    tied_rows = [
        ("life", "202301", rank, name, 5, 0.05, 0.4 + rank / 20, 12, 0.23)
        for rank, name in enumerate("Kabcdefgh", 2)
    ]
    top_row = ("life", "202301", 1, "z", 45, 0.45, 0.45, 12, 0.23)
    check(
        companies.market_concentration,
        {"fact_life_finance": asset_rows},
        [top_row, *tied_rows],
    )


def test_workforce_mix(check):
    headcounts = [
        ("a", "임원", 99),
        ("a", "임원", 10),
        ("a", "전속설계사", 30),
        ("a", "합계", 41),
        ("a", None, 7),
    ]
    headcounts += [("b", "합계", 5), ("c", "임원", None)]
    check(
        companies.workforce_mix,
        {
            "fact_life_general": [
                row("202301", name, employee_type=employee_type, employee_cnt=n)
                for name, employee_type, n in headcounts
            ]
        },
        [
            ("life", "20230131", "a", 40, 30, 0.75, 41, 1),
            ("life", "20230131", "b", 0, 0, None, 5, 5),
            ("life", "20230131", "c", 0, 0, None, None, None),
        ],
    )


def test_auto_monthly_mart(check):
    check(
        motor.auto_monthly_mart,
        {
            "fact_auto_contract": [
                make_segment_row("202301", None, join_cnt=2, elapsed_premium=50)
            ]
            * 2
            + [make_segment_row(None)],
            "fact_auto_loss": [
                make_segment_row("202301", None, loss_amount=25, death_cnt=1),
                make_segment_row("202302", loss_amount=9),
            ],
        },
        [
            ("202301", None, "c", 4, 100, 25, 0, 1, 0.25),
            ("202302", "t", "c", 0, 0, 9, 0, 0, None),
        ],
    )


def test_auto_trailing_loss_ratio(check):
    check(
        motor.auto_trailing_loss_ratio,
        {
            "fact_auto_contract": [
                make_segment_row("202201", elapsed_premium=100),
                make_segment_row("202201", None, elapsed_premium=1),
            ],
            "fact_auto_loss": [
                make_segment_row("202212", loss_amount=40),
                make_segment_row("202301"),
            ],
        },
        [
            ("t", "c", "m", "202201", 100, 0, 1, 0.0),
            ("t", "c", "m", "202212", 100, 40, 2, 0.4),
            ("t", "c", "m", "202301", 0, 40, 2, None),
        ],
    )


def test_auto_premium_cube(check):
    def get_sex_subtotals_and_total(spark, data_dir):
        cube_df = motor.auto_premium_cube(spark, data_dir)
        assert cube_df.count() == 8 * 2 + 8
        return cube_df.filter("grouping_level IN (11, 15)")

    contracts = [
        make_segment_row("202301", sex="f", join_cnt=4, elapsed_premium=10),
        make_segment_row("202302", elapsed_premium=2),
    ]
    check(
        get_sex_subtotals_and_total,
        {"fact_auto_contract": contracts},
        [
            (2023, 11, None, "f", None, None, 4, 10, 2.5),
            (2023, 11, None, None, None, None, 0, 2, None),
            (2023, 15, None, None, None, None, 4, 12, 3.0),
        ],
    )


def test_victim_severity_mix(check):
    victims = [
        ("202301", "1-a", "사망", None, 1),
        ("202303", "1-b-c", "부상", "Y", 5),
        ("202303", None, "기타", "N", 2),
    ]
    columns = ("injury_level", "death_injury_type", "is_disabled", "person_cnt")
    fact_rows = [row(ym, **dict(zip(columns, values))) for ym, *values in victims]
    check(
        motor.victim_severity_mix,
        {"fact_auto_victim": [*fact_rows, row("202304", injury_level="2")]},
        [
            (2023, 1, "1", 6, 1, 5, 5, 0.75),
            (2023, 1, None, 2, 0, 0, 0, 0.25),
            (2023, 2, "2", 0, 0, 0, 0, None),
        ],
    )


def test_life_product_mix(check):
    sales = [
        ("z", 50, 1),
        ("z", 10, None),
        ("b", 20, 2),
        ("B", 20, None),
        ("refunded", -5, 1),
        (None, 99, 1),
    ]
    check(
        products.life_product_mix,
        {
            "fact_life_business": [
                row(contract_type_code=code, quarter_amount=x, quarter_cnt=n)
                for code, x, n in sales
            ]
        },
        [
            (2023, "a", "z", 60, 1, 1, 0.6, True),
            (2023, "a", "B", 20, 0, 2, 0.8, True),
            (2023, "a", "b", 20, 2, 3, 1.0, False),
        ],
    )


def test_nonlife_peer_ranking(check):
    ratios = [("a", "x", 1), ("a", "x", 70), ("a", "x", None), ("a", "y", 5)]
    ratios += [("b", "x", 70), ("c", "x", 75), ("d", "x", 90)]
    check(
        products.nonlife_peer_ranking,
        {
            "fact_nonlife_business": [
                row("202301", name, ins_type_code=code, amount=x)
                for name, code, x in ratios
            ]
        },
        [
            ("202301", "x", "a", 70, 4, 72.5, 1, 0.0),
            ("202301", "x", "b", 70, 4, 72.5, 1, 0.0),
            ("202301", "x", "c", 75, 4, 72.5, 3, 2 / 3),
            ("202301", "x", "d", 90, 4, 72.5, 4, 1.0),
            ("202301", "y", "a", 5, 1, 5.0, 1, 0.0),
        ],
    )


def test_solvency_as_of(check):
    readings = [
        ("202212", "1"),
        ("202212", "1,200.5 %"),
        ("202212", "N/A"),
        ("202304", "99"),
    ]
    check(
        solvency.solvency_as_of,
        {
            "fact_nonlife_kpi": [make_kpi_row(*reading) for reading in readings],
            "fact_nonlife_finance": [
                row("202211"),
                row("202212"),
                row("202303"),
                row("202303"),
            ],
            "fact_life_finance": [row("202303")],
        },
        [
            ("nonlife", "a", "202211", None, None, None),
            ("nonlife", "a", "202212", 1200.5, "202212", 0),
            ("nonlife", "a", "202303", 1200.5, "202212", 3),
            ("life", "a", "202303", None, None, None),
        ],
    )


def test_solvency_breach_spells(check):
    readings = [
        ("202201", 149),
        ("202202", None),
        ("202206", 200),
        ("202206", 120),
        ("202207", 150),
        ("202208", -3),
    ]
    check(
        solvency.solvency_breach_spells,
        {"fact_life_kpi": [make_kpi_row(*reading) for reading in readings]},
        [
            ("life", "a", "202201", "202206", 2, 120.0, "202207"),
            ("life", "a", "202208", "202208", 1, -3.0, None),
        ],
    )


def test_solvency_ratio_check(check):
    def make_filing(name, *values):
        return [
            make_kpi_row("202301", value, name, code)
            for code, value in zip(("K1", "K2", "K3"), values)
        ]

    check(
        solvency.solvency_ratio_check,
        {
            "fact_life_kpi": [
                *make_filing("near", 300, 200, 151),
                *make_filing("off", 300, 200, 148),
                *make_filing("zero", 3, 0, 9),
            ],
            "fact_nonlife_kpi": [
                *make_filing("text", "1,000", "400", "251.5%"),
                *make_filing("partly", "5", "-", "9"),
            ],
        },
        [
            ("life", "off", "202301", 300.0, 200.0, 148.0, 150.0),
            ("nonlife", "text", "202301", 1000.0, 400.0, 251.5, 250.0),
        ],
    )


def test_check_date_reference(check):
    date_keys = [
        "20200101",
        "20301231",
        None,
        "20310101",
        "20310101",
        "20230229",
        "20230131 ",
        "18991231",
    ]
    check(
        completeness.check_date_reference,
        {"fact_life_kpi": [*map(row, date_keys), row("20310101", source_id=2)]},
        [
            ("fact_life_kpi", "20310101", "out_of_range", 3, 2, 4),
            ("fact_life_kpi", "20230229", "not_a_date", 1, 1, 6),
            ("fact_life_kpi", "20230131 ", "not_a_date", 1, 1, 7),
            ("fact_life_kpi", "18991231", "not_a_date", 1, 1, 8),
        ],
    )


def test_reporting_gaps(check):
    filings = [
        *map(row, ["202210", "202211", "202211", "20221232", "20230215", "202304"]),
        row("202212", None),
    ]
    check(
        completeness.reporting_gaps,
        {"fact_life_kpi": filings, "fact_life_general": [row("202212")]},
        [
            ("fact_life_kpi", "a", "202212", "202301", 2),
            ("fact_life_kpi", "a", "202303", "202303", 1),
        ],
    )


def test_snapshot_monitor(check):
    local_march_end = datetime(2023, 3, 31, 14, 59)
    local_may_start = datetime(2023, 4, 30, 15)
    fact_rows = [row("202301", created_at=local_march_end)] * 6 + [
        row("202302", created_at=local_may_start)
    ] * 2
    check(
        completeness.snapshot_monitor,
        {"fact_life_kpi": [*fact_rows, row("202302"), row("202303"), row("202305")]},
        [
            ("fact_life_kpi", 1, "202301", 6, None, False, local_march_end, 2, False),
            ("fact_life_kpi", 1, "202302", 3, 6, False, local_may_start, 3, True),
            ("fact_life_kpi", 1, "202303", 1, 3, True, None, None, None),
            ("fact_life_kpi", 1, "202305", 1, None, False, None, None, None),
        ],
    )


def test_load_reconciliation(check):
    fetched = {1: [5], 2: [5], 3: [5, 5, 6], 4: []}
    stored = [(1, 5), (3, 5), (3, 7), (4, 5), (5, 5)]
    check(
        reconcile.load_reconciliation,
        {
            "feed_pages": [
                make_page(
                    [make_kpi_item("a", x) for x in fetched[source]], source_id=source
                )
                for source in fetched
            ],
            "fact_life_kpi": [
                row("202401", kpi_code="K1", source_id=source, kpi_amount=x)
                for source, x in stored
            ],
        },
        [
            ("fact_life_kpi", 1, "20240131", RUN_AT, 1, 1, 0, 0, "in_step"),
            ("fact_life_kpi", 2, "20240131", RUN_AT, 1, 0, 1, 0, "not_loaded"),
            ("fact_life_kpi", 3, "20240131", RUN_AT, 3, 2, 2, 1, "differs"),
            ("fact_life_kpi", 4, "20240131", RUN_AT, 0, 1, 0, 1, "differs"),
        ],
    )


def test_preload_quality(check):
    pages = [
        make_page([make_kpi_item("slipped", 1)], 2, page_no=page_no)
        for page_no in (1, 2)
    ]
    pages += [
        make_page(
            [make_kpi_item("twice", 1)] * 2
            + [make_kpi_item(None, 1), make_kpi_item("shared", 1)],
            source_id=2,
        )
    ]
    pages += [
        make_page([make_kpi_item("shared", 2)], source_id=3),
        make_page([make_kpi_item("shared", 1)], source_id=4, bas_ym="202402"),
    ]
    check(
        reconcile.preload_quality,
        {"feed_pages": pages},
        [
            (1, "life_kpi", "202401", RUN_AT, 2, 0, 1, 1, 0),
            (2, "life_kpi", "202401", RUN_AT, 4, 1, 2, 0, 1),
            (3, "life_kpi", "202401", RUN_AT, 1, 0, 1, 0, 1),
        ],
    )


def test_source_scorecard(check):
    next_run_at = RUN_AT + timedelta(days=1)
    pages = [
        make_page([]),
        make_raw_page(None, run_at=next_run_at),
        make_page([], bas_ym="202413"),
        make_page([make_kpi_item("a", "?")], bas_ym="202402"),
    ]
    check(
        reconcile.source_scorecard,
        {
            "feed_pages": [
                *pages,
                make_page([make_kpi_item("a", 1)], total=2, source_id=2),
            ]
        },
        [
            (1, "life_kpi", 4, 1, 0, 1, 1, 1, 1, RUN_AT),
            (2, "life_kpi", 1, 0, 1, 0, 0, 0, 1, None),
        ],
    )
