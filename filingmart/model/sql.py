"""DuckDB SQL fragments for the warehouse tables.

Each package has an ``sql`` module with a plain SQL reference implementation of its jobs, and the tests compare the
two outputs. The table layouts are deliberately duplicated here rather than derived from the specs, so that a mistake
in either one causes a mismatch.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class FeedLayout:
    """A feed's text columns (source field and width), numeric columns (source field) and quality rules."""

    feed: str
    title: str | None
    texts: dict[str, tuple[str, int]]
    integers: dict[str, str]
    required: tuple[str, ...]
    key: tuple[str, ...]
    measure: str = "NULL::BIGINT"
    ratio: tuple[str, str] | None = None

    @property
    def table(self) -> str:
        """The name of the fact table."""
        return f"fact_{self.feed}"

    @property
    def text_columns(self) -> list[str]:
        """All text columns of the table, including those not listed in ``texts``."""
        extra_columns = (
            ["title"]
            if "title" in self.key
            else ["kpi_value"] if self.feed == "nonlife_kpi" else []
        )
        return ["date_key", *self.texts, *extra_columns]

    @property
    def number_columns(self) -> list[str]:
        """All numeric columns of the table."""
        return [*self.integers, *(self.ratio or ())[:1]]


def _build_company_layouts(
    sector: str, general: str, finance: str, business: FeedLayout, kpi: str
) -> list[FeedLayout]:
    staff_fields = {**_COMPANY_NAME_FIELDS, "employee_type": ("xcsmPlnpnDcdNm", 50)}
    headcount_fields = {"person_cnt": "xcsmPlnpnCnt", "employee_cnt": "xcsmPlnpnCnt"}
    account_fields = {
        **_COMPANY_NAME_FIELDS,
        "account_code": ("astSmryStfnpsAcitCd", 50),
        "account_name": ("astSmryStfnpsAcitCdNm", 200),
    }
    amount_fields = {"amount": "astSmryStfnpsAcitAmt"}
    ratio_field = ("ratio", "astSmryStfnpsAcitCmpsRto")
    kpi_fields = {
        **_COMPANY_NAME_FIELDS,
        "kpi_code": ("cpaqItemCd", 50),
        "kpi_name": ("cpaqItemCdNm", 200),
    }
    kpi_amount_fields = {"kpi_amount": "cpaqItemAmt"} if sector == "life" else {}
    account_key = ("company_name", "account_code")
    kpi_key = ("company_name", "kpi_code")
    return [
        FeedLayout(
            f"{sector}_general",
            general,
            staff_fields,
            headcount_fields,
            tuple(staff_fields),
            (*staff_fields, "title"),
            "employee_cnt",
        ),
        FeedLayout(
            f"{sector}_finance",
            finance,
            account_fields,
            amount_fields,
            account_key,
            account_key,
            "amount",
            ratio_field,
        ),
        business,
        FeedLayout(
            f"{sector}_kpi",
            kpi,
            kpi_fields,
            kpi_amount_fields,
            kpi_key,
            kpi_key,
            *kpi_amount_fields,
        ),
    ]


_COMPANY_NAME_FIELDS = {"company_name": ("fncoNm", 100)}
_INSURANCE_LINE_FIELDS = {"ins_type": ("insTypeNm", 50), "coverage": ("covgNm", 50)}
_CAR_TYPE_FIELDS = {"car_type": ("carTypeNm", 20)}
_INSURED_FIELDS = {
    **_INSURANCE_LINE_FIELDS,
    "sex": ("sexNm", 10),
    "age_group": ("ageNm", 20),
    "origin": ("domesticImportNm", 20),
    **_CAR_TYPE_FIELDS,
}
_VICTIM_FIELDS = {
    "death_injury_type": ("dthInjrTypeNm", 10),
    "is_disabled": ("dablYn", 1),
    "injury_level": ("injrGrdNm", 10),
    "disability_level": ("dablGrdNm", 10),
}

LAYOUTS = [
    FeedLayout(
        "auto_contract",
        None,
        _INSURED_FIELDS,
        {"join_cnt": "joinCnt", "elapsed_premium": "elpsPrm"},
        required=tuple(_INSURANCE_LINE_FIELDS),
        key=tuple(_INSURED_FIELDS),
        measure="elapsed_premium",
    ),
    FeedLayout(
        "auto_loss",
        None,
        _INSURANCE_LINE_FIELDS | _CAR_TYPE_FIELDS,
        {"loss_amount": "lossAmt", "injury_cnt": "injrCnt", "death_cnt": "deathCnt"},
        required=(*_INSURANCE_LINE_FIELDS, "car_type"),
        key=(*_INSURANCE_LINE_FIELDS, "car_type"),
        measure="loss_amount",
    ),
    FeedLayout(
        "auto_victim",
        None,
        _VICTIM_FIELDS,
        {"person_cnt": "personCnt"},
        required=("death_injury_type", "injury_level"),
        key=tuple(_VICTIM_FIELDS),
        measure="person_cnt",
    ),
    *_build_company_layouts(
        "life",
        general="생보_일반현황_임직원 및 설계사 현황",
        finance="생보_재무현황_요약재무상태표(자산-전체)",
        business=FeedLayout(
            "life_business",
            "생보_주요영업활동_신계약",
            {
                **_COMPANY_NAME_FIELDS,
                "contract_type_code": ("spacsbDcd", 50),
                "contract_type_name": ("spacsbDcdNm", 200),
            },
            {
                "quarter_amount": "spacsbClsfThqrAmt",
                "quarter_cnt": "spacsbClsfThqrCcnt",
            },
            required=("company_name", "contract_type_code"),
            key=("company_name", "contract_type_code"),
            measure="quarter_cnt",
        ),
        kpi="생보_주요경영지표_자본적정성",
    ),
    *_build_company_layouts(
        "nonlife",
        general="손보_일반현황_임직원및설계사현황",
        finance="손보_재무현황_요약재무상태표(자산-전체)",
        business=FeedLayout(
            "nonlife_business",
            "손보_주요영업활동_보험종류별 경과손해율",
            {
                **_COMPANY_NAME_FIELDS,
                "ins_type_code": ("isuKindElpsLosRatDcd", 50),
                "ins_type_name": ("isuKindElpsLosRatDcdNm", 200),
            },
            {"amount": "isuKindElpsLosRatClsfAmt"},
            required=("company_name", "ins_type_code"),
            key=("company_name", "ins_type_code"),
            measure="amount",
        ),
        kpi="손보_주요경영지표_자본적정성",
    ),
]

COMPLAINTS_LAYOUT = FeedLayout(
    "complaints",
    "공통_민원접수현황",
    {**_COMPANY_NAME_FIELDS, "complaint_kind": ("cmplKindNm", 20)},
    {"complaint_cnt": "cmplCnt"},
    required=(),
    key=(),
    ratio=("upheld_ratio", "cmplAcptRto"),
)


def get_layouts(*prefixes: str) -> list[FeedLayout]:
    """Return the layouts whose feed name starts with one of ``prefixes``."""
    return [layout for layout in LAYOUTS if layout.feed.startswith(prefixes)]


def union_per_table(
    build_select: Callable[[FeedLayout], str], layouts: Iterable[FeedLayout] = LAYOUTS
) -> str:
    """Build one SELECT per table and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(f"({build_select(layout)})" for layout in layouts)


def union_sectors(subject: str) -> str:
    """Return a subquery that unions the life and non-life tables for ``subject`` and adds a ``sector`` column."""
    return f"""(SELECT 'life' AS sector, * FROM fact_life_{subject}
        UNION ALL BY NAME SELECT 'nonlife' AS sector, * FROM fact_nonlife_{subject})"""


def month_index_sql(year_month: str) -> str:
    """Return a SQL expression that converts a YYYYMM value to a sequential month index."""
    return f"(try_cast({year_month}[1:4] AS INT) * 12 + try_cast({year_month}[5:6] AS INT))"


PARSED_DATE = "CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN try_strptime(date_key, '%Y%m%d')::DATE END"
IS_IN_CALENDAR = f"coalesce(year({PARSED_DATE}) BETWEEN 2020 AND 2030, false)"


def filter_to_calendar(relation: str) -> str:
    """Return a subquery that filters ``relation`` to the calendar range and adds ``ym``, ``year`` and ``quarter``."""
    period_columns = f"date_key[1:6] AS ym, year({PARSED_DATE})::INT AS year, quarter({PARSED_DATE})::INT AS quarter"
    return f"(SELECT *, {period_columns} FROM {relation} WHERE {IS_IN_CALENDAR})"


def union_fact_tables(layouts: Iterable[FeedLayout] = LAYOUTS) -> str:
    """Return a subquery that unions the fact tables' common columns and adds ``table_name`` and ``measure``."""
    common_columns = "id, source_id, date_key, created_at"
    union_sql = union_per_table(
        lambda t: f"SELECT '{t.table}' AS table_name, {common_columns}, {t.measure} AS measure FROM {t.table}",
        layouts,
    )
    return f"({union_sql})"
