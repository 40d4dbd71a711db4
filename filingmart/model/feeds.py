"""Definitions of the eleven feeds provided by the statistics service.

Titles, operations, parameter names and field names are defined by the service and must match exactly, including spaces.
"""

from filingmart.model.specs import (
    Feed,
    MappedColumn,
    decimal,
    derived,
    free_text,
    integer,
    text,
)

AUTO_CONTRACT = Feed(
    "auto_contract",
    columns=(
        text("ins_type", "insTypeNm", 50),
        text("coverage", "covgNm", 50),
        text("sex", "sexNm", 10),
        text("age_group", "ageNm", 20),
        text("origin", "domesticImportNm", 20),
        text("car_type", "carTypeNm", 20),
        integer("join_cnt", "joinCnt"),
        integer("elapsed_premium", "elpsPrm"),
    ),
    required=("ins_type", "coverage"),
    key=("ins_type", "coverage", "sex", "age_group", "origin", "car_type"),
    measure="elapsed_premium",
    operation="GetFPAtmbInsujoinInfoService/getContractInfo",
    month_param="likeIsuCmpyOfrYm",
)

AUTO_LOSS = Feed(
    "auto_loss",
    columns=(
        text("ins_type", "insTypeNm", 50),
        text("coverage", "covgNm", 50),
        text("car_type", "carTypeNm", 20),
        integer("loss_amount", "lossAmt"),
        integer("injury_cnt", "injrCnt"),
        integer("death_cnt", "deathCnt"),
    ),
    required=("ins_type", "coverage", "car_type"),
    key=("ins_type", "coverage", "car_type"),
    measure="loss_amount",
    operation="GetFPAtmbInsujoinInfoService/getLosCircumstance",
    month_param="likeIsuCmpyOfrYm",
)

AUTO_VICTIM = Feed(
    "auto_victim",
    columns=(
        text("death_injury_type", "dthInjrTypeNm", 10),
        text("is_disabled", "dablYn", 1),
        text("injury_level", "injrGrdNm", 10),
        text("disability_level", "dablGrdNm", 10),
        integer("person_cnt", "personCnt"),
    ),
    required=("death_injury_type", "injury_level"),
    key=("death_injury_type", "is_disabled", "injury_level", "disability_level"),
    measure="person_cnt",
    operation="GetFPAtmbInsujoinInfoService/getVictimInfo",
    month_param="likeAtmbAcdnCnlsYm",
)


def _make_staff_feed(name: str, title: str, operation: str) -> Feed:
    columns = (
        text("company_name", "fncoNm", 100),
        derived("title", "string", f"'{title}'", 200),
        text("employee_type", "xcsmPlnpnDcdNm", 50),
        integer("person_cnt", "xcsmPlnpnCnt"),
        integer("employee_cnt", "xcsmPlnpnCnt"),
    )
    return Feed(
        name,
        columns,
        title,
        required=("company_name", "employee_type"),
        key=("company_name", "title", "employee_type"),
        measure="employee_cnt",
        operation=operation,
    )


def _make_asset_feed(name: str, title: str, operation: str) -> Feed:
    columns = (
        text("company_name", "fncoNm", 100),
        text("account_code", "astSmryStfnpsAcitCd", 50),
        text("account_name", "astSmryStfnpsAcitCdNm", 200),
        integer("amount", "astSmryStfnpsAcitAmt"),
        decimal("ratio", "astSmryStfnpsAcitCmpsRto"),
    )
    key_columns = ("company_name", "account_code")
    return Feed(
        name,
        columns,
        title,
        required=key_columns,
        key=key_columns,
        measure="amount",
        operation=operation,
    )


def _make_capital_feed(
    name: str, title: str, operation: str, value: MappedColumn
) -> Feed:
    columns = (
        text("company_name", "fncoNm", 100),
        text("kpi_code", "cpaqItemCd", 50),
        text("kpi_name", "cpaqItemCdNm", 200),
        value,
    )
    key_columns = ("company_name", "kpi_code")
    measure = value.name if value.is_number else None
    return Feed(
        name,
        columns,
        title,
        required=key_columns,
        key=key_columns,
        measure=measure,
        operation=operation,
    )


LIFE_GENERAL = _make_staff_feed(
    "life_general",
    title="생보_일반현황_임직원 및 설계사 현황",
    operation="GetLifeInsuCompInfoService/getLifeInsuCompGeneInfo",
)

LIFE_FINANCE = _make_asset_feed(
    "life_finance",
    title="생보_재무현황_요약재무상태표(자산-전체)",
    operation="GetLifeInsuCompInfoService/getLifeInsuCompFinaInfo",
)

LIFE_BUSINESS = Feed(
    "life_business",
    title="생보_주요영업활동_신계약",
    columns=(
        text("company_name", "fncoNm", 100),
        text("contract_type_code", "spacsbDcd", 50),
        text("contract_type_name", "spacsbDcdNm", 200),
        integer("quarter_amount", "spacsbClsfThqrAmt"),
        integer("quarter_cnt", "spacsbClsfThqrCcnt"),
    ),
    required=("company_name", "contract_type_code"),
    key=("company_name", "contract_type_code"),
    measure="quarter_cnt",
    operation="GetLifeInsuCompInfoService/getLifeInsuCompMajoBusiActi",
)

LIFE_KPI = _make_capital_feed(
    "life_kpi",
    title="생보_주요경영지표_자본적정성",
    operation="GetLifeInsuCompInfoService/getLifeInsuCompKeyManaIndi",
    value=integer("kpi_amount", "cpaqItemAmt"),
)

NONLIFE_GENERAL = _make_staff_feed(
    "nonlife_general",
    title="손보_일반현황_임직원및설계사현황",
    operation="GetNonlInsuCompInfoService/getNonlInsuCompGeneInfo",
)

NONLIFE_FINANCE = _make_asset_feed(
    "nonlife_finance",
    title="손보_재무현황_요약재무상태표(자산-전체)",
    operation="GetNonlInsuCompInfoService/getNonlInsuCompFinaInfo",
)

NONLIFE_BUSINESS = Feed(
    "nonlife_business",
    title="손보_주요영업활동_보험종류별 경과손해율",
    columns=(
        text("company_name", "fncoNm", 100),
        text("ins_type_code", "isuKindElpsLosRatDcd", 50),
        text("ins_type_name", "isuKindElpsLosRatDcdNm", 200),
        integer("amount", "isuKindElpsLosRatClsfAmt"),
    ),
    required=("company_name", "ins_type_code"),
    key=("company_name", "ins_type_code"),
    measure="amount",
    operation="GetNonlInsuCompInfoService/getNonlInsuCompMajoBusiActi",
)

NONLIFE_KPI = _make_capital_feed(
    "nonlife_kpi",
    title="손보_주요경영지표_자본적정성",
    operation="GetNonlInsuCompInfoService/getNonlInsuCompKeyManaIndi",
    value=free_text("kpi_value", "cpaqItemValCtt"),
)

AUTO_FEEDS = (AUTO_CONTRACT, AUTO_LOSS, AUTO_VICTIM)
LIFE_FEEDS = (LIFE_GENERAL, LIFE_FINANCE, LIFE_BUSINESS, LIFE_KPI)
NONLIFE_FEEDS = (NONLIFE_GENERAL, NONLIFE_FINANCE, NONLIFE_BUSINESS, NONLIFE_KPI)
COMPANY_FEEDS = LIFE_FEEDS + NONLIFE_FEEDS
FEEDS = AUTO_FEEDS + COMPANY_FEEDS
