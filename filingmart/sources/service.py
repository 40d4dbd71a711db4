"""The paginated statistics service as a Spark source.

A fetch's page count is only known once its last page arrives, so pages are requested in rounds: first page 1 of every
fetch, then the further pages implied by the reported counts, at most doubling a fetch's pages per round. Even if the
counts are wrong, a fetch therefore sends fewer than twice the requests it needs.
Requests and responses are DataFrames throughout, which distributes even a single long fetch over many tasks. They use
sort-merge joins, since a broadcast join would send the same table through the driver again in every round.

The service key is added inside the task that sends the request. It never appears in a DataFrame, plan or error message.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from filingmart.functions.text import decode
from filingmart.model.specs import Feed
from filingmart.model.tables import FEED_PAGES, FETCH_KEY, PAGE_KEY
from filingmart.operators.joins import lookup_join, union_all
from filingmart.operators.merge import insert_if_absent
from filingmart.runtime.scratch import materialize, materialize_with_metrics
from filingmart.sources import http
from filingmart.sources.pages import summarize_pages, trace_pagination
from filingmart.sources.warehouse import Warehouse

PAGE_SIZE = 500

_MAX_PAGE_NO = 2**31 - 1
_RESPONSE_COLUMNS = (*PAGE_KEY, "answered", "item_count", "total_count")


@dataclass(frozen=True)
class ServiceSettings:
    """Connection settings for the statistics service.

    A feed's URL is its entry in ``feed_endpoints``, falling back to ``endpoint`` followed by its operation. Either may
    contain the placeholders ``{source_id}`` and ``{endpoint}``, the latter filled from the source list.
    ``connections`` limits the number of concurrent requests.
    """

    endpoint: str
    service_key: str = field(repr=False)
    feed_endpoints: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 30
    retry_pauses: Sequence[float] = (1, 5)
    connections: int = 16

    def __post_init__(self):
        for name in ("endpoint", "service_key"):
            if not getattr(self, name):
                raise ValueError(f"the statistics service needs the setting {name}")

    def address(self, feed: Feed) -> str:
        """Return the feed's URL without query parameters."""
        return (
            self.feed_endpoints.get(feed.name)
            or f"{self.endpoint.rstrip('/')}/{feed.operation or feed.name}"
        )


class PageService(Protocol):
    """Interface for serving page requests for ``feeds``."""

    settings: ServiceSettings
    feeds: Sequence[Feed]

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request with the page key, ``answered``, ``item_count`` and ``total_count``."""


@dataclass(frozen=True)
class LiveService:
    """Sends requests from the executors and stores each response in the warehouse's ``feed_pages`` table."""

    settings: ServiceSettings
    feeds: Sequence[Feed]
    warehouse: Warehouse
    transport: Callable[[str, float], str] = http.get_text

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch the pages. Responses are materialised before use, so executor loss does not repeat the requests."""
        settings = self.settings
        client = http.ApiClient(
            settings.service_key,
            settings.timeout_seconds,
            settings.retry_pauses,
            self.transport,
        )
        # Pickle the client by value so that executors do not need this package installed.
        cloudpickle.register_pickle_by_value(http)

        def send_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for index, request in enumerate(batch.itertuples()):
                    payload = client.get(request.address, request.parameters)
                    now = pd.Timestamp.now("UTC").tz_localize(None)
                    yield batch.iloc[[index]][list(PAGE_KEY)].assign(
                        received_at=now, payload=payload
                    )

        fetched_df = requests.repartition(settings.connections, *PAGE_KEY).mapInPandas(
            send_requests, FEED_PAGES.ddl
        )
        responses = materialize(fetched_df)
        insert_if_absent(self.warehouse.table(FEED_PAGES), responses)
        return summarize_pages(responses, self.feeds).withColumn("answered", lit(True))


class RecordedService:
    """Replays saved pages without network access. Payloads are parsed once, regardless of the number of rounds."""

    def __init__(
        self, settings: ServiceSettings, feeds: Sequence[Feed], pages: DataFrame
    ):
        self.settings = settings
        self.feeds = feeds
        self._recorded = materialize(summarize_pages(pages, feeds))

    def fetches(self) -> DataFrame:
        """Return the distinct keys of the recorded fetches."""
        return self._recorded.select(*FETCH_KEY).distinct()

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up the recorded page that matches each request's parameters."""
        requested_pages = requests.withColumns(
            {
                "bas_ym": expr("parameters[month_param]"),
                "page_no": expr("int(parameters['pageNo'])"),
            }
        )
        joined_df = lookup_join(
            requested_pages.select(*PAGE_KEY), self._recorded.hint("merge"), PAGE_KEY
        )
        return joined_df.withColumn("answered", expr("received_at IS NOT NULL"))


def build_page_requests(
    page_keys: DataFrame, feeds: Sequence[Feed], settings: ServiceSettings
) -> DataFrame:
    """Add each page's request ``address`` and ``parameters``, along with its ``month_param`` and ``title_param``."""

    def build_request_spec(feed: Feed) -> dict:
        base_params = {
            "numOfRows": str(PAGE_SIZE),
            "resultType": "json",
            feed.month_param: "{bas_ym}",
        }
        title_params = {"title": feed.title_param} if feed.title_param else {}
        template = base_params | title_params | dict(feed.extra_params)
        return {
            "address": settings.address(feed),
            "month_param": feed.month_param,
            "template": template,
        }

    spec_type = "struct<address:string,month_param:string,template:map<string,string>>"
    request_spec = decode(
        col("dataset"),
        {feed.name: build_request_spec(feed) for feed in feeds},
        spec_type,
    )
    rendered_params = "transform_values(_form.template, (name, value) -> replace(value, '{bas_ym}', bas_ym))"
    address = (
        "replace(_form.address, '{endpoint}', endpoint)"
        if "endpoint" in page_keys.columns
        else "_form.address"
    )
    return page_keys.withColumn("_form", request_spec).selectExpr(
        *page_keys.columns,
        f"replace({address}, '{{source_id}}', string(source_id)) AS address",
        f"map_concat(map('pageNo', string(page_no)), {rendered_params}) AS parameters",
        "_form.month_param AS month_param",
        "_form.template['title'] AS title_param",
    )


def paginate_fetches(service: PageService, fetches: DataFrame) -> DataFrame:
    """Request pages until every fetch has ended, and return a log with one row per request.

    ``fetches`` may include an ``endpoint`` column. Each row's ``outcome`` is ``more``, the reason its fetch ended
    (``missing``, ``broken``, ``empty`` or ``total_reached``), or ``surplus`` for an unneeded page that was requested
    in the same round as the last page.
    """
    fetches = materialize(fetches)
    next_pages = fetches.withColumn("page_no", lit(1))
    finished_dfs, pending_dfs, max_pages = [], [], 1
    while True:
        responses = service.answer(
            build_page_requests(next_pages, service.feeds, service.settings)
        )
        traced_df, metrics = materialize_with_metrics(
            trace_pagination(
                union_all([*pending_dfs, responses.select(*_RESPONSE_COLUMNS)]),
                at_most=max_pages,
            ),
            waiting=expr("count_if(state = 'waiting')"),
        )
        finished_dfs.append(traced_df.where("state != 'waiting'"))
        if not metrics["waiting"]:
            return _build_request_log(
                build_page_requests(
                    union_all(finished_dfs), service.feeds, service.settings
                )
            )
        waiting_df = traced_df.where("state = 'waiting'")
        pending_dfs = [waiting_df.select(*_RESPONSE_COLUMNS)]
        max_pages = max_pages * 2
        next_pages = lookup_join(
            _plan_next_pages(waiting_df), fetches.hint("merge"), FETCH_KEY
        )


def _plan_next_pages(waiting_df: DataFrame) -> DataFrame:
    """Return the next pages to request, doubling each fetch's page count unless an unchanged total implies fewer."""
    progress_df = waiting_df.groupBy(*FETCH_KEY).agg(
        expr("bigint(max(page_no)) AS pages"),
        expr(
            "if(min(total_count) = max(total_count), max(total_count) / max(running_count), 2) AS growth"
        ),
    )
    target_page_no = (
        f"greatest(ceil(least(pages * least(growth, 2), {_MAX_PAGE_NO})), pages + 1)"
    )
    return progress_df.selectExpr(
        *FETCH_KEY,
        f"{target_page_no} AS goal",
        f"explode(sequence(pages + 1, {target_page_no}, 1000)) AS start",
    ).selectExpr(
        *FETCH_KEY,
        "explode(sequence(int(start), int(least(start + 999, goal)))) AS page_no",
    )


def _build_request_log(requests: DataFrame) -> DataFrame:
    outcome = """CASE
        WHEN NOT needed THEN 'surplus'
        WHEN NOT answered THEN 'missing'
        WHEN item_count IS NULL THEN 'broken'
        WHEN item_count = 0 THEN 'empty'
        WHEN running_count >= total_count THEN 'total_reached'
        ELSE 'more'
    END"""
    return requests.selectExpr(
        *PAGE_KEY,
        "month_param",
        "title_param",
        "item_count",
        "if(item_count IS NOT NULL, running_count, NULL) AS running_count",
        f"{outcome} AS outcome",
    )
