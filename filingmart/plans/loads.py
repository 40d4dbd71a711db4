"""Full loads: rebuild fact tables from the current fetches of every source and month."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingmart.model import feeds
from filingmart.model.specs import Feed
from filingmart.model.tables import FETCH_LOG
from filingmart.operators.merge import replace_by_key
from filingmart.plans.calendar import get_calendar_months
from filingmart.runtime.parallel import Result, map_concurrently, run_concurrently
from filingmart.runtime.scratch import scratch_scope
from filingmart.sources.fetches import StagedFetches, read_fetches
from filingmart.sources.stored import read_pages
from filingmart.sources.warehouse import Table, Warehouse


def log_fetches(warehouse: Warehouse, fetches: StagedFetches) -> Table:
    """Record every fetch in ``fetch_log``. For a rejected fetch, the status holds the rejection reason."""
    return replace_by_key(warehouse.table(FETCH_LOG), fetches.verdicts())


def run_with_fetch_logging(
    warehouse: Warehouse, fetches: StagedFetches, load_fn: Callable[[], Result]
) -> Result:
    """Run ``load_fn`` concurrently with logging the fetch statuses, and return its result."""
    return run_concurrently(
        warehouse.spark, load_fn, lambda: log_fetches(warehouse, fetches)
    )[0]


def rebuild_fact(warehouse: Warehouse, fetches: StagedFetches, feed: Feed) -> Table:
    """Overwrite a feed's table with the items of its current fetches, assigning each a new id and the load time."""
    return warehouse.table(feed.table).replace(fetches.rows(feed))


def load_feeds(
    warehouse: Warehouse, pages: DataFrame, selected_feeds: Sequence[Feed]
) -> dict[Feed, Table]:
    """Validate the fetches in ``pages``, log their statuses and rebuild the table of each selected feed."""
    with scratch_scope():
        fetches = read_fetches(pages, selected_feeds, get_calendar_months(warehouse))
        rebuild = partial(rebuild_fact, warehouse, fetches)
        return run_with_fetch_logging(
            warehouse,
            fetches,
            lambda: map_concurrently(warehouse.spark, selected_feeds, rebuild),
        )


def load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load one feed's saved pages into a new warehouse and return its table without ``id`` and ``created_at``."""
    table = load_feeds(
        Warehouse.fresh(spark), read_pages(spark, data_dir, [feed]), [feed]
    )[feed]
    return table.read().drop("id", "created_at")


def load_auto_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load insured vehicles and earned premium."""
    return load_feed(spark, data_dir, feeds.AUTO_CONTRACT)


def load_auto_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load motor losses and claim counts."""
    return load_feed(spark, data_dir, feeds.AUTO_LOSS)


def load_auto_victim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accident victims by injury grade."""
    return load_feed(spark, data_dir, feeds.AUTO_VICTIM)


def load_life_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load life insurers' staff and agent counts."""
    return load_feed(spark, data_dir, feeds.LIFE_GENERAL)


def load_life_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load life insurers' balance-sheet assets."""
    return load_feed(spark, data_dir, feeds.LIFE_FINANCE)


def load_life_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load life insurers' new contracts."""
    return load_feed(spark, data_dir, feeds.LIFE_BUSINESS)


def load_life_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load life insurers' capital adequacy figures."""
    return load_feed(spark, data_dir, feeds.LIFE_KPI)


def load_nonlife_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-life insurers' staff and agent counts."""
    return load_feed(spark, data_dir, feeds.NONLIFE_GENERAL)


def load_nonlife_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-life insurers' balance-sheet assets."""
    return load_feed(spark, data_dir, feeds.NONLIFE_FINANCE)


def load_nonlife_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-life loss ratios by line of business."""
    return load_feed(spark, data_dir, feeds.NONLIFE_BUSINESS)


def load_nonlife_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-life insurers' capital adequacy values, kept as strings because they mix numbers and free text."""
    return load_feed(spark, data_dir, feeds.NONLIFE_KPI)
