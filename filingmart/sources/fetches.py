"""Parse saved pages into validated fetches and their items.

A *fetch* is one pass through the pages of one feed, source and month. It is

* *complete* if none of its required pages is missing or broken (malformed),
* *accepted* if it is complete, its month is in the calendar and none of its items has an invalid value, and
* *current* if it is the latest accepted fetch for its feed, source and month, even if it has no items.

Payloads are parsed once, in the task that reads them. Items are staged as flat Parquet rows, and fetch statuses are
computed from one narrow row per page. Items are then joined to their page on an id that is unique per saved copy,
so no source, fetch or heavily duplicated page can skew the join. For that join the pages are packed into a bitmap
index with one row per 64 consecutive ids. Tasks hold only the index, or one partition of it, and stream the items.

Staged rows are partitioned by ``kind`` so that each step can prune the rows it does not need: ``page`` (one row per
saved copy), ``bad`` (invalid items) and ``sound`` (valid items). Only valid items are also partitioned by feed,
which limits the number of open files.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from filingmart.functions.dates import (
    is_month_in_calendar,
    is_valid_month,
    month_end_key,
)
from filingmart.functions.json_text import deduplicate_map_keys
from filingmart.functions.text import is_in_set
from filingmart.model.specs import Feed
from filingmart.model.tables import FEED_MONTH_KEY, FETCH_KEY, PAGE_KEY
from filingmart.operators.groups import Groups, apply_per_group
from filingmart.runtime.parallel import tune_for_key_count
from filingmart.runtime.scratch import materialize_with_metrics
from filingmart.sources.items import clean_items, select_feed_columns
from filingmart.sources.pages import TEXT_ITEM_TYPE, parse_pages, trace_pagination

BROADCAST_INDEX_BYTES_SETTING = "spark.filingmart.broadcastIndexBytes"
# Enough for over ten million pages. A larger index uses a shuffle hash join, at the cost of shuffling the items.
DEFAULT_BROADCAST_INDEX_BYTES = 128 << 20

_BITMAP_BLOCK_EXPR = "shiftright(copy_id, 6)"
_BITMAP_MASK_EXPR = "shiftleft(1L, int(copy_id & 63))"


class FetchFilter(Enum):
    """SQL predicates on page rows that select fetches by state or status."""

    COMPLETE = "state = 'complete'"
    ACCEPTED = "status IN ('current', 'superseded')"
    CURRENT = "status = 'current'"


@dataclass(frozen=True)
class StagedFetches:
    """The result of :func:`read_fetches`: the staged rows, and one row per distinct page with its fetch's status.

    ``current_dates`` maps each feed name to the date keys that have a current fetch, and is bounded by the calendar.
    ``index_bytes`` is the estimated memory size of an index of all pages, and ``item_count`` is their total item count.
    """

    feeds: Sequence[Feed]
    staged: DataFrame
    pages: DataFrame
    current_dates: Mapping[str, Collection[str]]
    index_bytes: int
    item_count: int

    @classmethod
    def of(
        cls,
        feeds: Sequence[Feed],
        staged_df: DataFrame,
        status_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Materialise the pages in ``status_df``, collecting ``current_dates`` and both sizes in the same pass."""
        current_dates_agg = expr(
            f"collect_set(if({FetchFilter.CURRENT.value}, struct(dataset, date_key), NULL))"
        )
        index_bytes = expr(
            f"100 * approx_count_distinct({_BITMAP_BLOCK_EXPR}) + 8 * count(*)"
        )
        pages, metrics = materialize_with_metrics(
            status_df,
            partition_by,
            current=current_dates_agg,
            index_bytes=index_bytes,
            items=F.sum("item_count"),
        )
        current_dates: dict[str, set[str]] = {}
        for dataset, date_key in metrics["current"]:
            current_dates.setdefault(dataset, set()).add(date_key)
        return cls(
            feeds,
            staged_df,
            pages,
            current_dates,
            metrics["index_bytes"],
            metrics["items"] or 0,
        )

    def verdicts(self) -> DataFrame:
        """Return one row per fetch, with its status and its page and item counts.

        ``status`` is ``current``, ``superseded`` or the rejection reason: ``bad_month``, ``missing_page``,
        ``broken_page`` or ``bad_value``.
        """
        return self.pages.groupBy(*FETCH_KEY, "status").agg(
            expr("count(*) AS pages_saved"),
            expr("sum(copies - 1) AS page_copies"),
            expr(
                "sum(if(needed AND state = 'complete' AND status != 'bad_month', item_count, NULL)) AS item_count"
            ),
        )

    def keys(
        self, fetch_filter: FetchFilter = FetchFilter.CURRENT, feed: Feed | None = None
    ) -> DataFrame:
        """Return the key and month ``date_key`` of each fetch matching ``fetch_filter``, including empty fetches."""
        first_pages = self.pages.filter(f"page_no = 1 AND {fetch_filter.value}").select(
            *FETCH_KEY, "date_key"
        )
        return first_pages.filter(col("dataset") == feed.name) if feed else first_pages

    def items(self, fetch_filter: FetchFilter, feed: Feed | None = None) -> DataFrame:
        """Return the staged items of fetches matching ``fetch_filter``, numbered within each fetch by ``item_no``."""
        feed_filter = col("dataset") == feed.name if feed else lit(True)
        selected_pages = self.pages.filter(feed_filter).filter(
            f"needed AND item_count > 0 AND {fetch_filter.value}"
        )
        is_valid = col("sound_feed") == feed.name if feed else col("kind") == "sound"
        # An accepted fetch has no invalid items on its required pages.
        partition_filter = (
            is_valid | (col("kind") == "bad")
            if fetch_filter is FetchFilter.COMPLETE
            else is_valid
        )
        items = self.staged.filter(partition_filter & feed_filter).drop(
            "kind", "sound_feed"
        )
        joined_df = items.withColumn("block", expr(_BITMAP_BLOCK_EXPR)).join(
            self._index(selected_pages), "block"
        )
        page_offset = "bit_count(members & ~shiftleft(-1L, int(copy_id & 63)))"
        return joined_df.filter(f"(members & {_BITMAP_MASK_EXPR}) != 0").selectExpr(
            "* EXCEPT (block, members, copy_id, items_before, position, item_count, total_count)",
            f"get(items_before, {page_offset}) + position AS item_no",
        )

    def rows(
        self, feed: Feed, fetch_filter: FetchFilter = FetchFilter.CURRENT
    ) -> DataFrame:
        """Return a feed's items as fact table rows, along with their page key and ``item_no``."""
        return select_feed_columns(
            self.items(fetch_filter, feed), feed, *PAGE_KEY, "item_no", "date_key"
        )

    def broken_copies(self) -> DataFrame:
        """Return the original saved rows with a malformed payload. These are only staged with ``keep_broken``."""
        return self.staged.filter("kind = 'page' AND item_count IS NULL").select(
            *PAGE_KEY, "saved.*"
        )

    def _index(self, pages: DataFrame) -> DataFrame:
        """Build the index: per ``block`` of ids, a ``members`` bitmap of pages and their ``items_before`` in order."""
        index = pages.groupBy(expr(f"{_BITMAP_BLOCK_EXPR} AS block")).agg(
            expr(f"bit_or({_BITMAP_MASK_EXPR}) AS members"),
            expr(
                "sort_array(collect_list(struct(copy_id, running_count - item_count AS n))).n AS items_before"
            ),
        )
        threshold = int(
            pages.sparkSession.conf.get(
                BROADCAST_INDEX_BYTES_SETTING, str(DEFAULT_BROADCAST_INDEX_BYTES)
            )
        )
        return index.hint(
            "broadcast" if self.index_bytes <= threshold else "shuffle_hash"
        )


def is_loadable_month(month: Column, calendar: Collection[str] | None) -> Column:
    """Return whether ``month`` is in ``calendar``, or in the configured range if no calendar is given."""
    return (
        is_month_in_calendar(month)
        if calendar is None
        else is_valid_month(month) & is_in_set(month, calendar)
    )


def read_fetches(
    pages: DataFrame, feeds: Sequence[Feed], calendar: Collection[str] | None = None
) -> StagedFetches:
    """Parse, clean and validate the fetches of ``feeds`` in a single scan of ``pages``.

    ``calendar`` lists the months that may be loaded, and defaults to the configured range.
    """
    return _stage_fetches(
        feeds,
        parse_pages(pages, feeds),
        lambda items: clean_items(items, feeds),
        calendar,
    )


def read_fetch_statuses(
    pages: DataFrame, feeds: Sequence[Feed], calendar: Collection[str] | None = None
) -> DataFrame:
    """Return only :meth:`StagedFetches.verdicts`, avoiding the cost of staging item values."""

    def flag_invalid_items(items: DataFrame) -> DataFrame:
        return clean_items(items, feeds).select(*items.drop("item").columns, "is_bad")

    return _stage_fetches(
        feeds, parse_pages(pages, feeds), flag_invalid_items, calendar
    ).verdicts()


def read_raw_fetches(
    pages: DataFrame,
    feeds: Sequence[Feed],
    transform_items: Callable[[DataFrame], DataFrame],
    item_type: str = TEXT_ITEM_TYPE,
    keep_broken: bool = False,
) -> StagedFetches:
    """Like :func:`read_fetches`, but without validating item values.

    ``transform_items`` adds the columns to stage for each ``item``. With ``keep_broken``, the same scan also stages
    the rows for :meth:`StagedFetches.broken_copies`.
    """

    def transform_unvalidated(items: DataFrame) -> DataFrame:
        return transform_items(items).drop("item").withColumn("is_bad", lit(False))

    if not keep_broken:
        return _stage_fetches(
            feeds, parse_pages(pages, feeds, item_type), transform_unvalidated
        )
    parsed_df = parse_pages(
        pages.withColumn("saved", struct(*pages.drop(*PAGE_KEY).columns)),
        feeds,
        item_type,
    )
    saved_if_broken = expr("if(item_count IS NULL, saved, NULL)")
    return _stage_fetches(
        feeds,
        parsed_df.withColumn("saved", saved_if_broken),
        transform_unvalidated,
        kept=["saved"],
    )


def _stage_fetches(
    feeds: Sequence[Feed],
    parsed_df: DataFrame,
    transform_items: Callable[[DataFrame], DataFrame],
    calendar: Collection[str] | None = None,
    kept: Sequence[str] = (),
) -> StagedFetches:
    page_cols = (*PAGE_KEY, *kept, "date_key", "copy_id", "item_count", "total_count")
    dated_df = parsed_df.withColumn("date_key", month_end_key(col("bas_ym")))
    # The prepended null explodes into the page-level row, so item positions start at 1.
    padded_df = dated_df.withColumn("items", array_prepend("items", lit(None)))
    # There is no shuffle between generating the ids and writing them, so they stay consistent across task retries.
    items = padded_df.withColumn("copy_id", monotonically_increasing_id()).selectExpr(
        *page_cols, "posexplode_outer(items) AS (position, item)"
    )
    kind = "CASE WHEN coalesce(position, 0) = 0 THEN 'page' WHEN is_bad THEN 'bad' ELSE 'sound' END"
    classified_df = (
        transform_items(items.withColumn("item", deduplicate_map_keys("item")))
        .withColumn("kind", expr(kind))
        .withColumn("sound_feed", expr("if(kind = 'sound', dataset, NULL)"))
    )
    staged_df, metrics = materialize_with_metrics(
        classified_df, ["kind", "sound_feed"], pages=expr("count_if(kind = 'page')")
    )
    page_summaries = (
        staged_df.filter("kind != 'sound'")
        .groupBy(*PAGE_KEY)
        .agg(
            expr("min(copy_id) AS copy_id"),
            expr("count_if(kind = 'page') AS copies"),
            *(
                expr(f"max({name}) AS {name}")
                for name in ("item_count", "total_count", "is_bad")
            ),
        )
    )
    with tune_for_key_count(staged_df.sparkSession, metrics["pages"]):
        return StagedFetches.of(
            feeds,
            staged_df,
            _assign_fetch_status(page_summaries, metrics["pages"], calendar),
        )


def _assign_fetch_status(
    page_summaries: DataFrame, max_pages: int, calendar: Collection[str] | None
) -> DataFrame:
    """Add the fetch's ``status`` and ``date_key`` to each page."""
    traced_df = trace_pagination(
        page_summaries,
        max_pages,
        first_bad_no=expr("min(if(is_bad AND page_no > 0, page_no, NULL))"),
    )
    month = col("bas_ym")
    rejection = (
        when(~is_loadable_month(month, calendar), "bad_month")
        .when(expr("state = 'waiting'"), "missing_page")
        .when(expr("state = 'broken'"), "broken_page")
        .when(expr("first_bad_no <= last_page_no"), "bad_value")
    )

    def with_latest_run(pages: DataFrame, feed_month_groups: Groups) -> DataFrame:
        return feed_month_groups.overall(
            pages, latest_run=expr("max(if(rejection IS NULL, run_at, NULL))")
        )

    validated_df = apply_per_group(
        traced_df.withColumn("rejection", rejection),
        FEED_MONTH_KEY,
        with_latest_run,
        max_pages,
    )
    return validated_df.withColumns(
        {
            "status": expr(
                "coalesce(rejection, if(run_at = latest_run, 'current', 'superseded'))"
            ),
            "date_key": month_end_key(month),
        }
    ).drop("is_bad", "first_bad_no", "rejection", "latest_run")
