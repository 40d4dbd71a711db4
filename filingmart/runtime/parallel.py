"""Helpers for running Spark actions concurrently and tuning task parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filingmart.runtime.session import session_defaults

KEYS_PER_TASK_SETTING = "spark.filingmart.keysPerTask"
DEFAULT_KEYS_PER_TASK = 500_000

Subject = TypeVar("Subject")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if others fail. Failures are raised afterwards, as an
    ``ExceptionGroup`` if there are several.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    failures = [error for future in futures if (error := future.exception())]
    if len(failures) > 1:
        raise ExceptionGroup(
            f"{len(failures)} of {len(actions)} actions failed", failures
        )
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Subject], action: Callable[[Subject], Result]
) -> dict[Subject, Result]:
    """Apply ``action`` to each item using :func:`run_concurrently` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of expensive rows if it has fewer partitions than cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def tune_for_key_count(
    spark: SparkSession, key_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions for grouping by up to ``key_count`` distinct keys.

    A task holds every key from its input split or shuffle partition, so this favors more tasks over larger ones.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        key_count // _get_keys_per_task(spark) + 1,
    )
    defaults = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return session_defaults(spark, defaults)


def tune_for_narrow_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size for highly compressible rows.

    Wrap it around :func:`tune_for_key_count`, whose byte limits alone cannot bound such tasks. Output files are
    capped by row count. Spark's file open cost is 4 MB, so an input split holds at most four files. Shuffle
    partitions are coalesced to a target size that assumes eight bytes per key.
    """
    keys_per_task = _get_keys_per_task(spark)
    defaults = {
        "spark.sql.files.maxRecordsPerFile": str(max(keys_per_task // 4, 1)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * keys_per_task),
    }
    return session_defaults(spark, defaults)


def _get_keys_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(KEYS_PER_TASK_SETTING, str(DEFAULT_KEYS_PER_TASK)))
