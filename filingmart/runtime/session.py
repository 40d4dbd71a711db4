"""Spark session set-up."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # A sum that overflows must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs over all eleven tables generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables have one partition per month, too few to justify a separate Spark job for listing them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    "spark.ui.enabled": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("filingmart").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session.

    Blocks may overlap, including across threads. Each default is reference-counted and is unset when the last block
    using it exits.
    """
    with _default_ref_counts_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        acquired_keys = [
            key
            for key in defaults
            if key in unset_keys or (spark, key) in _default_ref_counts
        ]
        _default_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _default_ref_counts_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)
