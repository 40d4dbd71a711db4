"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory.

Results that a job reuses are written there as Parquet instead of being cached. This survives executor loss,
truncates the lineage, enables column pruning in later steps, and gives the optimiser accurate size statistics for
choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from filingmart.runtime.files import TemporaryFolder
from filingmart.runtime.session import is_local, session_defaults

# A task buffers one row group per open file, so these two limits bound the memory used by a write.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 16 << 20

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may leave it unset, and then gets a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="filingmart-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path under the scratch root, for jobs whose caller did not specify one."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_without_success_marker(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet without a ``_SUCCESS`` file, for a path that readers only discover after the write returns.

    Partitioned writes use concurrent file writers. By default Spark would sort, and therefore buffer, a task's entire
    output; here it only sorts the remaining rows once a task exceeds the open file limit.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if not partition_by:
        writer.parquet(path, mode="append")
        return
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_by
        ).parquet(path, mode="append")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if (scope := _scoped_temp_folders.get()) is not None:
        scope.append(folder)
    write_without_success_marker(rows, folder.path, partition_by)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write, with no extra scan."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, partition_by), observation.get


def collect_as_literal(rows: DataFrame) -> DataFrame:
    """Collect a small, bounded result to the driver and return it as a constant DataFrame for later plans."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialised within the block on exit, so long-running applications do not accumulate files."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


class IterationCheckpointer:
    """Scratch space for loops in which each iteration reads only the previous one's output, then deletes it."""

    def __init__(self) -> None:
        self._previous: list[TemporaryFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration. Cleanup of the final iteration's files is left to the enclosing scope."""
        temp_folders: list[TemporaryFolder] = []
        token = _scoped_temp_folders.set(temp_folders)
        try:
            yield
        finally:
            _scoped_temp_folders.reset(token)
            if (scope := _scoped_temp_folders.get()) is not None:
                scope.extend(temp_folders)
        for folder in self._previous:
            folder.remove()
        self._previous = temp_folders


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``compute`` and delete any intermediate data it materialised."""
    checkpointer = IterationCheckpointer()
    with checkpointer.next():
        result_df = compute()
    with checkpointer.next():
        return materialize(result_df)
