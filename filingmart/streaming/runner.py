"""Shared streaming utilities: reading the inbox, running micro-batches and replaying stored tables.

An inbox is a directory with one subdirectory of Parquet files per table. A job processes all available data in
size-limited micro-batches and then stops; the next run resumes from its checkpoint. No job uses a watermark, because
filings can arrive months late and must not be dropped. A batch may be retried after a failure, so every handler is
idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from filingmart.functions.dates import utc_timestamp_lit
from filingmart.model.specs import TableSpec
from filingmart.operators.joins import union_all
from filingmart.runtime.files import HadoopFolder, TemporaryFolder
from filingmart.runtime.parallel import map_concurrently
from filingmart.runtime.scratch import (
    scratch_scope,
    get_scratch_root,
    write_without_success_marker,
)
from filingmart.runtime.session import session_defaults
from filingmart.sources.warehouse import Warehouse, empty_dataframe

# Maximum Parquet bytes per shuffle partition in a micro-batch, so that a large backlog is processed incrementally.
_BATCH_BYTES_PER_PARTITION = 256 << 20
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """Read a table's inbox files as a stream, using its declared schema."""
    max_batch_bytes = _BATCH_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    reader = spark.readStream.schema(spec.ddl).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{inbox}/{spec.name}")


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each available micro-batch of ``stream_df`` and its batch ID, then stop.

    The query runs in update mode, so an aggregation emits only the groups that changed. The checkpoint is stored in the
    warehouse under ``name``. State is kept in RocksDB so that it can exceed available memory.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # The union rebinds the batch to our session; the stream's own session has adaptive query execution disabled.
            handler(empty_dataframe(spark, batch_df.schema).union(batch_df), batch_id)

    state_store_conf = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with session_defaults(spark, state_store_conf):
        query = writer.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        ).start()
    query.awaitTermination()


def replay_tables(
    job: Callable[[Warehouse, str], None],
    tables: Mapping[TableSpec, DataFrame],
    arrival_column: str,
    num_runs: int = 3,
) -> Warehouse:
    """Backfill a new warehouse by replaying stored tables through a streaming ``job``.

    All rows are delivered unchanged, split into ``num_runs`` roughly equal buckets by ``arrival_column``. For each
    bucket, the job resumes from its checkpoint and then stops, as it would in a scheduled run.
    """
    spark = next(iter(tables.values())).sparkSession
    warehouse = Warehouse.fresh(spark)
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    arrival_times_df = union_all(df.select(arrival_column) for df in tables.values())
    (cutoffs,) = arrival_times_df.select(
        percentile_approx(arrival_column, [n / num_runs for n in range(num_runs)], 100)
    ).first()
    after_cutoff_flags = (
        coalesce(col(arrival_column) > utc_timestamp_lit(cutoff), lit(True)).cast("int")
        for cutoff in (cutoffs or [])[1:]
    )
    bucket_index = sum(after_cutoff_flags, lit(0))

    def stage_table(spec: TableSpec) -> HadoopFolder:
        HadoopFolder(spark, f"{temp_dir.path}/inbox/{spec.name}").create()
        staging_path = f"{temp_dir.path}/held/{spec.name}"
        write_without_success_marker(
            tables[spec].withColumn("delivery", bucket_index),
            staging_path,
            ["delivery"],
        )
        return HadoopFolder(spark, staging_path)

    staging_dirs = map_concurrently(spark, tables, stage_table)
    for partition in (f"delivery={index}" for index in range(num_runs)):
        for spec, staging_dir in staging_dirs.items():
            if partition in staging_dir.names():
                staging_dir.move(
                    partition, f"{temp_dir.path}/inbox/{spec.name}/{partition}"
                )
        job(warehouse, f"{temp_dir.path}/inbox")
    temp_dir.remove()
    return warehouse
