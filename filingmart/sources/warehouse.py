"""Versioned Parquet tables with atomic, incremental writes.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, each write creates a new
*part* under ``<table>/data``, partitioned by month, and then commits a small numbered manifest under
``<table>/versions`` that lists the table's parts. The commit is the only step visible to readers, so a failed or
interrupted write leaves the existing rows intact.

A write can replace the whole table, entire months, or the rows with given keys. Those keys are stored with the part as
equality deletes and applied on read (merge-on-read), so unchanged rows are not rewritten until their month is compacted.
Each table expects a single writer at a time; on a write conflict, the later commit fails instead of losing rows.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from filingmart.functions.dates import is_valid_month, utc_timestamp_lit
from filingmart.functions.text import decode
from filingmart.model.specs import TableSpec
from filingmart.operators.rules import enforce_constraints
from filingmart.runtime.files import HadoopFolder, ManagedFolder
from filingmart.runtime.parallel import map_concurrently, run_concurrently
from filingmart.runtime.scratch import (
    materialize_with_metrics,
    new_output_path,
    write_without_success_marker,
)

UNDATED_MONTH = "none"


def storage_month(value: Column) -> Column:
    """Return a row's month partition. Invalid months all map to ``UNDATED_MONTH``, which bounds the partition count."""
    year_month = substring(value, 1, 6)
    return when(is_valid_month(year_month), year_month).otherwise(UNDATED_MONTH)


def collect_storage_months(df: DataFrame, column: str) -> list[str]:
    """Return the sorted, distinct storage months in ``df``, including ``UNDATED_MONTH`` if present."""
    return sorted(
        month for (month,) in df.select(storage_month(col(column))).distinct().collect()
    )


def materialize_with_months(df: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and collect its distinct storage months in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, months=collect_set(storage_month(col(column)))
    )
    return materialized_df, metrics["months"]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table snapshot.

    ``parts`` maps each part to its live month partitions. ``replacements`` maps a part to the ``key`` columns and
    ``months`` of its equality deletes. If ``awaits`` names a commit marker, the version is visible only once that
    marker exists in the warehouse.
    """

    number: int = 0
    schema: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    replacements: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    last_id: int = 0
    rows_written: int = 0
    mark: int | str | None = None
    awaits: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """A directory of versioned tables. New rows are timestamped with ``load_time``, which defaults to the write time.

    A month that has reached ``most_parts`` parts is compacted before the next append.
    """

    spark: SparkSession
    root: str
    load_time: datetime | None = None
    most_parts: int = 24
    own_parts: dict[str, ManagedFolder] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_output_path(spark, "warehouse"))

    def table(self, spec: TableSpec | str) -> "Table":
        """Open the latest version of a table by spec or by name."""
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        versions_dir = HadoopFolder(self.spark, f"{self.root}/{spec.name}/versions")
        latest = _find_latest_version(versions_dir)
        newest_first = (
            TableVersion(**versions_dir.read_json(_version_file_name(number)))
            for number in range(latest, 0, -1)
        )
        committed = (
            version
            for version in newest_first
            if not version.awaits or self._markers.has(version.awaits)
        )
        return Table(
            self, spec, replace(next(committed, TableVersion()), number=latest)
        )

    def read(
        self, spec: TableSpec | str, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read(months)

    def read_all(
        self, specs: Iterable[TableSpec], months: Collection[str] | None = None
    ) -> dict[TableSpec, DataFrame]:
        """Read the latest versions of several tables."""
        return map_concurrently(self.spark, specs, lambda spec: self.read(spec, months))

    def publish(self, drafts: Iterable["Table"]) -> None:
        """Commit the drafts of several tables atomically. If the job is interrupted, none of them becomes visible."""
        marker = f"{uuid.uuid4().hex}.json"
        pending = [
            replace(draft, version=replace(draft.version, awaits=marker)).publish()
            for draft in drafts
        ]
        self._markers.add_json(
            marker, {table.spec.name: table.version.number for table in pending}
        )

    def create_views(self) -> list[str]:
        """Register the latest version of each table as a temporary view of the same name, and return the names."""
        tables = [
            table
            for table in map(self.table, HadoopFolder(self.spark, self.root).names())
            if table.exists
        ]
        for table in tables:
            table.read().createOrReplaceTempView(table.spec.name)
        return [table.spec.name for table in tables]

    @property
    def _markers(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.root}/markers")


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. A write returns the next version and leaves this one readable.

    A write may include a ``mark``, an idempotency token such as a batch ID, that is committed with the rows. A
    restarted job checks it to determine whether that write has already been committed.
    """

    warehouse: Warehouse
    spec: TableSpec
    version: TableVersion

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.warehouse.root}/{self.spec.name}"

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version.schema is not None

    @property
    def is_empty(self) -> bool:
        """Whether this version has no data files. Rows deleted by key still occupy files until compaction."""
        return not self.version.parts

    def read(
        self,
        months: Collection[str] | None = None,
        subpartitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read this version, pruning partitions by ``months`` and ``subpartitions`` (``folder_column`` values)."""
        schema = self._schema()
        paths = [
            f"{self._part_path(part)}/part_month={month}"
            for part, part_months in self.version.parts.items()
            for month in _filter_months(part_months, months)
        ]
        if not paths:
            return empty_dataframe(self.warehouse.spark, schema)
        df = self._scan(paths, schema, "part", "part_month", *self._subfolder)
        if subpartitions is not None:
            df = df.filter(col(*self._subfolder).isin(list(subpartitions)))
        return self._without_replaced(df, months).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the load timestamp column to new rows.

        Call this directly only before combining them with stored rows, whose own timestamp may be null.
        """
        name = self.spec.time_column
        return (
            df.withColumn(name, utc_timestamp_lit(self.warehouse.load_time))
            if name and name not in df.columns
            else df
        )

    def create(self) -> Self:
        """Create an empty table with the declared schema if it does not exist."""
        if self.exists:
            return self
        return replace(
            self, version=TableVersion(self.version.number + 1, self._schema().json())
        ).publish()

    def replace(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        mark: int | str | None = None,
    ) -> Self:
        """Overwrite the whole table, or only the partitions in ``months``, with ``df``."""
        return self.draft(df, months, mark).publish()

    def append(self, df: DataFrame, mark: int | str | None = None) -> Self:
        """Append ``df`` to the table."""
        return self.draft_append(df, mark=mark).publish()

    def draft(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        mark: int | str | None = None,
    ) -> Self:
        """Stage a :meth:`replace` without publishing it, so that the result can be read and validated first."""
        return self._without_months(months)._with_part(df, None, None, mark)

    def draft_append(
        self,
        df: DataFrame,
        delete_keys_df: DataFrame | None = None,
        months: Collection[str] | None = None,
        mark: int | str | None = None,
    ) -> Self:
        """Stage an unpublished append that also deletes the existing rows in ``months`` matching ``delete_keys_df``."""
        return self.compact(self.warehouse.most_parts)._with_part(
            df, delete_keys_df, months, mark
        )

    def publish(self) -> Self:
        """Commit a draft as the latest version. Raises ``FileExistsError`` if another writer committed first."""
        if self.spec.constrained and self.version.rows_written:
            enforce_constraints(self.spec, self.read())
        versions_dir = HadoopFolder(self.warehouse.spark, f"{self.path}/versions")
        versions_dir.add_json(
            _version_file_name(self.version.number), asdict(self.version)
        )
        return self

    def scattered_months(self, min_parts: int = 2) -> list[str]:
        """Return the fragmented months: those in which at least ``min_parts`` parts add or delete rows."""
        deletes = [
            (part, entry["months"]) for part, entry in self.version.replacements.items()
        ]
        part_month_pairs = {
            (part, month)
            for part, months in [*self.version.parts.items(), *deletes]
            for month in months
        }
        return sorted(
            month
            for month, num_parts in Counter(
                month for _, month in part_month_pairs
            ).items()
            if num_parts >= min_parts
        )

    def compact(self, min_parts: int = 2) -> Self:
        """Rewrite the :meth:`scattered_months` as one part with deletes applied. Query results do not change."""
        months = self.scattered_months(min_parts)
        return self.replace(self.read(months), months) if months else self

    def unused_folders(self) -> list[str]:
        """Return the part directories that this version does not reference, for a retention policy to expire."""
        data_dir = HadoopFolder(self.warehouse.spark, f"{self.path}/data")
        referenced_paths = set(
            map(self._part_path, [*self.version.parts, *self.version.replacements])
        )
        return sorted(
            {f"{data_dir.path}/{name}" for name in data_dir.names()} - referenced_paths
        )

    def free_own_folders(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by the current run, and return the remaining ones."""
        for path in self.warehouse.own_parts.keys() & self.unused_folders():
            self.warehouse.own_parts.pop(path).remove()
        return self.unused_folders()

    @property
    def _subfolder(self) -> list[str]:
        return [f"part_{self.spec.folder_column}"] if self.spec.folder_column else []

    def _part_path(self, part: str) -> str:
        return f"{self.path}/data/part={part}"

    def _schema(self) -> StructType:
        if self.version.schema:
            return StructType.fromJson(json.loads(self.version.schema))
        if self.spec.columns:
            return StructType.fromDDL(self.spec.ddl)
        raise FileNotFoundError(f"there is no table at {self.path}")

    def _scan(
        self, paths: list[str], fields: Iterable[StructField], *partition_columns: str
    ) -> DataFrame:
        schema = StructType(
            [*fields, *(StructField(name, StringType()) for name in partition_columns)]
        )
        return (
            self.warehouse.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )

    def _without_replaced(
        self, df: DataFrame, months: Collection[str] | None
    ) -> DataFrame:
        """Anti-join away the rows whose key was deleted by a later part. Part names sort in write order."""
        deletes_by_key = defaultdict(dict)
        for part, entry in self.version.replacements.items():
            if _filter_months(entry["months"], months):
                deletes_by_key[tuple(entry["key"])][part] = entry["months"]
        for key, months_by_part in deletes_by_key.items():
            paths = [
                f"{self._part_path(part)}/list=replaced" for part in months_by_part
            ]
            keys_df = self._scan(
                paths, (self._schema()[name] for name in key), "part", "list"
            )
            # Look up the months in the join condition; as a column, tasks would hold a copy of them for every key.
            delete_months = decode(col("later.part"), months_by_part, "array<string>")
            conditions = [
                "stored.part < later.part",
                *(f"stored.`{name}` <=> later.`{name}`" for name in key),
            ]
            is_deleted = expr(" AND ".join(conditions)) & array_contains(
                delete_months, col("stored.part_month")
            )
            df = df.alias("stored").join(
                keys_df.alias("later"), is_deleted, "left_anti"
            )
        return df

    def _without_months(self, months: Collection[str] | None) -> Self:
        def drop_months(part_months: list[str]) -> list[str]:
            return sorted(set(part_months) - set(_filter_months(part_months, months)))

        parts = {
            part: remaining
            for part, part_months in self.version.parts.items()
            if (remaining := drop_months(part_months))
        }
        entries = self.version.replacements.items()
        replacements = {
            part: {**entry, "months": remaining}
            for part, entry in entries
            if (remaining := drop_months(entry["months"]))
        }
        return replace(
            self, version=replace(self.version, parts=parts, replacements=replacements)
        )

    def _with_part(
        self,
        df: DataFrame,
        delete_keys_df: DataFrame | None,
        months: Collection[str] | None,
        mark: int | str | None,
    ) -> Self:
        spark, next_number, df = (
            self.warehouse.spark,
            self.version.number + 1,
            self._conformed(df),
        )
        part_dir = ManagedFolder(spark, f"{self.path}/data", f"part={next_number:012d}")
        self.warehouse.own_parts[part_dir.path] = part_dir
        part = part_dir.path.rpartition("part=")[2]
        existing_months = sorted(
            {
                month
                for part_months in self.version.parts.values()
                for month in part_months
            }
        )
        replacement = {}
        writes = [partial(self._write, df, part_dir.path)]
        if delete_keys_df is not None and (
            delete_months := _filter_months(existing_months, months)
        ):
            replacement[part] = {"key": delete_keys_df.columns, "months": delete_months}
            keys_df = delete_keys_df.select(
                *(
                    col(name).cast(df.schema[name].dataType)
                    for name in delete_keys_df.columns
                )
            )
            writes.append(
                partial(
                    write_without_success_marker,
                    keys_df,
                    f"{part_dir.path}/list=replaced",
                )
            )
        metrics, *_ = run_concurrently(spark, *writes)
        version = TableVersion(
            number=next_number,
            schema=df.schema.json(),
            parts=self.version.parts
            | ({part: sorted(metrics["months"])} if metrics["rows"] else {}),
            replacements=self.version.replacements | replacement,
            last_id=max(self.version.last_id, metrics["last_id"] or 0),
            rows_written=metrics["rows"],
            mark=self.version.mark if mark is None else mark,
        )
        return replace(self, version=version)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Add the load timestamp and cast to the declared schema. IDs of new rows stay null until they are written."""
        df = self.stamp(df)
        column_exprs = {column.name: f"`{column.name}`" for column in self.spec.columns}
        if self.spec.id_column not in df.columns:
            column_exprs[self.spec.id_column] = "NULL"
        casts = [
            f"CAST({column_exprs[column.name]} AS {column.type}) AS `{column.name}`"
            for column in self.spec.columns
        ]
        return df.selectExpr(*casts) if casts else df

    def _write(self, df: DataFrame, path: str) -> dict:
        """Write ``df`` partitioned by month, in evenly sized files, and return the observed write metrics."""
        spec = self.spec
        partition_columns = {
            "part_month": (
                storage_month(col(spec.month_column))
                if spec.month_column
                else lit(UNDATED_MONTH)
            )
        }
        partition_columns |= {name: col(spec.folder_column) for name in self._subfolder}
        df = df.withColumns(partition_columns)
        if spec.month_column:
            df = df.hint("rebalance", *partition_columns)
        if spec.id_column:
            id_col = coalesce(spec.id_column, expr(_new_id_expr(self.version.last_id)))
            df = df.withColumn(spec.id_column, id_col)
        observation = Observation()
        metric_exprs = (
            "count(*) AS rows",
            "collect_set(part_month) AS months",
            f"max({spec.id_column or 0}) AS last_id",
        )
        write_without_success_marker(
            df.observe(observation, *map(expr, metric_exprs)),
            path,
            list(partition_columns),
        )
        return observation.get


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def _new_id_expr(last_id: int) -> str:
    """Build a SQL expression that generates unique surrogate IDs greater than ``last_id``.

    IDs are generated in the write task itself, so a retried task replaces its IDs together with its file. Tasks whose
    partition ID has b bits interleave their values with a stride of 2^b, and b is encoded in the lowest five bits. An
    evenly distributed write therefore consumes at most 64 IDs per row, without needing to know the number of tasks.
    """
    bit_length = "length(bin(spark_partition_id()))"
    interleaved_index = f"shiftleft(monotonically_increasing_id() % {2**33}, {bit_length}) + spark_partition_id()"
    return f"{last_id}L + 32 * ({interleaved_index}) + {bit_length}"


def _filter_months(
    months: Iterable[str], selected_months: Collection[str] | None
) -> list[str]:
    return [
        month for month in months if selected_months is None or month in selected_months
    ]


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _find_latest_version(versions_dir: HadoopFolder) -> int:
    """Find the latest version number by exponential search, which avoids listing the directory.

    This relies on versions being numbered from 1 without gaps.
    """

    def is_missing(number: int) -> bool:
        return not versions_dir.has(_version_file_name(number))

    upper_bound = next(filter(is_missing, (2**power for power in count())))
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)
