"""Spec classes and helpers for declaring tables, feeds and data quality rules."""

from dataclasses import dataclass
from enum import Enum
from functools import cached_property


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, Spark SQL type and, for strings, maximum length in code points."""

    name: str
    type: str
    width: int | None = None


@dataclass(frozen=True)
class QualityRule:
    """The not-null columns and unique key of a table."""

    table_name: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. If no columns are declared, the schema is inferred from the first write.

    ``id_column`` and ``time_column`` are populated on insert. Setting ``month_column``, whose values start with
    YYYYMM, allows reading and overwriting individual months. Files are partitioned by ``folder_column``.
    A ``constrained`` table rejects writes that would result in duplicate keys or IDs, or nulls in required columns.
    """

    name: str
    columns: tuple[ColumnSpec, ...] = ()
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    measure: str | None = None
    id_column: str | None = None
    time_column: str | None = None
    month_column: str | None = None
    folder_column: str | None = None
    constrained: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    @property
    def rule(self) -> QualityRule:
        """The quality rule for the table's required columns and business key."""
        return QualityRule(self.name, self.required, self.key)

    @property
    def content(self) -> tuple[ColumnSpec, ...]:
        """The business columns, excluding load metadata (row ID, source ID and load timestamp)."""
        metadata_columns = (self.id_column, "source_id", self.time_column)
        return tuple(
            column for column in self.columns if column.name not in metadata_columns
        )


class CleaningRule(Enum):
    """How a raw item field is converted to a column value."""

    TEXT = "text"
    INTEGER = "integer"
    DECIMAL = "decimal"
    FREE_TEXT = "free_text"


@dataclass(frozen=True, kw_only=True)
class MappedColumn(ColumnSpec):
    """A column mapped from a single field of a feed's items."""

    field: str
    cleaning: CleaningRule

    @property
    def is_number(self) -> bool:
        """Whether the source field must be numeric."""
        return self.cleaning in (CleaningRule.INTEGER, CleaningRule.DECIMAL)


@dataclass(frozen=True, kw_only=True)
class DerivedColumn(ColumnSpec):
    """A column computed by a Spark SQL expression over the mapped columns."""

    expression: str


def text(name: str, field: str, width: int | None = None) -> MappedColumn:
    """Declare a string column that is loaded unchanged and is null if the field is missing."""
    return MappedColumn(name, "string", width, field=field, cleaning=CleaningRule.TEXT)


def integer(name: str, field: str) -> MappedColumn:
    """Declare an integer column that is truncated toward zero and defaults to 0."""
    return MappedColumn(name, "bigint", field=field, cleaning=CleaningRule.INTEGER)


def decimal(name: str, field: str) -> MappedColumn:
    """Declare a decimal column that has four decimal places and defaults to 0."""
    return MappedColumn(
        name, "decimal(10,4)", field=field, cleaning=CleaningRule.DECIMAL
    )


def free_text(name: str, field: str) -> MappedColumn:
    """Declare an unbounded string column for numbers or remarks that defaults to an empty string."""
    return MappedColumn(name, "string", field=field, cleaning=CleaningRule.FREE_TEXT)


def derived(
    name: str, sql_type: str, expression: str, width: int | None = None
) -> DerivedColumn:
    """Declare a column computed from the mapped columns."""
    return DerivedColumn(name, sql_type, width, expression=expression)


@dataclass(frozen=True)
class Feed:
    """A paginated JSON feed and its target fact table.

    ``title`` selects the feed's table within a response; if unset, the first table is used. ``date_key`` is always
    added to ``required`` and to a non-empty ``key``. ``operation`` is the feed's path relative to the service
    endpoint, and ``month_param`` is the name of the month request parameter. ``extra_params`` are additional
    (name, value) request parameters, in which ``{bas_ym}`` is a placeholder for the month.
    """

    name: str
    columns: tuple[MappedColumn | DerivedColumn, ...]
    title: str | None = None
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    measure: str | None = None
    operation: str | None = None
    month_param: str = "basYm"
    extra_params: tuple[tuple[str, str], ...] = ()

    @property
    def mapped(self) -> tuple[MappedColumn, ...]:
        """The columns mapped directly from item fields."""
        return tuple(
            column for column in self.columns if isinstance(column, MappedColumn)
        )

    @property
    def title_param(self) -> str | None:
        """The title request parameter, or None for operations with a custom month parameter, which take no title."""
        return self.title if self.month_param == "basYm" else None

    @cached_property
    def table(self) -> TableSpec:
        """The fact table spec: row ID, source ID and date key, then the feed's columns and the load timestamp."""
        return TableSpec(
            name=f"fact_{self.name}",
            columns=(
                ColumnSpec("id", "bigint"),
                ColumnSpec("source_id", "bigint"),
                ColumnSpec("date_key", "string", 8),
                *self.columns,
                ColumnSpec("created_at", "timestamp_ntz"),
            ),
            required=("date_key", *self.required),
            key=("date_key", *self.key) if self.key else (),
            measure=self.measure,
            id_column="id",
            time_column="created_at",
            month_column="date_key",
        )
