"""Test data builders and helpers for comparing Spark results against DuckDB."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingmart.model.feeds import LIFE_KPI
from filingmart.model.tables import FACT_TABLES, FEED_PAGES
from filingmart.runtime.session import session_defaults
from filingmart.sources.warehouse import Table

RUN_AT = datetime(2024, 3, 31, 17)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,4)": pa.decimal128(10, 4),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(spec, rows):
    """Build an Arrow table from dicts. By default ``id`` increments from 1, ``source_id`` is 1 and other columns are null."""
    schema = pa.schema(
        (column.name, _ARROW_TYPES[column.type]) for column in spec.columns
    )
    return pa.Table.from_pylist(
        [{"id": row_id, "source_id": 1, **row} for row_id, row in enumerate(rows, 1)],
        schema,
    )


def make_df(spark, spec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(data_dir, **tables):
    """Write the input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for spec in (*FACT_TABLES, FEED_PAGES):
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def make_envelope(*tables):
    return json.dumps(
        {"response": {"body": {"tableList": list(tables)}}}, ensure_ascii=False
    )


def make_raw_page(
    payload, feed=LIFE_KPI, page_no=1, source_id=1, bas_ym="202401", run_at=RUN_AT
):
    return {
        "source_id": source_id,
        "dataset": feed.name,
        "bas_ym": bas_ym,
        "run_at": run_at,
        "page_no": page_no,
        "received_at": run_at + timedelta(seconds=page_no),
        "payload": payload,
    }


def make_page(items, total=None, feed=LIFE_KPI, **page_fields):
    """Build a well-formed feed page. If ``total`` is omitted, the page is a complete single-page fetch."""
    table = {
        "title": feed.title,
        "totalCount": len(items) if total is None else total,
        "items": {"item": items},
    }
    return make_raw_page(make_envelope(table), feed, **page_fields)


def make_kpi_item(company, amount, code="K1"):
    return {"fncoNm": company, "cpaqItemCd": code, "cpaqItemAmt": amount}


def count_values(df, *columns):
    """Count the occurrences of each value, or of each tuple of values when given multiple columns."""
    rows = df.select(*columns).collect()
    return Counter(tuple(row) if len(columns) > 1 else row[0] for row in rows)


def get_executed_plan(df):
    with session_defaults(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fail_on_publish(table_name, after=False):
    """Inject and expect a failure just before ``table_name`` is published, or just after if ``after`` is set."""
    original_publish = Table.publish

    def publish_or_fail(table):
        if table.spec.name != table_name:
            return original_publish(table)
        if after:
            original_publish(table)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "publish", publish_or_fail)
        yield


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the DuckDB result's schema and rows, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert all(map(_values_match, left, right)), f"{left} != {right}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table):
    columns_floats_last = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(
        *(table.column(index).to_pylist() for index in columns_floats_last), strict=True
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
