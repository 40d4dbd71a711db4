from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from filingmart.model.feeds import LIFE_KPI
from filingmart.model.tables import DIM_COMPANY, DIM_DATE, DIM_PRODUCT, MART
from filingmart.operators.merge import insert_if_absent, replace_by_key, upsert
from filingmart.operators.rules import ConstraintViolation
from filingmart.plans.calendar import generate_calendar, populate_calendar
from filingmart.runtime.parallel import run_concurrently
from filingmart.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from tests.support import count_values, make_df, get_executed_plan, fail_on_publish

KPI_TABLE = LIFE_KPI.table


def make_kpi_df(spark, *rows):
    records = [
        dict(zip(("date_key", "company_name", "kpi_amount"), row, strict=True))
        for row in rows
    ]
    return make_df(spark, KPI_TABLE, records).drop("id", "created_at")


def content(table):
    return count_values(table.read(), "date_key", "company_name", "kpi_amount")


def test_new_rows_get_unique_ids_and_load_time(spark, warehouse):
    load_time = datetime(2024, 3, 10, 2, 30)
    table = replace(warehouse, load_time=load_time).table(KPI_TABLE)
    table_v1 = table.replace(
        make_kpi_df(spark, *[("20240131", "a", 1)] * 9).repartition(3)
    )
    table_v2 = table_v1.replace(make_kpi_df(spark, ("20240131", "b", 2)))
    assert (
        len(count_values(table_v1.read(), "id")) == table_v1.version.rows_written == 9
    )
    assert min(count_values(table_v2.read(), "id")) > max(
        count_values(table_v1.read(), "id")
    )
    assert count_values(table_v2.read(), "created_at") == {load_time: 1}


def test_ids_scale_with_row_count_not_partition_count(spark, warehouse):
    products_df = spark.range(240, numPartitions=40).selectExpr(
        "string(id) AS type_name", "1 AS added_in_run"
    )
    table = warehouse.table(DIM_PRODUCT)
    for category in "ab":
        table = table.append(products_df.withColumn("type_category", lit(category)))
    ids = count_values(table.read(), "type_id")
    assert len(ids) == 480
    assert 0 < min(ids) < max(ids) <= 64 * 480


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(KPI_TABLE).replace(
        make_kpi_df(spark, ("20240131", "a", 1), ("20240131", "b", 0))
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("kpi_amount", expr("7 div kpi_amount")))
    assert content(warehouse.table(KPI_TABLE)) == {
        ("20240131", "a", 1): 1,
        ("20240131", "b", 0): 1,
    }


def test_draft_is_not_visible_until_published(spark, warehouse):
    draft = warehouse.table(KPI_TABLE).draft(make_kpi_df(spark, ("20240131", "a", 1)))
    assert warehouse.read(KPI_TABLE).count() == 0
    draft.publish()
    assert warehouse.read(KPI_TABLE).count() == 1


def test_multi_table_publish_is_atomic(spark, warehouse):
    def make_drafts(company_name):
        mart_df = make_df(spark, MART, [{"company_name": company_name}])
        return warehouse.table(KPI_TABLE).draft(
            make_kpi_df(spark, ("20240131", company_name, 1))
        ), warehouse.table(MART).draft(mart_df)

    warehouse.table(KPI_TABLE).replace(make_kpi_df(spark, ("20240131", "old", 1)))
    with fail_on_publish(MART.name, after=True):
        warehouse.publish(make_drafts("stopped"))
    assert count_values(warehouse.read(KPI_TABLE), "company_name") == {"old": 1}
    assert not warehouse.table(MART).exists
    warehouse.publish(make_drafts("new"))
    assert [
        count_values(warehouse.read(spec), "company_name") for spec in (KPI_TABLE, MART)
    ] == [{"new": 1}] * 2


def test_concurrent_write_conflict_fails_without_data_loss(spark, warehouse):
    stale_table = warehouse.table(KPI_TABLE)
    warehouse.table(KPI_TABLE).append(make_kpi_df(spark, ("20240131", "quick", 1)))
    with pytest.raises(FileExistsError):
        stale_table.append(make_kpi_df(spark, ("20240131", "slow", 2)))
    assert count_values(warehouse.read(KPI_TABLE), "company_name") == {"quick": 1}


def test_partition_overwrite_writes_only_given_months_and_can_clear_a_month(
    spark, warehouse
):
    other_rows = [("20240331", "c", 3), (None, "d", 4), ("junk", "e", 5)]
    table = warehouse.table(KPI_TABLE).replace(
        make_kpi_df(spark, ("20240131", "a", 1), ("20240229", "b", 2), *other_rows)
    )
    updated_table = table.replace(
        make_kpi_df(spark, ("20240115", "new", 9)), months=["202401", "202402"]
    )
    assert updated_table.version.rows_written == 1
    assert set(content(updated_table)) == {("20240115", "new", 9), *other_rows}
    assert content(warehouse.table(KPI_TABLE.name)) == content(updated_table)
    assert len(content(table)) == 5


def test_table_with_many_appends_reads_latest_version_in_single_scan(spark, warehouse):
    for version_no in range(1, 7):
        warehouse.table(KPI_TABLE).append(
            make_kpi_df(spark, (f"2024{version_no % 3 + 1:02d}15", "a", version_no))
        )
        assert warehouse.table(KPI_TABLE).version.number == version_no
    df = warehouse.read(KPI_TABLE, ["202401", "202402"])
    assert count_values(df, "kpi_amount") == {1: 1, 3: 1, 4: 1, 6: 1}
    assert get_executed_plan(df).count("FileScan") == 1


def test_replace_by_key_writes_only_new_rows_until_fragmented_month_is_compacted(
    spark, warehouse
):
    existing_rows = [("20240131", "a", 0), ("20240131", "b", 0), ("20240229", "a", 0)]
    table = (
        replace(warehouse, most_parts=3)
        .table(KPI_TABLE)
        .replace(make_kpi_df(spark, *existing_rows))
    )
    unchanged_rows = table.read().filter("company_name = 'b'").collect()
    february_files = table.read(["202402"]).inputFiles()
    for amount in range(1, 5):
        table = replace_by_key(table, make_kpi_df(spark, ("20240131", "a", amount)))
        assert table.version.rows_written == 1
        assert len(table.version.parts) <= 4
        assert content(table) == dict.fromkeys(
            [("20240131", "a", amount), *existing_rows[1:]], 1
        )
    compacted_table = table.compact()
    assert (
        len(compacted_table.version.parts),
        compacted_table.version.replacements,
    ) == (2, {})
    assert (
        compacted_table.read().filter("company_name = 'b'").collect() == unchanged_rows
    )
    assert compacted_table.read(["202402"]).inputFiles() == february_files
    assert compacted_table.compact() == compacted_table


def test_replace_with_empty_df_clears_table_without_deleting_files(spark, warehouse):
    empty_table = (
        warehouse.table(KPI_TABLE)
        .replace(make_kpi_df(spark, ("20240131", "a", 1)))
        .replace(make_kpi_df(spark))
    )
    assert empty_table.read().count() == 0
    assert empty_table.read().dtypes == [
        (column.name, column.type) for column in KPI_TABLE.columns
    ]
    assert any(
        list(Path(directory).rglob("*.parquet"))
        for directory in empty_table.unused_folders()
    )


def test_insert_if_absent_keeps_existing_rows_including_null_keys(spark, warehouse):
    table = warehouse.table(KPI_TABLE).replace(
        make_kpi_df(spark, ("20240131", None, 1), (None, "a", 2))
    )
    incoming_df = make_kpi_df(
        spark, ("20240131", None, 7), (None, "a", 8), ("20240131", "", 9)
    )
    updated_table = insert_if_absent(table, incoming_df)
    assert count_values(updated_table.read(), "kpi_amount") == {1: 1, 2: 1, 9: 1}
    assert insert_if_absent(updated_table, incoming_df).version.rows_written == 0


def test_replace_by_key_preserves_ids_and_null_load_times_of_unmatched_rows(
    spark, warehouse
):
    existing_rows = [
        {"date_key": "20240131", "source_id": source_id} for source_id in (1, 2, 3)
    ]
    table = warehouse.table(KPI_TABLE).replace(make_df(spark, KPI_TABLE, existing_rows))
    replaced_keys_df = make_df(spark, KPI_TABLE, existing_rows[:2])
    updated_table = replace_by_key(
        table,
        make_kpi_df(spark, ("20240131", "a", 1)),
        ("source_id", "date_key"),
        replaced_keys_df,
    )
    new_row, unchanged_row = updated_table.read().orderBy("source_id").collect()
    assert (unchanged_row.source_id, unchanged_row.id, unchanged_row.created_at) == (
        3,
        3,
        None,
    )
    assert new_row.id > 3
    assert new_row.created_at is not None


def test_replace_by_key_without_date_key_affects_only_given_months(spark, warehouse):
    table = warehouse.table(KPI_TABLE).replace(
        make_kpi_df(spark, ("20240131", "a", 1), ("20240229", "a", 2))
    )
    updated_table = replace_by_key(
        table,
        make_kpi_df(spark, ("20240131", "a", 3)),
        ["source_id"],
        months=["202401"],
    )
    assert count_values(updated_table.read(), "kpi_amount") == {2: 1, 3: 1}


def test_upsert_is_idempotent(spark, warehouse):
    table = warehouse.table(KPI_TABLE).replace(
        make_kpi_df(spark, ("20240131", "a", 1), ("20240131", "a", None))
    )
    incoming_df = make_kpi_df(spark, ("20240131", "a", 1), ("20240131", "b", 2))
    upserted_table, matches_df = upsert(table, incoming_df, ["kpi_amount"])
    rerun_table, rerun_matches_df = upsert(upserted_table, incoming_df, ["kpi_amount"])
    assert count_values(matches_df, "changed") == {True: 1, False: 1}
    assert count_values(rerun_matches_df, "changed") == {False: 3}
    assert sorted(rerun_table.read().collect()) == sorted(
        upserted_table.read().collect()
    )


def test_populate_calendar_inserts_only_missing_dates(warehouse):
    earlier_warehouse = replace(warehouse, load_time=datetime(2020, 1, 1))
    assert (
        populate_calendar(
            earlier_warehouse, date(2024, 1, 1), date(2024, 12, 31)
        ).version.rows_written
        == 366
    )
    assert populate_calendar(warehouse).version.rows_written == 4018 - 366
    rerun_table = populate_calendar(warehouse)
    assert rerun_table.version.rows_written == 0
    assert (
        count_values(rerun_table.read(), "created_at")[earlier_warehouse.load_time]
        == 366
    )


def test_dimensions_reject_duplicate_and_null_keys_and_remain_unchanged(
    spark, warehouse
):
    day_1_df, day_2_df = (
        generate_calendar(spark, day, day)
        for day in (date(2024, 1, 1), date(2024, 1, 2))
    )
    company_df = make_df(spark, DIM_COMPANY, [{"company_name": "a"}])
    product_df = make_df(spark, DIM_PRODUCT, [{"type_name": "a", "type_id": 7}])
    cases = {
        DIM_DATE: (
            day_1_df,
            {
                "date_key. unique": day_1_df,
                "quarter. not_null": day_2_df.withColumn("quarter", lit(None)),
            },
        ),
        DIM_COMPANY: (
            company_df,
            {"company_name. not_null": make_df(spark, DIM_COMPANY, [{}])},
        ),
        DIM_PRODUCT: (
            product_df,
            {
                "category. unique": product_df.drop("type_id"),
                "type_id. unique": product_df.fillna("b"),
            },
        ),
    }
    for spec, (valid_df, violations) in cases.items():
        table = warehouse.table(spec).append(valid_df)
        for constraint, invalid_df in violations.items():
            with pytest.raises(ConstraintViolation, match=constraint):
                table.append(invalid_df)
        assert warehouse.table(spec) == table


def test_checkpointer_keeps_only_latest_iteration_files(spark):
    checkpointer, files = IterationCheckpointer(), []
    with scratch_scope():
        for _ in range(2):
            with checkpointer.next():
                files.append(
                    Path(
                        materialize(spark.range(1))
                        .inputFiles()[0]
                        .removeprefix("file://")
                    )
                )
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_materialized_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = type(
        "Context", (), {"master": "yarn", "getCheckpointDir": lambda _: None}
    )()
    session = type("Session", (), {"sparkContext": context, "conf": {}})()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
