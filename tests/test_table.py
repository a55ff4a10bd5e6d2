"""Tests for warehouse tables: write scope, read visibility and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crewhouse.errors import NotReady
from crewhouse.operators.groups import upsert
from crewhouse.warehouse import Layout, Table, TableSpec, Warehouse
from crewhouse.warehouse.journal import Journal
from tests.support import (
    Stopped,
    list_data_files,
    day,
    make_df,
    partitions_read,
    reopen_warehouse,
    collect_sorted_rows,
    stopping_at,
)

SCHEMA = "id int, part int, value string"
PARTITIONED = TableSpec(
    "divided",
    SCHEMA,
    key=("id",),
    partition_by=("part",),
    views={"ids": "SELECT id FROM {table}"},
)
PLAIN = TableSpec("plain", SCHEMA, key=("id",))
INITIAL_ROWS = [(1, 1, "old"), (2, 2, "old")]

parametrize_table_specs = pytest.mark.parametrize(
    "spec", [PARTITIONED, PLAIN], ids=lambda spec: spec.name
)


def create_populated_table(warehouse, spec):
    table = warehouse.table(spec)
    table.replace(make_df(warehouse.spark, SCHEMA, INITIAL_ROWS))
    return table


def by_id(target_df, updates_df):
    return upsert(target_df, updates_df, ["id"])


@parametrize_table_specs
def test_append_adds_only_missing_keys(spark, warehouse, spec):
    table = create_populated_table(warehouse, spec)
    for rows in ([(2, 2, "new"), (3, 3, "new")], [(3, 3, "newer")], []):
        table.append_missing(make_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (3, 3, "new")]


def test_merge_rewrites_only_affected_partitions_and_registers_new_ones(
    spark, warehouse
):
    table = create_populated_table(warehouse, PARTITIONED)
    assert collect_sorted_rows(spark.table(table.name), "id") == [(1,), (2,)]
    files_before = list_data_files(table.folder.path)
    table.merge(make_df(spark, SCHEMA, [(2, 2, "new"), (3, 3, "new")]), by_id)
    assert {
        name.split("/")[0] for name in files_before & list_data_files(table.folder.path)
    } == {"part=1"}
    assert collect_sorted_rows(spark.table(table.name), "id", "value") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.ids")) == [
        (1,),
        (2,),
        (3,),
    ]


@parametrize_table_specs
def test_replace_can_read_from_target_table_and_leaves_no_stale_rows(warehouse, spec):
    table = create_populated_table(warehouse, spec)
    table.replace(table.read().filter(F.col("id") == 2))
    assert collect_sorted_rows(table.read()) == [(2, 2, "old")]
    table.replace(table.read().limit(0))
    assert collect_sorted_rows(table.read()) == []


@parametrize_table_specs
def test_job_records_row_count_without_scanning_table(spark, warehouse, spec):
    dirty_df = make_df(spark, SCHEMA, [*INITIAL_ROWS, *INITIAL_ROWS, (None, 3, None)])
    empty_join_df = dirty_df.distinct().join(
        dirty_df.filter("id > 2"), "id", "left_semi"
    )
    with partitions_read(spec) as scanned_partitions:
        for df in (
            empty_join_df,
            dirty_df,
            dirty_df.limit(0),
            dirty_df.distinct(),
            empty_join_df,
        ):
            with warehouse.job(spec, "rebuild", day("2024-01-01")) as table:
                table.replace(df)
    assert [
        count
        for _, count in collect_sorted_rows(
            warehouse.ledger.records(), "run_id", "row_count"
        )
    ] == [0, 5, 0, 3, 0]
    assert scanned_partitions == []


def test_row_count_reflects_each_write_operation(spark, warehouse):
    def make_single_row_df(key, partition):
        return make_df(spark, SCHEMA, [(key, partition, "new")])

    table = create_populated_table(warehouse, PARTITIONED)
    table.append(make_single_row_df(3, 2))
    assert table.count() == 3
    table.merge(make_single_row_df(4, 1), by_id)
    assert table.count() == 4
    table.fill("part=1", make_single_row_df(1, 1))
    assert table.count() == 3
    table.replace(make_single_row_df(5, 3), ["part=1"])
    assert table.count() == 3
    reopen_warehouse(warehouse).table(PARTITIONED).append(make_single_row_df(6, 3))
    assert warehouse.table(PARTITIONED).count() == table.read().count() == 4


def test_crash_before_journal_update_leaves_table_unchanged(spark, warehouse):
    table = create_populated_table(warehouse, PARTITIONED)
    with stopping_at(Journal, "update"), pytest.raises(Stopped):
        table.merge(make_df(spark, SCHEMA, [(2, 2, "new")]), by_id, {"batch": 1})
    table = reopen_warehouse(warehouse).table(PARTITIONED)
    assert (collect_sorted_rows(table.read()), table.mark("batch")) == (
        INITIAL_ROWS,
        None,
    )


@parametrize_table_specs
def test_crash_after_deleting_old_files_causes_no_data_loss(spark, warehouse, spec):
    table = create_populated_table(warehouse, spec)
    with stopping_at(Table, "_copy_in"), pytest.raises(Stopped):
        table.replace(
            by_id(table.read(), make_df(spark, SCHEMA, [(2, 2, "new")])),
            marks={"batch": 1},
        )
    for name in list_data_files(table.folder.path):
        Path(table.folder.path, name).unlink()
    table = reopen_warehouse(warehouse).table(spec)
    assert (collect_sorted_rows(table.read()), table.mark("batch")) == (
        [(1, 1, "old"), (2, 2, "new")],
        1,
    )


def test_interrupted_initial_write_rolls_back_data_and_progress_markers(
    spark, warehouse
):
    with stopping_at(Journal, "update", after=1), pytest.raises(Stopped):
        warehouse.table(PARTITIONED).replace(
            make_df(spark, SCHEMA, INITIAL_ROWS), marks={"batch": 1}
        )
    table = reopen_warehouse(warehouse).table(PARTITIONED)
    assert (collect_sorted_rows(table.read()), table.mark("batch")) == ([], None)


def test_read_raises_on_pending_commit_without_attempting_recovery(warehouse):
    table = create_populated_table(warehouse, PLAIN)
    with stopping_at(Table, "_copy_in"), pytest.raises(Stopped):
        table.compact()
    files_before = list_data_files(table.folder.path)
    with pytest.raises(NotReady):
        reopen_warehouse(warehouse).read(PLAIN)
    assert list_data_files(table.folder.path) == files_before


def test_stale_writer_cannot_overwrite_concurrent_change(spark, warehouse):
    stale_table = create_populated_table(warehouse, PLAIN)
    reopen_warehouse(warehouse).table(PLAIN).merge(
        make_df(spark, SCHEMA, [(3, 3, "new")]), by_id
    )
    with pytest.raises(NotReady):
        stale_table.replace(make_df(spark, SCHEMA, INITIAL_ROWS))
    assert collect_sorted_rows(warehouse.read(PLAIN)) == [*INITIAL_ROWS, (3, 3, "new")]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    table = create_populated_table(warehouse, PARTITIONED)
    table.append(make_df(spark, SCHEMA, [(3, 2, "new")]))
    table.compact(["part=2"])
    assert len(list_data_files(table.folder.path)) == 2
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (3, 2, "new")]


def test_warehouse_retains_original_layout(spark, warehouse):
    reopened = Warehouse(
        spark,
        warehouse.root.path,
        warehouse.database,
        layout=Layout(buckets=64, daily=True),
    )
    assert reopened.layout == warehouse.layout
