"""Tests for frequently updated keyed tables: merges write only changed rows and are atomic for readers."""

import pytest
from pyspark.sql import functions as F

from crewhouse.errors import NotReady
from crewhouse.warehouse import TableSpec, keyed
from crewhouse.warehouse.journal import Journal
from tests.support import (
    Stopped,
    list_data_files,
    make_df,
    reopen_warehouse,
    collect_sorted_rows,
    stopping_at,
)

SCHEMA = "id bigint, total bigint"
VIEWS = {"sums": "SELECT sum(total) AS total FROM {table}"}
TOTALS = TableSpec("totals", SCHEMA, key=("id",), changes_often=True, views=VIEWS)
STORED = [(key, 0) for key in range(100)]


@pytest.fixture
def table(spark, warehouse):
    totals_table = warehouse.table(TOTALS)
    totals_table.replace(make_df(spark, SCHEMA, STORED))
    return totals_table


def add(table, *keys, marks=None):
    def sum_totals(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("id")
            .agg(F.sum("total").alias("total"))
        )

    table.merge(
        make_df(table.spark, SCHEMA, [(key, 1) for key in keys]), sum_totals, marks
    )


def test_merges_write_only_changed_rows_and_are_periodically_compacted(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(keyed, "MOST_CHANGES", 2)
    base_files = list_data_files(table.slots.folder.path)
    add(table, 1, 100)
    assert table.slots.read().count() == 102
    for keys in ([1], [2], [], [1], [3], [1], [2]):
        add(table, *keys)
    assert (
        base_files < list_data_files(table.slots.folder.path)
        and len(table.slots.partitions()) <= 6
    )
    expected = sorted((dict(STORED) | {1: 4, 2: 2, 3: 1, 100: 1}).items())
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == expected
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.sums")) == [(8,)]


def test_readers_see_previous_snapshot_until_merge_commits(spark, warehouse, table):
    snapshot_df = reopen_warehouse(warehouse).read(TOTALS)
    with stopping_at(Journal, "update", after=1), pytest.raises(Stopped):
        add(table, 1, marks={"batch": 1})
    assert table.slots.read().count() == 101 and table.mark("batch") is None
    assert (
        collect_sorted_rows(reopen_warehouse(warehouse).read(TOTALS))
        == collect_sorted_rows(spark.table(table.name))
        == STORED
    )

    table = reopen_warehouse(warehouse).table(TOTALS)
    add(table, 1, marks={"batch": 1})
    table.compact()
    assert collect_sorted_rows(snapshot_df) == STORED
    assert (collect_sorted_rows(spark.table(table.name))[1], table.mark("batch")) == (
        (1, 1),
        1,
    )


def test_merge_aborts_before_writing_on_concurrent_modification(warehouse, table):
    add(reopen_warehouse(warehouse).table(TOTALS), 1)
    with pytest.raises(NotReady):
        add(table, 2)
    assert collect_sorted_rows(warehouse.read(TOTALS).filter("total > 0")) == [(1, 1)]
