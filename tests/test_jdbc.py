"""Tests for the JDBC operations used by the jobs. Spark's JDBC reader and writer are mocked with in-memory tables."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from crewhouse.plans import staff
from crewhouse.sources.feeds import TIMEFRAME
from crewhouse.warehouse import JdbcDatabase
from tests.support import (
    day,
    write_landing_file,
    make_df,
    make_pay_row,
    collect_sorted_rows,
)

# The URL and password are dummy test values.
DATABASE = JdbcDatabase(
    "jdbc:example://nowhere/pay", {"password": "not-a-secret"}, connections=3
)
SCHEMA = "id bigint, value string"


@pytest.fixture
def stored(spark, monkeypatch):
    rows_by_table = {}

    def fake_write(writer, url, table, mode, properties):
        assert (url, properties) == (
            DATABASE.url,
            {"truncate": "true", "numPartitions": "3", **DATABASE.options},
        )
        rows_by_table[table] = (
            rows_by_table.get(table, []) if mode == "append" else []
        ) + collect_sorted_rows(writer._df)

    def fake_reader(database, session, table):
        mock_reader = mock.Mock(
            load=lambda: make_df(session, SCHEMA, rows_by_table[table])
        )
        mock_reader.options.return_value = mock_reader
        return mock_reader

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    monkeypatch.setattr(JdbcDatabase, "_reader", fake_reader)
    return rows_by_table


def test_append_missing_skips_existing_keys(spark, stored):
    for rows in ([(1, "a"), (3, "c")], [(2, "b"), (3, "again")], []):
        DATABASE.append_missing("queue", make_df(spark, SCHEMA, rows), "id")
    assert collect_sorted_rows(DATABASE.read(spark, "queue", "id")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_timeline_load_replicates_pay_table_then_salary_updates(
    warehouse, landing, stored
):
    write_landing_file(landing, TIMEFRAME, "2024-01-01", "1,Clerk,0,,1000")
    write_landing_file(landing, TIMEFRAME, "2024-01-02", "1,Lead,86400,,2000")
    for run_date in ("2024-01-01", "2024-01-02"):
        staff.load_timeline(warehouse, landing, day(run_date), DATABASE)
    assert stored == {
        "pay": [make_pay_row(1, 1000)],
        "salary_update": [(1, "Lead", 2000)],
    }


def test_repr_omits_credentials():
    assert "secret" not in repr(DATABASE)
