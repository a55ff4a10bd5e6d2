"""End-to-end tests of the warehouse jobs through the CLI. All employees and messages are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from crewhouse import cli
from crewhouse.plans.chat import read_chat_history
from crewhouse.sources.feeds import EMPLOYEE, LEAVE, QUOTA, TIMEFRAME
from crewhouse.warehouse import JdbcDatabase, tables
from tests.support import (
    make_arrow_table,
    utc_datetime,
    data_dir,
    write_landing_file,
    to_epoch_seconds,
    make_pay_row,
    make_topic_record,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = [
        "--warehouse",
        warehouse.root.path,
        "--database",
        warehouse.database,
    ]
    return lambda *args: cli.main([*map(str, args), *warehouse_args])


@pytest.fixture
def chat(tmp_path):
    """Create a topic directory, a vocabulary file and a marked-words file, and return their CLI options."""
    (tmp_path / "topic").mkdir()
    rows = [
        make_topic_record(1, utc_datetime("2024-01-02T06:00"), "1", 2, "rude"),
        make_topic_record(2, utc_datetime("2024-01-02T06:01"), 2, 1, "fine"),
    ]
    pq.write_table(
        make_arrow_table("chat_topic", rows), tmp_path / "topic" / "records.parquet"
    )
    (tmp_path / "vocab.json").write_text('["fine"]\n["rude"]\n')
    (tmp_path / "marked.json").write_text('["rude"]')
    return (
        "--topic",
        tmp_path / "topic",
        "--vocab",
        tmp_path / "vocab.json",
        "--marked",
        tmp_path / "marked.json",
    )


def test_pay_pipeline_end_to_end(run, warehouse, landing, chat):
    write_landing_file(landing, EMPLOYEE, "2024-01-01", "Ann,30,1")
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-01",
        f"1,Clerk,{to_epoch_seconds('2020-01-01')},,1000",
    )
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-02",
        f"1,Lead,{to_epoch_seconds('2024-01-02')},,1800",
        name="late, fixed.csv",
    )

    run("monitor", *chat)
    with pytest.raises(SystemExit) as exc_info:
        run("consume-strikes")
    assert exc_info.value.code == os.EX_TEMPFAIL
    run("staff-day", "--run-date", "2024-01-01", "--landing", landing.root.path)
    run("consume-strikes")
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000, 1)]

    with pytest.raises(SystemExit) as exc_info:
        run("reconcile-salaries", "--run-date", "2024-01-02")
    assert exc_info.value.code == os.EX_TEMPFAIL
    run("staff-day", "--run-date", "2024-01-02", "--landing", landing.root.path)
    run("reconcile-salaries", "--run-date", "2024-01-02")
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 2000, 1, "Lead")
    ]

    run("sweep-strikes", "--run-date", "2024-02-01")
    run("compact", "pay")
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 2000, 0, "Lead")
    ]

    run("archive-files", "--landing", landing.root.path)
    assert (
        collect_sorted_rows(warehouse.read(tables.FILE_STATES), "file_state")
        == [("PROCESSED",)] * 3
    )


def test_leave_pipeline_end_to_end(run, warehouse, landing, tmp_path):
    write_landing_file(landing, QUOTA, "2024", "1,1,2024")
    write_landing_file(
        landing, LEAVE, "2024-01-05", "1,2024-01-10,ACTIVE", "1,2024-02-30,ACTIVE"
    )
    run("check-files", "--landing", landing.root.path)
    run("leave-day", "--run-date", "2024-02-01", "--landing", landing.root.path)
    run("quota-notices", "--run-date", "2024-02-01", "--outbox", tmp_path / "outbox")
    run("leave-flags", "--run-date", "2024-01-05")
    run(
        "backfill-leave",
        "--since",
        "2024-01-05",
        "--run-date",
        "2024-01-06",
        "--landing",
        landing.root.path,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.UPCOMING_LEAVE_FLAGS), "emp_id", "exceeds_limit"
    ) == [(1, "no")]
    assert (
        warehouse.ledger.last_run(tables.UPCOMING_LEAVE_HISTORY.name).status
        == "Success"
    )
    assert collect_sorted_rows(warehouse.read(tables.QUARANTINE), "text") == [
        ("1,2024-02-30,ACTIVE",)
    ]
    notices = [path.read_text() for path in (tmp_path / "outbox").rglob("*.txt")]
    assert notices == [
        "2024-02-01: employee 1 (name unknown) has used 1 of 1 leave days this year.\n"
    ]


def test_store_history_is_idempotent_and_queryable_by_employee(run, warehouse, chat):
    for _ in range(2):
        run("store-history", *chat)
    history = collect_sorted_rows(
        read_chat_history(warehouse, 2), "side", "other_id", "vocab_words", "is_flagged"
    )
    assert history == [("RECEIVED", 1, ["rude"], "Yes"), ("SENT", 1, ["fine"], "No")]


def test_topic_and_strike_queue_consumers_populate_their_tables(run, warehouse, chat):
    run("land-topic", *chat[:2])
    run("track-chat", "counts", *chat)
    run("monitor", *chat)
    run("track-strikes", "--source", warehouse.inspect(tables.STRIKE_QUEUE).folder.path)
    assert collect_sorted_rows(warehouse.read(tables.TOPIC_ARCHIVE), "msg_offset") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.FLAGGED_COUNTS).drop("last_flagged_at")
    ) == [(1, 1, 0), (2, 0, 1)]
    assert collect_sorted_rows(
        warehouse.read(tables.STRIKE_STANDINGS), "emp_id", "total_strikes"
    ) == [(1, 1)]


def test_track_commands_ingest_landing_files_incrementally(run, warehouse, landing):
    run("track-positions", "--landing", landing.root.path)
    write_landing_file(
        landing, TIMEFRAME, "2024-01-01", "7,Clerk,0,,1000", "8,Clerk,0,soon,1000"
    )
    run("track-positions", "--landing", landing.root.path)
    assert collect_sorted_rows(
        warehouse.read(tables.POSITIONS), "emp_id", "salary"
    ) == [(7, 1000)]

    write_landing_file(
        landing,
        LEAVE,
        "2024-01-02",
        "7,2024-01-10,CANCELLED",
        "7,2024-01-10,ACTIVE",
        "7,2024-01-10",
        name="b.csv",
    )
    run("track-leave", "--landing", landing.root.path)
    write_landing_file(
        landing,
        LEAVE,
        "2024-01-02",
        "7,2024-01-11,CANCELLED",
        "7,2024-01-10,CANCELLED",
        name="a.csv",
    )
    run("track-leave", "--landing", landing.root.path)
    assert collect_sorted_rows(
        warehouse.read(tables.LEAVE_TOTALS), "emp_id", "active_days", "other_days"
    ) == [(7, 1, 1)]


def test_every_pay_change_is_replicated_over_jdbc(run, landing, chat, monkeypatch):
    replicated_salaries = []

    def fake_replace(database, table, df):
        if table == tables.PAY.name:
            replicated_salaries.extend(collect_sorted_rows(df, "active_salary"))

    monkeypatch.setattr(JdbcDatabase, "replace", fake_replace)
    write_landing_file(landing, TIMEFRAME, "2024-01-01", "1,Clerk,0,,1000")
    write_landing_file(landing, TIMEFRAME, "2024-01-02", "1,Lead,86400,,1800")
    run("monitor", *chat)
    for command in [
        ("staff-day", "--run-date", "2024-01-01", "--landing", landing.root.path),
        ("consume-strikes",),
        ("consume-strikes",),
        ("staff-day", "--run-date", "2024-01-02", "--landing", landing.root.path),
        ("reconcile-salaries", "--run-date", "2024-01-02"),
        ("sweep-strikes", "--run-date", "2024-02-01"),
        ("recount-strikes", "--run-date", "2024-02-01", "--cooldown", "plain"),
        ("monitor", *chat, "--with-pay", "--cooldown", "plain"),
    ]:
        run(*command, "--jdbc-url", "jdbc:example://nowhere/pay")
    assert replicated_salaries == [(1000,), (900,), (1800,), (2000,), (1800,), (1800,)]


@pytest.mark.usefixtures("run")
def test_query_writes_full_result(tmp_path):
    cli.main(
        [
            "query",
            "working_days",
            "--data",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows >= 365
