"""Tests for jobs that update the pay table. Each job must be idempotent: no strike, sweep or update is applied twice."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewhouse.errors import NotReady
from crewhouse.operators.strikes import Cooldown
from crewhouse.plans import pay
from crewhouse.plans.staff import publish_salary_updates
from crewhouse.sources.topic import stream_folder
from crewhouse.streaming import strikes as streams
from crewhouse.warehouse import tables
from tests.support import (
    make_arrow_table,
    utc_datetime,
    day,
    make_df,
    make_lexicon,
    make_pay_row,
    make_topic_record,
    collect_sorted_rows,
    run_with_crashes,
)

RUN_DATE = day("2024-10-01")


def create_strike_queue_df(spark, *strikes):
    return make_df(
        spark,
        "strike_queue",
        [
            (n, sender, "Yes", utc_datetime(time), 0)
            for n, (sender, time) in enumerate(strikes)
        ],
    )


def write_pay_state(warehouse, *rows):
    warehouse.table(tables.PAY).replace(make_df(warehouse.spark, "pay_state", rows))


def run_salary_handover(warehouse, run_date, salaries):
    schema = (
        "emp_id bigint, designation string, start_date date, end_date date, salary int"
    )
    rows = [
        (emp_id, "Lead", run_date, None, salary) for emp_id, salary in salaries.items()
    ]
    publish_salary_updates(warehouse, make_df(warehouse.spark, schema, rows), run_date)


def apply_strikes_in_mode(warehouse, base_dir, mode, *strikes):
    """Apply strikes via the queue consumer, a recount or the chat monitor, and return the resulting strike queue."""
    spark = warehouse.spark
    queue_df = create_strike_queue_df(spark, *strikes)
    if mode == "queue":
        pay.consume_strikes(warehouse, queue_df)
    elif mode == "recount":
        pay.recount_strikes(warehouse, queue_df, RUN_DATE, Cooldown.MONTHLY)
    else:
        # Generate one synthetic chat message per strike.
        records = [
            make_topic_record(n, utc_datetime(time), sender, 99, "rude")
            for n, (sender, time) in enumerate(strikes)
        ]
        pq.write_to_dataset(make_arrow_table("chat_topic", records), base_dir / "topic")
        monitor_args = stream_folder(spark, str(base_dir / "topic")), make_lexicon(
            spark, ["rude"], ["rude"]
        )
        streams.run_chat_monitor(
            warehouse, *monitor_args, run_date=RUN_DATE, keep_stored_counts=True
        )
        return queue_df.limit(0)
    return queue_df


def test_queued_strikes_are_applied_exactly_once_across_overlapping_batches(
    spark, warehouse
):
    write_pay_state(
        warehouse,
        make_pay_row(1, 1000),
        make_pay_row(2, 2000, strikes=8),
        make_pay_row(3, 3000),
    )
    strikes = [
        (1, "2024-01-05"),
        (2, "2024-01-05"),
        (1, "2024-01-05"),
        (2, "2024-01-06"),
        (9, "2024-01-01"),
    ]
    pay.consume_strikes(warehouse, create_strike_queue_df(spark, *strikes[:2]))
    run_with_crashes(
        warehouse,
        lambda restarted_warehouse: pay.consume_strikes(
            restarted_warehouse, create_strike_queue_df(spark, *strikes)
        ),
    )

    expected = [
        make_pay_row(1, 1000, 2),
        make_pay_row(2, 2000, 10),
        make_pay_row(3, 3000),
        make_pay_row(9, 1, 1, "A"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == expected
    assert collect_sorted_rows(warehouse.read(tables.STRIKE_HISTORY), "strike_id") == [
        (n,) for n in range(5)
    ]
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.strike_counts")) == [
        (1, 2),
        (2, 10),
        (3, 0),
        (9, 1),
    ]
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.salaries"))[0] == (
        1,
        "Clerk",
        1000,
        810,
    )


def test_sweep_expires_old_strikes_once_and_replay_does_not_restore_them(
    spark, warehouse
):
    write_pay_state(warehouse, make_pay_row(1, 1000), make_pay_row(2, 2000))
    queue_df = create_strike_queue_df(
        spark,
        (1, "2024-09-01T23:59:59"),
        (1, "2024-09-02"),
        (1, "2024-09-20"),
        *[(2, "2024-01-05")] * 10,
    )
    pay.consume_strikes(warehouse, queue_df)

    run_with_crashes(
        warehouse,
        lambda restarted_warehouse: pay.sweep_strikes(restarted_warehouse, RUN_DATE),
    )
    pay.consume_strikes(warehouse, queue_df)
    pay.sweep_strikes(warehouse, RUN_DATE)
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 1000, 2),
        make_pay_row(2, 2000, 10),
    ]
    assert collect_sorted_rows(warehouse.read(tables.STRIKE_HISTORY), "strike_id") == [
        (1,),
        (2,),
    ]

    pay.sweep_strikes(warehouse, day("2024-10-02"))
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 1000, 1),
        make_pay_row(2, 2000, 10),
    ]


def test_recount_applies_cooldown_and_leaves_future_strikes_queued(spark, warehouse):
    write_pay_state(warehouse, make_pay_row(1, 1000))
    queue_df = create_strike_queue_df(
        spark, *[(1, "2024-09-20")] * 3, (1, "2024-10-02")
    )
    pay.recount_strikes(warehouse, queue_df, RUN_DATE, Cooldown.MONTHLY)
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000, 2)]
    pay.consume_strikes(warehouse, queue_df)
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000, 3)]


@pytest.mark.parametrize("consumed_first", [False, True])
def test_snapshot_is_independent_of_consumer_progress(spark, warehouse, consumed_first):
    write_pay_state(warehouse, make_pay_row(1, 1000))
    queue_df = create_strike_queue_df(
        spark, (1, "2024-10-01T07:00:00"), (1, "2024-10-01T07:00:01")
    )
    if consumed_first:
        pay.consume_strikes(warehouse, queue_df)
    pay.take_snapshot(warehouse, queue_df, utc_datetime("2024-10-01T07:00:00"))
    assert collect_sorted_rows(warehouse.read(tables.SALARY_SNAPSHOT)) == [
        (1, 900, 1, utc_datetime("2024-10-01T07:00:00"))
    ]


def test_salary_merge_requires_updates_for_run_date(spark, warehouse):
    write_pay_state(warehouse, make_pay_row(1, 1000))
    run_salary_handover(warehouse, day("2024-09-30"), {1: 5000})
    with pytest.raises(NotReady):
        pay.reconcile_salaries(
            warehouse, create_strike_queue_df(spark, (1, "2024-09-30")), RUN_DATE
        )
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000)]
    assert warehouse.ledger.last_run(tables.PAY.name).status == "Failed"


def test_salary_merge_reverses_snapshot_deductions_exactly_once_despite_crashes(
    spark, warehouse
):
    write_pay_state(
        warehouse,
        make_pay_row(1, 1000, 1),
        make_pay_row(2, 1000, 1),
        make_pay_row(3, 1, 2, "A"),
        make_pay_row(5, 700),
    )
    run_salary_handover(warehouse, RUN_DATE, {1: 900, 2: 1800, 3: 3000, 4: 4000})
    queue_df = create_strike_queue_df(spark, (2, "2024-10-01T08:00:00"))
    run_with_crashes(
        warehouse,
        lambda restarted_warehouse: pay.reconcile_salaries(
            restarted_warehouse, queue_df, RUN_DATE
        ),
    )
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 1000, 1),
        make_pay_row(2, 2000, 2, "Lead"),
        make_pay_row(3, 3000, 2, "Lead"),
        make_pay_row(4, 4000, 0, "Lead"),
        make_pay_row(5, 700),
    ]


@pytest.mark.parametrize("mode", ["queue", "recount", "monitor"])
def test_strikes_after_snapshot_do_not_inflate_base_salary(warehouse, tmp_path, mode):
    write_pay_state(warehouse, *[make_pay_row(emp_id, 1000) for emp_id in (1, 2, 3)])
    strikes = [(emp_id, "2024-10-01T08:00") for emp_id in [1, *[2] * 12, 3]] + [
        (3, "2024-10-01T07:00")
    ]
    queue_df = apply_strikes_in_mode(warehouse, tmp_path, mode, *strikes)
    run_salary_handover(warehouse, RUN_DATE, {1: 2000, 2: 2000, 3: 1800})
    pay.reconcile_salaries(warehouse, queue_df, RUN_DATE)
    assert collect_sorted_rows(
        warehouse.read(tables.SALARY_SNAPSHOT).drop("as_of")
    ) == [(1, 1000, 0), (2, 1000, 0), (3, 900, 1)]
    salaries = collect_sorted_rows(
        warehouse.read(tables.PAY), "emp_id", "salary", "active_salary"
    )
    assert salaries == [(1, 2000, 1800), (2, 2000, 775), (3, 2000, 1620)]


@pytest.mark.parametrize("mode", ["recount", "monitor"])
def test_imported_strike_counts_and_deactivations_are_preserved(
    spark, warehouse, tmp_path, mode
):
    deactivated_early = (4, "Clerk", 1000, "INACTIVE", *make_pay_row(4, 1000, 2)[4:])
    imported_rows = [
        make_pay_row(1, 1000, 10),
        make_pay_row(2, 1000, 8),
        make_pay_row(3, 1000, 3),
        deactivated_early,
        make_pay_row(5, 1000, 2),
    ]
    pay.import_pay(warehouse, make_df(spark, "pay_state", imported_rows))
    strikes = [(emp_id, "2024-09-20") for emp_id in (3, 2, 2, 3)]
    if mode == "recount":
        apply_strikes_in_mode(warehouse, tmp_path, "queue", *strikes[:2])
    for _ in range(2):
        apply_strikes_in_mode(warehouse, tmp_path, mode, *strikes)
    expected_counts = {1: 10, 2: 10, 3: 4, 4: 10, 5: 2}
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(emp_id, 1000, count) for emp_id, count in expected_counts.items()
    ]


def test_queue_consumer_requires_pay_table_and_reads_each_strike_once(
    spark, warehouse, monkeypatch
):
    queue_df = create_strike_queue_df(spark, *[(1, "2024-09-20")] * 4)
    queue_table = warehouse.table(tables.STRIKE_QUEUE)
    queue_table.append(queue_df.filter("strike_id < 3"))
    with pytest.raises(NotReady):
        streams.consume_queue(warehouse)
    with pytest.raises(NotReady):
        pay.recount_strikes(warehouse, queue_df, RUN_DATE, Cooldown.MONTHLY)

    batch_sizes = []

    def record_size_and_consume(warehouse, batch_df):
        batch_sizes.append(batch_df.count())
        pay.consume_strikes(warehouse, batch_df)

    monkeypatch.setattr(streams, "consume_strikes", record_size_and_consume)
    write_pay_state(warehouse, make_pay_row(1, 1000))
    streams.consume_queue(warehouse)
    queue_table.append_missing(queue_df)
    streams.consume_queue(warehouse)
    assert batch_sizes == [3, 1]
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000, 4)]


@pytest.mark.parametrize("recounted", [False, True])
def test_salary_merge_skips_consumed_queue_files(spark, warehouse, recounted):
    write_pay_state(warehouse, make_pay_row(1, 1000))
    queue_df = create_strike_queue_df(
        spark, (1, "2024-10-01T05:00"), (1, "2024-10-01T06:00"), (1, "2024-10-01T08:00")
    )
    queue_table = warehouse.table(tables.STRIKE_QUEUE)
    queue_table.append(queue_df.filter("strike_id = 0"))
    streams.consume_queue(warehouse)
    if recounted:
        pay.recount_strikes(warehouse, queue_table.read(), RUN_DATE, Cooldown.MONTHLY)
    # Corrupt the consumed files so that any attempt to reread them fails.
    for file in Path(queue_table.folder.path).rglob("*.parquet"):
        file.write_text("not Parquet")
    queue_table.append(queue_df.filter("strike_id > 0"))

    run_salary_handover(warehouse, RUN_DATE, {1: 1620})
    for _ in range(2):
        streams.reconcile_with_queue(warehouse, RUN_DATE)
    assert collect_sorted_rows(
        warehouse.read(tables.SALARY_SNAPSHOT), "active_salary", "strike_cnt"
    ) == [(810, 2)]
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 2000, 3, "Lead")
    ]


def test_salary_merge_does_not_consume_strikes_when_updates_are_not_ready(
    spark, warehouse
):
    write_pay_state(warehouse, make_pay_row(1, 1000))
    warehouse.table(tables.STRIKE_QUEUE).append(
        create_strike_queue_df(spark, (1, "2024-09-30"))
    )
    with pytest.raises(NotReady):
        streams.reconcile_with_queue(warehouse, RUN_DATE)
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(1, 1000)]
    assert collect_sorted_rows(
        warehouse.read(tables.SALARY_SNAPSHOT), "strike_cnt"
    ) == [(1,)]
