"""Streaming results must match batch results regardless of arrival order or where a crash occurs.

Chat messages and all other rows are randomly generated. They cluster around month boundaries so that late-arriving
rows affect earlier conversations, time windows and cooldowns.
"""

import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from crewhouse.errors import NotReady
from crewhouse.operators.strikes import Cooldown, count_live_strikes
from crewhouse.queries import streams_sql
from crewhouse.queries.inputs import RUN_DATE, Inputs
from crewhouse.sources.extracts import stream_files
from crewhouse.streaming import chat_metrics, feeds, monitor, strikes
from crewhouse.streaming.reader import Reader, run_stream
from crewhouse.warehouse import KeyedTable, Table, tables
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_results_equal,
    utc_datetime,
    day,
    to_epoch_seconds,
    make_pay_row,
    make_topic_record,
    reopen_warehouse,
    collect_sorted_rows,
    run_sql,
    run_with_crashes,
    stopping_at,
    make_word_list_rows,
)

BATCHES = 3


def generate_chat_records(rng):
    def random_timestamp():
        base_time = utc_datetime(rng.choice(["2024-08-31T21:00", "2024-09-30T21:00"]))
        return base_time + timedelta(minutes=15 * rng.randrange(24))

    messages = ["fine", "fine day", "rude", "a rude day", "Rude", None]
    emp_ids = [1, 1, 1, 2, 2, "3", 4, None]
    rows = [
        make_topic_record(
            n, random_timestamp(), *rng.choices(emp_ids, k=2), rng.choice(messages)
        )
        for n in range(170)
    ]
    rows += [
        (900, random_timestamp(), 1, '{"sender": 1, "rec'),
        (901, random_timestamp(), None, None),
    ]
    return rows + rng.choices(rows, k=60)


def generate_queued_strikes(rng):
    timestamps = [
        utc_datetime("2024-08-15"),
        utc_datetime("2024-09-01"),
        utc_datetime("2024-09-20T07:00"),
        utc_datetime("2024-10-01"),
        utc_datetime("2024-10-02"),
    ]
    return [
        (n, rng.choice([1, 1, 1, 1, 2, 2, 3, 4]), "Yes", rng.choice(timestamps), 0)
        for n in range(60)
    ]


def generate_leave_requests(rng):
    leave_dates = [day("2024-01-29") + timedelta(n) for n in range(7)] + [None]
    column_choices = [
        [day("2024-01-01"), day("2024-01-02")],
        [1, 2, None],
        leave_dates,
        ["ACTIVE", "ACTIVE", "CANCELLED", None],
    ]
    return [(n, *map(rng.choice, column_choices)) for n in range(60)]


def generate_timeframes(rng):
    starts = [
        to_epoch_seconds("2020-01-01"),
        to_epoch_seconds("2022-01-01T10:00"),
        None,
    ]
    ends = [None, None, float("nan"), 1.7e9]
    column_choices = [
        [*range(8), None],
        ["Aide", "Clerk", None],
        starts,
        ends,
        [100, 200, None],
    ]
    return [(n, day("2024-01-01"), *map(rng.choice, column_choices)) for n in range(40)]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write Parquet extracts, splitting each streaming source's rows across several files in random order."""
    data_dir = tmp_path_factory.mktemp("extracts")
    rng = random.Random(5)
    streaming_sources = {
        "chat_topic": generate_chat_records(rng),
        "strike_queue": generate_queued_strikes(rng),
        "leave_feed": generate_leave_requests(rng),
        "timeframe_feed": generate_timeframes(rng),
    }
    for name, rows in streaming_sources.items():
        rng.shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()
        for batch_index in range(BATCHES):
            pq.write_table(
                make_arrow_table(name, rows[batch_index::BATCHES]),
                data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
            )
    static_sources = {
        "word_lists": make_word_list_rows(["fine", "day", "rude"], ["rude"]),
        "holiday_feed": [(1, day("2024-01-01"), "Winter", day("2024-01-30"))],
        "pay_state": [
            make_pay_row(1, 1000),
            make_pay_row(2, 2000, strikes=4),
            make_pay_row(3, 3000),
            make_pay_row(7, 7000),
        ],
    }
    for name, rows in static_sources.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return Inputs(spark, str(data_dir))


def stream_one_file_per_batch(inputs, name):
    return stream_files(
        inputs.spark, f"{inputs.data_dir}/{name}.parquet", name, batch_bytes=1
    )


def assert_matches_sql(result, inputs, sql):
    expected = run_sql(inputs.data_dir, sql)
    assert expected.num_rows > 0
    assert_results_equal(result, expected)


@pytest.mark.parametrize(
    ("job", "spec", "sql"),
    [
        (
            chat_metrics.count_flagged,
            tables.FLAGGED_COUNTS,
            streams_sql.STREAM_FLAGGED_COUNTS,
        ),
        (
            chat_metrics.watch_flag_rate,
            tables.FLAG_RATE_PERIODS,
            streams_sql.STREAM_FLAG_RATE_WINDOWS,
        ),
        (
            chat_metrics.detect_flagged_replies,
            tables.FLAGGED_REPLIES,
            streams_sql.STREAM_FLAGGED_REPLIES,
        ),
        (
            chat_metrics.track_conversations,
            tables.CONVERSATIONS,
            streams_sql.STREAM_CONVERSATIONS,
        ),
    ],
    ids=["counts", "periods", "replies", "conversations"],
)
def test_chat_metric_matches_batch_result(warehouse, inputs, job, spec, sql):
    lexicon = inputs.lexicon()
    run_with_crashes(
        warehouse,
        lambda restarted: job(
            restarted, stream_one_file_per_batch(inputs, "chat_topic"), lexicon
        ),
    )
    assert_matches_sql(warehouse.read(spec), inputs, sql)


def test_flagged_counts_are_complete_when_new_stream_replaces_crashed_one(
    warehouse, inputs
):
    lexicon = inputs.lexicon()
    with stopping_at(KeyedTable, "merge", after=1), pytest.raises(
        Exception, match=Stopped.__name__
    ):
        chat_metrics.count_flagged(
            warehouse, stream_one_file_per_batch(inputs, "chat_topic"), lexicon
        )
    chat_metrics.count_flagged(
        reopen_warehouse(warehouse),
        inputs.stream("chat_topic"),
        lexicon,
        Reader(name="again"),
    )
    assert_matches_sql(
        warehouse.read(tables.FLAGGED_COUNTS), inputs, streams_sql.STREAM_FLAGGED_COUNTS
    )


def test_monitor_enqueues_flagged_messages_exactly_once_despite_crash_before_queue_write(
    spark, warehouse, inputs
):
    chat_stream = stream_one_file_per_batch(inputs, "chat_topic")
    lexicon = inputs.lexicon()
    with stopping_at(Table, "append_missing", after=3), pytest.raises(
        Exception, match=Stopped.__name__
    ):
        monitor.monitor_messages(warehouse, chat_stream, lexicon)
    monitor.monitor_messages(reopen_warehouse(warehouse), chat_stream, lexicon)

    messages_df = warehouse.read(tables.MESSAGES)
    queue_df = warehouse.read(tables.STRIKE_QUEUE)
    assert_matches_sql(
        messages_df.drop("claim"), inputs, streams_sql.STREAM_MESSAGE_MONITOR
    )
    flagged_rows = collect_sorted_rows(
        messages_df.filter("is_flagged = 'Yes'"), "msg_offset", "sender", "sent_at"
    )
    assert (
        collect_sorted_rows(queue_df, "strike_id", "sender", "strike_time")
        == flagged_rows
    )
    assert set(collect_sorted_rows(queue_df, "batch_id")) == {
        (n,) for n in range(BATCHES)
    }
    received_df = spark.table(f"{warehouse.database}.received_messages")
    assert collect_sorted_rows(
        received_df, "msg_offset", "emp_id"
    ) == collect_sorted_rows(messages_df, "msg_offset", "receiver")


def test_archive_is_idempotent_on_full_topic_replay(warehouse, inputs):
    monitor.archive_topic(warehouse, stream_one_file_per_batch(inputs, "chat_topic"))
    monitor.archive_topic(warehouse, inputs.stream("chat_topic"), Reader(name="again"))
    assert_results_equal(
        warehouse.read(tables.TOPIC_ARCHIVE).drop("sent_date"),
        inputs["chat_topic"].distinct(),
    )


def test_standings_include_late_strikes_and_apply_cooldowns_without_new_records(
    warehouse, inputs
):
    strike_stream = stream_one_file_per_batch(inputs, "strike_queue")
    run_with_crashes(
        warehouse,
        lambda restarted: strikes.track_strikes(
            restarted, strike_stream, run_date=RUN_DATE
        ),
    )
    standings_df = warehouse.read(tables.STRIKE_STANDINGS).drop("effective_strikes")
    assert_matches_sql(standings_df, inputs, streams_sql.STREAM_STRIKE_STATE)

    for run_date, cooldown in [
        (day("2024-11-01"), Cooldown.MONTHLY),
        (day("2024-10-05"), Cooldown.ROLLING),
    ]:
        strikes.track_strikes(
            warehouse, strike_stream, run_date=run_date, cooldown=cooldown
        )
        expected_df = count_live_strikes(inputs.strikes(), run_date, cooldown)
        assert_results_equal(
            warehouse.read(tables.STRIKE_STANDINGS).select(expected_df.columns),
            expected_df,
        )
    strikes.track_strikes(warehouse, strike_stream, run_date=day("2025-10-01"))
    assert set(
        collect_sorted_rows(warehouse.read(tables.STRIKE_STANDINGS), "strike_cnt")
    ) == {(0,), (10,)}


def test_chat_monitor_updates_pay_end_to_end_despite_crashes(warehouse, inputs):
    chat_stream = stream_one_file_per_batch(inputs, "chat_topic")
    lexicon = inputs.lexicon()
    with pytest.raises(NotReady):
        strikes.run_chat_monitor(warehouse, chat_stream, lexicon)
    warehouse.table(tables.PAY).replace(inputs["pay_state"])
    run_with_crashes(
        warehouse,
        partial(
            strikes.run_chat_monitor,
            records=chat_stream,
            lexicon=lexicon,
            run_date=RUN_DATE,
        ),
    )
    assert_matches_sql(
        warehouse.read(tables.PAY), inputs, streams_sql.STREAM_MESSAGES_TO_SALARY
    )


def test_leave_totals_reflect_effective_requests(warehouse, inputs):
    leave_stream = stream_one_file_per_batch(inputs, "leave_feed")
    run_with_crashes(
        warehouse,
        lambda restarted: feeds.track_leave_totals(
            restarted, leave_stream, inputs.calendar()
        ),
    )
    assert_matches_sql(
        warehouse.read(tables.LEAVE_TOTALS), inputs, streams_sql.STREAM_LEAVE_TOTALS
    )


def test_late_arriving_timeframe_does_not_overwrite_newer_position(warehouse, inputs):
    timeframe_stream = stream_one_file_per_batch(inputs, "timeframe_feed")
    run_with_crashes(
        warehouse, lambda restarted: feeds.track_positions(restarted, timeframe_stream)
    )
    assert_matches_sql(
        warehouse.read(tables.POSITIONS), inputs, streams_sql.STREAM_CURRENT_POSITIONS
    )


def test_running_stream_invokes_idle_callback_when_no_data_arrives(
    spark, warehouse, inputs
):
    batch_ids = []

    def crash_when_idle():
        if len(batch_ids) == BATCHES:
            raise Stopped

    stream = stream_one_file_per_batch(inputs, "leave_feed")
    config = Reader(every=timedelta(milliseconds=200))
    with pytest.raises(Stopped):
        run_stream(
            warehouse,
            "idle",
            stream,
            config,
            lambda _, batch_id: batch_ids.append(batch_id),
            crash_when_idle,
        )
    assert spark.streams.active == []
