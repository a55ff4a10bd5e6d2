"""Tests for file ingestion, the run ledger and data quality. All files are synthetic, and some are deliberately malformed."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from crewhouse.operators import intake, quality, runs
from crewhouse.plans.intake import ingest_files, archive_files
from crewhouse.sources import feeds
from crewhouse.warehouse import tables
from tests.support import (
    utc_datetime,
    day,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

NOON = utc_datetime("2024-10-01T12:00")

FILES = {
    "raw/a.csv": (
        "employee",
        'name,age,emp_id\r\n"Doe, ""Ann""",,1\r\n\r\nBo,old,2\r\nCy,3\r\nD"e,4,5\r\n',
    ),
    "raw/b.csv": ("employee", "emp_id,name,age\n1,Ann,30\n"),
    "raw/c.csv": ("holiday", "reason,date"),
    "raw/d.csv": ("holiday", ""),
    "raw/e.csv": ("payslips", "reason,date\nx,2024-01-01"),
}


@pytest.fixture
def files(spark):
    return make_df(
        spark,
        "landing_files",
        [(path, 1, feed, NOON, text) for path, (feed, text) in FILES.items()],
    )


def create_ledger_df(spark, *records):
    """Build a run ledger from (site, table, status, load type, files) tuples, all with the same timestamp."""
    rows = [
        (run_id, site, table, "job", NOON, *outcome, None)
        for run_id, (site, table, *outcome) in enumerate(records)
    ]
    return make_df(spark, "run_ledger", rows)


def test_file_validation_counts_each_line_once_by_status_in_single_scan(files):
    summary_df = intake.summarize_file_validation(intake.validate_lines(files))
    assert get_executed_plan(summary_df).count("Scan") == 1
    assert collect_sorted_rows(summary_df.drop("feed")) == [
        ("raw/a.csv", True, 4, 1, 2, 1, "PARTIAL"),
        ("raw/b.csv", False, 1, 0, 0, 0, "REFUSED"),
        ("raw/c.csv", True, 0, 0, 0, 0, "CLEAN"),
        ("raw/d.csv", False, 0, 0, 0, 0, "REFUSED"),
        ("raw/e.csv", False, 1, 0, 0, 0, "REFUSED"),
    ]


def test_ingestion_casts_valid_lines_and_quarantines_invalid_lines_idempotently(
    warehouse, files
):
    for _ in range(2):
        ingest_files(warehouse, files)
    assert collect_sorted_rows(
        warehouse.read(tables.accepted_rows(feeds.EMPLOYEE))
    ) == [("raw/a.csv", 2, 'Doe, "Ann"', None, 1)]
    assert collect_sorted_rows(warehouse.read(tables.QUARANTINE).drop("feed")) == [
        ("raw/a.csv", 4, "BAD_VALUE", "Bo,old,2"),
        ("raw/a.csv", 5, "BAD_SHAPE", "Cy,3"),
        ("raw/a.csv", 6, "BAD_SHAPE", 'D"e,4,5'),
        *[
            (path, 0, "BAD_HEADER", FILES[path][1])
            for path in ("raw/b.csv", "raw/d.csv", "raw/e.csv")
        ],
    ]


def test_archiving_is_idempotent_and_limited_to_files_loaded_by_their_own_site(
    spark, warehouse, files
):
    ledger_df = create_ledger_df(
        spark,
        (1, "employee", "Success", "First Load", "a.csv,,a.csv, b.csv,C.csv,gone.csv"),
        (1, "employee", "Success", "Incremental", "a.csv"),
        (1, "holiday", "Failed", "Incremental", "d.csv"),
        (1, "holiday", "Success", "Incremental", None),
        (2, "holiday", "Success", "Incremental", "e.csv"),
    )
    for _ in range(2):
        archive_files(warehouse, intake.with_file_name(files), ledger_df)
    file_states = collect_sorted_rows(
        warehouse.read(tables.FILE_STATES), "file_path", "times_loaded"
    )
    assert [times_loaded for _, times_loaded in file_states] == [2, 0, 0, 0, 0]
    assert (
        collect_sorted_rows(warehouse.read(tables.FILE_ARCHIVE))
        == collect_sorted_rows(files)[:1]
    )


@pytest.mark.parametrize("names_per_list", [runs.NAMES_PER_LIST, 1])
def test_next_load_mode_is_based_on_latest_run(spark, names_per_list):
    ledger_df = create_ledger_df(
        spark,
        (1, "a", "Failed", "First Load", None),
        (1, "a", "Success", "First Load", None),
        (1, "b", "Failed", "Incremental", None),
        (1, "c", "Failed", "First Load", None),
        (2, "a", None, "Incremental", None),
    )
    modes = collect_sorted_rows(
        runs.get_next_load_modes(ledger_df, names_per_list),
        "site_id",
        "table_name",
        "last_run_id",
        "next_mode",
    )
    assert modes == [
        (1, "a", 1, "Incremental"),
        (1, "b", 2, "Incremental"),
        (1, "c", 3, "First Load"),
        (2, "a", 4, "First Load"),
        (2, "b", None, "First Load"),
        (2, "c", None, "First Load"),
    ]


def test_outages_group_consecutive_unsuccessful_runs(spark):
    statuses = ["Failed", None, "Success", "Success", "success"]
    ledger_df = create_ledger_df(
        spark,
        *[(1, "a", status, None, None) for status in statuses],
        (2, "b", "Success", None, None),
    )
    assert collect_sorted_rows(
        runs.find_outages(ledger_df), "first_run_id", "failed_runs", "recovered_at"
    ) == [(0, 2, NOON), (4, 1, None)]
    assert collect_sorted_rows(
        runs.compute_readiness(ledger_df, "a"), "site_id", "attempts", "gate"
    ) == [(1, 5, "READY"), (2, 0, "WAITING")]


def test_feed_quality_uses_null_safe_comparison(spark):
    rows = [
        ("Ann", None, 1),
        ("Ann", None, 1),
        ("Bo", None, 2),
        ("Bo", 30, 2),
        ("Cy", 1, None),
        ("De", 2, None),
    ]
    feed_df = make_df(
        spark,
        "employee_feed",
        [(n, day("2024-01-01"), *row) for n, row in enumerate(rows)],
    )
    assert collect_sorted_rows(
        quality.compute_feed_quality(feed_df, feeds.EMPLOYEE)
    ) == [(day("2024-01-01"), 6, 2, 2, 2, 1)]


def test_lateness_is_measured_across_offset_blocks(spark):
    rng = random.Random(22)
    event_times = [
        NOON + timedelta(hours=n) - timedelta(seconds=rng.choice([0, 3660, 7200, 2e5]))
        for n in range(90)
    ]
    lags_by_date = defaultdict(list)
    for event_time, max_event_time in zip(
        event_times, itertools.accumulate(event_times, max), strict=True
    ):
        lags_by_date[event_time.date()].append(
            (max_event_time - event_time).total_seconds()
        )
    expected = [
        (
            date,
            len(lags),
            len(lags),
            *[sum(lag > threshold for lag in lags) for threshold in (60, 3600, 86_400)],
            max(lags),
        )
        for date, lags in sorted(lags_by_date.items())
    ]
    records_df = make_df(
        spark,
        "chat_topic",
        [
            (3 * n - 20, event_time, None, None)
            for n, event_time in enumerate(event_times)
        ]
        * 2,
    )
    assert (
        collect_sorted_rows(quality.compute_topic_lateness(records_df, block_bits=3))
        == expected
    )
