"""Tests for the leave workflow and quota notices, using small landing directories. All names are fictional."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crewhouse.plans import leave, notices
from crewhouse.sources.feeds import HOLIDAY, LEAVE, QUOTA
from crewhouse.warehouse import Table, tables
from tests.support import (
    Stopped,
    list_data_files,
    day,
    write_landing_file,
    make_df,
    partitions_read,
    reopen_warehouse,
    collect_sorted_rows,
    run_with_crashes,
    setting,
    stopping_at,
)


def read_leave_statuses(warehouse):
    rows = collect_sorted_rows(
        warehouse.read(tables.LEAVE), "emp_id", "leave_date", "status"
    )
    return [
        (emp_id, leave_date.isoformat(), status) for emp_id, leave_date, status in rows
    ]


def get_tables_run_on(warehouse, run_date):
    runs_df = warehouse.ledger.records().filter(F.col("run_date") == day(run_date))
    return [name for (name,) in collect_sorted_rows(runs_df, "table_name")]


def test_merge_upserts_leave_days_without_rewriting_other_partitions(
    spark, warehouse, landing
):
    initial_lines = [
        "1,2024-01-10,ACTIVE",
        "1,2024-02-12,CANCELLED",
        "1,2024-02-12,ACTIVE",
        "2,2024-02-12,ACTIVE",
    ]
    write_landing_file(
        landing,
        LEAVE,
        "2024-01-02",
        *initial_lines,
        "1,2024-01-13,ACTIVE",
        ",2024-01-10,ACTIVE",
        "1,soon,ACTIVE",
    )
    write_landing_file(
        landing, LEAVE, "2024-01-03", "1,2024-02-12,CANCELLED", "1,2024-03-11,"
    )
    leave.load_leave(warehouse, landing, day("2024-01-02"))
    table = warehouse.table(tables.LEAVE)
    files_before = list_data_files(table.folder.path)

    run_with_crashes(
        warehouse,
        lambda restarted: leave.load_leave(restarted, landing, day("2024-01-03")),
    )

    assert read_leave_statuses(warehouse) == [
        (1, "2024-01-10", "ACTIVE"),
        (1, "2024-02-12", "CANCELLED"),
        (1, "2024-03-11", None),
        (2, "2024-02-12", "ACTIVE"),
    ]
    unchanged_files = files_before & list_data_files(table.folder.path)
    assert [str(Path(name).parent) for name in unchanged_files] == [
        "leave_year=2024/leave_month=1"
    ]
    assert spark.table(table.name).count() == 4


def test_late_arriving_file_does_not_overwrite_newer_records(warehouse, landing):
    write_landing_file(landing, LEAVE, "2024-01-03", "1,2024-02-12,CANCELLED")
    leave.load_leave(warehouse, landing, day("2024-01-03"))
    write_landing_file(
        landing, LEAVE, "2024-01-02", "1,2024-02-12,ACTIVE", "1,2024-02-13,ACTIVE"
    )
    leave.load_leave(warehouse, landing, day("2024-01-04"))
    assert read_leave_statuses(warehouse) == [
        (1, "2024-02-12", "CANCELLED"),
        (1, "2024-02-13", "ACTIVE"),
    ]


def test_deduplication_keeps_last_line_across_input_splits(spark, warehouse, landing):
    write_landing_file(
        landing, LEAVE, "2024-01-02", *[f"{n % 3},2024-02-12,{n}" for n in range(600)]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "900"):
        leave.load_leave(warehouse, landing, day("2024-01-02"))
    assert [status for _, _, status in read_leave_statuses(warehouse)] == [
        "597",
        "598",
        "599",
    ]


def test_steps_run_on_schedule_and_new_holiday_removes_leave(warehouse, landing):
    write_landing_file(landing, QUOTA, "2023", "1,5,2023", "1,20,2023")
    write_landing_file(landing, QUOTA, "2024", "1,30,2023", "1,1,2024")
    write_landing_file(
        landing, HOLIDAY, "2023", "Winter,2023-12-25", "On a Sunday,2023-12-24"
    )
    write_landing_file(
        landing, HOLIDAY, "2024", "Again,2023-12-25", "Spring,2024-03-11"
    )
    write_landing_file(
        landing, LEAVE, "2023-12-15", "1,2024-03-11,ACTIVE", "1,2024-01-01,ACTIVE"
    )
    for run_date in ("2023-12-15", "2024-01-01", "2024-01-02"):
        leave.run_leave_day(warehouse, landing, day(run_date))

    all_tables = ["holiday", "leave", "quota", "quota_usage", "upcoming_leave"]
    assert (
        get_tables_run_on(warehouse, "2023-12-15")
        == get_tables_run_on(warehouse, "2024-01-01")
        == all_tables
    )
    assert get_tables_run_on(warehouse, "2024-01-02") == ["leave", "upcoming_leave"]
    assert collect_sorted_rows(warehouse.read(tables.QUOTA)) == [
        (1, 2023, 20),
        (1, 2024, 1),
    ]
    assert collect_sorted_rows(warehouse.read(tables.HOLIDAY), "reason") == [
        ("Spring",),
        ("Winter",),
    ]
    assert read_leave_statuses(warehouse) == [(1, "2024-01-01", "ACTIVE")]
    assert collect_sorted_rows(warehouse.read(tables.QUOTA_USAGE)) == [(1, 1, 1, 100.0)]


def test_load_after_calendar_update_reads_merged_partitions_once(warehouse, landing):
    write_landing_file(
        landing,
        LEAVE,
        "2023-12-15",
        "1,2024-03-11,ACTIVE",
        "1,2024-03-12,ACTIVE",
        "1,2024-04-10,ACTIVE",
    )
    write_landing_file(landing, LEAVE, "2024-01-01", "2,2024-03-12,ACTIVE")
    write_landing_file(landing, HOLIDAY, "2024", "Spring,2024-03-11")
    leave.load_leave(warehouse, landing, day("2023-12-15"))
    leave.load_holidays(warehouse, landing, day("2024-01-01"))

    with partitions_read(tables.LEAVE) as scanned_partitions:
        leave.load_leave(warehouse, landing, day("2024-01-01"))

    assert collect_sorted_rows(warehouse.ledger.records("leave"), "row_count") == [
        (3,),
        (3,),
    ]
    assert scanned_partitions.count("leave_year=2024/leave_month=3") == 1


def test_new_holidays_remove_leave_across_partitions_despite_dirty_input_and_crashes(
    warehouse, landing
):
    initial_lines = [
        "1,2024-03-11,ACTIVE",
        "2,2024-03-11,",
        "1,2024-04-10,ACTIVE",
        "1,2024-05-01,ACTIVE",
    ]
    # Synthetic edge cases: duplicates, leave on a holiday and empty fields.
    dirty_lines = [
        "2,2024-03-12,",
        "2,2024-03-12,",
        "3,2024-03-11,ACTIVE",
        ",2024-03-12,ACTIVE",
        "4,,ACTIVE",
    ]
    write_landing_file(landing, LEAVE, "2023-12-15", *initial_lines)
    write_landing_file(landing, LEAVE, "2024-01-01", *dirty_lines)
    write_landing_file(landing, LEAVE, "2024-01-02")
    write_landing_file(
        landing, HOLIDAY, "2024", "Spring,2024-03-11", "May,2024-05-01", "Never,"
    )
    leave.load_leave(warehouse, landing, day("2023-12-15"))
    leave.load_holidays(warehouse, landing, day("2024-01-01"))

    run_with_crashes(
        warehouse,
        lambda restarted: leave.load_leave(restarted, landing, day("2024-01-01")),
    )
    leave.load_leave(warehouse, landing, day("2024-01-02"))

    assert read_leave_statuses(warehouse) == [
        (1, "2024-04-10", "ACTIVE"),
        (2, "2024-03-12", None),
    ]
    successful_runs_df = warehouse.ledger.records("leave").filter("status = 'Success'")
    assert [
        count
        for _, count in collect_sorted_rows(successful_runs_df, "run_date", "row_count")
    ] == [4, 2, 2]


def test_empty_holiday_calendar_removes_no_leave(warehouse, landing):
    write_landing_file(landing, LEAVE, "2023-12-15", "1,2024-03-11,ACTIVE")
    write_landing_file(landing, LEAVE, "2024-01-01", "1,2024-03-12,ACTIVE")
    leave.load_leave(warehouse, landing, day("2023-12-15"))
    leave.load_holidays(warehouse, landing, day("2024-01-01"))
    leave.load_leave(warehouse, landing, day("2024-01-01"))
    assert read_leave_statuses(warehouse) == [
        (1, "2024-03-11", "ACTIVE"),
        (1, "2024-03-12", "ACTIVE"),
    ]


def test_yearly_load_catches_up_after_missed_new_year_run(warehouse, landing):
    write_landing_file(landing, QUOTA, "2024", "1,25,2024")
    for run_date in ("2023-12-31", "2024-01-02"):
        leave.run_leave_day(warehouse, landing, day(run_date))
    assert collect_sorted_rows(warehouse.read(tables.QUOTA)) == [(1, 2024, 25)]


def test_failed_holiday_load_blocks_leave_load_and_reports(warehouse, landing):
    write_landing_file(
        landing, HOLIDAY, "2024", "2024-03-11,Spring", header="date,reason"
    )
    with pytest.raises(Exception, match="header does not conform"):
        leave.run_leave_day(warehouse, landing, day("2024-01-01"))
    assert collect_sorted_rows(warehouse.ledger.records(), "table_name", "status") == [
        ("holiday", "Failed"),
        ("quota", "Success"),
    ]


def test_crash_before_recording_monthly_notices_does_not_duplicate_them(
    spark, warehouse, tmp_path
):
    leave_rows = [
        (emp_id, day("2024-01-10"), "ACTIVE", 2024, 1, day("2024-01-02"))
        for emp_id in (1, 2, 3)
    ]
    seed_data = [
        (tables.LEAVE, leave_rows),
        (tables.QUOTA, [(1, 2024, 1), (2, 2024, 1), (3, 2024, 20)]),
        (tables.EMPLOYEE, [(1, "Ann\nemployee 2 ", 30, day("2024-01-01"))]),
    ]
    for spec, rows in seed_data:
        warehouse.table(spec).replace(make_df(spark, spec.schema, rows))
    outbox = tmp_path / "outbox"

    with stopping_at(Table, "append_missing"), pytest.raises(Stopped):
        notices.write_monthly_notices(warehouse, str(outbox), day("2024-02-01"))
    for run_date in ("2024-02-02", "2024-03-01"):
        notices.write_monthly_notices(
            reopen_warehouse(warehouse), str(outbox), day(run_date)
        )

    notice_lines = sorted(
        line for path in outbox.rglob("*.txt") for line in path.read_text().splitlines()
    )
    assert [line[:22] for line in notice_lines] == [
        f"2024-0{month}-01: employee {n}" for month in (2, 3) for n in (1, 2)
    ]
    assert collect_sorted_rows(warehouse.read(tables.QUOTA_NOTICES), "notice_text") == [
        (line,) for line in notice_lines
    ]


def test_backfill_overwrites_only_requested_date_range(spark, warehouse):
    holidays_df = make_df(spark, tables.HOLIDAY.schema, [])
    july_rows = [
        (n, day("2024-01-01"), 1, day(f"2024-07-{n:02}"), "ACTIVE")
        for n in range(1, 32)
    ]
    for rows, start_date, end_date in [
        (july_rows, "2024-01-01", "2024-01-03"),
        ([], "2024-01-02", "2024-01-02"),
    ]:
        leave.backfill_upcoming_leave(
            warehouse,
            make_df(spark, "leave_feed", rows),
            holidays_df,
            day(start_date),
            day(end_date),
        )
    reports = collect_sorted_rows(warehouse.read(tables.UPCOMING_LEAVE_HISTORY))
    assert reports == [(day("2024-01-01"), 1, 23), (day("2024-01-03"), 1, 23)]


def test_truncated_lines_are_quarantined_without_changing_stored_leave(
    warehouse, landing
):
    write_landing_file(landing, LEAVE, "2024-01-02", "1,2024-03-04,ACTIVE")
    write_landing_file(landing, LEAVE, "2024-01-03", "1,2024-03-04", "1,2024-03,ACTIVE")
    for run_date in ("2024-01-02", "2024-01-03"):
        leave.load_leave(warehouse, landing, day(run_date))
    assert read_leave_statuses(warehouse) == [(1, "2024-03-04", "ACTIVE")]
    assert collect_sorted_rows(warehouse.read(tables.QUARANTINE), "text") == [
        ("1,2024-03,ACTIVE",),
        ("1,2024-03-04",),
    ]


def test_quota_report_retried_mid_month_counts_leave_through_month_start(
    spark, warehouse
):
    leave_rows = [
        (1, day(f"2024-10-{n:02}"), "ACTIVE", 2024, 10, day("2024-01-02"))
        for n in (1, 10)
    ]
    for spec, rows in [(tables.LEAVE, leave_rows), (tables.QUOTA, [(1, 2024, 1)])]:
        warehouse.table(spec).replace(make_df(spark, spec.schema, rows))
    leave.report_quota_usage(warehouse, day("2024-09-01"))
    with stopping_at(Table, "replace"), pytest.raises(Stopped):
        leave.report_quota_usage(warehouse, day("2024-10-01"))
    leave.report_quota_usage(warehouse, day("2024-10-15"))
    assert collect_sorted_rows(warehouse.read(tables.QUOTA_USAGE)) == [(1, 1, 1, 100.0)]
