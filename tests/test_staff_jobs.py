"""Tests for the staff workflow using small landing zones. All names are fictional."""

import pytest

from crewhouse.plans import pay, staff
from crewhouse.sources.feeds import EMPLOYEE, TIMEFRAME
from crewhouse.sources.landing import Landing
from crewhouse.warehouse import tables
from crewhouse.warehouse.ledger import Ledger
from tests.support import (
    Stopped,
    list_data_files,
    day,
    write_landing_file,
    to_epoch_seconds,
    make_df,
    make_pay_row,
    reopen_warehouse,
    collect_sorted_rows,
    run_with_crashes,
    stopping_at,
)


def format_timeframe_csv_line(emp_id, designation, start, end, salary):
    return f"{emp_id},{designation},{to_epoch_seconds(start)},{float(to_epoch_seconds(end)) if end else ''},{salary}"


def get_run_history(warehouse, spec):
    records = collect_sorted_rows(
        warehouse.ledger.records(spec.name), "run_id", "script_type", "status"
    )
    files = collect_sorted_rows(
        warehouse.ledger.processed_files(spec.name), "run_id", "file_processed"
    )
    return [
        (*rest, ",".join(name for file_run_id, name in files if file_run_id == run_id))
        for run_id, *rest in records
    ]


def test_multi_file_load_logs_one_run_and_one_row_per_file(warehouse):
    ledger = warehouse.ledger
    file_paths = [f"employee/2024-01-01/é,{i}.csv" for i in range(5_000)]
    with ledger.attempt(
        "employee", "load_employee", "First Load", day("2024-01-01")
    ) as attempt:
        attempt.files = file_paths[1:]
    assert collect_sorted_rows(ledger.records(), "status", "file_count") == [
        ("Success", 4_999)
    ]
    assert ledger.processed_files().count() == 4_999
    assert ledger.unprocessed("employee", file_paths) == file_paths[:1]
    assert ledger.last_run("employee").succeeded_on(day("2024-01-01"))


def test_employee_load_is_append_only_and_processes_each_file_once(warehouse, landing):
    write_landing_file(
        landing,
        EMPLOYEE,
        "2024-01-01",
        '"Doe, Ann",30,1',
        "Other,31,1",
        "Nobody,40,",
        " Bo ,,2",
    )
    write_landing_file(
        landing, EMPLOYEE, "2024-01-02", "Changed,50,1", "Cy,,3", name="a,b [1].csv"
    )
    write_landing_file(landing, EMPLOYEE, "2024-01-09", "Too early,20,4")
    for run_date in ("2024-01-01", "2024-01-02", "2024-01-03"):
        staff.load_employees(warehouse, landing, day(run_date))
    assert collect_sorted_rows(warehouse.read(tables.EMPLOYEE)) == [
        (1, "Doe, Ann", 30, day("2024-01-01")),
        (2, " Bo ", None, day("2024-01-01")),
        (3, "Cy", None, day("2024-01-02")),
    ]
    assert get_run_history(warehouse, tables.EMPLOYEE) == [
        ("First Load", "Success", "employee/2024-01-01/data.csv"),
        ("Incremental", "Success", "employee/2024-01-02/a%2Cb [1].csv"),
        ("Incremental", "Success", ""),
    ]


def test_landing_read_preserves_string_values(spark, landing):
    expected_by_field = {
        '""': "",
        "": None,
        '"a\r\n""b"""': 'a\r\n"b"',
        "#1": "#1",
        "null": "null",
        "\uffff": "\uffff",
    }
    write_landing_file(
        landing,
        EMPLOYEE,
        "2024-01-01",
        *[f"{field},30,{n}" for n, field in enumerate(expected_by_field)],
    )
    landing = Landing(spark, landing.root.path, multiline=True)
    df = landing.read(EMPLOYEE, landing.files(EMPLOYEE, day("2024-01-01")))
    assert collect_sorted_rows(df, "emp_id", "emp_name") == list(
        enumerate(expected_by_field.values())
    )


def test_invalid_header_fails_load_and_retry_is_still_first_load(warehouse, landing):
    write_landing_file(
        landing, EMPLOYEE, "2024-01-01", "1,Ann,30", header="emp_id,name,age"
    )
    with pytest.raises(Exception, match="header does not conform"):
        staff.load_employees(warehouse, landing, day("2024-01-01"))
    write_landing_file(landing, EMPLOYEE, "2024-01-01", "Ann,30,1")
    staff.load_employees(reopen_warehouse(warehouse), landing, day("2024-01-01"))
    outcomes = [run[:2] for run in get_run_history(warehouse, tables.EMPLOYEE)]
    assert outcomes == [("First Load", "Failed"), ("First Load", "Success")]
    assert collect_sorted_rows(
        warehouse.read(tables.EMPLOYEE), "emp_id", "emp_name"
    ) == [(1, "Ann")]


def test_crash_between_data_and_ledger_writes_creates_no_duplicates(warehouse, landing):
    write_landing_file(landing, EMPLOYEE, "2024-01-01", "Ann,30,1")
    write_landing_file(landing, EMPLOYEE, "2024-01-02", "Bo,40,2")
    staff.load_employees(warehouse, landing, day("2024-01-01"))
    with stopping_at(Ledger, "_add"), pytest.raises(Stopped):
        staff.load_employees(warehouse, landing, day("2024-01-02"))
    staff.load_employees(reopen_warehouse(warehouse), landing, day("2024-01-02"))
    assert collect_sorted_rows(warehouse.read(tables.EMPLOYEE), "emp_id") == [
        (1,),
        (2,),
    ]


def test_workflow_closes_timeframes_and_publishes_salary_updates_despite_crashes(
    warehouse, landing
):
    write_landing_file(landing, EMPLOYEE, "2024-01-01", "Ann,30,1")
    history = [
        format_timeframe_csv_line(1, "Clerk", "2020-01-01T23:59:59", None, 100),
        format_timeframe_csv_line(1, "Aide", "2020-01-01T08:00:00", None, 90),
        format_timeframe_csv_line(2, "Cook", "2021-01-01", None, 200),
        format_timeframe_csv_line(3, "Guard", "2022-01-01", None, 300),
    ]
    write_landing_file(landing, TIMEFRAME, "2024-01-01", *history)
    updates = [
        format_timeframe_csv_line(1, "Lead", "2024-01-02", None, 150),
        format_timeframe_csv_line(2, "Cook", "2021-01-01", "2024-01-02", 190),
    ]
    write_landing_file(landing, TIMEFRAME, "2024-01-02", *updates)

    staff.run_staff_day(warehouse, landing, day("2024-01-01"))
    run_with_crashes(
        warehouse,
        lambda restarted: staff.run_staff_day(restarted, landing, day("2024-01-02")),
    )

    assert collect_sorted_rows(
        warehouse.read(tables.TIMELINE).drop("delivered_end")
    ) == [
        (1, "Clerk", day("2020-01-01"), day("2024-01-02"), 100, "INACTIVE"),
        (1, "Lead", day("2024-01-02"), None, 150, "ACTIVE"),
        (2, "Cook", day("2021-01-01"), day("2024-01-02"), 190, "INACTIVE"),
        (3, "Guard", day("2022-01-01"), None, 300, "ACTIVE"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.HEADCOUNT)) == [
        ("Guard", 1),
        ("Lead", 1),
    ]
    assert collect_sorted_rows(warehouse.read(tables.SALARY_UPDATE)) == [
        (1, "Lead", 150)
    ]
    initial_pay_rows = [
        make_pay_row(1, 100),
        make_pay_row(2, 200, designation="Cook"),
        make_pay_row(3, 300, designation="Guard"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == initial_pay_rows


def test_timeline_failure_skips_headcount_but_not_employee_load(warehouse, landing):
    write_landing_file(landing, EMPLOYEE, "2024-01-01", "Ann,30,1")
    write_landing_file(
        landing, TIMEFRAME, "2024-01-01", "1,2,3,4,5", header="a,b,c,d,e"
    )
    with pytest.raises(Exception, match="header does not conform"):
        staff.run_staff_day(warehouse, landing, day("2024-01-01"))
    outcomes = collect_sorted_rows(warehouse.ledger.records(), "table_name", "status")
    assert outcomes == [("employee", "Success"), ("timeframe", "Failed")]


def test_unapplied_salary_updates_are_carried_over(spark, warehouse):
    schema = (
        "emp_id bigint, designation string, start_date date, end_date date, salary int"
    )
    for run_date, emp_ids, salary in [
        (day("2024-01-02"), [1, 2], 100),
        (day("2024-01-03"), [2, 3], 200),
    ]:
        timeframes_df = make_df(
            spark,
            schema,
            [(emp_id, "Clerk", run_date, None, salary) for emp_id in emp_ids],
        )
        staff.publish_salary_updates(warehouse, timeframes_df, run_date)
    assert collect_sorted_rows(
        warehouse.read(tables.SALARY_UPDATE), "emp_id", "salary"
    ) == [(1, 100), (2, 200), (3, 200)]


def test_open_timeframes_are_replaced_only_for_employees_in_batch(spark, warehouse):
    start = to_epoch_seconds("2020-01-01")
    end = float(to_epoch_seconds("2024-01-02"))
    first_batch = [
        (emp_id, day("2024-01-01"), emp_id, "Clerk", start, None, 100)
        for emp_id in (1, 2, 3)
    ]
    second_batch = [
        (4, day("2024-01-02"), 1, "Lead", start, None, 150),
        (5, day("2024-01-02"), 2, "Clerk", start, end, 100),
    ]
    for rows in (first_batch, second_batch, second_batch):
        staff.store_raw_frames(warehouse, make_df(spark, "timeframe_feed", rows))
    assert collect_sorted_rows(
        warehouse.read(tables.OPEN_FRAMES), "emp_id", "designation"
    ) == [(1, "Lead"), (3, "Clerk")]
    assert collect_sorted_rows(
        warehouse.read(tables.CLOSED_FRAMES), "emp_id", "end_date"
    ) == [(2, day("2024-01-02"))]


@pytest.mark.parametrize(
    ("days", "merged_on"), [([3], [3]), ([2, 3], [3]), ([2, 3], [2, 3])]
)
def test_late_arriving_timeframe_leaves_pay_unchanged_regardless_of_batching(
    spark, warehouse, landing, days, merged_on
):
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-01",
        *[
            format_timeframe_csv_line(n, "Clerk", "2020-01-01", None, 1000)
            for n in (1, 2)
        ],
    )
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-02",
        format_timeframe_csv_line(1, "Lead", "2024-01-02", None, 2000),
    )
    late_lines = [
        format_timeframe_csv_line(1, "Aide", "2022-01-01", None, 500),
        format_timeframe_csv_line(2, "Aide", "2015-01-01", None, 500),
    ]
    write_landing_file(landing, TIMEFRAME, "2024-01-03", *late_lines)
    for day_of_month in [1, *days]:
        staff.load_timeline(warehouse, landing, day(f"2024-01-0{day_of_month}"))
        if day_of_month in merged_on:
            pay.reconcile_salaries(
                warehouse,
                make_df(spark, "strike_queue", []),
                day(f"2024-01-0{day_of_month}"),
            )
    assert collect_sorted_rows(warehouse.read(tables.SALARY_UPDATE)) == (
        [] if 2 in merged_on else [(1, "Lead", 2000)]
    )
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [
        make_pay_row(1, 2000, designation="Lead"),
        make_pay_row(2, 1000),
    ]


def test_timeline_merge_rewrites_only_affected_partitions(warehouse, landing):
    history = [
        format_timeframe_csv_line(1, "Clerk", f"{year}-01-01", None, year)
        for year in (2015, 2018, 2020)
    ]
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-01",
        *history,
        format_timeframe_csv_line(2, "Cook", "2017-01-01", None, 200),
    )
    write_landing_file(
        landing,
        TIMEFRAME,
        "2024-01-02",
        format_timeframe_csv_line(1, "Lead", "2024-01-02", None, 3000),
        history[0],
    )
    staff.load_timeline(warehouse, landing, day("2024-01-01"))
    table_path = warehouse.inspect(tables.TIMELINE).folder.path
    files_before = list_data_files(table_path)
    staff.load_timeline(warehouse, landing, day("2024-01-02"))
    assert [
        name.rpartition("/")[0] for name in files_before - list_data_files(table_path)
    ] == ["status=ACTIVE/era=2020"]
    statuses = collect_sorted_rows(warehouse.read(tables.TIMELINE), "salary", "status")
    assert statuses == [
        (200, "ACTIVE"),
        *[(year, "INACTIVE") for year in (2015, 2018, 2020)],
        (3000, "ACTIVE"),
    ]


def test_malformed_lines_are_quarantined_and_excluded_from_pay(warehouse, landing):
    # The last three lines are intentionally malformed.
    lines = [
        '"2","Clerk","0","","1000"',
        "1,Clerk,0,soon,1000",
        "3,Clerk,0",
        "4,Clerk,0,,1000,more",
    ]
    write_landing_file(landing, TIMEFRAME, "2024-01-01", *lines, name="a b+c.csv")
    run_with_crashes(
        warehouse,
        lambda restarted: staff.load_timeline(restarted, landing, day("2024-01-01")),
    )
    assert collect_sorted_rows(warehouse.read(tables.PAY)) == [make_pay_row(2, 1000)]
    causes = ["BAD_VALUE", "BAD_SHAPE", "BAD_SHAPE"]
    expected = [
        (line, cause, "timeframe/2024-01-01/a b+c.csv")
        for line, cause in zip(lines[1:], causes, strict=True)
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(tables.QUARANTINE), "text", "cause", "file_path"
        )
        == expected
    )
    assert collect_sorted_rows(
        warehouse.ledger.records("timeframe").filter("status = 'Success'"), "bad_lines"
    ) == [(3,)]
    assert collect_sorted_rows(
        landing.read(TIMEFRAME, landing.files(TIMEFRAME, day("2024-01-01"))).select(
            "emp_id"
        )
    ) == [(2,)]
