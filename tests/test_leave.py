"""Test leave report boundary conditions, and compare single-pass histories with results computed per date."""

import random
from collections import Counter
from datetime import timedelta

from crewhouse.operators import calendar, leave, leave_history, leave_reports
from crewhouse.warehouse import tables
from tests.support import day, make_df, get_executed_plan, collect_sorted_rows

NEW_YEAR = day("2024-01-01")
WEEKDAYS = [date for n in range(366) if (date := NEW_YEAR + timedelta(n)).weekday() < 5]


def make_calendar(spark, holidays, file_date=NEW_YEAR):
    rows = [(n, file_date, "Holiday", holiday) for n, holiday in enumerate(holidays)]
    return calendar.holiday_calendar(make_df(spark, "holiday_feed", rows))


def make_leave_table(spark, holidays_df, days_by_employee):
    rows = [
        (0, NEW_YEAR, emp_id, date, "ACTIVE")
        for emp_id, days in days_by_employee.items()
        for date in days
    ]
    return leave.build_leave_table(make_df(spark, "leave_feed", rows), holidays_df)


def make_random_requests():
    rng = random.Random(6)
    dates = [day("2023-12-20") + timedelta(n) for n in range(90)]
    choices = [
        dates,
        [1, 1, 2, 3, None],
        [*dates[::2], None],
        ["ACTIVE", "ACTIVE", "ACTIVE", "CANCELLED", None],
    ]
    return [(n, *map(rng.choice, choices)) for n in range(900)]


def expected_leave_days_as_of(run_date, requests, holidays):
    sorted_requests = sorted(requests, key=lambda row: (row[1], row[0]))
    latest_statuses = {
        (emp_id, date): status
        for _, file_date, emp_id, date, status in sorted_requests
        if file_date <= run_date
    }
    active_keys = [
        key
        for key, status in latest_statuses.items()
        if status == "ACTIVE" and all(key)
    ]
    return [
        (emp_id, date)
        for emp_id, date in active_keys
        if date in WEEKDAYS and date not in holidays
    ]


def test_exactly_eight_percent_of_working_days_is_not_reported(spark):
    # Twelve weekday holidays leave 250 working days; the duplicate, the Sunday and the null do not affect the count.
    holidays_df = make_calendar(
        spark, [*WEEKDAYS[:12], WEEKDAYS[0], day("2024-12-29"), None]
    )
    leave_df = make_leave_table(
        spark,
        holidays_df,
        {1: [*WEEKDAYS[-20:], day("2025-01-02")], 2: WEEKDAYS[-22:] * 2},
    )
    assert collect_sorted_rows(
        leave_reports.upcoming_leave(leave_df, holidays_df, WEEKDAYS[-21])
    ) == [(2, 21)]
    flags = collect_sorted_rows(
        leave_reports.upcoming_leave_flags(leave_df, holidays_df, NEW_YEAR)
    )
    assert flags == [(1, 20, 250, "no"), (2, 22, 250, "yes")]


def test_exactly_eighty_percent_usage_and_invalid_quotas_are_not_reported(spark):
    leave_df = make_leave_table(
        spark, make_calendar(spark, []), dict.fromkeys(range(7), WEEKDAYS[:9])
    )
    quotas_df = make_df(
        spark,
        tables.QUOTA.schema,
        [(n, 2024, q) for n, q in enumerate([10, 8, 0, -5, None, 2**31 - 1])],
    )
    assert collect_sorted_rows(
        leave_reports.quota_usage(leave_df, quotas_df, WEEKDAYS[7])
    ) == [(1, 8, 8, 100.0)]
    projected_breaches = collect_sorted_rows(
        leave_reports.project_quota_breaches(leave_df, quotas_df, NEW_YEAR)
    )
    assert projected_breaches == [
        (0, 10, 9, WEEKDAYS[8], None),
        (1, 8, 9, WEEKDAYS[6], WEEKDAYS[8]),
    ]


def test_consecutive_leave_periods_span_weekends_and_holidays_but_split_on_working_days(
    spark,
):
    holidays_df = make_calendar(
        spark, map(day, ["2023-12-29", "2024-01-01", "2024-01-05"])
    )
    leave_df = make_leave_table(
        spark,
        holidays_df,
        {1: map(day, ["2023-12-28", "2024-01-02", "2024-01-03", "2024-01-08"])},
    )
    assert collect_sorted_rows(
        leave_reports.find_consecutive_leave_periods(leave_df, holidays_df)
    ) == [
        (1, day("2023-12-28"), day("2024-01-03"), 3, 7),
        (1, day("2024-01-08"), day("2024-01-08"), 1, 1),
    ]


def test_backfill_matches_daily_reports(spark):
    requests = make_random_requests()
    holidays = WEEKDAYS[20:32]
    end_date = day("2024-03-31")
    expected = []
    for run_date in (NEW_YEAR + timedelta(n) for n in range(91)):
        leave_days = expected_leave_days_as_of(run_date, requests, holidays)
        counts = Counter(emp_id for emp_id, date in leave_days if date >= run_date)
        expected += [
            (run_date, emp_id, count)
            for emp_id, count in sorted(counts.items())
            if 100 * count > 2 * 250
        ]
    feed_df = make_df(spark, "leave_feed", requests)
    reports_df = leave_history.upcoming_leave_by_date(
        feed_df, make_calendar(spark, holidays), NEW_YEAR, end_date, percent=2
    )
    assert collect_sorted_rows(reports_df) == expected != []


def test_monthly_quota_usage_includes_only_files_received_by_month_start(spark):
    requests = make_random_requests()
    holidays = WEEKDAYS[:8]
    late_file_date = day("2024-02-02")
    quota_rows = [
        (1, NEW_YEAR, 1, 3, 2024),
        (2, late_file_date, 2, 3, 2024),
        (3, NEW_YEAR, 3, 15, 2024),
    ]
    expected = []
    for notice_date in (day(f"2024-0{month}-01") for month in range(1, 5)):
        leave_days = expected_leave_days_as_of(
            notice_date, requests, holidays if late_file_date <= notice_date else []
        )
        days_used = Counter(
            emp_id for emp_id, date in leave_days if date <= notice_date
        )
        effective_quotas = [
            (emp_id, quota)
            for _, file_date, emp_id, quota, _ in quota_rows
            if file_date <= notice_date
        ]
        expected += [
            (notice_date, n, days_used[n], quota)
            for n, quota in effective_quotas
            if 100 * days_used[n] > 80 * quota
        ]
    usage_df = leave_history.quota_usage_by_month(
        make_df(spark, "leave_feed", requests),
        make_calendar(spark, holidays, late_file_date),
        leave.yearly_quotas(make_df(spark, "quota_feed", quota_rows)),
        NEW_YEAR,
        day("2024-04-01"),
    )
    assert collect_sorted_rows(usage_df) == expected != []


def test_report_on_stored_table_prunes_partitions_and_columns(spark, warehouse):
    holidays_df = make_calendar(spark, [])
    warehouse.table(tables.LEAVE).replace(
        make_leave_table(spark, holidays_df, {1: WEEKDAYS[:1]})
    )
    plan = get_executed_plan(
        leave_reports.upcoming_leave(
            warehouse.read(tables.LEAVE), holidays_df, day("2024-10-01")
        )
    )
    assert "PartitionFilters: [isnotnull(leave_year" in plan
    assert "ReadSchema: struct<emp_id:bigint,leave_date:date,status:string>" in plan
