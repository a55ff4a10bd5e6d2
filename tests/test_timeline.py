"""Tests for the employment timeline and the reports derived from it."""

import itertools
import random
from datetime import timedelta

from crewhouse.operators import raw_frames, staffing, timeline
from tests.support import day, make_df, collect_sorted_rows

SCHEMA = "emp_id bigint, designation string, start_date date, end_date date, salary int"


def create_timeframes_df(spark, *rows):
    parsed_rows = [
        (emp_id, designation, day(start), end and day(end), salary)
        for emp_id, designation, start, end, salary in rows
    ]
    return make_df(spark, SCHEMA, parsed_rows)


def test_incremental_merge_matches_full_build_regardless_of_order_batching_or_replays(
    spark,
):
    rng = random.Random(4)
    dates = [day("2024-01-01") + timedelta(n) for n in range(5)]
    column_choices = [
        range(12),
        ["a", "B", None],
        dates,
        [*dates, None, None],
        [-1, 100, 200, None],
    ]
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(120)]
    merged_df = timeline.build_timeline(make_df(spark, SCHEMA, rows[60:]))
    for batch in (rows[:5], rows[:60]):
        changes_df = timeline.compute_timeline_changes(
            merged_df, make_df(spark, SCHEMA, batch)
        )
        merged_df = spark.createDataFrame(
            timeline.apply_changes(merged_df, changes_df).toArrow()
        )

    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        timeline.build_timeline(make_df(spark, SCHEMA, rows))
    )
    sorted_rows = collect_sorted_rows(
        merged_df, "emp_id", "start_date", "end_date", "status"
    )
    for (emp_id, _, end, status), (next_id, next_start, _, _) in itertools.pairwise(
        sorted_rows
    ):
        assert emp_id != next_id or (end, status) == (next_start, "INACTIVE")


def test_deduplication_prefers_closed_timeframe_over_higher_salary_and_keeps_its_designation(
    spark,
):
    duplicates_df = create_timeframes_df(
        spark,
        (1, "Lead", "2024-01-01", None, 900),
        (1, "clerk", "2024-01-01", "2023-12-01", 100),
        (1, "Cook", "2024-01-01", "2023-12-01", 100),
        (1, "Aide", "2024-01-01", "2023-12-01", None),
    )
    assert collect_sorted_rows(
        timeline.build_timeline(duplicates_df), "designation", "salary", "status"
    ) == [("Cook", 100, "INACTIVE")]


def test_reports_reflect_hires_designation_changes_and_exits(spark):
    timeframes_df = create_timeframes_df(
        spark,
        (1, "Clerk", "2024-01-01", "2024-01-20", 100),
        (1, "Clerk", "2024-01-25", None, 120),
        (1, None, "2024-02-01", "2024-04-01", 180),
        (2, "Clerk", "2024-01-02", None, None),
        (3, "Clerk", "2024-02-10", "2023-01-01", 100),
    )
    months = [day(f"2024-0{month}-01") for month in range(1, 5)]
    timeline_df = timeline.build_timeline(timeframes_df)
    assert collect_sorted_rows(
        staffing.compute_monthly_headcount(timeline_df, months[3])
    ) == [
        (months[0], "Clerk", 1, 100),
        (months[1], "Clerk", 1, None),
        (months[1], None, 1, 180),
        (months[2], "Clerk", 1, None),
        (months[2], None, 1, 180),
        (months[3], "Clerk", 1, None),
    ]
    assert collect_sorted_rows(
        staffing.compute_turnover(timeline.summarize_careers(timeframes_df), months[3])
    ) == [
        (months[0], 0, 2, 0, None),
        (months[1], 2, 1, 1, 0.5),
        (months[2], 2, 0, 0, 0.0),
        (months[3], 2, 0, 1, 0.5),
    ]
    assert collect_sorted_rows(staffing.summarize_designation_changes(timeline_df)) == [
        ("Clerk", None, 1, 31.0, 1.5)
    ]
    assert collect_sorted_rows(
        raw_frames.find_timeline_breaks(timeframes_df), "kind", "break_days"
    ) == [("GAP", 5), ("UNCLOSED", None)]
