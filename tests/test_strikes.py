"""Test the closed-form strike and payroll calculations against a day-by-day, strike-by-strike simulation."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from crewhouse.operators import pay_review, payroll, salaries, strikes
from crewhouse.operators.strikes import Cooldown
from crewhouse.warehouse import tables
from tests.support import (
    utc_datetime,
    day,
    make_df,
    make_pay_row,
    get_executed_plan,
    collect_sorted_rows,
)

SCHEMA = "strike_id bigint, emp_id bigint, strike_time timestamp"
FIRST, LAST = day("2024-01-01"), day("2024-07-01")
DAYS = [FIRST + timedelta(n) for n in range((LAST - FIRST).days + 1)]


def generate_strikes():
    """Generate varying strike counts per sender, with midnight and tied timestamps and a burst from one hot key."""
    rng = random.Random(11)
    start = utc_datetime("2024-01-01")
    events = [
        (n, start + timedelta(hours=12 * rng.randrange(365)))
        for n in range(50)
        for _ in range(n)
    ]
    events += [
        (99, start + timedelta(days=30, minutes=rng.randrange(3000)))
        for _ in range(700)
    ]
    return [(n, *strike) for n, strike in enumerate(rng.sample(events, len(events)))]


STRIKES = generate_strikes()
SENDERS = sorted({emp_id for _, emp_id, _ in STRIKES})


def simulate_strike_history(emp_id, cooldown):
    """Return a sender's live strike count after each strike and at the end of each day, plus any deactivation time."""
    pending_strikes = sorted(
        (strike_time, strike_id)
        for strike_id, sender, strike_time in STRIKES
        if sender == emp_id
    )
    live_strike_dates, count_by_strike, count_by_date, inactive_at = [], {}, {}, None
    for current_date in DAYS:
        if not inactive_at and cooldown == Cooldown.MONTHLY and current_date.day == 1:
            live_strike_dates = live_strike_dates[1:]
        if not inactive_at and cooldown == Cooldown.ROLLING:
            live_strike_dates = [
                strike_date
                for strike_date in live_strike_dates
                if current_date < strike_date + timedelta(30)
            ]
        while pending_strikes and pending_strikes[0][0].date() == current_date:
            strike_time, strike_id = pending_strikes.pop(0)
            if not inactive_at:
                live_strike_dates.append(current_date)
                inactive_at = strike_time if len(live_strike_dates) == 10 else None
            count_by_strike[strike_id] = len(live_strike_dates)
        count_by_date[current_date] = len(live_strike_dates)
    return count_by_strike, count_by_date, inactive_at


def get_expected_standings(run_date, cooldown):
    histories = {
        emp_id: simulate_strike_history(emp_id, cooldown) for emp_id in SENDERS
    }
    return [
        (emp_id, count_by_date[run_date], inactive_at)
        for emp_id, (_, count_by_date, inactive_at) in histories.items()
    ]


@pytest.mark.parametrize("cooldown", Cooldown)
def test_live_strike_counts_match_simulation(spark, cooldown):
    expected = get_expected_standings(LAST, cooldown)
    assert 0 < sum(count == 10 for _, count, _ in expected) < len(expected)
    assert (
        collect_sorted_rows(
            strikes.count_live_strikes(make_df(spark, SCHEMA, STRIKES), LAST, cooldown)
        )
        == expected
    )


@pytest.mark.parametrize("cooldown", [Cooldown.MONTHLY, Cooldown.ROLLING])
def test_standings_handle_out_of_order_strikes(spark, cooldown):
    standings_df = make_df(spark, tables.STRIKE_STANDINGS.schema, [])
    for batch_index in range(3):
        updated_df = strikes.advance_standings(
            standings_df,
            make_df(spark, SCHEMA, STRIKES[batch_index::3]),
            LAST,
            cooldown,
        )
        standings_df = spark.createDataFrame(updated_df.toArrow())
    assert collect_sorted_rows(
        standings_df, "emp_id", "strike_cnt", "inactive_at"
    ) == get_expected_standings(LAST, cooldown)
    _, total_strikes, effective_strikes = collect_sorted_rows(
        standings_df, "emp_id", "total_strikes", "effective_strikes"
    )[-1]
    assert (total_strikes, len(effective_strikes)) == (700, 10)


def test_ledger_numbers_every_strike_and_deactivates_once(spark):
    expected = []
    for emp_id in SENDERS:
        previous_count = 0
        for strike_no, (strike_id, live_count) in enumerate(
            simulate_strike_history(emp_id, Cooldown.MONTHLY)[0].items(), 1
        ):
            effect = (
                "NONE"
                if previous_count == 10
                else "DEACTIVATION" if live_count == 10 else "DEDUCTION"
            )
            expected.append((strike_id, strike_no, live_count, effect))
            previous_count = live_count
    ledger_df = strikes.build_strike_ledger(make_df(spark, SCHEMA, STRIKES))
    assert collect_sorted_rows(
        ledger_df, "strike_id", "strike_no", "live_strikes", "effect"
    ) == sorted(expected)


def test_window_group_limit_prunes_strikes_before_shuffle(spark):
    plan = get_executed_plan(
        strikes.count_live_strikes(
            make_df(spark, SCHEMA, STRIKES), LAST, Cooldown.MONTHLY
        )
    )
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_monthly_payroll_equals_sum_of_daily_pay(spark):
    periods = [
        (day("2023-05-01"), day("2024-02-10"), 36_600),
        (day("2024-02-10"), day("2024-03-20"), 0),
    ]
    periods += [
        (day("2024-03-20"), day("2024-03-25"), 50_000),
        (day("2024-03-25"), None, 70_000),
    ]
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for emp_id in SENDERS:
        for current_date, live_count in simulate_strike_history(
            emp_id, Cooldown.MONTHLY
        )[1].items():
            salary = next(
                salary
                for start, _, salary in reversed(periods)
                if start <= current_date
            )
            if salary:
                totals = expected[emp_id, current_date.replace(day=1)]
                totals[:] = (
                    totals[0] + 1,
                    totals[1] + salary / 366,
                    totals[2] + salary / 366 * 0.9 ** min(live_count, 9),
                )
    timeframes = [(emp_id, *period) for emp_id in SENDERS for period in periods]
    timeline_df = make_df(
        spark, "emp_id bigint, start_date date, end_date date, salary int", timeframes
    )
    payroll_rows = collect_sorted_rows(
        payroll.compute_monthly_payroll(
            timeline_df, make_df(spark, SCHEMA, STRIKES), FIRST, LAST
        )
    )
    assert {row[:2]: list(row[2:]) for row in payroll_rows} == {
        key: pytest.approx(sums) for key, sums in expected.items()
    }


def test_apply_strikes_preserves_existing_inconsistencies_and_audit_reports_them(spark):
    inconsistent_row = (1, "Clerk", 1000, "on hold", 123, 2, 0, 777, *[0] * 7)
    pay_df = make_df(spark, "pay_state", [inconsistent_row, make_pay_row(2, 1000, 12)])
    updated_df = salaries.apply_strikes(
        pay_df,
        make_df(spark, SCHEMA, [(n, n, utc_datetime("2024-01-01")) for n in (1, 2)]),
    )
    assert collect_sorted_rows(updated_df) == [
        (1, "Clerk", 1000, "on hold", 729, 3, 0, 777, 729, *[0] * 6),
        make_pay_row(2, 1000, 13),
    ]
    assert collect_sorted_rows(salaries.audit_pay(updated_df)) == [
        (1, "status", "on hold", "ACTIVE"),
        (1, "strike_1_salary", "0", "900"),
        (1, "strike_2_salary", "777", "810"),
    ]


def test_duplicate_impact_flags_deactivation_caused_by_duplicate_strikes(spark):
    rows = [
        (n, 1, "Yes", utc_datetime("2024-07-01") + timedelta(minutes=n // 2), n % 2)
        for n in range(10)
    ]
    duplicated_df = make_df(spark, "strike_queue", rows)
    pay_df = make_df(spark, "pay_state", [make_pay_row(1, 1000)])
    assert collect_sorted_rows(
        pay_review.compute_duplicate_impact(duplicated_df, pay_df, LAST)
    ) == [(1, 5, 0, 10, 5, 590 - 387, True)]
