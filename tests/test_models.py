"""Tests that each model recovers a synthetic pattern on held-out data without leaking future information."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from crewhouse.errors import ConvergenceError
from crewhouse.models import (
    attrition,
    leave_demand,
    salary,
    segments,
    strike_model,
    word_candidates,
)
from crewhouse.warehouse import tables
from tests.support import utc_datetime, day, make_df, collect_sorted_rows

FRAMES_SCHEMA = "emp_id bigint, start_date date, end_date date, salary int"
STRIKES_SCHEMA = "emp_id bigint, strike_time timestamp"


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_attrition_model_learns_that_low_pay_predicts_exits(spark):
    rng = random.Random(16)
    cutoff = day("2024-01-01")
    hire_date = day("2022-01-01")
    timeframes = []
    for emp_id in range(3000):
        pay = rng.randrange(20_000, 120_000)
        timeframes.append(
            (
                emp_id,
                hire_date,
                hire_date + timedelta(rng.expovariate((1000 / pay) ** 2)),
                pay,
            )
        )
    timeframes += [
        (-1, hire_date, None, None),
        (-2, cutoff, None, 0),
        (-3, hire_date, None, -5),
    ]
    ages_df = make_df(
        spark,
        "emp_id bigint, age int",
        [(n, rng.choice([25, 50, None, -3, 999])) for n in range(2500)],
    )
    timeframes_at_cutoff = [
        (emp_id, start, end if end and end <= cutoff else None, pay)
        for emp_id, start, end, pay in timeframes
    ]

    predictions, predictions_at_cutoff = (
        collect_sorted_rows(
            attrition.attrition_risk(
                make_df(spark, FRAMES_SCHEMA, rows), ages_df, cutoff
            )
        )
        for rows in (timeframes, timeframes_at_cutoff)
    )

    emp_ids, risks, labels = zip(*predictions, strict=True)
    assert list(emp_ids) == sorted(
        emp_id for emp_id, _, end, _ in timeframes_at_cutoff if end is None
    )
    assert all(0 < risk < 1 for risk in risks)
    assert area_under_curve(risks, labels) > 0.68
    assert np.mean(risks) == pytest.approx(np.mean(labels), rel=0.3)
    assert [row[1] for row in predictions_at_cutoff] == pytest.approx(risks, rel=1e-6)


def test_strike_risk_outperforms_base_rate(spark):
    rng, month = random.Random(17), day("2024-09-01")
    rates = [rng.choice([0.01, 0.01, 0.2, 0.7]) for _ in range(1500)]
    strikes = [
        (n, utc_datetime(f"2024-0{m}-01"))
        for n, rate in enumerate(rates)
        for m in range(1, 10)
        if rng.random() < rate
    ]
    strikes += [(0, utc_datetime("2024-08-31T23:59:59"))] * 2000 + [
        (-1, utc_datetime("2024-05-05"))
    ]
    employees_df = make_df(spark, "emp_id bigint", [(n,) for n in range(1500)])
    prior_strikes = [strike for strike in strikes if strike[1].date() < month]

    predictions, predictions_at_cutoff = (
        collect_sorted_rows(
            strike_model.strike_risk(
                make_df(spark, STRIKES_SCHEMA, rows), employees_df, month
            )
        )
        for rows in (strikes, prior_strikes)
    )

    _, prior_counts, risks, labels = map(np.array, zip(*predictions, strict=True))
    assert (len(predictions), prior_counts.sum()) == (1500, len(prior_strikes) - 1)
    assert (
        area_under_curve(risks, labels) > area_under_curve(prior_counts, labels) - 0.01
    )
    assert np.mean((risks - labels) ** 2) < 0.7 * labels.var()
    assert [row[2] for row in predictions_at_cutoff] == pytest.approx(risks, rel=1e-6)


def test_strike_risk_returns_valid_probability_without_history(spark):
    employees_df = make_df(spark, "emp_id bigint", [(1,)])
    predictions_df = strike_model.strike_risk(
        make_df(spark, STRIKES_SCHEMA, []), employees_df, day("2024-09-01")
    )
    assert collect_sorted_rows(predictions_df) == [(1, 0, 0.5, False)]


def test_leave_forecast_accounts_for_future_bookings(spark):
    rng = random.Random(18)
    cutoff = day("2024-07-31")
    end_date = day("2024-09-30")
    requests = []
    for leave_date in (day("2023-10-02") + timedelta(n) for n in range(365)):
        for emp_id in range(
            (90 if leave_date.weekday() == 4 else 45)
            * (2 if leave_date.month == 8 else 1)
        ):
            request_date = leave_date - timedelta(rng.randrange(-10, 100))
            requests.append((len(requests), request_date, emp_id, leave_date, "ACTIVE"))
            if rng.random() < 0.1:
                requests.append(
                    (
                        len(requests),
                        request_date + timedelta(5),
                        emp_id,
                        leave_date,
                        "CANCELLED",
                    )
                )
    requests += [(-1, cutoff, None, end_date, "ACTIVE"), (-2, cutoff, 1, None, None)]
    holidays_df = make_df(
        spark, tables.HOLIDAY.schema, [(day("2024-08-15"), "Summer", 2024)]
    )
    requests_at_cutoff = [request for request in requests if request[1] <= cutoff]

    predictions, predictions_at_cutoff = (
        collect_sorted_rows(
            leave_demand.forecast_leave(
                make_df(spark, "leave_feed", rows), holidays_df, cutoff, end_date
            )
        )
        for rows in (requests, requests_at_cutoff)
    )

    _, booked, forecast, actual = map(np.array, zip(*predictions, strict=True))
    assert len(predictions) == 42
    assert np.abs(forecast - actual).sum() < 0.2 * np.abs(booked - actual).sum()
    assert [row[2] for row in predictions_at_cutoff] == pytest.approx(forecast)


def test_words_correlated_with_flags_score_highest(spark):
    rng = random.Random(19)
    messages = [([], []), (["rare", "rude"], ["rude"])]
    for _ in range(3000):
        marked_words = ["rude"] if rng.random() < 0.1 else []
        correlated_words = [
            word
            for word in ("grr", "ugh")
            if rng.random() < (0.4 if marked_words else 0.01)
        ]
        messages.append(
            (
                [f"w{n}" for n in rng.sample(range(40), 4)]
                + correlated_words
                + marked_words,
                marked_words,
            )
        )
    messages_df = make_df(
        spark, "vocab_words array<string>, marked_words array<string>", messages
    )
    candidates = sorted(
        collect_sorted_rows(word_candidates.marked_word_candidates(messages_df)),
        key=lambda row: -row[3],
    )
    assert ({row[0] for row in candidates[:2]}, len(candidates)) == ({"grr", "ugh"}, 42)
    for word, message_count, flagged_count, score in candidates:
        flags = [
            bool(marked_words) for words, marked_words in messages if word in words
        ]
        assert (message_count, flagged_count, math.isfinite(score)) == (
            len(flags),
            sum(flags),
            True,
        )


def test_predicted_salary_matches_least_squares_fit(spark):
    rng = random.Random(20)
    run_date = day("2024-10-01")
    titles = ["Clerk", "clerk", None, "Only one"]
    employees = [
        (n, rng.choice(titles[:3]), rng.randrange(1, 10**5), rng.randrange(-9, 4000))
        for n in range(200)
    ]
    employees.append((200, titles[3], 777, 5))
    design_matrix = np.array(
        [
            [tenure, *[title == category for category in titles]]
            for _, title, _, tenure in employees
        ],
        float,
    )
    expected = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log([row[2] for row in employees]))[0]
    )
    rows = [
        (*row[:3], run_date - timedelta(row[3]), "ACTIVE")
        for row in [*employees, (201, "Clerk", 0, 1)]
    ]
    careers_df = make_df(
        spark,
        "emp_id bigint, designation string, salary int, hired_on date, status string",
        rows,
    )
    assert [
        row[4]
        for row in collect_sorted_rows(salary.predict_salary(careers_df, run_date))
    ] == pytest.approx(expected)


def test_clustering_recovers_synthetic_clusters_and_ignores_constant_feature(spark):
    rng = random.Random(21)
    centroids = [(0, 0), (0, 900), (900, 0), (900, 900), (30, 30)]
    rows = [
        (n % 5, *[int(mean * rng.uniform(0.8, 1.2)) for mean in centroids[n % 5]], 7)
        for n in range(500)
    ]
    clustered_df = segments.cluster_by_counts(
        make_df(spark, "planted int, a long, b long, c long", rows), ["a", "b", "c"], 5
    )
    assignments = set(collect_sorted_rows(clustered_df, "planted", "segment"))
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("rows", [[], [(3,), (3,)]], ids=["nobody", "all alike"])
def test_clustering_handles_fewer_points_than_clusters(spark, rows):
    assert collect_sorted_rows(
        segments.cluster_by_counts(make_df(spark, "a long", rows), ["a"], 5)
    ) == [(3, 0)] * len(rows)


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        segments.cluster_by_counts(spark.range(200), ["id"], 5, max_iterations=1)
