"""Compare sketch estimates with exact results, using synthetic data large enough to force approximation."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from crewhouse.operators import chat_activity, staffing, word_usage
from tests.support import utc_datetime, make_df, make_lexicon, collect_sorted_rows

START = utc_datetime("2024-01-01")


def test_estimates_distinct_contacts(spark):
    rng = random.Random(12)
    message_counts = {0: 40_000, 1: 3000, 2: 300, 3: 1}
    rows = [
        (n, rng.randrange(10**5), n < 3 and rng.random() < 0.2)
        for n in message_counts
        for _ in range(message_counts[n])
    ]
    messages_df = make_df(
        spark, "sender bigint, receiver bigint, flagged boolean", rows
    )
    estimates = collect_sorted_rows(chat_activity.estimate_contacts(messages_df))
    assert [row[:2] for row in estimates] == list(message_counts.items())
    for sender, _, contacts, flagged_contacts in estimates:
        assert contacts == pytest.approx(
            len({row[1] for row in rows if row[0] == sender}), rel=0.03
        )
        assert flagged_contacts == pytest.approx(
            len({row[1] for row in rows if row[0] == sender and row[2]}), rel=0.03
        )


def test_estimates_active_senders_over_calendar_days_with_gaps(spark):
    rng = random.Random(13)
    day_offsets = [0, 1, 6, 7, 29, 30, 80]
    senders_by_day = {
        n: [rng.randrange(30_000) for _ in range(6000)] for n in day_offsets
    }
    rows = [
        (sender, START + timedelta(n, sender))
        for n in day_offsets
        for sender in senders_by_day[n]
    ]
    estimates = collect_sorted_rows(
        chat_activity.estimate_active_senders(
            make_df(spark, "sender bigint, sent_at timestamp", rows)
        )
    )
    for n, (sent_date, message_count, *sender_counts) in zip(
        day_offsets, estimates, strict=True
    ):
        exact_counts = [
            len(
                {
                    s
                    for d in day_offsets
                    if n - window_days < d <= n
                    for s in senders_by_day[d]
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert (sent_date, message_count, sender_counts) == (
            (START + timedelta(n)).date(),
            6000,
            pytest.approx(exact_counts, rel=0.03),
        )


def test_salary_percentiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(14)
    salaries = {
        "Clerk": [int(rng.lognormvariate(10, 1)) for _ in range(30_000)],
        None: [-5, 0, 0, 7],
        "Lead": [9],
    }
    rows = [
        (title, salary, "ACTIVE")
        for title, amounts in salaries.items()
        for salary in amounts
    ]
    rows += [
        ("Lead", None, "ACTIVE"),
        ("Lead", 1, "INACTIVE"),
        ("Cook", None, "ACTIVE"),
    ]
    bands = collect_sorted_rows(
        staffing.estimate_salary_bands(
            make_df(spark, "designation string, salary int, status string", rows)
        )
    )
    assert {row[0]: row[1] for row in bands} == {
        title: len(amounts) for title, amounts in salaries.items()
    }
    for title, count, *values in bands:
        sorted_salaries = sorted(salaries[title])
        tolerance = 0.002 * count + 1
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), values, strict=True):
            assert (
                sorted_salaries.index(value) + 1 - tolerance
                <= quantile * count
                <= bisect.bisect(sorted_salaries, value) + tolerance
            )


def test_finds_frequent_words_when_rare_words_exceed_sketch_capacity(spark):
    rng, ranks = random.Random(15), range(1, 300)

    def make_random_text():
        common_words = [
            f"w{rank}"
            for rank in rng.choices(ranks, [1 / rank for rank in ranks], k=20)
        ]
        return "  ".join(
            common_words
            + [f"rare{rng.getrandbits(30)}" for _ in range(20)]
            + ["rude"] * rng.randrange(2)
        )

    texts = [*[make_random_text() for _ in range(4000)], "", None]
    exact_counts = defaultdict(Counter)
    for words in ((text or "").split() for text in texts):
        exact_counts["Yes" if "rude" in words else "No"].update(words)
    messages_df = make_df(
        spark,
        "msg_offset bigint, message string",
        [*enumerate(texts), *[(0, texts[0])] * 500],
    )
    estimates = collect_sorted_rows(
        word_usage.estimate_frequent_words(
            messages_df, make_lexicon(spark, ["rude"], ["rude"])
        )
    )
    for flag, counts in exact_counts.items():
        estimated_counts, tolerance = {
            word: count for label, word, count in estimates if label == flag
        }, 0.001 * counts.total()
        assert {
            word for word, count in counts.items() if count >= 2 * tolerance
        } <= set(estimated_counts)
        assert all(
            counts[word] >= tolerance and abs(count - counts[word]) <= tolerance
            for word, count in estimated_counts.items()
        )
