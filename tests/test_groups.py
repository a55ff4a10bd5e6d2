"""Compare per-group operators with plain Python equivalents, including on data with a skewed key."""

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from crewhouse.operators import groups
from tests.support import day, make_df, get_executed_plan, collect_sorted_rows, setting


def test_first_per_key_returns_entire_row_and_sorts_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "c"),
        (1, -(2**31), "a"),
        (2, None, None),
        (None, 1, "z"),
    ]
    sort_keys = groups.desc_nulls_last_keys(
        F.col("number")
    ) + groups.asc_nulls_last_keys(F.col("name"))
    result_df = groups.first_per_key(
        make_df(spark, "key int, number int, name string", rows), ["key"], sort_keys
    )
    assert collect_sorted_rows(result_df) == [
        (1, 5, "c"),
        (2, None, None),
        (None, 1, "z"),
    ]
    assert "partial_min_by" in get_executed_plan(result_df)


def test_running_sum_accumulates_skewed_key_across_partitions(spark):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([1, 2, 2, 2, 2, 3]), index, rng.randint(-3, 5))
        for index in range(600)
    )
    expected = [
        (*row, sum(other[2] for other in rows if other[0] == row[0] and other <= row))
        for row in rows
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        source_df = make_df(
            spark, "key int, place int, value int", rng.sample(rows, len(rows))
        )
        result_df = groups.running_sum(
            source_df, ["key"], ["place"], F.col("value"), "total"
        )
        assert len(result_df.inputFiles()) > 4
        assert collect_sorted_rows(result_df) == expected


def test_preceding_max_includes_all_earlier_partitions(spark):
    values = random.Random(2).choices(range(1000), k=200)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        source_df = make_df(spark, "place int, value int", enumerate(values))
        actual = collect_sorted_rows(
            groups.preceding_max(source_df, ["place"], F.col("value"), "highest"),
            "place",
            "highest",
        )
    assert actual == [
        (index, max(values[:index], default=None)) for index in range(len(values))
    ]


def test_overlapping_interval_sums_match_daily_counts(spark):
    rng, start = random.Random(3), day("2024-01-01")
    offset_intervals = [
        (rng.choice(["a", None]), rng.randrange(30), rng.randrange(30))
        for _ in range(60)
    ]
    date_intervals = [
        (key, start + timedelta(since), start + timedelta(until))
        for key, since, until in offset_intervals
    ]
    source_df = make_df(spark, "key string, since date, until date", date_intervals)
    daily_totals = {
        (key, n): total
        for key, since, until, total in collect_sorted_rows(
            groups.sum_overlapping_intervals(source_df, ["key"], {"total": F.lit(1)})
        )
        for n in range((since - start).days, (until - start).days)
        if total
    }
    assert daily_totals == Counter(
        (key, n) for key, since, until in offset_intervals for n in range(since, until)
    )
