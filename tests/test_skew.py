"""Tests that joins on skewed keys preserve all rows and distribute the work across tasks."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from crewhouse.models.salary import predict_salary
from crewhouse.operators import exchanges, skew
from crewhouse.operators.skew import HotKeys
from tests.support import collect_sorted_rows, setting


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def assert_no_task_skew(df, expected_count):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < expected_count / 3
    )


def test_hot_key_is_salted_and_keys_beyond_broadcast_limit_still_join(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 1)
    skewed_df = spark.range(12_000).selectExpr(
        "id", "CASE WHEN id < 10000 THEN -1 WHEN id < 11900 THEN id % 5 END AS key"
    )
    lookup_df = spark.range(-1, 4).selectExpr("id AS key", "id * 2 AS value")
    joined_df = (
        HotKeys.among(skewed_df, ["key"]).stored().join(skewed_df, lookup_df, "id")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    assert_no_task_skew(joined_df, 11_520)


@pytest.mark.parametrize("firsts, replies", [(1, 900), (900, 1), (150, 150)])
def test_reply_join_handles_skewed_pair_and_hour_on_either_side(
    spark, monkeypatch, firsts, replies
):
    monkeypatch.setattr(exchanges, "MESSAGES_PER_SHARE", 10)
    messages_df = spark.range(-firsts, replies).selectExpr(
        "id AS msg_offset",
        "timestamp_seconds(5400 + id) AS sent_at",
        "if(id < 0, 1, 2) AS sender",
        "if(id < 0, 2, 1) AS receiver",
    )
    pairs_df = exchanges.match_replies(messages_df, messages_df)
    assert_no_task_skew(pairs_df, firsts * replies)
    assert pairs_df.distinct().count() == firsts * replies


def test_predict_salary_handles_skew_from_null_designations(spark):
    careers_df = spark.range(12_000).selectExpr(
        "id AS emp_id",
        "if(id < 100, 'Lead', NULL) AS designation",
        "if(id < 100, 3000, 1000) AS salary",
        "'ACTIVE' AS status",
        "DATE '2020-01-01' AS hired_on",
    )
    predictions_df = predict_salary(careers_df, date(2024, 1, 1))
    assert_no_task_skew(predictions_df, 12_000)
    assert collect_sorted_rows(
        predictions_df.select(F.round("pay_ratio", 6)).distinct()
    ) == [(1.0,)]
