import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewhouse.llm.batches import iter_value_counts
from crewhouse.llm.hashing import HashIndex
from crewhouse.llm.joins import filter_by_ids
from crewhouse.llm.repeats import number_hot_key_rows
from crewhouse.llm.sampling import sample_labelled_documents, get_top_rows, uniform
from crewhouse.llm.words import tokenize_alphanumeric, tokenize_whitespace
from crewhouse.operators.skew import salted_join
from tests.llm.support import make_documents_df, make_labels_df, split
from tests.support import collect_sorted_rows, setting

HASHES = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAb é\n\t\x0b\x1c\u00a0"), max_size=6))
def test_token_hashes_match_iff_tokens_match(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert np.diff(tokens.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(tokens.hashes))
        == len(set(zip(expected, tokens.hashes)))
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    raw_hashes, normalized_hashes = (
        tokenize_alphanumeric(pa.array([text])).hashes
        for text in ("“Ärger” — x2,\u00a0NO!", "ärger x2 no")
    )
    assert len(raw_hashes) == 3 and raw_hashes.tolist() == normalized_hashes.tolist()


@settings(deadline=None, database=None)
@given(st.lists(HASHES, unique=True), st.lists(HASHES))
def test_hash_index_matches_list_lookup(indexed_hashes, other_hashes):
    query_hashes = [*other_hashes, *indexed_hashes, -1, 0]
    positions = HashIndex(np.array(indexed_hashes, np.int64)).find(
        np.array(query_hashes, np.int64)
    )
    assert positions.tolist() == [
        indexed_hashes.index(value) if value in indexed_hashes else -1
        for value in query_hashes
    ]


def test_value_counts_are_preserved_across_flushes():
    batches = list(
        iter_value_counts(
            [np.array([1, 2, 2]), np.array([2]), np.array([3, 3])], at_once=4
        )
    )
    assert [(values.tolist(), counts.tolist()) for values, counts in batches] == [
        ([1, 2], [1, 3]),
        ([3], [2]),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, broadcast_ids):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    ids_df = docs_df.filter("text != 'a'")
    assert collect_sorted_rows(
        filter_by_ids(docs_df, ids_df, True, broadcast_ids), "text"
    ) == [("b",), ("b",), ("c",)]
    assert collect_sorted_rows(
        filter_by_ids(docs_df, ids_df, False, broadcast_ids), "text", "listed_id"
    ) == [("a", "extra")]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, -1, id) AS key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = salted_join(df, df.groupBy("key").count(), ["key"], "count", "id")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_000


def test_only_hot_key_rows_are_numbered(spark):
    df = spark.range(900, numPartitions=7).selectExpr("id % 3 AS key")
    numbered_df = number_hot_key_rows(df, spark.range(2).toDF("key"))
    assert collect_sorted_rows(numbered_df, "key", "repeat") == [
        (key, n if key < 2 else 0) for key in range(3) for n in range(300)
    ]


@pytest.mark.parametrize("count", [1, 100, 9_000])
def test_top_rows_match_full_sort(spark, count):
    df = spark.range(5_000)
    priority = F.col("id") % 3 + uniform("id")
    assert (
        get_top_rows(df, priority, count).collect()
        == df.orderBy(priority.desc()).collect()[:count]
    )


def test_labelled_sample_is_bounded_and_skips_nulls(spark):
    docs_df = make_documents_df(spark, [(doc_id, "") for doc_id in range(9)]).select(
        "doc_id", "text"
    )
    labels_df = make_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (3, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs_df, labels_df, 9), "doc_id", "label"
    ) == [(0, 1), (2, 0), (3, 1)]
    assert sample_labelled_documents(docs_df, labels_df, 2).count() == 2
