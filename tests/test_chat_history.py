"""Tests for storing chat history. All messages are synthetic, and some are intentionally malformed."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from crewhouse.operators.lexicon import MAX_INLINE_WORDS
from crewhouse.plans.chat import store_chat_history
from crewhouse.warehouse import Table, tables
from tests.support import (
    utc_datetime,
    list_data_files,
    make_df,
    make_lexicon,
    make_topic_record,
    collect_sorted_rows,
)

NOON = utc_datetime("2024-05-01T12:00")
VOCAB = ["a", "b", "rude", "gröb", "a,b", "a\tb", "\n", "a b", ""]
EXPECTED_WORDS_BY_TEXT = {
    "b  a b zzz ": ["b", "a"],
    "gröb rude a rude": ["gröb", "rude", "a"],
    "\n a\tb a,b": ["\n", "a\tb", "a,b"],
    "a b": ["a", "b"],
    "zzz": [],
    " ": [],
    "": [],
    None: [],
}


def iter_plan_nodes(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def test_array_columns_are_not_shuffled_or_sorted(spark, warehouse):
    records_df = make_df(
        spark,
        "chat_topic",
        [make_topic_record(n, NOON, 1, 2, "a rude b") for n in range(2)],
    )
    with mock.patch.object(
        Table, "_writer", autospec=True, side_effect=Table._writer
    ) as writer_spy:
        store_chat_history(warehouse, records_df, make_lexicon(spark, VOCAB, ["rude"]))
    _, written_df = writer_spy.call_args.args
    nodes = list(
        iter_plan_nodes(written_df._jdf.queryExecution().executedPlan().initialPlan())
    )

    assert [node.nodeName() for node in nodes].count("Exchange") == 2
    schemas = [
        node.schema().catalogString()
        for node in nodes
        if node.nodeName() in ("Exchange", "Sort")
    ]
    assert [schema for schema in schemas if "array<" in schema] == []


@pytest.mark.parametrize(
    "limit", [MAX_INLINE_WORDS, 0], ids=["words in the plan", "words by join"]
)
def test_deduplicates_valid_records_and_extracts_vocab_words(spark, warehouse, limit):
    lexicon = make_lexicon(spark, VOCAB, ["rude"], limit)
    valid = [
        make_topic_record(offset, NOON, 1, 2, message)
        for offset, message in enumerate(EXPECTED_WORDS_BY_TEXT)
    ]
    invalid = [
        make_topic_record(90, NOON, None, 2, "a"),
        make_topic_record(91, NOON, 1, 1, "a"),
        (92, NOON, 1, "{"),
        (93, NOON, None, None),
    ]
    for rows in (valid[::2] * 2, [], [*valid, *invalid] * 2):
        store_chat_history(warehouse, make_df(spark, "chat_topic", rows), lexicon)

    assert collect_sorted_rows(warehouse.read(tables.CHAT_HISTORY)) == [
        (offset, *side, NOON, words, "Yes" if "rude" in words else "No")
        for offset, words in enumerate(EXPECTED_WORDS_BY_TEXT.values())
        for side in (("RECEIVED", 2, 1), ("SENT", 1, 2))
    ]


def test_files_are_sorted_by_employee(spark, warehouse):
    records_df = make_df(
        spark,
        "chat_topic",
        [make_topic_record(n, NOON, n * 7 % 50, 100 - n % 50, "a") for n in range(200)],
    )
    store_chat_history(warehouse, records_df, make_lexicon(spark, VOCAB, []))

    table_path = warehouse.inspect(tables.CHAT_HISTORY).folder.path
    ids_per_file = [
        pq.ParquetFile(Path(table_path, name)).read()["emp_id"].to_pylist()
        for name in list_data_files(table_path)
    ]
    assert sum(map(len, ids_per_file)) == 400
    assert ids_per_file == [sorted(ids) for ids in ids_per_file]
