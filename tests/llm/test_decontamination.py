import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewhouse.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    drop_contaminated,
    find_greedy_tiles,
)
from crewhouse.llm.hashing import mix64
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    words,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def compute_reference_tiles(document, item, min_tile):
    document = list(document)
    item = list(item)
    tiles = []
    while True:
        longest_tile = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                pairs = zip(document[doc_start:] + [None], item[item_start:] + [None])
                length = next(
                    n for n, (a, b) in enumerate(pairs) if a is None or a != b
                )
                longest_tile = max(
                    longest_tile,
                    (doc_start, item_start, length),
                    key=lambda tile: tile[2],
                )
        doc_start, item_start, length = longest_tile
        if length < min_tile:
            return tiles
        document[doc_start : doc_start + length] = item[
            item_start : item_start + length
        ] = [None] * length
        tiles.append(longest_tile)


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=20),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference_implementation(document, item, min_tile):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (document, item))
    assert find_greedy_tiles(*hashes, min_tile) == compute_reference_tiles(
        document, item, min_tile
    )


def test_finds_all_tiles_in_long_repetitive_texts():
    document, item = (
        mix64(np.tile(np.array([1, 2, 3, 4, gap], np.uint64), 40_000)) for gap in (5, 6)
    )
    assert find_greedy_tiles(document, item, 4) == [
        (start, start, 4) for start in range(0, 200_000, 5)
    ]


@pytest.mark.parametrize("block_bytes", [100, 10_000])
def test_seed_join_finds_all_matches(spark, block_bytes):
    rng = random.Random(2)
    texts, items = (
        [rng.choices("abcd", k=rng.randint(0, max_len)) for _ in range(n)]
        for max_len, n in ((40, 40), (14, 12))
    )
    expected = [
        (doc_id, item_id, covered / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item
        and 2
        * (covered := sum(tile[2] for tile in compute_reference_tiles(text, item, 4)))
        >= len(item)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_matches(docs_df, benchmark_df, block_bytes=block_bytes)
    assert (
        expected
        and collect_sorted_rows(matches_df, "doc_id", "item_id", "coverage") == expected
    )


def test_detects_reordered_and_reformatted_passages_and_keeps_edge_case_rows(spark):
    rng = random.Random(3)
    item = words(rng, 20)
    rows = [
        (1, " ".join([*item[15:], "-", "so", *item[5:15], "and", *item[:5]])),
        (2, " ".join(words(rng, 50_000)) + " " + "!! ".join(item).upper()),
        (3, " ".join(item[:10])),
        (4, " ".join(item[:9] * 3)),
        (None, " ".join(item)),
    ]
    docs_df = make_documents_df(spark, rows + rows[:1] + make_edge_case_rows(10))
    benchmark_df = make_benchmark_df(
        spark,
        [
            *[(item_id, " ".join(item)) for item_id in (8, 7, 7)],
            (5, None),
            (6, ""),
            (9, "x"),
        ],
    )
    report_df = summarize_contamination(
        docs_df, find_benchmark_matches(docs_df, benchmark_df)
    )
    assert report_df.count() == docs_df.count()
    assert collect_sorted_rows(
        report_df.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == [
        (1, 2, 7, 1.0),
        (1, 2, 7, 1.0),
        (2, 2, 7, 1.0),
        (3, 2, 7, 0.5),
        (None, 2, 7, 1.0),
    ]
    assert report_df.filter("doc_id = 1").first()["tiles"] == [
        (6, 5, 10),
        (17, 0, 5),
        (0, 15, 5),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == [rows[3], *make_edge_case_rows(10)]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b c d")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d")])
        ).count()
        == 0
    )
