"""Detect benchmark items in a corpus using greedy string tiling (Wise, 1993), even if their passages are reordered.

Word n-grams (seeds) are matched against the benchmark's n-grams in a map-side join, so no text is shuffled. A document
is only tiled against an item if their shared seeds could meet the coverage threshold.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.llm.batches import Columns, prepare_corpus, map_chunks
from crewhouse.llm.hashing import HashIndex, RollingHash
from crewhouse.llm.joins import filter_by_ids
from crewhouse.llm.words import (
    sizes_to_offsets,
    distinct,
    get_parent_indices,
    get_local_indices,
    tokenize_alphanumeric,
)
from crewhouse.session import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# Approximate size of each broadcast block of benchmark text. Each block requires one pass over the corpus.
BLOCK_BYTES = 2**24

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with coverage of at least `min_coverage`.

    Coverage is the fraction of the item's words covered by tiles. Words are case-insensitive alphanumeric tokens.
    `tiles` are shared spans of at least `min_tile_words` words that do not overlap in either text, chosen longest
    first. Ties are broken by earliest position in the item, then in the document. Texts that are null, empty or
    shorter than a tile never match, and long texts are not truncated. Duplicate items count once, duplicate documents
    produce duplicate rows, and null ids are preserved.
    """
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def match_block(block_id: int) -> DataFrame:
        index = _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).toArrow(),
            min_tile_words,
        )
        return materialize(
            map_chunks(
                prepare_corpus(docs),
                partial(_match_chunk, index, min_coverage),
                _MATCH_SCHEMA,
            ),
            "matches",
        )

    return reduce(DataFrame.unionByName, map(match_block, range(num_blocks)))


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, item count and best match per row of `docs`. Ties go to the lowest `item_id`."""
    best_match = F.max(
        F.struct("coverage", F.bitwise_not("item_id"), "item_id", "tiles")
    )
    summary_df = (
        matches.distinct()
        .groupBy("doc_id")
        .agg(F.count("*"), best_match)
        .toDF("found_id", "n", "best")
    )
    return (
        prepare_corpus(docs)
        .join(summary_df, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "coalesce(best.coverage, 0) AS coverage",
            "best.item_id",
            "best.tiles",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id has no benchmark match, preserving all columns."""
    return filter_by_ids(docs, find_benchmark_matches(docs, benchmark), keep=False)


def find_greedy_tiles(
    doc_words: np.ndarray, item_words: np.ndarray, min_tile_words: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling on two arrays of word hashes and return (document start, item start, length) tuples."""
    doc_seq = _TilingSequence(doc_words)
    item_seq = _TilingSequence(item_words)
    tiles = []
    max_length = min(len(doc_words), len(item_words))
    while True:
        # Binary search for the longest match length. This is valid because every sub-window of a match also matches.
        length = min_tile_words - 1
        upper_bound = max_length + 1
        while upper_bound - length > 1:
            mid = (length + upper_bound) // 2
            if np.isin(item_seq.windows(mid)[1], doc_seq.windows(mid)[1]).any():
                length = mid
            else:
                upper_bound = mid
        if length < min_tile_words:
            return tiles
        tiles += _mark_tiles(doc_seq, item_seq, length)
        max_length = min(length - 1, int((~item_seq.marked).sum()))


class _TilingSequence:
    """A word sequence being tiled, with a mask of the words already covered by tiles."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._hash = RollingHash(words)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of all windows of `length` unmarked words."""
        marked_cumsum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hash.of(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. Existing tiles are at least as long, so checking both ends is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_tiles(
    doc_seq: _TilingSequence, item_seq: _TilingSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    """Mark and yield all tiles of `length` words. Marks are never cleared, so each matching window is checked once."""
    (doc_starts, doc_hashes), (item_starts, item_hashes) = doc_seq.windows(
        length
    ), item_seq.windows(length)
    doc_mask = np.isin(doc_hashes, item_hashes)
    item_mask = np.isin(item_hashes, doc_hashes)
    starts_by_hash = defaultdict(list)
    for doc_start, window_hash in zip(
        doc_starts[doc_mask].tolist(), doc_hashes[doc_mask].tolist()
    ):
        starts_by_hash[window_hash].append(doc_start)
    remaining_starts = {
        window_hash: iter(positions)
        for window_hash, positions in starts_by_hash.items()
    }
    for item_start, window_hash in zip(
        item_starts[item_mask].tolist(), item_hashes[item_mask].tolist()
    ):
        if item_seq.is_free(item_start, length):
            doc_start = next(
                (
                    pos
                    for pos in remaining_starts[window_hash]
                    if doc_seq.is_free(pos, length)
                ),
                None,
            )
            if doc_start is not None:
                doc_seq.marked[doc_start : doc_start + length] = item_seq.marked[
                    item_start : item_start + length
                ] = True
                yield doc_start, item_start, length


class _BenchmarkIndex:
    """The concatenated word hashes of one benchmark block, with an inverted index from seed to start positions."""

    def __init__(self, items: pa.Table, min_tile_words: int):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self.ids = items["item_id"].to_pylist()
        self.words = words.hashes
        self.bounds = words.bounds
        self.min_tile = min_tile_words
        _, starts, hashes = _hash_ngrams(self.words, self.bounds, min_tile_words)
        seeds, counts = np.unique(hashes, return_counts=True)
        self.seeds = HashIndex(seeds)
        self._seed_bounds = sizes_to_offsets(counts)
        self._starts = starts[np.argsort(hashes)]

    def coverable(self, seed_ids: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return indices of items where these distinct seeds reach `min_coverage`. Tiles cannot cover more words."""
        offsets = sizes_to_offsets(
            self._seed_bounds[seed_ids + 1] - self._seed_bounds[seed_ids]
        )
        starts = np.sort(
            self._starts[
                self._seed_bounds[seed_ids][get_parent_indices(offsets)]
                + get_local_indices(offsets)
            ]
        )
        new_word_counts = np.minimum(
            np.diff(starts, prepend=-self.min_tile), self.min_tile
        )
        item_indices, group_starts = np.unique(
            np.searchsorted(self.bounds, starts, "right") - 1, return_index=True
        )
        return item_indices[
            np.add.reduceat(new_word_counts, group_starts)
            / (self.bounds[item_indices + 1] - self.bounds[item_indices])
            >= min_coverage
        ]


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and hash of every n-gram of `length` words."""
    ngram_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - length + 1, 0))
    text_indices = get_parent_indices(ngram_offsets)
    starts = offsets[text_indices] + get_local_indices(ngram_offsets)
    return text_indices, starts, RollingHash(words).of(starts, starts + length)


def _match_chunk(
    items: _BenchmarkIndex, min_coverage: float, chunk: pa.RecordBatch
) -> Columns:
    words = tokenize_alphanumeric(chunk["text"])
    text_indices, _, hashes = _hash_ngrams(words.hashes, words.bounds, items.min_tile)
    seed_ids = items.seeds.find(hashes)
    row_indices, hit_counts = np.unique(text_indices[seed_ids >= 0], return_counts=True)
    seed_ids = seed_ids[seed_ids >= 0]
    matches = {"doc_id": [], "item_id": [], "coverage": [], "tiles": []}
    for row_idx, (start, end) in zip(
        row_indices, itertools.pairwise(sizes_to_offsets(hit_counts))
    ):
        doc_words = words.hashes[words.bounds[row_idx] : words.bounds[row_idx + 1]]
        for item_idx in items.coverable(distinct(seed_ids[start:end]), min_coverage):
            item_words = items.words[
                items.bounds[item_idx] : items.bounds[item_idx + 1]
            ]
            tiles = find_greedy_tiles(doc_words, item_words, items.min_tile)
            coverage = sum(length for _, _, length in tiles) / len(item_words)
            if coverage >= min_coverage:
                matches["doc_id"].append(chunk["doc_id"][row_idx].as_py())
                matches["item_id"].append(items.ids[item_idx])
                matches["coverage"].append(coverage)
                matches["tiles"].append(tiles)
    return matches
