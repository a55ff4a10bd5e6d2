"""Packs tokenized documents into training sequences by best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it is longer than a sequence. The pieces are hashed into groups of bounded size, and each
group is packed independently: with thousands of pieces per group, this is about as efficient as a single global
packing. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from crewhouse.llm.batches import Columns, prepare_corpus, map_chunks
from crewhouse.llm.repeats import number_hot_key_rows
from crewhouse.operators.skew import MOST_HOT_KEYS
from crewhouse.session import materialize

CONTEXT_LENGTH = 1024
EOS_TOKEN_ID = 0
PIECES_PER_GROUP = 16_384

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern of a byte-level BPE, and the bytes that appear unescaped in its vocabulary.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_LONG_WHITESPACE_PATTERN = re.compile(r"(?<!\s)\s{10000}")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the tokens into full windows and a remainder.

    Each piece has `doc_id`, `start`, `length`, `ids` and `doc_tokens`. `tokenizer_path` points to a `tokenizers` JSON
    file, which is read on the driver. A null or empty text produces one piece containing only the EOS id. Duplicate
    rows and rows with a null id are processed like any other.
    """
    split_chunk = partial(
        _tokenize_and_split_chunk,
        _TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
        window,
        eos_id,
    )
    return map_chunks(
        prepare_corpus(docs),
        split_chunk,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Pieces are placed longest first, each in the open sequence with the smallest remaining capacity that fits it. Ties
    are broken by `doc_id` and `start`, so the result does not depend on partitioning. Pieces that tie on all three,
    which can happen with duplicate rows or null ids, are placed in arbitrary order. Empty input gives no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(math.ceil(pieces.count() / group_pieces), 1)

    def pack_group(key, group):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        sorted_pieces = group.drop_columns("sequence_id").sort_by(sort_keys)
        sequence_ids, offsets = np.array(
            list(pack_best_fit(sorted_pieces["length"].to_pylist(), window))
        ).T
        packed = sorted_pieces.append_column(
            "sequence_id", pa.array(sequence_ids * num_groups + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        _assign_packing_groups(pieces, num_groups, group_pieces)
        .groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
    )


def build_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `ids`, and its ordered `pieces` for masking attention between them.

    The ids are padded to `window`, unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(lengths: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the sequence id and offset for each length. A new sequence is opened only if none has enough capacity."""
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
        yield sequence_id, window - capacity


def _assign_packing_groups(
    pieces: DataFrame, num_groups: int, group_pieces: int
) -> DataFrame:
    """Add each piece's group as `sequence_id`. Pieces with a hot key are distributed round-robin to avoid skew."""
    keyed = pieces.select(
        F.xxhash64("doc_id", "start", "length").alias("key"),
        F.struct("*").alias("piece"),
    )
    hot_key_counts = (
        keyed.groupBy("key").count().filter(F.col("count") > max(group_pieces // 16, 1))
    )
    hot_keys = materialize(
        hot_key_counts.orderBy(F.desc("count"), "key")
        .limit(MOST_HOT_KEYS)
        .select("key"),
        "heavy",
    )
    group_id = (F.pmod("key", num_groups) + F.col("repeat")) % num_groups
    return number_hot_key_rows(keyed, hot_keys).select(
        "piece.*", group_id.alias("sequence_id")
    )


class _CapacitySegmentTree:
    """A segment tree over remaining capacity. Each node counts the open sequences whose capacity is in its range."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._by_room[capacity].append(sequence_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the sequence with the smallest capacity of at least `length`, and return its id and capacity."""
        node = self._leaves + length
        while not self._counts[node]:
            # Advance to the widest range that starts where this one ends.
            node = (node + 1) // ((node + 1) & -(node + 1))
            if node == 1:
                return None
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._by_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2


class _TokenEncoder:
    """Encodes text to token ids using a `tokenizers` JSON definition.

    tiktoken computes the same ids for a plain byte-level BPE in a quarter of the time, so it is used where possible.
    Texts containing a special token, or a whitespace run too long for its regex engine, fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._special = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]

    def ids(self, text: str) -> np.ndarray:
        no_special_tokens = not any(token in text for token in self._special)
        if (
            self._ranked
            and no_special_tokens
            and (len(text) < 100_000 or not _LONG_WHITESPACE_PATTERN.search(text))
        ):
            return self._ranked.encode_to_numpy(text, disallowed_special=()).astype(
                TOKEN_ID_DTYPE, copy=False
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or any(pre_tokenizer.get(key) != expected[key] for key in expected)
        ):
            return None
        merge_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""))
            for pair in model["merges"]
        ]
        if merge_ids != list(range(256, 256 + len(merge_ids))):
            return None
        unescape_table = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        mergeable_tokens = (
            (token, rank)
            for token, rank in model["vocab"].items()
            if rank < 256 + len(merge_ids)
        )
        ranks = {
            token.translate(unescape_table).encode("latin-1"): rank
            for token, rank in mergeable_tokens
        }
        return tiktoken.Encoding(
            "ranked",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _tokenize_and_split_chunk(
    encoder: _TokenEncoder, window: int, eos_id: int, chunk: pa.RecordBatch
) -> Columns:
    pieces = []
    eos = np.array([eos_id], TOKEN_ID_DTYPE)
    for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
        ids = np.concatenate([encoder.ids(text), eos])
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            pieces.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
    return dict(zip(("doc_id", "start", "length", "ids", "doc_tokens"), zip(*pieces)))
