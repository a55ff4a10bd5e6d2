import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewhouse.llm.packing import (
    TOKEN_ID_DTYPE,
    pack_best_fit,
    build_sequences,
    tokenize_and_split,
    pack_pieces,
)
from crewhouse.llm.queries import resolve_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_selects_fullest_sequence_with_capacity(case):
    window, lengths = case
    sequence_lengths = []
    for length, (sequence, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        assert offset == max(
            (used for used in sequence_lengths if used + length <= window), default=0
        )
        sequence_lengths += [0] * (sequence == len(sequence_lengths))
        assert sequence_lengths[sequence] == offset
        sequence_lengths[sequence] += length


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        list(pack_best_fit([9], 8))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(8)
    chars = [chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000]
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2028",
        "the",
        "1984",
        "?!",
    ]
    texts = [
        "".join(rng.choice(rng.choice([chars, fragments])) for _ in range(200))
        for _ in range(150)
    ]
    texts += ["a<|endoftext|>b", " " * 1_100_000 + "a"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces = collect_sorted_rows(
        tokenize_and_split(
            make_documents_df(spark, enumerate(texts)), path, window=2**21
        ),
        "doc_id",
        "ids",
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, ids in pieces] == [
        [*encoding.ids, 0] for encoding in expected
    ]


def test_packing_preserves_all_documents_with_low_padding(spark):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    rows = (
        [(i, prose(rng, rng.randint(1, 70))) for i in range(900)]
        + make_edge_case_rows(1000)
        + [(None, "no id")]
    )
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), resolve_tokenizer_path(), window=128
    )
    packed = pack_pieces(pieces, window=128, group_pieces=1000)
    sequences = build_sequences(packed, window=128, pad_id=7).collect()
    actual = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            actual.append(
                (piece["doc_id"], piece["start"], ids[piece["offset"] : offset])
            )
        assert offset == sequence["n_tokens"] <= 128
        assert ids[offset:] == [7] * (0 if offset.bit_count() == 1 else 128 - offset)

    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(len(ids) for _, ids in encoded) > 0.99 * 128 * len(sequences)
    assert collect_sorted_rows(
        pack_pieces(packed.repartition(5), window=128, group_pieces=1000)
    ) == collect_sorted_rows(packed)


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_group_size_is_bounded_with_skewed_duplicate_pieces(spark, hot_id):
    doc_id = f"if(id % 3 = 0, {hot_id}, id) AS doc_id"
    length = "if(id % 3 = 0, 9, id % 61 + 1) AS length"
    pieces = add_conflicting_columns(
        spark.range(6_000).selectExpr("id", doc_id, "0L AS start", length)
    )
    packed = pack_pieces(pieces, window=64, group_pieces=500)
    assert packed.columns == [
        *pieces.drop("sequence_id", "offset").columns,
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed, "id") == [(i,) for i in range(6_000)]
    # sequence_id modulo the number of groups identifies the packing group.
    assert (
        max(
            count
            for _, count in packed.groupBy(F.col("sequence_id") % 12).count().collect()
        )
        < 600
    )
    repacked = pack_pieces(pieces.repartition(5), window=64, group_pieces=500)
    columns = ("sequence_id", "offset", "doc_id")
    assert collect_sorted_rows(repacked, *columns) == collect_sorted_rows(
        packed, *columns
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            build_sequences(
                pack_pieces(
                    tokenize_and_split(
                        make_documents_df(spark, []), resolve_tokenizer_path()
                    )
                )
            )
        )
        == []
    )
