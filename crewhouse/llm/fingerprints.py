"""Document fingerprints for diffing, based on invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is inserted into one cell in each of three rows. Subtracting the tables of two versions cancels
all shared paragraphs. The remaining digests are decoded by peeling pure cells, which hold a single digest. Table size
therefore depends only on the size of the diff, and decoding detects when a table is too small.

A paragraph is a line stripped of surrounding whitespace; blank lines and duplicate paragraphs are ignored. Long
paragraphs are split into passages by content-defined chunking, so passages unaffected by an edit keep their digests.
"""

import base64
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from crewhouse.llm.batches import apply_text_udf
from crewhouse.llm.hashing import mix64
from crewhouse.llm.words import distinct, get_parent_indices, tokenize_whitespace

# Cells per row. A table can decode up to about twice this many differing paragraphs.
TABLE_WIDTH = 8
TABLE_ROWS = 3
WIDTH_GROWTH_FACTOR = 4

PASSAGE_WORDS = 24

_DIFF_SCHEMA = (
    "struct<likeness:double,removed:array<bigint>,added:array<bigint>,width:int>"
)
_DIGESTS_ARROW_TYPE = pa.list_(pa.int64())
_DIFF_ARROW_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": _DIGESTS_ARROW_TYPE,
        "added": _DIGESTS_ARROW_TYPE,
        "width": pa.int32(),
    }
)


def compute_fingerprint(text: Column | str, width: int = TABLE_WIDTH) -> Column:
    """Return the base64-encoded IBLT of a text of any length. Null, empty and blank texts produce an empty table."""
    return apply_text_udf(partial(_fingerprint_batch, width), "string", text)


def compute_paragraph_digests(text: Column | str) -> Column:
    """Return a map from digest to paragraph or passage text, for resolving the digests in a diff."""
    return apply_text_udf(_build_paragraph_maps, "map<bigint,string>", text)


def diff_fingerprints(
    old: Column | str, new: Column | str, width: int = TABLE_WIDTH
) -> Column:
    """Compute the same diff as `diff_versions` using only two stored fingerprints of the given width.

    Returns null if the diff is too large to decode at that width. A null fingerprint is treated as empty text.
    """
    return apply_text_udf(
        partial(_diff_fingerprint_batch, width), _DIFF_SCHEMA, old, new
    )


def diff_versions(
    old: Column | str, new: Column | str, width: int = TABLE_WIDTH
) -> Column:
    """Diff two texts, returning their `likeness` and the `removed` and `added` digests in ascending order.

    `likeness` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. Null is treated as empty text.
    Tables that fail to decode are rebuilt at larger widths until decoding succeeds. `width` reports the final width.
    """
    return apply_text_udf(partial(_diff_text_batch, width), _DIFF_SCHEMA, old, new)


def _split_paragraphs(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Split texts into paragraphs or passages, returning the source text index and the bytes of each."""
    words = tokenize_whitespace(texts)
    line_offsets = distinct(
        np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
    )
    in_long_line = (np.diff(line_offsets) > PASSAGE_WORDS)[
        get_parent_indices(line_offsets)
    ]
    is_start = in_long_line & (
        mix64((words.hashes + 3 * np.roll(words.hashes, 1)).view(np.uint64))
        % PASSAGE_WORDS
        == 0
    )
    is_start[line_offsets[:-1]] = True
    data = words.data.tobytes()
    starts = words.starts[is_start].tolist()
    ends = words.ends[np.roll(is_start, -1)].tolist()
    return get_parent_indices(words.bounds)[is_start], [
        data[start:end] for start, end in zip(starts, ends)
    ]


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, paragraphs), np.uint64, len(paragraphs)
    )


def _compute_unique_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_indices, paragraphs = _split_paragraphs(texts)
    digests = _hash_paragraphs(paragraphs)
    unique_indices = _find_unique_indices(text_indices, digests)
    return text_indices[unique_indices], digests[unique_indices]


def _find_unique_indices(text_indices: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return np.unique(digests + mix64(text_indices.view(np.uint64)), return_index=True)[
        1
    ]


def _pack_checksum_and_count(digests: np.ndarray) -> np.ndarray:
    """Pack a checksum (high 32 bits) and a count of 1 (low 32 bits) into a tag, so one addition updates both."""
    return mix64(digests) << 32 | 1


def _insert_digests(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    counts: np.ndarray | int = 1,
) -> None:
    """Insert digests into tables of shape (texts, 2, TABLE_ROWS, width). Each cell stores a digest sum and a tag sum."""
    width = tables.shape[-1]
    rows = np.arange(TABLE_ROWS)[:, None]
    cells = (table_indices * 2 * TABLE_ROWS + rows) * width + (
        mix64(digests + rows.view(np.uint64) + 1) % width
    ).view(np.int64)
    counts = np.asarray(counts).astype(np.uint64)
    np.add.at(tables.ravel(), cells.ravel(), np.tile(digests * counts, TABLE_ROWS))
    np.add.at(
        tables.ravel(),
        cells.ravel() + TABLE_ROWS * width,
        np.tile(_pack_checksum_and_count(digests) * counts, TABLE_ROWS),
    )


def _tables(
    text_indices: np.ndarray, digests: np.ndarray, texts: np.ndarray, width: int
) -> np.ndarray:
    """Build an IBLT for each text index in `texts`, which must be sorted in ascending order."""
    tables = np.zeros((len(texts), 2, TABLE_ROWS, width), np.uint64)
    is_selected = np.isin(text_indices, texts)
    _insert_digests(
        tables, np.searchsorted(texts, text_indices[is_selected]), digests[is_selected]
    )
    return tables


def _diff_tables(old: np.ndarray, new: np.ndarray) -> list[dict | None]:
    """Subtract and decode a batch of table pairs, returning None for each pair that cannot be fully decoded."""
    residual, width = old - new, old.shape[-1]
    decoded = [([], []) for _ in residual]
    for _ in range(TABLE_ROWS * width):
        sums, tags = residual[:, 0], residual[:, 1]
        signs = (tags == _pack_checksum_and_count(sums)).astype(np.int64) - (
            -tags == _pack_checksum_and_count(-sums)
        )
        pure_cells = np.nonzero(signs)
        if not len(pure_cells[0]):
            break
        table_indices, signs, digests = (
            pure_cells[0].copy(),
            signs[pure_cells],
            sums[pure_cells] * signs[pure_cells].view(np.uint64),
        )
        unique_indices = _find_unique_indices(table_indices, digests)
        table_indices = table_indices[unique_indices]
        signs = signs[unique_indices]
        digests = digests[unique_indices]
        _insert_digests(residual, table_indices, digests, -signs)
        for table_index, sign, digest in zip(
            table_indices.tolist(), signs.tolist(), digests.view(np.int64).tolist()
        ):
            decoded[table_index][sign < 0].append(digest)

    totals = ((old + new)[:, 1, 0] & 0xFFFFFFFF).sum(axis=1).tolist()
    results = []
    for (removed, added), total, decode_failed in zip(
        decoded, totals, residual.any(axis=(1, 2, 3))
    ):
        diff_size = len(removed) + len(added)
        similarity = (total - diff_size) / (total + diff_size) if total else 1.0
        diff = {
            "likeness": similarity,
            "removed": sorted(removed),
            "added": sorted(added),
            "width": width,
        }
        results.append(None if decode_failed else diff)
    return results


def _diff_text_batch(width: int, old: pa.Array, new: pa.Array) -> pa.Array:
    versions = _compute_unique_digests(old), _compute_unique_digests(new)
    results = dict.fromkeys(range(len(old)))
    while pending := [index for index, result in results.items() if result is None]:
        results.update(
            zip(
                pending,
                _diff_tables(
                    *(
                        _tables(*version, np.array(pending), width)
                        for version in versions
                    )
                ),
            )
        )
        width *= WIDTH_GROWTH_FACTOR
    return pa.array(results.values(), _DIFF_ARROW_TYPE)


def _fingerprint_batch(width: int, texts: pa.Array) -> pa.Array:
    tables = _tables(
        *_compute_unique_digests(texts), np.arange(len(texts)), width
    ).astype("<u8", copy=False)
    return pa.array([base64.b64encode(table) for table in tables], pa.string())


def _diff_fingerprint_batch(width: int, old: pa.Array, new: pa.Array) -> pa.Array:
    def deserialize(fingerprints: pa.Array) -> np.ndarray:
        tables = [
            base64.b64decode(encoded) or bytes(16 * TABLE_ROWS * width)
            for encoded in fingerprints.to_pylist()
        ]
        return np.stack(
            [
                np.frombuffer(table, "<u8").reshape(2, TABLE_ROWS, width)
                for table in tables
            ]
        )

    return pa.array(_diff_tables(deserialize(old), deserialize(new)), _DIFF_ARROW_TYPE)


def _build_paragraph_maps(texts: pa.Array) -> pa.Array:
    text_indices, paragraphs = _split_paragraphs(texts)
    maps = [{} for _ in range(len(texts))]
    for text_index, digest, paragraph in zip(
        text_indices, _hash_paragraphs(paragraphs).view(np.int64).tolist(), paragraphs
    ):
        maps[text_index][digest] = paragraph.decode()
    return pa.array(maps, pa.map_(pa.int64(), pa.string()))
