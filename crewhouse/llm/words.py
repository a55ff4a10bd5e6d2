"""Vectorised tokenization and word hashing on the bytes of an Arrow array.

Items from all texts are stored in one flat array, and `bounds` holds the offsets: the items of text `i` are
`bounds[i]:bounds[i + 1]`. Words are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewhouse.llm.hashing import RollingHash, mix64

# Per-byte hash lookup table, case-insensitive for ASCII letters.
_BYTE_HASHES = mix64(
    np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + 1
)


class Words:
    """Tokens formed by consecutive bytes that satisfy `is_word_byte`. Each text in `data` is newline-terminated."""

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_bounds = np.frombuffer(
            terminated_texts.buffers()[1], np.int32, len(terminated_texts) + 1
        ).astype(np.int64)
        self.data = np.frombuffer(
            terminated_texts.buffers()[2], np.uint8, self.text_bounds[-1]
        )
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte(self.data), prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def spelling(self) -> RollingHash:
        return RollingHash(_BYTE_HASHES.take(self.data))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.spelling.of(self.starts, self.ends)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, keeping punctuation in the tokens."""
    return Words(texts, lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    return Words(pc.utf8_lower(texts), _is_letter_or_digit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each item within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is many times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # Treat non-ASCII as letters, except Latin-1 symbols (U+0080 to U+00BF) and the symbol blocks (U+2000 to U+2FFF).
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = False
    return mask
