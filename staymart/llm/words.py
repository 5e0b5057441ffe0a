"""Vectorized word splitting for batches of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staymart.llm.arrays import to_binary_array, flatten_binary

SPACE_BYTE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Translation tables for splitting on ASCII whitespace or on every non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words(NamedTuple):
    """The lowercased words of a batch of texts, in their original order."""

    data: np.ndarray
    """Concatenated bytes of all words, each followed by a single space."""
    bounds: np.ndarray
    """Start offset of each word in ``data``, followed by the length of ``data``."""
    firsts: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    def column(self) -> pa.Array:
        """Return a binary Arrow array with one element per word."""
        return to_binary_array(
            self.data[self.data != SPACE_BYTE],
            self.bounds - np.arange(len(self.bounds)),
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split a binary column without nulls into words, using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
    raw, offsets = flatten_binary(texts, suffix=b" ")
    normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    keep_mask = normalized != SPACE_BYTE
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    data = normalized[keep_mask]
    bounds = np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
    return Words(data, bounds, np.searchsorted(word_ends, offsets))
