"""Language-independent text statistics that distinguish prose from markup, all-caps text and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from staymart.llm.arrays import run_start_mask, flatten_binary
from staymart.llm.words import SPLIT_ON_WHITESPACE, Words, split_words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^~",
    "markup": "<>[]{}|\\/_`",
    "line_breaks": "\n",
}
_WORD_STATISTICS = (
    "blanks",
    "short_words",
    "long_words",
    "stutter",
    "top_word",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_STATISTICS)
# Smoothing terms added to the denominators, so that very short texts don't produce extreme ratios.
_PLAIN_BYTES, _PLAIN_WORDS = 20, 4


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``STATISTICS`` (ratios from 0 to 1) per text, and each text's word count."""
    data, offsets = flatten_binary(texts)
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.firsts)
    byte_ratios = np.column_stack([_character_counts(data, n_bytes), n_words]) / (
        n_bytes[:, None] + _PLAIN_BYTES
    )
    return (
        np.hstack(
            [byte_ratios, _word_counts(words) / (n_words[:, None] + _PLAIN_WORDS)]
        ),
        n_words,
    )


def _character_counts(data: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    n_classes = len(_CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    bin_indices = (
        np.repeat(n_classes * np.arange(len(n_bytes)), n_bytes) + byte_to_class[data]
    )
    return np.bincount(bin_indices, minlength=n_classes * len(n_bytes)).reshape(
        -1, n_classes
    )[:, 1:]


def _word_counts(words: Words) -> np.ndarray:
    n_words = np.diff(words.firsts)
    word_lengths = np.diff(words.bounds) - 1
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    term_ids = words.column().dictionary_encode().indices.to_numpy().astype(np.int64)

    def count_per_text(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=len(n_words))

    keys = text_ids << 32 | term_ids
    unique_keys, term_counts = np.unique(keys, return_counts=True)
    top_word_repeats = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_repeats, unique_keys >> 32, term_counts - 1)
    trigram_hashes = (
        (term_ids[:-2] * 1_000_003 + term_ids[1:-1]) * 1_000_003 + term_ids[2:]
    ) & ((1 << 44) - 1)
    trigram_keys = np.sort(
        (text_ids[2:] << 44 | trigram_hashes)[text_ids[2:] == text_ids[:-2]]
    )
    return np.column_stack(
        [
            count_per_text(text_ids[word_lengths <= 3]),
            count_per_text(text_ids[word_lengths >= 20]),
            count_per_text(text_ids[~run_start_mask(keys)]),
            top_word_repeats,
            n_words - count_per_text(unique_keys >> 32),
            count_per_text(trigram_keys[~run_start_mask(trigram_keys)] >> 44),
        ]
    )
