"""Near-duplicate detection with SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.llm.arrays import rebatch_by_bytes, concat_ranges
from staymart.llm.components import connected_components
from staymart.llm.corpus import texts
from staymart.llm.hamming import find_hamming_edges
from staymart.llm.words import SPLIT_ON_WHITESPACE, split_words
from staymart.operators.joins import lookup_join
from staymart.operators.parallel import ensure_min_parallelism
from staymart.sources.storage import checkpoint, materialize

SHINGLE_WORDS = 3
RADIUS = 2
_SEED = 42
# Lookup table from each hex digit to its four bits, least significant first.
_HEX_DIGIT_BITS = np.arange(16)[:, None] >> np.arange(4) & 1


def compute_fingerprints(
    docs_df: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, the bitwise majority of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_size`` words forms a
    single shingle, and a text with no words has fingerprint 0. Tied bits are set to 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            hashes, shingle_counts = _shingle_hashes(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(hashes, shingle_counts),
                }
            )

    return ensure_min_parallelism(texts(docs_df)).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component) per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Identical fingerprints, such as those
    of duplicate rows or of texts with no words, are deduplicated before the search. Rows with a null id still connect
    other rows; ``component_id`` is null only if every id in the component is null. Null texts are treated as empty,
    and long texts are not truncated. Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs_df, shingle_size))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            *named_exprs(first_id="min(doc_id)", copies="count(*)")
        )
    )
    components_df = connected_components(find_hamming_edges(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    # Most documents have no near duplicates, so leave them out of the lookup table.
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates_df = checkpoint(
        duplicates_df.selectExpr(
            "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
        )
    )
    min_ids_df = duplicates_df.groupBy("root").agg(
        *named_exprs(smallest_id="min(first_id)")
    )
    labels_df = checkpoint(
        lookup_join(duplicates_df, min_ids_df, ["root"]).select(
            "fingerprint", "smallest_id"
        )
    )
    labelled_df = lookup_join(fingerprints_df, labels_df, ["fingerprint"])
    return labelled_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest_id, doc_id) AS component_id"
    )


def _shingle_hashes(
    text_array: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of all texts and the number of shingles per text."""
    words = split_words(text_array, SPLIT_ON_WHITESPACE)
    n_words = np.diff(words.firsts)
    widths = np.minimum(n_words, shingle_size)
    shingle_counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_word_idx = concat_ranges(words.firsts[:-1], shingle_counts)
    starts = words.bounds[first_word_idx]
    ends = words.bounds[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(data[start:end], _SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return (
        np.fromiter(hashes, np.uint64, len(first_word_idx)).view(np.int64),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting four bits at a time with hex digit histograms."""
    bin_offsets = np.repeat(16 * np.arange(len(shingle_counts)), shingle_counts)
    histograms = (
        np.bincount(
            bin_offsets + (hashes >> shift & 15), minlength=16 * len(shingle_counts)
        )
        for shift in range(0, 64, 4)
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 16) @ _HEX_DIGIT_BITS for histogram in histograms]
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
