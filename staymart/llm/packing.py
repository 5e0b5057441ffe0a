"""Bin packing of documents into fixed-capacity training sequences.

A sequence can hold at most two pieces longer than a third of its capacity, so those are paired first by greedy
matching. The remaining pieces are then placed with best-fit decreasing.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Each pool has the same length
distribution as the full corpus, so partitioning costs about one partially filled sequence per pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from staymart.llm.corpus import texts
from staymart.llm.encoding import Encoder
from staymart.operators.numbering import SLOT_COLUMN, with_slots
from staymart.operators.parallel import ensure_min_parallelism
from staymart.sources.storage import materialize

PIECES_PER_POOL = 1 << 16


def split_into_pieces(docs_df: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens. Only the first piece can be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, in the encoder's integer type). A null or empty text yields one piece containing the end token. Duplicate
    rows and rows with a null id each get their own pieces. Extra columns are ignored regardless of name. Empty input
    returns no rows.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.encode(batches):
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
            }
            yield pa.record_batch(
                columns
                | {
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return ensure_min_parallelism(texts(docs_df)).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_pieces`, or a DataFrame derived from it.

    Pieces of equal length are placed in ``doc_id`` order. The packer receives piece lengths, not token data. Sequence
    ids are unique but not consecutive. Empty input returns no rows.
    """
    materialized_df = materialize(with_slots(pieces_df))
    # A full-length piece fills a sequence by itself, so it can skip the shuffle.
    full_df = materialized_df.filter(f"length >= {capacity}")
    partial_df = materialized_df.filter(f"length < {capacity}")
    n_pools = partial_df.count() // pool_pieces + 1
    assignments_df = (
        partial_df.selectExpr(
            f"pmod(xxhash64({SLOT_COLUMN}), {n_pools}) AS pool",
            SLOT_COLUMN,
            "doc_id",
            "length",
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            f"{SLOT_COLUMN} bigint, sequence_id bigint, offset bigint",
        )
    )
    full_sequences_df = full_df.select(
        "*", *named_exprs(sequence_id=SLOT_COLUMN, offset="0L")
    )
    return full_sequences_df.unionByName(
        partial_df.join(assignments_df, SLOT_COLUMN)
    ).drop(SLOT_COLUMN)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        *named_exprs(
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
            pieces="sort_array(collect_list(struct(offset, doc_id)))",
        )
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def bin_pack(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin id (the index of the bin's first item) and offset. ``lengths`` must be descending."""
    bin_ids = list(range(len(lengths)))
    offsets = [0] * len(lengths)
    n_large = sum(3 * length > capacity for length in lengths)

    unmatched = _SizeBuckets()
    open_bins = _SizeBuckets()
    for item in reversed(range(n_large)):
        unmatched.put(lengths[item], item)
    while longest := unmatched.take_largest_within(capacity):
        used, item = longest
        if match := unmatched.take_largest_within(capacity - used):
            length, paired_item = match
            bin_ids[paired_item], offsets[paired_item], used = item, used, used + length
        open_bins.put(capacity - used, item)

    for item in range(n_large, len(lengths)):
        free_space, bin_ids[item] = open_bins.take_smallest_holding(lengths[item]) or (
            capacity,
            item,
        )
        offsets[item] = capacity - free_space
        open_bins.put(free_space - lengths[item], bin_ids[item])
    return bin_ids, offsets


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), (SLOT_COLUMN, "ascending")]
    )
    bin_ids, offsets = bin_pack(pool["length"].to_pylist(), capacity)
    return pa.table(
        {
            SLOT_COLUMN: pool[SLOT_COLUMN],
            "sequence_id": pool[SLOT_COLUMN].take(bin_ids),
            "offset": offsets,
        }
    )


class _SizeBuckets:
    """Items bucketed by size, with a bitmask of non-empty buckets to find the nearest size without scanning."""

    def __init__(self) -> None:
        self._items: dict[int, list[int]] = defaultdict(list)
        self._occupied = 0

    def put(self, size: int, item: int) -> None:
        self._items[size].append(item)
        self._occupied |= 1 << size

    def take_largest_within(self, max_size: int) -> tuple[int, int] | None:
        candidate_bits = self._occupied & ((2 << max_size) - 1)
        return self._take(candidate_bits.bit_length() - 1) if candidate_bits else None

    def take_smallest_holding(self, min_size: int) -> tuple[int, int] | None:
        candidate_bits = self._occupied >> min_size
        return (
            self._take(min_size + (candidate_bits & -candidate_bits).bit_length() - 1)
            if candidate_bits
            else None
        )

    def _take(self, size: int) -> tuple[int, int]:
        item = self._items[size].pop()
        if not self._items[size]:
            self._occupied ^= 1 << size
        return size, item
