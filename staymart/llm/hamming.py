"""Connect 64-bit fingerprints within a given Hamming distance, using bit-sliced comparison.

By the pigeonhole principle, fingerprints that differ in at most ``radius`` bits match on at least one of any
``radius + 1`` disjoint sets of bits, so only fingerprints that share such a *bucket* are compared. Oversized buckets
are split again in the same way on their remaining bits. This bounds the bucket size without missing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import concat_ranges, slice_by_weight, split_last_group
from staymart.llm.components import local_connected_components
from staymart.operators.joins import LookupTable, union_by_name
from staymart.sources.storage import checkpoint

BUCKET_SIZE = 2048
_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values, connecting all pairs within ``radius``.

    Each task reduces the pairs it finds to one edge per fingerprint, which preserves the connected components and
    keeps the output small for dense clusters.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            "the radius must be at least 0, and a bucket must hold 2 ** radius fingerprints"
        )
    members = _assign_buckets(fingerprints, radius, bucket_size).select(
        "bucket", "fingerprint"
    )
    sorted_members = members.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return sorted_members.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a bigint, b bigint"
    )


def find_close_pairs(
    values: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < stops[i]`` whose unsigned values differ in at most ``radius`` bits.

    The values are transposed into 64 bit planes, where each word holds one bit position for a block of 64 values.
    A *comparison* checks one query value against one block, using one lane per value in the block.
    """
    planes = _to_bit_planes(values)
    indices = np.arange(len(values))
    first_block = (indices + 1) // _LANES
    n_blocks = np.where(stops > indices + 1, (stops - 1) // _LANES - first_block + 1, 0)
    for chunk in slice_by_weight(n_blocks, _COMPARISONS_PER_BATCH):
        query_idx = np.repeat(indices[chunk], n_blocks[chunk])
        block_idx = concat_ranges(first_block[chunk], n_blocks[chunk])
        skip_low = np.maximum(query_idx + 1 - block_idx * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block_idx + 1) * _LANES - stops[query_idx], 0).astype(
            np.uint64
        )
        match_idx, lane_masks = _compare_bit_planes(
            planes,
            values[query_idx],
            block_idx,
            (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
            radius,
        )
        comparison, lane = np.nonzero(_bits(lane_masks))
        yield query_idx[match_idx[comparison]], block_idx[
            match_idx[comparison]
        ] * _LANES + lane


def _compare_bit_planes(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with at least one lane within ``radius``, and bitmasks of those lanes.

    Word ``k`` of the counters holds bit ``k`` of 64 distances. The counters are biased so that a lane overflows
    exactly when its distance exceeds the radius. A comparison is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    match_idx = np.arange(len(queries))
    for first_plane in range(0, len(planes), _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block_idx] ^ (queries >> bit & 1) * _ALL_LANES_MASK
                for bit in (plane, plane + 1)
            )
            # A carry-save adder sums two difference planes at once and propagates a single carry.
            half_sum = diff_a ^ diff_b
            counters[0], carry = counters[0] ^ half_sum, (diff_a & diff_b) | (
                counters[0] & half_sum
            )
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks = lane_masks & ~carry
        active_idx = np.flatnonzero(lane_masks)
        match_idx, queries, block_idx, lane_masks, *counters = (
            array[active_idx]
            for array in (match_idx, queries, block_idx, lane_masks, *counters)
        )
    return match_idx, lane_masks


def _bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, (0, -len(values) % _LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to every ``bucket`` in which it must be compared."""
    members = _split_buckets(
        fingerprints.selectExpr("fingerprint", "0L AS mask"), [0], radius
    )
    finalized = []
    while True:
        oversized_buckets = checkpoint(
            members.groupBy("mask", "bucket").count().filter(f"count > {bucket_size}")
        )
        masks = oversized_buckets.selectExpr("collect_set(mask)").first()[0]
        if not masks:
            return union_by_name([*finalized, members])
        oversized_lookup = LookupTable(oversized_buckets.select("mask", "bucket"))
        finalized.append(
            oversized_lookup.join(members, ["mask", "bucket"], "left_anti")
        )
        members = checkpoint(
            _split_buckets(
                oversized_lookup.join(members, ["mask", "bucket"], "left_semi"),
                masks,
                radius,
            ).distinct()
        )


def _split_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each member into ``radius + 1`` sub-buckets by extending its ``mask`` with disjoint sets of unused bits."""
    cases = []
    for mask in masks:
        unused_bits = [
            -(1 << bit) if bit == 63 else 1 << bit
            for bit in range(64)
            if not mask >> bit & 1
        ]
        child_masks = [
            f"{mask + sum(unused_bits[i :: radius + 1])}L" for i in range(radius + 1)
        ]
        cases.append(f"WHEN {mask}L THEN array({', '.join(child_masks)})")
    exploded = members.selectExpr(
        "fingerprint", f"explode(CASE mask {' '.join(cases)} END) AS mask"
    )
    return exploded.selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        complete_buckets, *pending = split_last_group(
            pa.concat_batches([*pending, batch]), "bucket"
        )
        yield _spanning_edges(complete_buckets, radius)
    yield from (_spanning_edges(last_bucket, radius) for last_bucket in pending)


def _spanning_edges(members: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    buckets = members["bucket"].to_numpy()
    values = members["fingerprint"].to_numpy()
    nodes = roots = values[:0]
    for left, right in find_close_pairs(
        values.view(np.uint64), np.searchsorted(buckets, buckets, "right"), radius
    ):
        nodes, roots = local_connected_components(
            np.append(nodes, values[left]), np.append(roots, values[right])
        )
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})
