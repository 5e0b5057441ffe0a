"""Exact substring deduplication across documents using suffix arrays.

Building one global suffix array would shuffle many times the corpus size. Instead, suffixes are partitioned by the
anchors of their windows (see :mod:`staymart.llm.anchors`), and only if the anchor occurs more than once:

1. Documents are sharded so that those with the same prefix are co-located. Each shard emits a four-byte hash per
   distinct anchor, and each anchor is classified as unique, local to one shard, shared across shards, or *hot*.
2. Each shard shuffles one copy of every segment with a shared anchor. Segments with a hot anchor are split into
   single windows and partitioned by their full content, so boilerplate cannot cause task skew.
3. Segment suffixes are sorted by bucket-pointer refinement, after the shuffle or, for local anchors, within the
   shard. In each final bucket, every window that is not from the earliest document is marked for removal.
4. Each shard removes the marked byte ranges.

Hashes only determine where bytes are compared, so the result is exact. The full texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, substring, xxhash64

from staymart.functions import named_exprs
from staymart.llm import arrays
from staymart.llm.anchors import Segments, find_segments
from staymart.llm.bucket_pointers import build_suffix_array
from staymart.llm.corpus import texts
from staymart.llm.sieve import BloomFilter
from staymart.sources.storage import checkpoint

WINDOW_BYTES = 50
SHARD_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 10_000

_UNIQUE, _LOCAL, _SHARED, _CROWDED = range(4)
_PREFIX_BYTES = 64
_SHARDS_PER_TASK = 4
_SEGMENTS_PER_BATCH = 10_000
_SORT_COLUMNS = ("key", "text", "doc_id")
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SHUFFLE_SCHEMA = pa.schema(
    {
        "key": pa.int32(),
        "text": pa.binary(),
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "places": pa.list_(pa.int32()),
        "size": pa.int32(),
    }
)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its UTF-8 bytes, and the ``kept``
    bytes, which may start or end mid-character. Substrings are matched on the original input and never span documents.

    Rows with the same id, including duplicate rows, are not deduplicated against each other, and null ids sort last.
    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are searched in full.
    Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    if window < 8:
        raise ValueError("the window must have at least 8 bytes")
    shards, n_shards = _assign_shards(texts(docs_df), shard_bytes)
    anchor_counts_df = shards.applyInArrow(
        lambda shard: _count_shard_anchors(_Shard(shard), window, n_desks=n_shards),
        "desk int, shard int, tags binary, counts binary",
    )
    anchor_classes_df = anchor_counts_df.groupBy("desk").applyInArrow(
        lambda anchor_counts: _classify_anchors(anchor_counts, crowded),
        "shard int, desk int, verdicts binary",
    )
    candidates_df = shards.cogroup(anchor_classes_df.groupBy("shard")).applyInArrow(
        lambda shard, answers: _emit_candidate_segments(
            _Shard(shard), answers, window, n_desks=n_shards
        ),
        "key int, text binary, doc_id bigint, shard int, places array<int>, size int",
    )
    removals_df = (
        candidates_df.withColumn(
            "key",
            expr("coalesce(key, IF(text IS NULL, hash(shard, places), hash(text)))"),
        )
        .repartition("key")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(partial(_find_removals, window), "shard int, start int, size int")
    )
    result_schema = (
        f"doc_id bigint, n_bytes bigint, removed {arrays.SPANS_TYPE}, kept binary"
    )
    return shards.cogroup(removals_df.groupBy("shard")).applyInArrow(
        _apply_removals, result_schema
    )


def _assign_shards(rows: DataFrame, shard_bytes: int) -> tuple[GroupedData, int]:
    """Shard documents by text prefix, so duplicates and most near duplicates are resolved without another shuffle.

    To avoid skew, a prefix group that would fill much of a shard is distributed by a hash of id and text instead.
    """
    rows = rows.withColumn("opening", xxhash64(substring("text", 1, _PREFIX_BYTES)))
    prefix_sizes_df = checkpoint(
        rows.groupBy("opening").agg(*named_exprs(size="sum(length(text) + 64L)"))
    )
    n_shards = (
        prefix_sizes_df.selectExpr("sum(size)").first()[0] or 0
    ) // shard_bytes + 1
    n_tasks = max(
        n_shards // _SHARDS_PER_TASK,
        min(n_shards, rows.sparkSession.sparkContext.defaultParallelism),
    )
    flagged_df = BloomFilter(
        prefix_sizes_df.filter(f"size > {shard_bytes // 4}").select("opening")
    ).mark(rows, "scattered")
    shard_expr = f"int(pmod(IF(scattered, xxhash64(doc_id, text), opening), {n_shards})) AS shard"
    return (
        flagged_df.selectExpr("doc_id", "text", shard_expr)
        .repartition(n_tasks, "shard")
        .groupBy("shard"),
        n_shards,
    )


class _Shard:
    """A shard's texts concatenated into one buffer, in a deterministic order so offsets are stable across reads."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0]
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = arrays.flatten_binary(rows["text"])

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            arrays.parent_indices(self.offsets, positions)
        ]


def _anchor_partition_keys(segments: Segments, n_desks: int) -> np.ndarray:
    """Return a key per segment: the anchor's partition (``desk``) in the high 32 bits, its hash tag in the low 32."""
    return (
        (segments.anchor & 0xFFFFFFFF) % n_desks << 32 | segments.anchor >> 32
    ).astype(np.int64)


def _count_shard_anchors(shard: _Shard, window: int, n_desks: int) -> pa.Table:
    """Return one row per anchor partition, with the shard's distinct hash tags and the segment count for each."""
    anchor_keys = _anchor_partition_keys(
        find_segments(shard.data, shard.offsets, window), n_desks
    )
    distinct_keys, counts = np.unique(anchor_keys, return_counts=True)
    partition_starts = np.flatnonzero(arrays.run_start_mask(distinct_keys >> 32))
    offsets = np.append(partition_starts, len(distinct_keys))
    return pa.table(
        {
            "desk": (distinct_keys[partition_starts] >> 32).astype(np.int32),
            "shard": pa.repeat(shard.number, len(partition_starts)),
            "tags": arrays.to_binary_array(distinct_keys.astype(np.uint32), offsets),
            "counts": arrays.to_binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
            ),
        }
    )


def _classify_anchors(anchor_counts: pa.Table, crowded: int) -> pa.Table:
    """Classify each row's anchor tags as unique, local, shared or hot, preserving their order."""
    tags, offsets = arrays.flatten_binary(anchor_counts["tags"])
    tag_ranks = _dense_ranks(tags.view(np.uint32))
    totals = np.bincount(
        tag_ranks, arrays.flatten_binary(anchor_counts["counts"])[0].view(np.uint16)
    )
    conditions = [totals > crowded, np.bincount(tag_ranks) > 1, totals > 1]
    anchor_classes = np.select(conditions, [_CROWDED, _SHARED, _LOCAL], _UNIQUE).astype(
        np.uint8
    )
    packed_classes = arrays.to_binary_array(anchor_classes[tag_ranks], offsets // 4)
    return anchor_counts.select(["shard", "desk"]).append_column(
        "verdicts", packed_classes
    )


def _emit_candidate_segments(
    shard: _Shard, answers: pa.Table, window: int, n_desks: int
) -> pa.Table:
    """Recompute the shard's segments, which is cheaper than storing them, and emit the duplicate candidates."""
    segments = find_segments(shard.data, shard.offsets, window)
    anchor_classes = arrays.flatten_binary(answers.sort_by("desk")["verdicts"])[0][
        _dense_ranks(_anchor_partition_keys(segments, n_desks))
    ]

    def iter_batches(anchor_class: int, max_windows: int) -> Iterator[pa.RecordBatch]:
        selected = segments.take(anchor_classes == anchor_class)
        for batch_slice in arrays.slice_by_weight(
            -(-selected.count // max_windows) * window, SHARD_BYTES
        ):
            yield from _deduplicate_segments(
                shard,
                selected.take(batch_slice).cut(max_windows),
                window,
                by_anchor=anchor_class != _CROWDED,
            )

    local_segments = pa.Table.from_batches(
        iter_batches(_LOCAL, window), _SHUFFLE_SCHEMA
    ).sort_by([(name, "ascending") for name in _SORT_COLUMNS])
    local_removals = [
        _local_removal_batch(shard, spans["start"].to_numpy(), spans["size"].to_numpy())
        for spans in _find_removals(
            window, local_segments.to_batches(_SEGMENTS_PER_BATCH)
        )
    ]
    return pa.Table.from_batches(
        [*local_removals, *iter_batches(_SHARED, window), *iter_batches(_CROWDED, 1)],
        _SHUFFLE_SCHEMA,
    )


def _deduplicate_segments(
    shard: _Shard, segments: Segments, window: int, by_anchor: bool
) -> list[pa.RecordBatch]:
    """Return each distinct segment with its positions in the earliest document, plus removal spans for later copies."""
    sizes = segments.count + window - 1
    doc_ids = shard.doc_ids_at(segments.start)
    segment_texts = arrays.to_binary_array(
        shard.data[arrays.concat_ranges(segments.start, sizes)],
        arrays.lengths_to_offsets(sizes),
    )
    encoded = segment_texts.dictionary_encode()
    # Texts are sorted by id, so a segment's first occurrence is in its earliest document.
    text_codes, order = arrays.sort_with_indices(encoded.indices.to_numpy())
    first_idx = order[arrays.run_start_mask(text_codes)]
    in_earliest_doc = doc_ids[order] == doc_ids[first_idx][text_codes]
    positions = arrays.to_list_array(
        segments.start[order[in_earliest_doc]],
        arrays.lengths_to_offsets(np.bincount(text_codes[in_earliest_doc])),
    )
    keys = (
        (segments.anchor[first_idx] >> 32).astype(np.int32)
        if by_anchor
        else pa.nulls(len(first_idx))
    )
    columns = [
        keys,
        encoded.dictionary,
        doc_ids[first_idx],
        pa.repeat(shard.number, len(first_idx)),
        positions,
        sizes[first_idx],
    ]
    duplicate_idx = order[~in_earliest_doc]
    return [
        _to_shuffle_batch(columns),
        _local_removal_batch(
            shard, segments.start[duplicate_idx], sizes[duplicate_idx]
        ),
    ]


def _local_removal_batch(
    shard: _Shard, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Encode spans that are removed regardless of other shards as shuffle rows with a null ``text``."""
    starts, ends = arrays.merge_spans(starts, starts + sizes, shard.offsets)
    shard_ids = pa.repeat(shard.number, len(starts))
    nulls = pa.nulls(len(starts))
    positions = arrays.to_list_array(starts, np.arange(len(starts) + 1))
    return _to_shuffle_batch([nulls, nulls, nulls, shard_ids, positions, ends - starts])


def _to_shuffle_batch(columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, _SHUFFLE_SCHEMA.names).cast(_SHUFFLE_SCHEMA)


def _find_removals(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield removal spans from sorted segments. Duplicates are emitted immediately, so only distinct ones are buffered."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        is_duplicate = _is_later_duplicate(rows)
        duplicates = rows.filter(is_duplicate)
        yield _build_removal_spans(
            duplicates,
            np.zeros(len(duplicates), np.int64),
            duplicates["size"].to_numpy(),
        )
        complete_groups, *buffered = arrays.split_last_group(
            rows.filter(~is_duplicate), "key"
        )
        yield _find_duplicate_windows(complete_groups, window)
    yield from (_find_duplicate_windows(last_group, window) for last_group in buffered)


def _is_later_duplicate(rows: pa.RecordBatch) -> np.ndarray:
    text = rows["text"]
    doc_ids = rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = pc.not_equal(text[1:], text[:-1]).fill_null(True)
    run_start_idx = np.maximum.accumulate(np.arange(len(rows)) * is_run_start)
    return (doc_ids > doc_ids[run_start_idx]) | text.is_null().to_numpy(
        zero_copy_only=False
    )


def _find_duplicate_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return removal spans for windows that share a suffix array bucket with a window from an earlier document."""
    data, offsets = arrays.flatten_binary(segments["text"])
    window_counts = np.diff(offsets) - window + 1
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), window_counts)
    buckets = build_suffix_array(data, window)[1][starts]
    min_doc_ids = np.full(len(data), _NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, buckets, doc_ids)
    duplicate_starts = starts[doc_ids > min_doc_ids[buckets]]
    starts, ends = arrays.merge_spans(
        duplicate_starts, duplicate_starts + window, offsets
    )
    segment_idx = arrays.parent_indices(offsets, starts)
    return _build_removal_spans(
        segments.take(segment_idx), starts - offsets[segment_idx], ends - starts
    )


def _build_removal_spans(
    segments: pa.RecordBatch, relative_starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Return a span of ``sizes`` bytes for every occurrence of each segment, starting ``relative_starts`` bytes in."""
    segment_idx = np.repeat(
        np.arange(len(segments)), segments["places"].value_lengths().to_numpy()
    )
    starts = segments["places"].flatten().to_numpy() + relative_starts[segment_idx]
    spans = {
        "start": starts.astype(np.int32),
        "size": sizes[segment_idx].astype(np.int32),
    }
    return pa.record_batch({"shard": segments["shard"].take(segment_idx)} | spans)


def _apply_removals(rows: pa.Table, removals: pa.Table) -> pa.Table:
    shard = _Shard(rows)
    starts = removals["start"].to_numpy().astype(np.int64)
    starts, ends = arrays.merge_spans(
        starts, starts + removals["size"].to_numpy(), shard.offsets
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(shard.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, shard.offsets)
    ]
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(shard.offsets),
            "removed": arrays.to_span_array(starts, ends, shard.offsets),
            "kept": arrays.to_binary_array(
                shard.data[keep_mask], shard.offsets - cumulative_removed
            ),
        }
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    sorted_values, order = arrays.sort_with_indices(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(arrays.run_start_mask(sorted_values)) - 1
    return ranks
