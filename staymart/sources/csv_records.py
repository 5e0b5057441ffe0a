"""Group the lines of CSV files into *chunks*: a file's header followed by consecutive complete records.

Spark's text source does all reading and splitting, so files of any size use the same code path on every file system.
However, it splits at line breaks, and a quoted line break doesn't end a record. A first pass therefore summarizes each
split of a multi-split file for both possible start states, inside and outside quotes. Scanning the summaries in order
resolves each split's actual state, finds the header, and reassembles records that span split boundaries.

An unclosed quote would turn the rest of its file into a single record. Records longer than the chunk size are therefore
never reassembled: their text is emitted in fragments flagged as ``runaway``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.operators.joins import LookupTable, lookup_join
from staymart.session import get_conf_bytes
from staymart.sources.storage import checkpoint, with_fixed_splits

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 2 << 20
# Files up to this size are read hundreds per task. Spark's 4 MiB open cost per file would leave tasks nearly empty.
SMALL_FILE_BYTES = 256 << 10
_SMALL_FILES_PER_TASK = 512

# Matches a closed quoted section, or a literal quote in the middle of a field.
_QUOTES_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_RECORD_RE = re.compile(rb'(?:[^"\n]++|' + _QUOTES_PATTERN + rb")*+\n")
_RECORDS = re.compile(b"(?:" + _RECORD_RE.pattern + b")*+")
_BLANK_LINES_RE = re.compile(rb"(?: *+\r?\n)*+")

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "header": pa.binary(),
        "text": pa.binary(),
        "runaway": pa.bool_(),
    }
)
_SPLIT_EDGES_TYPE = pa.struct(
    {
        "lead": pa.binary(),
        "closes": pa.bool_(),
        "first": pa.binary(),
        "tail": pa.binary(),
    }
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "outside": _SPLIT_EDGES_TYPE,
        "inside": _SPLIT_EDGES_TYPE,
    }
)
_BOUNDARY_SCHEMA = pa.schema(
    [*_CHUNK_SCHEMA, ("split", pa.int64()), ("in_quotes", pa.bool_())]
)


class _Split(NamedTuple):
    """A file split and the parser state at its start."""

    path: str
    split: int
    is_last: bool
    in_quotes: bool
    before_header: bool


def add_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and split metadata to each row of a text source that is delimited by line feeds."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_start + _metadata.file_block_length = _metadata.file_size AS is_last",
        "binary(value) AS line",
    )


def assemble_chunks(
    lines_df: DataFrame, longest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Group the output of :func:`add_split_metadata` into chunks with ``path``, ``csv_text`` and ``runaway``."""
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    max_partition_bytes, open_cost = (
        get_conf_bytes(lines_df.sparkSession, key) for key in conf_keys
    )
    # This is Spark's minimum split size, so the first pass can skip smaller files.
    may_be_split = col("file_size") > min(max_partition_bytes, open_cost)
    chunks_df = _chunk_lines(
        _with_split_state(
            _coalesce_small_files(
                lines_df.where(~may_be_split), max_partition_bytes, open_cost
            )
        ),
        longest_record,
    )
    if not lines_df.where(may_be_split).isEmpty():
        chunks_df = chunks_df.union(
            _chunk_multi_split_files(
                with_fixed_splits(lines_df.where(may_be_split)), longest_record
            )
        )
    return chunks_df.selectExpr(
        "path", "string(IF(runaway, text, concat(header, text))) AS csv_text", "runaway"
    )


def _coalesce_small_files(
    lines_df: DataFrame, max_partition_bytes: int, open_cost: int
) -> DataFrame:
    """Return the lines of single-split files, coalescing the partitions that read small files."""
    is_small = col("file_size") <= SMALL_FILE_BYTES
    small_df = with_fixed_splits(lines_df.where(is_small))
    estimated_file_count = small_df.rdd.getNumPartitions() * max(
        max_partition_bytes // max(open_cost, SMALL_FILE_BYTES), 1
    )
    small_df = small_df.coalesce(
        max(
            estimated_file_count // _SMALL_FILES_PER_TASK,
            lines_df.sparkSession.sparkContext.defaultParallelism,
        )
    )
    return (
        small_df.union(with_fixed_splits(lines_df.where(~is_small)))
        if min(max_partition_bytes, open_cost) > SMALL_FILE_BYTES
        else small_df
    )


def _chunk_lines(lines_df: DataFrame, longest: int) -> DataFrame:
    return lines_df.mapInArrow(
        partial(_emit_chunks, longest), from_arrow_schema(_CHUNK_SCHEMA)
    )


def _chunk_multi_split_files(lines_df: DataFrame, longest: int) -> DataFrame:
    """Chunk files that may span several splits, in two passes. Both passes must see the same splits."""
    summaries_df = _with_split_state(lines_df).mapInArrow(
        partial(_summarize_splits, longest), from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    sorted_df = summaries_df.repartition("path").sortWithinPartitions("path", "split")
    boundaries_df = checkpoint(
        sorted_df.mapInArrow(
            partial(_resolve_split_boundaries, longest),
            from_arrow_schema(_BOUNDARY_SCHEMA),
        )
    )
    headers_df = boundaries_df.groupBy("path").agg(F.max("header").alias("file_header"))
    within_split_df = lookup_join(
        _chunk_lines(_apply_boundary_states(lines_df, boundaries_df), longest),
        headers_df,
        ["path"],
    )
    within_split_df = within_split_df.withColumn(
        "header", coalesce("header", "file_header")
    )
    cross_split_df = boundaries_df.where("length(text) > 0 OR NOT runaway")
    return within_split_df.select(*_CHUNK_SCHEMA.names).union(
        cross_split_df.select(*_CHUNK_SCHEMA.names)
    )


def _with_split_state(
    lines_df: DataFrame, in_quotes: str = "false", before_header: str = "split = 0"
) -> DataFrame:
    """Select each line along with the fields of its :class:`_Split`."""
    return lines_df.selectExpr(
        "path", "split", "is_last", in_quotes, before_header, "line"
    )


def _apply_boundary_states(lines_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Override the default state for the few non-initial splits that start inside quotes or before the header."""
    overrides = boundaries_df.selectExpr(
        "path", "split", "in_quotes", "length(header) = 0 AS before_header"
    )
    overrides = LookupTable(
        overrides.where("split > 0 AND (in_quotes OR before_header)")
    )
    joined_df = overrides.join(
        lines_df.withColumn("line_no", monotonically_increasing_id()), ["path", "split"]
    )
    if not overrides.is_broadcast:
        joined_df = joined_df.repartition("path", "split").sortWithinPartitions(
            "line_no"
        )
    return _with_split_state(
        joined_df, "coalesce(in_quotes, false)", "coalesce(before_header, split = 0)"
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Split, bytearray]]:
    """Yield each split in a partition with its full text."""

    def iter_line_groups() -> Iterator[tuple[_Split, pa.BinaryScalar]]:
        for batch in batches:
            is_new_split = pc.or_(
                *[
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                    for key in ("path", "split")
                ]
            )
            offsets = pa.array(
                np.r_[0, np.flatnonzero(is_new_split) + 1, len(batch)], pa.int32()
            )
            fields = [
                column.take(offsets[:-1]).to_pylist() for column in batch.columns[:-1]
            ]
            yield from zip(
                map(_Split, *fields),
                pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), b"\n"),
            )

    for split, line_groups in groupby(iter_line_groups(), key=itemgetter(0)):
        text = bytearray()
        for _, lines in line_groups:
            text += lines.as_buffer()
            text += b"\n"
        yield split, text


def _prefetch_splits(
    splits: Iterator[tuple[_Split, bytearray]],
) -> Iterator[tuple[_Split, bytearray]]:
    """Buffer a task's worth of small files before yielding, so the worker's socket doesn't fill in both directions."""
    buffer, buffered_bytes = [], 0
    for split, text in splits:
        buffer.append((split, text))
        if (
            buffered_bytes := buffered_bytes + len(text)
        ) >= SMALL_FILE_BYTES * _SMALL_FILES_PER_TASK:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def _iter_segments(
    text: bytearray, in_quotes: bool, longest: int
) -> Iterator[tuple[bytes, bool, bool]]:
    """Cut a split's text at record boundaries, yielding ``(segment, starts_record, ends_record)``.

    A segment can exceed ``longest`` only if it is a single record or part of one.
    """
    text = b'"' + text if in_quotes else text
    start = 0
    while start < len(text):
        starts_record = start > 0 or not in_quotes
        stop = (
            _find_records_end(text, start, start + longest) if starts_record else start
        )
        record_match = _RECORD_RE.match(text, start)
        if stop == start:
            stop = record_match.end() if record_match else len(text)
        yield bytes(
            text[start + (not starts_record) : stop]
        ), starts_record, record_match is not None
        start = stop


def _find_records_end(text: bytearray, start: int, limit: int) -> int:
    """Return the end offset of the last complete record between ``start`` and ``limit``.

    Each line before the first quote is a complete record, so regex matching starts after those lines.
    """
    first_quote = text.find(b'"', start, limit)
    unquoted_end = (
        text.rfind(b"\n", start, limit if first_quote < 0 else first_quote) + 1
    )
    return _RECORDS.match(text, max(start, unquoted_end), limit).end()


def _split_first_record(records: bytes) -> tuple[bytes, bytes]:
    """Return the first non-blank record and the remaining records."""
    first_match = _RECORD_RE.match(records, _BLANK_LINES_RE.match(records).end())
    return (first_match[0], records[first_match.end() :]) if first_match else (b"", b"")


def _summarize_splits(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial records at the edges of each split of a multi-split file, for both start states.

    Partial records longer than ``longest`` are null.
    """

    def summarize_edges(text: bytearray, in_quotes: bool) -> dict:
        edges = {"lead": b"", "closes": True, "first": b"", "tail": b""}
        for segment, starts_record, ends_record in _iter_segments(
            text, in_quotes, longest
        ):
            content = segment if len(segment) <= longest else None
            if not starts_record:
                edges |= {"lead": content, "closes": ends_record}
            elif not ends_record:
                edges["tail"] = content
            elif content and not edges["first"]:
                edges["first"], _ = _split_first_record(content)
        return edges

    for split, text in _iter_splits(batches):
        if split.split or not split.is_last:
            summary = split._asdict() | {
                "outside": summarize_edges(text, False),
                "inside": summarize_edges(text, True),
            }
            yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _resolve_split_boundaries(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each file's split summaries in order.

    For each split, emit its start state, the header if known so far, and any cross-split record that ends in it.
    """
    for path, summaries in groupby(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("path")
    ):
        header = b""
        pending = b""
        is_oversized = False
        boundaries = []
        for summary in summaries:
            in_quotes = is_oversized or bool(pending)
            lead, ends_record, first_record, tail = summary[
                "inside" if in_quotes else "outside"
            ].values()
            pending += lead or b""
            is_oversized = is_oversized or lead is None or len(pending) > longest
            text, pending = (
                (pending, b"") if ends_record or is_oversized else (b"", pending)
            )
            if not header and not is_oversized:
                header, text = text, b""
            boundaries.append(
                (path, header, text, is_oversized, summary["split"], in_quotes)
            )
            if ends_record:
                header = header or first_record
                pending = tail or b""
                is_oversized = tail is None
        # End of file terminates a record with an unclosed quote.
        boundaries.append(
            (path, header, pending.removesuffix(b"\n"), False, None, False)
        )
        yield pa.record_batch(
            list(map(list, zip(*boundaries))), schema=_BOUNDARY_SCHEMA
        )


def _emit_chunks(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks for all text not emitted by :func:`_resolve_split_boundaries`.

    The header is null if it is in an earlier split.
    """
    chunks, buffered_bytes = [], 0
    for split, text in _prefetch_splits(_iter_splits(batches)):
        header = b"" if split.before_header else None
        is_whole_file = split.is_last and not split.split
        for segment, starts_record, ends_record in _iter_segments(
            text, split.in_quotes, longest
        ):
            if len(segment) > longest:
                chunks += [
                    (split.path, None, block, True)
                    for block in _iter_line_blocks(segment, longest)
                ]
            elif starts_record and (ends_record or is_whole_file):
                if ends_record and header == b"":
                    header, segment = _split_first_record(segment)
                chunks.append(
                    (
                        split.path,
                        header,
                        segment if ends_record else segment.removesuffix(b"\n"),
                        False,
                    )
                )
            if (buffered_bytes := buffered_bytes + len(segment)) >= longest and chunks:
                yield pa.record_batch(
                    list(map(list, zip(*chunks))), schema=_CHUNK_SCHEMA
                )
                chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.record_batch(list(map(list, zip(*chunks))), schema=_CHUNK_SCHEMA)


def _iter_line_blocks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield blocks of ``text``, each ending at the first line break after ``size`` bytes."""
    start = 0
    while start < len(text):
        stop = text.find(b"\n", start + size) + 1 or len(text)
        yield text[start:stop]
        start = stop
