"""Count tokens per document in flat token files by scanning for the end-of-document id.

A flat token file contains only little-endian ids and has no index. Its blocks are searched independently, then a
prefix scan over per-block summaries gives each block its file offset and the preceding document boundary.

Files are read with Spark's splittable text source, so files of any size are read in parallel on any file
system. That source splits on a chosen delimiter byte rather than at multiples of the id width. Each block
therefore reports matches at every alignment, and the prefix scan also determines the correct alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import (
    run_start_mask,
    rebatch_by_bytes,
    flatten_binary,
    to_list_array,
)
from staymart.sources.storage import Folder, materialize

BLOCK_BYTES = 16 << 20
_BLOCK_SCHEMA = "file string, file_size bigint, split bigint, block bigint, size bigint, ends array<bigint>"
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file ORDER BY split, block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def count_tokens(
    folder: Folder, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document, with its token count, for all files under ``folder``.

    The columns are ``file``, ``doc_no`` (zero-based within each file), ``start`` (token offset in the file),
    ``n_tokens`` (excluding the end id) and ``terminated``. Two consecutive end ids delimit an empty document. Ids
    after a file's last end id form a document with ``terminated`` set to false; a trailing partial id is ignored.
    An empty file or folder has no documents, a document may span any number of blocks, and duplicate documents or
    files are counted separately. Flat files have no nulls or extra columns.
    """
    if id_bytes < 2:
        raise ValueError("an id has at least two bytes")
    marker = end_id.to_bytes(id_bytes, "little")
    delimiter = _choose_delimiter_byte(marker)
    reader = folder.spark.read.options(encoding="ISO-8859-1", recursiveFileLookup=True)
    source = reader.text(folder.pattern, lineSep=delimiter.decode("latin-1"))
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
    ]
    records = source.selectExpr(*metadata_exprs, "binary(value) AS run")
    search = partial(
        _search_blocks, marker=marker, cut=delimiter, block_bytes=block_bytes
    )
    blocks = materialize(records.mapInArrow(search, _BLOCK_SCHEMA))

    block_offsets = _prefix_scan(blocks, id_bytes)
    terminated = (
        blocks.join(block_offsets, ["file", "split", "block"])
        .selectExpr(
            "file",
            "docs_before",
            "open_from",
            f"{_aligned_end_offsets(id_bytes)} AS ends",
        )
        .selectExpr(
            "file",
            "docs_before",
            "posexplode(arrays_zip(slice(array_prepend(ends, open_from), 1, size(ends)), ends)) AS (at, span)",
        )
        .selectExpr(
            "file", "docs_before + at", "span.`0`", "span.ends - span.`0` - 1", "true"
        )
    )
    unterminated = block_offsets.filter(
        f"is_last AND closed_to < file_size DIV {id_bytes}"
    ).selectExpr(
        "file",
        "docs_before + n_docs",
        "closed_to",
        f"file_size DIV {id_bytes} - closed_to",
        "false",
    )
    return terminated.union(unterminated).toDF(
        "file", "doc_no", "start", "n_tokens", "terminated"
    )


def _choose_delimiter_byte(marker: bytes) -> bytes:
    """Return a line separator that keeps a marker at a block boundary detectable from the following block.

    The marker's first byte is preferred, since no record can then be longer than a document. If the marker repeats
    that byte, fall back to a byte that does not occur in the marker.
    """
    if marker.count(marker[0]) == 1:
        return marker[:1]
    return bytes([next(byte for byte in range(ord("\n"), 256) if byte not in marker)])


def _search_blocks(
    batches: Iterator[pa.RecordBatch], marker: bytes, cut: bytes, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's size and the end offsets, in bytes, of its marker matches. ``cut`` is the delimiter byte."""
    previous_split_info = None
    for block_no, batch in enumerate(rebatch_by_bytes(batches, block_bytes, by="run")):
        is_split_start = run_start_mask(
            batch["file"].dictionary_encode().indices.to_numpy()
        ) | run_start_mask(batch["split"].to_numpy())
        for start, stop in pairwise([*np.flatnonzero(is_split_start), len(batch)]):
            split_info = (
                batch[start : start + 1]
                .select(["file", "file_size", "split"])
                .to_pydict()
            )
            # Every block except a file's first follows a delimiter byte, which may be the start of a marker.
            prefix = (
                b""
                if split_info["split"] == [0] and split_info != previous_split_info
                else cut
            )
            data = flatten_binary(batch["run"][start:stop], suffix=cut)[0]
            previous_split_info = split_info
            match_offsets = _find_marker_offsets(
                np.append(np.frombuffer(prefix, np.uint8), data), marker
            ) - len(prefix)
            end_offsets = to_list_array(
                match_offsets + len(marker), np.array([0, len(match_offsets)])
            )
            yield pa.record_batch(
                split_info
                | {"block": [block_no], "size": [len(data)], "ends": end_offsets}
            )


def _find_marker_offsets(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Return the start offset of every occurrence of ``marker`` in ``data``."""
    offsets = np.flatnonzero(data[: 1 - len(marker)] == marker[0])
    for i, byte in enumerate(marker[1:], 1):
        offsets = offsets[data[offsets + i] == byte]
    return offsets


def _prefix_scan(blocks: DataFrame, id_bytes: int) -> DataFrame:
    """Compute each block's byte offset (``origin``), the number of documents ending before and within it, and the
    token offsets of the documents that are still open at its boundaries.
    """
    ends_by_alignment = f"transform(sequence(0, {id_bytes - 1}), phase -> filter(ends, end -> end % {id_bytes} = phase))"
    alignment_stats = f"transform({ends_by_alignment}, found -> struct(size(found) AS n, array_max(found) AS last))"
    summaries = blocks.selectExpr("* EXCEPT (ends)", f"{alignment_stats} AS phases")
    # The text source strips three leading bytes that look like a BOM. The block sizes then sum to less than the file size.
    bom_bytes = "IF(file_size > sum(size) OVER (PARTITION BY file), 3, 0)"
    return (
        summaries.selectExpr(
            "*",
            f"{bom_bytes} + coalesce(sum(size) {_PRECEDING_BLOCKS_WINDOW}, 0) AS origin",
        )
        .selectExpr("*", f"phases[int(pmod(-origin, {id_bytes}))] AS aligned")
        .selectExpr(
            "*",
            "aligned.n AS n_docs",
            f"(origin + aligned.last) DIV {id_bytes} AS last_end",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(n_docs) {_PRECEDING_BLOCKS_WINDOW}, 0) AS docs_before",
            f"coalesce(max(last_end) {_PRECEDING_BLOCKS_WINDOW}, 0) AS open_from",
            "lead(block) OVER (PARTITION BY file ORDER BY split, block) IS NULL AS is_last",
        )
        .selectExpr("*", "coalesce(last_end, open_from) AS closed_to")
    )


def _aligned_end_offsets(id_bytes: int) -> str:
    """Return a SQL expression for the file-level token offsets at which a block's documents end."""
    return f"transform(filter(ends, end -> (origin + end) % {id_bytes} = 0), end -> (origin + end) DIV {id_bytes})"
