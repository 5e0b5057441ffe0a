"""Benchmark contamination detection using a positional inverted index.

The index is a Parquet table with one row per term and *segment* (a few megabytes of consecutive documents). This
keeps posting lists short even for the most frequent terms, and building the index needs no shuffle. The index is
independent of the benchmark, so it can be reused for any of them.

A search reads the posting lists for the benchmark's terms and groups them by segment. For each window, it shifts
the lists by their terms' offsets in the window and intersects them, starting with the rarest term.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.llm import arrays
from staymart.llm.corpus import select_exact_columns, texts
from staymart.llm.postings import PADDING, Postings
from staymart.llm.words import SPLIT_ON_PUNCTUATION, split_words
from staymart.operators.joins import LookupTable, union_by_name
from staymart.operators.parallel import ensure_min_parallelism
from staymart.sources.storage import Folder
from staymart.sources.tables import committing

WINDOW_WORDS = 10
SLOP = 2
SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

# Sentinel term, safe because words are never empty. Its row stores a segment's document offsets and ids.
_DIRECTORY_TERM = b""
_POSTINGS_SCHEMA = "segment bigint, term binary, gaps binary, doc_ids array<bigint>"
_DOCUMENT_COLUMNS = dict.fromkeys(("segment", "row", "doc_id", "n_words"), "bigint")
_MATCH_COLUMNS = {
    "spans": arrays.SPANS_TYPE,
    "item_ids": "array<string>",
    "near_spans": arrays.SPANS_TYPE,
    "near_item_ids": "array<string>",
}


def build_index(
    docs: DataFrame, folder: Folder, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Build a positional index of every word in ``docs`` and write it to the new ``folder``.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. Null or empty text has no words, and
    long text is not truncated. Duplicate rows and rows with a null id are indexed as separate documents. Other
    columns are ignored regardless of their names, and empty input produces an index that matches nothing.
    """
    postings = ensure_min_parallelism(texts(docs)).mapInArrow(
        partial(_build_postings, segment_bytes), _POSTINGS_SCHEMA
    )
    with committing(folder) as staging_dir:
        # Terms and posting lists rarely repeat within a page, so dictionary encoding would only add overhead.
        postings.write.option("parquet.enable.dictionary", False).parquet(
            staging_dir.path
        )
    return PositionalIndex(folder)


class PositionalIndex:
    """A positional inverted index written by :func:`build_index`."""

    def __init__(self, folder: Folder):
        self.postings = folder.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            folder.pattern
        )

    def search(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = SLOP,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search for every window of ``window_words`` words in each item's ``text``; a shorter item is one window.

        Returns one row per indexed row, with ``doc_id``, ``n_words``, the sorted word ``spans`` covered by exact
        matches and the sorted ``item_ids`` that matched, as strings. ``near_spans`` and ``near_item_ids`` hold the
        same for matches whose words appear in order with 1 to ``slop`` extra words in between. Items with no words
        match nothing. Item ids are deduplicated, and null ones are omitted.

        The items are broadcast in blocks of about ``block_bytes``. Spans from different blocks may overlap.
        """
        items = select_exact_columns(items, "item_id", "text").selectExpr(
            "string(item_id)", "binary(coalesce(text, '')) AS text"
        )
        n_blocks = (
            items.selectExpr("sum(length(text) + 16L)").first()[0] or 0
        ) // block_bytes + 1
        blocks = [
            items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
            for block in range(n_blocks)
        ]
        matches = union_by_name(
            self._search_block(
                _QueryWindows(block.distinct().toArrow(), window_words), slop
            )
            for block in blocks
        )
        if n_blocks > 1:
            merge_exprs = {
                name: f"sort_array(array_distinct(flatten(collect_list({name}))))"
                for name in _MATCH_COLUMNS
            }
            matches = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
                *named_exprs(**merge_exprs)
            )
        return matches.drop("segment", "row")

    def _search_block(self, windows: _QueryWindows, slop: int) -> DataFrame:
        terms = pa.table(
            {
                "term": pa.concat_arrays(
                    [windows.vocabulary, pa.array([_DIRECTORY_TERM])]
                )
            }
        )
        term_lookup = LookupTable(
            self.postings.sparkSession.createDataFrame(terms), size=terms.nbytes
        )
        segments = term_lookup.join(self.postings, ["term"], "left_semi").groupBy(
            "segment"
        )
        output_schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in (_DOCUMENT_COLUMNS | _MATCH_COLUMNS).items()
        )
        return segments.applyInArrow(
            lambda segment_rows: _search_segment(segment_rows, windows, slop),
            output_schema,
        )


def covered_word_count(spans: str) -> str:
    """Build a SQL expression that counts the words covered by at least one of the sorted ``spans``."""
    merge_expr = "struct(seen.n + greatest(span.end - greatest(span.start, seen.end), 0), greatest(span.end, seen.end))"
    return f"aggregate({spans}, struct(0L AS n, 0L AS end), (seen, span) -> {merge_expr}).n"


class _QueryWindows:
    """Distinct windows of the benchmark items, as rows of indices into ``vocabulary``, and the items containing each."""

    def __init__(self, items: pa.Table, width: int):
        words = split_words(items["text"], SPLIT_ON_PUNCTUATION)
        encoded = words.column().dictionary_encode()
        n_words = np.diff(words.firsts)
        window_counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        item_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = arrays.concat_ranges(words.firsts[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        terms = np.pad(encoded.indices.to_numpy(), (0, width))[positions]
        terms[positions >= words.firsts[item_idx + 1, None]] = PADDING
        self.vocabulary = encoded.dictionary
        self.terms, window_idx = np.unique(terms, axis=0, return_inverse=True)

        self._item_ids = items["item_id"].unique().drop_null().sort()
        item_ranks = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()[item_idx]
        )
        window_idx, self._ranks = np.unique(
            np.stack([window_idx, item_ranks])[:, item_ranks >= 0], axis=1
        )
        self._offsets = np.searchsorted(window_idx, np.arange(len(self.terms) + 1))

    def items_by_document(
        self, doc_idx: np.ndarray, window_idx: np.ndarray, n_docs: int
    ) -> pa.Array:
        """Return the sorted, distinct item ids for each document, given matching (document, window) pairs."""
        doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 1 << 32)
        item_counts = np.diff(self._offsets)[window_idx]
        item_ranks = self._ranks[
            arrays.concat_ranges(self._offsets[window_idx], item_counts)
        ]
        doc_idx, item_ranks = np.divmod(
            np.unique(np.repeat(doc_idx, item_counts) << 32 | item_ranks), 1 << 32
        )
        return arrays.to_list_array(
            self._item_ids.take(item_ranks),
            np.searchsorted(doc_idx, np.arange(n_docs + 1)),
        )


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in enumerate(
        arrays.rebatch_by_bytes(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
        encoded = words.column().dictionary_encode()
        term_ids, positions = arrays.sort_with_indices(encoded.indices.to_numpy())
        offsets = arrays.lengths_to_offsets(
            np.append(np.bincount(term_ids), len(words.firsts))
        )
        n_terms = len(encoded.dictionary)
        yield pa.record_batch(
            {
                "segment": np.full(n_terms + 1, segment_id),
                "term": pa.concat_arrays(
                    [encoded.dictionary, pa.array([_DIRECTORY_TERM])]
                ),
                "gaps": _delta_encode(np.append(positions, words.firsts), offsets),
                "doc_ids": arrays.to_list_array(
                    batch["doc_id"], np.append(np.zeros(n_terms + 1, int), len(batch))
                ),
            }
        )


def _search_segment(rows: pa.Table, windows: _QueryWindows, slop: int) -> pa.Table:
    directory = rows.filter(pc.equal(rows["term"], _DIRECTORY_TERM))
    doc_ids, (doc_offsets, _) = pc.list_flatten(directory["doc_ids"]), _delta_decode(
        directory["gaps"]
    )
    posting_lists = pa.table(
        {"term": pc.index_in(rows["term"], windows.vocabulary), "gaps": rows["gaps"]}
    )
    posting_lists = posting_lists.drop_null().sort_by("term")
    postings = Postings(
        posting_lists["term"].to_numpy(),
        *_delta_decode(posting_lists["gaps"]),
        n_terms=len(windows.vocabulary),
    )

    window_idx, starts, ends, n_extra_words = postings.occurrences(windows.terms, slop)
    doc_idx = arrays.parent_indices(doc_offsets, starts)
    is_within_doc = ends <= doc_offsets[doc_idx + 1]
    columns = [
        pa.repeat(rows["segment"][0], len(doc_ids)),
        np.arange(len(doc_ids)),
        doc_ids,
        np.diff(doc_offsets),
    ]
    for mask in (
        is_within_doc & (n_extra_words == 0),
        is_within_doc & (n_extra_words > 0),
    ):
        columns.append(
            arrays.to_span_array(
                *arrays.merge_spans(starts[mask], ends[mask], doc_offsets), doc_offsets
            )
        )
        columns.append(
            windows.items_by_document(doc_idx[mask], window_idx[mask], len(doc_ids))
        )
    return pa.table(columns, [*_DOCUMENT_COLUMNS, *_MATCH_COLUMNS])


def _delta_encode(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty, ascending posting lists so that they compress better."""
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return arrays.to_binary_array(gaps.astype("<u4"), offsets)


def _delta_decode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists into their concatenated positions and the length of each list."""
    data, offsets = arrays.flatten_binary(column)
    prefix_sums = arrays.lengths_to_offsets(data.view("<u4"))
    lengths = np.diff(offsets) // 4
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1] // 4], lengths), lengths
