"""Exact deduplication by progressive refinement, using only built-in SQL functions.

Texts are grouped by length, then by a hash of their first bytes, and only the remaining duplicate candidates are
hashed in full with SHA-256. Each stage passes its duplicate keys to the next as a Bloom filter, so candidates are
selected without shuffling any text. Texts are compared byte for byte, and null is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.llm.corpus import wrap_rows, select_exact_columns, unwrap_rows
from staymart.llm.sieve import BloomFilter
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import SLOT_COLUMN, with_slots
from staymart.sources.storage import checkpoint, materialize

PREFIX_BYTES = 256
_DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` passthrough columns for each row.

    Within each group of identical texts, the row with the largest ID is kept; null IDs sort lowest. If several rows
    tie, exactly one is marked ``kept``. Null and empty texts form one group, and long texts are compared in full.
    Other columns are ignored regardless of their names, and empty input produces an empty result.
    """
    passthrough_cols = [f"row.c{i}" for i in range(2, 2 + len(carry))]
    rows = _with_signature(
        wrap_rows(select_exact_columns(docs, "doc_id", "text", *carry)), prefix_bytes
    )
    signatures = materialize(
        rows.select("length", "prefix", "doc_id", *passthrough_cols)
    )
    candidate_filter = _candidate_signature_filter(signatures)

    _, unique_rows = candidate_filter.split(signatures)
    candidates, _ = candidate_filter.split(rows)
    hashed = materialize(
        with_slots(candidates.selectExpr(_DIGEST_EXPR, "doc_id", *passthrough_cols))
    )
    groups = hashed.groupBy("digest").agg(
        *named_exprs(keeper=f"max(struct(doc_id, {SLOT_COLUMN}))", copies="count(*)")
    )
    joined = lookup_join(hashed, checkpoint(groups.filter("copies > 1")), ["digest"])
    return (
        joined.unionByName(unique_rows, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "IF(copies IS NULL, doc_id, keeper.doc_id)",
            "coalesce(copies, 1L)",
            f"copies IS NULL OR {SLOT_COLUMN} = keeper.{SLOT_COLUMN}",
            *signatures.columns[3:],
        )
        .toDF("doc_id", "keep_id", "group_size", "kept", *carry)
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all input columns unchanged."""
    rows = _with_signature(wrap_rows(docs), prefix_bytes)
    candidates, unique_rows = _candidate_signature_filter(
        materialize(rows.select("length", "prefix"))
    ).split(rows)
    # Partial aggregation deduplicates within each task, so even a huge group shuffles only one row per task.
    groups = candidates.selectExpr(_DIGEST_EXPR, "doc_id", "row").groupBy("digest")
    deduplicated = groups.agg(*named_exprs(row="max_by(row, struct(doc_id))"))
    return unwrap_rows(
        unique_rows.select("row").union(deduplicated.select("row")), docs
    )


def _with_signature(rows: DataFrame, prefix_bytes: int) -> DataFrame:
    return rows.select(
        "*",
        *named_exprs(
            length="length(text)",
            prefix=f"xxhash64(substring(text, 1, {prefix_bytes}))",
        ),
    )


def _candidate_signature_filter(signatures: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the (length, prefix hash) pairs that occur in more than one row."""
    length_candidates, _ = _duplicate_key_filter(signatures, "length").split(signatures)
    return _duplicate_key_filter(length_candidates, "length", "prefix")


def _duplicate_key_filter(rows: DataFrame, *key_cols: str) -> BloomFilter:
    return BloomFilter(
        rows.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
