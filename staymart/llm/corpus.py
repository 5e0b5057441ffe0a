"""Column selection, sampling and document filtering for caller-supplied DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staymart.functions import named_exprs
from staymart.llm.sieve import BloomFilter
from staymart.operators.joins import LookupTable
from staymart.sources.storage import checkpoint

_DOC_ID_EXPR = "bigint({}) AS doc_id"
_TEXT_EXPR = "binary(coalesce(string({}), '')) AS text"
# Word index and bit mask of an id in the bitmap. Null gets a reserved word outside the range of non-null ids.
_NULL_ID_WORD_INDEX = f"{1 << 62}L"
_ID_WORD_INDEX_EXPR = f"coalesce(shiftright(bigint(doc_id), 6), {_NULL_ID_WORD_INDEX})"
_ID_BIT_MASK_EXPR = "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column with each exact name, even if other columns share the name or differ only in case."""
    return _with_positional_names(df).select(
        *[col(_positional_name(df, name)).alias(name) for name in names]
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes, treating null text as empty."""
    return select_exact_columns(docs, "doc_id", "text").selectExpr(
        _DOC_ID_EXPR.format("doc_id"), _TEXT_EXPR.format("text")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Like :func:`texts`, but also nest the full input row in the struct ``row`` to avoid column name collisions."""
    doc_id = _DOC_ID_EXPR.format(_positional_name(docs, "doc_id"))
    text = _TEXT_EXPR.format(_positional_name(docs, "text"))
    return _with_positional_names(docs).selectExpr(doc_id, text, "struct(*) AS row")


def unwrap_rows(wrapped_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows`, using the column names of ``original_df``."""
    return wrapped_df.select("row.*").toDF(*original_df.columns)


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df`` (a null-safe anti join).

    The excluded ids are packed into a bitmap with 64 ids per row. If it can be broadcast, a single scan is enough.
    Otherwise a Bloom filter selects candidate rows, which are shuffle-joined to the bitmap with skewed ids salted.
    """
    bitmap = checkpoint(
        excluded_df.groupBy(*named_exprs(word=_ID_WORD_INDEX_EXPR)).agg(
            *named_exprs(bits=f"bit_or({_ID_BIT_MASK_EXPR})")
        )
    )
    bitmap_lookup = LookupTable(bitmap)
    wrapped_df = wrap_rows(docs).selectExpr(
        "doc_id", "row", f"{_ID_WORD_INDEX_EXPR} AS word"
    )

    def drop_excluded(df: DataFrame) -> DataFrame:
        return (
            bitmap_lookup.join(df, ["word"])
            .filter(f"(coalesce(bits, 0L) & {_ID_BIT_MASK_EXPR}) = 0")
            .select("row")
        )

    if bitmap_lookup.is_broadcast:
        return unwrap_rows(drop_excluded(wrapped_df), docs)
    set_bits = bitmap.selectExpr("*", "explode(sequence(0, 63)) AS place").filter(
        "getbit(bits, place) = 1"
    )
    excluded_ids = set_bits.selectExpr(
        f"shiftleft(nullif(word, {_NULL_ID_WORD_INDEX}), 6) + place AS doc_id"
    )
    candidate_df, unmatched_df = BloomFilter(excluded_ids).split(wrapped_df)
    return unwrap_rows(
        unmatched_df.select("row").union(drop_excluded(candidate_df)), docs
    )


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows`` rows by a hash of ``doc_id``, independent of partitioning."""
    sample_key = expr(f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53}")
    # Filter first so that each partition doesn't send its own top ``max_rows`` rows.
    return (
        df.filter(sample_key < 1.2 * max_rows / max(total_rows, 1))
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def _positional_name(df: DataFrame, name: str) -> str:
    if name not in df.columns:
        raise ValueError(f"no column {name!r} among {df.columns}")
    return f"c{df.columns.index(name)}"
