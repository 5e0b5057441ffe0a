"""On-disk storage of token ids, compressed per document with a shared Zstandard dictionary.

A store is a folder with this layout::

    manifest.json     id dtype, end id and the SHA-256 of the dictionary
    dictionary.zstd   trained on the serialized ids of a sample of the documents
    shards/           binary files containing the documents in ascending id order
    index/            Parquet: each document's shard, byte range and offset in the token stream

A shard consists of a header (``HEADER_DTYPE``), one entry per document (``ENTRY_DTYPE``), one Zstandard frame per
document, and a line feed. Short documents compress poorly on their own. The shared dictionary improves their
compression ratio while keeping each one readable with a single seek.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from staymart.functions import named_exprs
from staymart.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    lengths_to_offsets,
    slice_by_weight,
)
from staymart.llm.corpus import bounded_sample, texts
from staymart.llm.encoding import Encoder
from staymart.operators.joins import lookup_join
from staymart.operators.parallel import partition_count_for_scan
from staymart.operators.ranking import sum_before
from staymart.sources.storage import Folder, checkpoint, materialize
from staymart.sources.tables import committing

HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("dictionary_sha256", "S64"),
        ("number", "<i8"),
        ("n_docs", "<i8"),
    ]
)
ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("size", "<u4"),
    ]
)
MAGIC = b"TOKENS01"

SHARD_BYTES = 16 << 20
DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCS = 4000
# Longer texts gain little from a dictionary, so they are excluded from the training sample.
_SHORT_TEXT_BYTES = 8 << 10
_PREFIX_BYTES = 16
_COMPRESSION_LEVEL = 6
_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, n_tokens bigint, start bigint"


def write_token_store(
    docs: DataFrame,
    folder: Folder,
    encoder: Encoder,
    sample_docs: int = SAMPLE_DOCS,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Tokenize every row and write a new store to ``folder``, which becomes visible only once it is complete.

    Rows with a null id sort first. Rows with the same id, including exact duplicates, are all stored, ordered by
    text prefix and then by text hash; a heavily repeated id is spread over several tasks.
    A null or empty text is encoded as just the end id, and a long text is still a single frame. Extra columns are
    ignored regardless of their names, and empty input produces an empty store.

    The dictionary is trained on at most ``sample_docs`` short documents; it affects the size of the store, never
    its content. If there is too little training data, an empty dictionary is used.
    """
    texts_df = texts(docs)
    dictionary = _train_dictionary(texts_df, encoder, sample_docs)
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": encoder.end_id,
        "dictionary_sha256": _sha256(dictionary),
    }
    build = partial(
        _build_shards, encoder=encoder, dictionary=dictionary, shard_bytes=shard_bytes
    )
    shards = _sort_by_doc_id(texts_df).mapInArrow(build, "shard binary")
    with committing(folder) as staging:
        # The text sink writes raw bytes unchanged, works on any file system and uses Spark's commit protocol.
        shards.selectExpr("string(shard)").write.option("maxRecordsPerFile", 1).text(
            (staging / "shards").path
        )
        _build_index(staging / "shards").write.parquet((staging / "index").path)
        staging.write_bytes("dictionary.zstd", dictionary)
        staging.write_note("manifest.json", json.dumps(manifest))
    return TokenStore(folder)


class TokenStore:
    """Reader for a token store. Raises on a corrupt frame, or on a shard or dictionary from another store."""

    def __init__(self, folder: Folder):
        self.folder = folder
        manifest = json.loads(folder.read_note("manifest.json"))
        self._dtype = np.dtype(manifest["dtype"])
        self._dictionary = folder.read_bytes("dictionary.zstd")
        if _sha256(self._dictionary) != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder.path} isn't the one its manifest names"
            )

    def index(self) -> DataFrame:
        """Return each document's ``shard``, frame ``offset`` and ``size``, ``n_tokens`` and ``start``."""
        return self.folder.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.folder / "index").pattern
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset) and ``ids`` (little-endian 32-bit integers)."""
        decode = partial(_decode_shards, dictionary=self._dictionary, dtype=self._dtype)
        shard_offsets = checkpoint(
            self.index().groupBy("shard").agg(F.min("start").alias("origin"))
        )
        shards = lookup_join(
            _read_shard_files(self.folder / "shards"), shard_offsets, ["shard"]
        )
        return shards.mapInArrow(decode, "doc_id bigint, start bigint, ids binary")

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, reading only its frame from the shard."""
        entry = self.index().filter(col("doc_id") == doc_id).orderBy("start").first()
        if entry is None:
            raise KeyError(doc_id)
        frame = (self.folder / "shards").read_bytes(
            entry["shard"], entry["offset"], entry["size"]
        )
        return np.frombuffer(
            _create_decompressor(self._dictionary).decompress(frame), self._dtype
        )


def _sort_by_doc_id(df: DataFrame) -> DataFrame:
    """Sort by ``doc_id``. Compact tie-breakers let range partitioning split a skewed id, even across identical rows."""
    tie_breakers = dict(
        opening=f"substring(text, 1, {_PREFIX_BYTES})",
        hash="xxhash64(text)",
        task="spark_partition_id()",
    )
    n_partitions = max(partition_count_for_scan(df), df.rdd.getNumPartitions())
    partitioned = df.select("*", *named_exprs(**tie_breakers)).repartitionByRange(
        n_partitions, "doc_id", *tie_breakers
    )
    return partitioned.sortWithinPartitions("doc_id", *tie_breakers).drop(*tie_breakers)


def _train_dictionary(df: DataFrame, encoder: Encoder, sample_docs: int) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encoder.encode(batches):
            yield pa.record_batch(
                {"ids": to_binary_array(encoded.ids, encoded.offsets)}
            )

    short_docs = df.filter(length("text") <= _SHORT_TEXT_BYTES)
    sample = bounded_sample(short_docs, sample_docs, df.count()).mapInArrow(
        serialize, "ids binary"
    )
    training_data = sample.toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, training_data, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    dictionary: bytes,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )

    def compress_batches() -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encoder.encode(batches):
            frames = pa.array(
                map(compressor.compress, np.split(ids, offsets[1:-1])), pa.binary()
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "frame": frames}
            )

    first_shard_no = TaskContext.get().partitionId() << 32
    for shard_no, batch in enumerate(
        rebatch_by_bytes(compress_batches(), shard_bytes, by="frame"), first_shard_no
    ):
        frames, offsets = flatten_binary(batch["frame"])
        header = np.array(
            (MAGIC, _sha256(dictionary), shard_no, len(batch)), HEADER_DTYPE
        )
        entries = np.empty(len(batch), ENTRY_DTYPE)
        entries["doc_id"], entries["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        entries["n_tokens"], entries["size"] = batch["n_tokens"], np.diff(offsets)
        entries["offset"] = header.nbytes + entries.nbytes + offsets[:-1]
        yield pa.record_batch(
            {"shard": [b"".join([header.tobytes(), entries.tobytes(), frames])]}
        )


def _build_index(shards: Folder) -> DataFrame:
    """Build the index from the written shards' entries, with token offsets that are cumulative across shards."""

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, index_batch, _ in _open_shards(batches):
            yield index_batch.append_column(
                "number", pa.repeat(header["number"], len(index_batch))
            )

    entries_df = materialize(
        _read_shard_files(shards)
        .withColumn("origin", lit(0))
        .mapInArrow(read_entries, f"{_INDEX_SCHEMA}, number bigint")
    )
    shard_totals = entries_df.groupBy("number").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offsets = checkpoint(
        shard_totals.selectExpr(
            "number", f"{sum_before('n_tokens', [], 'number')} AS origin"
        )
    )
    return (
        lookup_join(entries_df, shard_offsets, ["number"])
        .withColumn("start", expr("origin + start"))
        .drop("number", "origin")
    )


def _decode_shards(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    decompressor = _create_decompressor(dictionary)
    expected_sha256 = _sha256(dictionary).encode()
    for header, index_batch, content in _open_shards(batches):
        if header["dictionary_sha256"] != expected_sha256:
            raise ValueError(
                f"{index_batch['shard'][0]} was compressed with another dictionary"
            )
        for row_slice in slice_by_weight(
            index_batch["n_tokens"].to_numpy(), CHUNK_BYTES
        ):
            docs = index_batch[row_slice]
            frames = map(
                content.slice, docs["offset"].to_pylist(), docs["size"].to_pylist()
            )
            ids = np.frombuffer(
                b"".join(map(decompressor.decompress, frames)), dtype
            ).astype("<u4")
            packed_ids = to_binary_array(
                ids, lengths_to_offsets(docs["n_tokens"].to_numpy())
            )
            yield docs.select(["doc_id", "start"]).append_column("ids", packed_ids)


def _read_shard_files(shards: Folder) -> DataFrame:
    files = shards.spark.read.format("binaryFile").load(shards.pattern)
    return files.selectExpr("_metadata.file_name AS shard", "content")


def _open_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.void, pa.RecordBatch, pa.Buffer]]:
    """Yield each shard's header, index rows (with ``start`` offset by the shard's ``origin``) and raw bytes."""
    for batch in batches:
        for shard_name, value, start_offset in zip(
            batch["shard"], batch["content"], batch["origin"].to_pylist()
        ):
            content = value.as_buffer()
            header = np.frombuffer(content, HEADER_DTYPE, 1)[0]
            if header["magic"] != MAGIC or start_offset is None:
                raise ValueError(f"{shard_name} is no shard of this store")
            entries = np.frombuffer(
                content, ENTRY_DTYPE, header["n_docs"], HEADER_DTYPE.itemsize
            )
            columns = {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            }
            columns["shard"] = pa.repeat(shard_name, len(entries))
            columns |= {
                field: entries[field].astype(np.int64)
                for field in ("offset", "size", "n_tokens")
            }
            columns["start"] = (
                start_offset + lengths_to_offsets(entries["n_tokens"])[:-1]
            )
            yield header, pa.record_batch(columns), content


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
