"""Tests that token IDs round-trip through the token store, for bulk reads and single-document lookups."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from staymart.llm import jobs
from staymart.llm.encoding import Encoder
from staymart.llm.token_store import TokenStore, write_token_store
from staymart.sources.storage import Folder
from tests.llm.corpora import EDGE_CASE_DOCS, ids_of, pack_token_ids, generate_text
from tests.support.compare import assert_same_rows


def expected_layout(docs: list) -> list[tuple]:
    sorted_docs = sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0] or 0, (doc[1] or "").encode())
    )
    ids = [ids_of(text, 2) for _, text in sorted_docs]
    return list(
        zip(
            [doc_id for doc_id, _ in sorted_docs],
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )


def test_job_output_matches_tokenizer(spark, small_folder, small_docs):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in expected_layout(small_docs)
    ]
    assert_same_rows(jobs.compressed_token_ids(spark, str(small_folder)), expected)


def test_edge_case_docs_round_trip_across_shards(documents, folder, no_broadcasts):
    docs = EDGE_CASE_DOCS + [
        (doc_id, generate_text(doc_id, 12)) for doc_id in range(100, 700)
    ]
    store = write_token_store(documents(docs), folder, Encoder(2), shard_bytes=5000)
    assert_same_rows(
        store.read(),
        [
            (doc_id, start, pack_token_ids(ids))
            for doc_id, start, ids in expected_layout(docs)
        ],
    )

    index = store.index().collect()
    assert len({entry.shard for entry in index}) > 8
    assert_same_rows(
        [(entry.doc_id, entry.start) for entry in index],
        [row[:2] for row in expected_layout(docs)],
    )
    assert store.fetch(345).tolist() == ids_of(generate_text(345, 12), 2)
    with pytest.raises(KeyError):
        store.fetch(99)

    (entry,) = [entry for entry in index if entry.doc_id == 345]
    assert entry["size"] < 0.9 * len(zstandard.compress(store.fetch(345).tobytes(), 6))


def test_duplicate_rows_do_not_skew_shards(spark, folder):
    docs_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'the same row' AS text"
    )
    index = write_token_store(docs_df, folder, Encoder(2)).index().collect()
    assert sorted(entry.start for entry in index) == [
        start for _, start, _ in expected_layout([(None, "the same row")] * 800)
    ]
    assert max(Counter(entry.shard for entry in index).values()) <= 200


def test_rejects_mismatched_compression_dictionary(spark, documents, tmp_path):
    folder = Folder(spark, str(tmp_path / "store"))
    store = write_token_store(
        documents([(1, "too little to train on")]), folder, Encoder(2)
    )
    assert store.fetch(1).tolist() == ids_of("too little to train on", 2)

    store._dictionary = b"another"
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().collect()
    Path(tmp_path, "mixed").mkdir()
    Path(tmp_path, "mixed", "manifest.json").write_text(
        folder.read_note("manifest.json")
    )
    Path(tmp_path, "mixed", "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="manifest"):
        TokenStore(Folder(spark, str(tmp_path / "mixed")))


def test_empty_table(documents, folder):
    store = write_token_store(documents([]), folder, Encoder(2))
    assert store.read().collect() == store.index().collect() == []
