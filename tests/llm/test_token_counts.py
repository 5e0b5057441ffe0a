"""Tests that the block-wise separator scan matches a sequential token-by-token scan of each file."""

import random
from pathlib import Path

import numpy as np
import pytest

from staymart.llm import token_counts
from staymart.llm.token_counts import count_tokens
from staymart.session import with_settings
from staymart.sources.storage import Folder
from tests.support.compare import assert_same_rows


def expected_document_spans(
    file_name: str, token_ids: list[int], end_id: int
) -> list[tuple]:
    spans, start = [], 0
    for i, token in enumerate(token_ids):
        if token == end_id:
            spans.append((file_name, len(spans), start, i - start, True))
            start = i + 1
    return spans + [(file_name, len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


def collect_token_counts(folder: Folder, *args: int, **kwargs: int) -> list[tuple]:
    return [
        (Path(file).name, *rest)
        for file, *rest in count_tokens(folder, *args, **kwargs).collect()
    ]


@pytest.mark.parametrize("end_id, id_bytes", [(50256, 2), (0, 2), (10, 4), (0xC4, 2)])
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, end_id, id_bytes
):
    rng = random.Random(end_id)
    # Ids that form the end id's bytes at a misaligned offset when adjacent, and ids that contain newline bytes.
    other_ids = [
        token
        for token in (0x5000, 0xC4, 5, 0x100, 0xA00, 0xA0000, 0x0D0A, 0xB0B, 0xB)
        if token < 256**id_bytes
    ]
    byte_order_mark = [0xBBEF, 0xBF] if id_bytes == 2 else [0xBFBBEF]
    files = {
        "mixed.bin": rng.choices([end_id, *other_ids], k=4000) + [end_id],
        "one_long_document.bin": rng.choices(other_ids, k=5000) + [end_id],
        "cut_off.bin": [end_id, end_id, 5, end_id] + rng.choices(other_ids, k=900),
        "no_separator.bin": rng.choices(other_ids, k=700),
        "like_a_byte_order_mark.bin": [*byte_order_mark, end_id, 0xA0A, end_id, 0xA00],
        "like_the_end_of_a_separator.bin": [end_id >> 8, 5, end_id],
        "empty.bin": [],
    }
    files["copy.bin"] = files["mixed.bin"]
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2501",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_token_counts(
            Folder(spark, str(tmp_path)), end_id, id_bytes, block_bytes=3000
        )
    assert_same_rows(
        actual,
        [
            row
            for name, ids in files.items()
            for row in expected_document_spans(name, ids, end_id)
        ],
    )


def test_empty_folder_and_trailing_partial_token(folder):
    assert collect_token_counts(folder.make(), 2) == []
    folder.write_bytes("torn.bin", bytes([7, 0, 2, 0, 2]))
    assert collect_token_counts(folder, 2) == [("torn.bin", 0, 0, 1, True)]


def test_low_cardinality_file_is_read_in_parallel(spark, tmp_path, monkeypatch):
    np.array([7, 7, 7, 50256] * 3000, "<u2").tofile(tmp_path / "plain.bin")
    blocks = []
    monkeypatch.setattr(
        token_counts, "materialize", lambda df: blocks.extend(df.collect()) or df
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            count_tokens(Folder(spark, str(tmp_path)), 50256)
            .filter("n_tokens = 3")
            .count()
            == 3000
        )
    assert len(blocks) == 6 and max(block["size"] for block in blocks) < 4010
