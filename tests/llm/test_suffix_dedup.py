"""Tests that suffix-array deduplication removes the same bytes as a brute-force lookup of every window."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import jobs
from staymart.llm.bucket_pointers import build_suffix_array
from staymart.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, generate_text
from tests.support.compare import assert_same_rows, get_physical_plan


def brute_force(docs: list, window: int) -> list[tuple]:
    encoded = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window, rows = {}, []
    for doc_id, rank, data in sorted(encoded, key=lambda doc: doc[1]):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if min_rank_by_window.setdefault(data[i : i + window], rank) < rank:
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def collect_tuples(df) -> list[tuple]:
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in df.collect()
    ]


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=150).map(bytes),
    st.integers(1, 60),
)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted_and_bucketed_to_given_depth(data, depth):
    suffixes, pointers = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = sorted(data[i : i + depth] for i in range(len(data)))
    assert [data[i : i + depth] for i in suffixes] == prefixes
    assert pointers.tolist() == [
        prefixes.index(data[i : i + depth]) for i in range(len(data))
    ]


def test_job_matches_brute_force_with_single_scan(spark, small_folder, small_docs):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(small_docs, 50)
    ]
    result = jobs.repeated_passages(spark, str(small_folder))
    assert_same_rows(result, expected)
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


def test_edge_cases_boundaries_and_boilerplate(documents):
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=120))
    boundary_cases = [
        passage[:30],
        passage[30:60],
        passage[:60],
        f"<{passage[:49]}>",
        f"<{passage[:50]}>",
        passage[60:] * 2,
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *enumerate(
            [
                *boundary_cases,
                "a" * 3000,
                "b" + "a" * 70,
                "é" * 40,
                "xé" * 40,
                "é" * 26,
                LONG_TEXT[-500:],
            ],
            20,
        ),
        *[
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {generate_text(0, 30)} {generate_text(doc_id + 500, 9)}",
            )
            for doc_id in range(100, 160)
        ],
    ]
    assert_same_rows(
        collect_tuples(
            remove_duplicate_substrings(documents(docs), shard_bytes=30_000, crowded=20)
        ),
        brute_force(docs, 50),
    )


@pytest.mark.parametrize("window", [8, 17])
def test_frequent_random_repeats_with_small_alphabet(documents, tiny_batches, window):
    rng = random.Random(window)
    alphabet = "abc" if window == 8 else "ab"
    docs = [
        (rng.randrange(60), "".join(rng.choices(alphabet, k=rng.randrange(200))))
        for _ in range(80)
    ]
    result = remove_duplicate_substrings(
        documents(docs), window, shard_bytes=2000, crowded=6
    )
    assert_same_rows(collect_tuples(result), brute_force(docs, window))


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_table_or_null_text(documents, docs):
    assert collect_tuples(remove_duplicate_substrings(documents(docs))) == brute_force(
        docs, 50
    )
