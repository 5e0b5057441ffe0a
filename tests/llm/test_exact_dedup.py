"""Tests that progressive refinement finds the same duplicate groups as full-text comparison."""

from collections import defaultdict

import pytest

from staymart.llm import jobs
from staymart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from staymart.llm.sieve import BloomFilter
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan

# Texts that differ at each refinement level: length, prefix, and last byte only.
DOCS = [
    *EDGE_CASE_DOCS,
    *enumerate(["ab", "ba", "AB", "é", LONG_TEXT[:-1] + "!", LONG_TEXT], start=20),
    *[(doc_id, "a third of all rows") for doc_id in range(100, 130)],
    *[(doc_id, generate_text(doc_id, 20)) for doc_id in range(200, 240)],
]


def brute_force(docs: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append((doc_id, text))
    rows = []
    for group in groups.values():
        group.sort(key=lambda doc: (doc[0] is not None, doc[0] or 0), reverse=True)
        rows += [
            (doc_id, group[0][0], len(group), i == 0, text)
            for i, (doc_id, text) in enumerate(group)
        ]
    return rows


def test_job_matches_reference_without_python_udfs(sample):
    result = sample.run(jobs.exact_copies)
    expected = sample.defined("exact_copies")
    assert result.columns == expected.columns
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(result, expected.fetchall())


def test_edge_cases_and_skewed_group(documents, no_broadcasts):
    result = find_exact_duplicates(documents(DOCS), carry=["text", "kept"])
    assert_same_rows(result, [(*row, "kept") for row in brute_force(DOCS)])


def test_drop_duplicates_preserves_all_columns(documents):
    deduplicated_df = drop_exact_duplicates(documents(DOCS))
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    expected = [
        (doc_id, text, *COLLIDING_COLUMN_NAMES)
        for doc_id, _, _, is_kept, text in brute_force(DOCS)
        if is_kept
    ]
    assert_same_rows(deduplicated_df, expected)


def test_empty_table(documents):
    assert find_exact_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("most_words, most_others", [(1000, 200), (1, 9000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, most_words, most_others
):
    candidates, non_matches = BloomFilter(
        spark.range(1000).selectExpr("int(id)"), most_words
    ).split(spark.range(10_000))
    candidates = {row.id for row in candidates.collect()}
    assert set(range(1000)) <= candidates and len(candidates) <= 1000 + most_others
    assert non_matches.count() == 10_000 - len(candidates)


def test_saturated_bloom_filter_skips_broadcast_and_second_scan(spark):
    candidates, non_matches = BloomFilter(spark.range(1000), most_words=2).split(
        spark.range(10_000)
    )
    assert "Broadcast" not in get_physical_plan(
        candidates
    ) and "Range" not in get_physical_plan(non_matches)
