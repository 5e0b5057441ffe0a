"""Tests that index search matches a brute-force sliding-window search over every document."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from staymart.llm import jobs
from staymart.llm.decontamination import build_index, covered_word_count
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_text,
    table,
    split_words,
    write_tables,
)
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(docs: list, items: list, window_words: int, slop: int) -> list[tuple]:
    windows_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window_words + 1, bool(words))):
            windows_by_first_word[words[i]].append(
                (item_id, words[i : i + window_words])
            )
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        match_masks, matched_ids = [bytearray(len(words)), bytearray(len(words))], [
            set(),
            set(),
        ]
        for start, first_word in enumerate(words):
            for item_id, window in windows_by_first_word.get(first_word, ()):
                candidates = enumerate(words[start : start + len(window) + slop], 1)
                positions = [
                    next((i for i, word in candidates if word == target), None)
                    for target in window
                ]
                if length := positions[-1]:
                    match_masks[length > len(window)][start : start + length] = (
                        b"x" * length
                    )
                    matched_ids[length > len(window)].add(item_id)
        spans = [
            [match.span() for match in re.finditer(b"x+", mask)] for mask in match_masks
        ]
        sorted_ids = [sorted(map(str, ids - {None})) for ids in matched_ids]
        rows.append(
            (doc_id, len(words), spans[0], sorted_ids[0], spans[1], sorted_ids[1])
        )
    return rows


def test_job_matches_brute_force_on_edge_cases(
    spark, tmp_path, small_folder, small_docs
):
    items = [
        tuple(row.values())
        for row in pq.read_table(small_folder / "benchmark.parquet").to_pylist()
    ]
    items += [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (102, "one"),
        (None, generate_text(5, 30)),
        (103, LONG_TEXT[-200:]),
    ]
    items += [(item_id, generate_text(7, 12)) for item_id in (90, 200, 1000)]
    item_words = split_words(generate_text(7, 12))
    docs = (
        small_docs
        + EDGE_CASE_DOCS
        + [
            (500, " ".join(item_words[:9])),
            (501, " ".join(item_words[9:])),
            (502, "-".join(item_words)),
        ]
    )
    expected = []
    for doc_id, n_words, spans, ids, _, near_ids in brute_force(docs, items, 10, 2):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        n_matched = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(ids),
                digest,
                n_matched > 0,
                len({*near_ids} - {*ids}),
            )
        )
    input_dir = write_tables(
        tmp_path, docs, benchmark=table("item_id:int64 text:string", items)
    )
    assert_same_rows(jobs.benchmark_overlap(spark, input_dir), expected)
    assert expected[-1][2:5] == (12, 3, hashlib.sha256(b"1000,200,90").hexdigest())


def test_phrase_and_proximity_search_with_small_vocabulary(
    documents, frame, folder, no_broadcasts
):
    rng = random.Random(0)
    docs = [
        (rng.randrange(90), " ".join(rng.choices("abcde", k=rng.randrange(25))))
        for _ in range(120)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdef", k=rng.randrange(2, 8))))
        for item_id in range(15)
    ]
    index = build_index(documents(docs), folder, segment_bytes=600)
    expected = brute_force(docs, items, 4, 2)

    rows = index.search(frame(ITEMS_SCHEMA, items), window_words=4, slop=2).collect()
    actual = [
        (*row[:2], list(map(tuple, row[2])), row[3], list(map(tuple, row[4])), row[5])
        for row in rows
    ]
    assert_same_rows(actual, expected)

    blockwise_df = index.search(
        frame(ITEMS_SCHEMA, items), window_words=4, slop=0, block_bytes=150
    )
    assert_same_rows(
        blockwise_df.selectExpr(
            "doc_id", covered_word_count("spans"), "item_ids", "near_item_ids"
        ),
        [
            (doc_id, sum(end - start for start, end in spans), ids, [])
            for doc_id, _, spans, ids, _, _ in expected
        ],
    )


def test_empty_corpus_null_text_and_empty_benchmark(documents, frame, folder):
    assert (
        build_index(documents([]), folder / "none")
        .search(frame(ITEMS_SCHEMA, [(1, "a")]))
        .collect()
        == []
    )
    result = build_index(documents([(1, None), (2, "a")]), folder / "two").search(
        frame(ITEMS_SCHEMA, [])
    )
    assert_same_rows(result, [(1, 0, [], [], [], []), (2, 1, [], [], [], [])])
