"""Tests that SimHash fingerprints and their connected components match a brute-force all-pairs comparison."""

import random
import re
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from staymart.llm import jobs
from staymart.llm.components import connected_components
from staymart.llm.hamming import find_close_pairs, find_hamming_edges
from staymart.llm.simhash import find_near_duplicates
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, lower_ascii
from tests.support.compare import assert_same_rows


@cache
def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        if edge[0] not in component_by_node.get(edge[1], ()):
            merged = frozenset(edge).union(
                *(component_by_node.get(node, ()) for node in edge)
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def all_close_pairs(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(docs: list) -> list[tuple]:
    fingerprints = {fingerprint(text) for _, text in docs}
    rows = []
    for group in groups_of(
        all_close_pairs(fingerprints, 2) + [(value, value) for value in fingerprints]
    ):
        members = [
            (doc_id, fingerprint(text))
            for doc_id, text in docs
            if fingerprint(text) in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(*member, min_doc_id) for member in members]
    return rows


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct signed fingerprints, most within a small Hamming distance of another one."""
    rng, fingerprints = random.Random(seed), [0]
    for _ in range(count):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 2, 3, 4, 5, 9, 17, 30, 31, 47, 62, 63], rng.randint(1, 4)
            )
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


def test_job_matches_brute_force(spark, small_folder, small_docs):
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in brute_force(small_docs)
    ]
    assert_same_rows(jobs.simhash_groups(spark, str(small_folder)), expected)


def test_edge_cases_and_skewed_group(documents, no_broadcasts):
    near_duplicates = [
        (doc_id, LONG_TEXT[:9000] + f" edit {doc_id}") for doc_id in range(20, 30)
    ]
    docs = (
        EDGE_CASE_DOCS
        + near_duplicates
        + [(doc_id, "The same THREE words") for doc_id in range(100, 120)]
    )
    actual = [
        (doc_id, value % 2**64, min_doc_id)
        for doc_id, value, min_doc_id in find_near_duplicates(documents(docs)).collect()
    ]
    assert_same_rows(actual, brute_force(docs))
    assert len({value for _, value, min_doc_id in actual if min_doc_id == 20}) > 1


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius):
    fingerprints = np.array(
        generate_clustered_fingerprints(radius, 300) + [0], np.int64
    ).view(np.uint64)
    bucket_ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    actual = [
        pair
        for left, right in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(frame, tiny_batches):
    fingerprints = generate_clustered_fingerprints(0, 700)
    edges = find_hamming_edges(
        frame("fingerprint bigint", [(value,) for value in fingerprints]),
        2,
        bucket_size=16,
    ).collect()
    assert groups_of(map(tuple, edges)) == groups_of(all_close_pairs(fingerprints, 2))


def test_connected_components_of_chain_and_star_graphs(frame):
    edges = [
        *pairwise(range(60)),
        *[(1000, leaf) for leaf in range(1001, 1050)],
        (-5, 2**62),
        (2**62, -5),
        (77, 77),
    ]
    rows = connected_components(
        frame("a bigint, b bigint", edges), task_links=30
    ).collect()
    assert len(dict(rows)) == len(rows)
    assert {
        frozenset(node for node, node_root in rows if node_root == root)
        for _, root in rows
    } == groups_of(edges)


def test_empty_table(documents):
    assert find_near_duplicates(documents([])).collect() == []
