"""Tests that license notices are labeled correctly and the keyword prefilter misses no match. Notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staymart.llm import jobs
from staymart.llm.license_rules import RULES, build_rule_tier
from staymart.llm.licenses import scan_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, split_words, write_tables
from tests.support.compare import assert_same_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"],
    "Licensed under the Apache License, Version 2.0.": ["apache"],
    "See the GNU Lesser General Public License, version 2.1": ["lgpl"],
    "GNU Affero General Public License version 3": ["agpl"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Dual: MIT License or BSD 3-Clause": ["mit", "bsd"],
    "Copyright © 2021 Nobody. Tous droits réservés.": ["copyright", "proprietary"],
    "Wir gehen mit Licenses um; submit license plates to Apache Junction.": [],
}


def expected_summary(doc_id: int, text: str) -> tuple:
    words = split_words(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_job_counts_all_base_phrase_matches(spark, tmp_path, small_docs):
    mentions = [
        *NOTICES,
        "MIT-license mit_LICENSE",
        "mit licenseé",
        LONG_TEXT + " General\nPublic License",
    ]
    docs = small_docs + EDGE_CASE_DOCS + list(enumerate(mentions, 1000))
    rows = jobs.license_findings(spark, write_tables(tmp_path, docs)).collect()
    assert_same_rows(
        [row[:6] for row in rows], [expected_summary(*doc) for doc in docs]
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert [
        (row.labels, row.resolved_labels) for row in rows if row.doc_id == 1002
    ] == [("gpl,lgpl", "lgpl")]


def test_notices_resolve_to_one_detection_each(documents):
    rows = sorted(scan_licenses(documents(list(enumerate(NOTICES)))).collect())
    resolved_labels = [
        [detection.label for detection in row.detections if not detection.suppressed]
        for row in rows
    ]
    assert dict(zip(NOTICES, resolved_labels)) == NOTICES


def test_overlap_resolution_handles_priority_containment_and_ties(documents):
    rules = build_rule_tier(2, 1.0, {"strong": ["<b> c"]}) + build_rule_tier(
        1,
        0.5,
        {
            "crossed": ["<c> d"],
            "strong": ["<a> b"],
            "first": ["<x> y z"],
            "tied": ["x <y> z"],
            "inner": ["<y>"],
        },
    )
    (row,) = scan_licenses(documents([(1, "a b c d x y z")]), rules).collect()
    assert [
        (detection.label, detection.start, detection.end, detection.suppressed)
        for detection in row.detections
    ] == [
        ("strong", 0, 2, False),
        ("strong", 1, 3, False),
        ("crossed", 2, 4, True),
        ("first", 4, 7, False),
        ("tied", 4, 7, True),
        ("inner", 5, 6, True),
    ]


@pytest.mark.parametrize("first", range(0, len(RULES), 25))
@given(data=st.data())
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_every_rule_match_contains_its_keyword(first, data):
    for rule in RULES[first : first + 25]:
        text = data.draw(
            st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True)
        )
        assert f" {rule.keyword}" in f" {text}"


def test_rules_are_unique_and_meet_minimum_count():
    assert len({rule.pattern for rule in RULES}) == len(RULES) >= 200


def test_empty_table(documents):
    assert scan_licenses(documents([])).collect() == []
