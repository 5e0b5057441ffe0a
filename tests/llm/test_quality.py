"""Tests that the classifier detects low-quality text without negative examples, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm import jobs, pu_learning, quality
from staymart.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text
from tests.support.compare import assert_same_rows

HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 200)) for doc_id in range(100, 800)
]
# Deliberately corrupted texts: all caps, HTML table markup and a repeated word.
LOW_QUALITY_DOCS = [
    *[(doc_id, generate_text(doc_id, 60).upper()) for doc_id in range(1000, 1100)],
    *[
        (doc_id, generate_text(doc_id, 60).replace(" ", " <td> "))
        for doc_id in range(1100, 1200)
    ],
    *[
        (doc_id, generate_text(doc_id, 30) + " buy" * 30)
        for doc_id in range(1200, 1300)
    ],
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_accuracy(sample):
    rows = sample.run(jobs.quality_scores).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in sample.table("documents")
    )
    for row in rows:
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.5)
            and row.held_out == is_held_out(row.doc_id)
        )
    labels = {label["doc_id"]: label["quality"] for label in sample.table("labels")}
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_prior_and_scores_from_small_sample_with_edge_cases(documents, frame):
    features_df = quality.extract_statistics(
        documents(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    )
    positive_ids_df = frame(
        "doc_id bigint",
        [(doc_id,) for doc_id, _ in HIGH_QUALITY_DOCS[::2] * 2]
        + [(None,), (1,), (5000,)],
    )
    model = quality.fit(features_df, positive_ids_df, sample_rows=300)
    assert model.prior == pytest.approx(0.7, abs=0.05)
    rows = model.score(features_df).collect()
    scores = dict(rows)
    assert len(rows) == len(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    assert (
        np.mean([scores[doc_id] >= 0.5 for doc_id, _ in HIGH_QUALITY_DOCS[1::2]])
        >= 0.98
    )
    assert all(scores[doc_id] < 0.5 for doc_id, _ in LOW_QUALITY_DOCS)
    assert scores[1] == scores[2] == scores[3] == 0


def test_training_ignores_held_out_null_and_negative_labels(documents, frame):
    labels = [
        (doc_id, 1 if is_held_out(doc_id) else None) for doc_id, _ in HIGH_QUALITY_DOCS
    ] + [(1000, 0)]
    docs = HIGH_QUALITY_DOCS[:20] + LOW_QUALITY_DOCS[:1] + [(1, None)]
    scores = jobs.train_and_score_quality(
        documents(docs), frame("doc_id bigint, quality int", labels)
    )
    assert_same_rows(scores, [(doc_id, 0.5 if text else 0.0) for doc_id, text in docs])


def test_negative_class_risk_is_clamped_at_zero():
    # With one feature per example, the model could memorize the positives and drive the unclamped risk to -prior.
    features = np.eye(60)
    positives = features[:20]
    unlabelled = features[20:]
    weights = pu_learning.minimise_risk(
        positives, unlabelled, 0.6, np.zeros(60), steps=500, rate=0.05
    )
    mean_scores = [
        pu_learning.predict_scores(subset, weights).mean()
        for subset in (positives, unlabelled)
    ]
    assert mean_scores[1] - 0.6 * mean_scores[0] == pytest.approx(0, abs=0.05)


def test_statistics_do_not_cross_document_boundaries():
    values, n_words = text_statistics(pa.array([b"GO go go go!", b"go! 12 |", b""]))
    counts = values * np.repeat([[32, 8], [28, 7], [20, 4]], [8, 6], axis=1)
    actual = [
        {name: round(count) for name, count in zip(STATISTICS, row) if count}
        for row in counts
    ]
    assert n_words.tolist() == [4, 3, 0]
    assert actual == [
        dict(
            capitals=2,
            exclamations=1,
            blanks=4,
            short_words=4,
            stutter=2,
            top_word=2,
            repeated_words=2,
        ),
        dict(digits=2, exclamations=1, markup=1, blanks=3, short_words=3),
        {},
    ]


def test_empty_table(documents, frame):
    assert (
        jobs.train_and_score_quality(
            documents([]), frame("doc_id bigint, quality int", [])
        ).collect()
        == []
    )
