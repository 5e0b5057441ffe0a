"""A document quality classifier trained on trusted documents and an unlabelled corpus.

No negative labels are required. The corpus is treated as a mixture of high- and low-quality text: the class prior
is estimated, and the model minimises the non-negative risk defined in :mod:`staymart.llm.pu_learning`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm import pu_learning as pu
from staymart.llm.arrays import rebatch_by_bytes, to_list_array
from staymart.llm.corpus import bounded_sample, select_exact_columns, texts
from staymart.llm.text_statistics import STATISTICS, text_statistics
from staymart.operators.parallel import ensure_min_parallelism
from staymart.sources.storage import materialize

SAMPLE_ROWS = 20_000
CORPUS_PASSES = 3


class QualityModel(NamedTuple):
    """A fitted classifier. ``prior`` is the estimated fraction of high-quality documents in the training corpus."""

    basis: pu.FeatureBasis
    weights: np.ndarray
    prior: float

    def score(self, measured: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per :func:`extract_statistics` row. Texts with no words score 0."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = pu.predict_scores(
                    self.basis.expand(_to_statistics_matrix(batch)), self.weights
                ) * (batch["n_words"].to_numpy() > 0)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return measured.mapInArrow(score_batches, "doc_id bigint, score double")


def extract_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute and materialize ``doc_id``, ``n_words`` and the model's input ``statistics`` in a single pass.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with a null id are
    processed like any other, so identical texts get identical scores. Extra columns are ignored regardless of name.
    Empty input returns no rows.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            values, n_words = text_statistics(batch["text"])
            stats_array = to_list_array(
                values.astype(np.float32).ravel(),
                len(STATISTICS) * np.arange(len(batch) + 1),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "statistics": stats_array,
                }
            )

    stats_df = ensure_min_parallelism(texts(docs_df)).mapInArrow(
        compute_statistics, "doc_id bigint, n_words bigint, statistics array<float>"
    )
    return materialize(stats_df)


def fit(
    measured: DataFrame,
    trusted_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    n_passes: int = CORPUS_PASSES,
) -> QualityModel:
    """Fit a model on :func:`extract_statistics` output, using rows whose ``doc_id`` is in ``trusted_df`` as positives.

    At most ``sample_rows`` trusted rows are used, and a corpus sample with the same limit warm-starts the model. The
    prior, and the risk and gradient in each of the following ``n_passes``, are computed over the full corpus.
    Duplicate and null trusted ids have no effect. With no trusted rows, every text that contains words scores 0.5.
    """
    positives_df = measured.join(
        select_exact_columns(trusted_df, "doc_id"), "doc_id", "left_semi"
    ).filter("n_words > 0")
    positives = _to_statistics_matrix(
        bounded_sample(positives_df, sample_rows, positives_df.count()).toArrow()
    )
    if not len(positives):
        basis = pu.FeatureBasis.of(np.zeros((1, len(STATISTICS))))
        return QualityModel(
            basis, np.zeros(basis.expand(positives).shape[1]), prior=0.5
        )
    basis = pu.FeatureBasis.of(positives)
    n_docs = measured.count()
    positives = basis.expand(positives)
    unlabelled = basis.expand(
        _to_statistics_matrix(bounded_sample(measured, sample_rows, n_docs).toArrow())
    )
    corpus_mean = partial(_corpus_mean, measured, basis, n_docs)

    # A prior of 0.5 simply separates trusted from unlabelled text, which should give the same ranking as the final model.
    weights = pu.minimise_risk(
        positives, unlabelled, 0.5, np.zeros(positives.shape[1]), steps=150, rate=0.1
    )
    thresholds, recalls = pu.prior_thresholds(positives @ weights)
    prior = pu.estimate_prior(
        recalls,
        corpus_mean(partial(_count_above_thresholds, thresholds, weights)),
        len(positives),
    )

    def run_training_passes(weights: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        while True:
            exact_mean = corpus_mean(partial(pu.score_sums, weights=weights))
            yield pu.non_negative_risk(
                prior,
                pu.predict_scores(positives, weights).mean(),
                exact_mean[0],
                weights,
            ), weights
            weights = pu.minimise_risk(
                positives,
                unlabelled,
                prior,
                weights,
                steps=50,
                rate=0.05,
                exact=exact_mean,
            )

    candidates = run_training_passes(
        pu.minimise_risk(positives, unlabelled, prior, weights, steps=300, rate=0.1)
    )
    _, best_weights = min(islice(candidates, n_passes), key=itemgetter(0))
    return QualityModel(basis, best_weights, prior)


def _corpus_mean(
    measured: DataFrame,
    basis: pu.FeatureBasis,
    n_docs: int,
    sums: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the corpus-wide mean of a per-row vector, where ``sums`` computes its sum over one batch of features."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_sums = sums(basis.expand(_to_statistics_matrix(batch)))
            yield pa.record_batch(
                {
                    "place": np.arange(len(batch_sums)),
                    "total": batch_sums.astype(np.float64),
                }
            )

    partial_sums_df = measured.select("statistics").mapInArrow(
        compute_partial_sums, "place bigint, total double"
    )
    totals = sorted(partial_sums_df.groupBy("place").agg(F.sum("total")).collect())
    return np.array([total for _, total in totals]) / n_docs


def _count_above_thresholds(
    thresholds: np.ndarray, weights: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return ((features @ weights)[:, None] >= thresholds).sum(axis=0)


def _to_statistics_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(batch["statistics"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(STATISTICS))
    )
