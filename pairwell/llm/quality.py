"""A quality classifier trained without negatives, using positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

Unlabelled text is a mixture of positives (high quality) and negatives (low quality). Given the class prior, the
fraction of positives, the negative risk is the loss on unlabelled text minus the prior times the loss on trusted text.
The model minimises the resulting unbiased risk, with the negative risk clamped at zero to avoid overfitting the
trusted documents. The prior is itself estimated from trusted and unlabelled text (Garg et al., NeurIPS 2021).

The model is logistic in each ``text_features`` feature's deviation above or below its median in trusted text.

Every unlabelled document contributes to both the prior and the risk. The full loss and gradient are computed every
few steps, and a sample is used only to track their change in between (SVRG; Johnson and Zhang, NeurIPS 2013).
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from pairwell.llm.batches import sliced_udf
from pairwell.llm.columns import sanitize_text
from pairwell.llm.descent import minimize_with_adam
from pairwell.llm.text_features import FEATURES, text_features
from pairwell.workspace import materialize

MAX_EXAMPLES = 10_000
# The word count at which a feature's sampling variance equals its variance between texts.
NOISY_WORDS = 30
MIN_FEATURE_SCALE = 0.01
# Divided by the number of trusted texts, so smaller trusted sets get stronger regularisation and a wider margin.
WEIGHT_DECAY = 0.5
N_STEPS, RATE = 400, 0.1
STEPS_PER_PASS = 20
# Terms are summed in fixed point at this precision, so results do not depend on how the rows are partitioned.
SUM_PRECISION = 2.0**-32


@dataclass(frozen=True)
class QualityModel:
    """The centre and scale of each feature in trusted text, and the fitted weights. The last weight is the bias."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    def deviations(self, features: np.ndarray) -> np.ndarray:
        """Return the model inputs: each feature's log-scaled positive and negative deviation, plus a bias term."""
        shrinkage = np.sqrt(features[:, :1] / (features[:, :1] + NOISY_WORDS))
        scaled_features = (features[:, 1:] - self.centres) / self.spreads * shrinkage
        log_deviations = np.log(
            np.maximum(np.hstack([scaled_features, -scaled_features]), 1)
        )
        return np.column_stack([log_deviations, np.ones(len(features))])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return quality scores from 0 to 1, where higher is better. Texts without words score 0."""
        return _sigmoid((self.deviations(features) * self.weights).sum(axis=1)) * (
            features[:, 0] > 0
        )


@dataclass(frozen=True)
class Corpus:
    """The materialized ``features`` of all unlabelled documents, and their row count."""

    frame: DataFrame
    size: int

    def mean(self, terms_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Average ``terms_fn(features)`` over all documents. Each task returns one row of partial sums."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                batch.column(0).flatten().to_numpy().reshape(-1, len(FEATURES) + 1)
                for batch in batches
            )
            if sums := [
                np.rint(terms_fn(matrix) / SUM_PRECISION).astype(np.int64).sum(axis=0)
                for matrix in matrices
            ]:
                yield pa.record_batch({"sums": [sum(sums)]})

        rows = (
            self.frame.select("features")
            .mapInArrow(sum_partition, "sums array<long>")
            .collect()
        )
        return (
            np.array(
                [sum(column) / self.size for column in zip(*(row.sums for row in rows))]
            )
            * SUM_PRECISION
        )


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train with the ``docs`` whose ``doc_id`` is in ``trusted_ids`` as positives and all ``docs`` as unlabelled data.

    The positives are a deterministic sample of at most ``max_examples`` ids. All unlabelled documents are used, but at
    most ``max_examples`` are collected to the driver. Texts without words are ignored, and rows are deduplicated by
    id. If there is no trusted text, every text with words gets the same high score.
    """

    def sample_features(candidate_ids: DataFrame) -> np.ndarray:
        sampled_ids = candidate_ids.orderBy(xxhash64("doc_id")).limit(max_examples)
        return np.array(
            [
                row.features
                for row in sorted(
                    examples.join(broadcast(sampled_ids), "doc_id").collect()
                )
            ]
        )

    features_udf = sliced_udf(
        lambda texts: pa.array(text_features(texts).tolist()), "array<double>"
    )
    examples = docs.dropna(subset="doc_id").select(
        "doc_id", features_udf(sanitize_text("text")).alias("features")
    )
    examples = examples.groupBy("doc_id").agg(F.max("features").alias("features"))
    # The features are small and read many times, so one file per core is enough.
    n_files = docs.sparkSession.sparkContext.defaultParallelism
    examples = materialize(examples.where(col("features")[0] > 0).coalesce(n_files))
    ids = examples.select("doc_id")
    corpus = Corpus(examples, examples.count())
    trusted = sample_features(
        ids.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    )
    return fit_features(
        trusted, sample_features(ids), corpus if corpus.size > max_examples else None
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the score column ``output``. Uses the full text and no other column, and requires no shuffle.

    Null, empty and blank texts score 0. All rows are preserved, including duplicates.
    """
    score_udf = sliced_udf(
        lambda texts: pa.array(model.score(text_features(texts))), "double"
    )
    return docs.withColumn(output, score_udf(sanitize_text(text)))


def fit_features(
    trusted: np.ndarray, unlabelled: np.ndarray, corpus: Corpus | None = None
) -> QualityModel:
    """Fit with a class prior of 0.5, estimate the prior from that model's scores on both sets, and refit.

    ``unlabelled`` holds the features of all unlabelled documents, or of a sample of ``corpus`` if one is given.
    """
    n_features = len(FEATURES)
    initial_weights = np.append(np.zeros(2 * n_features), 2.0)
    if not (len(trusted) and len(unlabelled)):
        return QualityModel(
            np.zeros(n_features), np.ones(n_features), initial_weights, 1.0
        )
    p10, centres, p90 = np.quantile(trusted[:, 1:], [0.1, 0.5, 0.9], axis=0)
    model = QualityModel(
        centres, np.maximum((p90 - p10) / 2, MIN_FEATURE_SCALE), initial_weights, 0.5
    )
    positives = model.deviations(trusted)
    mixture = model.deviations(unlabelled)
    weights = _minimise_risk(positives, mixture, model, corpus)
    if corpus is None:
        prior = estimate_prior(positives @ weights, mixture @ weights)
    else:
        scores = (positives * weights).sum(axis=1)
        thresholds = _candidate_thresholds(scores)
        rates = corpus.mean(
            lambda features: (model.deviations(features) * weights).sum(axis=1)[:, None]
            >= thresholds
        )
        prior = _best_bin_prior(scores, rates, corpus.size)
    model = replace(model, weights=weights, prior=prior)
    return replace(model, weights=_minimise_risk(positives, mixture, model, corpus))


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the class prior using best-bin estimation.

    At a threshold that no negative passes, the prior is the ratio of the unlabelled to the positive pass rate. One
    standard error is subtracted, because overestimating the prior lets negatives pass, whereas slightly
    underestimating it does not move the optimal decision boundary.
    """
    rates = (unlabelled_scores >= _candidate_thresholds(positive_scores)[:, None]).mean(
        axis=1
    )
    return _best_bin_prior(positive_scores, rates, len(unlabelled_scores))


def non_negative_risk(
    positives: np.ndarray,
    mixture: np.ndarray,
    prior: float,
    weights: np.ndarray,
    correction: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the gradient for the next step.

    If the estimated negative risk falls below zero, the step is gradient ascent on it instead, as in the paper. If
    ``mixture`` is a sample, ``correction`` adjusts its mean score and gradient to those of the full corpus.
    """
    positive_term = _mean_score_and_gradient(positives, weights)
    mixture_term = _mean_score_and_gradient(mixture, weights) + correction
    negative_term = mixture_term - prior * positive_term
    return prior * (1 - positive_term[0]) + max(negative_term[0], 0), (
        negative_term[1:] - prior * positive_term[1:]
        if negative_term[0] >= 0
        else -negative_term[1:]
    )


def _candidate_thresholds(positive_scores: np.ndarray) -> np.ndarray:
    return np.quantile(positive_scores, np.linspace(0, 0.5, 51), method="lower")


def _best_bin_prior(
    positive_scores: np.ndarray, unlabelled_rates: np.ndarray, n_unlabelled: int
) -> float:
    """Estimate the prior from the fraction of unlabelled documents at or above each candidate threshold."""
    positive_rates = (
        positive_scores >= _candidate_thresholds(positive_scores)[:, None]
    ).mean(axis=1)
    variance = positive_rates * (1 - positive_rates) / len(positive_scores)
    variance += unlabelled_rates * (1 - unlabelled_rates) / n_unlabelled
    ratios = unlabelled_rates / positive_rates
    std_errors = np.sqrt(variance) / positive_rates
    best_bin = np.argmin(ratios + 3 * std_errors)
    return float(np.clip(ratios[best_bin] - std_errors[best_bin], 0.01, 1))


def _scores_and_gradients(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's score followed by its gradient."""
    scores = _sigmoid((inputs * weights).sum(axis=1, keepdims=True))
    return np.hstack([scores, scores * (1 - scores) * inputs])


def _mean_score_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = _sigmoid(inputs @ weights)
    return np.append(scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs))


def _minimise_risk(
    positives: np.ndarray,
    mixture: np.ndarray,
    model: QualityModel,
    corpus: Corpus | None,
) -> np.ndarray:
    weights = model.weights.copy()
    snapshot = model.weights.copy()
    step_counter = itertools.count()
    residual = np.zeros(len(weights) + 1)

    def compute_gradient() -> list[np.ndarray]:
        # Keep feature weights non-positive so that no deviation raises a score, even one not seen in the sample.
        np.minimum(weights[:-1], 0, out=weights[:-1])
        if corpus is not None and next(step_counter) % STEPS_PER_PASS == 0:
            snapshot[:] = weights
            corpus_mean = corpus.mean(
                lambda features: _scores_and_gradients(
                    model.deviations(features), snapshot
                )
            )
            residual[:] = corpus_mean - _mean_score_and_gradient(mixture, snapshot)
        correction = np.append(
            residual[0] + residual[1:] @ (weights - snapshot), residual[1:]
        )
        _, gradient = non_negative_risk(
            positives, mixture, model.prior, weights, correction
        )
        return [gradient + WEIGHT_DECAY / len(positives) * np.append(weights[:-1], 0)]

    minimize_with_adam([weights], compute_gradient, N_STEPS, RATE)
    return np.append(np.minimum(weights[:-1], 0), weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
