"""Scores document quality with a Bradley-Terry model and rejects the lowest quantile.

A document's raw score is a weighted sum of its features, and it is preferred to another with
probability ``sigmoid(difference of raw scores)``. The weights are fitted on a bounded sample. The
cutoff is a quantile of the raw scores of all documents, estimated from a fixed-size histogram.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    least,
    lit,
    signum,
    xxhash64,
)

from shoptide.llm.quality_features import quality_features
from shoptide.llm.tasks import map_values, text_bytes
from shoptide.operators.rows import filter_not_null

NUM_FEATURES = len(quality_features(b""))
PAIRS_PER_EXAMPLE = 2
MIN_PAIRS = 10_000
RIDGE_PENALTY = 1e-5
NEWTON_STEPS = 50

# Histogram bin width for raw scores. Out-of-range scores are clamped to the outermost bins.
BIN_WIDTH = 1 / 64
MAX_BIN_INDEX = 8192


@dataclass(frozen=True)
class QualityModel:
    """Linear model that rejects documents whose raw score is below ``cutoff``."""

    weights: np.ndarray
    cutoff: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        The score increases with the raw score and equals ``threshold`` at the cutoff. It depends
        only on the full text, so identical texts and duplicate rows score the same, and null ids
        have no effect. Null or blank text scores 0. Existing columns with these names are
        overwritten. Empty input gives empty output.
        """
        logit = (
            _raw_score(self.weights)
            - self.cutoff
            + math.log(threshold / (1 - threshold))
        )
        scored = docs.withColumn("score", coalesce(1 / (1 + exp(-logit)), lit(0.0)))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Fit a model on ``labels (doc_id, quality)`` to rank label 1 above label 0.

    At most ``max_labelled`` labelled documents are sampled by hash and paired at random. Labels
    with a null or no matching document are ignored. The model rejects ``reject_fraction`` of
    ``docs``. This defaults to the estimated fraction of low-quality documents, which may differ
    from the fraction among the labels. If either class is missing, all non-blank text passes.
    """
    valid_labels = filter_not_null(
        labels.select("doc_id", "quality"), "doc_id", "quality"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_by_id = dict(_sample_by_hash(matched_labels, max_labelled).collect())
    features = _collect_features_by_id(docs, list(label_by_id))
    is_positive = np.array([label_by_id[doc_id] > 0 for doc_id in features], bool)
    if is_positive.all() or not is_positive.any():
        return QualityModel(np.zeros(NUM_FEATURES), -1.0)

    examples = np.array(list(features.values()))
    num_pairs = max(MIN_PAIRS, PAIRS_PER_EXAMPLE * len(examples))
    rng = np.random.default_rng(0)
    differences = rng.choice(examples[is_positive], num_pairs)
    differences -= rng.choice(examples[~is_positive], num_pairs)
    weights = minimise_logistic_loss(differences)

    bin_scores, counts = _compute_score_histogram(docs, weights)
    if reject_fraction is None:
        reject_fraction = _estimate_low_quality_share(
            examples @ weights, is_positive, bin_scores, counts
        )
    return QualityModel(weights, quantile_cutoff(bin_scores, counts, reject_fraction))


def fit_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_fraction: float,
    max_pairs: int = 10_000,
) -> QualityModel:
    """Fit a model on up to ``max_pairs`` hash-sampled ``preferences (better_id, worse_id)``.

    Pairs with a null or unknown id are ignored. The model rejects ``reject_fraction`` of ``docs``.
    """
    valid_pairs = filter_not_null(
        preferences.select("better_id", "worse_id"), "better_id", "worse_id"
    )
    pairs = _sample_by_hash(valid_pairs, max_pairs).collect()
    features = _collect_features_by_id(
        docs, list({doc_id for pair in pairs for doc_id in pair})
    )
    differences = [
        features[a] - features[b] for a, b in pairs if a in features and b in features
    ]
    if not differences:
        return QualityModel(np.zeros(NUM_FEATURES), -1.0)
    weights = minimise_logistic_loss(np.array(differences))
    return QualityModel(
        weights,
        quantile_cutoff(*_compute_score_histogram(docs, weights), reject_fraction),
    )


def minimise_logistic_loss(features: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as positive."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).mean()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        residuals = _sigmoid(-(features @ weights))
        gradient = RIDGE_PENALTY * weights - residuals @ features / len(features)
        hessian = (
            (features.T * (residuals * (1 - residuals))) @ features / len(features)
        )
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-10:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def quantile_cutoff(
    bin_scores: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the cutoff between ascending ``bin_scores`` that best approximates ``quantile``.

    Tied documents always fall on the same side. If two cutoffs are equally close, the lower one is
    used, so the documents between them pass.
    """
    if not len(counts):
        return 0.0
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    cutoffs = [
        bin_scores[0] - 1,
        *(bin_scores[:-1] + bin_scores[1:]) / 2,
        bin_scores[-1] + 1,
    ]
    return float(cutoffs[np.abs(cum_counts - quantile * cum_counts[-1]).argmin()])


def _estimate_low_quality_share(
    labelled_scores: np.ndarray,
    is_positive: np.ndarray,
    bin_scores: np.ndarray,
    counts: np.ndarray,
) -> float:
    """Average P(label = 0) over a score histogram, using a logistic fit on ``labelled_scores``."""
    mean_score = labelled_scores.mean()
    inputs = np.column_stack(
        [labelled_scores - mean_score, np.ones(len(labelled_scores))]
    )
    slope, intercept = minimise_logistic_loss(
        inputs * np.where(is_positive, 1, -1)[:, None]
    )
    return (
        _sigmoid(-(slope * (bin_scores - mean_score) + intercept))
        @ counts
        / max(counts.sum(), 1)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def _collect_features_by_id(docs: DataFrame, ids: list[int]) -> dict[int, np.ndarray]:
    """Collect one feature vector for each of ``ids`` found in ``docs``, in ascending id order."""
    ids_df = docs.sparkSession.createDataFrame(
        [(doc_id,) for doc_id in ids], "doc_id bigint"
    )
    features = map_values(text_bytes(), quality_features, "array<double>")
    feature_table = (
        docs.join(broadcast(ids_df), "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return dict(
        zip(feature_table["doc_id"].to_pylist(), feature_table["features"].to_numpy())
    )


def _raw_score(weights: np.ndarray) -> Column:
    """Return the weighted sum of the text's features, or null if the text has no words."""

    def score_text(text: bytes) -> float | None:
        return quality_features(text) @ weights if text.strip() else None

    return map_values(text_bytes(), score_text, "double")


def _compute_score_histogram(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending midpoints of the non-empty raw score bins and their document counts."""
    bin_idx = F.round(col("strength") / BIN_WIDTH)
    clamped_idx = signum(bin_idx) * least(F.abs(bin_idx), lit(MAX_BIN_INDEX))
    bin_counts = (
        docs.select(_raw_score(weights).alias("strength"))
        .groupBy(clamped_idx)
        .count()
        .collect()
    )
    bins = np.array(sorted(row for row in bin_counts if row[0] is not None)).reshape(
        -1, 2
    )
    return bins[:, 0] * BIN_WIDTH, bins[:, 1]
