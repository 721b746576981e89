"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's strength (logit) is linear in its text features. The probability of preferring one document to another is
the sigmoid of their strength difference, so the weights are fitted with logistic loss on pairwise feature differences.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
)

from riskflow.checkpoints import checkpoint
from riskflow.llm.arrays import iter_text_chunks
from riskflow.llm.rows import bounded_sample, text_or_empty
from riskflow.llm.text_features import extract_text_features

PASS_SCORE = 0.3
PASS_LOGIT = math.log(PASS_SCORE / (1 - PASS_SCORE))
NUM_TRAINING_PAIRS = 80_000
L2_PENALTY = 1e-5
NEWTON_STEPS = 30
PAIR_BATCH_SIZE = 20_000
# Strengths are binned to compute the quantile, which bounds the histogram size for any corpus.
BINS_PER_LOGIT = 1024
MAX_ABS_LOGIT = 64


@dataclass(frozen=True)
class Ranker:
    """Linear quality model whose strengths are calibrated to the log odds of a positive label."""

    weights: np.ndarray
    bias: float

    def strength(self) -> Column:
        """Return the strength of the ``text`` column. Null is treated as empty, and long texts are not truncated."""

        @arrow_udf("double")
        def predict_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_extract_features(texts) * self.weights).sum(axis=1) + self.bias
            )

        return predict_strength(text_or_empty())


def fit_ranker(
    docs: DataFrame, labels: DataFrame, *, sample_size: int = 40_000
) -> Ranker:
    """Fit a ranker on pairs in which a document with ``quality`` 1 in ``labels`` is preferred to one with 0.

    At most ``sample_size`` labelled documents are sampled by a hash of ``doc_id``. Labels that are null, are not 0 or
    1, or have no matching document are ignored. An ID with conflicting labels is treated as negative, and an ID with
    multiple texts uses only one of them. If either class is missing, no pairs can be formed and every text gets the
    same passing strength.
    """
    valid_labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    sampled_labels = bounded_sample(
        doc_labels, doc_labels.count(), sample_size, "doc_id"
    )

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _extract_features(texts).astype(np.float32)],
            pa.binary(),
        )

    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = labelled_df.select(
        "doc_id", "good", featurize("text").alias("features")
    )
    sample = (
        features_df.groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = sample["good"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return Ranker(np.zeros(1), 0.0)

    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    rng = np.random.default_rng(0)
    positives, negatives = (
        rng.choice(np.flatnonzero(mask), NUM_TRAINING_PAIRS)
        for mask in (is_positive, ~is_positive)
    )
    weights = fit_pairwise_weights(features[positives] - features[negatives])
    # Pairwise training only determines the ranking. Calibrate the scale and bias with a logistic fit to the labels.
    signs = np.where(is_positive, 1.0, -1.0)
    slope, bias = fit_pairwise_weights(
        np.column_stack([signs * (features @ weights), signs])
    )
    return Ranker(slope * weights, bias)


def fit_pairwise_weights(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss of the pairwise margins, using Newton's method."""
    batches = np.array_split(feature_diffs, -(-len(feature_diffs) // PAIR_BATCH_SIZE))
    penalty = L2_PENALTY * len(feature_diffs)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sum(np.logaddexp(0, -batch @ weights).sum() for batch in batches)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for batch in batches:
            error_probs = np.exp(-np.logaddexp(0, batch @ weights))
            gradient -= error_probs @ batch
            hessian += (batch.T * error_probs * (1 - error_probs)) @ batch
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-9 * len(feature_diffs):
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def compute_quantile_threshold(
    docs: DataFrame, strength: Column, reject_share: float | None = None
) -> float:
    """Return the ``reject_share`` quantile of document strength, accurate to within ``1 / BINS_PER_LOGIT``.

    Documents tied at the quantile all pass. A fixed fraction would reject good documents from a clean corpus, so the
    default is the expected fraction of low-quality documents: their mean predicted probability of being low quality.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must be between 0 and 1.")
    bin_index = floor(_clamp_logit(strength) * BINS_PER_LOGIT).alias("step")
    histogram = docs.groupBy(bin_index).count().toArrow().sort_by("step")
    bin_starts = histogram["step"].to_numpy() / BINS_PER_LOGIT
    counts = histogram["count"].to_numpy()
    reject_rates = (
        1 / (1 + np.exp(bin_starts)) if reject_share is None else reject_share
    )
    first_passing_bin = np.searchsorted(
        counts.cumsum(), round((counts * reject_rates).sum()), "right"
    )
    # Any value between the last rejected and the first passing document is a valid quantile.
    lower_bound = (
        bin_starts[:first_passing_bin].max(initial=-math.inf) + 1 / BINS_PER_LOGIT
    )
    return float(
        np.clip(
            PASS_LOGIT,
            lower_bound,
            bin_starts[first_passing_bin:].min(initial=math.inf),
        )
    )


def score_quality(
    docs: DataFrame, ranker: Ranker, *, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``passes`` flag for each input row.

    Scores increase with strength and equal ``PASS_SCORE`` at the threshold from ``compute_quantile_threshold``. Only
    ``text`` is scored, so IDs may be null, other columns are ignored, and duplicate rows get identical scores. Empty
    input produces empty output.
    """
    strengths_df = checkpoint(
        docs.select("doc_id", _clamp_logit(ranker.strength()).alias("strength"))
    )
    margin = col("strength") - compute_quantile_threshold(
        strengths_df, col("strength"), reject_share
    )
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(-margin))
    return strengths_df.select(
        "doc_id", score.alias("score"), (score >= PASS_SCORE).alias("passes")
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, *, reject_share: float | None = None
) -> DataFrame:
    """Return the documents that pass ``score_quality``, with all columns. They are read twice and never shuffled."""
    return docs.filter(
        _clamp_logit(ranker.strength())
        >= compute_quantile_threshold(docs, ranker.strength(), reject_share)
    )


def _clamp_logit(strength: Column) -> Column:
    return least(greatest(strength, lit(-MAX_ABS_LOGIT)), lit(MAX_ABS_LOGIT))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [extract_text_features(chunk) for chunk in iter_text_chunks(texts)]
    )
