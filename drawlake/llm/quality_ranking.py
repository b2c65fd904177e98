"""Quality scoring learned from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a linear function of its full-text features, and the log-odds of preferring one document
over another equal the difference in their strengths. Training is therefore logistic regression on feature
differences. No absolute ratings are needed; the filtering threshold is chosen later as a corpus quantile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit

from drawlake.llm.arrays import (
    Tokens,
    make_batch_udf,
    digests,
    to_list_array,
    to_matrix,
    to_struct_array,
)
from drawlake.llm.tables import bounded_sample, quality_labels, with_struct_fields
from drawlake.llm.text_statistics import (
    RATIOS,
    compute_text_counts,
    compute_text_ratios,
)
from drawlake.operators.joins import skew_join

_NUM_STATISTICS = len(RATIOS) + 1
_WORD_BUCKETS = 128
_KNOTS = np.array([0, 0.05, 0.25, 0.5, 0.75, 0.95, 1])
_NEWTON_STEPS = 25
_QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model: the feature weights and the piecewise-linear knots for each statistic."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``strength`` column of `rank_documents` for a batch of texts."""
        return to_struct_array(
            strength=(
                _build_features(_compute_text_statistics(texts), self.knots)
                * self.weights
            ).sum(axis=1)
        )


def label_preferences(
    labels: DataFrame, max_per_label: int = 4000, max_pairs: int = 16_000, seed: int = 0
) -> DataFrame:
    """Sample random (``better``, ``worse``) id pairs from at most ``max_per_label`` documents per quality class."""
    labels, rng = quality_labels(labels), np.random.default_rng(seed)
    better_ids, worse_ids = (
        bounded_sample(labels.filter(condition).select("doc_id"), max_per_label, seed)
        .toArrow()[0]
        .to_numpy()
        for condition in ("quality > 0", "quality <= 0")
    )
    num_pairs = min(max_pairs, len(better_ids) * len(worse_ids))
    pairs = pa.table(
        {
            "better": rng.choice(better_ids, num_pairs),
            "worse": rng.choice(worse_ids, num_pairs),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def train_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 16_000,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on a sample of at most ``max_pairs`` (``better``, ``worse``) ``doc_id`` pairs.

    Pairs with a null or unknown id are ignored, and only one text is used for a duplicated id. With no pairs,
    all strengths are 0. ``l2_penalty`` is the regularisation strength relative to the mean logistic loss.
    """
    pairs = bounded_sample(
        preferences.select("better", "worse").dropna(), max_pairs
    ).toArrow()
    ids = pa.table(
        {"doc_id": np.union1d(pairs["better"].to_numpy(), pairs["worse"].to_numpy())}
    )
    # Broadcast the ids (at most 2 * max_pairs) to avoid shuffling the text.
    training_docs = docs.join(
        broadcast(docs.sparkSession.createDataFrame(ids)), "doc_id", "left_semi"
    )
    stats_udf = make_batch_udf(
        lambda texts: to_list_array(_compute_text_statistics(texts)), "array<double>"
    )
    doc_stats = (
        training_docs.select("doc_id", stats_udf("text").alias("values"))
        .groupBy("doc_id")
        .agg(F.min("values"))
    )
    doc_ids, stats = doc_stats.toArrow().columns

    pair_indices = pa.table(
        {name: pc.index_in(pairs[name], doc_ids) for name in pairs.column_names}
    ).drop_null()
    stats = (
        to_matrix(stats, _NUM_STATISTICS + _WORD_BUCKETS)
        if len(doc_ids)
        else _compute_text_statistics(pa.array([""]))
    )
    knots = np.quantile(stats[:, :_NUM_STATISTICS], _KNOTS, axis=0)
    features = _build_features(stats, knots)
    differences = (
        features[pair_indices["better"].to_numpy()]
        - features[pair_indices["worse"].to_numpy()]
    )
    return Ranker(
        knots, _fit_logistic(differences, np.ones(len(differences)), l2_penalty)
    )


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed from ``text``. Null text is treated as empty; identical texts tie exactly."""
    return with_struct_fields(
        docs, make_batch_udf(ranker.strengths, "strength double")("text")
    )


def reaches_quantile(ranked: DataFrame, quantile: float) -> Column:
    """Return a predicate for rows whose strength is at or above the given ``quantile`` of all ranked rows.

    The threshold comes from a mergeable quantile sketch over all rows, with a rank error of at most 0.01%.
    """
    threshold = ranked.approxQuantile("strength", [quantile], _QUANTILE_ERROR)
    return col("strength") >= threshold[0] if threshold else lit(True)


def label_probability(
    ranked: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> Column:
    """Estimate the probability that ``quality`` is 1, using Platt scaling on at most ``max_rows`` labelled rows."""
    labelled = skew_join(
        ranked.select("doc_id", "strength"), quality_labels(labels), ["doc_id"]
    )
    sample = bounded_sample(labelled, max_rows).toArrow()
    is_positive = sample["quality"].to_numpy() > 0
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    features = np.column_stack([sample["strength"].to_numpy(), np.ones(len(sample))])
    slope, intercept = _fit_logistic(features, targets, 1e-6).tolist()
    return 1 / (1 + exp(-slope * col("strength") - intercept))


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the quality-rule ratios, log word count and hashed relative word frequencies for each text."""
    words = Tokens.words(texts)
    buckets = (digests(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS).astype(np.intp)
    counts = np.bincount(
        words.owners * _WORD_BUCKETS + buckets[words.ids],
        minlength=len(texts) * _WORD_BUCKETS,
    )
    frequencies = (
        counts.reshape(-1, _WORD_BUCKETS) / np.maximum(words.counts, 1)[:, None]
    )
    return np.column_stack(
        [
            compute_text_ratios(compute_text_counts(texts, words)),
            np.log1p(words.counts),
            frequencies,
        ]
    )


def _build_features(stats: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each statistic into piecewise-linear features, so both low and high values can be penalised."""
    widths = np.diff(knots, axis=0)
    scales = np.maximum(widths, widths.mean(axis=0)).clip(1e-9)
    ramps = np.clip(stats[:, None, :_NUM_STATISTICS] - knots[:-1], 0, widths) / scales
    return np.column_stack(
        [ramps.reshape(len(stats), widths.size), stats[:, _NUM_STATISTICS:]]
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the weights that minimise the mean logistic loss plus an L2 penalty, using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = l2_penalty * max(len(features), 1)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - targets) + ridge * weights
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
