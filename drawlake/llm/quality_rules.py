"""Quality filtering with an isolation forest over text statistics (Liu et al., 2008).

Two fixed base rules drop documents that are too short or too repetitive to assess. The rest need no hand-tuned
thresholds: random splits isolate documents with unusual statistics in fewer steps, and the cutoff is calibrated
on labelled rows. Scoring is a single pass with no shuffle; calibration shuffles only ids and scores.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from drawlake.llm.arrays import (
    Tokens,
    make_batch_udf,
    to_list_array,
    to_matrix,
    to_struct_array,
)
from drawlake.llm.tables import quality_labels, uniform_draw, with_struct_fields
from drawlake.llm.text_statistics import (
    RATIOS,
    compute_text_counts,
    compute_text_ratios,
)
from drawlake.operators.joins import skew_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SCORE_STEPS = 1000


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as complete binary trees, one per row. Node i has children 2i and 2i + 1."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: (
        np.ndarray
    )  # per leaf, normalised by the expected path length of an inlier

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of in-memory points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        return cls.from_subsamples(
            [rng.choice(points, sample_size, replace=False) for _ in range(trees)], rng
        )

    @classmethod
    def from_subsamples(
        cls, subsamples: list[np.ndarray], rng: np.random.Generator
    ) -> "IsolationForest":
        """Build one tree per equal-sized subsample using random splits. With no points, every score is 0.5."""
        num_trees = len(subsamples)
        sample_size = len(subsamples[0])
        if sample_size < 2:
            return cls(np.zeros((1, 1), np.intp), np.zeros((1, 1)), np.ones((1, 1)))
        max_depth = math.ceil(math.log2(sample_size))
        shape = (num_trees, 1 << max_depth)
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape))
        for tree, subsample in enumerate(subsamples):
            stack = [(1, 0, subsample)]
            while stack:
                node, depth, points = stack.pop()
                low, high = points.min(axis=0), points.max(axis=0)
                splittable = np.flatnonzero(low < high)
                if depth == max_depth or not len(splittable):
                    leftmost_leaf = (node << max_depth - depth) - shape[1]
                    forest.path_lengths[tree, leftmost_leaf] = (
                        depth + _average_path_length(len(points))
                    ) / _average_path_length(sample_size)
                    continue
                feature = forest.features[tree, node] = splittable[
                    rng.integers(len(splittable))
                ]
                threshold = rng.uniform(low[feature], high[feature])
                threshold = forest.cuts[tree, node] = (
                    threshold if threshold < high[feature] else low[feature]
                )
                right_mask = points[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, points[~right_mask]),
                    (2 * node + 1, depth + 1, points[right_mask]),
                ]
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and higher for shorter isolation paths."""
        tree_ids = np.arange(len(self.cuts))
        num_leaves = self.cuts.shape[1]
        nodes = np.ones((len(points), len(tree_ids)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(points, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[tree_ids, nodes])
        return 2 ** -self.path_lengths[tree_ids, nodes - num_leaves].mean(axis=1)


def fit_forest(
    docs: DataFrame, *, trees: int = 200, points_per_tree: int = 64, seed: int = 0
) -> IsolationForest:
    """Fit each tree on an independent sample of the distinct texts that pass the base rules. No labels are needed.

    Small subsamples reduce masking, where a common type of low-quality text forms a cluster and appears normal.
    """
    # Each tree uses the texts with its lowest random draws. Only a fraction of the draws is collected, and it grows
    # if duplicates and failing texts leave any tree with too few points, so the fraction does not affect the result.
    fraction = 2 * points_per_tree / max(docs.count(), 1)
    samples = _sample_points_per_tree(docs, trees, fraction, seed)
    while fraction < 1 and min(map(len, samples)) < points_per_tree:
        fraction *= 4
        samples = _sample_points_per_tree(docs, trees, fraction, seed)
    return IsolationForest.from_subsamples(
        [points[:points_per_tree] for points in samples], np.random.default_rng(seed)
    )


def _sample_points_per_tree(
    docs: DataFrame, trees: int, fraction: float, seed: int
) -> list[np.ndarray]:
    """Return, per tree, the statistics of distinct passing texts with a draw below ``fraction``, sorted by draw."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts, Tokens.words(texts))
        return to_list_array(
            compute_text_ratios(counts), missing=_fails_base_rules(counts)
        )

    def select_draws(text_hash: Column) -> Column:
        draws = transform(
            sequence(lit(0), lit(trees - 1)),
            lambda tree: struct(
                tree.alias("tree"), uniform_draw(seed, tree, text_hash).alias("draw")
            ),
        )
        return F.filter(draws, lambda x: x.draw < fraction)

    # Wrap the hash in an array so it is computed once rather than once per tree.
    texts = docs.select(
        "text", transform(array(xxhash64("text")), select_draws)[0].alias("draws")
    )
    texts = texts.filter(size("draws") > 0).withColumn(
        "point", make_batch_udf(compute_statistics, "array<double>")("text")
    )
    valid_points = texts.select(
        "point", inline(when(col("point").isNotNull(), col("draws")))
    )
    sampled = valid_points.distinct().toArrow().sort_by("draw")
    points = to_matrix(sampled["point"], len(RATIOS))
    tree_ids = sampled["tree"].to_numpy()
    return [points[tree_ids == tree] for tree in range(trees)]


def score_anomalies(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add the `BASE_COUNTS` columns, a ``base_failed`` flag for the base rules, and an ``anomaly_score``.

    Null ``text`` is treated as empty and fails the base rules. Identical texts get identical results.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        counts = compute_text_counts(texts, Tokens.words(texts))
        return to_struct_array(
            **{name: counts[name] for name in BASE_COUNTS},
            base_failed=_fails_base_rules(counts),
            anomaly_score=forest.scores(compute_text_ratios(counts)),
        )

    schema_fields = [
        *(f"{name} bigint" for name in BASE_COUNTS),
        "base_failed boolean",
        "anomaly_score double",
    ]
    return with_struct_fields(
        docs, make_batch_udf(score_batch, ", ".join(schema_fields))("text")
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the maximum anomaly score to keep, minimising errors on labelled rows that pass the base rules.

    All labelled rows are aggregated into a fixed-size histogram. Ties go to the middle threshold, which leaves
    a margin on both sides. If no rows are labelled low quality, the threshold is 1, which keeps everything.
    """
    eligible = scored.filter(~col("base_failed")).select("doc_id", "anomaly_score")
    labelled = skew_join(eligible, quality_labels(labels), ["doc_id"])
    histogram = labelled.groupBy(
        col("quality") > 0, ceil(col("anomaly_score") * _SCORE_STEPS)
    ).count()
    negative_counts, positive_counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_positive, bucket, count in histogram.collect():
        (positive_counts if is_positive else negative_counts)[bucket] = count
    if not negative_counts.any():
        return 1.0
    errors = negative_counts.cumsum() + positive_counts.sum() - positive_counts.cumsum()
    best_buckets = np.flatnonzero(errors == errors.min())
    return int(best_buckets[len(best_buckets) // 2]) / _SCORE_STEPS


def passes_quality_filter(threshold: float) -> Column:
    """Return the filter predicate for the output of `score_anomalies`. The threshold is inclusive."""
    return ~col("base_failed") & (col("anomaly_score") <= threshold)


def _fails_base_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))
