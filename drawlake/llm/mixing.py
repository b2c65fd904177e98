"""Mix sources to target weights by fitting whole documents into each source's token budget.

Each source is first repeated for as many full epochs as its target allows. Filling the remaining budget is a
subset-sum problem over the histogram of document lengths, so it scales with the number of distinct lengths rather
than the corpus size. The solution gives a quota per length, filled by the documents with the lowest seeded random
draws. Only the cutoff draw has to be found. Each document is then compared with it, which avoids sorting documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from drawlake.llm.arrays import WORD_PATTERN
from drawlake.llm.tables import uniform_draw, unpack_row, pack_row
from drawlake.operators.joins import skew_join, repartition_across_cores
from drawlake.storage import materialize

# A stratum is all documents with the same source and length. The knapsack solver treats them as interchangeable.
_STRATUM_KEYS = ("pool", "size")

# Groups of duplicate rows are distributed across tasks in batches of this size.
_EXPANSION_BATCH_SIZE = 1 << 14

# JSON options that preserve microsecond timestamp precision regardless of the session time zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordered by source name with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the rows of ``docs`` according to the rules of `plan_mix`. ``size`` defaults to `word_count`.

    ``docs`` is scanned twice, and joined only to a table with one row per source and length.
    """
    rows = _assign_sample_keys(docs, word_count() if size is None else size, seed)
    strata = _plan_strata(
        materialize(rows.drop("row"), "mix-draws"),
        weights,
        budget_share,
        max_epochs,
        seed,
    )
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_row(_with_copies(rows, strata).select("row", exploded_copies))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to a narrow DataFrame with ``source`` and ``size`` columns.

    The budget is ``budget_share`` times the total size, split across sources by ``weight``. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight. Null is
    treated as a regular source, and sources without a positive weight get no budget. A null size counts as 0, and
    such rows are included once per full epoch. Duplicate rows count as separate documents. The result is
    deterministic for a given input and seed, regardless of partitioning.
    """
    rows = materialize(_assign_sample_keys(sizes, col("size"), seed), "mix-draws")
    plan = _with_copies(
        rows, _plan_strata(rows, weights, budget_share, max_epochs, seed)
    )
    return unpack_row(
        plan, **{name: col(name) for name in ("source_size", "target", "copies")}
    )


def _content() -> Column:
    """Serialise the packed row to JSON so it can be hashed and grouped regardless of its column types."""
    return to_json("row", _LOSSLESS_JSON_OPTIONS)


def _assign_sample_keys(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    """Pack each ``row`` and add its stratum keys and ``draw``. Wrapping the source in a struct makes joins null-safe."""
    rows = docs.select(
        pack_row(),
        struct("source").alias("pool"),
        zeroifnull(size).cast("bigint").alias("size"),
    )
    return rows.withColumn("draw", uniform_draw(seed, _content()))


def _plan_strata(
    rows: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute each stratum's full ``epochs`` and ``last``, the cutoff draw for an extra copy (-1 if there is none).

    ``held`` is the number of rows at the cutoff, and ``quota`` is how many of them get the extra copy.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and at least one epoch must be allowed"
        )
    weights = weights.groupBy(struct("source").alias("pool")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    stratum_counts = rows.groupBy(*_STRATUM_KEYS).count()
    sources = stratum_counts.groupBy("pool").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        sort_array(collect_list(struct("size", "count"))).alias("lengths"),
    )
    sources = materialize(sources.join(weights, "pool", "left"), "mix-sources")
    quotas = materialize(
        _allocate_quotas(_with_targets(sources, budget_share, max_epochs), seed),
        "mix-quotas",
    )
    strata = quotas.drop("count", "quota").join(
        _find_sample_thresholds(rows, quotas), list(_STRATUM_KEYS), "left"
    )
    return materialize(
        strata.fillna({"last": -1.0, "held": 0, "quota": 0}), "mix-strata"
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit weight until uncapped sources use up the budget."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= cap)
        remaining_budget = F.sum("source_size") * budget_share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_tokens_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = next_tokens_per_weight


def _allocate_quotas(sources: DataFrame, seed: int) -> DataFrame:
    """Compute, per source and length, the full ``epochs`` and the ``quota`` of documents that get an extra copy."""
    fit = partial(fit_budget, seed=seed)

    @arrow_udf("array<bigint>")
    def fit_budget_udf(
        sizes: pa.Array, counts: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        histograms = (
            column.to_numpy(zero_copy_only=False) for column in (sizes, counts)
        )
        return pa.array(
            list(map(fit, *histograms, budgets.to_pylist())), pa.list_(pa.int64())
        )

    sources = sources.withColumn(
        "epochs", zeroifnull(floor(try_divide("target", "source_size")))
    )
    remaining_budget = F.round(col("target") - col("epochs") * col("source_size")).cast(
        "bigint"
    )
    quotas = sources.withColumn(
        "quota", fit_budget_udf("lengths.size", "lengths.count", remaining_budget)
    )
    source_cols = ("pool", "source_size", "target", "epochs")
    return quotas.select(*source_cols, inline(arrays_zip("lengths", "quota"))).select(
        *source_cols, "lengths.*", "quota"
    )


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int = 1 << 16,
    seed: int = 0,
) -> np.ndarray:
    """Return how many documents of each size to select so that their total size matches the budget.

    ``sizes`` must be ascending, and ``counts`` gives the number of documents available per size. All but ``reserve``
    tokens are filled by selecting the same fraction of every length, which preserves the length distribution.
    A bounded knapsack over the remaining documents then fills the rest as closely as possible.
    """
    selected = np.zeros_like(counts)
    fraction = max(budget - reserve, 0) / max(int(sizes @ counts), 1)
    deficit = 0.0
    for index in np.flatnonzero(sizes)[::-1]:
        deficit += fraction * sizes[index] * counts[index]
        selected[index] = min(max(deficit // sizes[index], 0), counts[index])
        deficit -= selected[index] * sizes[index]
    return selected + _solve_knapsack(
        sizes, counts - selected, max(budget - int(sizes @ selected), 0), seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-size counts whose total size is closest to the budget, preferring the lower total on a tie."""
    # Binary decomposition: bundles of 1, 2, 4, ... documents can form any count.
    # Totals above twice the budget are skipped because they are worse than selecting nothing.
    max_total, bundles = 2 * budget, []
    for size_index in np.flatnonzero(sizes):
        remaining = min(counts[size_index], max_total // sizes[size_index])
        docs_per_bundle = 1
        while remaining > 0:
            bundles.append((size_index, min(docs_per_bundle, remaining)))
            remaining = remaining - docs_per_bundle
            docs_per_bundle = 2 * docs_per_bundle
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.arange(max_total + 1) == 0
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_index, (size_index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        size = sizes[size_index] * count
        new_totals = np.flatnonzero(reachable[:-size] & ~reachable[size:]) + size
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_index, count = bundles[last_bundle[total]]
        selected[size_index] += count
        total -= sizes[size_index] * count
    return selected


def _find_sample_thresholds(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each stratum's cutoff draw by counting its n draws in sqrt(n) buckets and sorting only the cutoff bucket."""
    positive_quotas = quotas.filter(col("quota") > 0).select(
        *_STRATUM_KEYS, "count", "quota"
    )
    draws = skew_join(
        rows.select(*_STRATUM_KEYS, "draw"), positive_quotas, _STRATUM_KEYS
    )
    draws = draws.withColumn("range", floor(col("draw") * sqrt("count")))
    cutoff_buckets = _find_quota_cutoff(draws, "range").drop("held")
    candidate_draws = skew_join(
        draws.drop("quota"), cutoff_buckets, [*_STRATUM_KEYS, "range"]
    )
    return _find_quota_cutoff(candidate_draws, "draw").withColumnRenamed("draw", "last")


def _find_quota_cutoff(draws: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each stratum's quota is reached.

    ``held`` is the number of rows with that value, and ``quota`` is the quota remaining for those rows.
    """
    value_counts = draws.groupBy(*_STRATUM_KEYS, "quota", order_col).agg(
        F.count("*").alias("held")
    )
    preceding_count = F.sum("held").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(order_col)
    ) - col("held")
    return value_counts.withColumn("quota", col("quota") - preceding_count).filter(
        col("quota").between(1, col("held"))
    )


def _with_copies(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``source_size``, ``target`` and number of ``copies``."""

    def build_plan(df: DataFrame, has_extra_copy: Column) -> DataFrame:
        return df.select(
            "row",
            "source_size",
            "target",
            (col("epochs") + has_extra_copy.cast("int")).alias("copies"),
        )

    needs_tiebreak = col("quota") < col("held")
    resolved_rows = skew_join(rows, strata, _STRATUM_KEYS).filter(
        ~needs_tiebreak | (col("draw") != col("last"))
    )
    plan = build_plan(resolved_rows, col("draw") <= col("last"))
    tied_strata = strata.filter(needs_tiebreak).withColumnRenamed("last", "draw")
    if tied_strata.isEmpty():
        return plan
    tied_rows = _number_tied_rows(
        skew_join(rows, tied_strata, [*_STRATUM_KEYS, "draw"])
    )
    return plan.union(build_plan(tied_rows, col("place") <= col("quota")))


def _number_tied_rows(tied_rows: DataFrame) -> DataFrame:
    """Add a row number ``place`` to rows with the same draw. Duplicates are aggregated, then re-expanded in batches."""
    groups = tied_rows.groupBy(
        *tied_rows.drop("row").columns, _content().alias("content")
    )
    groups = groups.agg(first("row").alias("row"), F.count("*").alias("count"))
    groups = groups.withColumn(
        "end",
        F.sum("count").over(Window.partitionBy(*_STRATUM_KEYS).orderBy("content")),
    )
    batch_starts = sequence(
        col("end") - col("count") + 1, "end", lit(_EXPANSION_BATCH_SIZE)
    )
    batches = repartition_across_cores(
        groups.withColumn("start", explode(batch_starts)), *_STRATUM_KEYS, "start"
    )
    return batches.withColumn(
        "place",
        explode(
            sequence("start", least(col("start") + _EXPANSION_BATCH_SIZE - 1, "end"))
        ),
    )
