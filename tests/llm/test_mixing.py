"""Tests that check budget fitting against brute force and source mixtures against their targets."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from drawlake.llm import mixing
from drawlake.llm.mixing import cyclic_weights, fit_budget, mix_sources, plan_mix
from tests.comparison import collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 200),
)
def test_fit_budget_matches_brute_force_optimum(histogram, budget):
    sizes, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    selected = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ np.array(choice) - budget)
        for choice in product(*[range(count + 1) for count in counts])
    )
    assert (
        abs(sizes @ selected - budget) == min_error
        and ((0 <= selected) & (selected <= counts)).all()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 20_001)
    counts = 10**12 // sizes**2
    selected = fit_budget(sizes, counts, budget := int(sizes @ counts * 0.37))
    assert sizes @ selected == budget and selected / counts == pytest.approx(
        0.37, abs=0.01
    )


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(1)
    rows = (
        [("hot", 10)] * 600
        + [("hot", n) for n in range(1, 64)]
        + [("tiny", 4), ("small", 300), ("void", None)]
    )
    rows += [(None, n) for n in range(20, 60)] + [("unwanted", 100)]
    rows_with_ids = [
        (doc_id, *row) for doc_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return spark.createDataFrame(rows_with_ids, "doc_id long, source string, size long")


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("hot", 6), ("tiny", 9), ("small", 2), ("void", 5), (None, 2)]
    return spark.createDataFrame(rows, "source string, weight int")


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(sizes, weights):
    plan = plan_mix(sizes, weights).groupBy(
        "source", "source_size", F.round("target", 6)
    )
    assert collect_sorted(
        plan.agg(F.sum(col("size") * col("copies")), F.min("copies"), F.max("copies"))
    ) == [
        (None, 1580, 2272, 2272, 1, 2),
        ("hot", 8016, 6816, 6816, 0, 1),
        ("small", 300, 900, 900, 3, 3),
        ("tiny", 4, 12, 12, 3, 3),
        ("unwanted", 100, 0, 0, 0, 0),
        ("void", 0, 0, None, 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(sizes, weights):
    plan = collect_sorted(plan_mix(sizes, weights))
    assert (
        collect_sorted(plan_mix(sizes.repartition(5), weights))
        == plan
        != collect_sorted(plan_mix(sizes, weights, seed=1))
    )


def test_duplicate_rows_are_resampled_as_planned(spark):
    docs = documents(
        spark,
        [(1, "a b", None, "x")] * 9
        + [(None, "c d e f", None, None)] * 3
        + [(2, None, None, None)],
    )
    docs = docs.withColumns(dict.fromkeys(["size", "copies", "content"], lit("own")))
    assert collect_sorted(cyclic_weights(docs)) == [(None, 2), ("x", 1)]
    mixed = mix_sources(docs, cyclic_weights(docs))
    assert mixed.columns == docs.columns
    assert Counter(row.text for row in mixed.collect()) == {
        "a b": 5,
        "c d e f": 5,
        None: 1,
    }


def test_large_duplicate_group_meets_budget_exactly_and_spans_partitions(spark):
    duplicates = spark.range(400_000, numPartitions=1).select(
        lit("a b").alias("text"), lit("x").alias("source")
    )
    mixed = mix_sources(duplicates, cyclic_weights(duplicates), budget_share=1.3)
    partition_counts = [
        count for _, count in mixed.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 520_000 and len(partition_counts) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_distinct_rows_with_same_random_draw_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(
        mixing, "uniform_draw", lambda seed, content: pmod(F.hash(content), 3) / 3
    )
    docs = spark.range(100).selectExpr(
        "timestamp_micros(id) AS at", "map('k', 1) AS tags", "'x' AS source"
    )
    mixed = mix_sources(docs, cyclic_weights(docs), lit(5), budget_share=1.5)
    assert Counter(count for _, count in mixed.groupBy("at").count().collect()) == {
        1: 50,
        2: 50,
    }


def test_texts_are_not_shuffled_when_strata_can_be_broadcast(spark, capsys):
    docs = documents(
        spark,
        [
            (doc_id, "a " * (doc_id % 7), None, "xy"[doc_id % 2])
            for doc_id in range(200)
        ],
    )
    mix_sources(docs, cyclic_weights(docs)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_single_source_and_empty_inputs_are_unchanged(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted(mix_sources(docs, cyclic_weights(docs))) == collect_sorted(
        docs
    )
    assert mix_sources(docs.limit(0), cyclic_weights(docs)).isEmpty()
