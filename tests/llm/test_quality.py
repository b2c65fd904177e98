"""Tests for rule counts (against brute force) and both quality models (on held-out data). Junk text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, repeat, when

from drawlake.llm.arrays import Tokens
from drawlake.llm.quality_ranking import (
    label_preferences,
    label_probability,
    rank_documents,
    reaches_quantile,
    train_ranker,
)
from drawlake.llm.quality_rules import (
    BASE_COUNTS,
    IsolationForest,
    calibrate_threshold,
    fit_forest,
    passes_quality_filter,
    score_anomalies,
)
from drawlake.llm.text_statistics import compute_text_counts
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_line, words_of

FRAGMENTS = st.sampled_from(["a "] * 9 + list("b\n\n\t\x0b\x1c\xa0#😀"))
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
]


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(800):
        text = random_line(rng, rng.randint(30, 300))
        is_good = rng.random() > 0.1
        rows.append(
            (
                doc_id,
                text if is_good else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_good),
            )
        )
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


@pytest.fixture(scope="module")
def odd_rows(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    return docs.withColumns(dict.fromkeys(["strength", "n_words", "row"], lit("own")))


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(FRAGMENTS, max_size=60).map("".join)))
def test_counts_match_brute_force(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    counts = compute_text_counts(batch, Tokens.words(batch))
    assert list(zip(*[counts[name] for name in BASE_COUNTS])) == list(
        map(base_counts, texts)
    )


def test_outlier_has_high_anomaly_score():
    points = np.random.default_rng(0).normal(size=(500, 3))
    inlier_score, outlier_score = IsolationForest.grow(points, 100, 256, 0).scores(
        np.array([[0, 0, 0], [5, -5, 5]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.7


def test_calibrated_forest_filters_unlabelled_documents_by_quality(corpus):
    scored = score_anomalies(corpus, fit_forest(corpus))
    passes_filter = passes_quality_filter(
        calibrate_threshold(scored, corpus.filter("doc_id < 400"))
    )
    assert (
        scored.filter("doc_id >= 400")
        .filter(passes_filter != (col("quality") == 1))
        .count()
        <= 2
    )
    assert calibrate_threshold(scored, corpus.filter("quality = 1")) == 1


def test_trees_sample_from_entire_corpus(spark, monkeypatch):
    # Mean word length uniquely identifies each text.
    text = concat(
        lit(random_line(random.Random(3), 25)), repeat(lit("x"), col("id").cast("int"))
    )
    monkeypatch.setattr(
        IsolationForest,
        "from_subsamples",
        lambda subsamples, _: np.array(subsamples)[:, :, 0],
    )
    lengths = fit_forest(
        spark.range(10_000, numPartitions=4).select(text.alias("text"))
    )
    assert [len(set(subsample)) for subsample in lengths] == [64] * 200
    assert len(np.unique(lengths)) == pytest.approx(
        10_000 * (1 - (1 - 64 / 10_000) ** 200), rel=0.03
    )


def test_forest_ignores_duplicates_and_texts_that_fail_base_rules(spark, corpus):
    texts = corpus.select("text")
    noise = when(col("id") % 10 == 0, texts.first().text).otherwise(
        col("id").cast("string")
    )
    baseline = fit_forest(texts, trees=10)
    with_noise = fit_forest(texts.union(spark.range(10_000).select(noise)), trees=10)
    assert np.array_equal(baseline.cuts, with_noise.cuts)


def test_base_rules_handle_boundary_values_and_edge_cases(spark, odd_rows):
    forest = fit_forest(odd_rows.limit(0))
    filler = [f"w{n}" for n in range(42)]
    texts = [
        filler[:19],
        filler[:20],
        list("abcdefghi") * 2 + filler,
        list("abcdefghi") * 2 + filler[1:],
    ]
    scored = score_anomalies(
        documents(spark, [(1, " ".join(words)) for words in texts]), forest
    )
    assert [row.base_failed for row in scored.collect()] == [True, False, False, True]
    for row in score_anomalies(odd_rows, fit_forest(odd_rows)).collect():
        assert tuple(row[name] for name in BASE_COUNTS) == base_counts(row.text)
        assert row.base_failed and row.row == "own"
    assert score_anomalies(odd_rows.limit(0), forest).isEmpty()


def test_ranker_trained_on_label_preferences_classifies_held_out_documents(
    corpus, odd_rows
):
    labels = corpus.filter("doc_id < 400")
    ranker = train_ranker(corpus, label_preferences(labels))
    ranked = rank_documents(corpus, ranker)
    predicted = label_probability(ranked, labels) >= 0.3
    assert (
        ranked.filter("doc_id >= 400")
        .filter(predicted != (col("quality") == 1))
        .count()
        <= 2
    )
    strengths = [row.strength for row in rank_documents(odd_rows, ranker).collect()]
    assert (
        np.isfinite(strengths).all()
        and strengths[: len(EDGE_CASE_TEXTS)] == strengths[len(EDGE_CASE_TEXTS) :]
    )


def test_pairwise_preferences_recover_quality_ranking(spark):
    rng = random.Random(2)
    texts = [
        random_line(rng, 200).replace(" ", "# ", num_symbols)
        for num_symbols in range(200)
    ]
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(500)] + [
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, enumerate(texts))
    ranked = rank_documents(
        docs,
        train_ranker(docs, spark.createDataFrame(pairs, "better long, worse long")),
    )
    assert ranked.filter("doc_id % 2 = 1").corr("doc_id", "strength") < -0.97
    assert ranked.filter(reaches_quantile(ranked, 0.25)).count() in (150, 151)


def test_all_documents_tie_and_pass_filter_without_preferences(corpus):
    ranked = rank_documents(
        corpus, train_ranker(corpus, label_preferences(corpus.filter("quality = 1")))
    )
    predictions = ranked.select(
        reaches_quantile(ranked, 0.5), label_probability(ranked, corpus.limit(0))
    )
    assert predictions.distinct().collect() == [(True, 0.5)]
