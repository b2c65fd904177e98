"""Tests that check the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import avg, col, concat, lit

from drawlake.llm.jaccard import Banding, drop_near_duplicates, jaccard_join
from tests.comparison import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_paragraphs,
    random_line,
    words_of,
)


def five_grams(text):
    words = words_of(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    ngram_sets = list(map(five_grams, texts))
    neighbors = [
        [
            m
            for m, other in enumerate(ngram_sets)
            if m != n and ngrams and len(ngrams & other) / len(ngrams | other) >= 0.8
        ]
        for n, ngrams in enumerate(ngram_sets)
    ]
    labels, previous_labels = list(range(len(texts))), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[m] for m in [n, *neighbors[n]]) for n in range(len(texts))
        ]
    return [
        (n, len(neighbors[n]), label, labels.count(label))
        for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates around the threshold, exact duplicates, a long similarity chain and unrelated texts."""
    rng = random.Random(1)
    base_words = random_line(rng, 120).split()
    chain_words = random_line(rng, 400).split()
    variants = [
        " ".join(
            random_line(rng, 1) if rng.random() < 0.015 else word for word in base_words
        )
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts = [
        *variants,
        *variants[:1] * 60,
        *chain,
        *random_paragraphs(rng, 40, 50),
        "a b",
        "a\tb ",
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "block_ngrams", [1 << 19, 10_000], ids=["one tile per cell", "many tiles"]
)
def test_links_and_clusters_match_brute_force(spark, texts, block_ngrams):
    joined = jaccard_join(documents(spark, enumerate(texts)), block_ngrams=block_ngrams)
    assert collect_sorted(
        joined.select("doc_id", "n_links", "class_id", "class_size")
    ) == brute_force_clusters(texts)


def test_clusters_are_unchanged_without_link_counting(spark, texts):
    joined = jaccard_join(
        documents(spark, enumerate(texts)), block_ngrams=10_000, count_links=False
    )
    assert collect_sorted(joined.select("doc_id", "class_id")) == [
        (row[0], row[2]) for row in brute_force_clusters(texts)
    ]


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), lit(random_line(random.Random(3), 40)).alias("text")
    )
    joined = jaccard_join(docs.withColumn("text", concat("text", "doc_id")))
    assert joined.groupBy("class_id", "n_links").count().collect() == [
        (0, 29_999, 30_000)
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_recall_at_threshold_matches_theoretical_recall(spark):
    rng = random.Random(2)
    word_lists = [random_line(rng, 54).split() for _ in range(1500)]
    docs = documents(
        spark,
        enumerate(
            " ".join(words[:length]) for words in word_lists for length in (44, 54)
        ),
    )
    observed_recall = jaccard_join(docs, recall=0.9).agg(avg("n_links")).first()[0]
    assert observed_recall == pytest.approx(
        Banding.for_recall(0.8, 0.9, 128).recall(0.8), abs=0.025
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (None, "a b"),
            (7, "a  b"),
            (7, "a  b"),
            (7, "other"),
            (9, "a b"),
            (3, None),
            (4, None),
        ],
    )
    docs = docs.withColumns(dict.fromkeys(["document", "row", "cell"], lit("own")))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "text")) == [
        (3, None),
        (4, None),
        (7, "a  b"),
        (7, "other"),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
