"""Tests for language identification on held-out texts in synthetic languages."""

import random

import pytest
from pyspark.sql.functions import count_if, expr, lit

from drawlake.llm.language import UNDETERMINED, identify_languages, train_language_model
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, random_line


def corpus(spark, seed, counts, num_words):
    rng = random.Random(seed)
    languages = [
        language for language, count in zip(SYLLABLES, counts) for _ in range(count)
    ]
    return documents(
        spark,
        [
            (n, random_line(rng, num_words, language), language)
            for n, language in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = documents(
        spark, [(1, None, "north"), (2, "123", "digits"), (3, "unlabelled", None)]
    )
    return train_language_model(
        corpus(spark, 1, (900, 60, 30), 80).union(invalid_docs),
        passages_per_language=100,
    )


def test_identifies_held_out_texts_including_rare_languages(spark, model):
    predictions = identify_languages(corpus(spark, 2, (100, 100, 100), 8), model)
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (
        predictions.filter(
            "lang_pred != lang OR rejected OR score NOT BETWEEN 0.9 AND 1"
        ).count()
        == 0
    )


def test_rejects_unknown_script_and_scores_full_text(spark, model):
    rng = random.Random(3)
    texts = [
        "это совсем другой язык " * 9,
        random_line(rng, 2000) + " " + random_line(rng, 20_000, "south").upper(),
    ]
    unknown_script, mixed_language = identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert unknown_script.rejected and unknown_script.lang_pred in SYLLABLES
    assert (mixed_language.lang_pred, mixed_language.rejected) == ("south", False)


def test_rejects_indistinguishable_languages(spark):
    def split_north_label(docs):
        return docs.withColumn(
            "lang", expr("if(lang = 'north' AND doc_id % 2 = 0, 'twin', lang)")
        )

    model = train_language_model(split_north_label(corpus(spark, 4, (400, 200), 80)))
    predictions = identify_languages(corpus(spark, 5, (100, 100), 30), model)
    rejected_counts = dict(
        predictions.groupBy("lang").agg(count_if("rejected")).collect()
    )
    assert rejected_counts["north"] >= 90 and rejected_counts["south"] == 0


def test_label_noise_does_not_cause_rejection_of_clean_texts(spark):
    docs = corpus(spark, 6, (300, 300, 300), 80)
    noisy = docs.withColumn(
        "lang", expr("if(doc_id % 8 = 0, if(lang = 'east', 'north', 'east'), lang)")
    )
    assert (
        identify_languages(docs, train_language_model(noisy))
        .filter("rejected OR lang_pred != lang")
        .count()
        == 0
    )


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "score", lit("own")
    )
    rows = (
        identify_languages(docs, model)
        .select("lang_pred", "score", "rejected")
        .collect()
    )
    assert rows[:4] == [(UNDETERMINED, 0, True)] * 4 and all(
        row.lang_pred in SYLLABLES for row in rows[4:7]
    )
    assert rows[:7] == rows[7:]
    assert identify_languages(docs.limit(0), model).isEmpty()
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {UNDETERMINED}
