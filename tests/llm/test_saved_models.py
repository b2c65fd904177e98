"""Tests that models give the same results after being saved and loaded."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, format_string

from drawlake.llm.language import identify_languages, train_language_model
from drawlake.llm.main_text import TreeModel, extract_main_text, train_tree_model
from drawlake.llm.quality_ranking import Ranker, rank_documents, train_ranker
from drawlake.llm.quality_rules import fit_forest, score_anomalies
from drawlake.llm.saved_models import load_model, save_model
from drawlake.llm.secret_scan import SecretForest
from tests.comparison import collect_sorted
from tests.llm.samples import SYLLABLES, documents, random_line

OPERATORS = {
    "language": (
        lambda docs: train_language_model(docs, steps_per_language=10),
        identify_languages,
    ),
    "main text": (lambda docs: train_tree_model(docs, steps=10), extract_main_text),
    "ranking": (
        lambda docs: train_ranker(
            docs, docs.selectExpr("doc_id better", "doc_id + 1 worse")
        ),
        rank_documents,
    ),
    "rules": (fit_forest, score_anomalies),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_line(rng, 30 + doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    html = format_string("<nav>Start</nav><article><p>%s</p></article>", "text")
    return (
        documents(spark, rows)
        .coalesce(1)
        .withColumns({"html": html, "main_text": col("text")})
        .cache()
    )


@pytest.mark.parametrize(("fit", "apply"), OPERATORS.values(), ids=OPERATORS)
def test_loaded_model_predictions_match_fitted_model(spark, docs, tmp_path, fit, apply):
    model, path = fit(docs), str(tmp_path / "model")
    save_model(spark, model, path)
    assert collect_sorted(
        apply(docs, load_model(spark, type(model), path))
    ) == collect_sorted(apply(docs, model))


def test_secret_forest_round_trips(spark, tmp_path):
    forest = SecretForest(("key", "word"), ("IF(f[0] <= 9.5D, 0.0D, 1.0D)",))
    path = str(tmp_path / "model")
    save_model(spark, forest, path)
    assert load_model(spark, SecretForest, path) == forest


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    model = Ranker(np.zeros((2, 2)), np.ones(3))
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no TreeModel"):
        load_model(spark, TreeModel, path)
