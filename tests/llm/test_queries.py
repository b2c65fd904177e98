"""Tests for the corpus queries and pipeline, on generated tables with added edge cases and on empty tables."""

import random
import zlib
from collections import Counter
from itertools import pairwise

import pytest
import sentencepiece

import corpus_pipeline
from drawlake.checksql import load_statement
from drawlake.llm import arrays, queries
from drawlake.llm.pieces import PieceModel
from drawlake.llm.quality_rules import BASE_COUNTS
from drawlake.llm.tables import SCHEMAS, read_corpus
from drawlake.storage import materialize
from tests.comparison import assert_matches_sql, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_line, words_of

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def corpus_dir(spark, test_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    source_dir = str(test_data / "sf0.01")
    one_line = " ".join(words_of(read_corpus(spark, source_dir).first().text))
    extra_texts = [
        *EDGE_CASE_TEXTS,
        "Unlike " + one_line[::-1],
        "Alike " + one_line[::-1],
    ]
    docs = read_corpus(spark, source_dir).union(
        documents(spark, enumerate(extra_texts, 5000)).coalesce(1)
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    read_corpus(spark, source_dir, "labels").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_quality_verdicts_match_sql_counts_and_labels(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    counts = verdicts.select("doc_id", *BASE_COUNTS, "base_failed")
    assert_matches_sql(counts, corpus_dir, load_statement("base_quality_rules"))
    labeled = verdicts.join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
    assert labeled.filter("kept != (quality = 1 AND NOT base_failed)").count() <= 4


def test_quality_scores_predict_held_out_labels(spark, corpus_dir):
    labels = read_corpus(spark, corpus_dir, "labels")
    rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    hits = [
        row.predicted == row.quality
        for row in rows
        if row.held_out and row.quality is not None
    ]
    assert sum(hits) >= 0.97 * len(hits)


def test_identifies_languages_of_held_out_documents(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).join(
        read_corpus(spark, corpus_dir), "doc_id"
    )
    hits = [
        row.lang_pred == row.lang and not row.rejected
        for row in predictions.filter("held_out").dropna().collect()
    ]
    assert sum(hits) >= 0.99 * len(hits) > 250


def test_source_mix_matches_and_meets_sql_targets(spark, corpus_dir):
    mix = queries.source_mix(spark, corpus_dir)
    assert_matches_sql(
        mix.drop("taken", "source", "copies"),
        corpus_dir,
        load_statement("source_mix_targets"),
    )
    assert all(
        abs(target - taken) <= 1
        for _, target, taken in mix.groupBy("source", "target").sum("taken").collect()
    )


def test_each_pipeline_stage_transforms_its_input(spark, corpus_dir):
    stage_dfs = [read_corpus(spark, corpus_dir).selectExpr("*", "'own' AS rejected")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes[:-1] for df in stage_dfs[1:-1])
    raw, lang_filtered, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    ids = [
        {row.doc_id for row in rows}
        for rows in (raw, lang_filtered, line_deduped, doc_deduped, mixed)
    ]
    assert all(output_ids < input_ids for input_ids, output_ids in pairwise(ids))
    assert len(lang_filtered) > 0.98 * len(raw) and not ids[1] & {
        5000,
        5001,
        5002,
        5003,
    }
    assert all(row.n_chars == len(row.text) > 0 for row in line_deduped)
    assert len({row.text for row in doc_deduped}) == len(doc_deduped) and ids[3] & {
        5007,
        5008,
    } == {5007}
    n_words = [
        sum(len(words_of(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert (
        n_words[1] == pytest.approx(n_words[0], rel=1e-3)
        and max(Counter(row.doc_id for row in mixed).values()) <= 3
    )
    decode = sentencepiece.SentencePieceProcessor(
        model_proto=PieceModel.load().serialized
    ).decode
    assert sorted((row.doc_id, decode(row.token_ids)) for row in encoded) == sorted(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize("name", ["language_id", "jaccard_join", "sentencepiece"])
def test_stages_process_all_documents_in_small_arrow_batches(
    spark, tmp_path, monkeypatch, name
):
    def check_batch_size(batch, limit):
        if batch.nbytes > 2 << 20:
            raise ValueError(f"Received {batch.nbytes} bytes at once")
        yield batch

    monkeypatch.setattr(arrays, "_slices", check_batch_size)
    session = spark.newSession()
    rng = random.Random(0)
    docs = documents(
        session, [(doc_id, random_line(rng, 1000), "north") for doc_id in range(500)]
    )
    docs = materialize(docs.coalesce(1), "documents")
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](session, docs, str(tmp_path)), name
    )
    assert sorted(row.doc_id for row in result.select("doc_id").collect()) == list(
        range(500)
    )


@pytest.mark.parametrize("own_limit", [None, "64k"])
def test_pipeline_preserves_session_arrow_batch_limit(
    spark, corpus_dir, monkeypatch, own_limit
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
        corpus_pipeline.encode_pieces(
            session, read_corpus(session, corpus_dir), corpus_dir
        )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.run(session, corpus_dir)
    assert session.conf.get(BATCH_BYTES_SETTING, None) == own_limit


def test_pipeline_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    def make_stage(id_expr):
        return lambda session, docs, data_dir: docs.selectExpr(f"{id_expr} AS doc_id")

    def run_pipeline(**id_exprs):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(expr)) for name, expr in id_exprs.items()],
        )
        return corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    with pytest.raises(Exception, match="interrupted"):
        run_pipeline(
            double="2 * doc_id",
            shift="if(doc_id < 10000, doc_id + 1, raise_error('interrupted'))",
        )
    result = run_pipeline(double="bigint(raise_error('repeated'))", shift="doc_id + 1")
    assert collect_sorted(result) == collect_sorted(
        read_corpus(spark, corpus_dir).selectExpr("2 * doc_id + 1")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.encoded_documents,
        queries.source_mix,
        queries.document_languages,
        queries.similar_documents,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert query(spark, str(tmp_path)).collect() == []
