"""Queries that run the operators on the corpus tables in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, avg, col, crc32, zeroifnull

from drawlake.llm.jaccard import jaccard_join
from drawlake.llm.language import identify_languages, train_language_model
from drawlake.llm.line_chunks import remove_repeated_chunks
from drawlake.llm.mixing import cyclic_weights, plan_mix, word_count
from drawlake.llm.pieces import PieceModel
from drawlake.llm.quality_ranking import (
    label_preferences,
    label_probability,
    rank_documents,
    reaches_quantile,
    train_ranker,
)
from drawlake.llm.quality_rules import (
    BASE_COUNTS,
    calibrate_threshold,
    fit_forest,
    passes_quality_filter,
    score_anomalies,
)
from drawlake.llm.tables import quality_labels, read_corpus, with_struct_fields
from drawlake.storage import materialize


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, anomaly score and ``kept`` flag."""
    docs = read_corpus(spark, data_dir)
    scored = score_anomalies(docs, fit_forest(docs)).select(
        "doc_id", *BASE_COUNTS, "base_failed", "anomaly_score"
    )
    scored = materialize(scored, "anomaly-scores")
    passes_filter = passes_quality_filter(
        calibrate_threshold(scored, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_filter.alias("kept"),
        "anomaly_score"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Predict each document's probability of high quality, excluding the ``held_out`` fold (20%) from training.

    ``above_quantile`` is false for the bottom fraction of the corpus, sized by the low-quality rate in the training labels.
    """
    docs = read_corpus(spark, data_dir)
    labels = quality_labels(
        read_corpus(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    labels = materialize(labels, "training-labels")
    ranker = train_ranker(docs, label_preferences(labels))
    ranked = materialize(
        rank_documents(docs, ranker).select("doc_id", "strength"), "strengths"
    )
    score = label_probability(ranked, labels)
    low_quality_fraction = (
        labels.select(avg((col("quality") <= 0).cast("int"))).first()[0] or 0.0
    )
    return ranked.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        score.alias("score"),
        (score >= min_score).cast("int").alias("predicted"),
        "strength",
        reaches_quantile(ranked, low_quality_fraction).alias("above_quantile"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = with_struct_fields(
        read_corpus(spark, data_dir), PieceModel.load(model_path).encode_checked("text")
    )
    n_tokens = zeroifnull(array_size("token_ids")).cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(
        docs.select("doc_id", "source", word_count().alias("size")),
        cyclic_weights(docs),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (one third) from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )
