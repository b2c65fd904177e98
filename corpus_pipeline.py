"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
the ``documents`` schema. Stages that send text to Python workers cap the session's Arrow batch size.
Because evaluation is lazy, they leave that limit set; `run` restores the original value at the end.
"""

import posixpath
import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, zeroifnull

from drawlake.llm.arrays import BATCH_BYTES_CONFIG_KEY, get_batch_limit
from drawlake.llm.jaccard import drop_near_duplicates
from drawlake.llm.language import identify_languages, train_language_model
from drawlake.llm.line_chunks import remove_repeated_chunks
from drawlake.llm.mixing import cyclic_weights, mix_sources
from drawlake.llm.pieces import PieceModel
from drawlake.llm.tables import read_corpus
from drawlake.session import create_session, session_settings
from drawlake.storage import glob_paths, scratch_folder, write_parquet_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are rejected. If no document has a label, all are rejected.
    """
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, get_batch_limit(spark))
    return (
        identify_languages(docs, train_language_model(docs))
        .filter(~col("rejected"))
        .select(*COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words are dropped. Documents that were already null or blank are kept unchanged.
    """
    deduped_df = remove_repeated_chunks(docs.select(*COLUMNS)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return deduped_df.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    ).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts never match."""
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, get_batch_limit(spark))
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that word counts per source follow cyclic weights 1, 2, 3.

    The total word count is preserved. Null counts as a separate source, and a null text has zero words.
    """
    return mix_sources(docs.select(*COLUMNS), cyclic_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, replacing it with ``token_ids`` and ``n_tokens``. Null text gives null ids and 0 tokens."""
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, get_batch_limit(spark))
    encoded_df = docs.select(
        "doc_id", "lang", "source", PieceModel.load().encode("text").alias("token_ids")
    )
    return encoded_df.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("bigint")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under ``work_dir``.

    ``work_dir`` defaults to a new directory in shared scratch space. Pass the directory of an earlier run on
    the same documents to resume it: completed stages are skipped and partial output is ignored.
    """
    work_dir = work_dir or scratch_folder(spark, "pipeline")
    docs = read_corpus(spark, sf_dir)
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: get_batch_limit(spark)}):
        for name, stage in STAGES:
            if success_markers := glob_paths(spark, work_dir, f"{name}-*/_SUCCESS"):
                docs = spark.read.parquet(posixpath.dirname(min(success_markers)))
            else:
                docs = write_parquet_table(
                    stage(spark, docs, sf_dir),
                    posixpath.join(work_dir, f"{name}-{uuid.uuid4().hex}"),
                )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data_dir, args.work_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
