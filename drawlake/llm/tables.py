"""Corpus table schemas and helpers for keying, extending and sampling rows."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return the minimum ``quality`` per ``doc_id``, ignoring rows where either is null."""
    return (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id``, nulls last.

    The key includes a text hash to distinguish different texts with the same ID.
    Rows with the same ID and text are treated as one document.
    """
    # Cast to the type the key has after being written and read back, to avoid an extra shuffle in joins.
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    return key.cast("struct<unnamed: boolean, doc_id: bigint, content: bigint>")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **added: Column) -> DataFrame:
    """Unpack the struct built by `pack_row` and append ``added``, replacing columns of the same name."""
    names = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    # Compute the new columns in a separate projection first, so unpacked columns cannot shadow their inputs.
    rows = rows.select(
        "row",
        struct(*[column.alias(name) for name, column in added.items()]).alias("added"),
    )
    return rows.select(
        *[rows["row"].getField(name).alias(name) for name in names], "added.*"
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = rows.select(pack_row(), struct_col.alias("fields"))
    return unpack_row(
        packed,
        **{
            name: col("fields")[name] for name in packed.schema["fields"].dataType.names
        },
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of at most ``limit`` distinct rows for model fitting.

    Filtering first limits the shuffle to about ``2 * limit`` rows, regardless of the partition count.
    Duplicates are sampled together and then deduplicated, so they cannot dominate the sample.
    """
    fraction = 2 * limit / max(rows.count(), 1)
    sample_key = uniform_draw(seed, struct(*rows.columns))
    return (
        rows.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)
    )
