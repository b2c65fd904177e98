"""Batch and streaming readers for text, JSON and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drawlake.dialects import LAKE_CSV, CsvDialect
from drawlake.operators.inference import load_inferred
from drawlake.operators.projection import quoted


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read text files as one raw record per line."""
    return spark.read.text(path).toDF(column)


def stream_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Stream lines from text files as they arrive in a directory, processing each file once."""
    return spark.readStream.text(path).toDF(column)


def read_json_inferred(spark: SparkSession, *paths: str) -> DataFrame:
    """Read JSON Lines files or directories, inferring one nested schema across all of them.

    Lines that are not valid JSON objects are skipped. Keys may differ only in case; to reference such
    columns, set ``spark.sql.caseSensitive``.
    """
    return load_inferred(
        spark.read.text(list(paths), recursiveFileLookup=True), "value"
    )


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect = LAKE_CSV
) -> DataFrame:
    """Read CSV files by column position, skipping headers, and return the columns in schema order.

    Partition columns are read from directory names, preserving leading zeros. When ``path`` is the
    root of a streaming sink, only committed files are read.
    """
    df = spark.read.schema(schema).options(**dialect.read_options).csv(path)
    return df.selectExpr(*map(quoted, schema.names))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from their shared header and inferring types from trimmed values."""
    return spark.read.options(**LAKE_CSV.read_options).csv(
        path,
        inferSchema=True,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
