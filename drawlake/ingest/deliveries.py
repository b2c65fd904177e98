"""Ingest entries and requests that are delivered as files rather than through a stream."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from drawlake.feeds.export import parse_item
from drawlake.ingest.changes import BATCH_INTERVAL, FLAT_ATTRIBUTES, flatten_image
from drawlake.operators.flatten import flatten
from drawlake.sinks.partitioned import daily_partition_stream_writer
from drawlake.sources.files import read_csv_table
from drawlake.sources.tables import read_table, stream_table
from drawlake.storage import scratch_folder
from drawlake.streaming.job import start_query


def flatten_items(lines_df: DataFrame) -> DataFrame:
    """Replace the untagged JSON in ``item_json`` with flat entry columns. Supports streaming."""
    parsed_df = lines_df.withColumn(
        "image", parse_item(col("item_json"), FLAT_ATTRIBUTES)
    )
    return flatten_image(parsed_df.drop("item_json"))


def ingest_deliveries(
    lines_df: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that appends delivered entries to ``output``, partitioned by creation date."""
    return start_query(
        daily_partition_stream_writer(flatten_items(lines_df), output),
        checkpoint_dir,
        interval,
    )


def file_delivery_ingest_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest new export files and return all rows in the output directory."""
    work_dir = work_dir or scratch_folder(spark, "deliveries")
    output = posixpath.join(work_dir, "delivered-entries")
    lines_df = stream_table(spark, data_dir, "entry_export").select(
        "line_id", "item_json"
    )
    checkpoint_dir = posixpath.join(work_dir, "ingest-deliveries", "checkpoint")
    ingest_deliveries(
        lines_df, output, checkpoint_dir, interval=None
    ).awaitTermination()
    return read_csv_table(spark, output, flatten_items(lines_df).schema)


def flatten_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested request documents into scalar columns, with one row per combination of array elements."""
    return flatten(read_table(spark, data_dir, "request_documents"))
