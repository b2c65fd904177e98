"""Input tables, stored as Parquet files or directories named ``<table>.parquet`` in one data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "entry_changes": (
        "sequence_number bigint, shard_id string, partition_key string, arrived_at timestamp, data binary"
    ),
    "firewall_log": (
        "log_offset bigint, log_partition bigint, message_key string, arrived_at timestamp, value binary"
    ),
    "entry_export": "line_id bigint, exported_at timestamp, item_json string",
    "lake_objects": (
        "object_id bigint, lake_zone string, object_key string, size_bytes bigint, modified_at timestamp"
    ),
    "lake_records": "object_id bigint, record_no bigint, record_text string",
    "catalog_columns": (
        "table_name string, column_no bigint, column_name string, column_type string, "
        "is_partition_key boolean"
    ),
    "catalog_partitions": "folder string, table_name string, registered_at timestamp",
    "launch_calendar": "launch_id string, title string, opens_at timestamp, closes_at timestamp",
    "account_reviews": "review_id bigint, account_id string, reviewed_at timestamp, is_bot boolean",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the Parquet schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream from its earliest record; files added later are picked up."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(posixpath.join(data_dir, f"{{{table_name}.parquet}}"))
