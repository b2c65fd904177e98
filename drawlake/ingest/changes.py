"""Ingest CDC records into ``launch_entries``: one flat row per record, partitioned by entry creation date.

The table is append-only, so an update adds a new row. A delete has no new image and therefore
no creation date; like a malformed record, it goes to the null partition.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from drawlake.feeds.attributes import (
    SCALAR_TYPE_TAGS,
    SHIPPING_SCHEMA,
    VALIDATION_SUMMARY_SCHEMA,
)
from drawlake.feeds.changes import effective_image, parse_records
from drawlake.functions.documents import parse_object
from drawlake.functions.text import delete_characters
from drawlake.functions.times import (
    DATE_PARTS,
    to_local_date,
    date_parts,
    from_epoch_millis,
)
from drawlake.lake.layout import DOCUMENT_COLUMNS, ENVELOPE_COLUMNS, LAUNCH_ENTRIES
from drawlake.sinks.partitioned import daily_partition_stream_writer
from drawlake.sources.files import read_csv_table, read_lines
from drawlake.sources.tables import stream_table
from drawlake.storage import scratch_folder
from drawlake.streaming.job import start_query

BATCH_INTERVAL = "30 seconds"

FLAT_ATTRIBUTES = (*SCALAR_TYPE_TAGS, "validationSummary", "shipping")
FLAT_COLUMNS = (*SCALAR_TYPE_TAGS, *DOCUMENT_COLUMNS, *DATE_PARTS, *ENVELOPE_COLUMNS)


def creation_date(image: Column, zone: str = "UTC") -> Column:
    """Derive the partition date from an image's ``creationTimestamp``."""
    return to_local_date(from_epoch_millis(image["creationTimestamp"]), zone)


def envelope_columns(*names: str) -> list[Column]:
    """Return the named envelope columns (all by default) of a parsed record, aliased to the table's column names."""
    return [
        col(ENVELOPE_COLUMNS[name]).alias(name) for name in names or ENVELOPE_COLUMNS
    ]


def flatten_image(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Flatten the ``image`` struct of attribute values into the table's entry and partition columns."""
    parsed_df = df.withColumns(
        {
            "validationSummary": parse_object(
                col("image.validationSummary"), VALIDATION_SUMMARY_SCHEMA
            ),
            "shipping": parse_object(col("image.shipping"), SHIPPING_SCHEMA),
            "created_on": creation_date(col("image"), zone),
        }
    )
    image_index = df.columns.index("image")
    return parsed_df.select(
        *df.columns[:image_index],
        *[f"image.{name}" for name in SCALAR_TYPE_TAGS],
        *[col(path).alias(name) for name, path in DOCUMENT_COLUMNS.items()],
        *date_parts(col("created_on")),
        *df.columns[image_index + 1 :],
    )


def flatten_changes(
    records: DataFrame, keep_deletes: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Flatten each CDC record in the ``data`` column to one row, even if malformed. Supports streaming.

    With ``keep_deletes``, deletes are populated from their old image and so go to a date partition.
    """
    parsed_df = parse_records(
        records.select("data"), FLAT_ATTRIBUTES, FLAT_ATTRIBUTES if keep_deletes else ()
    )
    image = effective_image() if keep_deletes else col("new")
    return flatten_image(
        parsed_df.select(image.alias("image"), *envelope_columns()), zone
    )


def ingest_changes(
    records: DataFrame,
    job_name: str,
    temp_dir: str,
    output_dir: str,
    interval: str | None = BATCH_INTERVAL,
    keep_deletes: bool = False,
) -> StreamingQuery:
    """Start a streaming query that appends CDC records to the staging zone at ``output_dir``.

    The checkpoint path is built from ``temp_dir`` and ``job_name``; restarting with the same values
    resumes without data loss or duplicates. If ``interval`` is None, the query stops once caught up.
    """
    for name, value in {
        "job_name": job_name,
        "temp_dir": temp_dir,
        "output_dir": output_dir,
    }.items():
        if not value:
            raise ValueError(f"{name} is required")
    writer = daily_partition_stream_writer(
        flatten_changes(records, keep_deletes), LAUNCH_ENTRIES.location(output_dir)
    )
    return start_query(
        writer, posixpath.join(temp_dir, job_name, "checkpoint"), interval
    )


def stage_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> str:
    """Ingest all available CDC records and return the staging directory."""
    work_dir = work_dir or scratch_folder(spark, "changes")
    staging_dir = posixpath.join(work_dir, "staging")
    records_df = stream_table(spark, data_dir, "entry_changes")
    ingest_changes(
        records_df, "ingest-changes", work_dir, staging_dir, interval=None
    ).awaitTermination()
    return staging_dir


def read_staged_changes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the committed ``launch_entries`` rows from a staging zone."""
    staged_df = read_csv_table(
        spark, LAUNCH_ENTRIES.location(staging_dir), LAUNCH_ENTRIES.schema
    )
    return staged_df.select(*FLAT_COLUMNS)


def cdc_ingest_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the CDC records into the staging zone and return all staged rows."""
    return read_staged_changes(spark, stage_changes(spark, data_dir, work_dir))


def staged_rows_per_entry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the CDC records into staging and count the rows per item key and event name."""
    staged_df = cdc_ingest_stream(spark, data_dir, work_dir)
    return staged_df.groupBy("db_item_key", "metadata_eventName").agg(
        count("*").alias("row_count")
    )


def archive_changes(records: DataFrame, path: str) -> None:
    """Append CDC payloads to a text archive, one per line, for later replay."""
    payloads_df = records.filter(col("data").isNotNull())
    payloads_df.select(
        delete_characters(col("data").cast("string"), "\r\n")
    ).write.mode("append").text(path)


def replay_changes(
    spark: SparkSession, path: str, keep_deletes: bool = False
) -> DataFrame:
    """Flatten a text archive in batch mode, using the same transformation as the streaming job."""
    return flatten_changes(read_lines(spark, path, "data"), keep_deletes)
