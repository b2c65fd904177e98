"""Intermediate results of each ingestion step, for debugging unexpected values in the lake.

Rows keep their sequence number or log offset where the step preserves it, so a record can be traced across steps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, when

from drawlake.feeds.attributes import (
    SCALAR_TYPE_TAGS,
    SHIPPING_SCHEMA,
    VALIDATION_SUMMARY_SCHEMA,
)
from drawlake.feeds.changes import ENVELOPE_SCHEMA, parse_records
from drawlake.feeds.firewall import (
    ACCOUNT_HEADER,
    DEVICE_KEY,
    LOG_KEYS,
    filter_entry_lines,
    log_fields,
    with_line,
)
from drawlake.functions.documents import parse_object
from drawlake.functions.text import decode_utf8
from drawlake.functions.times import date_parts, from_epoch_millis, written_date
from drawlake.ingest.changes import (
    FLAT_ATTRIBUTES,
    creation_date,
    envelope_columns,
    flatten_changes,
    flatten_image,
)
from drawlake.ingest.firewall import parse_entry_lines
from drawlake.lake.layout import DOCUMENT_COLUMNS, partition_folder
from drawlake.operators.flatten import flatten
from drawlake.operators.projection import quoted
from drawlake.sources.tables import read_table

LOG_POSITION = ("log_partition", "log_offset")


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each CDC record's payload as UTF-8."""
    records_df = read_table(spark, data_dir, "entry_changes")
    return records_df.select(
        "sequence_number", decode_utf8(col("data")).alias("payload")
    )


def parse_cdc_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CDC envelope fields that the lake omits, and flag which images each record has."""
    envelope = parse_object(col("data").cast("string"), ENVELOPE_SCHEMA)
    return (
        read_table(spark, data_dir, "entry_changes")
        .withColumn("envelope", envelope)
        .select(
            "sequence_number",
            *[
                f"envelope.{name}"
                for name in ("awsRegion", "eventSource", "recordFormat", "userIdentity")
            ],
            "envelope.dynamodb.SizeBytes",
            col("envelope.dynamodb.NewImage").isNotNull().alias("has_new_image"),
            col("envelope.dynamodb.OldImage").isNotNull().alias("has_old_image"),
        )
    )


def cdc_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each CDC record's event ID, event name, table, change time and key."""
    return parse_records(read_table(spark, data_dir, "entry_changes")).select(
        "sequence_number", *envelope_columns()
    )


def cdc_unwrap_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap the scalar attributes of each new image from their DynamoDB type tags."""
    return parse_records(
        read_table(spark, data_dir, "entry_changes"), SCALAR_TYPE_TAGS
    ).select("sequence_number", "new.*")


def parse_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the shipping and validation documents in each new image can be parsed; null if absent."""
    schemas = {
        "shipping": SHIPPING_SCHEMA,
        "validationSummary": VALIDATION_SUMMARY_SCHEMA,
    }
    new_image = col("new")
    return parse_records(read_table(spark, data_dir, "entry_changes"), schemas).select(
        "sequence_number",
        *[
            when(
                new_image[name].isNotNull(),
                parse_object(new_image[name], schema).isNotNull(),
            ).alias(f"{name}_parsed")
            for name, schema in schemas.items()
        ],
    )


def project_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the leaf fields that the lake stores from each CDC record's embedded documents."""
    records_df = parse_records(
        read_table(spark, data_dir, "entry_changes"), FLAT_ATTRIBUTES
    )
    flat_df = flatten_image(
        records_df.select("sequence_number", col("new").alias("image"))
    )
    return flat_df.select("sequence_number", *DOCUMENT_COLUMNS)


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CDC record's creation and change times to timestamps; invalid epoch values become null."""
    return parse_records(
        read_table(spark, data_dir, "entry_changes"), ["creationTimestamp"]
    ).select(
        "sequence_number",
        from_epoch_millis(col("new.creationTimestamp")).alias("created_at"),
        from_epoch_millis(col("change_time")).alias("changed_at"),
    )


def date_parts_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the partition columns from each CDC record's creation timestamp."""
    records_df = parse_records(
        read_table(spark, data_dir, "entry_changes"), ["creationTimestamp"]
    )
    return records_df.select("sequence_number", *date_parts(creation_date(col("new"))))


def partition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CDC records per zero-padded partition path."""
    date_parts_df = date_parts_from_epoch(spark, data_dir)
    return date_parts_df.groupBy(partition_folder().alias("folder")).agg(
        count("*").alias("record_count")
    )


def project_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ``launch_entries`` rows, before the CSV format trims whitespace."""
    return flatten_changes(read_table(spark, data_dir, "entry_changes"))


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log record to a single line, removing line feeds and tabs."""
    lines_df = with_line(read_table(spark, data_dir, "firewall_log"))
    return lines_df.select(*LOG_POSITION, decode_utf8(col("line")).alias("line"))


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared fields of each log record with the lake's default extractor."""
    lines_df = with_line(read_table(spark, data_dir, "firewall_log"))
    return lines_df.withColumns(log_fields()).select(*LOG_POSITION, *LOG_KEYS)


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to POST requests to the entries endpoint, the only records that the lake stores."""
    fields = log_fields(["request_traceid", "request_method", "request_path"])
    return (
        filter_entry_lines(read_table(spark, data_dir, "firewall_log"))
        .withColumns(fields)
        .select(*LOG_POSITION, *fields)
    )


def project_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry request's log fields and delivery metadata, dropping the raw payload."""
    return (
        filter_entry_lines(read_table(spark, data_dir, "firewall_log"))
        .withColumns(log_fields())
        .drop("value", "line")
    )


def parse_request_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry request's three JSON fields. A malformed field does not affect the other two."""
    return parse_entry_lines(read_table(spark, data_dir, "firewall_log")).select(
        "request_traceid",
        "launchId",
        col("totals.items.total").alias("items_total"),
        array_size("invoiceInfo").alias("invoice_count"),
        col(DEVICE_KEY).alias("device"),
        col(quoted(ACCOUNT_HEADER)).alias("account_id"),
    )


def project_struct_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the entry request columns that need no flattening: top-level string fields and raw log fields."""
    parsed_df = parse_entry_lines(read_table(spark, data_dir, "firewall_log"))
    return parsed_df.select(
        *[quoted(name) for name, data_type in parsed_df.dtypes if data_type == "string"]
    )


def flatten_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened ``waf_entries`` rows with numeric types intact, before partitioning."""
    return flatten(parse_entry_lines(read_table(spark, data_dir, "firewall_log")))


def date_parts_from_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry request's time field and the partition columns derived from it."""
    lines_df = filter_entry_lines(
        read_table(spark, data_dir, "firewall_log")
    ).withColumns(log_fields(["time"]))
    return lines_df.select(
        *LOG_POSITION, "time", *date_parts(written_date(col("time")))
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each request document's shipping struct into columns."""
    return flatten(
        read_table(spark, data_dir, "request_documents").select(
            "document_id", "shipping"
        )
    )


def explode_array_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request document's proxy hops into rows, keeping one row for documents with no hops."""
    return flatten(
        read_table(spark, data_dir, "request_documents").select(
            "document_id", "forwardedfor"
        )
    )
