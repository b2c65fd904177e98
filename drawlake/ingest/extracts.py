"""Extracts of the raw feeds that preserve data omitted from the lake tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_variant_get, when

from drawlake.dialects import LOSSLESS_CSV
from drawlake.feeds.attributes import SCALAR_TYPE_TAGS, SHIPPING_SCHEMA
from drawlake.feeds.changes import parse_records
from drawlake.feeds.firewall import LOG_KEYS, log_fields, with_line
from drawlake.functions.documents import parse_variant_object, json_type, parse_object
from drawlake.functions.logfields import full_value
from drawlake.functions.text import PLAIN_DECIMAL_PATTERN, matches
from drawlake.functions.times import date_parts
from drawlake.ingest.changes import creation_date, envelope_columns
from drawlake.operators.inference import describe_paths, load_inferred
from drawlake.sources.files import read_csv_table
from drawlake.sources.tables import read_table
from drawlake.storage import scratch_folder

MONEY_TYPE = "decimal(18,2)"


def cdc_old_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old image (the values before an update or delete) of each CDC record that has one."""
    records_df = parse_records(
        read_table(spark, data_dir, "entry_changes"), old=SCALAR_TYPE_TAGS
    )
    return records_df.filter(col("old").isNotNull()).select(
        "sequence_number",
        *envelope_columns(
            "metadata_eventId",
            "metadata_eventName",
            "db_item_creationDateTime",
            "db_item_key",
        ),
        "old.*",
        *date_parts(creation_date(col("old"))),
    )


def _extract_amount(totals: Column, path: str) -> Column:
    """Extract a JSON number or quoted plain decimal as ``MONEY_TYPE``, casting via string rather than double."""
    value = try_variant_get(totals, path, "variant")
    text = value.try_cast("string")
    return when(
        matches(text, PLAIN_DECIMAL_PATTERN) | (json_type(value) == "number"),
        text.try_cast(MONEY_TYPE),
    )


def cdc_totals_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the item amounts in ``totals`` as exact decimals and check that total equals price minus discount."""
    records_df = parse_records(
        read_table(spark, data_dir, "entry_changes"), ["currency", "totals"]
    )
    totals_df = records_df.filter(col("new.totals").isNotNull()).withColumn(
        "totals", parse_variant_object(col("new.totals"))
    )
    amounts_df = totals_df.select(
        "sequence_number",
        "entry_id",
        "new.currency",
        _extract_amount(col("totals"), "$.items.total").alias("items_total"),
        _extract_amount(col("totals"), "$.items.details.price").alias("items_price"),
        _extract_amount(col("totals"), "$.items.details.discount").alias(
            "items_discount"
        ),
    )
    return amounts_df.withColumn(
        "adds_up", expr("items_total = items_price - items_discount")
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the CDC records and list each path with its type and how often it is populated."""
    json_df = read_table(spark, data_dir, "entry_changes").select(
        col("data").cast("string")
    )
    return describe_paths(load_inferred(json_df, "data", keep_spelling=False))


def log_extract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all declared log fields, matching keys exactly and preserving parentheses in values."""
    lines_df = with_line(read_table(spark, data_dir, "firewall_log"))
    return lines_df.withColumns(log_fields(reading=full_value)).select(
        "log_partition", "log_offset", *LOG_KEYS
    )


def csv_lossless_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write free-text fields to CSV and read them back, preserving whitespace, empty strings and nulls."""
    attributes = [
        "userAgent",
        "geolocation",
        "waitingReason",
        "postpayRetry",
        "shipping",
    ]
    export_df = (
        parse_records(read_table(spark, data_dir, "entry_changes"), attributes)
        .withColumn("shipping", parse_object(col("new.shipping"), SHIPPING_SCHEMA))
        .select(
            "sequence_number",
            col("new.userAgent").alias("user_agent"),
            "new.geolocation",
            col("new.waitingReason").alias("waiting_reason"),
            col("new.postpayRetry").alias("postpay_retry"),
            col("new.shipping").alias("shipping_json"),
            col("shipping.recipient.firstName").alias("first_name"),
            col("shipping.recipient.phoneNumber").alias("phone_number"),
            "shipping.address.address1",
        )
    )
    output = output or scratch_folder(spark, "lossless")
    export_df.write.options(**LOSSLESS_CSV.write_options).csv(output)
    return read_csv_table(spark, output, export_df.schema, LOSSLESS_CSV)
