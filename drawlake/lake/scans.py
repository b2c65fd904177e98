"""Queries over the published CSV files.

Each query takes a ``Lake`` or the path of a data folder containing its inventory tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from drawlake.functions.text import DECIMAL_NUMBER_PATTERN, matches
from drawlake.functions.times import from_epoch_millis
from drawlake.lake.catalog import declared_tables
from drawlake.lake.inventory import Lake, open_lake
from drawlake.lake.layout import (
    LAUNCH_ENTRIES,
    PUBLISHED,
    WAF_ENTRIES,
    partition_date,
    partition_values,
)
from drawlake.sources.tables import read_table

AMOUNT_COLUMNS = {
    "items_total": "totals_items_total",
    "taxes_total": "totals_taxes_total",
    "fulfillment_total": "totals_fulfillment_total",
}


def entries_table_scan(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Read all published ``launch_entries`` rows as SQL users see them, resolving declared columns by position.

    The schema comes from ``catalog_columns`` for a data folder, and otherwise defaults to the ingest job's.
    """
    lake = open_lake(spark, source)
    catalog_tables = (
        []
        if lake is source
        else declared_tables(read_table(spark, source, "catalog_columns"))
    )
    table = next(
        (table for table in catalog_tables if table.name == LAUNCH_ENTRIES.name),
        LAUNCH_ENTRIES,
    )
    rows = lake.by_position(lake.data_files(PUBLISHED, table), table)
    return (
        rows.toDF(*map(str.lower, rows.columns))
        .select("*", *partition_values(col("folder")))
        .drop("folder")
    )


def requests_table_scan(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Read all published ``waf_entries`` rows as SQL users see them: string columns resolved by position."""
    lake = open_lake(spark, source)
    rows = lake.by_position(lake.data_files(PUBLISHED, WAF_ENTRIES), WAF_ENTRIES)
    return rows.select("*", *partition_values(col("folder"))).drop("folder")


def lake_day_range_query(
    spark: SparkSession,
    source: Lake | str,
    first_day: date = date(2024, 11, 28),
    last_day: date = date(2024, 12, 3),
) -> DataFrame:
    """Count entries by launch and latest status, pruning partitions outside the inclusive date range."""
    lake = open_lake(spark, source)
    all_files = lake.data_files(PUBLISHED, LAUNCH_ENTRIES).select(
        "*", *partition_values(col("folder"))
    )
    files_in_range = all_files.filter(partition_date().between(first_day, last_day))
    tie_breakers = ["metadata_eventName", "metadata_eventId", "status", "launchId"]
    latest_entries = (
        lake.by_position(
            files_in_range,
            LAUNCH_ENTRIES,
            ["db_item_key", "db_item_creationDateTime", *tie_breakers],
        )
        .withColumn("changed_at", from_epoch_millis(col("db_item_creationDateTime")))
        .dropna(subset=["db_item_key", "changed_at"])
        .groupBy("db_item_key")
        .agg(
            F.max(struct("changed_at", *tie_breakers)).alias("latest"),
            count("*").alias("row_count"),
        )
    )
    return latest_entries.groupBy(
        col("latest.launchId").alias("launch_id"), "latest.status"
    ).agg(count("*").alias("entry_count"), F.sum("row_count").alias("row_count"))


def _parse_money(cell: Column) -> Column:
    """Parse an amount as ``decimal(18,2)``, or null if invalid. Doubles may use scientific notation."""
    return when(matches(cell, DECIMAL_NUMBER_PATTERN), cell.try_cast("decimal(18,2)"))


def request_totals_by_launch(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Sum submitted amounts by launch and currency after deduplicating requests.

    ``waf_entries`` repeats a request's amounts on each of its invoices, so a plain sum would overcount.
    """
    lake = open_lake(spark, source)
    files = lake.data_files(PUBLISHED, WAF_ENTRIES)
    requests = (
        lake.by_header(
            files,
            WAF_ENTRIES,
            ["request_traceid", "launchId", "currency", *AMOUNT_COLUMNS.values()],
        )
        .filter(col("request_traceid").isNotNull())
        .groupBy(
            "request_traceid",
            col("launchId").alias("launch_id"),
            "currency",
            *[
                _parse_money(col(source_column)).alias(name)
                for name, source_column in AMOUNT_COLUMNS.items()
            ],
        )
        .agg(count("*").alias("row_count"))
    )
    return requests.groupBy("launch_id", "currency").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("request_count"),
        *[F.sum(name).alias(name) for name in AMOUNT_COLUMNS],
    )
