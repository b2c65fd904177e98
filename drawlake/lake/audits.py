"""Read-only audits of the data in the lake.

The ``source`` parameter accepts a ``Lake`` or a data directory containing its inventory tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    to_json,
    trim,
    when,
    zeroifnull,
)

from drawlake.functions.csvcells import header_names
from drawlake.functions.text import (
    DECIMAL_NUMBER_PATTERN,
    digest,
    flag,
    matches,
    whole_number,
)
from drawlake.functions.times import millis_between
from drawlake.lake.catalog import file_columns
from drawlake.lake.inventory import Lake, in_zone, open_lake, pivot_by_zone
from drawlake.lake.layout import PUBLISHED, STAGING, parent_folder, is_null_partition
from drawlake.sources.tables import read_table

# One bit per value type, so that the types in a column can be aggregated with a bitwise OR.
_BOOLEAN, _WHOLE, _FRACTIONAL, _TEXT = 1, 2, 4, 8


def staging_commit_audit(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Compare staged files with the commit logs and classify each object key as committed, orphan or missing."""
    lake = open_lake(spark, source)
    published_df = lake.objects.filter(col("lake_zone") == PUBLISHED)
    objects_df = lake.with_counts(lake.data_files(STAGING)).unionByName(
        published_df, allowMissingColumns=True
    )
    pivoted_df = pivot_by_zone(objects_df, "row_count")
    committed_df = lake.committed_keys.withColumn("committed", lit(True))
    is_staged = col("staging").isNotNull()
    state = (
        when(~is_staged, "missing")
        .when(col("committed"), "committed")
        .otherwise("orphan")
    )
    return (
        pivoted_df.join(committed_df, "object_key", "full")
        .filter(is_staged | col("committed"))
        .select(
            "object_key",
            state.alias("state"),
            col("staging.row_count").alias("staged_rows"),
            col("published").isNotNull().alias("is_published"),
        )
    )


def lake_zone_reconciliation(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Compare each daily partition's staged and published rows as multisets, to show what SQL users are missing."""
    lake = open_lake(spark, source)
    files_df = lake.data_files().filter(~is_null_partition(col("folder")))
    record_counts_df = (
        lake.raw_rows(files_df, files_df.select("object_id", "lake_zone", "folder"))
        .groupBy("folder", digest(to_json(array("record"))))
        .agg(
            *[
                count_if(col("lake_zone") == zone).alias(zone)
                for zone in (STAGING, PUBLISHED)
            ]
        )
    )
    matched_count = least(STAGING, PUBLISHED)
    partition_counts_df = record_counts_df.groupBy("folder").agg(
        F.sum(STAGING).alias("staging_rows"),
        F.sum(PUBLISHED).alias("published_rows"),
        F.sum(col(STAGING) - matched_count).alias("only_staging"),
        F.sum(col(PUBLISHED) - matched_count).alias("only_published"),
    )
    partitions_df = files_df.groupBy("folder", "table_name").agg(
        F.max(in_zone(STAGING, "modified_at")).alias("last_staged_at"),
        F.max(in_zone(PUBLISHED, "modified_at")).alias("last_published_at"),
    )
    return (
        partitions_df.join(partition_counts_df, "folder", "left")
        .select(
            "folder",
            "table_name",
            *partition_counts_df.columns[1:],
            "last_staged_at",
            "last_published_at"
        )
        .fillna(0)
    )


def lake_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily partition's latency from staging to publication and to SQL visibility.

    A partition is visible once it has a published file and is registered. Latencies are null while pending.
    """
    object_key = col("object_key")
    staged_at = col("staging.modified_at")
    published_at = col("published.modified_at")
    is_current = (published_at >= staged_at).eqNullSafe(True)
    publish_latency_ms = when(is_current, millis_between(staged_at, published_at))
    partitions_df = (
        pivot_by_zone(
            open_lake(spark, data_dir)
            .data_files()
            .filter(~is_null_partition(object_key))
        )
        .filter(staged_at.isNotNull())
        .groupBy(parent_folder(object_key).alias("folder"))
        .agg(
            count("*").alias("staged_files"),
            count_if(~is_current).alias("waiting_files"),
            avg(publish_latency_ms).alias("mean_publish_wait_ms"),
            F.max(publish_latency_ms).alias("max_publish_wait_ms"),
            F.min(staged_at).alias("first_staged_at"),
            F.min(published_at).alias("first_published_at"),
        )
    )
    registered_df = read_table(spark, data_dir, "catalog_partitions").select(
        "folder", "registered_at"
    )
    is_visible = (
        col("first_published_at").isNotNull() & col("registered_at").isNotNull()
    )
    visible_at = when(
        is_visible, greatest("first_staged_at", "first_published_at", "registered_at")
    )
    return partitions_df.join(registered_df, "folder", "left").withColumn(
        "visible_after_ms", millis_between(col("first_staged_at"), visible_at)
    )


def profile_columns(lake: Lake, catalog_columns_df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max lengths for each catalog column in a single pass."""
    value = col("value")
    occurrences = col("count")
    files_df = lake.data_files(PUBLISHED)
    cells_df = lake.rows(files_df, files_df.select("object_id", "table_name")).select(
        "table_name", posexplode("cells").alias("index", "value")
    )
    column_stats_df = (
        cells_df.groupBy("table_name", (col("index") + 1).alias("column_no"), "value")
        .count()
        .groupBy("table_name", "column_no")
        .agg(
            F.sum(occurrences).alias("cell_count"),
            F.sum(when(value.isNotNull(), occurrences)).alias("value_count"),
            F.sum(when(value == "null", occurrences)).alias("null_text_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )
    # Every row has at least one cell, so the highest cell count across a table's columns is its row count.
    row_count = zeroifnull(F.max("cell_count").over(Window.partitionBy("table_name")))
    return (
        file_columns(catalog_columns_df)
        .join(column_stats_df, ["table_name", "column_no"], "full")
        .withColumn("row_count", row_count)
        .filter(col("column_name").isNotNull())
        .select(
            "table_name",
            "column_no",
            "column_name",
            "row_count",
            (col("row_count") - zeroifnull("value_count")).alias("null_count"),
            zeroifnull("null_text_count").alias("null_text_count"),
            zeroifnull("distinct_count").alias("distinct_count"),
            "min_length",
            "max_length",
        )
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog column of both published tables: nulls, distinct values and lengths."""
    return profile_columns(
        open_lake(spark, data_dir), read_table(spark, data_dir, "catalog_columns")
    )


def _type_bit(value: Column) -> Column:
    numeric_bit = when(whole_number(value).isNotNull(), _WHOLE).otherwise(_FRACTIONAL)
    is_boolean = (octet_length(value) <= len("false")) & flag(value).isNotNull()
    return (
        when(matches(value, DECIMAL_NUMBER_PATTERN), numeric_bit)
        .when(is_boolean, _BOOLEAN)
        .otherwise(_TEXT)
    )


def csv_schema_inference(spark: SparkSession, source: Lake | str) -> DataFrame:
    """Infer each table's column names and types using only its published files.

    Column names come from each file's own header, so files with different schemas are still read correctly.
    """
    lake = open_lake(spark, source)
    files_df = lake.data_files(PUBLISHED)
    headers_df = lake.with_headers(files_df).withColumn(
        "layout", digest(concat_ws(",", "table_name", "header"))
    )
    columns_df = (
        headers_df.groupBy("table_name", "layout", "header")
        .agg(count("*").alias("file_count"))
        .withColumn("header", header_names(col("header")))
        .select("*", posexplode("header").alias("index", "column_name"))
        .filter("column_name != '' AND array_position(header, column_name) = index + 1")
    )
    value_stats_df = (
        lake.rows(files_df, headers_df.select("object_id", "layout"))
        .select("layout", posexplode("cells").alias("index", "cell"))
        .withColumn("value", trim("cell"))
        .filter(col("value") != "")
        .groupBy("layout", "index")
        .agg(
            count("*").alias("value_count"),
            bit_or(_type_bit(col("value"))).alias("kinds"),
        )
    )
    type_mask = bit_or("kinds")
    inferred_type = (
        when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _WHOLE, "bigint")
        .when(type_mask.isin(_FRACTIONAL, _FRACTIONAL | _WHOLE), "double")
        .otherwise("string")
    )
    return (
        columns_df.join(value_stats_df, ["layout", "index"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            (F.min("index") + 1).alias("first_position"),
            F.sum("file_count").alias("file_count"),
            zeroifnull(F.sum("value_count")).alias("value_count"),
        )
    )
