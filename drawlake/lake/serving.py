"""Serve raw feeds as SQL tables: stage, publish, create tables, discover partitions and query."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from drawlake.functions.times import DATE_PARTS
from drawlake.ingest.changes import read_staged_changes, stage_changes
from drawlake.ingest.firewall import stage_log
from drawlake.lake.catalog import LakeCatalog
from drawlake.lake.layout import LAUNCH_ENTRIES, TABLES, WAF_ENTRIES, LakeTable
from drawlake.lake.publish import sync_folders
from drawlake.storage import scratch_folder


def serve(
    spark: SparkSession,
    table: LakeTable,
    staging_dir: str,
    published_dir: str,
    database: str | None = None,
) -> str:
    """Publish committed staging files, register the table and its partitions, and return its name. Idempotent."""
    sync_folders(spark, staging_dir, published_dir, committed_only=True)
    catalog = LakeCatalog(spark, published_dir, database)
    catalog.declare(table)
    catalog.discover(table)
    return catalog.name(table)


def serve_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> str:
    """Stage and serve the stored change stream, and return the name of its SQL table."""
    work_dir = work_dir or scratch_folder(spark, "lake")
    staging_dir = stage_changes(spark, data_dir, work_dir)
    return serve(
        spark, LAUNCH_ENTRIES, staging_dir, posixpath.join(work_dir, "published")
    )


def serve_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """Stage and serve the stored firewall log, and return the name of its SQL table."""
    work_dir = work_dir or scratch_folder(spark, "lake")
    staging_dir = stage_log(spark, data_dir, work_dir)
    return serve(spark, WAF_ENTRIES, staging_dir, posixpath.join(work_dir, "published"))


def refresh_lake(
    spark: SparkSession, data_dir: str, work_dir: str, discover: bool = True
) -> LakeCatalog:
    """Incrementally stage and publish both feeds to the lake in ``work_dir``, and return the catalog.

    If ``discover`` is false, queries see new rows in registered date partitions, but no new partitions.
    """
    stage_changes(spark, data_dir, work_dir)
    staging_dir = stage_log(spark, data_dir, work_dir)
    published_dir = posixpath.join(work_dir, "published")
    sync_folders(spark, staging_dir, published_dir, committed_only=True)
    catalog = LakeCatalog(spark, published_dir)
    for table in TABLES.values():
        catalog.declare(table)
        if discover:
            catalog.discover(table)
        spark.catalog.refreshTable(catalog.name(table))
    return catalog


def visible_rows(catalog: LakeCatalog) -> DataFrame:
    """Count the queryable rows per table and registered date partition."""
    count_dfs = [
        catalog.spark.table(catalog.name(table))
        .groupBy(lit(name).alias("table_name"), *DATE_PARTS)
        .agg(count("*").alias("row_count"))
        for name, table in TABLES.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def entries_lake_to_sql(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the change records into the lake, then count published changes per day and status."""
    return spark.sql(
        """
        SELECT year, month, day, status, count(*) AS row_count, count(DISTINCT db_item_key) AS entry_count
        FROM IDENTIFIER(:table)
        GROUP BY ALL
        """,
        {"table": serve_changes(spark, data_dir, work_dir)},
    )


def requests_lake_to_sql(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the firewall log into the lake, then count published rows per day and HTTP status."""
    return spark.sql(
        """
        SELECT year, month, day, status, count(*) AS row_count, count(DISTINCT request_traceid) AS trace_count
        FROM IDENTIFIER(:table)
        GROUP BY ALL
        """,
        {"table": serve_log(spark, data_dir, work_dir)},
    )


def served_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the firewall log into the lake and return its external table."""
    return spark.table(serve_log(spark, data_dir, work_dir))


def unpublished_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the change records into the lake, then count staged and published rows per event type.

    The difference is the null partition: deletes, malformed records and those without a creation time.
    """
    work_dir = work_dir or scratch_folder(spark, "lake")
    staging_dir = stage_changes(spark, data_dir, work_dir)
    published_df = spark.table(
        serve(spark, LAUNCH_ENTRIES, staging_dir, posixpath.join(work_dir, "published"))
    )
    staged_df = read_staged_changes(spark, staging_dir)
    return (
        staged_df.withColumn("is_staged", lit(True))
        .unionByName(published_df.withColumn("is_staged", lit(False)))
        .groupBy(col("metadata_eventName").alias("event_name"))
        .agg(
            count_if("is_staged").alias("staged_rows"),
            count_if(~col("is_staged")).alias("published_rows"),
        )
    )
