"""Sync staged files to the published zone, which SQL users query.

Entries are partitioned by creation date, so historical partitions can receive new files at any time.
Both publishers therefore compare the full zone listings. Neither modifies staging or deletes files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from drawlake.lake.backfill import FILE_PREFIX, reconcile_backfills
from drawlake.lake.inventory import FolderLake, Lake, open_lake, pivot_by_zone
from drawlake.lake.layout import (
    COMMIT_LOG,
    PUBLISHED,
    parent_folder,
    is_null_partition,
    extract_table_name,
)
from drawlake.lake.objects import move_objects
from drawlake.lake.partitions import superseded_folder
from drawlake.storage import materialize, qualify_path, scratch_folder


def _with_committed_flag(lake: Lake, objects: DataFrame) -> DataFrame:
    committed_keys = lake.committed_keys.withColumn("committed", lit(True))
    return objects.join(committed_keys, "object_key", "left").fillna(
        {"committed": False}
    )


def _is_copied() -> Column:
    return col("action").startswith("copy")


def _is_outdated() -> Column:
    return expr(
        "staging.size_bytes != published.size_bytes OR staging.modified_at > published.modified_at"
    )


def _object_uri(spark: SparkSession, base_dir: str) -> Column:
    return concat(lit(qualify_path(spark, base_dir) + "/"), "object_key")


def sync(lake: Lake, published_dir: str, committed_only: bool = False) -> DataFrame:
    """Copy new and changed staging files to the same keys under ``published_dir``.

    Skips commit logs, the null partition and, if ``committed_only`` is set, uncommitted files. Each copy
    appears atomically under its original name, so rerunning or resuming never duplicates rows. Returns
    one row per staging object with the ``action`` taken and its pre-sync metadata in both zones.
    """
    spark = lake.objects.sparkSession
    key = col("object_key")
    objects_by_key = pivot_by_zone(
        lake.objects.filter(extract_table_name(key).isNotNull()), "size_bytes"
    )
    staged = objects_by_key.filter(col("staging").isNotNull())
    staged = (
        _with_committed_flag(lake, staged)
        if committed_only
        else staged.withColumn("committed", lit(True))
    )
    action = (
        when(key.contains(COMMIT_LOG), "skip_metadata")
        .when(is_null_partition(key), "skip_undated")
        .when(~col("committed"), "skip_uncommitted")
        .when(col("published").isNull(), "copy_new")
        .when(_is_outdated(), "copy_changed")
        .otherwise("unchanged")
    )
    plan = staged.select("object_key", action.alias("action"), "staging", "published")
    lake.copy(
        plan.filter(_is_copied()).select(
            "staging.object_id", _object_uri(spark, published_dir).alias("target")
        )
    )
    reconcile_backfills(spark, published_dir)
    return plan.withColumn(
        "copied_bytes", when(_is_copied(), col("staging.size_bytes")).otherwise(0)
    )


def sync_folders(
    spark: SparkSession,
    staging_dir: str,
    published_dir: str,
    committed_only: bool = False,
) -> DataFrame:
    """List both zones and ``sync`` staging to published. Idempotent: a second run copies nothing."""
    return sync(
        FolderLake(spark, staging_dir, published_dir), published_dir, committed_only
    )


def quarantine_uncommitted(lake: Lake, published_dir: str) -> DataFrame:
    """Quarantine published files that are uncommitted or in the null partition, and return their ``object_key``.

    Files are moved to ``_superseded``. Backfill files are exempt because their data never reached staging.
    """
    spark = lake.objects.sparkSession
    key = col("object_key")
    files = _with_committed_flag(
        lake, lake.data_files(PUBLISHED).select("object_key").distinct()
    )
    quarantined = files.filter(
        (~col("committed") | is_null_partition(key))
        & ~key.rlike(f"/{FILE_PREFIX}[^/]*$")
    )
    base_dirs = (published_dir, superseded_folder(spark, published_dir))
    move_objects(
        quarantined.select(
            *[_object_uri(spark, base_dir) for base_dir in base_dirs]
        ).toDF("object_id", "target")
    )
    return quarantined.select("object_key")


def publish_incremental(
    spark: SparkSession, source: Lake | str, published_dir: str | None = None
) -> DataFrame:
    """Sync staging to the published zone and report each object's action and published record count."""
    lake = open_lake(spark, source)
    plan = sync(
        lake, published_dir or lake.published_dir or scratch_folder(spark, "published")
    )
    object_id = when(_is_copied(), col("staging.object_id")).otherwise(
        col("published.object_id")
    )
    counts = lake.with_counts(
        plan.select("object_key", object_id.alias("object_id")).dropna()
    )
    return plan.join(counts, "object_key", "left").select(
        "object_key",
        "action",
        "copied_bytes",
        col("record_count").alias("published_records"),
    )


def publish_committed_only(
    spark: SparkSession, source: Lake | str, published_dir: str | None = None
) -> DataFrame:
    """Reconcile the published tables with the committed, dated files and report row counts per folder.

    Committed files are copied from staging, or left in place if no longer staged. Each file is transferred
    atomically, so an interrupted run is safe to retry. Data rows are scanned only for the report.
    """
    lake = open_lake(spark, source)
    published_dir = published_dir or lake.published_dir or _restore_published_zone(lake)
    files = materialize(
        pivot_by_zone(lake.with_counts(lake.data_files()), "row_count"),
        "publish-counts",
    )
    quarantined = quarantine_uncommitted(lake, published_dir).withColumn(
        "withdrawn", lit(True)
    )
    actions = sync(lake, published_dir, committed_only=True).select(
        "object_key", "action"
    )

    rows_before = col("published.row_count")
    is_synced = ~col("action").startswith("skip")
    rows_after = when(is_synced, col("staging.row_count")).when(
        col("withdrawn").isNull(), rows_before
    )
    return (
        files.join(actions, "object_key", "left")
        .join(quarantined, "object_key", "left")
        .groupBy(parent_folder(col("object_key")).alias("folder"))
        .agg(
            F.sum(rows_before).alias("rows_before"),
            F.sum(rows_after).alias("rows_after"),
            F.sum(when(rows_after.isNull(), rows_before)).alias("rows_withdrawn"),
            F.sum(when(rows_before.isNull(), rows_after)).alias("rows_new"),
        )
        .fillna(0)
    )


def _restore_published_zone(lake: Lake) -> str:
    """Restore an inventory-only lake's published files to a new scratch folder and return its path."""
    spark = lake.objects.sparkSession
    published_dir = scratch_folder(spark, "published")
    files = pivot_by_zone(lake.data_files(PUBLISHED))
    lake.copy(
        files.select(
            "published.object_id", _object_uri(spark, published_dir).alias("target")
        )
    )
    return published_dir
