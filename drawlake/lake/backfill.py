"""Backfill published partitions from the archive and reconcile them with late-arriving staged files.

The archive may be behind or ahead of staging, so neither timestamps nor file names identify which staged files a
backfill covers. The publishers therefore copy every staged file. Reconciliation then rewrites each partition's
backfill files to contain only the replayed rows that are missing from its other files.
"""

import posixpath
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, input_file_name, lit

from drawlake.functions.times import DATE_PARTS
from drawlake.ingest.changes import flatten_changes
from drawlake.lake.layout import COMMIT_LOG, LAUNCH_ENTRIES, partition_date
from drawlake.lake.partitions import list_days, read_days, replace_days
from drawlake.storage import exists, make_marker, glob_paths, materialize

# The location of all replayed rows in the published zone, and the name prefix of backfill files in the table.
REPLAYED_ROOT = "_backfilled/" + LAUNCH_ENTRIES.root
FILE_PREFIX = "backfill-"


def backfill_days(
    records_df: DataFrame, published_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Replay archived CDC records and overwrite the ``launch_entries`` partitions in an inclusive date range.

    Other partitions are neither modified nor created. Returns each partition's ``rows_before`` and ``rows_after``,
    and whether it was in range. Partitions outside the range are read lazily, only if the caller queries them.
    """
    spark = records_df.sparkSession
    table_dir = LAUNCH_ENTRIES.location(published_dir)
    if start_date > end_date:
        raise ValueError(f"The first day, {start_date}, is after the last, {end_date}")
    if exists(spark, table_dir + COMMIT_LOG):
        raise ValueError(
            f"{published_dir} belongs to a stream, whose commit log would hide the new files"
        )
    replayed_dir = posixpath.join(published_dir, REPLAYED_ROOT)
    start_partition, end_partition = (
        f"year={day.year:04}/month={day:%m}/day={day:%d}"
        for day in (start_date, end_date)
    )

    def list_partitions(root: str, in_range: bool = True) -> list[str]:
        return [
            path
            for path in list_days(spark, root)
            if (start_partition <= path <= end_partition) == in_range
        ]

    def count_partition_rows(in_range: bool, column_name: str) -> DataFrame:
        entries_df = _read_entry_partitions(
            spark, table_dir, list_partitions(table_dir, in_range)
        )
        return entries_df.groupBy(*DATE_PARTS).agg(count("*").alias(column_name))

    counts_before_df = materialize(
        count_partition_rows(True, "rows_before"), "backfill-counts"
    )
    replayed_df = flatten_changes(records_df).filter(
        partition_date().between(start_date, end_date)
    )
    replace_days(
        replayed_df, published_dir, REPLAYED_ROOT, list_partitions(replayed_dir)
    )
    replayed_df = _read_entry_partitions(
        spark, replayed_dir, list_partitions(replayed_dir)
    )
    replace_days(
        replayed_df,
        published_dir,
        LAUNCH_ENTRIES.root,
        list_partitions(table_dir),
        new_prefix=FILE_PREFIX,
    )

    backfilled_df = counts_before_df.join(
        count_partition_rows(True, "rows_after"), list(DATE_PARTS), "full"
    ).fillna(0)
    unchanged_df = count_partition_rows(False, "rows_before").withColumn(
        "rows_after", col("rows_before")
    )
    return backfilled_df.withColumn("backfilled", lit(True)).union(
        unchanged_df.withColumn("backfilled", lit(False))
    )


def reconcile_backfills(spark: SparkSession, published_dir: str) -> None:
    """Rewrite backfill files to contain only the replayed rows missing from the partition's other files.

    Only partitions whose files have changed since the last reconciliation are read. This is idempotent.
    """
    table_dir = LAUNCH_ENTRIES.location(published_dir)
    replayed_dir = posixpath.join(published_dir, REPLAYED_ROOT)

    def get_marker_path(partition: str) -> str:
        listings = [
            glob_paths(spark, posixpath.join(root, partition), "*.csv.gz")
            for root in (table_dir, replayed_dir)
        ]
        return posixpath.join(
            replayed_dir,
            partition,
            f"_settled-{uuid.uuid5(uuid.NAMESPACE_URL, repr(listings)).hex}",
        )

    partitions = [
        partition
        for partition in list_days(spark, replayed_dir)
        if not exists(spark, get_marker_path(partition))
    ]
    if not partitions:
        return
    staged_df = _read_entry_partitions(spark, table_dir, partitions).filter(
        ~input_file_name().rlike(f"/{FILE_PREFIX}[^/]*$")
    )
    missing_df = _read_entry_partitions(spark, replayed_dir, partitions).exceptAll(
        staged_df
    )
    replace_days(
        missing_df,
        published_dir,
        LAUNCH_ENTRIES.root,
        partitions,
        new_prefix=FILE_PREFIX,
        old_prefix=FILE_PREFIX,
    )
    for partition in partitions:
        make_marker(spark, get_marker_path(partition))


def _read_entry_partitions(
    spark: SparkSession, table_dir: str, partitions: list[str]
) -> DataFrame:
    return read_days(spark, table_dir, LAUNCH_ENTRIES.schema, partitions)
