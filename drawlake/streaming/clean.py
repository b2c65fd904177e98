"""Deduplicated feeds: emit each change and request exactly once, despite duplicate or late delivery.

Parsing and deduplication are the expensive part of every monitor, so they run once, in a dedicated
query that appends to a directory. Any number of monitors then read that directory as a stream.
There is no watermark, because late records must never be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    struct,
    to_json,
    when,
    xxhash64,
)

from drawlake.feeds.attributes import get_required_attributes, typed_fields
from drawlake.feeds.changes import parse_changes
from drawlake.feeds.firewall import ARRIVAL_ORDER, parse_requests
from drawlake.operators.ordered import ordered_row
from drawlake.sources.tables import stream_table
from drawlake.streaming.job import StreamJob


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, adding an ``is_new`` flag for groups first seen in the current batch."""
    timestamped = df.withColumn("_batch_time", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )


def deduplicate_stream(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears, and drop the ``order_by`` columns.

    Within that batch the first row by ``order_by`` is kept, whereas ``dropDuplicates`` would keep an
    arbitrary one. If the source delivers rows in this order, the output is therefore independent
    of batch boundaries.
    """
    aggregated = aggregate_with_new_flag(
        df, [key], F.min(ordered_row(df, [key], order_by)).alias("first")
    )
    return aggregated.filter("is_new").select(key, "first.*").drop(*order_by)


def _typed_changes(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = parse_changes(records, get_required_attributes(fields))
    return parsed.select("*", *typed_fields(col("new"), fields)).drop(
        "arrived_at", "new"
    )


def deduplicate_changes(records: DataFrame, *fields: str) -> DataFrame:
    """Parse and deduplicate a stream of change records, extracting typed ``fields`` from the new image."""
    return deduplicate_stream(
        _typed_changes(records, fields), "event_id", ["sequence_number"]
    )


def changes_with_revisions(records: DataFrame, *fields: str) -> DataFrame:
    """Like ``deduplicate_changes``, but also emit revisions.

    A change is re-emitted when a late duplicate has different content and a lower sequence number.
    Rows keep their ``sequence_number``. In a revision, ``disputed`` lists the entry IDs from all duplicates.
    """
    changes = _typed_changes(records, fields)
    content_hash = xxhash64(to_json(struct(*changes.drop("sequence_number").columns)))
    timestamped = changes.withColumn("batch_time", current_timestamp())
    events = aggregate_with_new_flag(
        timestamped,
        ["event_id"],
        F.min(
            ordered_row(timestamped, ["event_id"], ["sequence_number", "batch_time"])
        ).alias("first"),
        F.max("batch_time").alias("now"),
        (F.min(content_hash) != F.max(content_hash)).alias("copies_differ"),
        collect_set("entry_id").alias("keys"),
    )
    new_or_revised = events.filter(
        "is_new OR (copies_differ AND first.batch_time = now)"
    )
    disputed_keys = when(~col("is_new"), col("keys")).alias("disputed")
    return new_or_revised.select("event_id", "first.*", disputed_keys).drop(
        "batch_time"
    )


def drop_revisions(changes: DataFrame) -> DataFrame:
    """Remove revisions from the output of ``changes_with_revisions``, so it matches ``deduplicate_changes``."""
    return changes.filter(col("disputed").isNull()).drop("disputed", "sequence_number")


def deduplicate_requests(records: DataFrame, *fields: str) -> DataFrame:
    """Parse and deduplicate a stream of firewall log records, extracting the given ``fields``."""
    return deduplicate_stream(
        parse_requests(records, *fields), "trace_id", ARRIVAL_ORDER
    )


def deduplicate_submissions(records: DataFrame, *fields: str) -> DataFrame:
    """Like ``deduplicate_requests``, but keep only submissions and skip parsing the fields of browsing requests."""
    parsed = parse_requests(records, *fields, submissions_only=True)
    return deduplicate_stream(parsed, "trace_id", ARRIVAL_ORDER).filter("is_entry")


def change_feed(job: StreamJob, data_dir: str, *fields: str) -> DataFrame:
    """Deduplicate the stored change stream in ``job`` and return the resulting feed as a stream."""
    job.relay(
        changes=deduplicate_changes(
            stream_table(job.spark, data_dir, "entry_changes"), *fields
        )
    )
    return job.feed("changes")


def relay_revised_changes(job: StreamJob, data_dir: str, *fields: str) -> str:
    """Write the stored change stream, including revisions, to a feed in ``job`` and return the feed name."""
    job.relay(
        changes=changes_with_revisions(
            stream_table(job.spark, data_dir, "entry_changes"), *fields
        )
    )
    return "changes"


def request_feed(job: StreamJob, data_dir: str, *fields: str) -> DataFrame:
    """Deduplicate the stored firewall log in ``job`` and return the resulting feed as a stream."""
    job.relay(
        requests=deduplicate_requests(
            stream_table(job.spark, data_dir, "firewall_log"), *fields
        )
    )
    return job.feed("requests")


def submission_feed(job: StreamJob, data_dir: str, *fields: str) -> DataFrame:
    """Like ``request_feed``, but include only submissions."""
    job.relay(
        submissions=deduplicate_submissions(
            stream_table(job.spark, data_dir, "firewall_log"), *fields
        )
    )
    return job.feed("submissions")


def stream_change_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append previously unseen changes to the deduplicated feed and return the full feed."""
    job = StreamJob(spark, work_dir)
    change_feed(job, data_dir, "status")
    return job.relayed("changes")


def stream_request_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append previously unseen requests to the deduplicated feed and return the full feed."""
    job = StreamJob(spark, work_dir)
    request_feed(
        job, data_dir, "ip", "account_id", "device", "launch_id", "checkout_id"
    )
    return job.relayed("requests")
