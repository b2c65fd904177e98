"""Ingest firewall logs into ``waf_entries``: one flat row per invoice in each entry request.

A line with no invoices or a malformed body produces one row. Rows are partitioned by the date in
the line's time field, ignoring its UTC offset; lines without a date go to the null partition.
"""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from drawlake.feeds.firewall import (
    ACCOUNT_HEADER,
    DEVICE_KEY,
    LOG_KEYS,
    filter_entry_lines,
    extract_json_field,
    log_fields,
    parse_body,
)
from drawlake.functions.logfields import FieldExtractor, short_value
from drawlake.functions.times import date_parts, written_date
from drawlake.lake.layout import WAF_ENTRIES
from drawlake.operators.flatten import flatten
from drawlake.operators.projection import quoted
from drawlake.sinks.partitioned import daily_partition_stream_writer
from drawlake.sources.files import read_csv_table
from drawlake.sources.tables import read_table, stream_table
from drawlake.storage import scratch_folder, write_once
from drawlake.streaming.job import start_query

# Trigger each micro-batch as soon as the previous one finishes.
BATCH_INTERVAL = "0 seconds"


class LogFormat(NamedTuple):
    """Log parsing options: the request header holding the account ID, and the field extractor."""

    account_header: str = ACCOUNT_HEADER
    reading: FieldExtractor = short_value


DEFAULT_FORMAT = LogFormat()


def parse_entry_lines(
    records: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse each entry request into a nested row of body fields, device, account and raw log fields."""
    account_header, extractor = log_format
    fields_df = filter_entry_lines(records.select("value"), extractor).withColumns(
        log_fields(reading=extractor)
    )
    parsed_df = fields_df.withColumns(
        {
            "body": parse_body(col("request_body")),
            DEVICE_KEY: extract_json_field(col("wxbb_info_tbl"), DEVICE_KEY),
            account_header: extract_json_field(col("request_header"), account_header),
        }
    )
    return parsed_df.select("body.*", DEVICE_KEY, quoted(account_header), *LOG_KEYS)


def flatten_entry_lines(
    records: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Flatten the entry requests in the ``value`` column and add partition columns. Supports streaming."""
    flat_df = flatten(parse_entry_lines(records, log_format))
    return flat_df.select("*", *date_parts(written_date(col("time"))))


def ingest_log(
    records: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = BATCH_INTERVAL,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Start a streaming query that appends logged entry requests to the table directory ``output``.

    Restarting with the same checkpoint resumes without data loss or duplicates. If
    ``interval`` is None, the query stops once caught up.
    """
    return start_query(
        daily_partition_stream_writer(flatten_entry_lines(records, log_format), output),
        checkpoint_dir,
        interval,
    )


def skip_backlog(
    records: DataFrame, snapshot_df: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Filter a stream to records after the end of ``snapshot_df``, like reading a topic from its latest offsets.

    The first call saves the start position in the checkpoint directory. Later calls reuse it, so
    records that arrive while the job is stopped are still read.
    """
    position = array(unix_micros("arrived_at"), "log_partition", "log_offset")
    max_position_df = snapshot_df.agg(F.max(position).alias("position"))
    position_path = posixpath.join(checkpoint_dir, "start")
    write_once(max_position_df, position_path)
    start_position = (
        snapshot_df.sparkSession.read.schema(max_position_df.schema)
        .parquet(position_path)
        .first()
        .position
    )
    if start_position is None:
        return records
    # The first filter is pushed down to skip the backlog's row groups; the second breaks timestamp ties.
    recent_df = records.filter(
        col("arrived_at") >= timestamp_micros(lit(start_position[0]))
    )
    return recent_df.filter(position > lit(start_position))


def stage_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_latest: bool = False,
) -> str:
    """Ingest the available log records and return the staging directory."""
    work_dir = work_dir or scratch_folder(spark, "log")
    staging_dir = posixpath.join(work_dir, "staging")
    checkpoint_dir = posixpath.join(work_dir, "ingest-log", "checkpoint")
    records_df = stream_table(spark, data_dir, "firewall_log")
    if from_latest:
        records_df = skip_backlog(
            records_df, read_table(spark, data_dir, "firewall_log"), checkpoint_dir
        )
    ingest_log(
        records_df, WAF_ENTRIES.location(staging_dir), checkpoint_dir, interval=None
    ).awaitTermination()
    return staging_dir


def read_staged_log(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the committed ``waf_entries`` rows from a staging zone, with all columns as strings."""
    return read_csv_table(spark, WAF_ENTRIES.location(staging_dir), WAF_ENTRIES.schema)


def log_ingest_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the full firewall log into the staging zone and return all staged rows."""
    return read_staged_log(spark, stage_log(spark, data_dir, work_dir))
