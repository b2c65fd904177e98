"""Monitors on the deduplicated request feed: traffic per launch, bursts per IP address and known bots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, window

from drawlake.feeds.reviews import read_latest_decisions
from drawlake.functions.times import time_bucket
from drawlake.operators.joins import skew_join
from drawlake.sinks.keyed import KeyedTable
from drawlake.sources.tables import read_table
from drawlake.streaming.clean import submission_feed
from drawlake.streaming.job import StreamJob

BURST_THRESHOLD = 10


def measure_traffic(job: StreamJob, requests: DataFrame) -> KeyedTable:
    """Maintain counts of submissions, outcomes and distinct accounts per minute and launch.

    An account is counted on its first submission in each minute. This gives an exact distinct count with
    one small state row per account, whereas a set per minute would grow large for a hot launch.
    """
    group_cols = ["minute_start", "launch_id"]
    minute_start = timestamp_seconds(time_bucket(col("requested_at"), 60) * 60)
    submissions = requests.filter("is_entry").withColumn("minute_start", minute_start)
    distinct_accounts = (
        submissions.select(*group_cols, "account_id")
        .filter(col("account_id").isNotNull())
        .dropDuplicates()
    )
    metrics = (
        submissions.select(*group_cols, "trace_id", "accepted", "refused")
        .unionByName(distinct_accounts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("trace_id").alias("request_count"),
            count_if("accepted").alias("accepted_count"),
            count_if("refused").alias("refused_count"),
            count("account_id").alias("account_count"),
        )
    )
    return job.upsert("launch_traffic", group_cols, metrics)


def alert_on_bursts(
    job: StreamJob, requests: DataFrame, threshold: int = BURST_THRESHOLD
) -> KeyedTable:
    """Maintain an alert for each IP address and one-minute sliding window with at least ``threshold`` submissions."""
    bursts = (
        requests.filter(col("is_entry") & col("ip").isNotNull())
        .groupBy("ip", window("requested_at", "60 seconds", "20 seconds"))
        .agg(
            count("*").alias("request_count"),
            count_if("refused").alias("refused_count"),
        )
        .filter(col("request_count") >= threshold)
        .select(
            "ip",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "request_count",
            "refused_count",
        )
    )
    return job.upsert("rate_alerts", ["ip", "window_start"], bursts)


def flag_known_bots(
    requests: DataFrame, decisions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return submissions from accounts labeled as bots, enriched with the deciding review and the launch title."""
    flagged = skew_join(
        requests.filter("is_entry"), decisions.filter("is_bot"), ["account_id"]
    )
    return flagged.join(calendar, "launch_id", "left").select(
        "trace_id",
        "account_id",
        "ip",
        "requested_at",
        "launch_id",
        col("title").alias("launch_title"),
        "review_id",
        (col("reviewed_at") <= col("requested_at")).alias("known_before"),
    )


def stream_launch_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update traffic metrics per launch and minute from the firewall log. Late requests update earlier minutes."""
    job = StreamJob(spark, work_dir)
    return measure_traffic(
        job,
        submission_feed(
            job, data_dir, "launch_id", "account_id", "accepted", "refused"
        ),
    ).read()


def stream_ip_rate_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update per-IP submission burst alerts from the firewall log."""
    job = StreamJob(spark, work_dir)
    return alert_on_bursts(job, submission_feed(job, data_dir, "ip", "refused")).read()


def stream_flagged_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append an alert for each new submission from a known bot and return all alerts."""
    job = StreamJob(spark, work_dir)
    requests = submission_feed(job, data_dir, "account_id", "ip", "launch_id")
    calendar = read_table(spark, data_dir, "launch_calendar")
    return job.append(
        "flagged_requests",
        flag_known_bots(requests, read_latest_decisions(spark, data_dir), calendar),
    )
