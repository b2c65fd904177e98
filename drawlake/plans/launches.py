"""Per-launch reports: funnel, outcomes, entry timing, selection latency, top IPs and wins by known bots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    floor,
    grouping_id,
    row_number,
    struct,
    when,
)

from drawlake.feeds.changes import is_paid, is_winner, read_entries
from drawlake.feeds.firewall import read_submissions
from drawlake.feeds.reviews import REVIEW_ORDER, read_decisions
from drawlake.functions.times import millis_between
from drawlake.operators.ordered import time_slice, with_running_max, with_running_sum
from drawlake.sources.tables import read_table

PERCENTILES = (50, 90, 99)

# Slice width in milliseconds. Equal latencies are aggregated before ranking, so this also caps rows per slice.
_WAITS_PER_SLICE = 100_000


def launch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions, entries, valid entries, winners and payments for each launch in the calendar."""
    submission_counts = (
        read_submissions(spark, data_dir, "launch_id", "checkout_id", "accepted")
        .groupBy("launch_id", "checkout_id")
        .agg(count("*").alias("requests"), bool_or("accepted").alias("accepted"))
        .groupBy("launch_id")
        .agg(
            F.sum("requests").alias("request_count"),
            count("checkout_id").alias("checkout_count"),
            count(when(col("accepted"), col("checkout_id"))).alias(
                "accepted_checkouts"
            ),
        )
    )
    entry_counts = (
        read_entries(
            spark,
            data_dir,
            "launch_id",
            "validation_result",
            "status",
            "payment_status",
        )
        .groupBy("launch_id")
        .agg(
            count("*").alias("entry_count"),
            count_if(col("validation_result") == "VALID").alias("valid_count"),
            count_if(is_winner()).alias("winner_count"),
            count_if(is_winner() & is_paid()).alias("paid_count"),
        )
    )
    launches = read_table(spark, data_dir, "launch_calendar").select(
        "launch_id", "title"
    )
    return (
        launches.join(submission_counts, "launch_id", "left")
        .join(entry_counts, "launch_id", "left")
        .fillna(0)
    )


def launch_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand and win rate by launch, SKU and channel. ``level`` is the number of grouped dimensions."""
    dimensions = ("launch_id", "sku_id", "channel")
    rollup = (
        read_entries(spark, data_dir, *dimensions, "account_id", "status")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count("*").alias("entry_count"),
            countDistinct("account_id").alias("account_count"),
            count_if(is_winner()).alias("winner_count"),
        )
    )
    win_rate = (col("winner_count") / col("entry_count")).alias("win_rate")
    return rollup.select(
        "level", *dimensions, "entry_count", "account_count", "winner_count", win_rate
    )


def entry_timing_curve(
    spark: SparkSession, data_dir: str, step_seconds: int = 10
) -> DataFrame:
    """Compute the cumulative share of entries by time since each launch opened. Bots arrive in the first seconds."""
    entries = read_entries(spark, data_dir, "launch_id", "created_at").filter(
        col("created_at").isNotNull()
    )
    elapsed_ms = millis_between(col("opens_at"), col("created_at"))
    offset = (floor(elapsed_ms / (step_seconds * 1000)) * step_seconds).alias(
        "offset_seconds"
    )
    window = Window.partitionBy("launch_id")
    entry_sum = F.sum("entry_count")
    return (
        entries.join(read_table(spark, data_dir, "launch_calendar"), "launch_id")
        .groupBy("launch_id", offset)
        .agg(
            count("*").alias("entry_count"),
            count_if(expr("created_at < opens_at OR created_at >= closes_at")).alias(
                "outside_count"
            ),
        )
        .withColumn(
            "cumulative_share",
            entry_sum.over(window.orderBy("offset_seconds")) / entry_sum.over(window),
        )
    )


def selection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from entry creation to draw result, per launch and status."""
    group_cols = ["launch_id", "status"]
    latency = col("wait")
    latency_counts = (
        read_entries(spark, data_dir, *group_cols, "created_at", "selected_at")
        .groupBy(
            *group_cols,
            millis_between(col("created_at"), col("selected_at")).alias("wait"),
        )
        .count()
        .filter(latency.isNotNull())
    )
    ranked = with_running_sum(
        latency_counts,
        group_cols,
        ["wait"],
        floor(latency / _WAITS_PER_SLICE),
        col("count"),
    )
    return ranked.groupBy(*group_cols).agg(
        F.max("overall").alias("entry_count"),
        *[
            F.min(
                when(col("running") * 100 >= col("overall") * percentile, latency)
            ).alias(f"p{percentile}_ms")
            for percentile in PERCENTILES
        ],
        F.max(latency).alias("max_ms"),
    )


def top_ips_per_launch(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the client IPs with the most submissions for each launch.

    Spark also applies the ``row_number`` limit before the shuffle, so no task processes an entire launch.
    """
    rank_window = Window.partitionBy("launch_id").orderBy(desc("request_count"), "ip")
    return (
        read_submissions(spark, data_dir, "launch_id", "ip", "account_id", "refused")
        .dropna(subset=["launch_id", "ip"])
        .groupBy("launch_id", "ip")
        .agg(
            count("*").alias("request_count"),
            countDistinct("account_id").alias("account_count"),
            count_if("refused").alias("refused_count"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "launch_id",
            "position",
            "ip",
            "request_count",
            "account_count",
            "refused_count",
        )
    )


def _verdict(review_col: str) -> Column:
    is_bot = col(f"{review_col}.is_bot")
    return when(is_bot, "bot").when(~is_bot, "human").otherwise("unreviewed")


def flagged_account_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each launch's wins by the account's review verdict as of entry time and its current verdict.

    Wins and reviews are unioned into one timeline per account, and the latest review is
    forward-filled. This avoids the fan-out of joining an account's wins to its reviews.
    """
    wins = (
        read_entries(
            spark,
            data_dir,
            "launch_id",
            "account_id",
            "status",
            "payment_status",
            "created_at",
        )
        .filter(is_winner() & col("created_at").isNotNull())
        .select(
            "account_id",
            col("created_at").alias("at"),
            "entry_id",
            "launch_id",
            "payment_status",
        )
    )
    reviews = read_decisions(spark, data_dir).select(
        "account_id",
        col("reviewed_at").alias("at"),
        struct(*REVIEW_ORDER, "is_bot").alias("review"),
    )
    # Wins with a null account_id have no reviews, so each gets its own window partition.
    wins = wins.withColumn("stray", when(col("account_id").isNull(), col("entry_id")))
    timeline = wins.unionByName(reviews, allowMissingColumns=True)
    filled = with_running_max(
        timeline,
        ["account_id", "stray"],
        ["at", "entry_id"],
        time_slice("at"),
        col("review"),
    )
    return (
        filled.filter(col("entry_id").isNotNull())
        .groupBy(
            "launch_id",
            _verdict("running").alias("verdict_then"),
            _verdict("overall").alias("verdict_now"),
        )
        .agg(
            count("*").alias("win_count"),
            count_if(is_paid()).alias("paid_count"),
            countDistinct("account_id").alias("account_count"),
        )
    )
