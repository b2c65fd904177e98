"""Backtesting of firewall rate limits against historical traffic."""

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from drawlake.feeds.firewall import read_submissions
from drawlake.feeds.reviews import read_latest_decisions
from drawlake.operators.joins import skew_join
from drawlake.storage import materialize

CANDIDATE_LIMITS = (5, 10, 20)


def rate_limit_backtest(
    spark: SparkSession, data_dir: str, window_seconds: int = 60
) -> DataFrame:
    """Count the submissions that each candidate per-IP rate limit would have blocked, by review verdict."""
    submissions = read_submissions(spark, data_dir, "ip", "account_id")
    submissions = materialize(
        submissions.withColumn("second", unix_seconds("requested_at")), "submissions"
    )
    account_counts = (
        with_blocked(submissions, CANDIDATE_LIMITS, window_seconds)
        .groupBy("max_requests", "account_id")
        .agg(F.count("*").alias("requests"), count_if("blocked").alias("blocked"))
    )
    verdict = (
        when(col("is_bot"), "bot").when(~col("is_bot"), "human").otherwise("unreviewed")
    )
    return (
        account_counts.join(
            read_latest_decisions(spark, data_dir), "account_id", "left"
        )
        .groupBy("max_requests", verdict.alias("verdict"))
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("blocked").alias("blocked_count"),
            F.count("account_id").alias("account_count"),
            F.count(when(col("blocked") > 0, col("account_id"))).alias(
                "blocked_accounts"
            ),
        )
    )


def with_blocked(
    requests: DataFrame, limits: tuple[int, ...], window_seconds: int
) -> DataFrame:
    """Return one row per request and limit (``max_requests``), with a ``blocked`` flag.

    A request is blocked if its IP already has ``max_requests`` admitted requests in the sliding window. Requests
    with a null ``ip`` are never blocked. Each decision depends on earlier ones, so the simulation runs on counts
    per ``second`` rather than individual requests. An idle window resets the limiter, so an IP's bursts are
    simulated independently, and only if they are large enough to exceed a limit.
    """
    ip_window = Window.partitionBy("ip").orderBy("second")
    bursts = (
        requests.dropna(subset="ip")
        .groupBy("ip", "second")
        .count()
        .withColumn(
            "after_pause",
            col("second") - lag("second").over(ip_window) >= window_seconds,
        )
        .withColumn("burst", count_if("after_pause").over(ip_window))
        .withColumn("size", F.sum("count").over(Window.partitionBy("ip", "burst")))
        .where(col("size") > min(limits))
    )

    def simulate_burst(burst_pdf: pd.DataFrame) -> pd.DataFrame:
        burst_pdf = burst_pdf.sort_values("second")
        arrivals = list(zip(burst_pdf["second"], burst_pdf["count"]))
        admitted_counts = zip(
            *[_count_admitted(arrivals, limit, window_seconds) for limit in limits]
        )
        return burst_pdf[["ip", "second"]].assign(
            admitted=list(map(list, admitted_counts))
        )

    schema = "ip string, second bigint, admitted array<int>"
    quotas = bursts.groupBy(struct("ip", "burst")).applyInPandas(simulate_burst, schema)
    # At most max(limits) requests are admitted per IP and second, so the rest need no rank.
    row_number = F.row_number().over(
        Window.partitionBy("ip", "second").orderBy("trace_id")
    )
    top_ranks = requests.select("trace_id", row_number.alias("place")).where(
        col("place") <= max(limits)
    )
    ranked = skew_join(requests, quotas, ["ip", "second"], "left").join(
        top_ranks, "trace_id", "left"
    )
    is_admitted = col("admitted").isNull() | (
        col("place") <= get("admitted", "position")
    ).eqNullSafe(True)
    return ranked.select(
        "*", posexplode(lit(list(limits))).alias("position", "max_requests")
    ).select(*requests.columns, "max_requests", (~is_admitted).alias("blocked"))


def _count_admitted(
    arrivals: list[tuple[int, int]], limit: int, window_seconds: int
) -> list[int]:
    """Return the number of requests that a sliding-window rate limiter admits in each second."""
    admitted_times, admitted_counts = deque(), []
    for second, count in arrivals:
        while admitted_times and admitted_times[0] <= second - window_seconds:
            admitted_times.popleft()
        admitted_counts.append(min(count, limit - len(admitted_times)))
        admitted_times.extend([second] * admitted_counts[-1])
    return admitted_counts
