"""Approximate aggregations using mergeable, fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from drawlake.feeds.changes import parse_changes, deduplicate_changes, read_entries
from drawlake.feeds.firewall import log_fields, read_requests, with_line
from drawlake.functions.times import to_local_date, millis_between
from drawlake.operators.joins import repartition_across_cores
from drawlake.operators.projection import kind_value_array, with_computed
from drawlake.sources.tables import read_table
from drawlake.storage import materialize, scratch_folder, write_parquet_table

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
VISITOR_PRECISION = 14
# 2^16 retained hashes give a standard error of 0.4% of the union in about 512 KB.
AUDIENCE_PRECISION = 16
# This many counters keep the count error below 0.1% of all log lines.
TRACKED_ADDRESSES = 4096
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def visitor_summaries(requests: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per date and visitor kind, with the exact request count."""
    visitors = kind_value_array(
        ip=col("ip"), device=col("device"), account=col("account_id")
    )
    return (
        requests.select(
            to_local_date(col("requested_at")).alias("request_date"), inline(visitors)
        )
        .groupBy("request_date", "kind")
        .agg(
            count("value").alias("request_count"),
            hll_sketch_agg("value", VISITOR_PRECISION).alias("summary"),
        )
    )


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct IPs, devices and accounts per day and trailing week from persisted daily sketches."""
    requests = read_requests(spark, data_dir, "ip", "device", "account_id")
    sketches = write_parquet_table(
        visitor_summaries(requests), output or scratch_folder(spark, "visitors")
    )
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("request_date", "age").alias("request_date"), "kind")
        .agg(
            F.max(when(is_same_day, col("request_count"))).alias("request_count"),
            F.max(when(is_same_day, hll_sketch_estimate("summary"))).alias(
                "day_estimate"
            ),
            hll_sketch_estimate(hll_union_agg("summary")).alias("week_estimate"),
        )
        .filter(col("request_count").isNotNull())
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs with at least 1% of a day's log lines, using a fixed number of counters.

    The threshold is 0.75%, so estimation error neither drops a heavy hitter nor includes an IP below 0.5%.
    """
    threshold = 0.0075
    lines = with_computed(
        with_line(read_table(spark, data_dir, "firewall_log")),
        **log_fields(["real_client_ip"]),
    )
    top_ips = expr(
        f"approx_top_k(real_client_ip, {math.ceil(2 / threshold)}, {TRACKED_ADDRESSES})"
    )
    return (
        lines.filter(col("real_client_ip") != "")
        .groupBy(to_local_date(col("arrived_at")).alias("arrival_date"))
        .agg(count("*").alias("day_lines"), top_ips.alias("heaviest"))
        .select(
            "arrival_date",
            "day_lines",
            inline("heaviest").alias("ip", "estimated_lines"),
        )
        .filter(col("estimated_lines") >= threshold * col("day_lines"))
        .select("arrival_date", "ip", "day_lines", "estimated_lines")
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between event time and first arrival, for both feeds."""
    changes = deduplicate_changes(
        parse_changes(read_table(spark, data_dir, "entry_changes"))
    )
    events = changes.select(
        lit("changes").alias("feed"),
        col("changed_at").alias("happened_at"),
        "arrived_at",
    )
    events = events.union(
        read_requests(spark, data_dir).select(
            lit("requests"), "requested_at", "arrived_at"
        )
    )
    percentiles = (50, 95, 99)
    lag = millis_between(col("happened_at"), col("arrived_at"))
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return events.groupBy(
        "feed", to_local_date(col("arrived_at")).alias("arrival_date")
    ).agg(
        count("*").alias("event_count"),
        *[
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(lag).alias("max_ms"),
    )


def approx_launch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the account union and intersection sizes for every pair of launches in the calendar.

    Each launch's accounts are first aggregated into a theta sketch. Pairs are then generated from
    the fixed-size calendar, which avoids an account-level self-join.
    """
    calendar = read_table(spark, data_dir, "launch_calendar")
    sketches = materialize(
        read_entries(spark, data_dir, "launch_id", "account_id")
        .filter(col("account_id").isNotNull())
        .join(calendar, "launch_id", "left_semi")
        .groupBy("launch_id")
        .agg(
            theta_sketch_agg(xxhash64("account_id"), AUDIENCE_PRECISION).alias(
                "audience"
            )
        ),
        "audiences",
    )
    pairs = (
        sketches.agg(sort_array(collect_list("launch_id")).alias("launches"))
        .select("launches", posexplode("launches").alias("index", "launch_a"))
        .select(
            "launch_a",
            explode(F.slice("launches", col("index") + 2, size("launches"))).alias(
                "launch_b"
            ),
        )
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", AUDIENCE_PRECISION))
    overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        repartition_across_cores(pairs, "launch_a", "launch_b")
        .join(sketches.toDF("launch_a", "a"), "launch_a")
        .join(sketches.toDF("launch_b", "b"), "launch_b")
        .select(
            "launch_a",
            "launch_b",
            union_size.alias("union_estimate"),
            least(overlap, union_size).alias("shared_estimate"),
        )
    )
