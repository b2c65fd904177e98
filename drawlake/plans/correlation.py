"""Cross-feed analyses: matching submissions to entries and profiling account activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, struct, when

from drawlake.feeds.changes import is_winner, read_entries
from drawlake.feeds.firewall import read_requests, read_submissions
from drawlake.functions.times import millis_between
from drawlake.operators.joins import skew_join
from drawlake.operators.ordered import first_per_key
from drawlake.operators.proximity import count_nearby
from drawlake.sources.tables import read_table
from drawlake.storage import scratch_folder, write_parquet_table

REQUEST_FIELDS = ("account_id", "ip", "device", "refused")
ENTRY_FIELDS = ("account_id", "launch_id", "status", "created_at")


def request_entry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submission to its entry on checkout ID and flag mismatches between the two feeds."""
    submissions = read_submissions(
        spark, data_dir, "checkout_id", "account_id", "ip", "sku_id"
    )
    detail_fields = ("status", "created_at", "account_id", "client_ip", "sku_id")
    entries = (
        read_entries(spark, data_dir, "checkout_id", *detail_fields)
        .filter(col("checkout_id").isNotNull())
        .select("checkout_id", "entry_id", struct(*detail_fields).alias("entry"))
    )
    entry_per_checkout = first_per_key(entries, ["checkout_id"], ["entry_id"])
    return skew_join(submissions, entry_per_checkout, ["checkout_id"], "left").select(
        "trace_id",
        "requested_at",
        "checkout_id",
        "entry_id",
        col("entry.status").alias("entry_status"),
        millis_between(col("requested_at"), col("entry.created_at")).alias("delay_ms"),
        (col("account_id") == col("entry.account_id")).alias("same_account"),
        (col("ip") == col("entry.client_ip")).alias("same_ip"),
        (col("sku_id") == col("entry.sku_id")).alias("same_sku"),
    )


def entries_without_request(
    spark: SparkSession, data_dir: str, nearby_seconds: int = 600
) -> DataFrame:
    """Find entries created within the firewall log's time range that have no parseable submission.

    ``nearby_requests`` counts the account's requests within ``nearby_seconds``; 0 suggests a firewall bypass.
    """
    requests = read_requests(spark, data_dir, "account_id", "checkout_id")
    log_range = requests.agg(
        struct(
            F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
        )
    )
    fields = ("launch_id", "account_id", "status", "created_at")
    entries = read_entries(spark, data_dir, "checkout_id", *fields).withColumn(
        "span", log_range.scalar()
    )
    checkout_ids = requests.select("checkout_id").dropna().distinct()
    unmatched = skew_join(
        entries.filter("created_at BETWEEN span.first AND span.last"),
        checkout_ids,
        ["checkout_id"],
        "left_anti",
    )
    events = requests.select("account_id", col("requested_at").alias("created_at"))
    counts = count_nearby(
        unmatched.select("entry_id", *fields),
        events,
        "account_id",
        "created_at",
        nearby_seconds,
    )
    return counts.withColumnRenamed("nearby", "nearby_requests")


def request_activity(requests: DataFrame) -> DataFrame:
    """Aggregate request counts, distinct IPs and devices, and first and last request times per account."""
    return (
        requests.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            count("*").alias("request_count"),
            count_if("is_entry").alias("entry_request_count"),
            count_if("refused").alias("refused_count"),
            countDistinct("ip").alias("ip_count"),
            countDistinct("device").alias("device_count"),
            F.min("requested_at").alias("first_request_at"),
            F.max("requested_at").alias("last_request_at"),
        )
    )


def entry_activity(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate entry counts, outcomes and the minimum delay from launch opening to entry per account."""
    delay = millis_between(col("opens_at"), col("created_at"))
    return (
        entries.filter(col("account_id").isNotNull())
        .join(calendar, "launch_id", "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("entry_count"),
            countDistinct("launch_id").alias("launch_count"),
            count_if(is_winner()).alias("win_count"),
            count_if(col("status") == "REJECTED").alias("rejected_count"),
            F.min(when(delay >= 0, delay)).alias("fastest_entry_ms"),
        )
    )


def account_profiles(request_stats: DataFrame, entry_stats: DataFrame) -> DataFrame:
    """Full outer join request and entry activity, filling counts with 0 for accounts missing from a feed."""
    profiles = request_stats.join(entry_stats, "account_id", "full")
    return profiles.fillna(
        0, [name for name in profiles.columns if name.endswith("_count")]
    )


def account_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one behaviour profile per account in either feed, for analysts and models."""
    request_stats = request_activity(read_requests(spark, data_dir, *REQUEST_FIELDS))
    calendar = read_table(spark, data_dir, "launch_calendar")
    entry_stats = entry_activity(read_entries(spark, data_dir, *ENTRY_FIELDS), calendar)
    return write_parquet_table(
        account_profiles(request_stats, entry_stats),
        output or scratch_folder(spark, "account-features"),
    )
