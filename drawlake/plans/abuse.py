"""Abuse signals for accounts, addresses and entries, individually and in pairs."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    nullifzero,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    timestamp_seconds,
    transform,
    translate,
    trim,
    try_element_at,
    unix_millis,
    unix_seconds,
    when,
)

from drawlake.feeds.changes import read_entries
from drawlake.feeds.firewall import read_requests, read_submissions
from drawlake.functions.geo import great_circle_km
from drawlake.functions.text import extract_digits
from drawlake.functions.times import millis_between
from drawlake.operators.ordered import time_slice, with_previous, with_running_sum
from drawlake.operators.projection import kind_value_array
from drawlake.operators.proximity import recurring_pairs
from drawlake.operators.similarity import similar_pairs

RATE_SECONDS = 60
_SECONDS_PER_SLICE = 3600


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, phone numbers and invoice tax IDs that appear in submissions from multiple accounts."""
    fields = ("account_id", "launch_id", "device", "phone_number", "invoices")
    tax_ids = array_distinct(coalesce("invoices.taxId", array()))
    identifiers = concat(
        kind_value_array(
            device=col("device"), phone=extract_digits(col("phone_number"))
        ),
        flatten(transform(tax_ids, lambda tax_id: kind_value_array(tax_id=tax_id))),
    )
    return (
        read_submissions(spark, data_dir, *fields)
        .filter(col("account_id").isNotNull())
        .select("account_id", "launch_id", "requested_at", inline(identifiers))
        .filter(col("value") != "")
        .groupBy("kind", col("value").alias("identifier"))
        .agg(
            countDistinct("account_id").alias("account_count"),
            count("*").alias("request_count"),
            countDistinct("launch_id").alias("launch_count"),
            F.min("requested_at").alias("first_time"),
            F.max("requested_at").alias("last_time"),
        )
        .filter(col("account_count") >= 2)
    )


def repeat_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat entries per account and launch, flagging whether the previous entry permitted re-entry."""
    keys = ["launch_id", "account_id"]
    order = ["created_at", "entry_id"]
    slice_of = time_slice("created_at")
    entries = read_entries(
        spark, data_dir, *keys, "created_at", "status", "reentry_permitted"
    )
    entries_with_previous = with_previous(
        entries.dropna(subset=[*keys, "created_at"]),
        keys,
        order,
        slice_of,
        [*order, "reentry_permitted"],
    )
    repeats = entries_with_previous.filter(col("previous").isNotNull())
    return with_running_sum(repeats, keys, order, slice_of, lit(1)).select(
        "entry_id",
        *keys,
        (col("running") + 1).cast("int").alias("attempt_no"),
        "status",
        col("previous.entry_id").alias("previous_entry_id"),
        millis_between(col("previous.created_at"), col("created_at")).alias("gap_ms"),
        col("previous.reentry_permitted").eqNullSafe(True).alias("permitted"),
    )


def ip_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client IP's peak request count over a sliding 60-second window, to inform rate limits.

    Requests are pre-aggregated per second and partitioned by IP and hour, overlapping the last minute of
    the previous hour. This limits a window partition to a few thousand rows, even for a gateway.
    """
    requests = read_requests(spark, data_dir, "ip", "account_id").filter(
        col("ip").isNotNull()
    )
    second = col("second")
    current_slice = floor(second / _SECONDS_PER_SLICE)
    last_slice = floor((second + RATE_SECONDS - 1) / _SECONDS_PER_SLICE)
    trailing_window = (
        Window.partitionBy("ip", "slice")
        .orderBy(second)
        .rangeBetween(1 - RATE_SECONDS, 0)
    )
    peaks = (
        requests.groupBy("ip", unix_seconds("requested_at").alias("second"))
        .count()
        .withColumn("slice", explode(sequence(current_slice, last_slice)))
        .withColumn("load", F.sum("count").over(trailing_window))
        .filter(col("slice") == current_slice)
        .groupBy("ip")
        .agg(
            F.max("load").alias("peak_requests"),
            timestamp_seconds(min_by(second, struct(-col("load"), second))).alias(
                "peak_at"
            ),
        )
    )
    totals = requests.groupBy("ip").agg(
        count("*").alias("request_count"),
        countDistinct("account_id").alias("account_count"),
    )
    return totals.join(peaks, "ip")


def _parse_proxy_chain(chain: Column) -> Column:
    return array_remove(split(trim(coalesce(chain, lit(""))), " *, *"), "")


def forwarded_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each entry's true client IP in its forwarded-for chain. Earlier hops may be spoofed."""
    position = col("client_position")
    finding = (
        when((col("hop_count") == 0) | col("client_ip").isNull(), "unknown")
        .when(position.isNull(), "client_absent")
        .when(position == 1, "consistent")
        .otherwise("hops_before_client")
    )
    return (
        read_entries(spark, data_dir, "client_ip", "forwarded_for")
        .withColumn("hops", _parse_proxy_chain(col("forwarded_for")))
        .select(
            "entry_id",
            "client_ip",
            size("hops").alias("hop_count"),
            try_element_at("hops", lit(1)).alias("first_hop"),
            try_element_at("hops", lit(-1)).alias("last_hop"),
            nullifzero(array_position("hops", col("client_ip")))
            .cast("int")
            .alias("client_position"),
        )
        .withColumn("finding", finding)
    )


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    min_km: float = 100.0,
    max_km_per_hour: float = 900.0,
) -> DataFrame:
    """Find consecutive submissions from an account whose locations are too far apart for the elapsed time."""
    geolocated = read_submissions(spark, data_dir, "account_id", "location").filter(
        col("account_id").isNotNull()
        & col("location.latitude").between(-90, 90)
        & col("location.longitude").between(-180, 180)
    )
    order = ["requested_at", "trace_id"]
    return (
        with_previous(
            geolocated,
            ["account_id"],
            order,
            time_slice("requested_at"),
            [*order, "location"],
        )
        .select(
            "trace_id",
            col("previous.trace_id").alias("previous_trace_id"),
            "account_id",
            "requested_at",
            (
                unix_seconds("requested_at") - unix_seconds("previous.requested_at")
            ).alias("gap_seconds"),
            great_circle_km(col("previous.location"), col("location")).alias(
                "distance_km"
            ),
        )
        .filter(
            col("distance_km")
            > greatest(lit(min_km), col("gap_seconds") * max_km_per_hour / 3600)
        )
    )


def lockstep_account_pairs(
    spark: SparkSession, data_dir: str, within_ms: int = 5000
) -> DataFrame:
    """Find account pairs that entered multiple launches from the same IP within ``within_ms`` of each other."""
    visits = read_entries(
        spark, data_dir, "account_id", "launch_id", "client_ip", "created_at"
    ).select(
        col("account_id").alias("actor"),
        col("launch_id").alias("occasion"),
        col("client_ip").alias("place"),
        unix_millis("created_at").alias("time"),
    )
    return recurring_pairs(visits.dropna(), within_ms).toDF(
        "account_a", "account_b", "launch_count", "min_gap_ms"
    )


def _normalize_address(address: Column) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII characters."""
    lowercased = translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(lowercased, r"[\p{ASCII}&&[^a-z0-9]]", "")


def similar_addresses(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find near-duplicate shipping addresses per postal code, which may indicate one recipient posing as many."""
    addresses = read_entries(spark, data_dir, "shipping").select(
        col("shipping.address.postalCode").alias("block"),
        _normalize_address(col("shipping.address.address1")).alias("text"),
    )
    return similar_pairs(addresses, threshold).toDF(
        "postal_code", "address_a", "address_b", "similarity"
    )
