"""Graph analysis of accounts and entries: account rings, re-entry chains and proximity to known bots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit, nvl2

from drawlake.feeds.changes import read_entries
from drawlake.feeds.firewall import read_requests, read_submissions
from drawlake.feeds.reviews import read_latest_decisions
from drawlake.functions.text import extract_digits
from drawlake.operators.graph import (
    connected_components,
    find_roots,
    nearest_sources,
    propagate_scores,
)
from drawlake.operators.joins import skew_join
from drawlake.operators.projection import kind_value_array
from drawlake.storage import materialize


def _memberships(requests: DataFrame, **identifiers: Column) -> DataFrame:
    """Build account-to-identifier edges, prefixing each identifier with its kind to avoid collisions.

    A missing identifier yields a null ``group``.
    """
    edges = requests.filter(col("account_id").isNotNull()).select(
        "account_id", inline(kind_value_array(**identifiers))
    )
    return edges.select(
        col("account_id").alias("member"),
        concat("kind", lit(":"), "value").alias("group"),
    )


def _known_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_latest_decisions(spark, data_dir)
        .filter("is_bot")
        .select(col("account_id").alias("member"))
    )


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group submitting accounts into rings: connected components over shared devices or phone numbers."""
    submissions = read_submissions(
        spark, data_dir, "account_id", "device", "phone_number"
    )
    rings = connected_components(
        _memberships(
            submissions, device=col("device"), phone=extract_digits(col("phone_number"))
        )
    )
    return skew_join(rings, rings.groupBy("label").count(), ["label"]).select(
        col("member").alias("account_id"),
        col("label").alias("ring_id"),
        col("count").alias("ring_size"),
    )


def reentry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry's root entry by following the ``previous_entry_id`` references in submissions."""
    entries = read_entries(spark, data_dir, "checkout_id").select(
        "entry_id", "checkout_id"
    )
    parent_refs = (
        read_submissions(spark, data_dir, "checkout_id", "previous_entry_id")
        .dropna(subset=["checkout_id", "previous_entry_id"])
        .groupBy("checkout_id")
        .agg(F.min("previous_entry_id").alias("claim"))
    )
    nodes = materialize(
        skew_join(entries, parent_refs, ["checkout_id"], "left").select(
            "entry_id", "claim"
        ),
        "claims",
    )
    valid_parents = nodes.select(col("entry_id").alias("parent"))
    edges = skew_join(
        nodes.dropna().toDF("node", "parent"), valid_parents, ["parent"], "left_semi"
    )
    chains = edges.join(find_roots(edges), "node").withColumnRenamed("node", "entry_id")
    return nodes.join(chains, "entry_id", "left").select(
        "entry_id",
        col("parent").alias("parent_id"),
        nvl2("parent", "root", "entry_id").alias("root_id"),
        nvl2("parent", "depth", lit(0)).cast("int").alias("depth"),
        (col("parent").isNotNull() & col("root").isNull()).alias("loops"),
    )


def bot_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each account to the nearest confirmed bot, to prioritize the review queue."""
    requests = read_requests(spark, data_dir, "account_id", "device")
    distances = nearest_sources(
        _memberships(requests, device=col("device")).dropna(),
        _known_bots(spark, data_dir),
    )
    return distances.select(
        col("member").alias("account_id"), "hops", col("source").alias("nearest_bot")
    )


def bot_risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Propagate a risk score between 0 and 1 from confirmed bots across shared devices and IPs."""
    requests = read_requests(spark, data_dir, "account_id", "device", "ip")
    memberships = (
        _memberships(requests, device=col("device"), ip=col("ip")).dropna().distinct()
    )
    bots = _known_bots(spark, data_dir).withColumn("start", lit(1.0))
    seeded = skew_join(memberships, bots, ["member"], "left").fillna({"start": 0.0})
    return propagate_scores(seeded, iterations, restart_prob).select(
        col("member").alias("account_id"),
        (col("start") > 0).alias("is_source"),
        col("score").alias("risk"),
    )
