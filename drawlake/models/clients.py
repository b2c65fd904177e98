"""Infer client software families from raw user agent strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
)

from drawlake.feeds.changes import read_entries
from drawlake.feeds.firewall import read_requests
from drawlake.functions.text import digest
from drawlake.operators.joins import skew_join
from drawlake.storage import materialize

# Minimum fraction of a product's events that must contain a token for it to be part of a family name.
CORE_SHARE = 0.15
# A family is rare if it accounts for less than this fraction of all events.
RARE_SHARE = 0.01


def tokenize_user_agent(user_agent: Column) -> Column:
    """Split a user agent into distinct lowercase words, dropping tokens with digits (versions or device models)."""
    tokens = regexp_extract_all(lower(user_agent), lit(r"[\p{L}\p{N}._-]+"), 0)
    return array_distinct(F.filter(tokens, lambda token: token.rlike(r"^\p{L}\P{N}*$")))


def product_name(user_agent: Column) -> Column:
    """Extract a user agent's self-reported product name: its first sequence of letters, lowercased."""
    return lower(regexp_extract(user_agent, r"\p{L}+", 0))


def learn_families(events: DataFrame) -> DataFrame:
    """Return one row per ``user_agent`` with its counts, inferred ``family`` and the family's share of events.

    No list of known clients is needed. Within a product, frequent tokens describe the client, such
    as its platform, while infrequent ones are device names or noise. A family is the product name
    plus the frequent tokens in the user agent, so a script that spoofs only a known product name
    ends up in its own small family.
    """
    agents = materialize(
        events.filter(col("user_agent") != "")
        .groupBy("user_agent")
        .agg(
            count("trace_id").alias("request_count"),
            count("entry_id").alias("entry_count"),
        )
        .withColumns(
            {
                "agent_id": digest(col("user_agent")),
                "product": product_name(col("user_agent")),
            }
        ),
        "user-agents",
    )
    event_count = F.sum(col("request_count") + col("entry_count"))
    tokens = agents.withColumn("word", explode(tokenize_user_agent(col("user_agent"))))
    products = agents.groupBy("product").agg(event_count.alias("product_seen"))
    core_tokens = skew_join(
        tokens.groupBy("product", "word").agg(event_count.alias("seen")),
        products,
        ["product"],
    ).filter(
        (col("seen") >= CORE_SHARE * col("product_seen"))
        & (col("word") != col("product"))
    )
    agent_tokens = (
        skew_join(tokens, core_tokens, ["product", "word"], "left_semi")
        .groupBy("agent_id")
        .agg(sort_array(collect_list("word")).alias("words"))
    )
    labelled = agents.join(agent_tokens, "agent_id", "left").withColumn(
        "family", concat_ws(" ", "product", "words")
    )
    families = labelled.groupBy("family").agg(
        count("*").alias("family_variants"), event_count.alias("seen")
    )
    share = col("seen") / agents.agg(event_count).scalar()
    return skew_join(
        labelled, families.withColumn("family_share", share), ["family"]
    ).select(
        "user_agent",
        "request_count",
        "entry_count",
        "family",
        "family_variants",
        "family_share",
        (col("family_share") < RARE_SHARE).alias("is_rare"),
    )


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the user agents from both feeds into client families to surface rare scripted clients."""
    requests = read_requests(spark, data_dir, "user_agent").select(
        "user_agent", "trace_id"
    )
    entries = read_entries(spark, data_dir, "user_agent").select(
        "user_agent", "entry_id"
    )
    return learn_families(requests.unionByName(entries, allowMissingColumns=True))
