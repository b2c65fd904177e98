"""Account-level models: bot classification and unsupervised behaviour clustering."""

import logging
import math
import posixpath
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    stddev_pop,
    when,
)

from drawlake.feeds.changes import is_paid, is_winner, read_entries
from drawlake.feeds.firewall import read_requests
from drawlake.feeds.reviews import read_latest_decisions
from drawlake.functions.text import extract_digits
from drawlake.functions.times import millis_between
from drawlake.models import logistic
from drawlake.models.clients import product_name
from drawlake.operators.joins import skew_join
from drawlake.operators.projection import kind_value_array
from drawlake.plans.correlation import ENTRY_FIELDS, REQUEST_FIELDS, request_activity
from drawlake.sources.tables import read_table
from drawlake.storage import materialize, scratch_folder, write_parquet_table

logger = logging.getLogger(__name__)

CUT_OFF = datetime(2025, 1, 1, tzinfo=UTC)

REQUEST_COUNTS = (
    "request_count",
    "entry_request_count",
    "refused_count",
    "ip_count",
    "device_count",
)

# Buckets for the number of accounts sharing an identifier. Two suggest a household and very many a gateway,
# so risk is not proportional to the count and each bucket gets its own model weight.
SHARING_BUCKETS = {
    "pair": (2, 2),
    "handful": (3, 15),
    "dozens": (16, 63),
    "multitude": (64, math.inf),
}


def _sharing_features(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the fraction of each account's IP and phone number usage that falls in each sharing bucket."""
    ip_cols = {"ip": col("ip")}
    phone_cols = {"phone": extract_digits(col("shipping.recipient.phoneNumber"))}
    usage_counts = (
        requests.select("account_id", inline(kind_value_array(**ip_cols)))
        .union(entries.select("account_id", inline(kind_value_array(**phone_cols))))
        .dropna()
        .groupBy("account_id", "kind", "value")
        .agg(count("*").alias("uses"))
    )
    account_counts = usage_counts.groupBy("kind", "value").agg(
        count("*").alias("crowd")
    )

    def usage_ratio(kind: str, bounds: tuple[float, float]) -> Column:
        uses_of_kind = when(col("kind") == kind, col("uses"))
        return F.sum(when(col("crowd").between(*bounds), uses_of_kind)) / F.sum(
            uses_of_kind
        )

    ratios = [
        usage_ratio(kind, bounds).alias(f"{kind}_of_{name}")
        for kind in ip_cols | phone_cols
        for name, bounds in SHARING_BUCKETS.items()
    ]
    return (
        skew_join(usage_counts, account_counts, ["kind", "value"])
        .groupBy("account_id")
        .agg(*ratios)
    )


def _fraction_where(condition: Column) -> Column:
    return avg(condition.cast("double"))


def build_behaviour_features(
    requests: DataFrame, entries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one feature row for each account in either feed. No feature uses review data.

    Features were selected by backward elimination, cross-validated on the training accounts only.
    """
    request_features = requests.groupBy("account_id").agg(
        log1p(count("*")).alias("request_volume"),
        log1p(count_if("is_entry")).alias("submission_volume"),
        log1p(count_if("refused")).alias("refused_volume"),
        log1p(countDistinct("ip")).alias("ip_volume"),
        _fraction_where(col("is_entry")).alias("submission_share"),
        _fraction_where(col("refused")).alias("refused_share"),
    )
    delay_seconds = F.abs(millis_between(col("opens_at"), col("created_at"))) / 1000
    entry_features = (
        entries.join(calendar, "launch_id", "left")
        .groupBy("account_id")
        .agg(
            log1p(count("*")).alias("entry_volume"),
            log1p(countDistinct("launch_id")).alias("launch_volume"),
            _fraction_where(is_winner()).alias("winner_share"),
            _fraction_where(is_paid().eqNullSafe(True)).alias("paid_share"),
            _fraction_where(col("status") == "REJECTED").alias("rejected_share"),
            avg(exp(-delay_seconds / 10)).alias("enters_within_seconds"),
            avg(exp(-delay_seconds / 100)).alias("enters_within_minutes"),
            F.max(product_name(col("user_agent"))).alias("client"),
        )
    )
    features = request_features.join(entry_features, "account_id", "full").filter(
        col("account_id").isNotNull()
    )
    return features.join(_sharing_features(requests, entries), "account_id", "left")


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Train a bot classifier on reviews before ``cut_off``, evaluate it on the rest, and score all accounts.

    Writes the model to ``<output>/model`` and the test set metrics to ``<output>/quality``.
    """
    output = output or scratch_folder(spark, "bot-classifier")
    reviewed_at = col("reviewed_at")
    split = (
        when(reviewed_at < cut_off, "train")
        .when(reviewed_at >= cut_off, "test")
        .otherwise("unlabelled")
    )
    accounts = build_behaviour_features(
        read_requests(spark, data_dir, *REQUEST_FIELDS),
        read_entries(
            spark, data_dir, *ENTRY_FIELDS, "user_agent", "shipping", "payment_status"
        ),
        read_table(spark, data_dir, "launch_calendar"),
    )
    feature_cols = accounts.columns[1:]
    labelled = accounts.join(
        read_latest_decisions(spark, data_dir), "account_id", "left"
    )
    examples = materialize(
        labelled.select(
            *accounts.columns, split.alias("split"), col("is_bot").alias("label")
        ),
        "examples",
    )

    model_dir = posixpath.join(output, "model")
    logistic.fit(
        examples.filter("split = 'train'"), feature_cols, regularization=0.05
    ).save(model_dir)
    scores = logistic.with_bot_score(PipelineModel.load(model_dir), examples)
    metrics = write_parquet_table(
        logistic.quality(scores.filter("split = 'test'")),
        posixpath.join(output, "quality"),
    )
    logger.info(
        "Saved the model to %s; on the test accounts: %s",
        model_dir,
        metrics.first().asDict(),
    )
    return scores.select("account_id", "split", "label", "bot_score")


def account_behaviour_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster accounts by their request counts so analysts can review similar accounts together.

    K-means runs on standardised log counts. Accounts with identical counts are aggregated into one
    weighted point, which makes it cheap to run several restarts and keep the lowest-cost model.
    """
    activity = request_activity(read_requests(spark, data_dir, *REQUEST_FIELDS))
    accounts = materialize(activity.select("account_id", *REQUEST_COUNTS), "activity")
    log_counts = [log1p(name) for name in REQUEST_COUNTS]
    moments = accounts.agg(
        *[array(avg(value), stddev_pop(value)) for value in log_counts]
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_counts, moments)
        if stddev
    ]
    if not z_scores:
        return accounts.withColumn("cluster", lit(0))

    features = array_to_vector(array(*z_scores)).alias("features")
    points = materialize(accounts.groupBy(*REQUEST_COUNTS).count(), "points").select(
        features, "count"
    )
    estimators = [
        KMeans(k=num_clusters, weightCol="count", seed=seed, maxIter=40)
        for seed in range(restarts)
    ]
    with ThreadPoolExecutor(restarts) as pool:
        best = min(
            pool.map(lambda kmeans: kmeans.fit(points), estimators),
            key=lambda model: model.summary.trainingCost,
        )
    clustered = best.transform(accounts.select("*", features))
    return clustered.select(*accounts.columns, col("prediction").alias("cluster"))
