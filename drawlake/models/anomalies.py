"""Anomaly detection on hourly traffic per client IP."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    timestamp_seconds,
    zeroifnull,
)

from drawlake.feeds.firewall import read_requests
from drawlake.functions.times import time_bucket
from drawlake.storage import materialize

COUNTS = (
    "request_count",
    "submission_count",
    "refused_count",
    "anonymous_count",
    "account_count",
    "device_count",
)

# With six normally distributed features, about 3 in 10,000 rows exceed this Mahalanobis distance.
ANOMALY_THRESHOLD = 5.0

# Added to every variance to keep the distance finite when a count is constant in normal traffic.
_VARIANCE_FLOOR = 0.05


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic counts by ``ip`` and hour."""
    hour = timestamp_seconds(time_bucket(col("requested_at"), 3600) * 3600)
    return (
        requests.filter(col("ip").isNotNull())
        .groupBy("ip", hour.alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if("is_entry").alias("submission_count"),
            count_if("refused").alias("refused_count"),
            count_if(col("account_id").isNull()).alias("anonymous_count"),
            countDistinct("account_id").alias("account_count"),
            countDistinct("device").alias("device_count"),
        )
    )


def _fit_whitened_residuals(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Fit a multivariate Gaussian in a single aggregation and return each feature's whitened residual."""
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    means, second_moments = df.agg(
        array(*[zeroifnull(avg(feature)) for feature in features]),
        array(*[zeroifnull(avg(features[i] * features[j])) for i, j in pairs]),
    ).first()
    covariance = np.empty((len(features), len(features)))
    for (i, j), moment in zip(pairs, second_moments):
        covariance[i, j] = covariance[j, i] = moment - means[i] * means[j]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    whitening = eigenvectors / np.sqrt(eigenvalues + _VARIANCE_FLOOR) @ eigenvectors.T
    deviations = [feature - mean for feature, mean in zip(features, means)]
    return [
        sum(deviation * weight for deviation, weight in zip(deviations, row))
        for row in whitening.tolist()
    ]


def _l2_norm(vector: Sequence[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in vector))


def with_anomaly_scores(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``main_factor``, the count that contributes most.

    The score is the Mahalanobis distance of the log counts. The model is refitted without the
    outliers from the first fit, so abusive traffic does not distort the baseline.
    """
    features = [log1p(name) for name in count_cols]
    inliers = df.filter(
        _l2_norm(_fit_whitened_residuals(df, features)) <= ANOMALY_THRESHOLD
    )
    residuals = _fit_whitened_residuals(inliers, features)
    factors = [
        struct(F.abs(resid).alias("size"), lit(name).alias("name"))
        for resid, name in zip(residuals, count_cols)
    ]
    return df.withColumn("anomaly_score", _l2_norm(residuals)).withColumns(
        {
            "is_anomaly": col("anomaly_score") > ANOMALY_THRESHOLD,
            "main_factor": greatest(*factors)["name"],
        }
    )


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of hourly per-IP traffic and score each IP and hour against it."""
    requests = read_requests(spark, data_dir, "ip", "account_id", "device", "refused")
    return with_anomaly_scores(
        materialize(hourly_traffic(requests), "hourly-traffic"), COUNTS
    )
