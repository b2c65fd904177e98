"""Readers for analysts' account reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from drawlake.operators.ordered import last_per_key
from drawlake.sources.tables import read_table

REVIEW_ORDER = ("reviewed_at", "review_id")


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews that have a decision (non-null ``is_bot``)."""
    return read_table(spark, data_dir, "account_reviews").filter(
        col("is_bot").isNotNull()
    )


def read_latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest review decision for each account that has one."""
    return last_per_key(read_decisions(spark, data_dir), ["account_id"], REVIEW_ORDER)
