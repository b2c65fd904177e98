"""Join helpers for skewed or nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from drawlake.operators.projection import with_computed


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after the join
    silently disables this. Joining on temporary copies of the keys meets both conditions. Spark
    still broadcasts a side that it finds to be small enough.
    """
    join_keys = {f"_join_{key}": col(key) for key in on}
    joined = with_computed(left, **join_keys).join(
        with_computed(right, **join_keys).drop(*on), list(join_keys), how
    )
    return joined.drop(*join_keys)


def null_safe_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Perform a left semi join on all columns of ``right``, using null-safe equality."""
    renamed = right.toDF(*[f"_wanted_{name}" for name in right.columns])
    conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in right.columns
    ]
    return left.join(renamed, conditions, "left_semi")


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism so that small but compute-heavy data uses all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
