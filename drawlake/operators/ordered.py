"""Skew-resistant operations on the ordered rows of each key.

A window partitioned by the key alone would send a hot key to one task. Instead, first and last
rows are found with aggregates, which benefit from map-side partial aggregation. Lag and running
aggregates split each key into slices, compute within each slice, and send only the slice boundary
rows to a single task per key. ``slice_of`` is the expression that assigns a row to a slice, such as
``time_slice``. It must be non-null and non-decreasing along ``order``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)

from drawlake.functions.times import time_bucket

# A window partition holds one key's rows for this interval, or two boundary rows per interval.
SLICE_SECONDS = 10


def time_slice(column: str) -> Column:
    """Return the slice expression for rows ordered by the given timestamp column."""
    return time_bucket(col(column), SLICE_SECONDS)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``; nulls sort first."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order``; nulls sort first."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def ordered_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Pack all non-key columns into a struct that sorts by the ``order`` columns first."""
    return struct(
        *order, *[name for name in rows.columns if name not in (*keys, *order)]
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(ordered_row(rows, keys, order)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row; null for its first row."""
    lagged = lag(struct(*columns))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    sliced = rows.withColumn("_slice", slice_of).withColumns(
        {
            "previous": lagged.over(slice_window),
            "_is_last": lead("_slice").over(slice_window).isNull(),
        }
    )
    is_interior = col("previous").isNotNull() & ~col("_is_last")
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_slice"))
    ).orderBy(*order)
    filled = sliced.withColumn(
        "previous", coalesce("previous", lagged.over(boundary_window))
    )
    return filled.drop("_slice", "_is_last")


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: Column,
) -> DataFrame:
    """Add the per-key cumulative sum (``running``) and total (``overall``) of a non-null value."""

    def add(preceding_sum: Column, slice_sum: Column) -> Column:
        return zeroifnull(preceding_sum) + slice_sum

    return _with_running_aggregate(rows, keys, order, slice_of, value, F.sum, add)


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: Column,
) -> DataFrame:
    """Add the per-key cumulative maximum (``running``) and overall maximum (``overall``) of a value."""
    return _with_running_aggregate(rows, keys, order, slice_of, value, F.max, greatest)


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: Column,
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_slice_window = slice_window.orderBy(*order)
    sliced = rows.withColumn("_slice", slice_of).withColumns(
        {
            "_own": agg_func(value).over(
                ordered_slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_is_last": lead("_slice").over(ordered_slice_window).isNull(),
        }
    )
    is_last = col("_is_last")
    subtotal = agg_func(col("_own"))
    boundary_window = Window.partitionBy(*keys, when(~is_last, col("_slice"))).orderBy(
        "_slice"
    )
    preceding_slices = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_slice_aggs = struct(
        subtotal.over(preceding_slices).alias("earlier"),
        subtotal.over(all_slices).alias("overall"),
    )
    return (
        sliced.withColumn("_context", when(is_last, cross_slice_aggs))
        .withColumn("_context", F.max("_context").over(slice_window))
        .select(
            *rows.columns,
            combine_func(col("_context.earlier"), col("_own")).alias("running"),
            "_context.overall",
        )
    )
