"""Temporal proximity operators that avoid joining all pairs of rows with the same key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from drawlake.operators.joins import skew_join
from drawlake.operators.ordered import time_slice, with_running_sum
from drawlake.storage import materialize

# Identifies a time slot at one place. Any two visits in a slot are within the maximum gap.
_SLOT_KEYS = ("occasion", "place", "slot")


def count_nearby(
    rows: DataFrame, events: DataFrame, key: str, time_col: str, seconds: int
) -> DataFrame:
    """Add ``nearby``, the count of same-key events within ``seconds`` of each row. Rows must be distinct.

    A range join would emit every matching pair. Taking the difference of the key's cumulative event
    count at the two bounds of each row's range keeps the work linear.
    """
    micros = unix_micros(time_col)
    radius_micros = seconds * 1_000_000
    matching_events = skew_join(
        events.dropna(subset=[key]), rows.select(key).distinct(), [key], "left_semi"
    )
    event_counts = matching_events.groupBy(key, col(time_col).alias("at")).agg(
        count("*").alias("events")
    )
    bounds = array(
        struct(
            timestamp_micros(micros - radius_micros - 1).alias("at"),
            lit(-1).alias("sign"),
        ),
        struct(
            timestamp_micros(micros + radius_micros).alias("at"), lit(1).alias("sign")
        ),
    )
    # Null keys match no events, so salt them to avoid a skewed partition.
    null_key_salt = when(col(key).isNull(), xxhash64(*rows.columns)).alias("stray")
    boundary_rows = rows.select(
        key, null_key_salt, struct(*rows.columns).alias("row"), inline(bounds)
    )
    timeline = boundary_rows.unionByName(event_counts, allowMissingColumns=True)
    return (
        with_running_sum(
            timeline,
            [key, "stray"],
            ["at", "sign"],
            time_slice("at"),
            zeroifnull("events"),
        )
        .filter(col("sign").isNotNull())
        .groupBy("row")
        .agg(F.sum(col("sign") * col("running")).alias("nearby"))
        .select("row.*", "nearby")
    )


def recurring_pairs(
    visits: DataFrame, max_gap: int, max_cell_size: int = 64, max_actor_cells: int = 256
) -> DataFrame:
    """Find actor pairs seen at the same place, at most ``max_gap`` apart, on two or more occasions.

    ``visits`` has ``actor``, ``occasion``, ``place`` and an integer ``time``. The result has the two
    actors in ascending order, the number of matching occasions, and the minimum gap.

    An actor's first and last visits in a time slot determine its co-occurrences, so only those are compared.
    They are bucketed into overlapping cells, so that any two nearby visits share one. Cells with at most
    ``max_cell_size`` visits are joined directly. In larger cells nearly all co-occurrences are coincidental,
    but a recurring pair also shares a cell on another occasion, so both cells form the join key. That is
    quadratic in an actor's cell count, so actors in more than ``max_actor_cells`` cells are also joined
    directly. These two thresholds only select the join strategy: the result is exact.
    """
    visits = materialize(
        visits.distinct().withColumn("slot", floor(col("time") / (max_gap + 1))),
        "visits",
    )
    cells = materialize(_cells(visits, max_cell_size, max_actor_cells), "cells")
    direct_matches = _join_cooccurrences(
        cells.filter("NOT crowded OR busy"), cells, ["cell"]
    )

    low_activity = cells.filter("NOT busy")
    actor_cells = low_activity.select("actor", col("cell").alias("witness")).distinct()
    cell_pairs = (
        low_activity.filter("crowded")
        .join(actor_cells, "actor")
        .filter("cell.occasion != witness.occasion")
    )
    pairs = (
        direct_matches.union(
            _join_cooccurrences(cell_pairs, cell_pairs, ["cell", "witness"])
        )
        .filter(col("gap") <= max_gap)
        .groupBy("actor_a", "actor_b")
        .agg(
            countDistinct("occasion").alias("occasions"),
            F.min("gap").alias("gap"),
            collect_set(when(col("may_be_closer"), struct(*_SLOT_KEYS))).alias(
                "unsettled"
            ),
        )
    )
    pairs = materialize(pairs.filter(col("occasions") >= 2), "pairs")
    return pairs.join(
        _min_gaps_within_slots(pairs, visits), ["actor_a", "actor_b"], "left"
    ).select(
        "actor_a", "actor_b", "occasions", least("gap", "inner_gap").alias("min_gap")
    )


def _cells(visits: DataFrame, max_cell_size: int, max_actor_cells: int) -> DataFrame:
    """Assign the first and last visit per slot to two overlapping cells, for actors with multiple occasions."""
    endpoints = (
        visits.groupBy("actor", *_SLOT_KEYS)
        .agg(
            array(F.min("time"), F.max("time")).alias("ends"),
            (count("*") > 2).alias("has_more"),
        )
        .withColumn("time", explode(array_distinct("ends")))
    )
    actor_stats = endpoints.groupBy("actor").agg(
        (F.min("occasion") != F.max("occasion")).alias("recurs"),
        (2 * count("*") > max_actor_cells).alias("busy"),
    )

    def build_cell(offset: int) -> Column:
        return struct("occasion", "place", (col("slot") + offset).alias("number"))

    cell_visits = skew_join(endpoints, actor_stats.filter("recurs"), ["actor"]).select(
        "actor",
        "time",
        "slot",
        "has_more",
        "busy",
        explode(array(build_cell(0), build_cell(1))).alias("cell"),
    )
    cell_stats = cell_visits.groupBy("cell").agg(
        (count("*") > max_cell_size).alias("crowded"),
        (F.min("actor") != F.max("actor")).alias("mixed"),
    )
    return skew_join(cell_visits, cell_stats.filter("mixed").drop("mixed"), ["cell"])


def _join_cooccurrences(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    other_visits = right.select(
        *join_keys, struct("actor", "time", "slot", "has_more").alias("other")
    )
    return (
        left.join(other_visits, join_keys)
        .filter("actor != other.actor")
        .select(
            least("actor", "other.actor").alias("actor_a"),
            greatest("actor", "other.actor").alias("actor_b"),
            *("cell.occasion", "cell.place", "slot"),
            F.abs(col("time") - col("other.time")).alias("gap"),
            expr("slot = other.slot AND (has_more OR other.has_more)").alias(
                "may_be_closer"
            ),
        )
    )


def _min_gaps_within_slots(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each pair's minimum gap in slots with skipped visits. Only consecutive visits need comparing."""
    pair_keys = ["actor_a", "actor_b"]
    actor_slots = pairs.select(*pair_keys, inline("unsettled")).withColumn(
        "actor", explode(array(*pair_keys))
    )
    window = Window.partitionBy(*pair_keys, *_SLOT_KEYS).orderBy("time")
    gap = when(
        lag("actor").over(window) != col("actor"),
        col("time") - lag("time").over(window),
    )
    gaps = skew_join(actor_slots, visits, ["actor", *_SLOT_KEYS]).withColumn("gap", gap)
    return gaps.groupBy(*pair_keys).agg(F.min("gap").alias("inner_gap"))
