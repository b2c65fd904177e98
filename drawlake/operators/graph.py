"""Graph algorithms implemented as iterative joins.

The graph is bipartite: members link to groups rather than to each other, so a group of a million
members needs only a million rows. Iterations are materialized to shared scratch storage, which
truncates lineage and lets a job tolerate executor loss.
"""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from drawlake.operators.joins import skew_join
from drawlake.storage import materialize, scratch_folder, write_parquet_table

# Number of Arrow batches of edges that a task merges at a time, to bound memory usage.
_BATCHES_PER_MERGE = 50

# Number of pointer-jumping joins between materializations.
_JUMPS_PER_ITERATION = 3

# Iterations within one query plan reuse the membership shuffles, but long plans are slow to optimise.
_ITERATIONS_PER_PLAN = 2


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with the smallest member in its connected component.

    Members are connected through shared groups. A null ``group`` creates no edges.
    """
    memberships = materialize(
        memberships.select("member", "group").distinct(), "memberships"
    )
    non_null = memberships.dropna()
    group_labels = non_null.groupBy("group").agg(F.min("member").alias("label"))
    edges = (
        skew_join(non_null, group_labels, ["group"])
        .filter("member != label")
        .select("member", "label")
    )
    labelled = (
        memberships.select("member")
        .distinct()
        .join(component_labels(edges), "member", "left")
    )
    return labelled.withColumn("label", coalesce("label", "member"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Reduce the edges to one per member, pointing to the smallest node in its component.

    Each input edge must point from a ``member`` to a smaller ``label``. Alternating large-star and
    small-star steps (Kiveris et al., 2014) converge in few iterations even for long chains.
    Each task first merges its own edges locally.
    """
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_merge_locally, edges.schema), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_labels(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("member").alias(key_alias)).agg(
        F.min("label").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum label, if it has one."""
    joined = skew_join(edges, _min_labels(edges, "label"), ["label"], "left")
    return joined.select(
        "member", coalesce("lowest", "label").alias("label")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_labels(edges, "member"), ["member"])
    src = when(col("label") == col("lowest"), col("member")).otherwise(col("label"))
    return joined.select(src.alias("member"), col("lowest").alias("label"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple labels or appears as both a member and a label."""
    nodes = edges.select("member").union(edges.select("label").distinct())
    return nodes.groupBy("member").count().filter(col("count") > 1).isEmpty()


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges to the smallest node of each local component."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["member"].chunks + edges["label"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
        labels = np.arange(len(nodes))
        while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
            np.minimum.at(
                labels,
                np.maximum(src_labels, dst_labels),
                np.minimum(src_labels, dst_labels),
            )
            while not np.array_equal(labels, compressed := labels[labels]):
                labels = compressed
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
        )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` with a ``parent``. Both are null if its path has a cycle.

    Pointer jumping quadruples the path length each iteration, so a chain of n edges takes about log4(n)
    iterations. Once an iteration resolves no nodes, the rest must be in a cycle or lead to one.
    """
    has_parent = edges.select(col("node").alias("root"), lit(True).alias("open"))
    paths = edges.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    paths = skew_join(paths, has_parent, ["root"], "left")
    unresolved_count = None
    while True:
        paths = materialize(paths, "walks")
        previous_count = unresolved_count
        unresolved_count = paths.filter("open").count()
        if unresolved_count in (0, previous_count):
            break
        jump_table = paths.select(
            col("node").alias("root"), struct("root", "depth", "open").alias("next")
        )
        extended = paths.filter("open")
        for _ in range(_JUMPS_PER_ITERATION):
            extended = skew_join(extended, jump_table, ["root"], "left").select(
                "node",
                coalesce("next.root", "root").alias("root"),
                (col("depth") + zeroifnull("next.depth")).alias("depth"),
                "next.open",
            )
        paths = paths.filter(col("open").isNull()).unionByName(extended)
    is_resolved = col("open").isNull()
    return paths.select(
        "node",
        *[when(is_resolved, col(name)).alias(name) for name in ("root", "depth")],
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest ``source`` and its distance in ``hops`` for each ``member`` reachable via shared groups.

    Runs a multi-source breadth-first search, one hop per iteration. Ties are broken by the
    smallest source.
    """
    spark = memberships.sparkSession
    memberships = materialize(
        memberships.select("member", "group").distinct(), "memberships"
    )
    seeds = sources.join(memberships.select("member").distinct(), "member").selectExpr(
        "member", "member AS source"
    )
    frontier_dir = scratch_folder(spark, "frontiers")
    reached = seeds
    recent_frontiers = []
    min_source = F.min("source").alias("source")

    for hops in count():
        frontier = write_parquet_table(
            reached.withColumn("hops", lit(hops)),
            posixpath.join(frontier_dir, str(hops)),
        )
        if frontier.isEmpty():
            return spark.read.schema(frontier.schema).parquet(
                frontier_dir, recursiveFileLookup=True
            )
        # Materializing gives Spark size statistics, so it can broadcast a small frontier and not shuffle memberships.
        groups = materialize(
            skew_join(memberships, frontier, ["member"])
            .groupBy("group")
            .agg(min_source),
            "groups",
        )
        reached = (
            skew_join(memberships, groups, ["group"]).groupBy("member").agg(min_source)
        )
        recent_frontiers = [frontier, *recent_frontiers[:1]]
        for visited in recent_frontiers:
            reached = reached.join(visited, "member", "left_anti")


def propagate_scores(
    memberships: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Propagate each ``member``'s ``start`` value through shared groups and return it with the final ``score``.

    Each iteration sets a group's score to the mean of its members' scores, then sets a member's
    score to ``restart_prob * start + (1 - restart_prob) * mean(group scores)``.
    """
    if iterations < 1:
        raise ValueError("Propagation needs at least one iteration")
    df = (
        memberships.select("member", "group", "start")
        .distinct()
        .withColumn("row", monotonically_increasing_id())
    )
    encoded = original = materialize(df, "memberships")
    # Encode each member and group as its minimum row ID, so iterations shuffle integers instead of names.
    for name in ("member", "group"):
        encoded = skew_join(
            encoded,
            original.groupBy(name).agg(F.min("row").alias(f"{name}_no")),
            [name],
        )
    encoded = materialize(
        encoded.select("member_no", "group_no", "start"), "memberships"
    )

    scored = encoded.withColumnRenamed("start", "score")
    for iteration in range(1, iterations + 1):
        group_means = scored.groupBy("group_no").agg(avg("score").alias("mean"))
        scores = (
            skew_join(encoded, group_means, ["group_no"])
            .groupBy("member_no")
            .agg(
                (
                    restart_prob * F.max("start") + (1 - restart_prob) * avg("mean")
                ).alias("score")
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        scored = skew_join(encoded, scores, ["member_no"])
    return original.join(scores.withColumnRenamed("member_no", "row"), "row").select(
        "member", "start", "score"
    )
