"""Test graph algorithms against pure Python references on graphs with long chains, cycles and one skewed group."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from drawlake.operators.graph import (
    connected_components,
    find_roots,
    nearest_sources,
    propagate_scores,
)
from drawlake.session import session_settings
from tests.comparison import collect_sorted

# Disable AQE partition coalescing so that no single task sees the whole graph, as on a cluster.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_mixed_graph(chain_length):
    """Build (member, group) pairs forming a shuffled chain, one large group and small random clusters."""
    rng = random.Random(5)
    chain = rng.sample([f"c{n:03}" for n in range(chain_length)], chain_length)
    return [
        *[
            (member, f"link{n + step}")
            for n, member in enumerate(chain)
            for step in (0, 1)
        ],
        *[(f"h{n}", "hub") for n in range(200)],
        *[(f"r{rng.randrange(60)}", f"g{rng.randrange(90)}") for _ in range(70)],
        ("h7", "g1"),
    ]


def shortest_distances(memberships, start):
    """Return the minimum hop count from `start` to each reachable member, using breadth-first search."""
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        groups = {group for member, group in memberships if member in frontier}
        frontier = {
            member for member, group in memberships if group in groups
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_SETTINGS], ids=["one task", "many tasks"]
)
def test_connected_components_match_reference(spark, settings):
    memberships = make_mixed_graph(150)
    expected = {"loner": "loner"}
    for member, _ in sorted(memberships):
        if member not in expected:
            expected |= dict.fromkeys(shortest_distances(memberships, member), member)
    df = spark.createDataFrame(
        [*memberships, ("loner", None), ("h1", None)], "member string, group string"
    )
    with session_settings(spark, settings):
        assert collect_sorted(connected_components(df)) == sorted(expected.items())


def test_nearest_sources_break_ties_by_name(spark):
    memberships = make_mixed_graph(17)
    sources = ["c001", "c004", "h9", "h3", "r1", "r2", "unknown"]
    candidates = defaultdict(list)
    for source in set(sources) & {member for member, _ in memberships}:
        for member, hops in shortest_distances(memberships, source).items():
            candidates[member].append((hops, source))
    df = nearest_sources(
        spark.createDataFrame(memberships, "member string, group string"),
        spark.createDataFrame([(source,) for source in sources], "member string"),
    )
    assert collect_sorted(df.select("member", "hops", "source")) == sorted(
        (m, *min(c)) for m, c in candidates.items()
    )


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain = {n: n - 1 for n in range(1, 18)}
    cycles = {100: 100, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    edges_df = spark.createDataFrame(
        [*chain.items(), *cycles.items(), (50, 16)], "node int, parent int"
    )
    assert collect_sorted(find_roots(edges_df)) == [
        *[(node, 0, node) for node in chain],
        (50, 0, 17),
        *[(node, None, None) for node in cycles],
    ]


def test_propagate_scores_matches_reference(spark):
    memberships = set(make_mixed_graph(6))
    initial = {member: float(member in ("c002", "h7")) for member, _ in memberships}
    scores = initial
    for _ in range(3):
        means = {
            group: fmean(scores[m] for m, g in memberships if g == group)
            for _, group in memberships
        }
        scores = {
            m: 0.2 * initial[m]
            + 0.8 * fmean(means[g] for n, g in memberships if n == m)
            for m in initial
        }
    rows = [(member, group, initial[member]) for member, group in memberships]
    df = spark.createDataFrame(rows, "member string, group string, start double")
    assert dict(
        collect_sorted(propagate_scores(df, 3, 0.2).select("member", "score"))
    ) == pytest.approx(scores)
