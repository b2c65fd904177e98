"""Test the skew-safe operators against brute-force references on random rows with one hot key."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, when
from drawlake.operators.joins import skew_join
from drawlake.operators.ordered import with_previous, with_running_max, with_running_sum
from drawlake.operators.proximity import count_nearby, recurring_pairs
from drawlake.operators.similarity import similar_pairs
from drawlake.session import session_settings
from tests.comparison import final_plan, sort_rows, collect_sorted
from tests.samples import at


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (n, rng.choice(keys), rng.randrange(-50, 50), rng.randrange(-9, 99))
        for n in range(300)
    ]
    return spark.createDataFrame(
        [*rows, (300, "alone", 0, 1)], "id int, key string, time int, value int"
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_bucketed_windows_match_native_windows(events, width):
    window = Window.partitionBy("key").orderBy("time", "id")
    args = (events, ["key"], ["time", "id"], floor(col("time") / width))
    value = col("value")
    lagged_df = with_previous(*args, ["id"]).select("id", "previous.id")
    assert collect_sorted(lagged_df) == collect_sorted(
        events.select("id", lag("id").over(window))
    )
    mostly_null = when(value > 80, value)
    for operator, agg_fn, column in (with_running_sum, F.sum, value), (
        with_running_max,
        F.max,
        mostly_null,
    ):
        expected_df = events.select(
            "*",
            agg_fn(column).over(window),
            agg_fn(column).over(Window.partitionBy("key")),
        )
        assert collect_sorted(operator(*args, column)) == collect_sorted(expected_df)


def test_skew_join_splits_hot_key_between_aggregations(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 20 > 0, 0, id)")
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, settings):
        assert "skew=true" not in final_plan(
            df.join(counts_df, "key").groupBy("key").sum("id", "count")
        )
        assert "skew=true" in final_plan(
            skew_join(df, counts_df, ["key"]).groupBy("key").sum("id", "count")
        )


def test_count_nearby_uses_inclusive_bounds(spark):
    rng = random.Random(2)
    probes = [
        (n, rng.choice(["hot", "hot", "a", "none", None]), rng.randrange(200))
        for n in range(80)
    ]
    event_rows = [
        (rng.choice(["hot", "hot", "a", None]), rng.randrange(200)) for _ in range(400)
    ]
    counts_df = count_nearby(
        spark.createDataFrame(
            [(n, key, at(time)) for n, key, time in probes],
            "id int, key string, time timestamp",
        ),
        spark.createDataFrame(
            [(key, at(time)) for key, time in event_rows], "key string, time timestamp"
        ),
        "key",
        "time",
        15,
    )
    assert collect_sorted(counts_df.select("id", "nearby")) == [
        (
            n,
            sum(
                key is not None and key == event_key and abs(time - event_time) <= 15
                for event_key, event_time in event_rows
            ),
        )
        for n, key, time in probes
    ]


@pytest.mark.parametrize(("crowd", "busy"), [(10_000, 10_000), (0, 10_000), (8, 12)])
def test_recurring_pairs_match_brute_force_across_skew_thresholds(spark, crowd, busy):
    rng = random.Random(3)
    actors = [f"a{n}" for n in range(60)] + ["hot"] * 20
    visits = [
        (
            rng.choice(actors),
            rng.randrange(5),
            rng.choice(["gate"] * 4 + ["x"]),
            rng.randrange(60),
        )
        for _ in range(350)
    ]
    matches = defaultdict(list)
    for (a, occasion, place, time), (b, *other_key, other_time) in combinations(
        sorted(visits), 2
    ):
        if a != b and [occasion, place] == other_key and abs(time - other_time) <= 5:
            matches[a, b].append((occasion, abs(time - other_time)))
    expected = [
        (*pair, len(dict(gaps)), min(gap for _, gap in gaps))
        for pair, gaps in matches.items()
        if len(dict(gaps)) > 1
    ]
    df = spark.createDataFrame(
        visits, "actor string, occasion int, place string, time long"
    )
    assert len(expected) > 50
    assert collect_sorted(recurring_pairs(df, 5, crowd, busy)) == sort_rows(expected)


def test_recurring_pairs_exclude_self_pairs_for_hot_actor(spark):
    hot_df = spark.range(200_000).selectExpr(
        "'busy' AS actor", "id % 2 AS occasion", "'gate' AS place", "id * 5 AS time"
    )
    others = [
        ("near", 0, "gate", 2503),
        ("near", 1, "gate", 7512),
        ("once", 0, "gate", 9),
        ("once", 1, "away", 9),
    ]
    assert collect_sorted(
        recurring_pairs(hot_df.union(spark.createDataFrame(others)), 5000)
    ) == [("busy", "near", 2, 3)]


def _similar_by_brute_force(texts, threshold):
    trigrams = {
        row: {row[1][i : i + 3] for i in range(len(row[1]) - 2)}
        for row in texts
        if None not in row
    }
    return sort_rows(
        (a[0], a[1], b[1], similarity)
        for a, b in combinations(sorted(row for row in trigrams if trigrams[row]), 2)
        if a[0] == b[0]
        and (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= threshold
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base_texts = [
        "".join(rng.choices("abcde\U0001f600", k=rng.randrange(2, 24)))
        for _ in range(40)
    ]

    def mutate(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", "a", "xy"])
            + text[index + rng.randrange(2) :]
        )

    blocks = ["hot"] * 4 + ["x", None]
    return [
        (rng.choice(blocks), mutate(rng.choice(base_texts))) for _ in range(600)
    ] + [("x", None)]


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.6, 2000), (0.3, 2000), (0.6, 1), (0.5, 6)]
)
def test_similarity_join_matches_brute_force(spark, texts, threshold, crowd):
    expected = _similar_by_brute_force(texts, threshold)
    assert any(similarity == threshold for *_, similarity in expected)
    df = spark.createDataFrame(texts, "block string, text string")
    assert collect_sorted(similar_pairs(df, threshold, crowd)) == expected
