"""Monitors on the deduplicated change feed: current entries, status counts and unpaid winners."""

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from drawlake.feeds.attributes import STATE_FIELDS
from drawlake.feeds.changes import (
    CHANGE_ORDER,
    is_paid,
    is_remove,
    is_winner,
    get_latest_changes,
)
from drawlake.operators.ordered import first_per_key
from drawlake.sinks.keyed import KeyedTable
from drawlake.storage import exists
from drawlake.streaming.clean import (
    aggregate_with_new_flag,
    change_feed,
    relay_revised_changes,
)
from drawlake.streaming.job import StreamJob, foreach_batch_writer
from drawlake.streaming.state import fold_by_key

PAYMENT_MINUTES = 30

_STATE = (*CHANGE_ORDER, *STATE_FIELDS)


def _latest_changes(
    job: StreamJob,
    feed_name: str,
    fields: Sequence[str] = STATE_FIELDS,
    mark_new: bool = False,
) -> DataFrame:
    """Return the latest change per key from a ``changes_with_revisions`` feed, with an ``is_disputed`` flag.

    If ``mark_new`` is set, also add an ``is_new`` flag for keys first seen in the current batch.
    """
    keyed_changes = job.feed(feed_name).withColumn(
        "key", explode(coalesce("disputed", array("entry_id")))
    )
    aggs = F.max(struct(*CHANGE_ORDER, *fields)).alias("last"), (
        count("disputed") > 0
    ).alias("is_disputed")
    latest = (
        aggregate_with_new_flag(keyed_changes, ["key"], *aggs)
        if mark_new
        else keyed_changes.groupBy("key").agg(*aggs)
    )
    return latest.selectExpr(
        "key AS entry_id", "last.*", *latest.drop("key", "last").columns
    )


def _recompute_disputed_keys(
    job: StreamJob, feed_name: str, batch: DataFrame
) -> DataFrame:
    """Recompute the few disputed keys in a ``_latest_changes`` batch from the full feed.

    A revision may retract the change held in state. A key with no remaining changes gets a null ``event_id``.
    """
    disputed = batch.where("is_disputed").drop(*_STATE)
    if not disputed.count():
        return batch
    deduplicated = first_per_key(
        job.relayed(feed_name), ["event_id"], ["sequence_number"]
    ).select("entry_id", *_STATE)
    corrected = disputed.join(
        get_latest_changes(deduplicated.join(disputed, "entry_id", "left_semi")),
        "entry_id",
        "left",
    )
    return batch.where("NOT is_disputed").union(corrected.select(*batch.columns))


def track_entries(job: StreamJob, feed_name: str) -> KeyedTable:
    """Upsert the latest change per key from a ``changes_with_revisions`` feed, storing deletes as tombstones.

    The query state holds the latest change seen so far, so an out-of-order change never overwrites a newer one.
    """

    def to_entry_rows(changes: DataFrame) -> DataFrame:
        return changes.select(
            "entry_id",
            is_remove().alias("is_deleted"),
            *[when(~is_remove(), col(name)).alias(name) for name in STATE_FIELDS],
            "changed_at",
            col("event_id").alias("last_event_id"),
        )

    latest = _latest_changes(job, feed_name)
    table = job.table("entries", ["entry_id"], to_entry_rows(latest))

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        entries = to_entry_rows(_recompute_disputed_keys(job, feed_name, batch))
        return table.merge(
            entries.withColumn("gone", col("last_event_id").isNull()),
            batch_id,
            delete="gone",
        )

    job.run(entries=foreach_batch_writer(latest, upsert_batch, reused=True))
    return table


def count_statuses(job: StreamJob, feed_name: str) -> KeyedTable:
    """Maintain counts of non-deleted and paid entries per launch and status from a ``changes_with_revisions`` feed.

    The state store tracks each key's current group. A batch decrements the old group and increments the new
    group of each updated key, so it reads only those keys and the small counts table.
    Tracking group transitions costs a Python call per key, so it starts only with the key's second batch.
    """

    def prepare_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return _recompute_disputed_keys(job, feed_name, batch).withColumn(
            "version", lit(batch_id).cast("bigint")
        )

    def stage_updates(name: str, latest: DataFrame) -> DataFrame:
        job.relay(prepare_batch, **{name: latest.selectExpr("*", "0L AS version")})
        return job.feed(name)

    group_cols = ["launch_id", "status"]
    if exists(job.spark, job.path("checkpoints", "entry_updates")):
        # This checkpoint's state has no new-key flag, and Spark cannot extend an existing checkpoint's state schema.
        deltas = _transition_count_deltas(
            stage_updates("entry_updates", _latest_changes(job, feed_name))
        )
        output_mode = "append"
    else:
        updates = stage_updates(
            "entry_places",
            _latest_changes(
                job, feed_name, [*group_cols, "payment_status"], mark_new=True
            ),
        )
        deltas = _initial_count_deltas(updates).union(
            _transition_count_deltas(updates.where("NOT is_new"))
        )
        output_mode = "update"

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in ("entry_count", "paid_count")]
        )

    deltas = deltas.selectExpr(
        *group_cols, "weight AS entry_count", "weight * int(paid) AS paid_count"
    )
    counts = job.table("status_counts", group_cols, sum_counts(deltas))

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        # Materialize the batch first so the stateful operators' sorts and the hash aggregation run in separate tasks.
        batch.count()
        totals = sum_counts(
            batch.union(
                counts.read(batch_id, wanted=batch.select(*group_cols).distinct())
            )
        )
        return counts.merge(
            totals.withColumn("empty", col("entry_count") == 0),
            batch_id,
            delete="empty",
        )

    job.run(
        status_counts=foreach_batch_writer(
            deltas, upsert_batch, output_mode, reused=True
        )
    )
    return counts


def _count_contribution() -> Column:
    """Return a struct of an update's version, weight and count group. The weight is 0 for a deleted key."""
    weight = (~is_remove()).eqNullSafe(True).cast("int").alias("weight")
    return struct(
        "version",
        weight,
        "launch_id",
        "status",
        is_paid().eqNullSafe(True).alias("paid"),
    )


def _initial_count_deltas(updates: DataFrame) -> DataFrame:
    """Return count deltas that add each new key to its initial group and retract it on its next update."""
    timestamped = updates.withColumn(
        "returned_at", when(~col("is_new"), current_timestamp())
    )
    key_states = aggregate_with_new_flag(
        timestamped,
        ["entry_id"],
        F.max(when(col("is_new"), _count_contribution())).alias("first"),
        (F.min("returned_at") == F.max("returned_at"))
        .eqNullSafe(True)
        .alias("is_leaving"),
    )
    delta_expr = "first.weight * (int(is_new) - int(is_leaving)) AS weight"
    return key_states.selectExpr(
        delta_expr, "first.launch_id", "first.status", "first.paid"
    ).where("weight != 0")


def _transition_count_deltas(updates: DataFrame) -> DataFrame:
    """Return count deltas that move each key to the group of its latest update."""
    # Use one struct: PySpark builds a pandas Series per column per key, which costs far more than the state update.
    contributions = updates.select("entry_id", _count_contribution().alias("place"))
    delta_schema = "weight int, launch_id string, status string, paid boolean"
    return fold_by_key(
        contributions,
        "entry_id",
        _update_count_state,
        f"version bigint, {delta_schema}",
        delta_schema,
    )


def _update_count_state(
    counted: tuple | None, updates: pd.DataFrame
) -> tuple[tuple, list[tuple]]:
    """Return a key's latest version, weight and group, plus the count deltas from its previous state, ``counted``."""
    candidates = [
        tuple(contribution.values()) for _, contribution in updates.to_numpy()
    ] + ([counted] if counted else [])
    latest = max(candidates, key=lambda row: row[0])
    deltas = Counter({latest[2:]: latest[1]})
    if counted:
        deltas[counted[2:]] -= counted[1]
    return latest, [(delta, *group) for group, delta in deltas.items() if delta]


def alert_on_unpaid_winners(
    job: StreamJob, changes: DataFrame, payment_minutes: int = PAYMENT_MINUTES
) -> KeyedTable:
    """Maintain an alert for each winner who has not paid within ``payment_minutes`` of winning.

    Deadlines are checked against the maximum event time seen, which the aggregation tracks under a null key.
    Open deadlines are stored in a separate small table, so a batch never scans all winners.
    A late-arriving record of an on-time payment retracts the alert.
    """
    is_relevant = is_winner() | is_paid()
    group_keys = array_distinct(array(when(is_relevant, col("entry_id")), lit(None)))
    payment_state = (
        changes.withColumn("entry_id", explode(group_keys))
        .groupBy("entry_id")
        .agg(
            F.min(when(is_winner(), col("changed_at"))).alias("won_at"),
            F.min(when(is_paid(), col("changed_at"))).alias("paid_at"),
            unix_micros(F.max("changed_at")).alias("clock"),
        )
    )

    def compute_deadlines(df: DataFrame) -> DataFrame:
        due_at = timestamp_micros(
            unix_micros("won_at") + payment_minutes * 60_000_000
        ).alias("due_at")
        return df.dropna(subset=["entry_id", "won_at"]).select(
            "entry_id", "won_at", due_at, "paid_at"
        )

    open_deadlines = job.table(
        "open_deadlines", ["entry_id"], compute_deadlines(payment_state)
    )
    alerts = job.table("unpaid_winners", ["entry_id"], compute_deadlines(payment_state))

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        max_event_time = batch.agg(F.max("clock")).first()[0]
        updated = compute_deadlines(batch)
        deadlines = updated.unionByName(
            open_deadlines.read(batch_id).join(updated, "entry_id", "left_anti")
        )
        is_unpaid = expr("paid_at IS NULL OR paid_at > due_at")
        is_past_due = (unix_micros("due_at") < lit(max_event_time)).eqNullSafe(True)
        open_deadlines.replace(deadlines.where(is_unpaid & ~is_past_due), batch_id)
        return alerts.merge(
            deadlines.withColumn("fine", ~(is_unpaid & is_past_due)),
            batch_id,
            delete="fine",
        )

    job.run(
        unpaid_winners=foreach_batch_writer(payment_state, upsert_batch, reused=True)
    )
    return alerts


def stream_entry_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the change stream into the current entries table, storing deletes as tombstones."""
    job = StreamJob(spark, work_dir)
    return track_entries(
        job, relay_revised_changes(job, data_dir, *STATE_FIELDS)
    ).read()


def stream_launch_status_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the counts of non-deleted entries per launch and status from the change stream."""
    job = StreamJob(spark, work_dir)
    return count_statuses(
        job, relay_revised_changes(job, data_dir, *STATE_FIELDS)
    ).read()


def stream_unpaid_winners(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update alerts from the change stream for winners who missed the payment deadline."""
    job = StreamJob(spark, work_dir)
    return alert_on_unpaid_winners(
        job, change_feed(job, data_dir, "status", "payment_status")
    ).read()
