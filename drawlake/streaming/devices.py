"""Device monitors on the deduplicated request feed: sessionization and shared-device alerts."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from drawlake.functions.times import time_bucket
from drawlake.operators.ordered import last_per_key
from drawlake.sinks.keyed import KeyedTable
from drawlake.streaming.clean import request_feed, submission_feed
from drawlake.streaming.job import StreamJob, foreach_batch_writer
from drawlake.streaming.state import fold_by_key

SESSION_GAP_SECONDS = 30 * 60
ALERT_MIN_ACCOUNTS = 3


def _merge_partial_sessions(
    partial_sessions: DataFrame, group_key: Column
) -> DataFrame:
    """Merge partial sessions that share a device and ``group_key``."""
    return (
        partial_sessions.groupBy("device", group_key.alias("together"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("request_count").alias("request_count"),
            F.sum("entry_request_count").alias("entry_request_count"),
        )
        .drop("together")
    )


def track_sessions(
    job: StreamJob, requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> KeyedTable:
    """Maintain a table of sessions per device. A late request may extend a session or merge two.

    Requests in the same ``gap_seconds`` time bucket always share a session, so each batch is pre-aggregated
    by device and bucket. The window function then processes only partial and existing sessions.
    Spark's built-in session windows do not support update mode and would send a hot device to a single task.
    """
    partial_sessions = requests.where(col("device").isNotNull()).select(
        "device",
        col("requested_at").alias("session_start"),
        col("requested_at").alias("session_end"),
        lit(1).cast("bigint").alias("request_count"),
        col("is_entry").cast("bigint").alias("entry_request_count"),
    )
    key_cols = ["device", "session_start"]
    sessions = job.table("device_sessions", key_cols, partial_sessions)
    device_window = Window.partitionBy("device").orderBy("session_start")
    previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_seconds("session_start") - unix_seconds(previous_end) > gap_seconds
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        incoming = _merge_partial_sessions(
            batch, time_bucket(col("session_start"), gap_seconds)
        )
        min_start = batch.agg(F.min(unix_seconds("session_start"))).first()[0]
        may_merge = col("session_end") >= timestamp_seconds(
            lit(min_start) - gap_seconds
        )
        existing = sessions.read(
            batch_id, wanted=batch.select("device").distinct(), where=may_merge
        )
        flagged = incoming.unionByName(existing).withColumn("after_gap", exceeds_gap)
        merged = _merge_partial_sessions(
            flagged.withColumn("gaps", count_if("after_gap").over(device_window)),
            col("gaps"),
        )
        superseded = existing.join(merged, key_cols, "left_anti").withColumn(
            "absorbed", lit(True)
        )
        changes = merged.subtract(existing).unionByName(
            superseded, allowMissingColumns=True
        )
        return sessions.merge(changes, batch_id, delete="absorbed")

    job.run(device_sessions=foreach_batch_writer(partial_sessions, upsert_batch))
    return sessions


def alert_on_shared_devices(job: StreamJob, requests: DataFrame) -> KeyedTable:
    """Maintain one alert per device with submissions from at least three accounts.

    Deduplication state is one row per device and account. Per-device state holds only the account count and the
    earliest three accounts: first-use times can only decrease, so no other account can displace them without a new row.
    """
    key_cols = ["device", "account_id"]
    uses = (
        requests.where("is_entry")
        .dropna(subset=key_cols)
        .select(*key_cols, unix_micros("requested_at").alias("used_at"))
    )
    flagged_uses = uses.withColumn("newcomers", lit(0)).union(
        uses.dropDuplicates(key_cols).withColumn("newcomers", lit(1))
    )
    alert_updates = fold_by_key(
        flagged_uses.mapInPandas(_preaggregate_device_accounts, flagged_uses.schema),
        "device",
        _update_device_state,
        "revision bigint, accounts bigint, times array<bigint>, users array<string>",
        "device string, third_account string, crossed_at bigint, account_count bigint, revision bigint",
    ).withColumn("crossed_at", timestamp_micros("crossed_at"))
    alerts = job.table("shared_devices", ["device"], alert_updates.drop("revision"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        return alerts.merge(
            last_per_key(batch, ["device"], ["revision"]).drop("revision"), batch_id
        )

    job.run(shared_devices=foreach_batch_writer(alert_updates, upsert_batch, "append"))
    return alerts


def _preaggregate_device_accounts(
    chunks: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep only each device's earliest accounts before the shuffle. Its first row holds the new-account count."""
    for uses in chunks:
        uses["newcomers"] = uses.groupby("device")["newcomers"].transform("sum")
        first_uses = uses.sort_values(["used_at", "account_id"]).drop_duplicates(
            ["device", "account_id"]
        )
        first_uses = first_uses.groupby("device").head(ALERT_MIN_ACCOUNTS)
        yield first_uses.assign(
            newcomers=first_uses["newcomers"].mask(first_uses.duplicated("device"), 0)
        )


def _update_device_state(
    summary: tuple | None, uses: pd.DataFrame
) -> tuple[tuple, list[tuple]]:
    """Return a device's updated state, plus an alert if its account count has reached the threshold."""
    revision, account_count, timestamps, account_ids = summary or (0, 0, [], [])
    first_used_at = dict(zip(account_ids, timestamps))
    for device, account_id, used_at, new_account_count in uses.to_numpy():
        first_used_at[account_id] = min(used_at, first_used_at.get(account_id, used_at))
        account_count += new_account_count
    timestamps, account_ids = zip(
        *sorted((ts, account) for account, ts in first_used_at.items())[
            :ALERT_MIN_ACCOUNTS
        ]
    )
    alerts = (
        [(device, account_ids[-1], timestamps[-1], account_count, revision)]
        if account_count >= ALERT_MIN_ACCOUNTS
        else []
    )
    return (revision + 1, account_count, list(timestamps), list(account_ids)), alerts


def stream_device_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update device sessions from the firewall log. A session containing only submissions is suspicious."""
    job = StreamJob(spark, work_dir)
    return track_sessions(job, request_feed(job, data_dir, "device")).read()


def stream_shared_device_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update alerts for devices with submissions from three or more accounts in the firewall log."""
    job = StreamJob(spark, work_dir)
    return alert_on_shared_devices(
        job, submission_feed(job, data_dir, "device", "account_id")
    ).read()
