"""Entry tables built from the CDC stream: typed changes, current state and history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    sequence,
    sha2,
    substring_index,
    unix_date,
    when,
)

from drawlake.feeds.attributes import (
    STATE_FIELDS,
    TYPE_TAGS,
    get_required_attributes,
    typed_fields,
)
from drawlake.feeds.changes import (
    CHANGE_ORDER,
    change_slice,
    parse_changes,
    build_entries,
    deduplicate_changes,
    is_remove,
    get_latest_changes,
    effective_image,
    read_changes,
    read_entries,
)
from drawlake.feeds.export import parse_latest_items
from drawlake.functions.text import extract_digits, matches
from drawlake.functions.times import to_local_date, millis_between
from drawlake.operators.ordered import last_per_key, with_previous, with_running_sum
from drawlake.sinks.keyed import KeyedTable
from drawlake.sources.tables import read_table
from drawlake.storage import scratch_folder, write_parquet_table

TYPED_FIELDS = (
    "launch_id",
    "sku_id",
    "account_id",
    "status",
    "payment_status",
    "postpay_retry",
    "created_at",
    "reserved_at",
    "selected_at",
    "expires_at",
    "entry_rank",
    "sort_value",
)


def cdc_typed_change_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one typed row per change, including deletes, as Parquet partitioned by change date."""
    attributes = get_required_attributes(TYPED_FIELDS)
    parsed_changes = parse_changes(
        read_table(spark, data_dir, "entry_changes"), attributes, attributes
    )
    typed_changes = parsed_changes.withColumn("image", effective_image()).select(
        "sequence_number",
        "event_id",
        "entry_id",
        "event_name",
        "changed_at",
        *typed_fields(col("image"), TYPED_FIELDS),
    )
    changes = deduplicate_changes(typed_changes).withColumn(
        "change_date", to_local_date(col("changed_at"))
    )
    output = output or scratch_folder(spark, "typed-changes")
    return write_parquet_table(
        changes.hint("rebalance", "change_date"), output, ("change_date",)
    )


def entry_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the current-state table with one row per non-deleted entry."""
    fields = (
        "launch_id",
        "sku_id",
        "account_id",
        "status",
        "payment_status",
        "validation_result",
        "created_at",
    )
    active_entries = (
        read_entries(spark, data_dir, *fields)
        .filter(col("removed_at").isNull())
        .drop("removed_at")
    )
    table = KeyedTable(
        spark,
        output or scratch_folder(spark, "current-state"),
        ["entry_id"],
        active_entries.schema,
    )
    table.replace(active_entries)
    return table.read()


def merge_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge the latest change per key, unless the stored row is newer. The operation is idempotent."""
    latest = get_latest_changes(changes)
    stored = table.read().select("entry_id", col("version_at").alias("stored_at"))
    changes_to_apply = latest.join(stored, "entry_id", "left").filter(
        "stored_at IS NULL OR changed_at >= stored_at"
    )
    updates = changes_to_apply.select(
        "entry_id",
        *typed_fields(col("new"), STATE_FIELDS),
        lit("stream").alias("source"),
        col("changed_at").alias("version_at"),
        is_remove().alias("removed"),
    )
    table.merge(updates, delete="removed")


def entry_bootstrap_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the table from the export if it is not yet initialized, then merge in the changes."""
    snapshot = parse_latest_items(
        read_table(spark, data_dir, "entry_export"), *STATE_FIELDS
    ).select(
        "entry_id",
        *STATE_FIELDS,
        lit("export").alias("source"),
        col("exported_at").alias("version_at"),
    )
    table = KeyedTable(
        spark,
        output or scratch_folder(spark, "merged-entries"),
        ["entry_id"],
        snapshot.schema,
    )
    table.replace(snapshot, version=0)
    merge_changes(
        table, read_changes(spark, data_dir, get_required_attributes(STATE_FIELDS))
    )
    return table.read()


def entry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each entry's status and payment status history with validity intervals (SCD Type 2)."""
    changes = read_changes(spark, data_dir, ["status", "paymentStatus"])
    states = changes.withColumn("new", when(~is_remove(), col("new")))
    state = col("new")
    previous_state = col("previous.new")
    transitions = with_previous(
        states, ["entry_id"], CHANGE_ORDER, change_slice(), ["new"]
    )
    transitions = transitions.filter(~state.eqNullSafe(previous_state)).withColumn(
        "closes", previous_state.isNotNull()
    )
    start_flag = state.isNotNull().cast("int")
    numbered = with_running_sum(
        transitions.drop("previous"),
        ["entry_id"],
        CHANGE_ORDER,
        change_slice(),
        start_flag,
    )

    # A transition opens a version, closes the previous one, or both. Group by version to pair its start and end.
    bounds = array(
        when(start_flag == 1, col("running")),
        when(col("closes"), col("running") - start_flag),
    )
    is_start = col("end") == 0
    is_end = col("end") == 1
    versions = (
        numbered.select("*", posexplode(bounds).alias("end", "version_no"))
        .filter(col("version_no").isNotNull())
        .groupBy("entry_id", col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max(when(is_start, col("new.status"))).alias("status"),
            F.max(when(is_start, col("new.paymentStatus"))).alias("payment_status"),
            F.max(when(is_start, col("changed_at"))).alias("valid_from"),
            F.max(when(is_end, col("changed_at"))).alias("valid_to"),
            F.max(when(is_end, when(is_remove(), "remove").otherwise("change"))).alias(
                "ended_by"
            ),
        )
    )
    return write_parquet_table(versions, output or scratch_folder(spark, "history"))


def entry_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 18),
    last_day: date = date(2025, 1, 14),
) -> DataFrame:
    """Count entries by launch and status at the end of each day in a date range.

    Changes are deduplicated per key and day, and identical intervals are aggregated before exploding into days.
    """
    day = greatest(to_local_date(col("changed_at")), lit(first_day - timedelta(days=1)))
    changes = read_changes(spark, data_dir, ["launchId", "status"]).withColumn(
        "day", day
    )
    daily_states = last_per_key(
        changes.filter(col("day") <= last_day), ["entry_id", "day"], CHANGE_ORDER
    )
    next_change_day = lead("day").over(Window.partitionBy("entry_id").orderBy("day"))
    intervals = (
        daily_states.withColumn(
            "until", coalesce(date_sub(next_change_day, 1), lit(last_day))
        )
        .filter(~is_remove())
        .groupBy(
            col("new.launchId").alias("launch_id"),
            col("new.status").alias("status"),
            "day",
            "until",
        )
        .count()
    )
    return (
        intervals.withColumn(
            "snapshot_date", explode(sequence(unix_date("day"), unix_date("until")))
        )
        .withColumn("snapshot_date", date_from_unix_date("snapshot_date"))
        .filter(col("snapshot_date") >= first_day)
        .groupBy("snapshot_date", "launch_id", "status")
        .agg(
            F.sum("count").alias("entry_count"),
            F.sum(
                when(col("day") == col("snapshot_date"), col("count")).otherwise(0)
            ).alias("changed_count"),
        )
    )


def cdc_attribute_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with one row per update and changed attribute, holding its old and new values."""

    def to_string_array(image: str) -> Column:
        return expr(
            f"array({', '.join(f'string({image}.{name})' for name in TYPE_TAGS)})"
        ).alias(f"{image}_value")

    differences = F.filter(
        arrays_zip(
            lit([*TYPE_TAGS]).alias("attribute"),
            to_string_array("old"),
            to_string_array("new"),
        ),
        lambda values: ~values["old_value"].eqNullSafe(values["new_value"]),
    )
    is_update = (col("event_name") == "MODIFY") & col("old").isNotNull()
    # Compare the images before deduplicating, so only the differences are shuffled.
    change_diffs = parse_changes(
        read_table(spark, data_dir, "entry_changes"), TYPE_TAGS, TYPE_TAGS
    ).select(
        "sequence_number",
        "event_id",
        "entry_id",
        "changed_at",
        when(is_update, differences).alias("differences"),
    )
    return (
        deduplicate_changes(change_diffs)
        .select("*", inline("differences"))
        .select(
            "event_id", "attribute", "entry_id", "changed_at", "old_value", "new_value"
        )
    )


def entry_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate status transitions with their frequency and mean time since entry creation."""
    attributes = get_required_attributes(["status", "created_at"])
    changes = read_changes(spark, data_dir, attributes, attributes)
    transitions = (
        changes.select("*", *typed_fields(effective_image(), ["created_at"]))
        .groupBy(
            "event_name",
            col("old.status").alias("from_status"),
            col("new.status").alias("to_status"),
        )
        .agg(
            count("*").alias("change_count"),
            countDistinct("entry_id").alias("entry_count"),
            (avg(millis_between(col("created_at"), col("changed_at"))) / 1000).alias(
                "mean_age_seconds"
            ),
        )
    )
    share = col("change_count") / F.sum("change_count").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        *transitions.columns[:-1], share.alias("from_share"), "mean_age_seconds"
    )


def entry_expiry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether entries are deleted from the source table after their TTL expires, early, or not at all."""
    changes = read_changes(spark, data_dir, get_required_attributes(["expires_at"]))
    audit_time = changes.agg(F.max("changed_at")).scalar()
    overrun = col("overrun_ms")
    state = (
        when(
            col("removed_at").isNull(),
            when(overrun > 0, "overdue").otherwise("pending"),
        )
        .when(overrun < 0, "removed_early")
        .otherwise("expired")
    )
    return (
        build_entries(changes, "expires_at")
        .filter(col("expires_at").isNotNull())
        .withColumn(
            "overrun_ms",
            millis_between(col("expires_at"), coalesce("removed_at", audit_time)),
        )
        .select(
            "entry_id", "expires_at", "removed_at", state.alias("state"), "overrun_ms"
        )
    )


def _network_prefix(address: Column) -> Column:
    """Return the first three octets of an IPv4 address, or the first two groups of an IPv6 address."""
    return when(
        matches(address, r"[0-9]+(\.[0-9]+){3}"), substring_index(address, ".", 3)
    ).when(regexp_count(address, lit(":")) >= 2, substring_index(address, ":", 2))


def entries_masked_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str = "demo-salt:",
) -> DataFrame:
    """Write non-deleted entries, dropping names, streets and tokens and masking phone numbers and IPs.

    Account IDs are hashed with ``salt``. Pass a secret salt for production exports: the default is public.
    """
    entries = read_entries(
        spark, data_dir, "launch_id", "status", "account_id", "shipping", "client_ip"
    )
    phone = extract_digits(col("shipping.recipient.phoneNumber"))
    masked = entries.filter(col("removed_at").isNull()).select(
        "entry_id",
        "launch_id",
        "status",
        sha2(concat(lit(salt), "account_id"), 256).alias("account_hash"),
        when(length(phone) >= 7, right(phone, lit(4))).alias("phone_tail"),
        "shipping.address.state",
        "shipping.address.city",
        _network_prefix(col("client_ip")).alias("ip_prefix"),
    )
    return write_parquet_table(
        masked, output or scratch_folder(spark, "masked-entries")
    )
