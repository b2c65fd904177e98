"""Data quality checks for the raw feeds: invalid records, schema drift, missing records and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    datediff,
    exists,
    explode,
    inline,
    lit,
    map_keys,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import VariantType

from drawlake.feeds.attributes import (
    JSON_ATTRIBUTES,
    TYPE_TAGS,
    get_required_attributes,
    typed_fields,
)
from drawlake.feeds.changes import (
    CHANGE_ORDER,
    EVENT_NAMES,
    change_slice,
    parse_changes,
    deduplicate_changes,
    is_remove,
    get_latest_changes,
    effective_image,
    parse_records,
    read_changes,
)
from drawlake.feeds.export import parse_latest_items
from drawlake.feeds.firewall import (
    ACCOUNT_HEADER,
    BODY_SCHEMA,
    LOG_KEYS,
    parse_requests,
    filter_entry_lines,
    is_entry_line,
    extract_json_field,
    log_fields,
    read_submissions,
    with_line,
)
from drawlake.functions.documents import (
    parse_variant_object,
    variant_to_map,
    parse_object,
    shape,
)
from drawlake.functions.logfields import full_value, short_value
from drawlake.functions.text import digest, null_if_empty
from drawlake.functions.times import (
    to_local_date,
    from_epoch_millis,
    from_iso_instant,
    millis_between,
    written_date,
)
from drawlake.ingest.changes import creation_date
from drawlake.lake.layout import LAUNCH_ENTRIES, WAF_ENTRIES
from drawlake.operators.conformance import find_schema_violations, structure_fingerprint
from drawlake.operators.ordered import with_previous
from drawlake.operators.projection import look_up, with_computed
from drawlake.sources.tables import read_table
from drawlake.storage import scratch_folder, write_parquet_table


def _write_with_quarantine(df: DataFrame, output: str | None) -> DataFrame:
    """Write records to ``outcome=clean`` or, if ``reason`` is not null, ``outcome=quarantined``.

    A single write produces both partitions, so every record lands in exactly one. Returns the quarantined records.
    """
    outcome = when(col("reason").isNull(), "clean").otherwise("quarantined")
    output = output or scratch_folder(df.sparkSession, "quarantine")
    return write_parquet_table(
        df.withColumn("outcome", outcome), output, ("outcome",)
    ).filter("outcome = 'quarantined'")


def cdc_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CDC records with a reason, instead of losing them in the null partition."""
    records = read_table(spark, data_dir, "entry_changes")
    attributes = ["creationTimestamp", *JSON_ATTRIBUTES]
    image = col("image")
    payload_bytes = octet_length("data").cast("bigint")
    documents = array(*[image[name] for name in JSON_ATTRIBUTES])
    reason = (
        when(zeroifnull(payload_bytes) == 0, "empty_payload")
        .when(~col("well_formed"), "malformed")
        .when(null_if_empty(col("event_id")).isNull(), "no_event_id")
        .when(~col("event_name").isin(*EVENT_NAMES).eqNullSafe(True), "bad_event_name")
        .when(null_if_empty(col("entry_id")).isNull(), "no_key")
        .when(from_epoch_millis(col("change_time")).isNull(), "bad_change_time")
        .when(image.isNull(), "no_image")
        .when(creation_date(image).isNull(), "bad_creation_time")
        .when(
            exists(
                documents,
                lambda text: (text != "null") & parse_variant_object(text).isNull(),
            ),
            "bad_document",
        )
    )
    validated = (
        parse_records(records, attributes, attributes)
        .withColumn("image", effective_image())
        .select(
            *records.columns,
            reason.alias("reason"),
            "entry_id",
            payload_bytes.alias("payload_bytes"),
        )
    )
    return _write_with_quarantine(validated, output).select(
        "sequence_number", "reason", "entry_id", "payload_bytes"
    )


def log_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unparseable log records and entry lines that the lake would store with missing fields."""
    records = read_table(spark, data_dir, "firewall_log")
    fields = log_fields()
    payload_bytes = octet_length("value").cast("bigint")
    trace_id = null_if_empty(fields["request_traceid"])
    incomplete_reason = (
        when(from_iso_instant(fields["time"]).isNull(), "bad_time")
        .when(trace_id.isNull(), "no_trace_id")
        .when(parse_variant_object(fields["request_body"]).isNull(), "bad_body")
        .when(
            null_if_empty(
                extract_json_field(fields["request_header"], ACCOUNT_HEADER)
            ).isNull(),
            "no_account",
        )
    )
    reason = (
        when(zeroifnull(payload_bytes) == 0, "empty_payload")
        .when(
            (fields["request_method"] == "") | (fields["request_path"] == ""),
            "not_a_request",
        )
        .when(is_entry_line(), incomplete_reason)
    )
    validated = with_line(records).select(
        *records.columns,
        reason.alias("reason"),
        trace_id.alias("trace_id"),
        payload_bytes.alias("payload_bytes"),
    )
    quarantined = _write_with_quarantine(validated, output)
    return quarantined.select(
        "log_partition", "log_offset", "reason", "trace_id", "payload_bytes"
    )


def cdc_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes and type tags in new images to show what the fixed schema drops or reads as null."""
    envelope = parse_object(
        col("data").cast("string"), shape(dynamodb=shape(NewImage=VariantType()))
    )
    declared_tag = look_up(col("attribute"), TYPE_TAGS)
    drift_state = (
        when(declared_tag.isNull(), "undeclared")
        .when(col("tag") == declared_tag, "declared")
        .when(col("tag") == "NULL", "null_tag")
        .otherwise("other_tag")
    )
    return (
        with_computed(
            read_table(spark, data_dir, "entry_changes"),
            image=envelope["dynamodb"]["NewImage"],
        )
        .select(
            "arrived_at",
            explode(variant_to_map(col("image"))).alias("attribute", "wrapper"),
        )
        .select(
            "arrived_at",
            "attribute",
            explode(map_keys(variant_to_map(col("wrapper")))).alias("tag"),
        )
        .groupBy("attribute", "tag")
        .agg(
            drift_state.alias("state"),
            count("*").alias("record_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def request_body_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in submission bodies that the declared schema silently drops.

    Bodies with the same structure have the same violations, so only one sample per fingerprint is validated.
    """
    submissions = read_submissions(spark, data_dir, "body")
    samples = submissions.groupBy(
        structure_fingerprint(col("body")).alias("structure")
    ).agg(
        any_value("body").alias("body"),
        count("*").alias("request_count"),
        F.min("requested_at").alias("first_time"),
        F.max("requested_at").alias("last_time"),
    )
    return (
        find_schema_violations(samples, "body", BODY_SCHEMA)
        .distinct()
        .groupBy("path", "problem")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def log_extraction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per log key, the values that the lake's first-bracket parser preserves, drops, truncates or misreads."""
    line = col("line")
    extracted = col("short")
    expected = col("full")
    comparisons = [
        struct(
            lit(key).alias("log_key"),
            short_value(line, key).alias("short"),
            col(key).alias("full"),
        )
        for key in LOG_KEYS
    ]
    outcome = (
        when(extracted == expected, "same")
        .when(extracted == "", "lost")
        .when(expected.startswith(extracted), "cut")
    )
    return (
        with_line(
            read_table(spark, data_dir, "firewall_log").filter(col("value").isNotNull())
        )
        .withColumns(log_fields(reading=full_value))
        .select(inline(array(*comparisons)))
        .withColumn("outcome", outcome.otherwise("wrong"))
        .groupBy("log_key")
        .agg(
            *[
                count_if(col("outcome") == name).alias(f"{name}_count")
                for name in ("same", "lost", "cut", "wrong")
            ]
        )
    )


def cdc_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the entry's previous change, which indicates a missing record."""
    parsed = parse_changes(
        read_table(spark, data_dir, "entry_changes"), TYPE_TAGS, TYPE_TAGS
    )
    changes = deduplicate_changes(
        parsed.withColumns({image: digest(to_json(image)) for image in ("new", "old")})
    )
    is_insert = col("event_name") == "INSERT"
    follows_remove = col("previous.event_name") == "REMOVE"
    gap_type = (
        when(col("previous").isNull(), when(~is_insert, "no_history"))
        .when(follows_remove, when(~is_insert, "missing_insert"))
        .when(is_insert, "missing_remove")
        .when(col("old") != col("previous.new"), "image_mismatch")
    )
    return (
        with_previous(
            changes,
            ["entry_id"],
            CHANGE_ORDER,
            change_slice(),
            ["event_id", "event_name", "new"],
        )
        .select(
            "event_id",
            "entry_id",
            "event_name",
            "changed_at",
            col("previous.event_id").alias("previous_event_id"),
            gap_type.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each exported key with the state derived from the change stream as of export time."""
    compare_cols = ("status", "payment_status", "shipping_json")
    export_lines = read_table(spark, data_dir, "entry_export")
    export_time = export_lines.agg(F.max("exported_at")).scalar()
    changes = read_changes(
        spark, data_dir, get_required_attributes(compare_cols)
    ).filter(col("changed_at") <= export_time)
    expected = get_latest_changes(changes).select(
        "entry_id",
        is_remove().alias("removed"),
        when(~is_remove(), struct(*typed_fields(col("new"), compare_cols))).alias(
            "stream"
        ),
    )
    exported = parse_latest_items(export_lines, *compare_cols).select(
        "entry_id", struct(*compare_cols).alias("item")
    )
    has_item = col("item").isNotNull()
    outcome = (
        when(col("removed").isNull(), "export_only")
        .when(
            col("removed"), when(has_item, "removed_but_exported").otherwise("removed")
        )
        .when(~has_item, "not_exported")
        .when(col("stream") != col("item"), "differs")
        .otherwise("equal")
    )
    return expected.join(exported, "entry_id", "full").select(
        "entry_id",
        outcome.alias("outcome"),
        col("stream.status").alias("stream_status"),
        col("item.status").alias("export_status"),
    )


def partition_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's record count and cumulative completeness by number of days late."""
    changes = parse_records(
        read_table(spark, data_dir, "entry_changes"), ["creationTimestamp"]
    ).select(
        lit(LAUNCH_ENTRIES.name).alias("table_name"),
        creation_date(col("new")).alias("partition_date"),
        "arrived_at",
    )
    log_lines = filter_entry_lines(read_table(spark, data_dir, "firewall_log")).select(
        lit(WAF_ENTRIES.name),
        written_date(short_value(col("line"), "time")),
        "arrived_at",
    )
    days_late = datediff(to_local_date(col("arrived_at")), "partition_date").alias(
        "days_late"
    )
    window = Window.partitionBy("table_name", "partition_date")
    record_sum = F.sum("record_count")
    return (
        changes.union(log_lines)
        .filter(col("partition_date").isNotNull())
        .groupBy("table_name", "partition_date", days_late)
        .agg(count("*").alias("record_count"))
        .withColumn(
            "complete_share",
            record_sum.over(window.orderBy("days_late")) / record_sum.over(window),
        )
    )


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, payload conflicts and maximum redelivery delay per feed and first arrival date.

    The maximum delay is how long a consumer must retain IDs for deduplication. Conflicting payloads
    indicate a producer that reuses IDs, and make results depend on which duplicate is kept.
    """

    def normalize_feed(
        df: DataFrame, feed: str, id_col: str, payload_col: str
    ) -> DataFrame:
        return df.select(
            col(id_col).alias("event"),
            lit(feed).alias("feed"),
            "arrived_at",
            xxhash64(payload_col).alias("content"),
        )

    changes = parse_changes(read_table(spark, data_dir, "entry_changes"), keep=["data"])
    requests = parse_requests(
        read_table(spark, data_dir, "firewall_log"), keep=["value"]
    )
    events = (
        normalize_feed(changes, "changes", "event_id", "data")
        .union(normalize_feed(requests, "requests", "trace_id", "value"))
        .groupBy("event", "feed")
        .agg(
            to_local_date(F.min("arrived_at")).alias("arrival_date"),
            count("*").alias("deliveries"),
            (F.min("content") != F.max("content")).alias("differs"),
            millis_between(F.min("arrived_at"), F.max("arrived_at")).alias("delay"),
        )
    )
    return events.groupBy("feed", "arrival_date").agg(
        count("*").alias("event_count"),
        F.sum("deliveries").alias("delivery_count"),
        count_if(col("deliveries") > 1).alias("repeated_events"),
        count_if("differs").alias("conflicting_events"),
        F.max("delay").alias("longest_delay_ms"),
    )
