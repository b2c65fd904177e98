"""Parse the entries table's change data capture (CDC) stream into changes and entries.

A *record* is one raw payload. A *change* is a record with an event id, a key, a known event name,
a valid timestamp and, unless it is a delete, a new image. Changes are deduplicated by event id, keeping
the lowest sequence number. An *entry* is a key with the image from its latest insert or update.

Each reader takes the attributes it needs, so the parser skips the rest and less data is shuffled.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.types import IntegerType

from drawlake.feeds.attributes import (
    TYPE_TAGS,
    get_required_attributes,
    typed_fields,
    value_type,
)
from drawlake.functions.documents import prune_schema, parse_object, shape
from drawlake.functions.times import from_epoch_millis
from drawlake.operators.ordered import first_per_key, last_per_key, time_slice
from drawlake.operators.projection import with_computed
from drawlake.sources.tables import read_table

EVENT_NAMES = ("INSERT", "MODIFY", "REMOVE")

# Sort order for a key's changes. Event names break timestamp ties, as they sort in lifecycle order.
CHANGE_ORDER = ("changed_at", "event_name", "event_id")

# Schema of a change record.
_IMAGE_SCHEMA = shape(
    **{name: shape(**{tag: value_type(name)}) for name, tag in TYPE_TAGS.items()}
)
ENVELOPE_SCHEMA = shape(
    "awsRegion",
    "eventID",
    "eventName",
    "userIdentity",
    "recordFormat",
    "tableName",
    "eventSource",
    dynamodb=shape(
        "ApproximateCreationDateTime",
        Keys=shape(id=shape("S")),
        NewImage=_IMAGE_SCHEMA,
        OldImage=_IMAGE_SCHEMA,
        SizeBytes=IntegerType(),
    ),
)

# Metadata columns of a parsed record, mapped to their paths in the envelope.
_METADATA_PATHS = {
    "event_id": "eventID",
    "event_name": "eventName",
    "table_name": "tableName",
    "change_time": "dynamodb.ApproximateCreationDateTime",
    "entry_id": "dynamodb.Keys.id.S",
}


def parse_records(
    records: DataFrame, new: Collection[str] = (), old: Collection[str] = ()
) -> DataFrame:
    """Parse each record's ``data`` payload, keeping malformed records. Supports streaming.

    Adds ``well_formed``, ``event_id``, ``event_name``, ``table_name``, ``change_time`` (string) and
    ``entry_id``, plus the ``new`` and ``old`` structs if any of their attributes are requested. The
    structs hold the values without type tags, and are null if the image is not an object.
    """
    paths = list(_METADATA_PATHS.values())
    columns = {name: col(f"_envelope.{path}") for name, path in _METADATA_PATHS.items()}
    columns["well_formed"] = col("_envelope").isNotNull()
    for column, image_path, names in (
        ("new", "dynamodb.NewImage", new),
        ("old", "dynamodb.OldImage", old),
    ):
        if names:
            paths += [f"{image_path}.{name}" for name in names]
            fields_sql = ", ".join(
                f"_envelope.{image_path}.{name}.{TYPE_TAGS[name]} AS {name}"
                for name in names
            )
            columns[column] = when(
                col(f"_envelope.{image_path}").isNotNull(),
                expr(f"struct({fields_sql})"),
            )
    envelope = parse_object(
        col("data").cast("string"), prune_schema(ENVELOPE_SCHEMA, paths)
    )
    return (
        with_computed(records, _envelope=envelope)
        .withColumns(columns)
        .drop("_envelope")
    )


def is_remove() -> Column:
    """Return whether a parsed record is a delete event."""
    return col("event_name") == "REMOVE"


def is_winner() -> Column:
    """Return whether ``status`` marks the entry as a draw winner."""
    return col("status") == "WINNER"


def is_paid() -> Column:
    """Return whether ``payment_status`` marks the entry as paid."""
    return col("payment_status") == "PAID"


def change_slice() -> Column:
    """Return a change's time bucket, used for ordered processing of each key's changes."""
    return time_slice("changed_at")


def effective_image() -> Column:
    """Return the old image for a delete and the new image otherwise."""
    return when(is_remove(), col("old")).otherwise(col("new"))


def parse_changes(
    records: DataFrame,
    new: Collection[str] = (),
    old: Collection[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Return valid changes with a ``changed_at`` timestamp, without deduplicating. Supports streaming.

    The only input columns retained are ``sequence_number``, ``arrived_at`` and those in ``keep``.
    """
    parsed_df = parse_records(records, new or ["id"], old)
    timestamped_df = parsed_df.withColumn(
        "changed_at", from_epoch_millis(col("change_time"))
    )
    return timestamped_df.filter(
        (col("event_id") != "")
        & (col("entry_id") != "")
        & col("event_name").isin(*EVENT_NAMES)
        & col("changed_at").isNotNull()
        & (is_remove() | col("new").isNotNull())
    ).select(
        "sequence_number",
        "arrived_at",
        *keep,
        "event_id",
        "entry_id",
        "event_name",
        "changed_at",
        *[image for image, names in (("new", new), ("old", old)) if names],
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the row with the lowest sequence number."""
    return first_per_key(changes, ["event_id"], ["sequence_number"]).drop(
        "sequence_number"
    )


def read_changes(
    spark: SparkSession,
    data_dir: str,
    new: Collection[str] = (),
    old: Collection[str] = (),
) -> DataFrame:
    """Read deduplicated changes from the stored stream, with the given new and old image attributes."""
    records = read_table(spark, data_dir, "entry_changes")
    return deduplicate_changes(parse_changes(records, new, old).drop("arrived_at"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, which may be a delete."""
    return last_per_key(changes, ["entry_id"], CHANGE_ORDER)


def build_entries(changes: DataFrame, *fields: str) -> DataFrame:
    """Build one row per entry, active or deleted, with typed fields from its latest insert or update.

    ``changed_at`` and ``last_event_id`` describe that change, and ``change_count`` counts all
    changes for the key. ``removed_at`` is null while the entry is active.
    """
    aggregated_df = changes.groupBy("entry_id").agg(
        F.max(when(~is_remove(), struct(*CHANGE_ORDER, "new"))).alias("last"),
        F.max(when(is_remove(), col("changed_at"))).alias("last_removal"),
        count("*").alias("change_count"),
    )
    last_removal = col("last_removal")
    return aggregated_df.filter(col("last").isNotNull()).select(
        "entry_id",
        *typed_fields(col("last.new"), fields),
        "last.changed_at",
        col("last.event_id").alias("last_event_id"),
        "change_count",
        when(last_removal >= col("last.changed_at"), last_removal).alias("removed_at"),
    )


def read_entries(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read entries from the stored stream. See ``build_entries`` for the output columns."""
    return build_entries(
        read_changes(spark, data_dir, get_required_attributes(fields)), *fields
    )
