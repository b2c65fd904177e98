"""Schemas of the two lake tables and their directory layout within a zone."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from drawlake.feeds.attributes import (
    SCALAR_TYPE_TAGS,
    SHIPPING_SCHEMA,
    VALIDATION_SUMMARY_SCHEMA,
    value_type,
)
from drawlake.feeds.firewall import ACCOUNT_HEADER, BODY_SCHEMA, DEVICE_KEY, LOG_KEYS
from drawlake.functions.documents import shape
from drawlake.functions.text import matches
from drawlake.functions.times import DATE_PARTS
from drawlake.operators.flatten import flat_schema, leaf_paths

STAGING, PUBLISHED = "staging", "published"

# Spark's folder names for null partition values and for a streaming sink's commit log.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMMIT_LOG = "_spark_metadata"

_PARTITION_PATTERN = "year=[^/]+/month=[^/]+/day=[^/]+/"

# Maps flattened launch_entries columns to their field paths in the embedded documents.
DOCUMENT_COLUMNS = {
    path.replace(".", "_"): path
    for path in leaf_paths(
        shape(validationSummary=VALIDATION_SUMMARY_SCHEMA, shipping=SHIPPING_SCHEMA)
    )
}

# Maps the change event columns of launch_entries to their field names in a parsed record.
ENVELOPE_COLUMNS = {
    "metadata_eventId": "event_id",
    "metadata_eventName": "event_name",
    "metadata_tableName": "table_name",
    "db_item_creationDateTime": "change_time",
    "db_item_key": "entry_id",
}


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


@dataclass(frozen=True)
class LakeTable:
    """A lake table definition: name, root folder within either zone, and data columns in file order."""

    name: str
    root: str
    columns: StructType

    @property
    def schema(self) -> StructType:
        """The data columns, followed by the partition columns."""
        return _concat_schemas(self.columns, shape(*DATE_PARTS))

    def location(self, zone_dir: str) -> str:
        """Return the table's path under ``zone_dir``."""
        return posixpath.join(zone_dir, self.root)

    def position(self, column: str) -> int:
        """Return the 1-based position of a data column in the table's files."""
        return self.columns.names.index(column) + 1


LAUNCH_ENTRIES = LakeTable(
    "launch_entries",
    "launch-entries/",
    _concat_schemas(
        shape(**{name: value_type(name) for name in SCALAR_TYPE_TAGS}),
        shape(*DOCUMENT_COLUMNS, *ENVELOPE_COLUMNS),
    ),
)
WAF_ENTRIES = LakeTable(
    "waf_entries",
    "waf-entry/data/",
    shape(
        *flat_schema(
            _concat_schemas(BODY_SCHEMA, shape(DEVICE_KEY, ACCOUNT_HEADER, *LOG_KEYS))
        ).names
    ),
)
TABLES = {table.name: table for table in (LAUNCH_ENTRIES, WAF_ENTRIES)}


def extract_table_name(key: Column) -> Column:
    """Return the name of the table whose root prefixes the object key, or null if none matches."""
    return coalesce(
        *[when(key.startswith(table.root), table.name) for table in TABLES.values()]
    )


def _matches_table_path(key: Column, pattern: str) -> Column:
    return matches(
        key,
        "(?s)(?:" + "|".join(table.root for table in TABLES.values()) + ")" + pattern,
    )


def is_partition(folder: Column) -> Column:
    """Check whether a folder is a table partition."""
    return _matches_table_path(folder, _PARTITION_PATTERN)


def is_data_file(key: Column) -> Column:
    """Check whether an object key refers to a gzipped CSV file in a table partition."""
    return _matches_table_path(key, _PARTITION_PATTERN + r"[^/]+\.csv\.gz")


def is_commit_log(key: Column) -> Column:
    """Check whether an object key belongs to a table's commit log."""
    return _matches_table_path(key, COMMIT_LOG + "/.*")


def is_null_partition(key: Column) -> Column:
    """Check whether an object key or folder is in the null partition."""
    return key.contains(f"year={NULL_PARTITION}/")


def parent_folder(key: Column) -> Column:
    """Return the object key's prefix up to and including its last slash."""
    return regexp_extract(key, "(?s)^.*/", 0)


def partition_values(folder: Column) -> list[Column]:
    """Extract year, month and day from a folder path; each is null if absent or in the null partition."""

    def extract_value(date_part: str) -> Column:
        raw_value = get(regexp_extract_all(folder, lit(f"{date_part}=([^/]*)"), 1), 0)
        return nullif(raw_value, lit(NULL_PARTITION)).alias(date_part)

    return [extract_value(date_part) for date_part in DATE_PARTS]


def partition_date() -> Column:
    """Build a date from the year, month and day columns, or null if they do not form a valid date."""
    return concat("year", lit("-"), "month", lit("-"), "day").try_cast("date")


def partition_folder() -> Column:
    """Build the partition path relative to the table root, or null if year, month or day is null."""
    return concat(lit("year="), "year", lit("/month="), "month", lit("/day="), "day")
