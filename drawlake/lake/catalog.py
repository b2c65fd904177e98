"""External SQL tables over the published zone, with partition discovery and schema drift detection."""

import logging
import uuid
from collections.abc import Iterable
from functools import reduce
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    lit,
    lower,
    map_from_entries,
    map_keys,
    replace,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StringType

from drawlake.dialects import LAKE_CSV
from drawlake.functions.csvcells import cell_at, header_names
from drawlake.functions.documents import shape
from drawlake.functions.times import DATE_PARTS
from drawlake.lake.inventory import FolderLake, Lake, open_lake
from drawlake.lake.layout import (
    NULL_PARTITION,
    PUBLISHED,
    TABLES,
    LakeTable,
    is_partition,
    partition_values,
    extract_table_name,
)
from drawlake.operators.projection import quoted
from drawlake.sources.tables import read_table
from drawlake.storage import make_folder, qualify_path, scratch_folder

logger = logging.getLogger(__name__)

PARTITIONS_PER_STATEMENT = 100


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(table: LakeTable, folder: str) -> str:
    parts = (
        part.partition("=")
        for part in folder.removeprefix(table.root).rstrip("/").split("/")
    )
    return (
        "PARTITION ("
        + ", ".join(f"{name} = {_sql_literal(value)}" for name, _, value in parts)
        + ")"
    )


class LakeCatalog:
    """A database in the session catalog whose tables are stored in a published zone.

    The default database name is derived from the zone's path to avoid collisions between zones.
    """

    def __init__(
        self, spark: SparkSession, published_dir: str, database: str | None = None
    ):
        self.spark = spark
        self.published_dir = qualify_path(spark, published_dir)
        self.database = (
            database or "lake_" + uuid.uuid5(uuid.NAMESPACE_URL, self.published_dir).hex
        )
        location = _sql_literal(f"{self.published_dir}/_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
        )

    def name(self, table: LakeTable) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(table.name)}"

    def declare(self, table: LakeTable) -> None:
        """Create an external CSV table if it does not exist. Columns are resolved by position."""
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in table.schema
        )
        options = ", ".join(
            f"{_sql_literal(key)} {_sql_literal(value)}"
            for key, value in LAKE_CSV.read_options.items()
        )
        location = table.location(self.published_dir)
        make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING csv OPTIONS ({options}) "
            f"PARTITIONED BY ({', '.join(DATE_PARTS)}) LOCATION {_sql_literal(location)}"
        )

    def register(self, table: LakeTable, folders: Iterable[str]) -> None:
        """Register folders as partitions, skipping existing ones. Partitions inherit the table schema."""
        for batch in batched(folders, PARTITIONS_PER_STATEMENT):
            clauses = " ".join(_partition_clause(table, folder) for folder in batch)
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def discover(self, table: LakeTable) -> None:
        """Register all partitions found under the table location. Partitions are never dropped."""
        self.spark.catalog.recoverPartitions(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def partitions(self, table: LakeTable) -> DataFrame:
        """Return the table's registered partitions in the format ``discover_partitions`` expects."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        folder = concat(
            lit(table.root),
            replace("partition", lit("=null"), lit(f"={NULL_PARTITION}")),
        )
        return partitions_df.select(
            concat(folder, lit("/")).alias("folder"),
            lit(table.name).alias("table_name"),
        )

    def columns(self, table: LakeTable) -> DataFrame:
        """Return the table's catalog columns in the format ``detect_schema_drift`` expects."""
        column_names = self.spark.table(self.name(table)).columns
        return self.spark.createDataFrame(
            [
                (table.name, position, name, name in DATE_PARTS)
                for position, name in enumerate(column_names, 1)
            ],
            "table_name string, column_no bigint, column_name string, is_partition_key boolean",
        )


def file_columns(catalog_columns: DataFrame) -> DataFrame:
    """Return the catalog columns stored in data files, which excludes partition keys."""
    return catalog_columns.filter(~col("is_partition_key"))


def declared_tables(catalog_columns: DataFrame) -> list[LakeTable]:
    """Build lake table definitions from the columns declared in the catalog."""
    columns = (
        file_columns(catalog_columns).filter(col("table_name").isin(*TABLES)).collect()
    )
    spark_types = {"boolean": BooleanType()}
    return [
        LakeTable(
            name,
            TABLES[name].root,
            shape(
                **{
                    row.column_name: spark_types.get(row.column_type, StringType())
                    for row in rows
                }
            ),
        )
        for name, rows in groupby(sorted(columns), key=lambda row: row.table_name)
    ]


def discover_partitions(lake: Lake, catalog_partitions: DataFrame) -> DataFrame:
    """Compare published folders with catalog partitions, labeling each ``added``, ``known`` or ``vanished``."""
    folder_stats = (
        lake.data_files(PUBLISHED)
        .groupBy("folder")
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    has_files = col("file_count").isNotNull()
    folder = col("folder")
    state = (
        when(~has_files, "vanished")
        .when(col("table_name").isNull(), "added")
        .otherwise("known")
    )
    return folder_stats.join(
        catalog_partitions.select("folder", "table_name"), "folder", "full"
    ).select(
        "folder",
        when(has_files, extract_table_name(folder))
        .otherwise(col("table_name"))
        .alias("table_name"),
        *partition_values(folder),
        state.alias("state"),
        zeroifnull("file_count").alias("file_count"),
        zeroifnull("total_bytes").alias("total_bytes"),
    )


def catalog_discover_partitions(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create both tables, register the inventory's published partitions, and report each partition's state.

    Partitions that no longer have files are logged and remain registered.
    """
    catalog = LakeCatalog(
        spark, published_dir or scratch_folder(spark, "published"), database
    )
    report = discover_partitions(
        open_lake(spark, data_dir), read_table(spark, data_dir, "catalog_partitions")
    )
    # Partition DDL is built on the driver. This collects one small row per table and day, not per file.
    partitions = (
        report.filter(is_partition(col("folder"))).select("folder", "state").collect()
    )
    for table in declared_tables(read_table(spark, data_dir, "catalog_columns")):
        catalog.declare(table)
        catalog.register(
            table,
            [row.folder for row in partitions if row.folder.startswith(table.root)],
        )
    if stale_partitions := sorted(
        row.folder for row in partitions if row.state == "vanished"
    ):
        logger.warning(
            "Registered partitions without files: %s", ", ".join(stale_partitions)
        )
    return report


def detect_schema_drift(lake: Lake, catalog_columns: DataFrame) -> DataFrame:
    """Compare published headers with ``catalog_columns`` by position; report renamed, missing and extra columns."""
    headers = (
        lake.with_headers(lake.data_files(PUBLISHED))
        .groupBy("table_name", "header")
        .agg(
            count("*").alias("file_count"),
            F.min("object_key").alias("first_object_key"),
        )
        .withColumn("header", header_names(lower("header")))
    )
    table_schemas = (
        file_columns(catalog_columns)
        .groupBy("table_name")
        .agg(
            map_from_entries(
                collect_list(struct("column_no", lower("column_name")))
            ).alias("names")
        )
    )
    positions = array_union(
        map_keys("names"), sequence(lit(1), size("header").cast("bigint"))
    )
    actual = col("found_name")
    expected = col("declared_name")
    drift_kind = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("renamed")
    )
    return (
        headers.join(table_schemas, "table_name", "left")
        .withColumn("names", coalesce("names", create_map()))
        .withColumn("column_no", explode(positions))
        .withColumn(
            "found_name", cell_at(col("header"), col("column_no").try_cast("int"))
        )
        .withColumn("declared_name", try_element_at("names", "column_no"))
        .filter(~actual.eqNullSafe(expected))
        .groupBy(
            "table_name",
            "column_no",
            "found_name",
            "declared_name",
            drift_kind.alias("kind"),
        )
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first_object_key").alias("first_object_key"),
        )
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between published headers and the catalog without altering any table.

    The tables resolve columns by position, so this drift would otherwise go unnoticed.
    """
    return detect_schema_drift(
        open_lake(spark, data_dir), read_table(spark, data_dir, "catalog_columns")
    )


def refresh_catalog(catalog: LakeCatalog) -> tuple[DataFrame, DataFrame]:
    """Create both tables if needed and register the partitions currently in the published zone.

    Returns two reports for manual review: registered partitions without files, and schema drift.
    """
    for table in TABLES.values():
        catalog.declare(table)
        catalog.discover(table)
    lake = FolderLake(catalog.spark, None, catalog.published_dir)
    partitions = reduce(DataFrame.union, map(catalog.partitions, TABLES.values()))
    columns = reduce(DataFrame.union, map(catalog.columns, TABLES.values()))
    return discover_partitions(lake, partitions).filter(
        "state = 'vanished'"
    ), detect_schema_drift(lake, columns)
