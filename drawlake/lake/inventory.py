"""Object listings and content for both zones, read from inventory tables or directly from storage."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import BooleanType

from drawlake.dialects import LAKE_CSV
from drawlake.functions.csvcells import cell_at, header_names, split_cells
from drawlake.functions.documents import OBJECT_START_PATTERN, parse_object, shape
from drawlake.functions.text import flag
from drawlake.lake import layout
from drawlake.lake.layout import PUBLISHED, STAGING, LakeTable
from drawlake.lake.objects import (
    Folder,
    Storage,
    copy_objects,
    list_objects,
    read_object_lines,
    write_objects,
)
from drawlake.operators.joins import skew_join
from drawlake.operators.projection import with_computed
from drawlake.sources.tables import read_table
from drawlake.storage import escape_glob, materialize, qualify_path

# File metadata is broadcast only if its measured size does not exceed this threshold.
BROADCAST_BYTES = 64 << 20


class Lake(ABC):
    """A snapshot of the staging and published zones.

    ``objects`` has ``object_id``, ``lake_zone``, ``object_key``, ``size_bytes`` and ``modified_at``.
    ``published_dir`` is the location of the published zone, if known.
    """

    objects: DataFrame
    published_dir: str | None = None

    @abstractmethod
    def copy(self, transfers: DataFrame) -> None:
        """Write the content of each ``object_id`` to its ``target`` URI."""

    @abstractmethod
    def _lines(self, objects: DataFrame, limit: int | None = None) -> DataFrame:
        """Read up to ``limit`` lines per object as ``object_id``, ``record_no`` and ``record_text``.

        The result may also include lines from other objects.
        """

    @abstractmethod
    def _own_lines(self, lines: DataFrame, objects: DataFrame) -> DataFrame:
        """Filter the result of ``_lines`` to the objects that were requested."""

    @abstractmethod
    def _rows(
        self, files: DataFrame, positions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the files' data rows as ``object_id`` and ``record``.

        The result may also include rows from other files. Only the cells at ``positions`` are required.
        """

    @abstractmethod
    def _cells(self, record: Column) -> Column:
        """Convert a ``record`` returned by ``_rows`` to an array of cells."""

    @abstractmethod
    def _records(self, objects: DataFrame) -> DataFrame:
        """Return ``object_id`` and ``is_row`` for every record of the given objects, and possibly of others."""

    @abstractmethod
    def _staging_key(self, uri: Column) -> Column:
        """Convert a URI from a commit log to a staging object key, or null if it is outside staging."""

    def data_files(
        self, zone: str | None = None, table: LakeTable | None = None
    ) -> DataFrame:
        """List CSV files with ``table_name`` and ``folder`` added, optionally filtered by zone and table."""
        key = col("object_key")
        zones = [zone] if zone else [STAGING, PUBLISHED]
        files = self.objects.filter(
            col("lake_zone").isin(zones) & layout.is_data_file(key)
        )
        if table:
            files = files.filter(key.startswith(table.root))
        return files.withColumns(
            {
                "table_name": layout.extract_table_name(key),
                "folder": layout.parent_folder(key),
            }
        )

    @cached_property
    def committed_keys(self) -> DataFrame:
        """The distinct ``object_key`` of every staging file with an ``add`` action in a commit log."""
        logs = self.objects.filter(
            (col("lake_zone") == STAGING) & layout.is_commit_log(col("object_key"))
        )
        # Filter out non-JSON lines first so that data file rows do not reach the join.
        json_lines = self._lines(logs).filter(
            col("record_text").rlike(OBJECT_START_PATTERN)
        )
        log_lines = self._own_lines(json_lines, logs)
        commits = with_computed(
            log_lines, commit=parse_object(col("record_text"), shape("action", "path"))
        )
        add_actions = commits.filter(col("commit.action") == "add")
        return (
            add_actions.select(
                self._staging_key(col("commit.path")).alias("object_key")
            )
            .dropna()
            .distinct()
        )

    def with_counts(self, objects: DataFrame) -> DataFrame:
        """Add each object's ``record_count`` (including the header) and ``row_count`` (excluding it)."""
        count_exprs = count("*").alias("record_count"), count_if("is_row").alias(
            "row_count"
        )
        counts = self._records(objects).groupBy("object_id").agg(*count_exprs)
        return objects.join(counts, "object_id", "left").fillna(0, counts.columns[1:])

    def with_headers(self, files: DataFrame) -> DataFrame:
        """Add each file's header line as ``header``, dropping files without one."""
        headers = self._lines(files, limit=1).join(files, "object_id")
        return headers.select(*files.columns, col("record_text").alias("header"))

    def raw_rows(
        self,
        files: DataFrame,
        metadata: DataFrame,
        positions: Collection[int] | None = None,
    ) -> DataFrame:
        """Return each data row as a comparable ``record``, joined to ``metadata`` (one small row per file)."""
        return _join_object_metadata(self._rows(files, positions), metadata)

    def rows(
        self,
        files: DataFrame,
        metadata: DataFrame,
        positions: Collection[int] | None = None,
    ) -> DataFrame:
        """Return ``raw_rows`` with ``cells`` added. Records are split after the join to avoid parsing other files."""
        return with_computed(
            self.raw_rows(files, metadata, positions), cells=self._cells(col("record"))
        )

    def by_position(
        self, files: DataFrame, table: LakeTable, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``folder`` and the given columns (all by default), resolved by position regardless of headers."""
        positions = {
            name: table.position(name) for name in columns or table.columns.names
        }
        return _select_by_position(
            self.rows(files, files.select("object_id", "folder"), positions.values()),
            table,
            positions,
        )

    def by_header(
        self, files: DataFrame, table: LakeTable, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``by_position``, but resolve columns case-insensitively against each file's header."""
        columns = list(columns or table.columns.names)
        headers = with_computed(
            self.with_headers(files), header=header_names(lower("header"))
        )
        requested_names = lit([name.lower() for name in columns])
        positions = transform(
            requested_names, lambda name: array_position("header", name).cast("int")
        )
        rows = self.rows(
            files, headers.select("object_id", "folder", positions.alias("positions"))
        )
        return _select_by_position(
            rows, table, {name: col("positions")[i] for i, name in enumerate(columns)}
        )


def _join_object_metadata(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join records to their object's metadata, broadcasting it when small enough to avoid a shuffle."""
    metadata_bytes = metadata.select(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    if (metadata_bytes or 0) <= BROADCAST_BYTES:
        return records.join(broadcast(metadata), "object_id")
    return skew_join(records, metadata, ["object_id"])


def _select_by_position(
    rows: DataFrame, table: LakeTable, positions: dict[str, Column | int]
) -> DataFrame:
    def extract_column(name: str) -> Column:
        cell = cell_at(col("cells"), positions[name])
        return (
            flag(cell) if table.columns[name].dataType == BooleanType() else cell
        ).alias(name)

    return rows.select("folder", *map(extract_column, positions))


def _strip_prefix(text: Column, prefix: Column) -> Column:
    return when(text.startswith(prefix), substr(text, length(prefix) + 1))


class TableLake(Lake):
    """A lake backed by the ``lake_objects`` and ``lake_records`` inventory tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, staging_uri: str = "lake://staging/"
    ):
        self.objects = read_table(spark, data_dir, "lake_objects")
        self._content = read_table(spark, data_dir, "lake_records")
        self._staging_uri = staging_uri

    def copy(self, transfers: DataFrame) -> None:
        targets = transfers.select("object_id", "target")
        records = _join_object_metadata(self._content, targets)
        write_objects(records.unionByName(targets, allowMissingColumns=True))

    def _lines(self, objects: DataFrame, limit: int | None = None) -> DataFrame:
        return (
            self._content.filter(col("record_no").between(0, limit - 1))
            if limit
            else self._content
        )

    def _own_lines(self, lines: DataFrame, objects: DataFrame) -> DataFrame:
        return lines.join(objects, "object_id", "left_semi")

    def _rows(
        self, files: DataFrame, positions: Collection[int] | None = None
    ) -> DataFrame:
        # The ID range predicate is pushed down to the scan, which skips the row groups of other files.
        min_id, max_id = files.select(F.min("object_id"), F.max("object_id")).first()
        rows = self._content.filter(
            col("object_id").between(min_id, max_id) & (col("record_no") > 0)
        )
        return rows.select("object_id", col("record_text").alias("record"))

    def _cells(self, record: Column) -> Column:
        return split_cells(record)

    def _records(self, objects: DataFrame) -> DataFrame:
        return self._content.select("object_id", (col("record_no") > 0).alias("is_row"))

    def _staging_key(self, uri: Column) -> Column:
        return _strip_prefix(uri, lit(self._staging_uri))


class FolderLake(Lake):
    """A lake read directly from storage. Spark tasks list each partition once. Staging is optional."""

    def __init__(
        self, spark: SparkSession, staging_dir: str | None, published_dir: str
    ):
        zone_dirs = {STAGING: staging_dir, PUBLISHED: published_dir}
        zone_uris = {
            zone: qualify_path(spark, folder) + "/"
            for zone, folder in zone_dirs.items()
            if folder
        }
        self.published_dir = published_dir
        self._staging_uri = zone_uris.get(STAGING)
        storage = Storage(spark)
        folders = [
            folder
            for zone, uri in zone_uris.items()
            for table in layout.TABLES.values()
            for folder in _walk_folders(storage, zone, uri, table.root)
        ]
        self.objects = materialize(list_objects(spark, folders), "listing")

    def copy(self, transfers: DataFrame) -> None:
        copy_objects(transfers)

    def _lines(self, objects: DataFrame, limit: int | None = None) -> DataFrame:
        return materialize(read_object_lines(objects, limit), "lines")

    def _own_lines(self, lines: DataFrame, objects: DataFrame) -> DataFrame:
        # Only the requested objects were read, so no filtering is needed.
        return lines

    def _rows(
        self, files: DataFrame, positions: Collection[int] | None = None
    ) -> DataFrame:
        spark = files.sparkSession
        if positions is None:
            max_columns = (
                self._lines(files, limit=1)
                .select(F.max(size(header_names(col("record_text")))))
                .first()[0]
            )
            positions = range(
                1,
                max(
                    max_columns or 0,
                    *[len(table.columns) for table in layout.TABLES.values()],
                )
                + 1,
            )
        # Collect the folder paths for the scan: only one small row per zone, table and day.
        folders = (
            files.select(layout.parent_folder(col("object_id"))).distinct().collect()
        )
        names = {
            position: f"cell_{position}" for position in range(1, max(positions) + 1)
        }
        reader = spark.read.schema(shape(*names.values())).options(
            **LAKE_CSV.read_options
        )
        rows = reader.csv(
            [escape_glob(folder) for (folder,) in folders], pathGlobFilter="*.csv.gz"
        )
        cells = array(
            *[
                name if position in positions else lit(None)
                for position, name in names.items()
            ]
        )
        return rows.select(
            _normalize_uri(col("_metadata.file_path")).alias("object_id"),
            cells.alias("record"),
        )

    def _cells(self, record: Column) -> Column:
        return record

    def _records(self, objects: DataFrame) -> DataFrame:
        is_data = layout.is_data_file(col("object_key"))
        lines = read_object_lines(objects.filter(is_data), limit=1).union(
            read_object_lines(objects.filter(~is_data))
        )
        rows = self._rows(objects.filter(is_data), [1]).select(
            "object_id", lit(True).alias("is_row")
        )
        return rows.union(lines.select("object_id", col("record_no") > 0))

    def _staging_key(self, uri: Column) -> Column:
        def extract_path(full_uri: Column) -> Column:
            return regexp_replace(full_uri, r"^\w+:(//[^/]*)?", "")

        return _strip_prefix(
            extract_path(_normalize_uri(uri)), extract_path(lit(self._staging_uri))
        )


def _normalize_uri(uri: Column) -> Column:
    """Percent-decode a URI and drop an empty authority so that it matches the object listing."""
    return regexp_replace(
        try_url_decode(replace(uri, lit("+"), lit("%2B"))), r"^(\w+):///", "$1:/"
    )


def _walk_folders(
    storage: Storage, zone: str, zone_uri: str, prefix: str
) -> Iterator[Folder]:
    """Walk the small year and month folders on the driver, deferring all other listing to Spark tasks."""
    uri = posixpath.join(zone_uri, prefix)
    yield Folder(zone, uri, prefix, False)
    for name in storage.subfolders(uri):
        if name.startswith(("year=", "month=")):
            yield from _walk_folders(storage, zone, zone_uri, f"{prefix}{name}/")
        else:
            yield Folder(zone, f"{uri}{name}/", f"{prefix}{name}/", True)


def open_lake(spark: SparkSession, source: Lake | str) -> Lake:
    """Return ``source`` if it is a ``Lake``; otherwise load the inventory tables in that data folder."""
    return source if isinstance(source, Lake) else TableLake(spark, source)


def in_zone(zone: str, value: Column | str) -> Column:
    """Return ``value`` for rows in the given zone, and null otherwise."""
    return when(
        col("lake_zone") == zone, col(value) if isinstance(value, str) else value
    )


def pivot_by_zone(objects: DataFrame, *columns: str) -> DataFrame:
    """Pivot to one row per ``object_key``, with a struct per zone that is null if the zone lacks the key.

    Each struct has ``modified_at``, ``object_id`` and the given columns of the zone's latest object for that key.
    """
    metadata = struct("modified_at", "object_id", *columns)
    return objects.groupBy("object_key").agg(
        *[F.max(in_zone(zone, metadata)).alias(zone) for zone in (STAGING, PUBLISHED)]
    )
