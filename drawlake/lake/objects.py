"""List, copy, move and write whole objects in parallel across Spark tasks.

Publishing must preserve each file's name and bytes, which Spark's built-in readers and writers cannot do.
Tasks therefore access storage through Arrow file systems, configured from the session's storage settings.
"""

import gzip
import io
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched, groupby, islice
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    pandas_udf,
    sort_array,
    struct,
    timestamp_micros,
)

from drawlake.operators.joins import repartition_across_cores
from drawlake.storage import hadoop_settings

# Maximum number of records or listing entries that a task holds in memory at once.
BLOCK_SIZE = 4096

_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)

# Mappings from Arrow option names to the equivalent Hadoop S3A settings.
_S3_PREFIX = "fs.s3a."
_S3_LOCATION_OPTIONS = {"endpoint_override": "endpoint", "region": "endpoint.region"}
_S3_CREDENTIAL_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
_S3_ROLE_OPTIONS = {
    "role_arn": "assumed.role.arn",
    "session_name": "assumed.role.session.name",
}


class Folder(NamedTuple):
    """A folder to list: its zone, its URI, the key prefix of its objects, and whether to list recursively."""

    lake_zone: str
    uri: str
    prefix: str
    recursive: bool


class Storage:
    """A storage client that accesses objects by qualified URI and caches one connection per bucket."""

    def __init__(self, spark: SparkSession) -> None:
        self._s3_settings = hadoop_settings(spark, _S3_PREFIX)
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Convert the session's S3A settings to Arrow options. Per-bucket settings take precedence."""

        def get_setting(name: str) -> str | None:
            return self._s3_settings.get(
                f"bucket.{bucket}.{name}"
            ) or self._s3_settings.get(name)

        def resolve_options(setting_names: Mapping[str, str]) -> dict[str, str]:
            return {
                option: get_setting(name)
                for option, name in setting_names.items()
                if get_setting(name)
            }

        scheme = "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        return (
            {"scheme": scheme}
            | resolve_options(_S3_LOCATION_OPTIONS)
            | resolve_options(
                _S3_ROLE_OPTIONS
                if get_setting("assumed.role.arn")
                else _S3_CREDENTIAL_OPTIONS
            )
        )

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
        if ".." in path.split("/"):
            raise ValueError(f"{uri} leads out of its folder")
        root = f"{scheme}://{authority}/"
        if root not in self._roots and scheme in ("s3", "s3a"):
            self._roots[root] = fs.S3FileSystem(**self.s3_options(authority)), authority
        elif root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        file_system, base_path = self._roots[root]
        return file_system, base_path.rstrip("/") + path.rstrip("/")

    def entries(
        self, uri: str, recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and file info of each file and folder under ``uri``."""
        file_system, path = self._locate(uri)
        for entry in file_system.get_file_info(fs.FileSelector(path, True, recursive)):
            yield posixpath.relpath(entry.path, path), entry

    def subfolders(self, uri: str) -> list[str]:
        """Return the sorted names of the folders directly under ``uri``."""
        return sorted(name for name, entry in self.entries(uri) if not entry.is_file)

    def reading(self, uri: str, decompress: bool = False) -> pa.NativeFile:
        """Open an object for reading."""
        file_system, path = self._locate(uri)
        return file_system.open_input_stream(
            path, compression="detect" if decompress else None
        )

    def move(self, source_uri: str, target_uri: str) -> None:
        """Move an object within its bucket. A missing source is treated as already moved by an earlier attempt."""
        (file_system, source_path), (_, target_path) = self._locate(
            source_uri
        ), self._locate(target_uri)
        if file_system.get_file_info(source_path).is_file:
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(source_path, target_path)

    @contextmanager
    def writing(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write an object to a hidden temporary path and rename it on completion.

        Readers never see a partial object, and a retried task simply rewrites it.
        """
        file_system, path = self._locate(uri)
        file_system.create_dir(posixpath.dirname(path))
        temp_path = posixpath.join(
            posixpath.dirname(path), f".pending-{uuid.uuid4().hex}"
        )
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, path)


def list_objects(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """List the objects in the given folders, excluding dotfiles. Each ``object_id`` is the object's URI."""
    storage = Storage(spark)

    def list_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        object_rows = (
            (
                posixpath.join(uri, name),
                zone,
                prefix + name,
                entry.size,
                entry.mtime_ns // 1000,
            )
            for batch in batches
            for zone, uri, prefix, recursive in batch.itertuples(index=False)
            for name, entry in storage.entries(uri, recursive)
            if entry.is_file and not entry.base_name.startswith(".")
        )
        yield from map(pd.DataFrame, batched(object_rows, BLOCK_SIZE))

    folder_table = pa.table(
        {name: [getattr(folder, name) for folder in folders] for name in Folder._fields}
    )
    schema = "object_id string, lake_zone string, object_key string, size_bytes bigint, modified_at bigint"
    objects = spark.createDataFrame(folder_table).mapInPandas(list_batches, schema)
    return objects.withColumn("modified_at", timestamp_micros("modified_at"))


def read_object_lines(objects: DataFrame, limit: int | None = None) -> DataFrame:
    """Read the given objects as numbered lines, optionally only the first ``limit`` lines of each.

    Use this for headers and commit logs, not data rows. Spark's readers cannot stop after a file's first
    line, and they reject paths inside a commit log folder.
    """
    storage = Storage(objects.sparkSession)

    def read_lines(uri: str) -> Iterator[tuple[str, int, str]]:
        with io.TextIOWrapper(
            storage.reading(uri, decompress=True), "utf-8", "replace", "\n"
        ) as lines:
            yield from (
                (uri, line_no, text.removesuffix("\n"))
                for line_no, text in enumerate(islice(lines, limit))
            )

    def read_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (
            line
            for batch in batches
            for uri in batch.object_id
            for line in read_lines(uri)
        )
        yield from map(pd.DataFrame, batched(lines, BLOCK_SIZE))

    uris = repartition_across_cores(objects.select("object_id"), "object_id")
    return uris.mapInPandas(
        read_batches, "object_id string, record_no bigint, record_text string"
    )


def copy_objects(transfers: DataFrame) -> None:
    """Copy each listed ``object_id`` to its ``target``, byte for byte."""
    storage = Storage(transfers.sparkSession)

    def copy_object(row: Row) -> None:
        with storage.reading(row.object_id) as source, storage.writing(
            row.target
        ) as target:
            shutil.copyfileobj(source, target)

    repartition_across_cores(transfers.select("object_id", "target"), "target").foreach(
        copy_object
    )


def move_objects(transfers: DataFrame) -> None:
    """Move each listed ``object_id`` to its ``target``."""
    storage = Storage(transfers.sparkSession)
    repartition_across_cores(transfers.select("object_id", "target"), "target").foreach(
        lambda row: storage.move(*row)
    )


def write_objects(records: DataFrame) -> None:
    """Write numbered records to their ``target``; a target with only null records becomes an empty object.

    Blocks of records are compressed in parallel across the cluster. Gzip members can be concatenated, so
    the single task that writes an object only appends encoded bytes, regardless of the object's size.
    Targets ending in a slash are object store folder markers and are skipped.
    """
    storage = Storage(records.sparkSession)

    @pandas_udf("binary")
    def compress_blocks(targets: pd.Series, payloads: pd.Series) -> pd.Series:
        return payloads.combine(
            targets,
            lambda data, uri: gzip.compress(data, 1) if uri.endswith(".gz") else data,
        )

    def write_partition(rows: Iterable[Row]) -> None:
        for target, target_blocks in groupby(rows, key=lambda row: row.target):
            with storage.writing(target) as stream:
                for block in target_blocks:
                    stream.write(block.content)

    line = struct("record_no", concat("record_text", lit("\n")).alias("text"))
    blocks = (
        records.where(~col("target").endswith("/"))
        .groupBy("target", floor(col("record_no") / BLOCK_SIZE).alias("block"))
        .agg(
            concat_ws("", sort_array(collect_list(line))["text"])
            .cast("binary")
            .alias("text")
        )
        .select("target", "block", compress_blocks("target", "text").alias("content"))
    )
    repartition_across_cores(blocks, "target").sortWithinPartitions(
        "target", "block"
    ).foreachPartition(write_partition)
