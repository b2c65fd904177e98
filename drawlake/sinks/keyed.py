"""A Parquet table with one row per key that supports upserts and deletes."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from drawlake.operators.joins import null_safe_semi_join
from drawlake.operators.ordered import last_per_key
from drawlake.storage import list_child_names, write_once

# Compaction factor: every 8th version compacts the last 8 into one directory, every 64th the last 64, and so on.
FOLD = 8

# Number of versions per parent directory. Keeps directory listings short as history grows.
GROUP = 64


class _Part(NamedTuple):
    """A directory containing the net changes of versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.last // GROUP:08d}/{self.first:010d}-{self.last:010d}"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table that writes each version as a new directory of changed rows.

    Writes are atomic, and their cost scales with the change set rather than the table size.
    Writing an existing version is a no-op, so replaying a micro-batch is idempotent. Directories
    are compacted as they accumulate, so a read opens O(log n) of them. Files are never deleted:
    a directory whose version range is covered by another's can be left to storage retention policies.

    ``schema`` is only needed to read a table that may not have been written yet. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None

    def read(
        self,
        before: int | None = None,
        wanted: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``wanted`` filters rows to the given values of a subset of the key columns before any shuffle.
        ``where`` is pushed down to the scan; once true for a key, it must stay true in all later versions.
        """
        parts = self._parts(before)
        if not parts and self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._load(parts)
        if where is not None:
            df = df.filter(where)
        if wanted is not None:
            df = null_safe_semi_join(df, wanted)
        if len(parts) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return df.filter(~col("_deleted")).drop("_version", "_deleted")

    def merge(
        self, df: DataFrame, version: int | None = None, delete: str | None = None
    ) -> bool:
        """Upsert ``df`` (one row per key), deleting keys where the extra column named by ``delete`` is true.

        Returns whether a new version was written. ``version`` defaults to the next version.
        """
        version = self._next_version() if version is None else version
        compaction_span = 1
        while (version + 1) % (compaction_span * FOLD) == 0:
            compaction_span *= FOLD
        parts_to_compact = [
            part
            for part in self._parts(version)
            if part.first > version - compaction_span
        ]
        versioned_df = _with_version_metadata(df, version, delete)
        if parts_to_compact:
            versioned_df = last_per_key(
                versioned_df.unionByName(self._load(parts_to_compact)),
                self.keys,
                ["_version"],
            )
        first_version = min((part.first for part in parts_to_compact), default=version)
        if first_version == 0:
            versioned_df = versioned_df.filter(~col("_deleted"))
        return self._write(versioned_df, _Part(first_version, version))

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table contents with ``df``. Returns whether a new version was written."""
        version = self._next_version() if version is None else version
        return self._write(_with_version_metadata(df, version, None), _Part(0, version))

    def _next_version(self) -> int:
        groups = list_child_names(self.spark, self.path)
        latest_part = self._newest((int(groups[-1]) + 1) * GROUP) if groups else None
        return latest_part.last + 1 if latest_part else 0

    def _newest(self, before: int) -> _Part | None:
        """Return the latest part preceding version ``before``, if any."""
        for group in range((before - 1) // GROUP, -1, -1):
            names = list_child_names(
                self.spark, posixpath.join(self.path, f"{group:08d}")
            )
            parts = [_Part(*map(int, name.split("-"))) for name in names]
            if earlier_parts := [part for part in parts if part.last < before]:
                return max(earlier_parts, key=lambda part: (part.last, -part.first))
        return None

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the minimal set of parts covering all versions, or those preceding ``before``, newest first."""
        parts = []
        part = self._newest(self._next_version() if before is None else before)
        while part:
            parts.append(part)
            part = self._newest(part.first)
        return parts

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            storage_schema = (
                StructType(list(self.schema))
                .add("_version", "long")
                .add("_deleted", "boolean")
            )
            reader = reader.schema(storage_schema)
        return reader.parquet(*[posixpath.join(self.path, part.name) for part in parts])

    def _write(self, versioned_df: DataFrame, part: _Part) -> bool:
        return write_once(versioned_df, posixpath.join(self.path, part.name))


def _with_version_metadata(
    df: DataFrame, version: int, delete: str | None
) -> DataFrame:
    is_deleted = col(delete).eqNullSafe(True) if delete else lit(False)
    data_cols = [name for name in df.columns if name != delete]
    return df.select(
        *data_cols,
        lit(version).cast("long").alias("_version"),
        is_deleted.alias("_deleted"),
    )
