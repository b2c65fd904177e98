"""File system utilities for shared cluster storage: scratch directories, materialization and atomic writes."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from drawlake.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, excluding hidden ones."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> dict[str, int]:
    """Map each matching path under ``base_dir`` to its modification time in epoch milliseconds, sorted by path."""
    fs, glob_path = _resolve(spark, posixpath.join(escape_glob(base_dir), pattern))
    statuses = fs.globStatus(glob_path) or ()
    return dict(
        sorted(
            (status.getPath().toString(), status.getModificationTime())
            for status in statuses
        )
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory under ``parent`` and delete it recursively on exit."""
    path = posixpath.join(parent, f"_working-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings whose keys start with ``prefix``, with the prefix stripped."""
    settings = (
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )
    return json.loads(
        spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
            settings
        )
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory configured by ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drawlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return posixpath.join(root, f"{prefix}-{uuid.uuid4().hex}")


def write_parquet_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, so it is computed once and survives executor loss."""
    return write_parquet_table(df, scratch_folder(df.sparkSession, prefix))


def create_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Run ``write_fn`` on a hidden staging directory and rename it to ``path``. Return False if ``path`` exists.

    The commit is atomic, so an existing directory is already complete and the write is skipped.
    """
    fs, target_path = _resolve(spark, path)
    if fs.exists(target_path):
        return False
    staging_dir = posixpath.join(
        posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}"
    )
    write_fn(staging_dir)
    if not fs.rename(_resolve(spark, staging_dir)[1], target_path):
        raise OSError(f"Could not commit {staging_dir} as {path}")
    return True


def write_once(df: DataFrame, path: str) -> bool:
    """Atomically write ``df`` as Parquet unless ``path`` exists. Return whether it was written."""
    return create_once(df.sparkSession, path, df.write.parquet)
