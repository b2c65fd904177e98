"""Writers for directories partitioned by ``year=/month=/day=``. Rows without a date go to the null partition."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from drawlake.dialects import LAKE_CSV
from drawlake.functions.times import DATE_PARTS

# Gzip files are not splittable, so cap their size to bound the work per read task.
ROWS_PER_FILE = 1_000_000

_FORMAT_OPTIONS = {"csv": LAKE_CSV.write_options, "parquet": {}}


def _configure_writer(writer: DataFrameWriter | DataStreamWriter, file_format: str):
    options = {**_FORMAT_OPTIONS[file_format], "maxRecordsPerFile": ROWS_PER_FILE}
    return writer.format(file_format).options(**options).partitionBy(*DATE_PARTS)


def daily_partition_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a CSV stream writer that appends each row, however late, to its date partition without a shuffle."""
    return (
        _configure_writer(df.writeStream, "csv")
        .outputMode("append")
        .option("path", path)
    )


def write_daily_partitions(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write a new date-partitioned directory. Fails if ``path`` already exists.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    _configure_writer(df.hint("rebalance", *DATE_PARTS).write, file_format).save(path)
