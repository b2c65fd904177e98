"""One-off full batch loads of a stored feed, such as the initial load of a new lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from drawlake.functions.times import DATE_PARTS
from drawlake.ingest.changes import flatten_changes
from drawlake.ingest.firewall import flatten_entry_lines
from drawlake.sinks.partitioned import write_daily_partitions
from drawlake.sources.files import read_csv_table
from drawlake.sources.tables import read_table
from drawlake.storage import scratch_folder


def load_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all stored CDC records as gzip CSV, with few files per daily partition, and read the output back."""
    flat_df = flatten_changes(read_table(spark, data_dir, "entry_changes"))
    output = output or scratch_folder(spark, "launch-entries")
    write_daily_partitions(flat_df, output)
    return read_csv_table(spark, output, flat_df.schema)


def load_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all logged entry requests as Parquet partitioned by day and return the row count per partition."""
    flat_df = flatten_entry_lines(read_table(spark, data_dir, "firewall_log"))
    output = output or scratch_folder(spark, "waf-entries")
    write_daily_partitions(flat_df, output, "parquet")
    return (
        spark.read.schema(flat_df.schema)
        .parquet(output)
        .groupBy(*DATE_PARTS)
        .agg(count("*").alias("row_count"))
    )
