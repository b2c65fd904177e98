"""Run streaming queries, either continuously or until all available data is processed."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from drawlake.session import is_local, session_settings
from drawlake.sinks.keyed import KeyedTable
from drawlake.storage import make_folder, scratch_folder, write_once

# These jobs never drop late records, so state is unbounded and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # There is a state store per operator and partition, and each would preallocate megabytes of disk even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for stateful queries, excluding any already set on the session."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value for key, value in settings.items() if not spark.conf.get(key, None)
    }


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if ``interval`` is None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def foreach_batch_writer(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], bool],
    output_mode: str = "update",
    reused: bool = False,
) -> DataStreamWriter:
    """Return a writer that passes the new and updated rows of each micro-batch to ``batch_fn``.

    ``batch_fn`` returns False if the batch was already written. The batch is then still
    evaluated, because that is what commits its state after a replay. If ``batch_fn`` reads a
    stateful batch more than once, set ``reused`` to persist it so its state is loaded only once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if reused:
            batch.persist()
        try:
            if not batch_fn(batch, batch_id):
                batch.write.format("noop").mode("append").save()
        finally:
            batch.unpersist()

    return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


class StreamJob:
    """A pipeline of streaming queries whose checkpoints and tables share one directory.

    With an ``interval`` such as "30 seconds", all queries run concurrently until stopped. Without
    one, each processes the available data before the next starts. Rerunning a job with the same
    ``folder`` resumes from its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "stream")
        self.interval = interval
        self.queries: list[StreamingQuery] = []
        self._feeds: dict[str, StructType] = {}

    def path(self, *parts: str) -> str:
        """Return a path under the job directory."""
        return posixpath.join(self.folder, *parts)

    def table(self, name: str, keys: list[str], template_df: DataFrame) -> KeyedTable:
        """Return the job's keyed table ``name``, using the schema of ``template_df``."""
        return KeyedTable(self.spark, self.path(name), keys, template_df.schema)

    def run(self, **writers: DataStreamWriter) -> None:
        """Start one query per writer. If the job has no trigger interval, block until they finish."""
        try:
            with session_settings(self.spark, _state_settings(self.spark)):
                for name, writer in writers.items():
                    self.queries.append(
                        start_query(
                            writer, self.path("checkpoints", name), self.interval
                        )
                    )
        except BaseException:
            self.stop()
            raise
        if self.interval is None:
            self.wait()

    def upsert(self, name: str, keys: list[str], df: DataFrame) -> KeyedTable:
        """Upsert a stream into the table ``name``, keeping the latest row per key."""
        table = self.table(name, keys, df)
        self.run(**{name: foreach_batch_writer(df, table.merge)})
        return table

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append a stream to the Parquet directory ``name`` and return its current contents."""
        self.run(
            **{name: df.writeStream.format("parquet").option("path", self.path(name))}
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def relay(
        self,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
        /,
        **feeds: DataFrame,
    ) -> None:
        """Append the output of each stateful stream to an intermediate feed, one subdirectory per batch.

        ``transform`` is called with each batch and its ID before the write, and must preserve the schema.
        """

        def build_writer(name: str, df: DataFrame) -> DataStreamWriter:
            def write_batch(batch: DataFrame, batch_id: int) -> bool:
                return write_once(
                    transform(batch, batch_id) if transform else batch,
                    self.path(name, f"{batch_id:010d}"),
                )

            make_folder(self.spark, self.path(name))
            self._feeds[name] = df.schema
            return foreach_batch_writer(df, write_batch, reused=transform is not None)

        self.run(**{name: build_writer(name, df) for name, df in feeds.items()})

    def feed(self, name: str) -> DataFrame:
        """Read a feed written by ``relay`` as a stream, for downstream queries in the job."""
        return self.spark.readStream.schema(self._feeds[name]).parquet(
            self.path(name), recursiveFileLookup=True
        )

    def relayed(self, name: str) -> DataFrame:
        """Read all rows written to a feed so far as a batch DataFrame."""
        return self.spark.read.schema(self._feeds[name]).parquet(
            self.path(name), recursiveFileLookup=True
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self.queries:
                self.queries = [
                    query for query in self.queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all running queries."""
        while self.queries:
            self.queries.pop().stop()
