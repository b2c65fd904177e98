"""Stream-stream join of the deduplicated feeds, matching accepted submissions to the entries they created."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, pmod, when

from drawlake.functions.times import millis_between, time_bucket
from drawlake.operators.ordered import last_per_key
from drawlake.sinks.keyed import KeyedTable
from drawlake.sources.tables import stream_table
from drawlake.streaming.clean import deduplicate_changes, deduplicate_submissions
from drawlake.streaming.job import StreamJob, foreach_batch_writer

MATCH_SECONDS = 5 * 60


def match_entries(
    job: StreamJob,
    requests: DataFrame,
    changes: DataFrame,
    window_seconds: int = MATCH_SECONDS,
    ways: int = 1,
) -> KeyedTable:
    """Maintain a row per accepted submission and insert with the same checkout ID up to ``window_seconds`` later.

    An unmatched submission gets a row with a null event ID, which is deleted when a match arrives,
    however late. The join key includes a time bucket, which spreads a hot checkout ID across the day.
    Each submission is stored in its own bucket. Inserts, the smaller side, are also replicated to the previous bucket.

    To handle skew within a bucket, ``ways`` salts submissions across that many state keys, at the cost of
    replicating each insert to all of them. It must not change between runs that use the same job directory.
    """
    if ways < 1:
        raise ValueError("Submissions must be spread at least one way")
    bucket = time_bucket(col("changed_at"), window_seconds)
    accepted = requests.filter(
        "is_entry AND accepted AND checkout_id IS NOT NULL"
    ).select("trace_id", "checkout_id", "requested_at")
    inserts = changes.filter("event_name = 'INSERT'").select(
        "event_id", "entry_id", "checkout_id", "changed_at"
    )
    delay_ms = millis_between(col("requested_at"), col("changed_at"))
    inserts = inserts.withColumn("slot", explode(array(bucket - 1, bucket)))
    inserts = inserts.withColumn("way", explode(lit(list(range(ways)))))
    matches = (
        accepted.withColumn("slot", time_bucket(col("requested_at"), window_seconds))
        .withColumn("way", pmod(F.hash("trace_id"), ways))
        .join(inserts, ["checkout_id", "slot", "way"])
        .filter(delay_ms.between(0, window_seconds * 1000))
        .select(
            "trace_id",
            "event_id",
            "checkout_id",
            "requested_at",
            "entry_id",
            delay_ms.alias("delay_ms"),
        )
    )
    key_cols = ["trace_id", "event_id"]
    table = job.table("request_entries", key_cols, matches)

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        is_retraction = explode(
            array_distinct(array(lit(False), col("event_id").isNotNull()))
        )
        updates = batch.withColumn("withdrawn", is_retraction)
        updates = updates.withColumn(
            "event_id", when(~col("withdrawn"), col("event_id"))
        )
        return table.merge(
            last_per_key(updates, key_cols, ["withdrawn"]), batch_id, delete="withdrawn"
        )

    job.run(
        request_entries=foreach_batch_writer(
            matches.unionByName(accepted, allowMissingColumns=True),
            upsert_batch,
            "append",
        )
    )
    return table


def stream_request_entry_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, ways: int = 1
) -> DataFrame:
    """Update the matches between accepted submissions and inserted entries from both feeds."""
    job = StreamJob(spark, work_dir)
    job.relay(
        submissions=deduplicate_submissions(
            stream_table(spark, data_dir, "firewall_log"), "accepted", "checkout_id"
        ),
        changes=deduplicate_changes(
            stream_table(spark, data_dir, "entry_changes"), "checkout_id"
        ),
    )
    return match_entries(
        job, job.feed("submissions"), job.feed("changes"), ways=ways
    ).read()
