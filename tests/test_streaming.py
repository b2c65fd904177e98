"""Tests that streaming monitors produce the same tables regardless of batching, late data, restarts or replays."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from drawlake.checksql import load_statement
from drawlake.sources.tables import stream_table
from drawlake.streaming.clean import relay_revised_changes
from drawlake.streaming.entries import (
    count_statuses,
    stream_launch_status_counts,
    track_entries,
)
from drawlake.streaming.job import StreamJob, foreach_batch_writer
from drawlake.streaming.matching import match_entries
from drawlake.streaming.monitors import CHANGE_FIELDS, start_monitors
from drawlake.streaming.state import fold_by_key
from drawlake.streaming.traffic import stream_flagged_requests
from tests.comparison import assert_matches_sql, collect_sorted
from tests.samples import (
    add_file,
    at,
    change,
    change_records,
    line,
    log_records,
    write_tables,
)

STATEMENTS = {
    "entries": "stream_entry_upsert",
    "status_counts": "stream_launch_status_counts",
    "unpaid_winners": "stream_unpaid_winners",
    "launch_traffic": "stream_launch_traffic",
    "rate_alerts": "stream_ip_rate_alerts",
    "device_sessions": "stream_device_sessions",
    "shared_devices": "stream_shared_device_alerts",
    "request_entries": "stream_request_entry_join",
}

FAR_FUTURE_SECONDS = 100 * 86_400

# Three batches of change events and log lines. Each later batch invalidates a result of the previous one.
INPUT_BATCHES = [
    (
        [
            change("won", "slow-payer", 0, status="WINNER"),
            change("gone", "deleted", 50, "REMOVE"),
            change("only", "mover", 0, launchId="emptied"),
            change("open", "waiting", FAR_FUTURE_SECONDS, status="WINNER"),
        ],
        [
            *[
                line(f"s{n}", seconds, f"user{n}", "phone")
                for n, seconds in enumerate((100, 3000, 3001, 9000))
            ],
            line("unmatched", 0, body={"checkoutId": "c1"}),
        ],
    ),
    (
        [
            change("won", "other-key", 5, status="A COPY THAT DIFFERS"),
            change("older", "deleted", 10, checkoutId="c1"),
            change("moved", "mover", 1, "MODIFY", launchId="filled", checkoutId="c2"),
        ],
        [line("bridge", 1500, "user0", "phone"), line("s0", 20_000, "copy", "phone")],
    ),
    (
        [
            change(
                "paid",
                "slow-payer",
                60,
                "MODIFY",
                status="WINNER",
                paymentStatus="PAID",
            ),
            change("tick", "clock", FAR_FUTURE_SECONDS + 1801),
        ],
        [line("earliest", 0, "user3", "phone", body={"checkoutId": "c2"})],
    ),
]

# Duplicate events with conflicting payloads. Each batch has lower sequence numbers than the previous one.
OUT_OF_ORDER_DUPLICATES = [
    [
        change("early", "copy-time", 1, status="STANDS"),
        change("retimed", "copy-time", 9, status="RETRACTED"),
        change("rekeyed", "copy-wrong-key"),
        change("revalued", "copy-value", status="THIRD"),
    ],
    [
        change("retimed", "copy-time", 0),
        change("revalued", "copy-value", status="SECOND"),
    ],
    [
        change("rekeyed", "copy-key", status="MOVED"),
        change("revalued", "copy-value", status="FIRST"),
    ],
]


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(scope="module")
def monitored(spark, test_data, tmp_path_factory):
    """Return the data directory and output tables after three runs with out-of-order generated records and a replay."""
    data_dir = tmp_path_factory.mktemp("feeds")
    work_dir = tmp_path_factory.mktemp("monitors")
    for batch_index, (changes, log_lines) in enumerate(INPUT_BATCHES):
        write_tables(
            data_dir,
            entry_changes=change_records(*changes, first=100 * batch_index)
            + change_records(
                *OUT_OF_ORDER_DUPLICATES[batch_index], first=-100 * (batch_index + 1)
            ),
            firewall_log=log_records(*log_lines, first=100 * batch_index),
        )
        for name in ("entry_changes", "firewall_log"):
            add_file(
                data_dir,
                name,
                pq.read_table(test_data / "sf0.01" / f"{name}.parquet")[
                    batch_index :: len(INPUT_BATCHES)
                ],
            )
        streams = [
            stream_table(spark, str(data_dir), name)
            for name in ("entry_changes", "firewall_log")
        ]
        tables = start_monitors(StreamJob(spark, str(work_dir)), *streams)
        if batch_index == 1:
            for checkpoint_dir in (work_dir / "checkpoints").iterdir():
                delete_last_commit(checkpoint_dir)
    return str(data_dir), tables


@pytest.mark.parametrize("name", STATEMENTS)
def test_streaming_tables_match_batch_sql(monitored, name):
    data_dir, tables = monitored
    assert_matches_sql(tables[name].read(), data_dir, load_statement(STATEMENTS[name]))


def test_late_duplicate_with_lower_sequence_number_corrects_current_entries(monitored):
    entries_df = (
        monitored[1]["entries"]
        .read()
        .where("entry_id LIKE 'copy-%'")
        .select("entry_id", "status")
    )
    assert collect_sorted(entries_df) == [
        ("copy-key", "MOVED"),
        ("copy-time", "STANDS"),
        ("copy-value", "FIRST"),
    ]


def test_status_counts_pass_only_key_and_one_column_to_python(spark, tmp_path):
    with patch("drawlake.streaming.entries.fold_by_key", wraps=fold_by_key) as fold_spy:
        stream_launch_status_counts(spark, write_tables(tmp_path))
    assert fold_spy.call_args.args[0].columns == ["entry_id", "place"]


def test_new_keys_are_counted_without_python_state(spark, tmp_path):
    inserts = [change(f"insert-{n}", f"key-{n}", status="PENDING") for n in range(20)]
    later_changes = [
        change("win", "key-0", 1, "MODIFY", status="WINNER"),
        change("join", "newcomer", status="PENDING"),
    ]
    for batch_index, changes in enumerate((inserts, later_changes)):
        data_dir = write_tables(
            tmp_path, entry_changes=change_records(*changes, first=100 * batch_index)
        )
        counts_df = stream_launch_status_counts(spark, data_dir, str(tmp_path / "work"))
    assert collect_sorted(counts_df) == [
        (None, "PENDING", 20, 0),
        (None, "WINNER", 1, 0),
    ]
    checkpoint_dir = str(tmp_path / "work/checkpoints/status_counts")
    state_operator = (
        spark.read.load(checkpoint_dir, "state-metadata")
        .where("operatorName = 'applyInPandasWithState'")
        .first()
    )
    assert (
        spark.read.load(
            checkpoint_dir, "statestore", operatorId=state_operator.operatorId
        ).count()
        == 1
    )


def test_keys_with_conflicting_duplicates_in_first_batch_are_counted_once(
    spark, tmp_path
):
    job = StreamJob(spark, str(tmp_path / "work"))
    for batch_index, duplicates in enumerate(OUT_OF_ORDER_DUPLICATES):
        data_dir = write_tables(
            tmp_path,
            entry_changes=change_records(*duplicates, first=-100 * batch_index),
        )
        change_stream = relay_revised_changes(job, data_dir, *CHANGE_FIELDS)
    assert_matches_sql(
        count_statuses(job, change_stream).read(),
        data_dir,
        load_statement("stream_launch_status_counts"),
    )


def test_lagging_status_counts_handle_initial_and_later_updates_in_one_batch(
    spark, tmp_path
):
    work_dir = str(tmp_path / "work")

    def write_status_change(sequence_number, status):
        records = change_records(
            change(status, "k", sequence_number, status=status), first=sequence_number
        )
        return write_tables(tmp_path, entry_changes=records)

    for index, status in enumerate(("PENDING", "WAITING")):
        with patch.object(StreamJob, "table", side_effect=OSError), pytest.raises(
            OSError
        ):
            stream_launch_status_counts(
                spark, write_status_change(index, status), work_dir
            )
    for index, status in enumerate(("WINNER", "EXPIRED"), 2):
        assert collect_sorted(
            stream_launch_status_counts(
                spark, write_status_change(index, status), work_dir
            )
        ) == [(None, status, 1, 0)]


@pytest.mark.parametrize("begun_as", ["entry_places", "entry_updates"])
def test_status_counts_match_sql_after_each_batch_with_ties_duplicates_and_nulls(
    spark, tmp_path, begun_as
):
    (tmp_path / "work/checkpoints" / begun_as).mkdir(parents=True)
    # The malformed payloads are synthetic.
    invalid_payloads = [
        None,
        "",
        "{broken",
        change("keyless", None),
        change(None, "nameless"),
    ]
    paid_change = change(
        "paid", "payer", launchId="a", status="WINNER", paymentStatus="PAID"
    )
    tied_changes = [
        change("tie-1", "tied", status="Z"),
        change("tie-2", "tied", status="A"),
    ]
    batches = [
        invalid_payloads,
        [
            paid_change,
            paid_change,
            *tied_changes,
            change("bare", "nulls"),
            change("gone", "deleted", 9, "REMOVE"),
        ],
        [
            paid_change,
            change("late", "deleted"),
            change("blank", "nulls", 1, "MODIFY", launchId="", status=""),
        ],
        [
            change("back", "deleted", 10),
            change("end", "payer", 1, "REMOVE"),
            change("tie-3", "tied", status="Z"),
        ],
    ]
    for batch_index, changes in enumerate(batches):
        data_dir = write_tables(
            tmp_path, entry_changes=change_records(*changes, first=100 * batch_index)
        )
        counts_df = stream_launch_status_counts(spark, data_dir, str(tmp_path / "work"))
        assert_matches_sql(
            counts_df, data_dir, load_statement("stream_launch_status_counts")
        )


def test_alerts_are_raised_when_due_and_retracted_after_late_payment(monitored):
    def get_alerted_entries(**read_options):
        alerts_df = monitored[1]["unpaid_winners"].read(**read_options)
        return collect_sorted(
            alerts_df.where("entry_id IN ('slow-payer', 'waiting')").select("entry_id")
        )

    assert get_alerted_entries(before=2) == [("slow-payer",)]
    assert get_alerted_entries() == [("waiting",)]


def test_appended_alerts_are_not_duplicated_after_restart(spark, tmp_path):
    write_tables(tmp_path, account_reviews=[(1, "bot", at(0), True)])
    for batch_index, log_lines in enumerate(
        ([line("a", 0, "bot")], [line("a", 0, "bot"), line("b", -1, "bot"), line("c")])
    ):
        data_dir = write_tables(
            tmp_path, firewall_log=log_records(*log_lines, first=batch_index)
        )
        alerts_df = stream_flagged_requests(spark, data_dir, str(tmp_path / "work"))
    assert collect_sorted(alerts_df.select("trace_id", "known_before")) == [
        ("a", True),
        ("b", False),
    ]


def test_long_running_job_picks_up_new_files(spark, tmp_path):
    job = StreamJob(spark, str(tmp_path / "work"), interval="100 milliseconds")
    try:
        table = track_entries(
            job,
            relay_revised_changes(
                job, write_tables(tmp_path / "first"), *CHANGE_FIELDS
            ),
        )
        write_tables(tmp_path / "next", entry_changes=change_records(change("1", "k")))
        (tmp_path / "next/entry_changes.parquet/part-0.parquet").rename(
            tmp_path / "first/entry_changes.parquet/new"
        )
        for query in job.queries:
            # Wait twice: the first call may return after a file listing that started before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        job.stop()
    assert collect_sorted(table.read().select("entry_id")) == [("k",)]
    assert not spark.streams.active


def test_queries_disable_rocksdb_disk_preallocation(spark, tmp_path):
    captured_settings = []

    def capture_setting(batch_df, batch_id):
        captured_settings.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", None
            )
        )
        return False

    change_stream = stream_table(spark, write_tables(tmp_path), "entry_changes")
    StreamJob(spark, str(tmp_path / "work")).run(
        shards=foreach_batch_writer(
            change_stream.groupBy("shard_id").count(), capture_setting
        )
    )
    assert captured_settings == ["false"]


def test_skewed_checkout_is_spread_across_partitions_without_duplicating_submissions(
    spark, tmp_path
):
    def create_stream(name, ids_df, *columns):
        df = ids_df.selectExpr("'hot' AS checkout_id", *columns)
        df.write.parquet(str(tmp_path / name))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / name))

    request_exprs = (
        "string(id) AS trace_id",
        "timestamp_seconds(id) AS requested_at",
        "true is_entry",
        "true accepted",
    )
    insert_exprs = (
        "'e' AS event_id",
        "'k' AS entry_id",
        "timestamp_seconds(350) AS changed_at",
        "'INSERT' AS event_name",
    )
    streams = create_stream(
        "requests", spark.range(400), *request_exprs
    ), create_stream("changes", spark.range(1), *insert_exprs)
    job = StreamJob(spark, str(tmp_path / "job"))
    delays = dict(
        match_entries(job, *streams, ways=8)
        .read()
        .select("trace_id", "delay_ms")
        .collect()
    )
    assert delays == {
        str(second): (350 - second) * 1000 if 50 <= second <= 350 else None
        for second in range(400)
    }

    state_df = spark.read.load(
        job.path("checkpoints", "request_entries"), "statestore", joinSide="left"
    )
    rows_per_partition = [
        count for _, count in state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(rows_per_partition) == 400 and max(rows_per_partition) < 200
