"""Test ingestion: file layout, restarts, late-arriving records and streaming connector options.

All payloads are synthetic, and some are deliberately malformed.
"""

import gzip
import json
import random
from decimal import Decimal

import pytest

from drawlake.functions.logfields import full_value
from drawlake.ingest.changes import cdc_ingest_stream, flatten_changes, ingest_changes
from drawlake.ingest.deliveries import file_delivery_ingest_stream
from drawlake.ingest.extracts import cdc_totals_decimal, csv_lossless_round_trip
from drawlake.ingest.firewall import (
    LogFormat,
    flatten_entry_lines,
    read_staged_log,
    stage_log,
)
from drawlake.lake.layout import LAUNCH_ENTRIES, NULL_PARTITION, WAF_ENTRIES
from drawlake.sources.connectors import ChangeStream, LogTopic
from drawlake.sources.files import read_csv_inferred, read_json_inferred
from drawlake.sources.tables import read_table, stream_table
from tests.comparison import collect_sorted
from tests.samples import (
    at,
    change,
    change_records,
    image,
    line,
    log_records,
    millis,
    write_tables,
)

DAY = 86_400


def random_texts(count):
    rng = random.Random(7)
    return [
        "".join(rng.choices('a ,"\\\n\r\t#雾', k=rng.randrange(7)))
        for _ in range(count)
    ]


def test_cdc_ingest_partitions_by_creation_date_and_restarts_without_duplicates(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    write_tables(
        data_dir,
        entry_changes=change_records(
            change("1", "k"), change("2", "k", name="REMOVE"), "{bad"
        ),
    )
    cdc_ingest_stream(spark, str(data_dir), str(work_dir))
    late_change = change(
        "3", "k", 9 * DAY, "MODIFY", creationTimestamp=millis(-40 * DAY)
    )
    write_tables(data_dir, entry_changes=change_records(late_change, first=3))
    cdc_ingest_stream(spark, str(data_dir), str(work_dir))
    staged_df = cdc_ingest_stream(spark, str(data_dir), str(work_dir))

    assert collect_sorted(
        staged_df.select("metadata_eventId", "year", "month", "day")
    ) == [
        (None, None, None, None),
        ("1", "2025", "01", "02"),
        ("2", None, None, None),
        ("3", "2024", "11", "23"),
    ]
    table_dir = work_dir / "staging" / "launch-entries"
    assert (table_dir / f"year={NULL_PARTITION}").is_dir() and (
        work_dir / "ingest-changes" / "checkpoint"
    ).is_dir()
    (file,) = table_dir.glob("year=2025/month=01/day=02/*.csv.gz")
    assert (
        gzip.decompress(file.read_bytes()).decode().splitlines()[0].split(",")
        == LAUNCH_ENTRIES.columns.names
    )


def test_ingest_changes_rejects_empty_temp_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="temp_dir"):
        ingest_changes(
            stream_table(spark, write_tables(tmp_path), "entry_changes"),
            "job",
            "",
            "out",
        )


def test_keep_deletes_uses_old_image(spark, tmp_path):
    delete_event = change("1", "k", name="REMOVE", old=image(status="WINNER"))
    df = read_table(
        spark,
        write_tables(tmp_path, entry_changes=change_records(delete_event)),
        "entry_changes",
    )
    assert collect_sorted(flatten_changes(df).select("status", "day")) == [(None, None)]
    assert collect_sorted(
        flatten_changes(df, keep_deletes=True).select("status", "day")
    ) == [("WINNER", "02")]


@pytest.mark.parametrize("backlog", [[], [line("old")]], ids=["empty log", "backlog"])
def test_from_latest_applies_only_to_first_run(spark, tmp_path, backlog):
    def run(records):
        return stage_log(
            spark,
            write_tables(tmp_path, firewall_log=records),
            str(tmp_path),
            from_latest=True,
        )

    run(log_records(*backlog))
    same_timestamp_record = (1, 0, None, at(0), line("tied", -DAY))
    staging_dir = run(
        [
            same_timestamp_record,
            *log_records(line("new", body={"invoiceInfo": [{}, {}]}), first=2),
        ]
    )
    staged_df = read_staged_log(spark, staging_dir)
    assert collect_sorted(staged_df.select("request_traceid", "day")) == [
        ("new", "02"),
        ("new", "02"),
        ("tied", "01"),
    ]


def test_flatten_entry_lines_matches_schema_and_supports_custom_log_format(
    spark, tmp_path
):
    payload = line("t", request_header='{"x-member":"m"}', body={"launchId": "a (b)"})
    df = read_table(
        spark, write_tables(tmp_path, firewall_log=log_records(payload)), "firewall_log"
    )
    assert flatten_entry_lines(df).columns == WAF_ENTRIES.schema.names
    row = flatten_entry_lines(df, LogFormat("x-member", full_value)).first()
    assert (row.launchId, row[WAF_ENTRIES.position("x-user-id") - 1]) == ("a (b)", "m")


def test_each_delivered_file_is_read_once(spark, tmp_path):
    for line_id in (1, 2):
        payload = json.dumps({"id": f"k{line_id}", "creationTimestamp": int(millis(0))})
        data_dir = write_tables(tmp_path, entry_export=[(line_id, at(0), payload)])
        ingested_df = file_delivery_ingest_stream(
            spark, data_dir, str(tmp_path / "work")
        )
    assert collect_sorted(ingested_df.select("line_id", "id", "day")) == [
        (1, "k1", "02"),
        (2, "k2", "02"),
    ]


def test_csv_round_trip_handles_arbitrary_text(spark, tmp_path):
    texts = [*random_texts(3000), None, "x" * 100_000]
    payloads = [
        change(f"{n:04}", "k", id=text, userAgent=text, geolocation="end")
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, entry_changes=change_records(*payloads))

    lossless_df = csv_lossless_round_trip(spark, data_dir).select(
        "sequence_number", "user_agent", "geolocation"
    )
    assert collect_sorted(lossless_df) == [
        (n, text, "end") for n, text in enumerate(texts)
    ]

    staged_df = cdc_ingest_stream(spark, data_dir).select(
        "metadata_eventId", "id", "userAgent"
    )
    trimmed = [(text or "").strip() or None for text in texts]
    assert collect_sorted(staged_df) == [
        (f"{n:04}", text, text) for n, text in enumerate(trimmed)
    ]


def test_decimal_amounts_exceed_double_precision(spark, tmp_path):
    payload = change(
        "1",
        "k",
        totals='{"items":{"total":1234567890123456.785,"details":{"price":"1e3"}}}',
    )
    amounts_df = cdc_totals_decimal(
        spark, write_tables(tmp_path, entry_changes=change_records(payload))
    )
    assert collect_sorted(amounts_df.select("items_total", "items_price")) == [
        (Decimal("1234567890123456.79"), None)
    ]


def test_file_ingest_preserves_number_formatting(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, entry_export=[(1, at(0), '{"id":"k","rank":12345678.5,"sort":1.50}')]
    )
    assert collect_sorted(
        file_delivery_ingest_stream(spark, data_dir).select("rank", "sort")
    ) == [("12345678.5", "1.50")]


def test_json_and_csv_readers_infer_schema(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"a":{"b":1}}\n{broken\n{"a":{"b":2.5}}\n')
    assert collect_sorted(
        read_json_inferred(spark, str(tmp_path / "rows.json")).select("a.b")
    ) == [(1.0,), (2.5,)]
    (tmp_path / "rows.csv").write_text('n , flag,text\n 1 , TRUE,"a\nb"\n')
    csv_df = read_csv_inferred(spark, str(tmp_path / "rows.csv"))
    assert csv_df.first().asDict() == {"n": 1, "flag": True, "text": "a\nb"}


def test_change_stream_defaults_to_earliest_and_allows_option_overrides():
    options = ChangeStream(
        "entries", "https://example.com", "xa-1", options={"region": "xa-2"}
    ).reader_options()
    assert (options["streamName"], options["initialPosition"], options["region"]) == (
        "entries",
        "earliest",
        "xa-2",
    )


def test_log_topic_uses_tls_and_omits_passwords_from_repr():
    # These are dummy credentials.
    topic = LogTopic(
        "firewall",
        "broker:9093",
        "reader",
        'se"cr\\et',
        "trust.jks",
        "hush",
        records_per_batch=9,
    )
    options = topic.reader_options()
    assert (options["kafka.security.protocol"], options["startingOffsets"]) == (
        "SASL_SSL",
        "latest",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="se\\"cr\\\\et";'
    )
    assert options["maxOffsetsPerTrigger"] == "9"
    assert "kafka.ssl.endpoint.identification.algorithm" not in options
    assert 'se"cr' not in repr(topic) and "hush" not in repr(topic)
