"""Test publishing, catalog updates and backfills on the local filesystem."""

import gzip
import json
import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import concat_ws, lit

from drawlake.checksql import load_statement
from drawlake.ingest.changes import flatten_changes, stage_changes
from drawlake.lake.audits import (
    csv_schema_inference,
    lake_zone_reconciliation,
    staging_commit_audit,
)
from drawlake.lake.backfill import backfill_days
from drawlake.lake.catalog import (
    LakeCatalog,
    catalog_discover_partitions,
    refresh_catalog,
)
from drawlake.lake.inventory import FolderLake, TableLake
from drawlake.lake.layout import LAUNCH_ENTRIES, NULL_PARTITION
from drawlake.lake.objects import BLOCK_SIZE, Storage
from drawlake.lake.publish import (
    publish_committed_only,
    publish_incremental,
    sync_folders,
)
from drawlake.lake.scans import (
    entries_table_scan,
    lake_day_range_query,
    request_totals_by_launch,
)
from drawlake.lake.serving import entries_lake_to_sql
from drawlake.session import session_settings
from drawlake.sinks.partitioned import write_daily_partitions
from drawlake.sources.files import read_csv_table
from drawlake.sources.tables import read_table
from tests.comparison import assert_matches_sql, final_plan, collect_sorted
from tests.samples import change, change_records, lake_tables, millis, write_tables

DAY = 86_400
NULL_DATE_PREFIX = (
    f"launch-entries/year={NULL_PARTITION}/month={NULL_PARTITION}/day={NULL_PARTITION}/"
)


def folder(day: int) -> str:
    return f"launch-entries/year=2025/month=01/day={day:02}/"


def write_gzip_csv(zone: Path, key: str, *ids: str) -> None:
    (zone / key).parent.mkdir(parents=True, exist_ok=True)
    (zone / key).write_bytes(
        gzip.compress("".join(f"{text}\n" for text in ("id", *ids)).encode())
    )


def commit(staging: Path, *keys: str) -> None:
    log_dir = staging / "launch-entries" / "_spark_metadata"
    log_dir.mkdir(parents=True, exist_ok=True)
    records = [
        json.dumps({"path": (staging / key).as_uri(), "action": "add"}) for key in keys
    ]
    (log_dir / str(len(list(log_dir.iterdir())))).write_text(
        "\n".join(["v1", *records])
    )


def snapshot_files(root: Path) -> dict[str, tuple[bytes, int]]:
    files = [
        file
        for file in root.rglob("*")
        if file.is_file() and not file.name.startswith((".", "_SUCCESS"))
    ]
    return {
        str(file.relative_to(root)): (file.read_bytes(), file.stat().st_mtime_ns)
        for file in files
    }


def ids_in_sql(spark, published: Path) -> list[str]:
    catalog = LakeCatalog(spark, str(published))
    catalog.declare(LAUNCH_ENTRIES)
    catalog.discover(LAUNCH_ENTRIES)
    return [
        row[0]
        for row in collect_sorted(
            spark.table(catalog.name(LAUNCH_ENTRIES)).select("id")
        )
    ]


def ids_in_folder(spark, published: Path) -> list[str]:
    df = read_csv_table(
        spark, LAUNCH_ENTRIES.location(str(published)), LAUNCH_ENTRIES.schema
    )
    return [row[0] for row in collect_sorted(df.select("id"))]


@pytest.fixture
def zones(tmp_path):
    return tmp_path / "staging", tmp_path / "published"


def test_sync_copies_new_and_changed_files_without_deleting(spark, zones):
    staging, published = zones
    write_gzip_csv(published, folder(1) + "kept.csv.gz", "kept")
    write_gzip_csv(published, folder(1) + "changed.csv.gz", "before")
    write_gzip_csv(staging, folder(1) + "changed.csv.gz", "afterwards")
    write_gzip_csv(staging, folder(2) + "new.csv.gz", "new")
    write_gzip_csv(staging, NULL_DATE_PREFIX + "undated.csv.gz", "undated")
    commit(staging)
    staged_files = snapshot_files(staging)

    def run_sync():
        return [
            row[0]
            for row in collect_sorted(
                sync_folders(spark, str(staging), str(published)).select("action")
            )
        ]

    assert run_sync() == ["copy_changed", "copy_new", "skip_metadata", "skip_undated"]
    after_first_run = snapshot_files(published)
    assert run_sync() == ["skip_metadata", "skip_undated", "unchanged", "unchanged"]
    assert (snapshot_files(staging), snapshot_files(published)) == (
        staged_files,
        after_first_run,
    )
    assert ids_in_sql(spark, published) == ["afterwards", "kept", "new"]


def test_publish_committed_only_recovers_from_crash_and_is_idempotent(
    spark, zones, monkeypatch
):
    staging, published = zones
    for zone in zones:
        write_gzip_csv(zone, folder(1) + "settled.csv.gz", '"two\nlines"')
        write_gzip_csv(zone, folder(2) + "orphan.csv.gz", "orphan")
    write_gzip_csv(published, folder(2) + "lost.csv.gz", "lost")
    write_gzip_csv(published, folder(3) + "stray.csv.gz", "stray")
    write_gzip_csv(published, NULL_DATE_PREFIX + "undated.csv.gz", "undated")
    write_gzip_csv(staging, folder(4) + "new.csv.gz", "new")
    keys = [
        folder(1) + "settled",
        folder(2) + "lost",
        folder(4) + "new",
        NULL_DATE_PREFIX + "undated",
    ]
    commit(staging, *[key + ".csv.gz" for key in keys])
    before = snapshot_files(published)
    staged_files = snapshot_files(staging)

    def run():
        return publish_committed_only(
            spark, FolderLake(spark, str(staging), str(published))
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FolderLake, "copy", lambda lake, transfers: 1 / 0)
        run()
    assert ids_in_sql(spark, published) == ["lost", "two\nlines"]

    write_gzip_csv(published, folder(3) + "another.csv.gz", "stray")
    assert collect_sorted(run()) == [
        (folder(1), 1, 1, 0, 0),
        (folder(2), 1, 1, 0, 0),
        (folder(3), 1, 0, 1, 0),
        (folder(4), 0, 1, 0, 1),
    ]
    assert (
        ids_in_sql(spark, published)
        == ids_in_folder(spark, published)
        == ["lost", "new", "two\nlines"]
    )
    after = snapshot_files(published)
    assert (
        set(before.values()) <= set(after.values())
        and snapshot_files(staging) == staged_files
    )
    run()
    assert snapshot_files(published) == after

    write_gzip_csv(staging, folder(2) + "later.csv.gz", "later")
    commit(staging, folder(2) + "later.csv.gz")
    sync_folders(spark, str(staging), str(published), committed_only=True)
    assert ids_in_sql(spark, published) == ["later", "lost", "new", "two\nlines"]


def test_folder_lake_reads_committed_keys_in_one_scan_without_join(spark, zones):
    commit(zones[0], folder(1) + "a.csv.gz")
    plan = final_plan(FolderLake(spark, *map(str, zones)).committed_keys)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_committed_keys_include_only_valid_add_actions_from_staging_logs(spark, zones):
    staging, published = zones

    def get_committed_keys():
        return collect_sorted(
            FolderLake(spark, str(staging), str(published)).committed_keys
        )

    def make_record(name, action="add"):
        return json.dumps(
            {"path": name and (staging / folder(1) / name).as_uri(), "action": action}
        )

    assert get_committed_keys() == []
    key = folder(1) + "twice.csv.gz"
    commit(staging, key, key)
    commit(staging, key)
    # These synthetic records are deliberately malformed or outside the staging commit log.
    log_dir = Path("launch-entries/_spark_metadata")
    (staging / log_dir / "2").write_text("")
    (staging / log_dir / "3").write_text(
        "\n".join(
            ["v1", "", "{broken", make_record(None), make_record("idle.csv.gz", None)]
        )
    )
    (published / log_dir).mkdir(parents=True)
    (published / log_dir / "0").write_text(make_record("published.csv.gz"))
    write_gzip_csv(staging, key, make_record("cell.csv.gz"))
    assert get_committed_keys() == [(key,)]


def test_lake_to_sql_rerun_adds_new_partitions_and_skips_orphan_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "my lake+1"
    entries_lake_to_sql(
        spark,
        write_tables(data_dir, entry_changes=change_records(change("1", "a"))),
        str(work_dir),
    )
    write_gzip_csv(work_dir / "staging", folder(2) + "leftover.csv.gz", "leftover")
    write_tables(
        data_dir,
        entry_changes=change_records(
            change("2", "b", creationTimestamp=millis(DAY)), first=1
        ),
    )
    counts_df = entries_lake_to_sql(spark, str(data_dir), str(work_dir))
    assert collect_sorted(counts_df.select("day", "row_count")) == [
        ("02", 1),
        ("03", 1),
    ]
    audit_df = staging_commit_audit(
        spark, FolderLake(spark, str(work_dir / "staging"), str(work_dir / "published"))
    )
    assert collect_sorted(audit_df.drop("object_key")) == [
        ("committed", 1, True),
        ("committed", 1, True),
        ("orphan", 1, False),
    ]


def test_inventory_objects_are_written_completely_and_in_order(spark, tmp_path):
    records = [str(number) for number in range(2 * BLOCK_SIZE + 5)]
    tables = lake_tables(
        ("staging", folder(1) + "large.csv.gz", records),
        ("staging", folder(1) + "empty.csv.gz", []),
    )
    publish_incremental(
        spark, write_tables(tmp_path, **tables), str(tmp_path / "published")
    )
    written = {
        file.name: gzip.decompress(file.read_bytes())
        for file in (tmp_path / "published" / folder(1)).iterdir()
    }
    assert written == {
        "large.csv.gz": "\n".join([*records, ""]).encode(),
        "empty.csv.gz": b"",
    }


def test_storage_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out"), Storage(spark).writing(
        f"{tmp_path.as_uri()}/zone/../escaped"
    ):
        pass


def test_storage_derives_s3_options_from_session_config(spark):
    # The endpoint, keys and role are dummy values.
    settings = {
        "fs.s3a.endpoint": "storage.example.com",
        "fs.s3a.access.key": "name",
        "fs.s3a.secret.key": "hush",
        "fs.s3a.bucket.theirs.assumed.role.arn": "writer",
    }
    with session_settings(spark, settings):
        storage = Storage(spark)
    endpoint_options = {"scheme": "https", "endpoint_override": "storage.example.com"}
    assert storage.s3_options("ours") == endpoint_options | {
        "access_key": "name",
        "secret_key": "hush",
    }
    assert storage.s3_options("theirs") == endpoint_options | {"role_arn": "writer"}


@pytest.fixture(scope="module")
def twin_lakes(spark, test_data, tmp_path_factory):
    """Return the same data as a TableLake and as a FolderLake whose path contains special characters."""
    lake = TableLake(spark, str(test_data / "sf0.001"))
    root = tmp_path_factory.mktemp("twin") / "my lake+[1]%"
    lake.copy(
        lake.objects.withColumn(
            "target", concat_ws("/", lit(f"file:{root}"), "lake_zone", "object_key")
        )
    )
    return lake, FolderLake(spark, str(root / "staging"), str(root / "published"))


@pytest.mark.parametrize(
    "job",
    [
        entries_table_scan,
        request_totals_by_launch,
        csv_schema_inference,
        lake_zone_reconciliation,
    ],
)
def test_folder_lake_and_table_lake_return_same_rows(spark, twin_lakes, job):
    timestamp_cols = "last_staged_at", "last_published_at"
    table_rows, folder_rows = (
        collect_sorted(job(spark, lake).drop(*timestamp_cols)) for lake in twin_lakes
    )
    assert folder_rows == table_rows != []


def test_day_range_query_prunes_partitions_and_avoids_python_udfs(spark, twin_lakes):
    table_df, folder_df = (
        lake_day_range_query(spark, lake, last_day=date(2024, 11, 30))
        for lake in twin_lakes
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(folder_df))
    days = {
        path.split("/")[-2]
        for path in folder_df.inputFiles()
        if path.endswith(".csv.gz")
    }
    assert days and days <= {"day=28", "day=29", "day=30"}
    assert collect_sorted(folder_df) == collect_sorted(table_df)
    assert lake_day_range_query(
        spark, twin_lakes[1], date(2001, 1, 1), date(2001, 1, 1)
    ).isEmpty()


def test_publishing_from_inventory_writes_entire_zone(
    spark, test_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "drawlake.lake.publish.scratch_folder", lambda session, label: str(tmp_path)
    )
    report = publish_committed_only(spark, str(test_data / "sf0.001")).collect()
    expected = sum(
        row.rows_after for row in report if row.folder.startswith(LAUNCH_ENTRIES.root)
    )
    assert len(ids_in_folder(spark, tmp_path)) == expected


def test_discovery_registers_all_partitions_and_logs_missing_ones(
    spark, test_data, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            report = catalog_discover_partitions(
                spark, str(test_data / "sf0.001"), str(tmp_path), "crawled"
            ).collect()
    for table in ("launch_entries", "waf_entries"):
        registered = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS crawled.{table}").collect()
        }
        assert registered == {
            row.folder[row.folder.index("year=") : -1]
            for row in report
            if row.table_name == table
        }
    assert all(row.folder in caplog.text for row in report if row.state == "vanished")
    assert {("retrypermitted", "boolean"), ("month", "string")} < set(
        spark.table("crawled.launch_entries").dtypes
    )


def test_refresh_catalog_reports_missing_partitions_and_schema_drift(spark, tmp_path):
    catalog = LakeCatalog(spark, str(tmp_path))
    catalog.declare(LAUNCH_ENTRIES)
    catalog.register(LAUNCH_ENTRIES, [folder(1)])
    write_gzip_csv(tmp_path, folder(2) + "narrow.csv.gz", "x")
    write_gzip_csv(tmp_path, NULL_DATE_PREFIX + "narrow.csv.gz", "y")
    missing_df, drift_df = refresh_catalog(catalog)
    assert collect_sorted(missing_df.select("folder")) == [(folder(1),)]
    assert collect_sorted(drift_df.select("column_no", "kind", "file_count")) == [
        (n, "missing", 2) for n in range(2, 50)
    ]
    assert catalog.partitions(LAUNCH_ENTRIES).count() == 3


def make_changes_df(spark, data_dir: Path, *payloads: str):
    return read_table(
        spark,
        write_tables(data_dir, entry_changes=change_records(*payloads)),
        "entry_changes",
    )


@pytest.mark.parametrize("publisher", [publish_incremental, publish_committed_only])
def test_rows_are_published_exactly_once_when_archive_or_stream_lags(
    spark, tmp_path, zones, publisher
):
    cases = ["both", "not archived", "not yet staged", "never staged"]
    payloads = {name: change(name, name, id=name) for name in cases}

    def stage_and_publish(*names):
        records = change_records(*map(payloads.get, names))
        stage_changes(
            spark, write_tables(tmp_path / "feed", entry_changes=records), str(tmp_path)
        )
        publisher(spark, FolderLake(spark, *map(str, zones))).collect()
        return ids_in_sql(spark, zones[1])

    stage_and_publish("both", "not archived")
    archive_df = make_changes_df(
        spark,
        tmp_path / "archive",
        *map(payloads.get, payloads.keys() - {"not archived"}),
    )
    backfill_days(archive_df, str(zones[1]), date(2025, 1, 2), date(2025, 1, 2))
    assert (
        stage_and_publish() == stage_and_publish("not yet staged") == sorted(payloads)
    )
    before_sync = snapshot_files(zones[1])
    sync_folders(spark, *map(str, zones))
    assert snapshot_files(zones[1]) == before_sync


def test_backfill_overwrites_only_partitions_in_range(spark, tmp_path):
    days = enumerate((0, 1, 3, 0, 1, 2, 4))
    df = make_changes_df(
        spark,
        tmp_path,
        *[change(str(n), "k", creationTimestamp=millis(d * DAY)) for n, d in days],
    )
    write_daily_partitions(
        flatten_changes(df.where("sequence_number < 3")),
        LAUNCH_ENTRIES.location(str(tmp_path)),
    )
    out_of_range_files = snapshot_files(tmp_path / folder(2))
    archive_df = df.where("sequence_number != 2")

    def run():
        return collect_sorted(
            backfill_days(
                archive_df, str(tmp_path), date(2025, 1, 3), date(2025, 1, 5)
            ).drop("year", "month")
        )

    assert run() == [
        ("02", 1, 1, False),
        ("03", 1, 2, True),
        ("04", 0, 1, True),
        ("05", 1, 0, True),
    ]
    after_first_run = snapshot_files(tmp_path)
    assert run() == [("02", 1, 1, False), ("03", 2, 2, True), ("04", 1, 1, True)]
    assert (
        snapshot_files(tmp_path) == after_first_run
        and snapshot_files(tmp_path / folder(2)) == out_of_range_files
    )
    assert len(ids_in_folder(spark, tmp_path)) == 4
    commit(tmp_path)
    with pytest.raises(ValueError, match="belongs to a stream"):
        run()


def test_listing_above_broadcast_threshold_returns_same_rows(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("drawlake.lake.inventory.BROADCAST_BYTES", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals_df = request_totals_by_launch(spark, data_dir)
        assert "Broadcast" not in final_plan(totals_df)
    assert_matches_sql(totals_df, data_dir, load_statement("request_totals_by_launch"))
