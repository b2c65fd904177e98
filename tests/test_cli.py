"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import gzip
import json

import pytest

from drawlake.cli import main
from tests.comparison import collect_sorted
from tests.samples import (
    change,
    change_records,
    line,
    log_records,
    millis,
    write_tables,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temporary directory with sample feeds in ~/data."""
    write_tables(
        tmp_path / "data",
        entry_changes=change_records(change("1", "a")),
        firewall_log=log_records(line("t")),
    )
    return lambda command_line: main(
        [arg.replace("~", str(tmp_path)) for arg in command_line.split()], spark
    )


def test_ingest_publish_backfill_and_query(spark, tmp_path, command):
    command(
        "ingest-changes --job-name changes --temp-dir ~/temp --output-dir ~/staging --data-dir ~/data --once"
    )
    command(
        "ingest-log --output ~/staging/waf-entry/data --checkpoint ~/temp/log --data-dir ~/data --once"
    )
    command("publish --staging ~/staging --published ~/published --committed-only")
    write_tables(
        tmp_path / "data", entry_changes=change_records(change("2", "missed"), first=1)
    )
    command("archive --data-dir ~/data --archive ~/archive")
    command(
        "backfill --archive ~/archive --published ~/published --first-day 2025-01-01 --last-day 2025-01-03"
    )
    command("publish --staging ~/staging --published ~/published --withdraw")
    command("catalog --published ~/published --database shop --save ~/reports")
    assert spark.read.parquet(str(tmp_path / "reports/drift")).isEmpty()
    assert collect_sorted(
        spark.sql("SELECT db_item_key, day FROM shop.launch_entries")
    ) == [("a", "02"), ("missed", "02")]
    assert collect_sorted(
        spark.sql("SELECT request_traceid FROM shop.waf_entries WHERE month = '01'")
    ) == [("t",)]

    zone_args = "--staging ~/staging --published ~/published"
    command(
        f"run lake_day_range_query {zone_args} --first-day 2025-01-02 --last-day 2025-01-02 --save ~/result"
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (None, None, 2, 2)
    ]


def test_ingest_files_and_replay_write_date_partitions(tmp_path, command):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "entries.json").write_text(
        json.dumps({"id": "k", "creationTimestamp": millis(0)})
    )
    command(
        "ingest-files --input ~/inbox --output ~/delivered --checkpoint ~/temp --once"
    )
    command("archive --data-dir ~/data --archive ~/archive")
    command("replay --archive ~/archive --output ~/replayed")
    for output in ("delivered", "replayed"):
        assert (
            len(list((tmp_path / output).glob("year=2025/month=01/day=02/*.csv.gz")))
            == 1
        )


def test_long_report_is_not_truncated(tmp_path, command, capsys):
    for root in ("launch-entries", "waf-entry/data"):
        (
            partition_dir := tmp_path / "published" / root / "year=2025/month=01/day=02"
        ).mkdir(parents=True)
        (partition_dir / "narrow.csv.gz").write_bytes(gzip.compress(b"other\n"))
    command("catalog --published ~/published --database drifted")
    assert capsys.readouterr().out.count("narrow.csv.gz") == 49 + 74


def test_load_json_reads_multiple_paths(spark, tmp_path, command, capsys):
    (tmp_path / "inbox/deep").mkdir(parents=True)
    (tmp_path / "inbox/deep/a.json").write_text('{"order":{"n":1}}\nnot json')
    (tmp_path / "b.json").write_text('{"order":{"n":2.5}}')
    command("load-json ~/inbox ~/b.json --save ~/loaded")
    assert "n: double" in capsys.readouterr().out
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "loaded")).select("order.n")
    ) == [(1.0,), (2.5,)]


def test_run_prints_job_result(command, capsys):
    command("run forwarded_chain_check --data-dir ~/data")
    assert "unknown" in capsys.readouterr().out


def test_help_lists_jobs(command, capsys):
    with pytest.raises(SystemExit):
        command("run --help")
    assert "approx_heavy_ips" in capsys.readouterr().out


def test_live_source_requires_endpoint_and_region(command):
    with pytest.raises(SystemExit, match="--endpoint, --region"):
        command(
            "ingest-changes --job-name a --temp-dir ~ --output-dir ~ --stream entries"
        )
