"""Test the output that batch jobs write and their behaviour on reruns."""

import hashlib

import pytest

from drawlake.plans import entries, quality
from drawlake.sinks.keyed import KeyedTable
from drawlake.sources.tables import read_table
from tests.comparison import collect_sorted
from tests.samples import at, change, change_records, write_tables


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (quality.cdc_quarantine, "entry_changes"),
        (quality.log_quarantine, "firewall_log"),
    ],
)
def test_quarantine_writes_each_record_unchanged_to_exactly_one_partition(
    spark, data_dir, tmp_path, job, table
):
    report_df = job(spark, data_dir, str(tmp_path / "checked"))
    clean_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/checked/outcome={name}")
        for name in ("clean", "quarantined")
    )
    source_df = read_table(spark, data_dir, table)
    assert collect_sorted(
        clean_df.union(invalid_df).select(*source_df.columns)
    ) == collect_sorted(source_df)
    assert collect_sorted(invalid_df.select(*report_df.columns)) == collect_sorted(
        report_df
    )


def test_current_state_overwrites_previous_output(spark, tmp_path):
    out_dir = str(tmp_path / "state")
    entries.entry_current_state(
        spark,
        write_tables(tmp_path, entry_changes=change_records(change("1", "a"))),
        out_dir,
    )
    new_changes = change_records(
        change("2", "a", 1, "REMOVE"), change("3", "b"), first=1
    )
    entries.entry_current_state(
        spark, write_tables(tmp_path, entry_changes=new_changes), out_dir
    )
    assert collect_sorted(
        KeyedTable(spark, out_dir, ["entry_id"]).read().select("entry_id")
    ) == [("b",)]


def test_bootstrap_merge_is_idempotent(spark, tmp_path):
    export_rows = [
        (n, at(10), f'{{"id":"{key}"}}')
        for n, key in enumerate(("newer", "tied", "deleted"))
    ]
    changes = change_records(
        change("1", "newer", 9, "REMOVE"),
        change("2", "tied", 10),
        change("3", "deleted", 11, "REMOVE"),
    )
    data_dir = write_tables(tmp_path, entry_export=export_rows, entry_changes=changes)
    for _ in range(2):
        merged_df = entries.entry_bootstrap_merge(
            spark, data_dir, str(tmp_path / "merged")
        )
        assert collect_sorted(merged_df.select("entry_id", "source")) == [
            ("newer", "export"),
            ("tied", "stream"),
        ]


def test_typed_changes_are_partitioned_by_utc_date(spark, tmp_path):
    records = change_records(
        change("1", "a", 43_199), change("2", "a", 43_200, "REMOVE")
    )
    entries.cdc_typed_change_table(
        spark, write_tables(tmp_path, entry_changes=records), str(tmp_path / "typed")
    )
    partitions = sorted(
        folder.name for folder in (tmp_path / "typed").glob("change_date=*")
    )
    assert partitions == ["change_date=2025-01-02", "change_date=2025-01-03"]


def test_masked_export_writes_only_masked_columns_and_uses_given_salt(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, entry_changes=change_records(change("1", "a", upmId="someone"))
    )
    masked_df = entries.entries_masked_export(
        spark, data_dir, str(tmp_path / "masked"), salt="pepper:"
    )
    written_df = spark.read.parquet(str(tmp_path / "masked"))
    assert written_df.columns == masked_df.columns
    assert (
        written_df.first().account_hash == hashlib.sha256(b"pepper:someone").hexdigest()
    )
