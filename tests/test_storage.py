"""Tests for scratch storage, atomic directory creation and KeyedTable."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from drawlake.session import session_settings
from drawlake.sinks.keyed import KeyedTable
from drawlake.storage import (
    CHECKPOINT_SETTING,
    list_child_names,
    create_once,
    materialize,
    scratch_folder,
    write_parquet_table,
)
from tests.comparison import sort_rows, collect_sorted


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=spark_context
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "example")


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "drawlake.example": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("drawlake.example", None) is None


def test_write_parquet_table_does_not_overwrite_existing_dir(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_create_once_leaves_no_visible_output_on_failure(spark, tmp_path):
    def failing_write(path):
        Path(path).mkdir()
        raise OSError("lost an executor")

    target = str(tmp_path / "result")
    with pytest.raises(OSError):
        create_once(spark, target, failing_write)
    assert list_child_names(spark, str(tmp_path)) == []
    assert create_once(spark, target, lambda path: Path(path).mkdir())
    assert not create_once(spark, target, failing_write)


def test_keyed_table_matches_dict_model_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("drawlake.sinks.keyed.FOLD", 2)
    monkeypatch.setattr("drawlake.sinks.keyed.GROUP", 3)
    rng = random.Random(6)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    snapshots = [{}]
    for version in range(11):
        rows = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *range(9)], 4)
        ]
        assert table.merge(
            spark.createDataFrame(rows, "key int, value int, gone boolean").coalesce(1),
            delete="gone",
        )
        unchanged = {
            key: value
            for key, value in snapshots[-1].items()
            if key not in [row[0] for row in rows]
        }
        snapshots.append(
            unchanged
            | {key: value for key, value, is_deleted in rows if not is_deleted}
        )
    for version in (3, 6, 8, 11):
        assert collect_sorted(table.read(before=version)) == sort_rows(
            snapshots[version].items()
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    keys_df = spark.createDataFrame([(None,), (1,)], "key int")
    assert collect_sorted(table.read(wanted=keys_df)) == sort_rows(
        item for item in snapshots[-1].items() if item[0] in (None, 1)
    )

    updates_df = spark.createDataFrame([(77, 77)], "key int, value int")
    assert not table.merge(updates_df, version=9)
    assert table.replace(updates_df)
    assert collect_sorted(table.read()) == [(77, 77)]
    for _ in range(4):
        table.merge(updates_df)
    assert collect_sorted(table.read()) == [(77, 77)]
