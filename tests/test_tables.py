"""Tests for table write operations and table state after a failed write."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import Scratch, enable_checkpoints, materialize
from shelfcast.sources.tables import Table
from shelfcast.sources.versions import Versions
from tests.support import make_df, crash_at_publish, collect_tuples

ROWS = [(None, 0), ("a", 1), ("a", 2), ("b", 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, value int", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(Folder(spark, tmp_path / "table"))
    seeded_table.replace(rows(*ROWS), origin="test")
    return seeded_table


def test_reading_missing_table_raises_error_with_table_name(spark, tmp_path):
    missing_table = Table(Folder(spark, tmp_path / "nothing"))
    assert not missing_table.exists() and missing_table.notes == {}
    with pytest.raises(FileNotFoundError, match="nothing"):
        missing_table.read()


def test_create_truncates_table_and_replace_overwrites_schema(spark, table):
    table.create(table.schema)
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()
    table.replace(spark.range(2))
    assert table.read().dtypes == [("id", "bigint")] and collect_tuples(
        table.read()
    ) == [(0,), (1,)]


def test_reload_and_append_preserve_schema(spark, table):
    mismatched_schema_df = make_df(
        spark, "value bigint, extra string, key string", [(7, "x", "z")]
    )
    table.reload(mismatched_schema_df)
    table.append(mismatched_schema_df)
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert collect_tuples(table.read()) == [("z", 7), ("z", 7)]
    with pytest.raises(ValueError, match="value"):
        table.append(mismatched_schema_df.drop("value"))


def test_upsert_replaces_all_matching_rows_using_null_safe_keys(table, rows):
    table.upsert(rows(("a", 10), (None, 11), ("c", 12), ("c", 12)), ["key"])
    assert collect_tuples(table.read()) == [
        (None, 11),
        ("a", 10),
        ("b", 3),
        ("c", 12),
        ("c", 12),
    ]
    table.append(rows(("a", 20)))
    table.upsert(rows(("c", 30)), ["key"], clear=rows(("b",), ("c",)))
    assert collect_tuples(table.read()) == [(None, 11), ("a", 10), ("a", 20), ("c", 30)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(rows(*ROWS), "value")
    files_before = set(table.read().inputFiles())
    table.upsert(rows(("z", 1), ("z", 9)), ["key", "value"], clear=rows(("b", 3)))
    assert collect_tuples(table.read()) == [*ROWS[:3], ("z", 1), ("z", 9)]
    unchanged_partitions = {
        Path(path).parent.name for path in files_before & set(table.read().inputFiles())
    }
    assert unchanged_partitions == {"value=0", "value=2"}
    unused_partitions = [
        Path(path).name for path in table.unused_folders() if "/value=" in path
    ]
    assert unused_partitions == ["value=1", "value=3"]


def test_annotation_columns_are_read_only_from_latest_write(table, rows):
    for key in "ab":
        table.upsert(rows((key, 9)).withColumn("why", lit("sent")), ["key"])
    annotated_df = table.read(remarks=StructType().add("why", "string"))
    assert collect_tuples(annotated_df) == [
        (None, 0, None),
        ("a", 9, None),
        ("b", 9, "sent"),
    ]


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            rows(("z", 1)).withColumn("value", raise_error("broken row").cast("int"))
        )
    with crash_at_publish("table", 2):
        table.upsert(rows(("a", 99)), ["key"], origin="lost")
    assert collect_tuples(table.read()) == ROWS and table.notes == {"origin": "test"}
    table.append(rows(("z", 1)))
    assert collect_tuples(table.read()) == [*ROWS, ("z", 1)]


def test_snapshot_is_unchanged_when_used_to_overwrite_table(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 'b'"))
    assert collect_tuples(snapshot_df) == ROWS and collect_tuples(table.read()) == [
        ("b", 3)
    ]


def test_compaction_preserves_rows_metadata_and_old_data_folders(table, rows):
    for value in range(3):
        table.append(rows(("a", value)), step=value)
    rows_before = collect_tuples(table.read())
    table.compact()
    assert (
        collect_tuples(table.read()) == rows_before and len(table.data_folders()) == 1
    )
    assert table.notes == {"origin": "test", "step": 2}
    assert [Path(path).is_dir() for path in table.unused_folders()] == [True] * 4


def test_upsert_moves_row_between_independently_readable_partitions(spark, table, rows):
    table.replace(rows(*ROWS[1:]), partition_by="key")
    table.upsert(rows(("c", 3)), ["value"])
    assert collect_tuples(table.read()) == [("a", 1), ("a", 2), ("c", 3)]
    assert [spark.read.parquet(path).count() for path in table.data_folders()] == [2, 1]


def test_pruning_old_version_files_does_not_restore_old_rows(table, rows):
    table.replace(rows(("z", 1)))
    Path(table.folder.path, "versions", "00000001.json").unlink()
    assert collect_tuples(Table(table.folder).read()) == [("z", 1)]


def test_two_writers_cannot_publish_the_same_version(table):
    with pytest.raises(FileExistsError):
        Versions(table.folder).publish(1, {})
    assert collect_tuples(table.read()) == ROWS


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = enable_checkpoints(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_removes_only_its_own_files_on_exit(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.keep(spark.range(3))
        materialized_df = materialize(temp_df)
    assert not any(Folder(spark, path).exists() for path in temp_df.inputFiles())
    assert materialized_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        enable_checkpoints(SimpleNamespace(sparkContext=stub_context, conf={}))
