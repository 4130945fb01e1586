"""Tests for stored tables, merge operations and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebook.sources.folders import Folder
from duebook.sources.merges import append_aggregates, insert_new, replace_rows, upsert
from duebook.sources.scratch import get_checkpoint_root, materialize, scratch_scope
from duebook.sources.tables import ConcurrentChangeError, StoredTable
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.stops import stopped_before_commit

SCHEMA = "id bigint, shelf int, amount bigint"
INITIAL_ROWS = [(None, 1, 5), (1, 1, 10), (2, 2, 20), (3, 11, 30)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "stock"), SCHEMA, ["id"], F.col("shelf")
    )
    stored_table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    return stored_table


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read_ledger()
    assert warehouse.ledger.create_if_missing().read().count() == 0


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id = 2"))
    assert collect_sorted_rows(table.read()) == [(2, 2, 20)]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_uncommitted_write_is_invisible_and_listed_as_unused(spark, table):
    with stopped_before_commit("stock"):
        table.replace(make_df(spark, [(9, 9, 9)], SCHEMA))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    (orphan_path,) = table.unused_paths()
    assert not any(orphan_path in file for file in table.read().inputFiles())


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    upsert(table, make_df(spark, [(1, 1, 11), (4, 1, 40)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 1, 5),
        (1, 1, 11),
        *INITIAL_ROWS[2:],
        (4, 1, 40),
    ]
    (replaced_file,) = files_before - set(table.read().inputFiles())
    (unused_path,) = table.unused_paths()
    assert unused_path.endswith("part=1") and unused_path in replaced_file


def test_moving_row_drops_empty_source_partition_and_appends_to_target(spark, table):
    target_files = set(table.read([11]).inputFiles())
    replace_rows(
        table,
        old=table.read().where("id = 2"),
        new=make_df(spark, [(2, 11, 20)], SCHEMA),
    )
    assert collect_sorted_rows(table.read([11])) == [(2, 11, 20), (3, 11, 30)]
    assert table.partitions() == {"1", "11"}
    assert target_files < set(table.read([11]).inputFiles())


def test_insert_new_skips_existing_keys_including_null(spark, table):
    insert_new(table, make_df(spark, [(None, 1, 6), (1, 1, 99), (5, 1, 50)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, 1, 50)]


def test_repeated_inserts_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("duebook.sources.tables.MOST_PIECES", 3)
    new_rows = [(row_id, 1, 0) for row_id in range(5, 8)]
    for row in new_rows:
        insert_new(table, make_df(spark, [row], SCHEMA))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert len(table.read([1]).inputFiles()) == 1


def test_append_aggregates_commits_progress_with_rows(spark, table):
    aggregates = [F.max("shelf").alias("shelf"), F.sum("amount").alias("amount")]
    table = replace(table, fold=lambda df: df.groupBy("id").agg(*aggregates))
    append_aggregates(
        table, make_df(spark, [(1, 1, 1), (1, 1, 2)], SCHEMA), progress="7"
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 1, 5),
        (1, 1, 13),
        *INITIAL_ROWS[2:],
    ]
    assert table.latest().progress == "7"


def test_concurrent_append_during_upsert_is_not_lost(spark, table, monkeypatch):
    original_replace_partitions = StoredTable.replace_partitions

    def append_then_replace(*args):
        monkeypatch.undo()
        table.append(make_df(spark, [(5, 1, 50)], SCHEMA))
        original_replace_partitions(*args)

    monkeypatch.setattr(StoredTable, "replace_partitions", append_then_replace)
    with pytest.raises(ConcurrentChangeError):
        upsert(table, make_df(spark, [(1, 1, 11)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, 1, 50)]
    upsert(table, make_df(spark, [(1, 1, 11)], SCHEMA))
    assert collect_sorted_rows(table.read([1])) == [
        (None, 1, 5),
        (1, 1, 11),
        (5, 1, 50),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    root_uri = Path(get_checkpoint_root(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(root_uri) for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(unscoped_df).inputFiles()
        assert all(Path(file.removeprefix("file://")).exists() for file in scoped_files)
    assert not any(Path(file.removeprefix("file://")).exists() for file in scoped_files)
    assert materialize(unscoped_df).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_root(session) == "hdfs:///shared"
