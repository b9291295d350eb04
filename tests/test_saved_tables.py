"""Tests for incrementally merged tables, including recovery from simulated crashes."""

import random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import generate_edge_case_till_rows, append_table_file, create_df
from tillfold.folders import Folder
from tillfold.plans.loading import incremental_item_days
from tillfold.plans.sql import load_statement
from tillfold.sinks.saved_table import SavedTable, sum_by_key, upsert_by_key

SCHEMA = "part bigint, amount bigint"


class SimulatedCrash(Exception):
    pass


def stop(*_, **__):
    raise SimulatedCrash


def crash_before_marker(table_name):
    def patched_mark(folder, name, original_mark=Folder.mark):
        (stop if folder.path.endswith(f"{table_name}/applied") else original_mark)(
            folder, name
        )

    return Folder, "mark", patched_mark


def snapshot_parquet_files(folder):
    return {file: file.read_bytes() for file in folder.rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    saved_table = SavedTable(
        spark, f"{tmp_path}/table", SCHEMA, sum_by_key("part"), "part"
    )
    add(saved_table, "first", (1, 10), (2, 20))
    return saved_table


def add(table, batch_id, *rows):
    table.merge(create_df(table.spark, rows, SCHEMA), batch_id)


def test_merge_is_idempotent_and_writes_only_batch_rows(table, tmp_path):
    files_before = snapshot_parquet_files(tmp_path)
    add(table, "second", (2, 1), (3, 30))
    add(table, "second", (2, 1), (3, 30))
    add(table, "third")

    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (3, 30)]
    assert collect_sorted_rows(table.read(lambda df: df.filter("part IN (2, 9)"))) == [
        (2, 21)
    ]
    assert table.applied_batches() == ["first", "second", "third"]
    files_after = snapshot_parquet_files(tmp_path)
    assert files_before.items() <= files_after.items()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files_after.keys() - files_before.keys()
        )
        == 2
    )


@pytest.mark.parametrize(
    "crash",
    [
        (SavedTable, "_compact", stop),
        (SavedTable, "_commit", stop),
        crash_before_marker("table"),
    ],
)
def test_retry_after_crash_at_any_step_applies_batch_exactly_once(
    table, monkeypatch, crash
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash)
        add(table, "second", (2, 1), (3, 30))

    add(table, "third", (2, 100))
    add(table, "second", (2, 1), (3, 30))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 121), (3, 30)]


def test_corrupt_uncommitted_files_are_never_read(table, tmp_path, monkeypatch):
    files_before = snapshot_parquet_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash_before_marker("table"))
        add(table, "second", (2, 1))
    for file in snapshot_parquet_files(tmp_path).keys() - files_before.keys():
        file.write_bytes(b"broken")

    add(table, "second", (2, 1))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21)]
    assert len(table.unused_folders()) == 1


def test_crash_in_first_batch_leaves_table_empty(spark, tmp_path, monkeypatch):
    table = SavedTable(spark, f"{tmp_path}/table", SCHEMA, sum_by_key("part"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash_before_marker("table"))
        add(table, "first", (1, 10))
    assert collect_sorted_rows(table.read()) == []
    add(table, "first", (1, 10))
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_interrupted_compaction_preserves_rows_and_batch_ids(
    spark, tmp_path, monkeypatch
):
    table = SavedTable(spark, f"{tmp_path}/table", SCHEMA, upsert_by_key("part"))
    for batch_id in range(8):
        add(table, str(batch_id), (batch_id % 3, batch_id), (batch_id % 3, -batch_id))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash_before_marker("table"))
        add(table, "8", (0, 8))
    add(table, "8", (0, 8))
    add(table, "2", (2, 2))
    assert collect_sorted_rows(table.read()) == [
        (0, 8),
        (1, -7),
        (1, 7),
        (2, -5),
        (2, 5),
    ]
    assert len(table.unused_folders()) == 9


def test_incremental_item_days_includes_late_arriving_exports(
    spark, tmp_path, awkward_dir
):
    rows = generate_edge_case_till_rows()
    for batch_rows in (rows[::2], rows[1::2]):
        append_table_file(tmp_path, "till_rows", batch_rows)
        summary_df = incremental_item_days(spark, str(tmp_path), f"{tmp_path}/out")
    assert_tables_equal(
        summary_df, run_sql(load_statement("incremental_item_days"), awkward_dir)
    )
