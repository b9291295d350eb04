"""Tests that loading minimizes shuffles and keeps task sizes bounded. All rows are synthetic."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import date_at_offset, append_table_file, create_sales_df
from tillfold.operators.digest import stage_weekly_aggregates
from tillfold.operators.joins import split_join_candidates
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.staging import stage
from tillfold.plans import loading
from tillfold.plans.sql import load_statement
from tillfold.session import ROWS_PER_SLICE

STORES, DAYS, LINES = 6, 5, 20
SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Write two files that each contain half of every export, and a third with duplicates."""
    data_dir = tmp_path_factory.mktemp("feed")
    start_time = datetime(2025, 3, 3, 22)
    rows = [
        (
            100 * n + store_id,
            line_no,
            store_id,
            1,
            start_time + timedelta(5 * n),
            str(date_at_offset(5 * n)),
            f"Dish {line_no}",
            "Mains",
        )
        + ("2", "1.5", None)
        for n in range(DAYS)
        for store_id in range(STORES)
        for line_no in range(LINES)
    ]
    for batch in (rows[::2], rows[1::2], rows[::7]):
        append_table_file(data_dir, "till_rows", batch)
    return str(data_dir)


@pytest.fixture
def plans_writing(monkeypatch):
    """Record the physical plans of Parquet writes and return a function that filters them by path substring."""
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **kwargs):
        plans_by_path[path] = get_executed_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda substring: [
        plan for path, plan in plans_by_path.items() if substring in path
    ]


@pytest.fixture
def one_split(spark):
    """Stage 60,000 rows for one store and date in a single input split, with a slice size of 2,000 rows."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE, "2000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return stage(
        session.range(0, 60_000, 1, 1).selectExpr(
            "id div 20 AS export_id",
            "id % 20 AS line_no",
            "1L AS store_id",
            "id div 20 AS till_id",
            "TIMESTAMP_NTZ '2025-03-03 22:00:00' AS exported_at",
            "'2025-03-03' AS sale_date",
            "concat('Dish ', id % 999) AS item_name",
            "'Mains' AS category",
            "'2' AS quantity",
            "'3' AS unit_price",
        )
    )


def read_rows_by_task(output_dir):
    row_counts = Counter()
    for file in output_dir.rglob("*.parquet"):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return row_counts


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_prefilter_keeps_all_matches_and_excludes_most_other_rows(spark, cramped):
    for session, max_candidates in ((spark, 15), (cramped, 300)):
        df = session.range(1000).selectExpr("nullif(id, 0) AS id")
        keys_df = df.filter("id IS NULL OR id % 100 = 0")
        candidates_df, unmatched_df = split_join_candidates(df, keys_df, ["id"])
        assert (
            set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
            and candidates_df.count() <= max_candidates
        )
        assert_tables_equal(candidates_df.union(unmatched_df), df)


def test_merge_matches_sql_when_corrections_exceed_broadcast_limit(
    cramped, awkward_dir, tmp_path
):
    for num_batches in (2, 1):
        merged_df = loading.merge_corrected_exports(
            cramped, awkward_dir, str(tmp_path), num_batches
        )
        assert_tables_equal(
            merged_df, run_sql(load_statement("merge_corrected_exports"), awkward_dir)
        )


def test_weekly_aggregates_keep_current_week_daily_and_roll_up_previous_week(spark):
    sales = create_sales_df(
        spark, (0, "Pie", 1, 2), (5, "Pie", 2, 2), (8, "Pie", 0, 2), (13, "Pie", 4, 2)
    )
    actual = collect_sorted_rows(
        stage_weekly_aggregates(filter_latest_days(sales, 14)),
        "sale_date",
        "days_back",
        "quantity",
        "revenue",
    )
    assert actual == [
        (date_at_offset(6), 7, 3, 6),
        (date_at_offset(8), 5, 0, 0),
        (date_at_offset(13), 0, 4, 8),
    ]


def test_item_days_are_shuffled_once_and_read_back_mostly_unshuffled(
    spark, feed, tmp_path, plans_writing
):
    summary_df = loading.incremental_item_days(spark, feed, str(tmp_path))
    assert [plan.count(SHUFFLE) for plan in plans_writing("/item_days/parts/")] == [
        1,
        1,
    ]
    assert get_executed_plan(summary_df).index("FileScan") < get_executed_plan(
        summary_df
    ).index(SHUFFLE)
    assert_tables_equal(
        summary_df, run_sql(load_statement("incremental_item_days"), feed)
    )
