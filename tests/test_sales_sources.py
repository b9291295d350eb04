"""Tests for folder ingestion, local date formats, combined sources and nightly loads. All faults are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import HEADER, date_at_offset, till_rows, write_tables
from tillfold.operators.reports import NO_WEEKLY_DATA
from tillfold.plans import loading, reporting, weekly
from tillfold.plans.sql import load_statement

PIE_SALES_CSV = f"{HEADER}\n{date_at_offset(0)},Pie,Mains,2,5\n"


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return str(base_dir)


def test_every_file_in_store_folders_is_loaded_or_reported(spark, tmp_path, caplog):
    files = {
        "store_id=1/a.csv": PIE_SALES_CSV,
        "store_id=1/_march.csv": PIE_SALES_CSV,
        "store_id=1/.old/april 100%.csv": PIE_SALES_CSV,
        "store_id=1/empty.csv": "",
        "store_id=1/prices.csv": PIE_SALES_CSV.replace("unit_price", "price"),
        "store_id=2/cut.xlsx": "PK",
        "store_id=S-77/a.csv": PIE_SALES_CSV,
    }
    lookup_dir = write_tables(
        tmp_path / "lookups", outlets=[(3, "No folder", None, "sr")]
    )
    result_df = reporting.folder_suite(
        spark, write_files(tmp_path / "in", files), lookup_dir=lookup_dir
    )

    counts_df = result_df.groupBy(
        "store_id", "file_count", "unreadable_files", "incomplete_files"
    ).count()
    assert collect_sorted_rows(counts_df) == [
        (1, 5, 1, 1, 5),
        (2, 1, 1, 0, 5),
        (3, 0, 0, 0, 5),
    ]
    reports = dict(
        collect_sorted_rows(
            result_df.filter("output_name = 'weekly_report'"), "store_id", "text"
        )
    )
    assert "€30.00" in reports[1] and reports[2] == reports[3] == NO_WEEKLY_DATA
    assert {row.title for row in result_df.collect()} == {
        None,
        "Daily Special",
        "Top Seller",
        "Weekend Promo",
    }
    for warning in (
        "empty.csv of store 1",
        "cut.xlsx of store 2",
        "columns unit_price",
        "no store's folder",
    ):
        assert warning in caplog.text


def test_exports_exclude_invalid_store_ids_and_warn_on_missing_columns(
    spark, tmp_path, caplog
):
    lines = "".join(
        f"{store},{date_at_offset(0)},Pie,Mains,2,5\n" for store in ("1", "S-77", "")
    )
    files = {
        "a.csv": f"store_id,{HEADER}\n{lines}",
        "b.csv": PIE_SALES_CSV.replace("unit_", ""),
        "_c.csv": PIE_SALES_CSV,
    }
    [report] = reporting.weekly_report(
        spark, write_files(tmp_path, files), kind="exports"
    ).collect()
    assert report.store_id == 1 and "€10.00" in report.text
    for warning in (
        "Set aside 3 rows",
        "lack the column unit_price",
        "Skipped 1 empty or hidden files",
    ):
        assert warning in caplog.text


@pytest.mark.parametrize("kind", ["files", "tables"])
def test_missing_path_can_be_treated_as_empty_input(
    spark, tmp_path, awkward_dir, caplog, kind
):
    with pytest.raises(FileNotFoundError):
        reporting.weekly_report(spark, f"{tmp_path}/absent", kind=kind)
    permissive_options = {"kind": kind, "lookup_dir": awkward_dir, "on_error": "empty"}
    texts_df = reporting.weekly_report(
        spark, f"{tmp_path}/absent", **permissive_options
    )
    assert collect_sorted_rows(texts_df, "text") == [(NO_WEEKLY_DATA,)] * 6
    assert "counts as empty" in caplog.text


def test_local_format_dates_are_recovered_and_shift_the_reporting_week(spark, tmp_path):
    dates = ["2025-03-03", " 20.03.2025. ", "2025/03/19", "31.02.2025", "03/19/2025"]
    rows = [
        row[:5] + (date,) + row[6:]
        for row, date in zip(till_rows(*[(0, "Pie", 1, 2)] * 5), dates)
    ]
    data_dir = write_tables(tmp_path, till_rows=rows, outlets=[(2, None, None, "sr")])
    reports = collect_sorted_rows(reporting.local_date_reports(spark, data_dir))
    assert [row[:6] for row in reports] == [
        (1, 3, 2, 2, 6, "en"),
        (2, 0, 0, 0, 0, "sr"),
    ]
    assert "Mar 19 - Mar 20, 2025" in reports[0][6] and reports[1][6] == NO_WEEKLY_DATA


def test_uploads_backfill_only_days_missing_from_till_data(spark, tmp_path):
    rows = till_rows((0, "Pie", 9, 1), (0, "Pie", 0, 1), (2, "Pie", 1, 1))
    revised_csv = f"{PIE_SALES_CSV}{date_at_offset(1)},Pie,Mains,3,5\n{date_at_offset(1)},Pie,Mains,3,5\n"
    files = [
        (9, 1, f"{PIE_SALES_CSV}{date_at_offset(1)},Pie,Mains,70,5\n"),
        (5, 2, revised_csv),
        (6, 3, f'{revised_csv}"'),
    ]
    uploads = [
        (upload_id, 1, "a.csv", datetime(2025, 4, day), text.encode())
        for upload_id, day, text in files
    ]
    data_dir = write_tables(
        tmp_path / "in", till_rows=rows + rows, upload_files=uploads
    )
    assert collect_sorted_rows(
        loading.combine_sales_sources(spark, data_dir, f"{tmp_path}/out")
    ) == [
        (1, date_at_offset(0), "till", 1, 0, 0, 5, 10),
        (1, date_at_offset(1), "upload", 2, 6, 30, 5, None),
        (1, date_at_offset(2), "till", 1, 1, 1, None, None),
    ]
    assert weekly.weekly_metrics(
        spark, f"{tmp_path}/out"
    ).first().total_revenue == Decimal(31)


def test_weekly_metrics_prunes_partitions_to_latest_weeks(
    spark, tmp_path, awkward_dir, capsys
):
    loading.load_sales(spark, awkward_dir, str(tmp_path))
    metrics_df = weekly.weekly_metrics(spark, str(tmp_path))
    metrics_df.explain("formatted")
    [filters] = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    )
    assert (
        f">= {date_at_offset(16)}" in filters and f"<= {date_at_offset(29)}" in filters
    )
    assert_tables_equal(
        metrics_df, run_sql(load_statement("weekly_metrics"), awkward_dir)
    )
