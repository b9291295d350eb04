"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_rows
from tests.made_up import generate_edge_case_tables, append_table_file
from tillfold.plans import loading
from tillfold.sources.tables import stream_table
from tillfold.streaming.lines import LiveSales
from tillfold.streaming.totals import UploadedTotals


def ingest_with_simulated_crash(table_factory, source_dir, rows):
    """Ingest shuffled rows in two batches, crash before the second is checkpointed, then restart."""
    random.Random(6).shuffle(rows)
    table = table_factory()

    def read_stream():
        return stream_table(table.spark, str(source_dir), table.source)

    def process_batch_then_crash(batch_df, batch_id):
        type(table).take(table, batch_df, batch_id)
        raise RuntimeError("stopped before the progress was saved")

    append_table_file(source_dir, table.source, rows[::2])
    table.catch_up(read_stream())
    append_table_file(source_dir, table.source, rows[1::2])
    table.take = process_batch_then_crash
    with pytest.raises(StreamingQueryException, match="stopped before"):
        table.catch_up(read_stream())
    return table_factory().catch_up(read_stream())


def make_till_row(
    row_id, offset_hours=0, item="Pie", quantity="1", sale_date="2025-03-03"
):
    exported_at = datetime(2025, 3, 28) + timedelta(hours=offset_hours)
    return (row_id, 1, 1, 1, exported_at, sale_date, item, "Mains", quantity, "2", None)


def test_totals_use_latest_upload_per_store_and_date(spark, tmp_path, awkward_dir):
    uploads = generate_edge_case_tables()["upload_files"]
    uploaded_at = {row[0]: row[3] for row in uploads}
    sales_by_store_date = defaultdict(lambda: defaultdict(list))
    for load in (loading.load_csv_files, loading.load_workbooks):
        for sale in load(spark, awkward_dir).collect():
            sales_by_store_date[sale.store_id, sale.sale_date][
                uploaded_at[sale.file_id], sale.file_id
            ].append(sale)
    expected = []
    for key, sales_by_upload in sorted(sales_by_store_date.items()):
        (_, file_id), sales = max(sales_by_upload.items())
        units = sum(s.quantity for s in sales)
        revenue = sum(s.revenue for s in sales)
        expected.append((*key, file_id, len(sales), units, revenue))

    table_factory = partial(UploadedTotals, spark, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            ingest_with_simulated_crash(table_factory, tmp_path / "feed", uploads)
        )
        == expected
    )


def test_logs_dropped_row_count_per_batch(spark, tmp_path, caplog):
    append_table_file(
        tmp_path, "till_rows", [make_till_row(1), make_till_row(2, sale_date="soon")]
    )
    append_table_file(tmp_path, "till_rows", [make_till_row(3, sale_date=None)])
    one_file_per_batch_df = stream_table(
        spark, str(tmp_path), "till_rows", bytes_per_batch=1
    )
    assert (
        LiveSales(spark, str(tmp_path / "out")).catch_up(one_file_per_batch_df).count()
        == 1
    )
    assert (
        "Dropped 1 rows of batch 0" in caplog.text
        and "Dropped 1 rows of batch 1" in caplog.text
    )
