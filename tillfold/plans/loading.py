"""Load till rows and uploaded files, and audit dropped rows, zeroed values and double counting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import sales_totals
from tillfold.functions.dates import timestamp_ntz_literal
from tillfold.jobs.loading import (
    combine_sources,
    merge_exports,
    save_sales,
    update_item_days,
)
from tillfold.jobs.uploads import (
    audit_uploads,
    find_invalid_files,
    load_uploads,
    extract_uploaded_sales,
)
from tillfold.operators import audits, exports
from tillfold.operators.cleaning import clean_sales, parse_raw_rows
from tillfold.operators.periods import batch_number
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.session import resolve_output_dir
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.csv_folder import read_exports
from tillfold.sources.tables import table_path
from tillfold.sources.uploads import parse_uploads, read_uploads


def load_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Save and return the typed sales table, partitioned by date.

    Missing columns are filled with nulls and extra columns are preserved.
    """
    raw = spark.read.parquet(table_path(data_dir, "till_rows"))
    return save_sales(raw, OutputFolder.at(spark, output_dir), date_formats)


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed sales from uploaded CSV files or a plain directory of CSV files.

    Files that are unreadable or missing a column are recorded in ``faulty_csv_files``.
    """
    return _load_files(spark, data_dir, output_dir, "csv")


def load_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed sales from uploaded Excel workbooks or a plain directory of workbooks.

    Files that are unreadable or missing a column are recorded in ``faulty_xlsx_files``.
    """
    return _load_files(spark, data_dir, output_dir, "xlsx")


def csv_folder_totals(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Compute control totals per store, item and category for a directory of CSV exports."""
    return (
        clean_sales(read_exports(spark, csv_dir))
        .groupBy("store_id", "item_name", "category")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(quantity) AS total_quantity"),
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("max(sale_date) AS last_date"),
            F.expr("coalesce(sum(length(remark)), 0) AS remark_chars"),
        )
    )


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's load status, missing columns and dropped row count."""
    return audit_uploads(
        parse_raw_rows(parse_uploads(read_uploads(spark, data_dir)))
    ).drop("problem")


def coercion_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped rows and values coerced to zero per store. Saves dropped rows to ``quarantine``."""
    raw = _data.till_rows(spark, data_dir)
    OutputFolder.at(spark, output_dir).save_table(
        "quarantine", audits.get_dropped_rows(raw)
    )
    return audits.count_coercions(raw, BY_STORE)


def recover_dates(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = audits.LOCAL_DATE_FORMATS,
) -> DataFrame:
    """Reparse rows dropped for invalid dates using local formats, and report the affected revenue."""
    return audits.recover_dates(_data.till_rows(spark, data_dir), formats).select(
        "export_id",
        "line_no",
        "store_id",
        "raw_date",
        "matched_format",
        "sale_date",
        "revenue",
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each store's reported revenue comes from redelivered or superseded exports."""
    return exports.double_counts(_data.read_sales(spark, data_dir))


def merge_corrected_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the export backlog into a table in batches, with corrections replacing earlier rows."""
    raw = _data.till_rows(spark, data_dir)
    batch_index = batch_number(raw, "exported_at", batches)
    backlog = (raw.filter(batch_index == i) for i in range(batches))
    return merge_exports(spark, backlog, resolve_output_dir(spark, output_dir))


def combine_sales_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save till rows and uploads as one sales table, and return its totals by store and date.

    When both sources cover a day, ``revenue_gap`` is the unused upload's revenue minus till revenue.
    """
    raw = spark.read.parquet(table_path(data_dir, "till_rows"))
    output = OutputFolder.at(spark, output_dir)
    sales, uploads = combine_sources(raw, read_uploads(spark, data_dir), output)
    daily_totals = sales.groupBy("store_id", "sale_date", "source").agg(*sales_totals())
    upload_totals = uploads.selectExpr(
        "store_id", "sale_date", "file_id", "total_revenue AS uploaded"
    )
    return daily_totals.join(
        upload_totals, ["store_id", "sale_date"], "left"
    ).selectExpr(
        *daily_totals.columns,
        "file_id",
        "if(source = 'till', uploaded - total_revenue, NULL) AS revenue_gap",
    )


def incremental_item_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_days: int = 14,
) -> DataFrame:
    """Incrementally update the saved summary by store, day and item.

    Older exports are saved before the last ``recent_days`` days of exports are added, so a long
    initial run keeps its progress if it is interrupted near the end.
    """
    raw = _data.till_rows(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    [max_exported_at] = raw.agg(F.max("exported_at")).first()
    if max_exported_at is not None:
        before_cutoff = F.col("exported_at") < timestamp_ntz_literal(
            max_exported_at - timedelta(days=recent_days)
        )
        update_item_days(raw.filter(before_cutoff), output_path)
    return update_item_days(raw, output_path).read()


def _load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None, only: str
) -> DataFrame:
    records = load_uploads(read_uploads(spark, data_dir), only)
    OutputFolder.at(spark, output_dir).save_table(
        f"faulty_{only}_files", find_invalid_files(records)
    )
    return extract_uploaded_sales(records)
