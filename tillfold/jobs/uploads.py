"""Load and audit the files that stores upload, and generate a report per file."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.functions.wordings import Wordings
from tillfold.operators.cleaning import filter_valid_dates, parse_raw_rows
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.reports import NO_WEEKLY_DATA, format_weekly_report
from tillfold.operators.staging import stage_and_measure
from tillfold.operators.stores import with_language
from tillfold.operators.weekly import aggregate_item_weeks, compute_key_figures
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.uploads import parse_uploads

log = logging.getLogger(__name__)


def load_uploads(
    files_df: DataFrame, only: str | None = None, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the files once into typed records, logging a warning for each file in ``find_invalid_files``.

    The result includes each file's row 0 and any records with a null date.
    """
    error_metrics = F.expr(
        "struct(count(problem) AS unreadable, count(nullif(missing_columns, '')) AS incomplete)"
    )
    records_df, error_counts = stage_and_measure(
        parse_raw_rows(parse_uploads(files_df, only), date_formats), error_metrics
    )
    if any(error_counts):
        log.warning(
            "Skipped %d unreadable files; %d more lack a sales column", *error_counts
        )
        for file in find_invalid_files(records_df).hint("rebalance").toLocalIterator():
            reason = file.problem or f"it lacks the columns {file.missing_columns}"
            log.warning(
                "File %s of store %s: %s", file.file_name, file.store_id, reason
            )
    return records_df


def find_invalid_files(records_df: DataFrame) -> DataFrame:
    """Return the uploaded files that are unreadable or missing a sales column, with the reason."""
    return records_df.filter("problem IS NOT NULL OR missing_columns != ''").select(
        "file_id", "store_id", "file_name", "problem", "missing_columns"
    )


def extract_uploaded_sales(records_df: DataFrame) -> DataFrame:
    """Extract the sales rows with a valid date from typed upload records."""
    return filter_valid_dates(records_df).select(
        "file_id",
        "row_no",
        "store_id",
        "sale_date",
        "item_name",
        "category",
        "quantity",
        "unit_price",
        "revenue",
    )


def audit_uploads(records_df: DataFrame) -> DataFrame:
    """Summarize typed upload records into each file's status, errors and row counts."""
    status = """CASE
        WHEN count(problem) > 0 THEN 'unreadable'
        WHEN count(sale_date) = 0 THEN 'no_rows'
        ELSE 'loaded' END"""
    return records_df.groupBy("file_id", "store_id", "file_format").agg(
        F.expr(status).alias("status"),
        F.expr("max(missing_columns) AS missing_columns"),
        F.expr("count(*) - 1 AS rows_read"),
        F.expr("count(*) - 1 - count(sale_date) AS rows_dropped"),
        F.expr("count(sale_date) AS rows_kept"),
        F.expr("max(problem) AS problem"),
    )


def count_files_per_store(audit_df: DataFrame) -> DataFrame:
    """Count total, unreadable and incomplete files per store from the output of ``audit_uploads``."""
    return audit_df.groupBy("store_id").agg(
        F.expr("count(*) AS file_count"),
        F.expr("count(problem) AS unreadable_files"),
        F.expr("count_if(missing_columns != '') AS incomplete_files"),
    )


def generate_report_per_file(
    files_df: DataFrame,
    outlets_df: DataFrame,
    translations: Wordings,
    output: OutputFolder,
) -> DataFrame:
    """Generate and save a weekly report per file. Files without data get a placeholder, which is not saved."""
    group_keys = ["file_id"]
    recent_sales_df = filter_latest_days(
        extract_uploaded_sales(load_uploads(files_df)), 2 * DAYS_PER_WEEK, group_keys
    )
    file_langs_df = with_language(
        files_df.select("file_id", "store_id"), outlets_df
    ).select("file_id", "store_id", "lang")
    reports_df = file_langs_df.join(
        compute_key_figures(
            aggregate_item_weeks(recent_sales_df, group_keys), group_keys
        ),
        group_keys,
    ).select(
        *file_langs_df.columns,
        "total_revenue",
        format_weekly_report(translations).alias("text"),
    )
    saved_df = output.save_texts("file_reports", reports_df, key="file_id")
    return file_langs_df.join(saved_df, file_langs_df.columns, "left").fillna(
        {"text": NO_WEEKLY_DATA}
    )
