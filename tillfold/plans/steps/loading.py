"""Steps that load uploaded files and parse raw strings into typed values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.parsing import parse_price, parse_quantity, parse_sale_date
from tillfold.jobs.uploads import audit_uploads
from tillfold.operators.audits import count_coercions
from tillfold.operators.cleaning import SALES_TYPES, conform_schema, parse_raw_rows
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.sources.file_formats import FILE_COLUMNS
from tillfold.sources.listing import EMPTY
from tillfold.sources.uploads import parse_uploads, read_uploads

_RECORD_KEYS = ("file_id", "row_no", "store_id")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the uploaded CSV files as raw strings."""
    return _read_upload_records(spark, data_dir, only="csv").select(
        *_RECORD_KEYS, *FILE_COLUMNS
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the uploaded workbooks as strings."""
    return _read_upload_records(spark, data_dir, only="xlsx").select(
        *_RECORD_KEYS, *FILE_COLUMNS
    )


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each upload. Unreadable uploads have no records and report a ``problem``.

    A missing or unreadable path produces a warning and no rows.
    """
    audit = audit_uploads(
        parse_raw_rows(parse_uploads(read_uploads(spark, data_dir, EMPTY)))
    )
    return audit.select("file_id", "store_id", "rows_read", "problem")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all uploaded records to the five sales columns, filling missing columns with null."""
    return conform_schema(_read_upload_records(spark, data_dir)).select(
        *_RECORD_KEYS, *SALES_TYPES
    )


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date in the till rows with its parsed value and row count."""
    return _profile_parsed_values(spark, data_dir, "sale_date", parse_sale_date)


def coerce_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw quantity with its parsed value and row count."""
    return _profile_parsed_values(spark, data_dir, "quantity", parse_quantity).fillna(0)


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw price with its parsed value and row count."""
    return _profile_parsed_values(spark, data_dir, "unit_price", parse_price).fillna(0)


def drop_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for invalid dates and the rows kept, per store."""
    counts = count_coercions(_data.till_rows(spark, data_dir), BY_STORE)
    return counts.select("store_id", "bad_dates", "rows_kept")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, price and revenue of each cleaned sales line."""
    return _data.read_sales(spark, data_dir).select(
        "export_id", "line_no", "store_id", "quantity", "unit_price", "revenue"
    )


def _read_upload_records(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    return parse_uploads(read_uploads(spark, data_dir), only).filter("row_no > 0")


def _profile_parsed_values(
    spark: SparkSession, data_dir: str, column: str, parse: Callable[[str], Column]
) -> DataFrame:
    value_counts = (
        _data.till_rows(spark, data_dir)
        .groupBy(F.col(column).alias("as_written"))
        .count()
    )
    return value_counts.select(
        "as_written", parse("as_written").alias(column), F.expr("count AS row_count")
    )
