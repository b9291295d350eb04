"""Shared readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.functions.wordings import Wordings
from tillfold.operators.cleaning import clean_sales
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.stores import BY_STORE
from tillfold.sources.tables import TYPED_SALES_TABLE, read_table, sales_path


def till_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw till rows, or the typed sales table if ``data_dir`` is a load job's output."""
    if (path := sales_path(spark, data_dir)).endswith(TYPED_SALES_TABLE):
        return spark.read.parquet(path)
    return read_table(spark, data_dir, "till_rows")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the sales rows."""
    return clean_sales(till_rows(spark, data_dir))


def read_latest_weeks(spark: SparkSession, data_dir: str, num_weeks: int) -> DataFrame:
    """Read the cleaned sales for the latest ``num_weeks`` weeks, determined per store."""
    return filter_latest_days(
        read_sales(spark, data_dir), num_weeks * DAYS_PER_WEEK, BY_STORE
    )


def outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store dimension table."""
    return read_table(spark, data_dir, "outlets")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' run requests."""
    return read_table(spark, data_dir, "run_requests")


def descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dish descriptions."""
    return read_table(spark, data_dir, "dish_descriptions")


def wordings(spark: SparkSession, data_dir: str) -> Wordings:
    """Load the chain's labels and templates."""
    return Wordings.from_table(read_table(spark, data_dir, "wordings"))
