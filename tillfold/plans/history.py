"""Anomalies and patterns in each store's sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.operators import history
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a store's revenue was unusually high or low for that weekday."""
    return history.detect_revenue_anomalies(_data.read_sales(spark, data_dir), BY_STORE)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store reported no sales, distinguishing closures from missing data."""
    return history.trading_gaps(_data.read_sales(spark, data_dir), BY_STORE)


def menu_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's added, retained, reintroduced and dropped items per week."""
    return history.compute_menu_turnover(_data.read_sales(spark, data_dir), BY_STORE)


def silent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regular items that a store has stopped selling, which the slow-mover metric misses."""
    return history.detect_inactive_items(_data.read_sales(spark, data_dir), BY_STORE)


def late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly reports made stale by late-arriving exports, and show what changed."""
    return history.find_late_restatements(_data.read_sales(spark, data_dir), BY_STORE)


def top_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive weeks in which an item was a store's top seller."""
    return history.find_top_seller_streaks(_data.read_sales(spark, data_dir), BY_STORE)
