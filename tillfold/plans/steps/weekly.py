"""Steps that build the weekly report from sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions import labels
from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.periods import get_latest_date_per_group
from tillfold.operators.reports import format_weekly_report
from tillfold.operators.stores import BY_STORE, with_language
from tillfold.operators.weekly import aggregate_item_weeks, compute_key_figures
from tillfold.plans import _data


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each store's latest and previous weeks."""
    return get_latest_date_per_group(
        _data.read_sales(spark, data_dir), BY_STORE
    ).withColumns(
        {
            "week_start": F.date_sub("week_end", DAYS_PER_WEEK - 1),
            "previous_end": F.date_sub("week_end", DAYS_PER_WEEK),
            "previous_start": F.date_sub("week_end", 2 * DAYS_PER_WEEK - 1),
        }
    )


def align_item_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's revenue and units for both weeks, using 0 for a week with no rows."""
    items = aggregate_item_weeks(
        filter_named_items(_data.read_latest_weeks(spark, data_dir, 2)), BY_STORE
    )
    return items.select(
        "store_id",
        "item_name",
        "current_revenue",
        "previous_revenue",
        "current_qty",
        "previous_qty",
    ).fillna(0)


def week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, units, and first and last trading dates of each store's latest week."""
    return _load_key_figures(spark, data_dir).select(
        "store_id", "total_revenue", "total_qty", "start_date", "end_date"
    )


def avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's average revenue per trading day and the number of trading days."""
    return _load_key_figures(spark, data_dir).select(
        "store_id", "total_revenue", "trading_days", "avg_daily"
    )


def wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue for both weeks and the week-over-week percentage change."""
    return _load_key_figures(spark, data_dir).select(
        "store_id", "total_revenue", "previous_revenue", "wow_change"
    )


def top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue item in each store's latest week."""
    return _load_key_figures(spark, data_dir).select("store_id", "top_seller")


def slow_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-revenue item among those with rows in each store's latest week."""
    return _load_key_figures(spark, data_dir).select("store_id", "slow_mover")


def rising_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's fastest-growing item and its percentage growth."""
    return _load_key_figures(spark, data_dir).select(
        "store_id", "rising_star", "rising_star_pct"
    )


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dates of each store's latest week for its report and chart."""
    return _load_key_figures(spark, data_dir).select(
        "store_id",
        labels.format_period("start_date", "end_date").alias("period_label"),
        labels.format_day("end_date").alias("last_day_label"),
    )


def number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store's revenue, daily average and week-over-week change for its report."""
    revenue = F.col("total_revenue")
    return _load_key_figures(spark, data_dir).select(
        "store_id",
        labels.format_number(revenue, 2, commas=True).alias("revenue_label"),
        labels.format_ratio(revenue, F.col("trading_days"), 2, commas=True).alias(
            "avg_daily_label"
        ),
        labels.format_growth(revenue, F.col("previous_revenue"), 1).alias(
            "change_label"
        ),
    )


def weekly_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the weekly report for each store with sales, without saving it."""
    metrics = with_language(
        _load_key_figures(spark, data_dir), _data.outlets(spark, data_dir)
    )
    text = format_weekly_report(_data.wordings(spark, data_dir))
    return metrics.select("store_id", "lang", text.alias("text"))


def _load_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_key_figures(
        aggregate_item_weeks(_data.read_latest_weeks(spark, data_dir, 2), BY_STORE),
        BY_STORE,
    )
