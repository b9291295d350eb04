"""Week-over-week metrics for the latest week and for historical weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.functions.wordings import LANGUAGES
from tillfold.operators import weekly
from tillfold.operators.exports import latest_versions
from tillfold.operators.joins import null_safe_join
from tillfold.operators.periods import get_latest_date
from tillfold.operators.reports import NO_WEEKLY_DATA, format_weekly_report
from tillfold.operators.requests import REPORT, validate_requests
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.sinks.outputs import OutputFolder


def weekly_metrics(
    spark: SparkSession, data_dir: str, week_end: date | None = None
) -> DataFrame:
    """Compute each store's latest weekly totals, change, and top, bottom and fastest-growing items."""
    return weekly.weekly_metrics(_data.read_sales(spark, data_dir), BY_STORE, week_end)


def chain_weekly_metrics(
    spark: SparkSession, data_dir: str, week_end: date | None = None
) -> DataFrame:
    """Compute weekly metrics aggregated across all stores."""
    return weekly.weekly_metrics(_data.read_sales(spark, data_dir), week_end=week_end)


def chain_weekly_report(
    spark: SparkSession, data_dir: str, week_end: date | None = None
) -> DataFrame:
    """Render the chain-wide weekly report in both languages."""
    weeks = weekly.filter_two_weeks(
        _data.read_sales(spark, data_dir), week_end=week_end
    )
    metrics = weekly.compute_key_figures(weekly.aggregate_item_weeks(weeks))
    text = F.when(
        F.isnotnull("end_date"), format_weekly_report(_data.wordings(spark, data_dir))
    )
    return metrics.withColumn("lang", F.explode(F.lit(list(LANGUAGES)))).select(
        "lang", text.otherwise(NO_WEEKLY_DATA).alias("text")
    )


def corrected_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's weekly metrics, excluding redelivered lines and superseded exports."""
    # A correction replaces a single date, so only the exports for these two weeks need deduplicating.
    sales = stage(
        _data.read_latest_weeks(spark, data_dir, 2).drop("category", "remark")
    )
    metrics = weekly.compute_key_figures(
        weekly.aggregate_item_weeks(latest_versions(sales), BY_STORE), BY_STORE
    )
    return metrics.select("store_id", *weekly.KEY_FIGURES)


def requested_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each report request that specifies a week in which its store had sales."""
    requests = validate_requests(_data.read_requests(spark, data_dir)).filter(
        F.col("command") == REPORT
    )
    metrics = weekly.compute_key_figures_as_of(
        _data.read_sales(spark, data_dir), requests, BY_STORE
    )
    return null_safe_join(requests, metrics, ["store_id", "week_end"]).select(
        "request_id", "store_id", "week_end", *weekly.KEY_FIGURES
    )


def weekly_metrics_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_end: date | None = None,
) -> DataFrame:
    """Compute and save every store's weekly metrics history, partitioned by week.

    If ``week_end`` is given, only that partition is recomputed and overwritten. A date that is not
    aligned with the history's week boundaries is rejected, as its week would overlap two others.
    """
    sales = _data.read_sales(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    if week_end is None:
        history = weekly.compute_metrics_history(sales, BY_STORE).hint(
            "rebalance", "week_end"
        )
        return output.save_table("weekly_history", history, ["week_end"])
    anchor = max(
        output.saved_days("weekly_history", "week_end"), default=None
    ) or get_latest_date(sales)
    if anchor and (anchor - week_end).days % DAYS_PER_WEEK:
        raise ValueError(
            f"{week_end} does not end a week of the history, as {anchor} does"
        )
    metrics = weekly.weekly_metrics(sales, BY_STORE, week_end).select(
        "store_id", F.lit(week_end).alias("week_end"), *weekly.KEY_FIGURES
    )
    return output.save_partition("weekly_history", metrics, "week_end", week_end)


def split_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for each store's weekly report, labeled as current or previous week."""
    return weekly.filter_two_weeks(_data.read_sales(spark, data_dir), BY_STORE).select(
        "export_id",
        "line_no",
        "store_id",
        "week_end",
        "period",
        "sale_date",
        "weekday",
        "is_weekend",
        "item_name",
        "category",
        "quantity",
        "revenue",
    )


def item_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week revenue change per store and item."""
    return weekly.compute_item_changes(
        _data.read_latest_weeks(spark, data_dir, 2), BY_STORE
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by day in each store's latest week, for the daily bar chart."""
    return weekly.sum_revenue_by_day(
        _data.read_latest_weeks(spark, data_dir, 1), BY_STORE
    )


def week_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and share by category in each store's latest week, for the pie chart."""
    return weekly.sum_revenue_by_category(
        _data.read_latest_weeks(spark, data_dir, 1), BY_STORE
    )


def week_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by item in each store's latest week, lowest first, for the item bar chart."""
    return weekly.sum_revenue_by_item(
        _data.read_latest_weeks(spark, data_dir, 1), BY_STORE
    )


def rolling_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day revenue and its change per store and trading day."""
    return weekly.compute_rolling_weeks(_data.read_sales(spark, data_dir), BY_STORE)
