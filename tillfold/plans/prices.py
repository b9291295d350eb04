"""Price history, price outliers and the effect of prices on weekly revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.operators import margins, prices
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.sources.tables import (
    UNIT_COSTS_SCHEMA,
    empty_table,
    has_table,
    table_path,
)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's week-over-week change by volume, price, new items and lost items."""
    return prices.compute_price_volume_bridge(
        _data.read_latest_weeks(spark, data_dir, 2), BY_STORE
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each store's price history from its sales."""
    return prices.build_price_history(_data.read_sales(spark, data_dir), BY_STORE)


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily units and revenue before and after each past price cut of at least 10%."""
    return prices.compute_discount_effects(_data.read_sales(spark, data_dir), BY_STORE)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price entry errors: rows that differ from the item's median by a factor above three."""
    return prices.price_outliers(_data.read_sales(spark, data_dir)).select(
        "export_id",
        "line_no",
        "store_id",
        "sale_date",
        "item_name",
        "unit_price",
        "revenue",
        "median_price",
        "direction",
    )


def costed_categories(
    spark: SparkSession, data_dir: str, costs: DataFrame | None = None
) -> DataFrame:
    """Compute contribution margin per store and category, using ``costs`` or the ``unit_costs`` table."""
    if costs is None and has_table(spark, data_dir, "unit_costs"):
        costs = spark.read.parquet(table_path(data_dir, "unit_costs"))
    costs = empty_table(spark, UNIT_COSTS_SCHEMA) if costs is None else costs
    return margins.compute_category_margins(
        _data.read_sales(spark, data_dir), costs, BY_STORE
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles for each item across the chain."""
    return prices.compute_price_quantiles(_data.read_sales(spark, data_dir))
