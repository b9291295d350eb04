"""Menu performance and recommendations over the full sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.functions.dates import WEEKDAYS
from tillfold.operators import advice, menu
from tillfold.operators.advice import Thresholds
from tillfold.operators.groups import Groups
from tillfold.operators.reports import with_advice_text
from tillfold.operators.stores import BY_STORE, with_language
from tillfold.plans import _data


def item_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's items by revenue and by units sold."""
    return menu.item_performance(_data.read_sales(spark, data_dir), BY_STORE)


def chain_item_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items across the chain by revenue and by units sold."""
    return menu.compute_chain_performance(_data.read_sales(spark, data_dir))


def best_worst_items(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Return each store's best and worst items by revenue."""
    items = menu.compute_item_totals(_data.read_sales(spark, data_dir), BY_STORE)
    return menu.select_best_and_worst_items(
        menu.with_revenue_order(Groups.of(items, BY_STORE)), BY_STORE, length
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's category mix: revenue, units, item count and revenue share."""
    sales = _data.read_sales(spark, data_dir)
    return menu.compute_category_mix(sales, BY_STORE)


def weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units per store and item by weekday. Weekdays on which the store never opened are null."""
    units = menu.pivot_units_by_weekday(_data.read_sales(spark, data_dir), BY_STORE)
    return units.select("store_id", "item_name", *WEEKDAYS)


def weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units by item and weekday in long format, with day names in the store's language."""
    units = with_language(
        weekday_pivot(spark, data_dir), _data.outlets(spark, data_dir)
    )
    return menu.build_heatmap_cells(units, _data.wordings(spark, data_dir), BY_STORE)


def weekend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of average weekend to average weekday units per store and item."""
    lifts = menu.with_weekend_lift(
        menu.pivot_units_by_weekday(_data.read_sales(spark, data_dir), BY_STORE)
    )
    return lifts.select("store_id", "item_name", "weekend_avg", "weekday_avg", "ratio")


def recommendations(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Recommend items for each store to promote, discount or remove."""
    sales = _data.read_sales(spark, data_dir)
    return advice.compute_recommendations(sales, BY_STORE, thresholds)


def chain_recommendations(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute recommendations for the whole catalogue from the combined sales of all stores."""
    sales = _data.read_sales(spark, data_dir)
    return advice.compute_recommendations(sales, thresholds=thresholds)


def recommendation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each recommendation as text in the store's language."""
    sales = _data.read_sales(spark, data_dir)
    store_advice = advice.build_recommendations(
        advice.assess_items(sales, BY_STORE), BY_STORE
    )
    advice_with_lang = with_language(store_advice, _data.outlets(spark, data_dir))
    return with_advice_text(advice_with_lang, _data.wordings(spark, data_dir)).select(
        "store_id", "seq", "item_name", "lang", "label", "reason", "line"
    )


def recommendation_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores with a promote, discount or remove recommendation for each item."""
    return advice.compute_consensus(_data.read_sales(spark, data_dir))


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose recommendation changed between a store's last four weeks and the previous four."""
    return advice.find_recommendation_changes(
        _data.read_sales(spark, data_dir), BY_STORE
    )
