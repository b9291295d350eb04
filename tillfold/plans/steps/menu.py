"""Steps that build the menu analysis report from sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import DAYS_PER_WEEK, is_weekend
from tillfold.functions.labels import align_left, align_right, format_number
from tillfold.operators import reports
from tillfold.operators.advice import ACTIONS, assess_items, with_tiers
from tillfold.operators.digest import preaggregate_sales
from tillfold.operators.groups import Groups
from tillfold.operators.menu import compute_category_mix, compute_item_totals
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE, with_language
from tillfold.plans import _data
from tillfold.plans.menu import category_revenue, item_performance, recommendations


def revenue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's position by revenue within its store, breaking ties by name."""
    return _load_item_tiers(spark, data_dir).select(
        "store_id", "item_name", "total_revenue", "position"
    )


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue within each store. Tied items share a rank."""
    return item_performance(spark, data_dir).select(
        "store_id", "item_name", "total_revenue", "revenue_rank"
    )


def volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by units sold within each store. Tied items share a rank."""
    return item_performance(spark, data_dir).select(
        "store_id", "item_name", "total_quantity", "volume_rank"
    )


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of its store's revenue."""
    return category_revenue(spark, data_dir).select(
        "store_id", "category", "revenue_pct"
    )


def revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the items in the top and bottom thirds of each store's menu by revenue."""
    return _load_item_tiers(spark, data_dir).select(
        "store_id",
        "item_name",
        "position",
        "is_top",
        F.isnotnull("bottom_rule").alias("is_bottom"),
    )


def median_item_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's median units sold per item, used to choose between discount and removal."""
    return (
        _load_item_tiers(spark, data_dir)
        .select("store_id", "median_quantity")
        .distinct()
    )


def weekday_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trading dates with the weekday, weekend flag and localized day name."""
    days = _data.read_sales(spark, data_dir).select("store_id", "sale_date").distinct()
    day_name = _data.wordings(spark, data_dir).text_for(
        "day", "weekday", range(DAYS_PER_WEEK)
    )
    return (
        with_language(days, _data.outlets(spark, data_dir))
        .withColumns(
            {"weekday": F.weekday("sale_date"), "is_weekend": is_weekend("sale_date")}
        )
        .withColumn("day_name", day_name)
    )


def recommend_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-revenue items recommended for promotion."""
    return recommendations(spark, data_dir).filter("rule = 'top'")


def recommend_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-revenue items with enough sales volume to try a discount."""
    return recommendations(spark, data_dir).filter("rule = 'discount'")


def recommend_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-revenue items whose sales volume is below half the median."""
    return recommendations(spark, data_dir).filter("rule = 'remove'")


def recommend_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items to promote because they sell more than twice as well on weekends."""
    return recommendations(spark, data_dir).filter("rule = 'weekend'")


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation's action code and its label in the store's language."""
    label = _data.wordings(spark, data_dir).text_for("action", "action", ACTIONS)
    recommendations_df = with_language(
        recommendations(spark, data_dir), _data.outlets(spark, data_dir)
    )
    return recommendations_df.select(
        "store_id", "seq", "action", "lang", label.alias("label")
    )


def padded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each item's name and revenue to the column widths used in the menu analysis."""
    return _load_item_totals(spark, data_dir).select(
        "store_id",
        "item_name",
        align_left("item_name", reports.ITEM_WIDTH).alias("name_label"),
        align_right(format_number("total_revenue", 2), reports.MONEY_WIDTH).alias(
            "revenue_label"
        ),
    )


def menu_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each store's menu analysis as one row per line, for menus too large for a single string."""
    sales = stage(preaggregate_sales(_data.read_sales(spark, data_dir), BY_STORE))
    items = assess_items(sales, BY_STORE)
    categories = compute_category_mix(sales, BY_STORE)
    store_languages = with_language(
        sales.select("store_id").distinct(), _data.outlets(spark, data_dir)
    )
    entries = reports.build_menu_entries(items, categories, BY_STORE)
    return reports.render_menu_lines(
        entries, store_languages, _data.wordings(spark, data_dir), BY_STORE
    )


def menu_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the menu analysis for each store with sales, without saving it."""
    return reports.concat_report_lines(menu_report_lines(spark, data_dir), BY_STORE)


def _load_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_item_totals(_data.read_sales(spark, data_dir), BY_STORE)


def _load_item_tiers(spark: SparkSession, data_dir: str) -> Groups:
    return with_tiers(Groups.of(_load_item_totals(spark, data_dir), BY_STORE))
