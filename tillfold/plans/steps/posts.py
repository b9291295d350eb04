"""Steps that build the three social media posts from sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions import labels
from tillfold.operators import posts
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.posts import DAILY_SPECIAL, TOP_SELLER, WEEKEND_PROMO
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.plans.posts import post_drafts, post_picks


def weekend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows used to select each store's weekend promotion."""
    return posts.select_weekend_rows(
        _data.read_sales(spark, data_dir), BY_STORE
    ).select(
        "export_id",
        "line_no",
        "store_id",
        "sale_date",
        "item_name",
        "quantity",
        "revenue",
    )


def featured_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily special: its top item by revenue, or the default if it has no sales."""
    return _filter_by_content_type(
        post_drafts(spark, data_dir), DAILY_SPECIAL, "item_name", "revenue"
    )


def top_volume_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top item by units sold."""
    return _filter_by_content_type(
        post_picks(spark, data_dir), TOP_SELLER, "item_name", "sold"
    )


def weekend_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top item by units sold in each store's ``weekend_rows``."""
    return _filter_by_content_type(
        post_picks(spark, data_dir), WEEKEND_PROMO, "item_name", "sold"
    )


def describe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's item description, falling back to the default for its content type."""
    drafts = filter_named_items(post_drafts(spark, data_dir))
    return drafts.select("store_id", "content_type", "item_name", "description")


def hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hashtag for each distinct item sold across all stores."""
    items = (
        filter_named_items(_data.read_sales(spark, data_dir))
        .select("item_name")
        .distinct()
    )
    return items.withColumn("tag", labels.to_hashtag("item_name"))


def top_seller_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each store's top-seller post."""
    return _filter_by_content_type(
        post_drafts(spark, data_dir), TOP_SELLER, "lang", "item_name", "text"
    )


def weekend_promo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each store's weekend promotion post."""
    return _filter_by_content_type(
        post_drafts(spark, data_dir), WEEKEND_PROMO, "lang", "item_name", "text"
    )


def content_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview all three posts for each store, without saving them."""
    return post_drafts(spark, data_dir).select(
        "store_id", "content_type", "lang", "item_name", "text"
    )


def _filter_by_content_type(
    rows: DataFrame, content_type: str, *columns: str
) -> DataFrame:
    return rows.filter(F.col("content_type") == content_type).select(
        "store_id", *columns
    )
