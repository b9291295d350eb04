"""Select featured items for social posts, and render the post text and model prompts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import max_struct_by, sums
from tillfold.functions.dates import DAYS_PER_WEEK, is_weekend
from tillfold.functions.labels import to_hashtag
from tillfold.functions.wordings import LANGUAGES, Wordings, resolve_language
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.digest import with_weekday_amounts
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.operators.menu import compute_item_totals
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.staging import stage

CONTENT_TYPES = DAILY_SPECIAL, TOP_SELLER, WEEKEND_PROMO = (
    "daily_special",
    "top_seller",
    "weekend_promo",
)
# Fallback messages for posts with no item to feature.
NO_TOP_SELLER = "No data available to determine top seller."
NO_WEEKEND_PROMO = "No data available for weekend promo."


def select_featured_items(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select an item per content type, with the ``sold`` and ``revenue`` behind the selection.

    The daily special has the most revenue and the top seller the most units. The weekend promotion
    has the most weekend units, falling back to the top seller if there are no weekend sales.
    """
    items = (
        filter_named_items(with_weekday_amounts(sales))
        .groupBy(*by, "item_name")
        .agg(
            F.expr("sum(quantity) AS sold"),
            *sums("revenue", "weekend_quantity", "weekend_revenue"),
        )
    )

    def select_top_item(
        metric_col: str, sold_col: str = "sold", revenue_col: str = "revenue"
    ) -> Column:
        extra_fields = F.expr(f"{sold_col} AS sold"), F.expr(
            f"{revenue_col} AS revenue"
        )
        return max_struct_by(metric_col, "item_name", *extra_fields).dropFields(
            "sort_key"
        )

    top_weekend_item = select_top_item(
        "weekend_quantity", "weekend_quantity", "weekend_revenue"
    )
    featured = items.groupBy(*by).agg(
        select_top_item("revenue").alias(DAILY_SPECIAL),
        select_top_item("sold").alias(TOP_SELLER),
        F.coalesce(top_weekend_item, select_top_item("sold")).alias(WEEKEND_PROMO),
    )
    return featured.unpivot(list(by), CONTENT_TYPES, "content_type", "pick").select(
        *by, "content_type", "pick.*"
    )


def select_weekend_rows(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the weekend promotion's input: a group's weekend rows, or all its rows if it has none."""
    weekend_flags = (
        filter_named_items(sales)
        .groupBy(*by)
        .agg(F.bool_or(is_weekend("sale_date")).alias("_weekend"))
    )
    joined = null_safe_join(
        filter_named_items(sales), broadcast_if_small(weekend_flags), by
    )
    return joined.filter(is_weekend("sale_date") | ~F.col("_weekend")).drop("_weekend")


def select_featured_items_for_audience(
    audience: DataFrame, sales: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return all three featured items per ``audience`` row, with nulls for groups without items."""
    post_slots = audience.withColumn(
        "content_type", F.explode(F.lit(list(CONTENT_TYPES)))
    )
    return null_safe_join(
        post_slots, select_featured_items(sales, by), [*by, "content_type"], "left"
    )


def select_weekly_top_sellers(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the top seller in each group's latest week."""
    featured = select_featured_items(
        filter_latest_days(sales, DAYS_PER_WEEK, by), [*by, "week_end"]
    )
    return featured.filter(F.col("content_type") == TOP_SELLER)


def build_daily_specials(
    items: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Build a daily-special row per ``item_name`` and ``asked_lang``, even if it is unsupported."""
    requested_lang = F.explode(
        F.array_distinct(F.lit(list(languages)).cast("array<string>"))
    )
    return (
        filter_named_items(items)
        .select("item_name")
        .distinct()
        .withColumn("asked_lang", requested_lang)
        .withColumns(
            {
                "lang": resolve_language(F.col("asked_lang")),
                "content_type": F.lit(DAILY_SPECIAL),
                "sold": F.lit(None).cast("bigint"),
            }
        )
    )


def compose_posts(
    featured: DataFrame, descriptions: DataFrame, wordings: Wordings
) -> DataFrame:
    """Add ``tag``, ``description``, the rendered ``text`` and the model ``prompt`` to featured items.

    A daily special without an item falls back to the default item. The other two content types get
    a no-data message and a null prompt.
    """
    default_item = F.when(
        F.col("content_type") == DAILY_SPECIAL, wordings.text("default_item")
    )
    default_description = wordings.text_for("default", "content_type", CONTENT_TYPES)
    enriched = (
        featured.withColumn("item_name", F.coalesce("item_name", default_item))
        .join(descriptions.select("item_name", "description"), "item_name", "left")
        .withColumns(
            {
                "tag": to_hashtag("item_name"),
                "description": F.coalesce("description", default_description),
            }
        )
    )
    template_args = {
        "item": F.col("item_name"),
        "tag": F.col("tag"),
        "description": F.col("description"),
        "sold": F.expr("string(sold)"),
    }
    has_item = F.isnotnull("item_name")
    post, prompt = (
        F.when(
            has_item,
            wordings.text_for(kind, "content_type", CONTENT_TYPES, **template_args),
        )
        for kind in ("post", "prompt")
    )
    fallback_text = F.when(
        F.col("content_type") == TOP_SELLER, NO_TOP_SELLER
    ).otherwise(NO_WEEKEND_PROMO)
    return enriched.withColumns(
        {"text": post.otherwise(fallback_text), "prompt": prompt}
    )


def find_undescribed_items(sales: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Find sold items whose description is ``unlisted`` or ``blank``, with store count and revenue.

    ``featured_stores`` is the number of stores that would feature the item as their daily special.
    """
    store_item_totals = stage(compute_item_totals(sales, ["store_id"]))
    featured_counts = (
        store_item_totals.groupBy("store_id")
        .agg(
            max_struct_by("total_revenue", "item_name")["item_name"].alias("item_name")
        )
        .groupBy("item_name")
        .count()
    )
    blank_flags = descriptions.selectExpr(
        "item_name", "coalesce(description, '') = '' AS is_blank"
    )
    return (
        store_item_totals.groupBy("item_name")
        .agg(
            F.expr("count(*) AS store_count"),
            F.expr("sum(total_revenue) AS total_revenue"),
        )
        .join(featured_counts, "item_name", "left")
        .join(blank_flags, "item_name", "left")
        .filter("is_blank IS NOT FALSE")
        .selectExpr(
            "item_name",
            "if(is_blank, 'blank', 'unlisted') AS problem",
            "store_count",
            "total_revenue",
            "coalesce(count, 0) AS featured_stores",
        )
    )
