"""Chain-wide comparisons of stores and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import (
    growth_pct,
    max_struct_by,
    safe_divide,
    sums,
    total,
)
from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.joins import join_lookup
from tillfold.operators.menu import compute_item_totals
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE, with_area
from tillfold.operators.weekly import aggregate_item_weeks


def compute_area_rollup(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Compare the chain's latest week with the previous week at store, area and chain ``level``."""
    items = with_area(
        aggregate_item_weeks(filter_latest_days(sales, 2 * DAYS_PER_WEEK), BY_STORE),
        outlets,
    )
    # A rollup of empty input is empty. This placeholder guarantees a chain row without affecting any metric.
    placeholder = sales.sparkSession.range(1, numPartitions=1).selectExpr(
        "bigint(NULL) AS store_id"
    )
    current = total("current_revenue")
    previous = total("previous_revenue")
    levels = (
        items.unionByName(placeholder, allowMissingColumns=True)
        .rollup("sales_area", "store_id")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'area' ELSE 'chain' END AS level"
            ),
            F.expr("count(current_qty) + count(previous_qty) > 0 AS has_rows"),
            current.alias("current_revenue"),
            previous.alias("previous_revenue"),
            growth_pct(current, previous).alias("wow_change"),
            total("current_qty").alias("total_qty"),
            F.expr(
                "count(DISTINCT if(current_qty IS NULL, NULL, store_id)) AS active_stores"
            ),
            F.expr(
                "count(DISTINCT if(current_qty IS NULL, NULL, item_name)) AS item_count"
            ),
        )
    )
    return levels.filter("has_rows OR level = 'chain'").select(
        "level",
        "sales_area",
        "store_id",
        "current_revenue",
        "previous_revenue",
        "wow_change",
        "total_qty",
        "active_stores",
        "item_count",
    )


def store_league(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Rank stores by revenue in the chain's latest week, per area and overall, and compare to the area median."""
    stores = (
        filter_latest_days(sales, DAYS_PER_WEEK)
        .groupBy("store_id")
        .agg(*sums("revenue"))
    )
    order_by = [F.desc("revenue"), "store_id"]
    chain_ranks = (
        Groups.of(with_area(stores, outlets), ())
        .with_position("place", order_by)
        .with_shared_rank("chain_rank", "revenue", position="place")
        .select("store_id", "sales_area", "revenue", "chain_rank")
    )
    return (
        Groups.of(chain_ranks, ["sales_area"])
        .with_position("place", order_by)
        .with_shared_rank("area_rank", "revenue", position="place")
        .with_totals(area_size=F.count("*"))
        .with_columns(from_bottom=F.expr("area_size + 1 - place"))
        .with_twice_median(
            "twice_median", "revenue", position="from_bottom", size="area_size"
        )
        .select(
            "store_id",
            "sales_area",
            "revenue",
            "area_rank",
            "chain_rank",
            F.expr("double(twice_median) / 2 AS area_median"),
            F.expr(
                "if(twice_median > 0, 2 * double(revenue) / twice_median, NULL) AS vs_median"
            ),
        )
    )


def compare_item_mix_to_peers(sales: DataFrame) -> DataFrame:
    """Compare an item's share of store revenue with its share in the other stores that sell it.

    Peer totals are the item's totals minus the store's own, which avoids a self-join.
    """
    store_items = compute_item_totals(sales, BY_STORE).selectExpr(
        "store_id", "item_name", "total_revenue AS revenue"
    )
    store_groups = Groups.of(store_items.filter("revenue > 0"), BY_STORE).with_totals(
        store_total=F.sum("revenue")
    )
    item_groups = Groups.of(store_groups.rows, ["item_name"]).with_totals(
        sellers=F.count("*"),
        item_total=F.sum("revenue"),
        sellers_total=F.sum("store_total"),
    )
    store_share = safe_divide(F.col("revenue"), F.col("store_total"))
    peer_share = safe_divide(
        F.expr("item_total - revenue"), F.expr("sellers_total - store_total")
    )
    return item_groups.select(
        *store_items.columns,
        store_share.alias("store_share"),
        F.expr("sellers - 1 AS peer_stores"),
        peer_share.alias("peer_share"),
        safe_divide(store_share, peer_share).alias("mix_index"),
    )


def assign_abc_classes(sales: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Classify items by cumulative revenue: A for the first ``a_pct`` percent, B up to ``b_pct``, else C."""
    items = (
        compute_item_totals(sales)
        .select("item_name", "total_revenue")
        .filter("total_revenue > 0")
    )
    running_totals = (
        Groups.of(items, ())
        .with_totals(whole=F.sum("total_revenue"))
        .with_running_totals(
            [F.desc("total_revenue"), "item_name"],
            position=F.lit(1),
            so_far=F.col("total_revenue"),
        )
    )
    scaled_prior_revenue = "100 * (so_far - total_revenue)"
    return running_totals.select(
        *items.columns,
        F.col("position").cast("int"),
        safe_divide(F.col("so_far"), F.col("whole")).alias("cumulative_share"),
        F.expr(
            f"CASE WHEN {scaled_prior_revenue} < {a_pct} * whole THEN 'A'"
            f" WHEN {scaled_prior_revenue} < {b_pct} * whole THEN 'B' ELSE 'C' END AS abc_class"
        ),
    )


def find_category_conflicts(sales: DataFrame) -> DataFrame:
    """Find store items recorded under a category other than the item's most frequent one chain-wide."""
    keys = ["store_id", "item_name", "category"]
    category_totals = stage(
        filter_named_items(sales)
        .filter("category IS NOT NULL")
        .groupBy(*keys, "unit_price")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(quantity) * unit_price AS revenue"),
            F.expr("min(sale_date) AS first_date"),
            F.expr("max(sale_date) AS last_date"),
        )
    )
    most_frequent = max_struct_by("row_count", "category", "row_count")
    top_categories = (
        category_totals.groupBy("item_name", "category")
        .agg(*sums("row_count"))
        .groupBy("item_name")
        .agg(
            most_frequent["category"].alias("usual_category"),
            safe_divide(most_frequent["row_count"], F.sum("row_count")).alias(
                "usual_share"
            ),
        )
    )
    return (
        join_lookup(category_totals, top_categories, ["item_name"])
        .filter("category != usual_category")
        .groupBy(*keys, "usual_category", "usual_share")
        .agg(
            *sums("row_count", "revenue"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )


def find_top_volume_items(
    sales: DataFrame, outlets: DataFrame, min_pct: float = 1.0
) -> DataFrame:
    """Find items with at least ``min_pct`` percent of an area's units sold, excluding refunds.

    Counts are exact: pre-aggregating by store and item already makes the long tail cheap to process.
    """
    units_sold = (
        filter_named_items(sales)
        .groupBy("store_id", "item_name")
        .agg(F.expr("sum(greatest(quantity, 0)) AS units"))
    )
    items = (
        with_area(units_sold.filter("units > 0"), outlets)
        .groupBy("sales_area", "item_name")
        .agg(F.expr("sum(units) AS est_quantity"))
    )
    area_groups = Groups.of(items, ["sales_area"]).with_totals(
        area_quantity=F.sum("est_quantity")
    )
    return area_groups.rows.filter(
        f"est_quantity * 100BD >= area_quantity * {min_pct}BD"
    )
