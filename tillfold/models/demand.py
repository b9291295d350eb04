"""Item demand models: baseline appeal, price elasticity and sales trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.dates import day_bitmap_agg, day_bitmap_bucket
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    stage_and_estimate_size,
)
from tillfold.operators.periods import filter_latest_days
from tillfold.operators.prices import compute_daily_prices
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE

_STORE_ITEM_KEY = ("store_id", "item_name")
_STEPS_PER_CHECKPOINT = 4


def item_appeal(sales: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Estimate each item's daily units in a store of size 1, alongside its unadjusted ``raw_rate``.

    Daily units are modeled as item appeal times store size, fitted by alternating updates. Both
    factors stay distributed and are checkpointed every few steps, which limits recomputation
    after an executor is lost.
    """
    if num_iterations < 1:
        raise ValueError("There must be at least one sweep")
    store_items = stage(
        filter_named_items(sales)
        .filter("quantity > 0")
        .groupBy(*_STORE_ITEM_KEY, day_bitmap_bucket("sale_date"))
        .agg(
            F.expr("sum(quantity) AS units"), day_bitmap_agg("sale_date").alias("days")
        )
        .groupBy(*_STORE_ITEM_KEY)
        .agg(F.expr("sum(units) AS units"), F.expr("sum(bit_count(days)) AS days"))
    )
    # Joining and grouping on a numeric surrogate key is several times cheaper than on the name.
    items = (
        store_items.select("item_name")
        .distinct()
        .withColumn("item_id", F.monotonically_increasing_id())
    )
    items = broadcast_if_small(items)
    store_items = stage(store_items.join(items, "item_name").drop("item_name"))

    factor_estimate = F.expr("sum(units) / sum(days * factor)")
    with_factors = store_items.withColumn("factor", F.lit(1.0))
    fits_broadcast = {}
    for step, key in enumerate(["item_id", "store_id"] * (num_iterations - 1)):
        factors = with_factors.groupBy(key).agg(factor_estimate.alias("factor"))
        if not fits_broadcast.get(key) or step % _STEPS_PER_CHECKPOINT == 0:
            factors, size = stage_and_estimate_size(factors)
            fits_broadcast[key] = size.fits_broadcast
        with_factors = store_items.join(
            F.broadcast(factors) if fits_broadcast[key] else factors, key
        )

    appeal_scores = with_factors.groupBy("item_id").agg(
        F.expr("count(*) AS store_count"),
        F.expr("sum(units) / sum(days) AS raw_rate"),
        factor_estimate.alias("appeal"),
    )
    return items.join(appeal_scores, "item_id").drop("item_id")


def price_elasticity(sales: DataFrame, outlier_factor: int = 3) -> DataFrame:
    """Estimate each item's within-store slope of log units on log price, pooled across stores.

    Days priced more than a factor of ``outlier_factor`` from the store's median are excluded as
    data entry errors. Elasticity is null for items whose price never changed in any store.
    """
    prices = (
        compute_daily_prices(sales, BY_STORE)
        .groupBy(*_STORE_ITEM_KEY, "unit_price")
        .agg(F.expr("count(*) AS days"), F.expr("sum(ln(units)) AS sum_y"))
    )
    store_item_window = Window.partitionBy(*_STORE_ITEM_KEY)
    lower_median, upper_median = (
        F.expr(f"min(if(2 * days_up_to {op} all_days, unit_price, NULL))").over(
            store_item_window
        )
        for op in (">=", ">")
    )
    # Centering x on the median preserves the slope and avoids cancellation in the sums of squares.
    store_stats = (
        prices.withColumns(
            {
                "days_up_to": F.sum("days").over(
                    store_item_window.orderBy("unit_price")
                ),
                "all_days": F.sum("days").over(store_item_window),
            }
        )
        .withColumn("twice_median", lower_median + upper_median)
        .filter(f"twice_median <= {2 * outlier_factor} * unit_price")
        .filter(f"2 * unit_price <= {outlier_factor} * twice_median")
        .withColumn(
            "x", F.expr("log1p(double(2 * unit_price - twice_median) / twice_median)")
        )
        .groupBy(*_STORE_ITEM_KEY)
        .agg(
            F.expr("sum(days) AS observations"),
            F.expr("sum(x * sum_y) - sum(x * days) * sum(sum_y) / sum(days) AS xy"),
            F.expr("sum(x * x * days) - pow(sum(x * days), 2) / sum(days) AS xx"),
            F.expr("count(*) > 1 AS repriced"),
        )
    )
    return store_stats.groupBy("item_name").agg(
        F.expr("sum(observations) AS observations"),
        F.expr(
            "try_divide(sum(if(repriced, xy, NULL)), sum(if(repriced, xx, NULL))) AS elasticity"
        ),
    )


def item_trends(
    sales: DataFrame, days: int = 56, min_trading_days: int = 14
) -> DataFrame:
    """Compute the least-squares slope of each item's daily units over its store's recent trading dates.

    Trading dates on which the item did not sell count as 0. They add nothing to the item's sums,
    so a bitmap of the store's trading dates is used instead of zero-filled rows.
    """
    if not 2 <= min_trading_days <= days <= 64:
        raise ValueError(
            "A trend needs at least 2 trading days and spans at most 64 days"
        )
    item_stats = stage(
        filter_latest_days(sales, days, BY_STORE)
        .groupBy(*_STORE_ITEM_KEY)
        .agg(
            F.expr("sum(quantity) AS sum_y"),
            F.expr("sum(-days_back * quantity) AS sum_xy"),
            F.expr("bit_or(shiftleft(1L, days_back)) AS days"),
        )
    )
    store_stats = (
        item_stats.groupBy("store_id")
        .agg(F.expr("bit_or(days) AS days"))
        .withColumn(
            "xs", F.expr(f"filter(sequence({1 - days}, 0), x -> bit_get(days, -x) = 1)")
        )
        .selectExpr(
            "store_id",
            "bit_count(days) AS n",
            "aggregate(xs, 0, (so_far, x) -> so_far + x) AS sum_x",
            "aggregate(xs, 0, (so_far, x) -> so_far + x * x) AS sum_xx",
        )
        .filter(F.col("n") >= min_trading_days)
    )
    return null_safe_join(
        filter_named_items(item_stats), store_stats, BY_STORE
    ).selectExpr(
        *_STORE_ITEM_KEY,
        "n AS trading_days",
        "sum_y / n AS mean_units",
        "double(1BD * n * sum_xy - 1BD * sum_x * sum_y) / (n * sum_xx - sum_x * sum_x) AS slope",
    )
