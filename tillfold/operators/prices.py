"""Price history, price distributions and the effect of price changes on sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import rounded_ratio, total
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.operators.weekly import aggregate_item_weeks


def compute_price_volume_bridge(
    two_week_sales: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Decompose week-over-week revenue change into volume, price, new, lost and other effects.

    An item counts as sold in a week if its units are positive. For items sold in both weeks, the
    volume effect is the change in units times the previous mean price, and the price effect is
    the remainder.
    """
    item_status_sql = """CASE
        WHEN item_name IS NULL THEN 'other'
        WHEN current_qty > 0 AND previous_qty > 0 THEN 'kept'
        WHEN current_qty > 0 THEN 'new'
        WHEN previous_qty > 0 THEN 'lost'
        ELSE 'other' END"""
    items = aggregate_item_weeks(two_week_sales, by).withColumns(
        {
            "fate": F.expr(item_status_sql),
            "change": F.expr(
                "coalesce(current_revenue, 0) - coalesce(previous_revenue, 0)"
            ),
            "old_price": rounded_ratio(
                F.col("previous_revenue"), F.col("previous_qty"), 4, F.round
            ),
        }
    )
    is_retained = F.expr("fate = 'kept'")
    volume_effect = total(
        F.expr("(current_qty - previous_qty) * old_price"), is_retained
    )
    return items.groupBy(*by).agg(
        total("change").alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        (total("change", is_retained) - volume_effect).alias("price_effect"),
        *(
            total("change", F.expr(f"fate = '{status}'")).alias(f"{status}_effect")
            for status in ("new", "lost", "other")
        ),
    )


def compute_daily_prices(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each item's daily units and revenue, and the ``unit_price`` that sold the most units.

    Refunds and free items are excluded, and ties go to the higher price. The result is partitioned
    by group and item, so windows over an item's dates need no further shuffle.
    """
    units_by_price = (
        filter_named_items(sales)
        .groupBy(*by, "item_name", "sale_date", "unit_price")
        .agg(F.expr("sum(if(unit_price > 0, greatest(quantity, 0), 0)) AS units"))
        .filter("units > 0")
    )
    return (
        units_by_price.repartition(*by, "item_name")
        .groupBy(*by, "item_name", "sale_date")
        .agg(
            F.expr("max(struct(units, unit_price)).unit_price AS unit_price"),
            F.expr("sum(units) AS units"),
            F.expr("sum(units * unit_price) AS revenue"),
        )
    )


def compute_price_periods(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group each item's successive sale dates with the same daily price into price periods."""
    date_window = Window.partitionBy(*by, "item_name").orderBy("sale_date")
    return (
        compute_daily_prices(sales, by)
        .withColumn(
            "repriced", F.col("unit_price") != F.lag("unit_price").over(date_window)
        )
        .withColumn("spell", F.count_if("repriced").over(date_window))
        .groupBy(*by, "item_name", "spell", "unit_price")
        .agg(
            F.expr("min(sale_date) AS valid_from"),
            F.expr("max(sale_date) AS last_sold"),
            F.expr("count(*) AS days_sold"),
            F.expr("sum(units) AS total_quantity"),
            F.expr("sum(revenue) AS total_revenue"),
        )
    )


def build_price_history(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build an SCD Type 2 price history with each period's validity dates and previous price."""
    period_window = Window.partitionBy(*by, "item_name").orderBy("spell")
    return compute_price_periods(sales, by).select(
        *by,
        "item_name",
        "valid_from",
        "last_sold",
        F.lead("valid_from").over(period_window).alias("valid_until"),
        "unit_price",
        F.lag("unit_price").over(period_window).alias("previous_price"),
        "days_sold",
        "total_quantity",
    )


def compute_discount_effects(
    sales: DataFrame,
    by: Sequence[str] = (),
    min_discount_pct: int = 10,
    min_days: int = 3,
) -> DataFrame:
    """Compare average daily units and revenue before and after each price reduction.

    The reduction must be at least ``min_discount_pct``, and both price periods must have at least
    ``min_days`` days of sales.
    """
    period_stats = F.expr(
        "struct(unit_price, days_sold, total_quantity / days_sold AS units,"
        " double(total_revenue) / days_sold AS revenue)"
    )
    period_window = Window.partitionBy(*by, "item_name").orderBy("spell")
    return (
        compute_price_periods(sales, by)
        .withColumns(
            {"before": F.lag(period_stats).over(period_window), "after": period_stats}
        )
        .filter(
            f"100 * after.unit_price <= {100 - min_discount_pct} * before.unit_price"
        )
        .filter(f"before.days_sold >= {min_days} AND after.days_sold >= {min_days}")
        .selectExpr(
            *by,
            "item_name",
            "valid_from AS cut_date",
            "before.unit_price AS old_price",
            "after.unit_price AS new_price",
            "before.units AS units_before",
            "after.units AS units_after",
            "before.revenue AS revenue_before",
            "after.revenue AS revenue_after",
        )
    )


def compute_price_distributions(sales: DataFrame) -> Groups:
    """Count rows per item and positive price, with cumulative ``rows_up_to`` and total ``item_rows``.

    Items have few distinct prices regardless of row count, so quantiles can be computed exactly.
    """
    counts = (
        filter_named_items(sales)
        .groupBy("item_name", "unit_price")
        .agg(F.expr("count(if(unit_price > 0, 1, NULL)) AS row_count"))
        .filter("row_count > 0")
    )
    return (
        Groups.of(counts, ["item_name"])
        .with_totals(item_rows=F.sum("row_count"))
        .with_running_totals(["unit_price"], rows_up_to=F.col("row_count"))
    )


def compute_price_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute each item's minimum price, maximum price and nearest-rank price percentiles."""
    return (
        compute_price_distributions(sales)
        .rows.groupBy("item_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(unit_price) AS min_price"),
            *(
                F.expr(
                    f"min(unit_price) FILTER (WHERE 100 * rows_up_to >= {pct} * item_rows) AS p{pct}"
                )
                for pct in percentiles
            ),
            F.expr("max(unit_price) AS max_price"),
        )
    )


def price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their item's median price."""
    direction_sql = f"""CASE
        WHEN 2 * unit_price > {factor} * twice_median THEN 'high'
        WHEN {2 * factor} * unit_price < twice_median THEN 'low' END"""
    outlier_prices = (
        compute_price_distributions(sales)
        .with_twice_median(
            "twice_median", "unit_price", position="rows_up_to", size="item_rows"
        )
        .select(
            "item_name",
            "unit_price",
            F.expr("double(twice_median) / 2 AS median_price"),
            F.expr(direction_sql).alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
    return null_safe_join(
        sales, broadcast_if_small(outlier_prices), ["item_name", "unit_price"]
    )
