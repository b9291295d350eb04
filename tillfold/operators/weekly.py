"""Week-over-week comparisons: key figures, item changes and chart data.

Functions that take ``weeks`` or ``week`` expect the result of ``periods.filter_latest_days`` for
14 or 7 days, respectively.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import (
    min_struct_by,
    growth_pct,
    max_struct_by,
    coalesce_zero,
    safe_divide,
    ratio_sort_key,
    sums,
    total,
)
from tillfold.functions.dates import DAYS_PER_WEEK, is_weekend
from tillfold.functions.labels import format_day
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.menu import with_revenue_share
from tillfold.operators.periods import (
    join_to_periods,
    filter_to_periods,
    assign_week_blocks,
    filter_latest_days,
)

NO_ITEM = "N/A"
KEY_FIGURES = (
    "total_revenue",
    "total_qty",
    "avg_daily",
    "wow_change",
    "top_seller",
    "slow_mover",
    "rising_star",
    "rising_star_pct",
    "start_date",
    "end_date",
)


def filter_two_weeks(
    sales: DataFrame, by: Sequence[str] = (), week_end: date | None = None
) -> DataFrame:
    """Filter to the current and previous weeks, adding ``period`` and weekday columns."""
    return filter_latest_days(sales, 2 * DAYS_PER_WEEK, by, week_end).withColumns(
        {
            "period": F.expr(f"if(days_back < {DAYS_PER_WEEK}, 'current', 'previous')"),
            "weekday": F.weekday("sale_date"),
            "is_weekend": is_weekend("sale_date"),
        }
    )


def aggregate_item_weeks(weeks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate both weeks into one row per item, including the null item name.

    Totals are null for a week in which the item has no rows. ``open_days`` is a bitmask with one
    bit per date in the current week.
    """
    current_filter = f"FILTER (WHERE days_back < {DAYS_PER_WEEK})"
    return weeks.groupBy(*by, "item_name").agg(
        F.expr(f"sum(revenue) {current_filter} AS current_revenue"),
        F.expr(
            f"sum(revenue) FILTER (WHERE days_back >= {DAYS_PER_WEEK}) AS previous_revenue"
        ),
        F.expr(f"sum(quantity) {current_filter} AS current_qty"),
        F.expr(
            f"sum(quantity) FILTER (WHERE days_back >= {DAYS_PER_WEEK}) AS previous_qty"
        ),
        F.expr(f"bit_or(shiftleft(1, days_back)) {current_filter} AS open_days"),
        F.expr(f"min(sale_date) {current_filter} AS start_date"),
        F.expr(f"max(sale_date) {current_filter} AS end_date"),
    )


def compute_key_figures(item_weeks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``KEY_FIGURES`` from the output of ``aggregate_item_weeks``.

    The result also includes the exact amounts used to calculate the three ratios. Groups with no
    rows in the current week are dropped; without ``by`` there is always one row.
    """
    current = coalesce_zero("current_revenue")
    previous = F.col("previous_revenue")
    has_baseline = previous > 0
    decline_sort_key = ratio_sort_key(
        F.when(has_baseline, previous - current).otherwise(0),
        F.when(has_baseline, previous).otherwise(1),
    )
    totals = item_weeks.groupBy(*by).agg(
        total("current_revenue").alias("total_revenue"),
        total("previous_revenue").alias("previous_revenue"),
        total("current_qty").alias("total_qty"),
        F.expr("coalesce(bit_count(bit_or(open_days)), 1) AS trading_days"),
        F.expr("min(start_date) AS start_date"),
        F.expr("max(end_date) AS end_date"),
        item_name_or_default(max_struct_by("current_revenue", "item_name")).alias(
            "top_seller"
        ),
        item_name_or_default(
            min_struct_by(F.col("current_revenue"), "item_name")
        ).alias("slow_mover"),
        min_struct_by(
            decline_sort_key, "item_name", current.alias("revenue"), previous
        ).alias("star"),
    )
    revenue = F.col("total_revenue")
    figures = totals.withColumns(
        {
            "avg_daily": safe_divide(revenue, F.col("trading_days")),
            "wow_change": growth_pct(revenue, previous),
            "rising_star": item_name_or_default(F.col("star")),
            "rising_star_pct": growth_pct(
                F.col("star.revenue"), F.col("star.previous_revenue")
            ),
            "star_revenue": F.col("star.revenue"),
            "star_previous_revenue": F.col("star.previous_revenue"),
        }
    ).drop("star")
    return figures.filter("end_date IS NOT NULL") if by else figures


def item_name_or_default(item_struct: Column) -> Column:
    """Return the item name from a ``max_struct_by`` or ``min_struct_by`` result, or ``N/A`` if null."""
    return F.coalesce(item_struct["item_name"], F.lit(NO_ITEM))


def weekly_metrics(
    sales: DataFrame, by: Sequence[str] = (), week_end: date | None = None
) -> DataFrame:
    """Compute ``KEY_FIGURES`` for the week ending on ``week_end``."""
    weeks = filter_latest_days(sales, 2 * DAYS_PER_WEEK, by, week_end)
    return compute_key_figures(aggregate_item_weeks(weeks, by), by).select(
        *by, *KEY_FIGURES
    )


def compute_key_figures_as_of(
    sales: DataFrame, week_ends: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the key figures for each distinct group and ``week_end`` in ``week_ends``.

    A date can fall in up to fourteen requested periods, so sales are pre-aggregated by item and
    date before the join fans them out. Each item has few aggregated rows, and repartitioning by
    item keeps their copies in the same task.
    """
    keys = [*by, "week_end"]
    period_days = 2 * DAYS_PER_WEEK
    week_ends = week_ends.select(*keys).distinct()
    item_days = (
        filter_to_periods(sales, week_ends, period_days, by)
        .groupBy(*by, "item_name", "sale_date")
        .agg(*sums("quantity", "revenue"))
        .repartition(*by, "item_name")
    )
    return compute_key_figures(
        aggregate_item_weeks(
            join_to_periods(item_days, week_ends, period_days, by), keys
        ),
        keys,
    )


def compute_metrics_history(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the key figures for every past seven-day block in which a group has rows.

    Sales are aggregated once per item and block. Each aggregate is then used twice: as the current
    week of its own block and as the previous week of the next.
    """
    keys = [*by, "week_end"]
    blocks = assign_week_blocks(sales).withColumn(
        "days_back", F.datediff("week_end", "sale_date")
    )
    current_columns = [
        "current_revenue",
        "current_qty",
        "open_days",
        "start_date",
        "end_date",
    ]
    item_weeks = (
        aggregate_item_weeks(blocks, keys)
        .withColumn("shift", F.expr(f"explode(array(0, {DAYS_PER_WEEK}))"))
        .withColumn("week_end", F.date_add("week_end", "shift"))
        .groupBy(*keys, "item_name")
        .agg(
            F.expr("max(current_revenue) FILTER (WHERE shift > 0) AS previous_revenue"),
            *(
                F.expr(f"max({name}) FILTER (WHERE shift = 0) AS {name}")
                for name in current_columns
            ),
        )
    )
    return compute_key_figures(item_weeks, keys).select(*keys, *KEY_FIGURES)


def compute_item_changes(weeks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each item's revenue in both weeks and its percentage change.

    The change is 0 for new items and -100 for items sold only in the previous week.
    """
    current = coalesce_zero("current_revenue")
    previous = coalesce_zero("previous_revenue")
    return aggregate_item_weeks(filter_named_items(weeks), by).select(
        *by,
        "item_name",
        current.alias("current_revenue"),
        previous.alias("previous_revenue"),
        growth_pct(current, previous).alias("change_pct"),
    )


def compute_daily_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue and quantity for each date that has rows."""
    return sales.groupBy(*by, "sale_date").agg(*sums("revenue", "quantity"))


def sum_revenue_by_day(week: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the week's revenue by date, adding a label and position. Missing dates are not filled in."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy("sale_date"))
    return compute_daily_totals(week, by).select(
        *by,
        "sale_date",
        format_day("sale_date").alias("date_label"),
        "revenue",
        position.alias("position"),
    )


def sum_revenue_by_category(week: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the week's revenue by non-null category, with each one's share of categorised revenue."""
    categorised_sales = week.filter("category IS NOT NULL")
    categories = categorised_sales.groupBy(*by, "category").agg(*sums("revenue"))
    shares = with_revenue_share(Groups.of(categories, by), "revenue")
    return shares.select(*by, "category", "revenue", "revenue_pct")


def sum_revenue_by_item(week: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the week's revenue by item and rank the items in ascending order of revenue."""
    items = filter_named_items(week).groupBy(*by, "item_name").agg(*sums("revenue"))
    ranked = Groups.of(items, by).with_position("position", ["revenue", "item_name"])
    return ranked.select(*by, "item_name", "revenue", F.col("position").cast("int"))


def compute_rolling_weeks(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rolling seven-day totals and week-over-week change as of each date that has rows.

    The windows run over daily totals, so each partition has at most one row per calendar day.
    """
    day_window = Window.partitionBy(*by).orderBy("day_number")
    current_window = day_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    previous_window = day_window.rangeBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    revenue = F.sum("revenue").over(current_window)
    previous = coalesce_zero(F.sum("revenue").over(previous_window))
    return (
        compute_daily_totals(sales, by)
        .withColumn("day_number", F.unix_date("sale_date"))
        .select(
            *by,
            "sale_date",
            F.col("revenue").alias("day_revenue"),
            revenue.alias("week_revenue"),
            F.sum("quantity").over(current_window).alias("week_qty"),
            previous.alias("previous_revenue"),
            safe_divide(revenue, F.count("*").over(current_window)).alias("avg_daily"),
            growth_pct(revenue, previous).alias("wow_change"),
        )
    )
