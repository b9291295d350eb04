"""Analyses of a store's full history: revenue anomalies, trading gaps, menu turnover and restatements.

Every window here runs over one row per date or week, so its size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import max_struct_by, total
from tillfold.functions.dates import DAYS_PER_WEEK, date_literal
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.menu import compute_item_totals
from tillfold.operators.periods import assign_week_blocks, filter_latest_days
from tillfold.operators.staging import stage_and_measure
from tillfold.operators.weekly import compute_daily_totals, item_name_or_default


def detect_revenue_anomalies(
    sales: DataFrame, by: Sequence[str] = (), weeks: int = 8, min_history: int = 3
) -> DataFrame:
    """Find days with revenue more than 50% above or below that weekday's median over the prior ``weeks``."""
    weekday_window = (
        Window.partitionBy(*by, F.weekday("sale_date"))
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    twice_median = "get(past, (size(past) - 1) div 2) + get(past, size(past) div 2)"
    direction = """CASE
        WHEN 4 * revenue > 3 * twice_usual THEN 'high'
        WHEN 4 * revenue < twice_usual THEN 'low' END"""
    return (
        compute_daily_totals(sales, by)
        .withColumn(
            "past", F.sort_array(F.collect_list("revenue").over(weekday_window))
        )
        .withColumn("twice_usual", F.expr(twice_median))
        .filter(f"size(past) >= {min_history} AND twice_usual > 0")
        .selectExpr(
            *by,
            "sale_date",
            "revenue",
            "double(twice_usual) / 2 AS usual_revenue",
            "size(past) AS history_days",
            f"{direction} AS direction",
        )
        .filter("direction IS NOT NULL")
    )


def trading_gaps(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find runs of consecutive days with no rows, up to the latest date across all groups.

    ``unexpected_days`` counts the gap days that fall on a weekday on which the group has ever traded.
    """
    trading_days, max_date = stage_and_measure(
        sales.select(*by, "sale_date").distinct(), F.max("sale_date")
    )
    end_date = date_literal(max_date)
    window = Window.partitionBy(*by)
    next_sale_date = F.lead("sale_date").over(window.orderBy("sale_date"))
    gaps = trading_days.select(
        *by,
        F.date_add("sale_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_sale_date, 1), end_date).alias("gap_end"),
        F.expr("bit_or(shiftleft(1, weekday(sale_date)))")
        .over(window)
        .alias("open_weekdays"),
    )
    # A weekday that first falls n days into a gap occurs (gap_days - n + 6) div 7 times in it.
    unexpected_days = " + ".join(
        f"bit_get(open_weekdays, {day}) * ((gap_days - pmod({day} - weekday(gap_start), 7) + 6) div 7)"
        for day in range(DAYS_PER_WEEK)
    )
    return (
        gaps.withColumn("gap_days", F.expr("datediff(gap_end, gap_start) + 1"))
        .filter("gap_days > 0")
        .withColumns(
            {
                "unexpected_days": F.expr(f"int({unexpected_days})"),
                "ongoing": F.col("gap_end") == end_date,
            }
        )
        .drop("open_weekdays")
    )


def compute_menu_turnover(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each week's total, new, retained, returning and dropped menu items."""
    item_window = Window.partitionBy(*by, "item_name").orderBy("week_end")
    counts = (
        assign_week_blocks(sales)
        .select(*by, "item_name", "week_end")
        .distinct()
        .withColumn(
            "days_away", F.datediff("week_end", F.lag("week_end").over(item_window))
        )
        .groupBy(*by, "week_end")
        .agg(
            F.expr("count(item_name) AS item_count"),
            F.expr("count(item_name) FILTER (WHERE days_away IS NULL) AS new_items"),
            F.expr(
                f"count(item_name) FILTER (WHERE days_away = {DAYS_PER_WEEK}) AS kept_items"
            ),
            F.expr(
                f"count(item_name) FILTER (WHERE days_away > {DAYS_PER_WEEK}) AS returned_items"
            ),
        )
    )
    prior_week = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("week_end"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    prior_item_count = F.coalesce(F.sum("item_count").over(prior_week), F.lit(0))
    return counts.withColumn("dropped_items", prior_item_count - F.col("kept_items"))


def detect_inactive_items(
    sales: DataFrame,
    by: Sequence[str] = (),
    days: int = 56,
    max_probability: float = 0.01,
) -> DataFrame:
    """Find likely sold-out or discontinued items: those unsold for improbably many trading days.

    Within the group's last ``days`` days, an item sold on ``days_sold`` of the ``days_offered``
    trading days from its first sale to its last. ``chance`` is the probability of ``silent_days``
    consecutive days without a sale at that rate, after Laplace (add-one) smoothing.
    """
    if not 0 < days < 64:
        raise ValueError("The period must be from 1 to 63 days long")
    items = (
        filter_latest_days(sales, days, by)
        .groupBy(*by, "item_name")
        .agg(
            F.expr("bit_or(shiftleft(1L, days_back)) AS rows_on"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, days_back)) FILTER (WHERE quantity > 0)) AS days_sold"
            ),
            F.expr("max(sale_date) FILTER (WHERE quantity > 0) AS last_sold"),
            F.expr("min(days_back) FILTER (WHERE quantity > 0) AS newest"),
            F.expr("max(days_back) FILTER (WHERE quantity > 0) AS oldest"),
        )
    )
    days_since_last_sale = "bit_count(open_on & (shiftleft(1L, newest) - 1))"
    days_since_first_sale = (
        "bit_count(open_on) - bit_count(shiftright(open_on, oldest + 1))"
    )
    return (
        filter_named_items(
            Groups.of(items, by).with_totals(open_on=F.bit_or("rows_on")).rows
        )
        .selectExpr(
            *by,
            "item_name",
            "last_sold",
            "days_sold",
            f"{days_since_first_sale} - {days_since_last_sale} AS days_offered",
            f"{days_since_last_sale} AS silent_days",
        )
        .withColumn(
            "chance",
            F.expr("pow(1 - (days_sold + 1) / (days_offered + 2), silent_days)"),
        )
        .filter(F.round("chance", 12) < max_probability)
    )


def find_late_restatements(
    sales: DataFrame, by: Sequence[str] = (), report_hour: int = 6
) -> DataFrame:
    """Find weeks with late-arriving rows. The cutoff is ``report_hour`` on the day after the week ends."""
    cutoff = f"CAST(week_end AS TIMESTAMP_NTZ) + make_dt_interval(1, {report_hour})"
    items = (
        assign_week_blocks(sales)
        .withColumn("is_late", F.expr(f"exported_at >= {cutoff}"))
        .groupBy(*by, "week_end", "item_name")
        .agg(
            F.expr("count_if(is_late) AS late_rows"),
            F.expr("sum(revenue) FILTER (WHERE NOT is_late) AS in_time"),
            F.expr("sum(revenue) FILTER (WHERE is_late) AS late"),
        )
        .withColumn("in_all", F.expr("coalesce(in_time, 0) + coalesce(late, 0)"))
    )
    weekly_totals = items.groupBy(*by, "week_end").agg(
        F.expr("sum(late_rows) AS late_rows"),
        total("in_time").alias("first_revenue"),
        total("in_all").alias("final_revenue"),
        item_name_or_default(max_struct_by("in_time", "item_name")).alias(
            "first_top_seller"
        ),
        item_name_or_default(max_struct_by("in_all", "item_name")).alias(
            "final_top_seller"
        ),
    )
    return weekly_totals.filter("late_rows > 0")


def find_top_seller_streaks(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find runs of consecutive weeks in which the same item had the highest revenue."""
    top_sellers = (
        compute_item_totals(assign_week_blocks(sales), [*by, "week_end"])
        .groupBy(*by, "week_end")
        .agg(max_struct_by("total_revenue", "item_name", "total_revenue").alias("top"))
        .select(*by, "week_end", "top.item_name", "top.total_revenue")
    )
    # Gaps and islands: subtracting row_num weeks maps every week of a consecutive run to the same date.
    row_num = F.row_number().over(
        Window.partitionBy(*by, "item_name").orderBy("week_end")
    )
    runs = top_sellers.withColumn(
        "run", F.date_sub("week_end", row_num * DAYS_PER_WEEK)
    ).groupBy(*by, "item_name", "run")
    return runs.agg(
        F.expr("min(week_end) AS first_week_end"),
        F.expr("max(week_end) AS last_week_end"),
        F.expr("int(count(*)) AS weeks"),
        F.expr("sum(total_revenue) AS revenue"),
    ).select(*by, "first_week_end", "last_week_end", "item_name", "weeks", "revenue")
