"""Item-level pre-aggregates that let the reporting jobs avoid rescanning the sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import sums
from tillfold.functions.dates import DAYS_PER_WEEK, WEEKDAYS, WORKDAYS
from tillfold.operators.staging import stage

_WEEKDAY_AMOUNTS = {
    **{
        day: f"if(_weekday = {index}, quantity, NULL)"
        for index, day in enumerate(WEEKDAYS)
    },
    "weekend_quantity": f"if(_weekday >= {len(WORKDAYS)}, quantity, NULL)",
    "weekend_revenue": f"if(_weekday >= {len(WORKDAYS)}, revenue, NULL)",
}


def with_weekday_amounts(sales: DataFrame) -> DataFrame:
    """Add a quantity column per weekday, plus weekend quantity and revenue.

    Values are null on other days, so sums distinguish "no rows" from 0. Pre-aggregated input is unchanged.
    """
    if set(_WEEKDAY_AMOUNTS) <= set(sales.columns):
        return sales
    amount_exprs = (f"{sql} AS {name}" for name, sql in _WEEKDAY_AMOUNTS.items())
    return sales.withColumn("_weekday", F.weekday("sale_date")).selectExpr(
        "*", *amount_exprs
    )


def preaggregate_sales(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum parsed rows by item and category, to replace the sales in aggregations over all dates.

    Item totals, category mixes, weekday quantities, recommendations and picks are unaffected.
    ``sale_date`` is the latest date in each group. Rows with a null date are grouped separately,
    so their ``row_count`` is the number of rows that cleaning drops.
    """
    is_undated = F.expr("sale_date IS NULL AS _undated")
    aggregated = (
        with_weekday_amounts(df)
        .groupBy(*by, "item_name", "category", is_undated)
        .agg(
            F.expr("max(sale_date) AS sale_date"),
            F.expr("count(*) AS row_count"),
            *sums("quantity", "revenue", *_WEEKDAY_AMOUNTS),
        )
    )
    return aggregated.drop("_undated")


def stage_weekly_aggregates(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum two weeks of sales by item, category and date, assigning the earlier week to its last date.

    An item's dates are pivoted into one row for the shuffle and staging, so sums over them stay in one task.
    """
    keys = [*by, "item_name", "category", "week_end"]
    lags = range(DAYS_PER_WEEK + 1)
    amounts = ("quantity", "revenue")
    pivoted = sales.groupBy(*keys).agg(
        *(
            F.expr(
                f"sum(if(least(days_back, {DAYS_PER_WEEK}) = {lag}, {name}, NULL)) AS {name}_{lag}"
            )
            for name in amounts
            for lag in lags
        )
    )
    stack_args = ", ".join(f"{lag}, quantity_{lag}, revenue_{lag}" for lag in lags)
    unpivoted = stage(pivoted).selectExpr(
        *keys, f"stack({len(lags)}, {stack_args}) AS (days_back, quantity, revenue)"
    )
    return unpivoted.filter("quantity IS NOT NULL").withColumn(
        "sale_date", F.date_sub("week_end", "days_back")
    )
