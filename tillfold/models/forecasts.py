"""Forecast store revenue and item units one week ahead.

Each pass produces two forecasts: a backtest starting a week before the latest date, and a forecast
for the week after the latest date. ``origin`` is the forecast cutoff in days before the latest
date; rows after the cutoff are excluded from training. All earlier rows are used, with weights
that decay exponentially by a factor of ``decay`` per week.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import DAYS_PER_WEEK, date_literal, is_weekend
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.joins import null_safe_join
from tillfold.operators.periods import get_latest_date
from tillfold.operators.staging import stage

# Only stores and items with a record within this many weeks are forecast.
_RECENT_WEEKS = 4
_FUTURE, _TESTED = 0, DAYS_PER_WEEK


class Forecasts(NamedTuple):
    """Backtest results (``tested``), with actual and prior-week values, and ``upcoming`` forecasts."""

    tested: DataFrame
    upcoming: DataFrame


def forecast_store_revenue(
    sales: DataFrame, coverage: float = 0.8, decay: float = 0.85
) -> Forecasts:
    """Forecast each store's daily revenue, with a prediction interval from ``low`` to ``high``.

    The interval is calibrated to contain a ``coverage`` fraction of the daily actuals in backtests
    from one and two weeks before the origin.
    """
    latest_date = get_latest_date(sales)
    origins = [_FUTURE, _TESTED, 2 * DAYS_PER_WEEK, 3 * DAYS_PER_WEEK]
    forecasts = stage(
        _forecast_stores(
            _daily_series(_with_days_back(sales, latest_date), "revenue"),
            origins,
            latest_date,
            decay,
        )
    )
    # Bin actual-to-forecast ratios about 1% apart to keep the collect small for any number of stores.
    ratio_bin = F.expr(
        "1 + sinh(round(asinh(double(actual) / forecast - 1), 2)) AS outcome"
    )
    histogram = (
        forecasts.filter("forecast > 0").groupBy("origin", ratio_bin).count().collect()
    )

    def forecast_with_interval(origin: int) -> DataFrame:
        calibration_rows = [
            row
            for row in histogram
            if origin < row.origin <= origin + 2 * DAYS_PER_WEEK
        ]
        low = high = 1.0
        if calibration_rows:
            low, high = np.quantile(
                [row.outcome for row in calibration_rows],
                [(1 - coverage) / 2, (1 + coverage) / 2],
                weights=[row["count"] for row in calibration_rows],
                method="inverted_cdf",
            ).tolist()
        return forecasts.filter(F.col("origin") == origin).select(
            "store_id",
            "sale_date",
            F.expr("actual AS actual_revenue"),
            F.expr("naive AS naive_revenue"),
            "forecast",
            (F.col("forecast") * min(low, 1.0)).alias("low"),
            (F.col("forecast") * max(high, 1.0)).alias("high"),
        )

    return Forecasts(
        forecast_with_interval(_TESTED),
        forecast_with_interval(_FUTURE).drop("actual_revenue", "naive_revenue"),
    )


def forecast_item_units(
    sales: DataFrame, decay: float = 0.85, share_decay: float = 0.5
) -> Forecasts:
    """Forecast daily units per store for each recently sold item.

    Individual items are too noisy to forecast by weekday, so the store total is forecast and
    allocated top-down by each item's share of units, decayed by ``share_decay`` per week. Weekend
    and workday shares are each averaged with the overall share. Items with no records for a week
    are treated as discontinued.
    """
    latest_date = get_latest_date(sales)
    origins = [_FUTURE, _TESTED]
    history = filter_named_items(_with_days_back(sales, latest_date))
    store_forecasts = (
        _forecast_stores(
            _daily_series(history, "quantity"), origins, latest_date, decay
        )
        .groupBy("store_id", "origin")
        .agg(F.expr("collect_list(struct(ahead, sale_date, forecast)) AS week"))
    )
    items = stage(
        null_safe_join(
            _item_shares(history, origins, share_decay),
            store_forecasts,
            ["store_id", "origin"],
        )
    )
    share = F.when(is_weekend("sale_date"), F.col("weekend_share")).otherwise(
        F.col("workday_share")
    )

    def allocate_daily_units(origin: int, *extra_exprs: str) -> DataFrame:
        item_days = items.filter(F.col("origin") == origin).select(
            "*", F.inline("week")
        )
        return item_days.withColumn(
            "forecast_qty", F.col("forecast") * share
        ).selectExpr("store_id", "item_name", "sale_date", *extra_exprs, "forecast_qty")

    actual, naive = (f"last_days[{weeks * DAYS_PER_WEEK} - ahead]" for weeks in (1, 2))
    return Forecasts(
        allocate_daily_units(
            _TESTED, f"{actual} AS actual_qty", f"{naive} AS naive_qty"
        ),
        allocate_daily_units(_FUTURE),
    )


def _with_days_back(sales: DataFrame, latest_date: date | None) -> DataFrame:
    return sales.withColumn(
        "days_back", F.datediff(date_literal(latest_date), "sale_date")
    )


def _daily_series(history: DataFrame, value_col: str) -> DataFrame:
    """Build a map of ``days_back`` to daily total per store, bounded in size by the date range."""
    daily_totals = history.groupBy("store_id", "days_back").agg(
        F.sum(value_col).alias("amount")
    )
    return daily_totals.groupBy("store_id").agg(
        F.expr("map_from_entries(collect_list(struct(days_back, amount))) AS series"),
        F.expr(f"sort_array(collect_set(days_back div {DAYS_PER_WEEK})) AS open_weeks"),
    )


def _forecast_stores(
    series: DataFrame, origins: list[int], latest_date: date | None, decay: float
) -> DataFrame:
    """Forecast the seven days after each origin for recently active stores.

    ``forecast`` is the weighted mean of past values for the same weekday, with the top and bottom
    eighths trimmed. It is 0 if the store is usually closed that weekday or has no records for a week.
    """

    def decayed_sum_sql(array_col: str, value: str = "1", age: str = "day.age") -> str:
        return f"aggregate({array_col}, 0D, (so_far, day) -> so_far + {value} * pow({decay}, {age}))"

    week_ages = f"filter(transform(open_weeks, week -> week - origin div {DAYS_PER_WEEK}), age -> age >= 0)"
    same_weekday = f"filter(map_entries(series), day -> day.key >= origin AND (day.key + ahead) % {DAYS_PER_WEEK} = 0)"
    to_value_and_age = f"day -> struct(double(day.value) AS value, (day.key - origin) div {DAYS_PER_WEEK} AS age)"
    store_days = (
        series.withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("ages", F.expr(week_ages))
        .filter(f"array_min(ages) < {_RECENT_WEEKS}")
        .withColumn("ahead", F.expr(f"explode(sequence(1, {DAYS_PER_WEEK}))"))
        .withColumn(
            "past", F.expr(f"sort_array(transform({same_weekday}, {to_value_and_age}))")
        )
        .withColumn("cut", F.expr("if(size(past) > 2, int(ceil(size(past) / 8)), 0)"))
        .withColumn("core", F.expr("slice(past, cut + 1, size(past) - 2 * cut)"))
    )
    will_open = f"array_min(ages) = 0 AND 2 * {decayed_sum_sql('past')} >= {decayed_sum_sql('ages', age='day')}"
    trimmed_mean = f"greatest(0, try_divide({decayed_sum_sql('core', 'day.value')}, {decayed_sum_sql('core')}))"
    return store_days.select(
        "store_id",
        "origin",
        "ahead",
        F.date_add(date_literal(latest_date), F.expr("ahead - origin")).alias(
            "sale_date"
        ),
        F.expr("coalesce(series[origin - ahead], 0) AS actual"),
        F.expr(f"coalesce(series[origin - ahead + {DAYS_PER_WEEK}], 0) AS naive"),
        F.expr(f"if({will_open}, {trimmed_mean}, 0) AS forecast"),
    )


def _item_shares(history: DataFrame, origins: list[int], decay: float) -> DataFrame:
    """Compute each recent item's share of its store's weekend and workday units, per origin.

    ``last_days`` holds the item's units for the latest fourteen days, newest first.
    """

    def aggregate_as_of(origin: int) -> Column:
        age = f"((days_back - {origin}) div {DAYS_PER_WEEK})"
        cutoff_filter = f"days_back >= {origin}"
        weighted_units = f"sum(quantity * pow({decay}, {age}))"
        return F.expr(
            f"""struct({origin} AS origin,
                min({age}) FILTER (WHERE {cutoff_filter}) AS weeks_unsold,
                {weighted_units} FILTER (WHERE {cutoff_filter} AND weekend) AS weekend_units,
                {weighted_units} FILTER (WHERE {cutoff_filter} AND NOT weekend) AS workday_units)"""
        )

    last_days = ", ".join(
        f"sum(if(days_back = {day}, quantity, 0))" for day in range(2 * DAYS_PER_WEEK)
    )
    items = (
        history.withColumn("weekend", is_weekend("sale_date"))
        .groupBy("store_id", "item_name")
        .agg(
            F.expr(f"array({last_days}) AS last_days"),
            F.array(*map(aggregate_as_of, origins)).alias("views"),
        )
        .selectExpr("store_id", "item_name", "last_days", "inline(views)")
        .filter(F.col("weeks_unsold") < _RECENT_WEEKS)
        .withColumns(
            {
                units_col: F.expr(f"if(weeks_unsold = 0, greatest({units_col}, 0), 0)")
                for units_col in ("weekend_units", "workday_units")
            }
        )
    )
    totals = Groups.of(items, ["store_id", "origin"]).with_totals(
        weekend_total=F.sum("weekend_units"), workday_total=F.sum("workday_units")
    )
    overall_share = "coalesce(try_divide(weekend_units + workday_units, weekend_total + workday_total), 0)"
    share_exprs = (
        f"({overall_share} + coalesce(try_divide({day_type}_units, {day_type}_total), {overall_share})) / 2 AS {day_type}_share"
        for day_type in ("weekend", "workday")
    )
    return totals.rows.selectExpr(
        "store_id", "item_name", "origin", "last_days", *share_exprs
    )
