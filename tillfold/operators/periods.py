"""Filter and bucket sales by period. A week is a trailing seven-day window, not a calendar week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import (
    week_bucket_end,
    date_literal,
    timestamp_ntz_literal,
    in_lookback_windows,
)
from tillfold.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    stage_and_estimate_size,
)


def get_latest_date(sales: DataFrame) -> date | None:
    """Return the latest sale date, or None if there are no rows."""
    return sales.agg(F.max("sale_date")).first()[0]


def get_latest_date_per_group(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's latest sale date as ``week_end``."""
    return sales.groupBy(*by).agg(F.max("sale_date").alias("week_end"))


def filter_latest_days(
    sales: DataFrame, days: int, by: Sequence[str] = (), week_end: date | None = None
) -> DataFrame:
    """Filter to the ``days`` days ending on ``week_end``, by default each group's latest date.

    Adds the end date as ``week_end`` and the number of days before it as ``days_back``.
    """
    if by and week_end is None:
        return filter_trailing_days(
            sales, get_latest_date_per_group(sales, by), days, by
        )
    end_date = date_literal(week_end or get_latest_date(sales))
    in_period = F.col("sale_date").between(F.date_sub(end_date, days - 1), end_date)
    return sales.filter(in_period).withColumns(
        {"week_end": end_date, "days_back": F.datediff(end_date, "sale_date")}
    )


def filter_trailing_days(
    sales: DataFrame, end_dates: DataFrame, days: int, by: Sequence[str]
) -> DataFrame:
    """Like ``filter_latest_days``, but take one ``week_end`` per group from ``end_dates``."""
    end_dates = end_dates.select(*by, "week_end").filter("week_end IS NOT NULL")
    end_dates, stats = stage_and_estimate_size(end_dates, also="collect_set(week_end)")
    sales = sales.filter(in_lookback_windows("sale_date", stats.also, days))
    if not stats.fits_broadcast or stats.has_nulls:
        return join_to_periods(sales, end_dates, days, by)
    joined = sales.join(F.broadcast(end_dates), list(by))
    with_days_back = joined.withColumn("days_back", F.datediff("week_end", "sale_date"))
    return with_days_back.filter(f"days_back BETWEEN 0 AND {days - 1}")


def join_to_periods(
    sales: DataFrame, end_dates: DataFrame, days: int, by: Sequence[str]
) -> DataFrame:
    """Like ``filter_trailing_days``, but support any table size and multiple end dates per group.

    Each period is exploded to one row per day. This allows an equi-join, reduces skew by spreading
    a busy store across its dates, and replicates each sale at most ``days`` times.
    """
    joined = null_safe_join(
        sales,
        broadcast_if_small(_explode_period_dates(end_dates, days, by)),
        [*by, "sale_date"],
    )
    return joined.withColumn("week_end", F.date_add("sale_date", "days_back"))


def filter_to_periods(
    sales: DataFrame, end_dates: DataFrame, days: int, by: Sequence[str]
) -> DataFrame:
    """Like ``join_to_periods``, but use a semi-join to return each matching row once, unchanged."""
    join_keys = [*by, "sale_date"]
    period_dates = (
        _explode_period_dates(end_dates, days, by).select(*join_keys).distinct()
    )
    return null_safe_join(
        sales, broadcast_if_small(period_dates), join_keys, "left_semi"
    )


def assign_week_blocks(sales: DataFrame) -> DataFrame:
    """Add the ``week_end`` of each row's weekly bucket, counting back from the overall latest date."""
    return sales.withColumn(
        "week_end", week_bucket_end("sale_date", get_latest_date(sales))
    )


def batch_number(backlog: DataFrame, timestamp_col: str, num_batches: int) -> Column:
    """Return a zero-based batch index that splits a TIMESTAMP_NTZ column into equal intervals."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    min_ts, max_ts = backlog.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    bounds = (
        [
            min_ts + (max_ts - min_ts) * index / num_batches
            for index in range(1, num_batches)
        ]
        if min_ts
        else []
    )
    return sum(
        (
            (F.col(timestamp_col) > timestamp_ntz_literal(bound)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )


def _explode_period_dates(
    end_dates: DataFrame, days: int, by: Sequence[str]
) -> DataFrame:
    return (
        end_dates.filter("week_end IS NOT NULL")
        .select(
            *by, "week_end", F.expr(f"explode(sequence(0, {days - 1})) AS days_back")
        )
        .select(*by, "days_back", F.expr("date_sub(week_end, days_back) AS sale_date"))
    )
