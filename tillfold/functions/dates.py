"""Date helpers for weekdays, seven-day buckets and date bitmaps."""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
# Ordered to match ``F.weekday``, which returns 0 for Monday.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WORKDAYS, WEEKEND = WEEKDAYS[:5], WEEKDAYS[5:]
_MAX_RANGES = 32


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= len(WORKDAYS)


def date_literal(value: date | None) -> Column:
    """Create a date literal, or a typed null for ``None``."""
    return F.lit(value.isoformat() if value else None).cast("date")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would use the system time zone."""
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def in_lookback_windows(
    date_col: str, end_dates: Iterable[date], window_days: int
) -> Column:
    """Build a predicate matching the ``window_days`` days up to and including each end date.

    Literal bounds let Spark skip files. To limit the predicate's size, ranges are merged across all but
    the widest gaps, so it may also match dates outside the windows.
    """
    end_dates = sorted(end.toordinal() for end in end_dates)
    gaps = [
        (prev_end, next_end)
        for prev_end, next_end in pairwise(end_dates)
        if next_end - prev_end > window_days
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        *end_dates[:1],
        *(end for gap in widest_gaps for end in gap),
        *end_dates[-1:],
    ]
    ranges = (
        f"`{date_col}` BETWEEN DATE '{date.fromordinal(first)}' - {window_days - 1} AND DATE '{date.fromordinal(last)}'"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges) or "false")


def week_bucket_end(date_col: str, latest_date: date | None) -> Column:
    """Return the last day of the date's seven-day bucket, counting back from ``latest_date``."""
    return F.date_add(
        date_col,
        F.pmod(F.datediff(date_literal(latest_date), date_col), F.lit(DAYS_PER_WEEK)),
    )


def day_bitmap_bucket(date_col: str) -> Column:
    """Return the index of the date's 64-day bucket; see ``day_bitmap_agg``."""
    return F.expr(f"shiftright(unix_date(`{date_col}`), 6)")


def day_bitmap_agg(date_col: str) -> Column:
    """Aggregate the dates in a ``day_bitmap_bucket`` into a bitmap with one bit per distinct date.

    Counting the set bits gives the distinct date count without shuffling one row per date.
    """
    return F.expr(f"bit_or(shiftleft(1L, unix_date(`{date_col}`) & 63))")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert via the session time zone."""
    return F.expr(
        f"CAST(CAST(`{timestamp_col}` AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(`{timestamp_col}`))"
    )
