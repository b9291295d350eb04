"""Monetary arithmetic. Amounts stay decimal, so sums and ties do not depend on partitioning."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES_TOTALS = {
    "row_count": "count(*)",
    "total_quantity": "sum(quantity)",
    "total_revenue": "sum(revenue)",
}


def sales_totals() -> list[Column]:
    """Return the ``SALES_TOTALS`` aggregate expressions, aliased by their keys."""
    return [F.expr(sql).alias(name) for name, sql in SALES_TOTALS.items()]


def sums(*names: str) -> list[Column]:
    """Sum each named column, keeping its name as the alias."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return 0 if no rows match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. Decimal division would keep only 6 places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change, or 0 if ``previous`` is null or not positive."""
    return F.when(
        previous > 0, safe_divide(current - previous, previous) * 100
    ).otherwise(0.0)


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a ratio of decimals so that equal ratios always tie.

    Floating-point error would rank 9.3 / 6.2 above 3 / 2. The key is accurate to 20 decimal places.
    """
    scaled_numerator = F.try_multiply(numerator, F.lit(10**14))
    return F.struct(
        F.try_divide(numerator, denominator),
        F.try_divide(scaled_numerator, denominator),
    )


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    scale: int,
    round_fn: Callable[[Column], Column] = F.bround,
) -> Column:
    """Round the exact ratio to ``scale`` decimal places: half-even by default, half-up with ``F.round``.

    Decimal division already rounds, which can cause double-rounding errors. To avoid them, the remainder
    is used to replace the fraction with 0.25, 0.5 or 0.75 when it is below, at or above one half.
    """
    dividend = F.abs(numerator).cast("decimal(38,4)") * 10**scale
    divisor = F.abs(denominator).cast("decimal(38,4)")
    remainder = F.try_mod(dividend, divisor)
    integer_part = F.try_divide(dividend - remainder, divisor)
    quarters = F.sign(remainder * 2 - divisor).cast("int") + 2
    magnitude = round_fn(integer_part + quarters * Decimal("0.25")) * Decimal(1).scaleb(
        -scale
    )
    return F.when(F.sign(numerator) == F.sign(denominator), magnitude).otherwise(
        -magnitude
    )


def max_struct_by(
    amount: Column | str, name_col: str, *extra_cols: Column | str
) -> Column:
    """Aggregate to a struct of ``name_col`` and ``extra_cols`` from the row with the largest amount.

    Ties are broken by the smallest name. Rows with a null name or amount are ignored.
    """
    return min_struct_by(F.negative(amount), name_col, *extra_cols)


def min_struct_by(sort_key: Column, name_col: str, *extra_cols: Column | str) -> Column:
    """Aggregate like ``max_struct_by``, but select the row with the smallest ``sort_key``."""
    is_eligible = F.isnotnull(name_col) & F.isnotnull(sort_key)
    return F.min(
        F.when(is_eligible, F.struct(sort_key.alias("sort_key"), name_col, *extra_cols))
    )
