"""Format numbers, dates and names for display. Rounding is half-even, and padding never truncates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import safe_divide, rounded_ratio


def format_number(number: Column | str, scale: int, commas: bool = False) -> Column:
    """Format a number as ``1234.50``, or as ``1,234.50`` if ``commas`` is set."""
    text = F.format_number(number, scale)
    return text if commas else F.replace(text, F.lit(","))


def format_ratio(
    numerator: Column,
    denominator: Column,
    scale: int,
    commas: bool = False,
    plus: str = "",
) -> Column:
    """Format an exact ratio with its pre-rounding sign, prefixing non-negative values with ``plus``."""
    sign = F.when(F.sign(numerator) * F.sign(denominator) < 0, "-").otherwise(plus)
    exact = format_number(
        F.abs(rounded_ratio(numerator, denominator, scale)), scale, commas
    )
    overflow_fallback = format_number(
        F.abs(safe_divide(numerator, denominator)), scale, commas
    )
    return F.concat(sign, F.coalesce(exact, overflow_fallback))


def format_growth(current: Column, previous: Column, scale: int) -> Column:
    """Format growth as ``+2.5%`` or ``-36.4%``. Growth is zero if ``previous`` is null or not positive."""
    change = format_ratio((current - previous) * 100, previous, scale, plus="+")
    return F.concat(
        F.when(previous > 0, change).otherwise(f"+{0:.{scale}f}"), F.lit("%")
    )


def format_day(date_col: Column | str) -> Column:
    """Format a date as a chart axis label, such as ``03-09``."""
    return F.date_format(date_col, "MM-dd")


def format_period(start: Column | str, end: Column | str) -> Column:
    """Format a date range as ``Mar 03 - Mar 09, 2025``, with ``?`` for a null bound."""
    return F.concat_ws(
        " - ",
        F.coalesce(F.date_format(start, "MMM dd"), F.lit("?")),
        F.coalesce(F.date_format(end, "MMM dd, yyyy"), F.lit("?")),
    )


def align_left(text: Column | str, width: int, fill: str = " ") -> Column:
    """Right-pad the text to at least ``width`` code points."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), fill)


def align_right(text: Column | str, width: int) -> Column:
    """Left-pad the text with spaces to at least ``width`` code points."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def to_hashtag(name: Column | str) -> Column:
    """Remove ASCII spaces from the name, preserving case, punctuation and other whitespace."""
    return F.replace(name, F.lit(" "))


def snake_to_title(code: Column | str) -> Column:
    """``Daily Special`` for ``daily_special``."""
    return F.initcap(F.replace(code, F.lit("_"), F.lit(" ")))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*(F.lit(part) for part in parts))
