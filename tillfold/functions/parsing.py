"""Parse user-entered strings into dates, numbers and names.

Each function takes the name of a string column. Spark's casts do the conversion, but are too
lenient on their own: they accept ``2025-3`` as a date and non-ASCII digits in numbers.
Values are therefore validated with a regex. Since that costs several times more than the cast,
the most common formats take a fast path that needs only a few byte comparisons.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and data tools.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)? *\z"
# An exponent far larger than the string length parses to 0 whatever its sign, but would make the cast
# process millions of digits. Longer exponents are accepted only in strings long enough to offset them.
_CASTABLE_NUMBER_PATTERN = "^(?:{}) *\\z".format(
    "|".join(
        rf"(?=.{{{10 ** (digits - 1) - 1000}}}) *{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,{digits}}})?"
        for digits in range(4, 11)
    )
)
_DATE_FIELD_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}


def parse_sale_date(name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding spaces and a valid time. Return null if invalid."""
    is_date_only = (
        f"octet_length(`{name}`) = 10 AND `{name}` >= '1'"
        f" AND {_byte_at(name, 5)} = binary('-') AND {_byte_at(name, 8)} = binary('-')"
        f" AND {_is_digit_at(name, 10)}"
    )
    return F.expr(
        rf"CASE WHEN {is_date_only} OR `{name}` RLIKE r'^ *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})? *\z'"
        f" THEN try_cast(`{name}` AS DATE) END"
    )


def parse_iso_date(name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date with no surrounding characters. Return null if invalid."""
    return F.expr(
        rf"CASE WHEN `{name}` RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast(`{name}` AS DATE) END"
    )


def parse_local_date(name: str, date_format: str) -> Column:
    """Parse a date in ``date_format``, or return null. Anything but ``yyyy``, ``MM`` and ``dd`` is literal."""
    tokens = re.split("(yyyy|MM|dd)", date_format)
    fields = tokens[1::2]
    if sorted(fields) != sorted(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"A date format must hold yyyy, MM and dd once each, not {date_format!r}"
        )
    body = "".join(
        f"({_DATE_FIELD_PATTERNS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    pattern = rf"^ *{body} *\z"
    iso_replacement = "-".join(
        f"${fields.index(field) + 1}" for field in _DATE_FIELD_PATTERNS
    )
    return F.when(
        F.col(name).rlike(pattern),
        F.regexp_replace(name, pattern, iso_replacement).try_cast("date"),
    )


def parse_quantity(name: str) -> Column:
    """Parse a quantity, truncating toward zero. Return 0 for invalid input or a magnitude >= 10^14."""
    # The cast rounds. Breaking up a very long run of nines keeps 2.999... from becoming 3.
    without_carry = rf"regexp_replace(`{name}`, r'((?:9\.?){{19}})9', r'$1\8')"
    return F.expr(f"""coalesce(CASE
            WHEN {_can_cast_directly(name, 5)} THEN bigint(try_cast(`{name}` AS DECIMAL(18,4)))
            WHEN `{name}` RLIKE r'{_CASTABLE_NUMBER_PATTERN}'
                THEN bigint(try_cast({without_carry} AS DECIMAL(38,24)))
        END, 0)""")


def parse_price(name: str) -> Column:
    """Parse a price, rounding half away from zero to 4 places. Return 0 for invalid input or a magnitude >= 10^14."""
    return F.expr(
        f"coalesce(CASE WHEN {_can_cast_directly(name, 7)} OR `{name}` RLIKE r'{_CASTABLE_NUMBER_PATTERN}'"
        f" THEN try_cast(`{name}` AS DECIMAL(18,4)) END, 0)"
    )


def is_below_one(name: str) -> Column:
    """Check whether the string is a number with magnitude below 1, which can legitimately parse to 0."""
    return F.expr(f"""CASE WHEN `{name}` RLIKE r'{_NUMBER_PATTERN}'
            THEN `{name}` NOT RLIKE '^[^eE]*[1-9]' OR {_digits_before_point(name)} <= 0
            ELSE false END""")


def has_fraction(name: str) -> Column:
    """Check whether a valid number has a non-zero fractional part, at any precision."""
    return F.expr(f"""CASE WHEN contains(`{name}`, 'e') OR contains(`{name}`, 'E')
            THEN length(trim(TRAILING '0' FROM {_significant_digits(name)}))
                > greatest({_digits_before_point(name)}, 0)
            ELSE contains(`{name}`, '.') AND `{name}` RLIKE '[.]0*[1-9]' END""")


def parse_name(name: str) -> Column:
    """Return the string unchanged, or null if it is one of ``MISSING_VALUE_TOKENS``."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    max_length = max(map(len, MISSING_VALUE_TOKENS))
    return F.expr(
        f"CASE WHEN octet_length(`{name}`) > {max_length} OR `{name}` NOT IN ({tokens})"
        f" THEN `{name}` END"
    )


def _byte_at(name: str, position: int) -> str:
    return f"substring(binary(`{name}`), {position}, 1)"


def _is_digit_at(name: str, position: int) -> str:
    return f"{_byte_at(name, position)} >= binary('0') AND {_byte_at(name, position)} <= binary('9')"


def _can_cast_directly(name: str, max_length: int) -> str:
    """Build the fast-path predicate: a short ASCII string that starts and ends with a digit.

    For these strings the cast is as strict as the regex. Failed casts are slow, so values with
    decimal commas also fall back to the regex.
    """
    return (
        f"octet_length(`{name}`) <= least(length(`{name}`), {max_length})"
        f" AND `{name}` >= '0' AND `{name}` < ':' AND {_is_digit_at(name, -1)}"
        f" AND NOT contains(`{name}`, ',')"
    )


def _significant_digits(name: str) -> str:
    return rf"regexp_extract(replace(`{name}`, '.', ''), r'^ *[+-]?0*(\d*)')"


def _digits_before_point(name: str) -> str:
    decimals = rf"length(regexp_extract(`{name}`, r'\.(\d*)'))"
    exponent = rf"coalesce(try_cast(regexp_substr(`{name}`, r'(?<=[eE])[+-]?\d+') AS DOUBLE), 0)"
    return f"(length({_significant_digits(name)}) - {decimals} + {exponent})"
