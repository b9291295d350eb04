"""Tests for parsing dirty strings into typed values. All malformed inputs are synthetic."""

import random
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.made_up import create_df
from tillfold.functions import parsing
from tillfold.operators.audits import get_dropped_rows, recover_dates
from tillfold.operators.cleaning import clean_sales, filter_valid_dates, parse_raw_rows
from tillfold.operators.digest import preaggregate_sales
from tillfold.operators.menu import compute_item_totals
from tillfold.sources.tables import read_table


def apply_parsers(spark, texts, *parsers):
    df = create_df(spark, [(text,) for text in texts], "text string")
    parsed_rows = df.select("text", *(parse("text") for parse in parsers)).collect()
    return {
        text: results[0] if len(results) == 1 else tuple(results)
        for text, *results in parsed_rows
    }


def reference_parse_number(text):
    """Return (quantity, price, is_below_one, has_fraction) using exact rational arithmetic."""
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" "), re.ASCII
    ):
        return 0, 0, False, None
    value = Fraction(Decimal(text))
    unscaled_price = int(abs(value) * 10_000 + Fraction(1, 2))
    price = (
        Decimal(unscaled_price if value > 0 else -unscaled_price).scaleb(-4)
        if unscaled_price < 10**18
        else 0
    )
    return (
        int(value) if abs(value) < 10**14 else 0,
        price,
        abs(value) < 1,
        value.denominator > 1,
    )


def test_numeric_parsers_match_rational_arithmetic(spark):
    rng = random.Random(1)

    def random_digits():
        return "".join(
            rng.choices(
                rng.choice(["0123456789", "09", "9", "045"]), k=rng.randrange(30)
            )
        )

    texts = {
        rng.choice(["", "-", "+", " "])
        + random_digits()
        + rng.choice(["", ".", "."])
        + random_digits()
        + rng.choice(
            ["", "", " ", f"e{rng.randint(-50, 50)}", f"E+0{rng.randrange(20)}"]
        )
        for _ in range(5000)
    }
    texts |= {
        "".join(rng.choices("0199..eE+- d,\t\x7f٣", k=rng.randrange(8)))
        for _ in range(20_000)
    }
    texts |= {
        "99999999999999",
        "100000000000000",
        "99999999999999.99995",
        "-0.00005",
        "2." + "9" * 60,
        "5\n",
        "\t5",
        "５",
        "٣",
        "0x10",
        "1_0",
        "NaN",
        "Infinity",
        "0e999",
        "000000000000000007",
    }
    parsers = (
        parsing.parse_quantity,
        parsing.parse_price,
        parsing.is_below_one,
        parsing.has_fraction,
    )
    parsed = apply_parsers(spark, texts, *parsers)

    for text in texts:
        *expected, has_fraction = reference_parse_number(text)
        assert list(parsed[text][:3]) == expected, text
        assert has_fraction is None or parsed[text][3] == has_fraction, text


def test_extreme_exponents_parse_as_zero(spark):
    texts = ["1e-999999999", "1e999999999", "0e" + "9" * 400, "1e-" + "9" * 400]
    parsed = apply_parsers(
        spark, texts, parsing.parse_quantity, parsing.parse_price, parsing.is_below_one
    )
    assert list(parsed.values()) == [
        (0, 0, True),
        (0, 0, False),
        (0, 0, True),
        (0, 0, True),
    ]


def test_large_exponent_is_parsed_when_offset_by_mantissa(spark):
    texts = [f"0.{'0' * 10_000}25e10001", f"25{'0' * 10_000}e-10001"]
    parsed = apply_parsers(spark, texts, parsing.parse_quantity, parsing.parse_price)
    assert list(parsed.values()) == [(2, Decimal("2.5"))] * 2


def test_only_complete_valid_dates_are_accepted(spark):
    valid = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    ]
    invalid = [
        "2025-02-29",
        "2024-2-29",
        "2024-02",
        "2024",
        "0000-01-01",
        "2024-02-29T",
        "2024-02-29\n",
        "2024-02-29 24:00:00",
        "2024-02-29 12:00",
        "2024-02-29 12:00:60",
        "2024-02-29 12:00:00.5",
        "\t2024-02-29",
        "+2024-02-29",
        "29.02.2024",
        "２０２４-02-29",
        "today",
        "",
        None,
    ]
    parsed = apply_parsers(spark, valid + invalid, parsing.parse_sale_date)
    assert parsed == dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)


def test_fuzzed_dates_match_python_reference(spark):
    rng, texts = random.Random(1), set()
    for _ in range(20_000):
        chars = list("2024-11-11")
        for index in rng.sample(range(10), rng.randint(1, 3)):
            chars[index] = rng.choice("01-+ T\t\x7f")
        texts.add("".join(chars))

    def parse_iso_date(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )

    assert apply_parsers(spark, texts, parsing.parse_sale_date) == {
        text: parse_iso_date(text) for text in texts
    }


def test_only_exact_missing_value_tokens_become_null(spark):
    valid_names = [" NA", "na", "none", " ", "Nan", "#N/A N/A "]
    parsed = apply_parsers(
        spark, [*valid_names, *parsing.MISSING_VALUE_TOKENS], parsing.parse_name
    )
    assert {text for text, name in parsed.items() if name == text} == set(valid_names)


def test_missing_columns_are_added_and_extra_columns_are_preserved(spark):
    raw_df = create_df(
        spark,
        [("2025-03-03", 4, "stale", "x")],
        "date string, quantity bigint, revenue string, a.b string",
    )
    assert clean_sales(raw_df).first().asDict() == {
        "sale_date": date(2025, 3, 3),
        "quantity": 4,
        "a.b": "x",
        "item_name": None,
        "category": None,
        "unit_price": 0,
        "revenue": 0,
    }
    assert clean_sales(raw_df.drop("date")).count() == 0


def test_non_string_columns_follow_the_same_parsing_rules(spark):
    rows = [(datetime(2025, 3, 3, 23, 30), -2.9, 1.00005)]
    raw_df = spark.createDataFrame(
        rows, "date timestamp_ntz, quantity double, unit_price double"
    )
    assert collect_sorted_rows(
        clean_sales(raw_df), "sale_date", "quantity", "revenue"
    ) == [(date(2025, 3, 3), -2, Decimal("-2.0002"))]


def test_clean_sales_is_idempotent(spark, awkward_dir):
    sales_df = clean_sales(read_table(spark, awkward_dir, "till_rows"))
    assert_tables_equal(clean_sales(sales_df), sales_df)


def test_preaggregated_totals_match_row_level_totals(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "till_rows")
    group_cols = ["store_id"]
    preaggregated_df = filter_valid_dates(
        preaggregate_sales(parse_raw_rows(raw_df), group_cols)
    )
    assert_tables_equal(
        compute_item_totals(preaggregated_df, group_cols, True),
        compute_item_totals(clean_sales(raw_df), group_cols, True),
    )


def test_dropped_rows_preserve_raw_values(spark):
    rows = [("2025-03-03", "NA", "1"), (" 3.3.25", "NA", "1,5"), (None, "", None)]
    raw_df = create_df(
        spark, rows, "sale_date string, item_name string, quantity string"
    )
    assert collect_sorted_rows(get_dropped_rows(raw_df)) == [rows[2], rows[1]]


def test_date_formats_are_tried_in_the_given_order(spark):
    texts = ["03/04/2025", " 13/04/2025 ", "3/4/2025", "31/31/2025"]
    raw_df = create_df(spark, [(text,) for text in texts], "sale_date string")
    recovered_df = recover_dates(raw_df, ["MM/dd/yyyy", "dd/MM/yyyy"])
    assert collect_sorted_rows(
        recovered_df, "raw_date", "matched_format", "sale_date"
    ) == [
        (" 13/04/2025 ", "dd/MM/yyyy", date(2025, 4, 13)),
        ("03/04/2025", "MM/dd/yyyy", date(2025, 3, 4)),
        ("3/4/2025", None, None),
        ("31/31/2025", None, None),
    ]
    with pytest.raises(ValueError, match="once each"):
        recover_dates(raw_df, ["dd.MM.yy"])
