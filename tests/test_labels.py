import random
from fractions import Fraction

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.made_up import create_df
from tillfold.functions import labels
from tillfold.functions.arithmetic import ratio_sort_key, rounded_ratio
from tillfold.functions.wordings import Wordings


def create_amounts_df(spark, pairs):
    df = create_df(spark, [(str(a), str(b)) for a, b in pairs], "a string, b string")
    return df.select(*(F.col(name).cast("decimal(38,4)") for name in "ab"))


def test_rounded_ratio_rounds_half_to_even_without_double_rounding(spark):
    rng = random.Random(2)
    pairs = [
        (rng.randint(-500, 500), rng.choice([-40, 3, 7, 20, 40, 200]))
        for _ in range(2000)
    ]
    pairs += [(15 * 10**18 - 1, 10**20), (25 * 10**18 + 1, 10**20)]
    rounded_df = create_amounts_df(spark, pairs).select(
        "*", rounded_ratio(F.col("a"), F.col("b"), 1)
    )
    for a, b, value in rounded_df.collect():
        assert Fraction(value) == round(Fraction(a) / Fraction(b), 1)


def test_ratio_sort_key_ties_equal_ratios_and_orders_close_ones(spark):
    pairs = [
        ("9.3", "6.2"),
        ("3", "2"),
        ("0.0003", "0.0002"),
        ("3000000000000.0001", "2000000000000"),
    ]
    keys = [
        key
        for [key] in create_amounts_df(spark, pairs)
        .select(ratio_sort_key(F.col("a"), F.col("b")))
        .collect()
    ]
    assert keys[0] == keys[1] == keys[2] < keys[3]


def test_format_growth_preserves_sign_of_unrounded_value(spark):
    pairs = [
        (9999, 10000),
        (100, 100),
        (5, 0),
        (5, -1),
        ("100.25", 100),
        (2500, 2),
        (10**31, "0.0001"),
    ]
    rows = (
        create_amounts_df(spark, pairs)
        .select(labels.format_growth(F.col("a"), F.col("b"), 1))
        .collect()
    )
    *typical_labels, extreme_label = (text for [text] in rows)
    assert typical_labels == ["-0.0%", "+0.0%", "+0.0%", "+0.0%", "+0.2%", "+124900.0%"]
    assert extreme_label.startswith("+") and len(extreme_label) > 35


def test_formats_amounts_padding_hashtags_and_periods(spark):
    [row] = (
        create_amounts_df(spark, [("-1234.125", "2.675")])
        .select(
            labels.format_number("a", 2, commas=True),
            labels.align_right(labels.format_number("a", 2), 4),
            labels.align_right(labels.format_number("b", 2), 6),
            labels.align_left(F.lit("🍕č"), 4, "."),
            labels.to_hashtag(F.lit(" Fish & chips XL")),
            labels.format_period(F.expr("date(NULL)"), F.expr("DATE '2025-03-09'")),
        )
        .collect()
    )
    assert row == (
        "-1,234.12",
        "-1234.12",
        "  2.68",
        "🍕č..",
        "Fish&chips XL",
        "? - Mar 09, 2025",
    )


def test_translations_fall_back_and_substitute_placeholders_once(spark):
    wordings = Wordings(
        {
            ("post", "en"): "{item}, {item}: {note} {sold} {other}",
            ("title", "en"): "Week",
            ("title", "sr"): "",
        }
    )
    placeholders = {
        "item": F.lit("{note} %s $1"),
        "note": F.lit("\\{item}"),
        "sold": F.expr("string(NULL)"),
    }
    texts_df = create_df(spark, [("en",), ("sr",)], "lang string").select(
        "lang",
        wordings.text("title").alias("title"),
        wordings.text("absent").alias("absent"),
        wordings.text("post", **placeholders).alias("post"),
    )
    post = "{note} %s $1, {note} %s $1: \\{item} {sold} {other}"
    assert collect_sorted_rows(texts_df) == [
        ("en", "Week", "absent", post),
        ("sr", "", "absent", post),
    ]
