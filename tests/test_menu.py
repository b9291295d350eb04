import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import create_sales_df
from tillfold.operators import menu
from tillfold.operators.advice import Thresholds, compute_recommendations

TUESDAY, SATURDAY = 1, 5


def collect_recommendations(sales_df, **thresholds):
    recommendations_df = compute_recommendations(
        sales_df, thresholds=Thresholds(**thresholds)
    )
    return [
        row[1:]
        for row in collect_sorted_rows(recommendations_df, "seq", "item_name", "rule")
    ]


def test_tied_items_share_average_rank(spark):
    sales_df = create_sales_df(
        spark,
        *((0, name, 1, price) for name, price in zip("ABCDEF", (9, 9, 9, 5, 5, 1)))
    )
    assert collect_sorted_rows(
        menu.item_performance(sales_df),
        "item_name",
        "position",
        "revenue_rank",
        "volume_rank",
    ) == [
        ("A", 1, 2, 3),
        ("B", 2, 2, 3),
        ("C", 3, 2, 3),
        ("D", 4, 4, 3),
        ("E", 5, 4, 3),
        ("F", 6, 6, 3),
    ]


def test_avg_price_is_unweighted_and_any_row_counts_toward_days_sold(spark):
    sales_df = create_sales_df(
        spark,
        (0, "A", 100, 4),
        (0, "A", 1, 2),
        (64, "A", 0, 6),
        (-30000, "A", 1, "free"),
    )
    assert collect_sorted_rows(
        menu.item_performance(sales_df), "avg_price", "days_sold"
    ) == [(3.0, 3)]


@pytest.mark.parametrize("second, shares", [(15, [6.2, 93.8]), (-1, [0.0, 0.0])])
def test_category_shares(spark, second, shares):
    sales_df = create_sales_df(
        spark, (0, "A", 1, 1, "X"), (0, None, second, 1, "Y"), (0, "B", 9, 9, "NA")
    )
    assert collect_sorted_rows(
        menu.compute_category_mix(sales_df), "category", "revenue_pct", "item_count"
    ) == [
        ("X", shares[0], 1),
        ("Y", shares[1], 0),
    ]


def test_weekend_lift_averages_only_weekdays_when_store_was_open(spark):
    sales_df = create_sales_df(
        spark,
        (TUESDAY, "A", 4, 1),
        (SATURDAY, "A", 8, 1),
        (SATURDAY, "B", 3, 1),
        (TUESDAY, "C", -1, 1),
        (SATURDAY, "C", -3, 1),
        (0, None, 5, 1),
    )
    lift_df = menu.with_weekend_lift(menu.pivot_units_by_weekday(sales_df)).rows
    assert collect_sorted_rows(
        lift_df, "item_name", "monday", "tuesday", "saturday", "ratio"
    ) == [
        ("A", None, 4, 8, 2.0),
        ("B", None, 0, 3, 3.0),
        ("C", None, -1, -3, 3.0),
    ]
    assert collect_recommendations(sales_df) == [
        ("A", "top"),
        ("C", "remove"),
        ("B", "weekend"),
        ("C", "weekend"),
    ]


def test_single_item_is_in_both_top_and_bottom_tiers(spark):
    assert collect_recommendations(create_sales_df(spark, (0, "A", 5, 1))) == [
        ("A", "top"),
        ("A", "discount"),
    ]


@pytest.mark.parametrize("units, rule", [(5, "discount"), (4, "remove")])
def test_removal_requires_units_strictly_below_half_the_median(spark, units, rule):
    sales_df = create_sales_df(
        spark, (0, "A", 20, 1), (0, "B", 10, 1), (0, "C", units, 1)
    )
    assert collect_recommendations(sales_df) == [("A", "top"), ("C", rule)]


def test_thresholds_are_configurable(spark):
    sales_df = create_sales_df(
        spark,
        (0, "A", 20, 1),
        (SATURDAY, "A", 24, 1),
        (0, "B", 12, 1),
        (0, "C", 8, 1),
        (0, "D", 7, 1),
    )
    assert collect_recommendations(
        sales_df, tier_share=0.5, median_factor=0.8, weekend_threshold=1.1
    ) == [
        ("A", "top"),
        ("B", "top"),
        ("C", "discount"),
        ("D", "remove"),
        ("A", "weekend"),
    ]
    with pytest.raises(ValueError, match="tier_share"):
        Thresholds(tier_share=2)
