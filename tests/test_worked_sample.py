"""Test metrics for two weeks of one restaurant's sales against hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import HEADER, create_df
from tillfold.operators import advice, menu, posts, weekly
from tillfold.operators.cleaning import clean_sales

# Item name, category, unit price and daily units sold, starting Monday, 9 February 2026.
MENU = [
    (
        "Roasted Chicken",
        "Main Course",
        "8.50",
        "10 12 8 9 14 18 19 12 14 10 11 16 20 22",
    ),
    ("Sarma", "Main Course", "7.00", "5 7 5 6 10 15 16 8 10 6 7 12 18 20"),
    ("Cevapi", "Main Course", "6.50", "12 14 10 11 17 22 24 15 18 12 14 20 25 28"),
    ("Bao Buns", "Fusion", "5.00", "3 4 3 4 7 10 11 5 7 4 6 9 12 14"),
    ("Caesar Salad", "Salad", "4.50", "5 4 3 4 4 5 6 4 3 5 4 3 5 6"),
    ("Shopska Salad", "Salad", "4.00", "6 7 5 6 9 12 13 7 9 6 8 10 14 16"),
    ("Baklava", "Dessert", "3.50", "4 5 4 5 8 10 11 6 8 5 7 9 11 13"),
    ("Turkish Coffee", "Beverage", "1.50", "15 18 14 16 24 30 32 20 25 18 22 28 35 38"),
    ("Rakija", "Beverage", "3.00", "7 9 6 8 12 16 18 10 14 8 11 15 20 22"),
]
# Per item: revenue, units, revenue rank, volume rank, weekend lift, second-week revenue and growth (%).
EXPECTED_ITEM_METRICS = {
    "Roasted Chicken": (1657.50, 195, 1, 3, 1.7026, 892.50, 16.6667),
    "Cevapi": (1573.00, 242, 2, 2, 1.7308, 858.00, 20.0000),
    "Sarma": (1015.00, 145, 3, 5, 2.2697, 567.00, 26.5625),
    "Rakija": (528.00, 176, 4, 4, 1.9000, 300.00, 31.5789),
    "Shopska Salad": (512.00, 128, 5, 6, 1.8836, 280.00, 20.6897),
    "Turkish Coffee": (502.50, 335, 6, 1, 1.6875, 279.00, 24.8322),
    "Bao Buns": (495.00, 99, 7, 8, 2.2596, 285.00, 35.7143),
    "Baklava": (371.00, 106, 8, 7, 1.8443, 206.50, 25.5319),
    "Caesar Salad": (274.50, 61, 9, 9, 1.4103, 135.00, -3.2258),
}


@pytest.fixture(scope="module")
def sample(spark):
    rows = [
        (str(date(2026, 2, 9) + timedelta(offset)), item, category, units, price)
        for item, category, price, daily_units in MENU
        for offset, units in enumerate(daily_units.split())
    ]
    assert len(rows) == 126
    return clean_sales(
        create_df(spark, rows, ",".join(f"{name} string" for name in HEADER.split(",")))
    )


def test_weekly_metrics(sample):
    assert tuple(weekly.weekly_metrics(sample).first()) == (
        3803,
        820,
        pytest.approx(543.2857, abs=1e-4),
        pytest.approx(21.6765, abs=1e-4),
        "Roasted Chicken",
        "Caesar Salad",
        "Bao Buns",
        pytest.approx(35.7143, abs=1e-4),
        date(2026, 2, 16),
        date(2026, 2, 22),
    )


def test_item_metrics(sample):
    result_df = (
        menu.item_performance(sample)
        .join(
            menu.with_weekend_lift(menu.pivot_units_by_weekday(sample)).rows,
            "item_name",
        )
        .join(weekly.compute_item_changes(weekly.filter_two_weeks(sample)), "item_name")
    )
    columns = "total_revenue total_quantity revenue_rank volume_rank ratio current_revenue change_pct".split()
    rows = collect_sorted_rows(result_df, "item_name", *columns)
    assert {
        item: tuple(round(float(value), 4) for value in values)
        for item, *values in rows
    } == EXPECTED_ITEM_METRICS


def test_category_shares(sample):
    shares = collect_sorted_rows(
        menu.compute_category_mix(sample), "position", "revenue_pct"
    )
    assert [share for _, share in shares] == [61.3, 14.9, 11.4, 7.1, 5.4]


def test_recommendations(sample):
    assert [
        row[1:]
        for row in collect_sorted_rows(
            advice.compute_recommendations(sample), "seq", "rule", "item_name"
        )
    ] == [
        ("top", "Roasted Chicken"),
        ("top", "Cevapi"),
        ("top", "Sarma"),
        ("discount", "Bao Buns"),
        ("discount", "Baklava"),
        ("remove", "Caesar Salad"),
        ("weekend", "Bao Buns"),
        ("weekend", "Sarma"),
    ]


def test_featured_items(sample):
    assert collect_sorted_rows(
        posts.select_featured_items(sample), "content_type", "item_name", "sold"
    ) == [
        ("daily_special", "Roasted Chicken", 195),
        ("top_seller", "Turkish Coffee", 335),
        ("weekend_promo", "Turkish Coffee", 135),
    ]
