"""Boundary tests for the price, history and chain analyses, using hand-calculated expected values."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.comparing import collect_sorted_rows
from tests.made_up import date_at_offset, create_df, create_sales_df, till_rows
from tillfold.models import demand
from tillfold.operators import advice, chain, history, posts, prices, weekly
from tillfold.operators.cleaning import clean_sales
from tillfold.operators.margins import compute_category_margins
from tillfold.operators.requests import route_requests
from tillfold.sources.tables import SCHEMAS, UNIT_COSTS_SCHEMA


def create_multi_store_sales_df(spark, *lines_per_store):
    """Create a cleaned sales DataFrame from one list of sales lines per store, numbering stores from 1."""
    rows = [
        row
        for store_id, lines in enumerate(lines_per_store, 1)
        for row in till_rows(*lines, store=store_id)
    ]
    return clean_sales(create_df(spark, rows, SCHEMAS["till_rows"]))


@pytest.fixture(scope="module")
def outlets(spark):
    return create_df(
        spark,
        [(store_id, None, "North", "en") for store_id in (1, 2, 3)],
        SCHEMAS["outlets"],
    )


def test_price_history_uses_top_volume_price_and_breaks_ties_by_higher_price(spark):
    lines = [
        (0, "Pie", 3, 5),
        (0, "Pie", 2, 9),
        (1, "Pie", 1, 5),
        (4, "Pie", 2, 5),
        (4, "Pie", 2, 6),
    ]
    assert collect_sorted_rows(
        prices.build_price_history(create_sales_df(spark, *lines, (5, "Pie", -1, 7)))
    ) == [
        ("Pie", date_at_offset(0), date_at_offset(1), date_at_offset(4), 5, None, 2, 6),
        ("Pie", date_at_offset(4), date_at_offset(4), None, 6, 5, 1, 4),
    ]


def test_discount_requires_ten_percent_cut_and_three_days_at_each_price(spark):
    price_cuts = [("Exact", 9, 3), ("Slight", 9.0001, 3), ("Brief", 5, 2)]
    lines = [(n, item, 2, 10) for item, *_ in price_cuts for n in range(3)]
    lines += [
        (3 + n, item, 4 + n, price)
        for item, price, days in price_cuts
        for n in range(days)
    ]
    result_df = prices.compute_discount_effects(create_sales_df(spark, *lines))
    assert collect_sorted_rows(result_df) == [
        ("Exact", date_at_offset(3), 10, 9, 2, 5, 20, 45)
    ]


def test_price_volume_bridge_decomposes_revenue_change(spark):
    previous_week = [(0, "Pie", 10, 2), (0, "Lost", 1, 7)]
    current_week = [(7, "Pie", 12, 3), (7, "New", 1, 5), (7, None, 1, 1)]
    bridge_df = prices.compute_price_volume_bridge(
        weekly.filter_two_weeks(create_sales_df(spark, *previous_week, *current_week))
    )
    assert collect_sorted_rows(bridge_df) == [(15, 4, 12, 5, -7, 1)]


def test_price_outlier_differs_from_median_by_more_than_factor_of_three(spark):
    sales_df = create_sales_df(
        spark, *((0, "Pie", 1, price) for price in (0, 1.9999, 2, 5, 7, 18, 18.0001))
    )
    assert collect_sorted_rows(
        prices.price_outliers(sales_df), "unit_price", "median_price", "direction"
    ) == [(Decimal("1.9999"), 6, "low"), (Decimal("18.0001"), 6, "high")]


def test_price_quantiles_use_nearest_rank(spark):
    sales_df = create_sales_df(spark, *((0, "Pie", 1, price) for price in range(11)))
    assert collect_sorted_rows(prices.compute_price_quantiles(sales_df)) == [
        ("Pie", 10, 1, 1, 5, 9, 10)
    ]


def test_top_volume_item_requires_at_least_one_percent_of_units(spark, outlets):
    sales_df = create_sales_df(
        spark,
        (0, "Pie", 197, 1),
        (0, "Tea", 2, 1),
        (0, "Bun", 1, 1),
        (1, "Pie", -50, 1),
    )
    result_df = chain.find_top_volume_items(sales_df, outlets)
    assert collect_sorted_rows(result_df.drop("sales_area")) == [
        ("Pie", 197, 200),
        ("Tea", 2, 200),
    ]


def test_elasticity_keeps_prices_up_to_three_times_the_median(spark):
    lines = [
        (0, "Pie", 9, 1),
        (1, "Pie", 9, 1),
        (2, "Pie", 9, 1),
        (3, "Pie", 1, 3),
        (4, "Pie", 50, 3.0001),
    ]
    assert collect_sorted_rows(
        demand.price_elasticity(create_sales_df(spark, *lines, (0, "Tea", 1, 1)))
    ) == [("Pie", 4, approx(-2)), ("Tea", 1, None)]


def test_trend_requires_fourteen_trading_days_and_zero_fills_days_without_sales(spark):
    rising_lines = [(n, "Pie", 2 * n, 1) for n in range(14)]
    result_df = demand.item_trends(
        create_multi_store_sales_df(
            spark, [*rising_lines, (13, "Tea", 35, 1)], rising_lines[1:]
        )
    )
    assert collect_sorted_rows(result_df) == [
        (1, "Pie", 14, 13, 2),
        (1, "Tea", 14, 2.5, 1),
    ]


def test_anomaly_deviates_over_fifty_percent_from_median_of_three_matching_weekdays(
    spark,
):
    lines = [
        (7 * week + weekday, "Pie", 1, amount)
        for weekday, latest_amount in enumerate([150, 150.01, 50, 49.99])
        for week, amount in enumerate([90, 100, 900, latest_amount])
    ]
    result_df = history.detect_revenue_anomalies(create_sales_df(spark, *lines))
    assert collect_sorted_rows(result_df.drop("revenue")) == [
        (date_at_offset(22), 100, 3, "high"),
        (date_at_offset(24), 100, 3, "low"),
    ]


def test_gaps_count_only_usual_trading_weekdays_as_unexpected(spark):
    sales_df = create_multi_store_sales_df(
        spark, [(n, "Pie", 1, 1) for n in (0, 1, 14)], [(15, "Pie", 1, 1)]
    )
    assert collect_sorted_rows(history.trading_gaps(sales_df, ["store_id"])) == [
        (1, date_at_offset(2), date_at_offset(13), 12, 2, False),
        (1, date_at_offset(15), date_at_offset(15), 1, 1, True),
    ]


def test_menu_turnover(spark):
    menus = {0: "AB", 7: "BC", 14: "AB", 28: "B"}
    sales_df = create_sales_df(
        spark,
        *((offset, item, 1, 1) for offset, items in menus.items() for item in items)
    )
    assert collect_sorted_rows(history.compute_menu_turnover(sales_df)) == [
        (date_at_offset(0), 2, 2, 0, 0, 0),
        (date_at_offset(7), 2, 1, 1, 0, 1),
        (date_at_offset(14), 2, 0, 1, 1, 1),
        (date_at_offset(28), 1, 0, 0, 1, 0),
    ]


def test_item_is_inactive_when_no_sale_probability_is_below_one_percent(spark):
    lines = [(n, "Nine", 1, 1) for n in range(9)] + [
        (n, "Eight", 1, 1) for n in range(1, 9)
    ]
    sales_df = create_sales_df(spark, *lines, (9, "Tea", 1, 1), (20, "Tea", 1, 1))
    assert collect_sorted_rows(history.detect_inactive_items(sales_df)) == [
        ("Nine", date_at_offset(8), 9, 9, 2, approx(1 / 121))
    ]


def test_export_is_late_from_six_am_next_day(spark):
    cutoff = datetime(2025, 3, 4, 6)
    export_times = [cutoff - timedelta(microseconds=1), cutoff]
    base_rows = till_rows((0, "Pie", 1, 4), (0, "Tea", 1, 5))
    rows = [
        row[:4] + (exported_at,) + row[5:]
        for row, exported_at in zip(base_rows, export_times)
    ]
    sales_df = clean_sales(create_df(spark, rows, SCHEMAS["till_rows"]))
    assert collect_sorted_rows(history.find_late_restatements(sales_df)) == [
        (date_at_offset(0), 1, 4, 9, "Pie", "Tea")
    ]


def test_top_seller_streak_ends_at_week_without_sales(spark):
    lines = [
        (0, "Pie", 1, 5),
        (7, "Pie", 1, 3),
        (7, "Tea", 1, 3),
        (21, "Pie", 1, 1),
        (28, "Tea", 1, 2),
    ]
    assert collect_sorted_rows(
        history.find_top_seller_streaks(create_sales_df(spark, *lines))
    ) == [
        (date_at_offset(0), date_at_offset(7), "Pie", 2, 8),
        (date_at_offset(21), date_at_offset(21), "Pie", 1, 1),
        (date_at_offset(28), date_at_offset(28), "Tea", 1, 2),
    ]


def test_rolling_week_uses_seven_day_window(spark):
    sales_df = create_sales_df(
        spark,
        (0, "Pie", 1, 10),
        (6, "Pie", 2, 10),
        (7, "Pie", 4, 10),
        (14, "Pie", 3, 10),
    )
    assert collect_sorted_rows(weekly.compute_rolling_weeks(sales_df)) == [
        (date_at_offset(0), 10, 10, 1, 0, 10, 0),
        (date_at_offset(6), 20, 30, 3, 0, 15, 0),
        (date_at_offset(7), 40, 60, 6, 10, 30, 500),
        (date_at_offset(14), 30, 30, 3, 60, 30, -50),
    ]


def test_rollup_aggregates_stores_to_area_and_chain_levels(spark, outlets):
    lines_per_store = (
        [(0, "Pie", 1, 10), (7, "Pie", 3, 5)],
        [(0, "Tea", 1, 10)],
        [],
        [(7, "Pie", 1, 5)],
    )
    assert collect_sorted_rows(
        chain.compute_area_rollup(
            create_multi_store_sales_df(spark, *lines_per_store), outlets
        ).filter("level != 'store'")
    ) == [
        ("area", None, None, 5, 0, 0, 1, 1, 1),
        ("area", "North", None, 15, 20, -25, 3, 1, 1),
        ("chain", None, None, 20, 20, 0, 4, 2, 1),
    ]


def test_tied_stores_get_average_rank(spark, outlets):
    sales_df = create_multi_store_sales_df(
        spark, *([(0, "Pie", 1, amount)] for amount in (40, 10, 10, 10))
    )
    assert collect_sorted_rows(
        chain.store_league(sales_df, outlets).drop("sales_area", "revenue")
    ) == [(1, 1, 1, 10, 4), (2, 2, 3, 10, 1), (3, 2, 3, 10, 1), (4, 1, 3, 10, 1)]


def test_item_share_is_compared_to_other_stores_selling_the_item(spark):
    sales_df = create_multi_store_sales_df(
        spark,
        [(0, "Pie", 1, 1), (0, "Tea", 1, 3)],
        [(0, "Pie", 1, 6), (0, "Bun", -1, 2)],
    )
    assert collect_sorted_rows(chain.compare_item_mix_to_peers(sales_df)) == [
        (1, "Pie", 1, 0.25, 1, 1, 0.25),
        (1, "Tea", 3, 0.75, 0, None, None),
        (2, "Pie", 6, 1, 1, 0.25, 4),
    ]


@pytest.mark.parametrize(
    ("amounts", "classes"), [((80, 15, 5), "ABC"), ((79.99, 15, 5.01), "AAB")]
)
def test_abc_classes_change_at_eighty_and_ninety_five_percent_cumulative_share(
    spark, amounts, classes
):
    sales_df = create_sales_df(
        spark, *((0, item, 1, amount) for item, amount in zip("XYZ", amounts))
    )
    assert collect_sorted_rows(
        chain.assign_abc_classes(sales_df), "item_name", "abc_class"
    ) == list(zip("XYZ", classes))


def test_category_conflict_is_resolved_by_row_count_then_name(spark):
    sales_df = create_sales_df(
        spark, *((n, "Pie", 1 + n, 2, "Mains" if n < 2 else "Sweets") for n in range(4))
    )
    result_df = chain.find_category_conflicts(sales_df)
    assert collect_sorted_rows(result_df) == [
        (1, "Pie", "Sweets", "Mains", 0.5, 2, 14, date_at_offset(2), date_at_offset(3))
    ]


def test_consensus_requires_strict_majority_of_stores(spark):
    lines_per_store = (
        [(0, item, units, 1) for item, units in zip(ranking, (9, 6, 1))]
        for ranking in ("ABC", "BAC")
    )
    result_df = advice.compute_consensus(
        create_multi_store_sales_df(spark, *lines_per_store)
    )
    assert collect_sorted_rows(
        result_df, "item_name", "top_stores", "remove_stores", "verdict"
    ) == [("A", 1, 0, "keep"), ("B", 1, 0, "keep"), ("C", 0, 2, "remove")]


def test_recommendation_changes_compare_twenty_eight_day_periods(spark):
    previous_units = zip("ABC", (9, 6, 3))
    current_units = zip("ABD", (9, 6, 2))
    lines = [(27, item, units, 1) for item, units in previous_units] + [
        (28, item, units, 1) for item, units in current_units
    ]
    assert collect_sorted_rows(
        advice.find_recommendation_changes(
            create_sales_df(spark, *lines, (55, "A", 1, 1), (-1, "E", 99, 1))
        )
    ) == [("C", "discount", "absent", 3, 0), ("D", "absent", "remove", 0, 2)]


def test_undescribed_items(spark):
    sales_df = create_multi_store_sales_df(
        spark,
        [(0, "Pie", 1, 5), (0, "Tea", 1, 2)],
        [(0, "Tea", 1, 3), (0, "Bun", 1, 9)],
    )
    descriptions_df = create_df(
        spark, [("Tea", ""), ("Bun", "Soft")], SCHEMAS["dish_descriptions"]
    )
    assert collect_sorted_rows(
        posts.find_undescribed_items(sales_df, descriptions_df)
    ) == [("Pie", "unlisted", 1, 5, 1), ("Tea", "blank", 2, 5, 0)]


def test_requested_report_requires_sale_within_seven_day_window(spark):
    cases = [
        ("report", None, str(date_at_offset(6)), "accepted", ["weekly_report"]),
        ("report", "sr", str(date_at_offset(7)), "accepted", []),
        ("report", "en", "", "accepted", ["weekly_report"]),
        ("menu", "en", None, "accepted", ["menu_analysis"]),
        ("menu", "en", str(date_at_offset(6)), "rejected", []),
        ("report", "de", None, "rejected", []),
        (None, None, None, "help", []),
    ]
    rows = [
        (request_id, 1, datetime(2025, 4, 1), *case[:3])
        for request_id, case in enumerate(cases)
    ]
    routed_df = route_requests(
        create_df(spark, rows, SCHEMAS["run_requests"]),
        create_sales_df(spark, (0, "Pie", 1, 1)),
    )
    expected = [(request_id, *case[3:]) for request_id, case in enumerate(cases)]
    assert collect_sorted_rows(routed_df, "request_id", "status", "outputs") == expected


def test_margins_use_unit_cost_effective_on_sale_date(spark):
    costs = [
        ("Pie", date_at_offset(1), Decimal(1)),
        ("Pie", date_at_offset(5), Decimal(2)),
        ("Pie", date_at_offset(5), Decimal(3)),
    ]
    lines = [
        (0, "Pie", 1, 10),
        (1, "Pie", 2, 10),
        (4, "Pie", -1, 10),
        (5, "Pie", 1, 10),
        (5, None, 1, 7),
    ]
    sales_df = create_sales_df(spark, *lines, (5, "Tea", 1, 2, "Drinks"))
    assert collect_sorted_rows(
        compute_category_margins(
            sales_df, spark.createDataFrame(costs, UNIT_COSTS_SCHEMA)
        )
    ) == [("Drinks", 2, 0, 1, 0, 0, None), ("Mains", 37, 20, 2, 4, 16, 80)]
