"""Recommend items to promote, discount or remove."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.operators.groups import Groups
from tillfold.operators.menu import (
    compute_item_totals,
    with_open_days_filled,
    with_revenue_order,
    with_weekend_lift,
)
from tillfold.operators.periods import filter_latest_days

RULES = ("top", "discount", "remove", "weekend")
ACTIONS = ("promote", "discount", "remove")
ADVICE_COLUMNS = (
    "seq",
    "item_name",
    "rule",
    "action",
    "total_revenue",
    "total_quantity",
    "median_quantity",
    "ratio",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the recommendation rules. Each is applied as an exact fraction.

    Attributes:
        tier_share: Fraction of menu items, ranked by revenue, in each of the top and bottom tiers.
        median_factor: Bottom-tier items selling less than this multiple of the median units are
            removed rather than discounted.
        weekend_threshold: Items with a weekend lift above this value are promoted for weekends.
    """

    tier_share: float = 1 / 3
    median_factor: float = 0.5
    weekend_threshold: float = 2.0

    def __post_init__(self) -> None:
        if not 0 <= self.tier_share <= 1:
            raise ValueError(
                f"tier_share must lie between 0 and 1, not {self.tier_share}"
            )


def with_tiers(items: Groups, thresholds: Thresholds = Thresholds()) -> Groups:
    """Add ``tier_size``, ``is_top`` and ``bottom_rule`` (remove, discount or null)."""
    share = _to_fraction(thresholds.tier_share)
    factor = _to_fraction(thresholds.median_factor)
    tier_size = f"greatest(1, menu_size * {share.numerator} div {share.denominator})"
    is_low_volume = f"total_quantity * {2 * factor.denominator}BD < twice_median * {factor.numerator}"
    return (
        with_revenue_order(items)
        .with_position("by_units", ["total_quantity", "item_name"])
        .with_twice_median(
            "twice_median", "total_quantity", position="by_units", size="menu_size"
        )
        .with_columns(
            tier_size=F.expr(tier_size),
            median_quantity=F.expr("double(twice_median) / 2"),
            is_top=F.expr(f"position <= {tier_size}"),
            bottom_rule=F.expr(
                f"CASE WHEN position > menu_size - {tier_size}"
                f" THEN if({is_low_volume}, 'remove', 'discount') END"
            ),
        )
    )


def assess_items(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = Thresholds()
) -> Groups:
    """Compute each item's totals, weekday units, tier, weekend lift and ``is_weekend_hit``."""
    lift_threshold = _to_fraction(thresholds.weekend_threshold)
    exceeds_threshold = f"coalesce(lift_above * {lift_threshold.denominator} > lift_below * {lift_threshold.numerator}, false)"
    items = Groups.of(compute_item_totals(sales, by, weekdays=True), by)
    items_with_lift = with_weekend_lift(with_open_days_filled(items))
    return with_tiers(
        items_with_lift.with_columns(is_weekend_hit=F.expr(exceeds_threshold)),
        thresholds,
    )


def build_recommendations(assessed_items: Groups, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``assess_items`` output to one row per item and matching rule, with its exact lift.

    ``seq`` orders the top tier first, then the bottom tier, then the weekend hits by name.
    """
    numbered_items = assessed_items.with_running_totals(
        ["item_name"], hit_no=F.expr("int(is_weekend_hit)")
    )
    matched_rules = F.expr("""stack(3,
            if(is_top, 'top', NULL), position,
            bottom_rule, 2 * tier_size - (menu_size - position),
            if(is_weekend_hit, 'weekend', NULL), 2 * tier_size + hit_no
        ) AS (rule, seq)""")
    return (
        numbered_items.select("*", matched_rules)
        .filter("rule IS NOT NULL")
        .select(
            *by,
            F.expr("int(seq) AS seq"),
            "item_name",
            "rule",
            F.expr("if(rule IN ('top', 'weekend'), 'promote', rule) AS action"),
            "total_revenue",
            "total_quantity",
            "median_quantity",
            *(
                F.expr(f"if(rule = 'weekend', {col_name}, NULL) AS {col_name}")
                for col_name in ("ratio", "lift_above", "lift_below")
            ),
        )
    )


def compute_recommendations(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Recommend promoting the top tier and weekend hits, and discounting or removing the bottom tier."""
    return build_recommendations(assess_items(sales, by, thresholds), by).select(
        *by, *ADVICE_COLUMNS
    )


def compute_consensus(
    sales: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """For each item, count the stores matching each rule and derive the majority recommendation."""
    votes = (
        assess_items(sales, ["store_id"], thresholds)
        .rows.groupBy("item_name")
        .agg(
            F.expr("count(*) AS store_count"),
            F.expr("count_if(is_top) AS top_stores"),
            F.expr("count_if(bottom_rule = 'discount') AS discount_stores"),
            F.expr("count_if(bottom_rule = 'remove') AS remove_stores"),
            F.expr("count_if(is_weekend_hit) AS weekend_stores"),
        )
    )
    majority_action = """CASE
        WHEN 2 * top_stores > store_count THEN 'promote'
        WHEN 2 * remove_stores > store_count THEN 'remove'
        WHEN 2 * (discount_stores + remove_stores) > store_count THEN 'discount'
        ELSE 'keep' END"""
    return votes.withColumn("verdict", F.expr(majority_action))


def find_recommendation_changes(
    sales: DataFrame,
    by: Sequence[str] = (),
    days: int = 28,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return items whose tier recommendation for the last ``days`` days differs from the prior period."""
    keys = [*by, "is_current"]
    period_sales = filter_latest_days(sales, 2 * days, by).withColumn(
        "is_current", F.col("days_back") < days
    )
    recommendations = with_tiers(
        Groups.of(compute_item_totals(period_sales, keys), keys), thresholds
    ).with_columns(
        advice=F.expr("if(is_top, 'promote', coalesce(bottom_rule, 'keep'))")
    )
    previous_filter = "FILTER (WHERE NOT is_current)"
    current_filter = "FILTER (WHERE is_current)"
    comparison = recommendations.rows.groupBy(*by, "item_name").agg(
        F.expr(f"coalesce(max(advice) {previous_filter}, 'absent') AS previous_advice"),
        F.expr(f"coalesce(max(advice) {current_filter}, 'absent') AS current_advice"),
        F.expr(
            f"coalesce(max(total_revenue) {previous_filter}, 0) AS previous_revenue"
        ),
        F.expr(f"coalesce(max(total_revenue) {current_filter}, 0) AS current_revenue"),
    )
    return comparison.filter("previous_advice != current_advice")


def _to_fraction(number: float) -> Fraction:
    return Fraction(number).limit_denominator(10**6)
