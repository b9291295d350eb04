"""Item and category sales metrics, overall and by day of the week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import safe_divide, rounded_ratio, sums
from tillfold.functions.dates import (
    WEEKDAYS,
    WEEKEND,
    WORKDAYS,
    day_bitmap_agg,
    day_bitmap_bucket,
)
from tillfold.functions.wordings import Wordings
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.digest import with_weekday_amounts
from tillfold.operators.groups import Groups
from tillfold.operators.staging import stage

PERFORMANCE_COLUMNS = (
    "item_name",
    "total_revenue",
    "total_quantity",
    "avg_price",
    "days_sold",
    "position",
    "revenue_rank",
    "volume_rank",
)


def compute_item_totals(
    sales: DataFrame, by: Sequence[str] = (), weekdays: bool = False
) -> DataFrame:
    """Sum revenue and units per item. ``weekdays`` adds units per weekday (null if no rows)."""
    return (
        filter_named_items(with_weekday_amounts(sales) if weekdays else sales)
        .groupBy(*by, "item_name")
        .agg(
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("sum(quantity) AS total_quantity"),
            *sums(*WEEKDAYS if weekdays else ()),
        )
    )


def with_revenue_order(items: Groups) -> Groups:
    """Add ``menu_size`` and each item's ``position`` by descending revenue, breaking ties by name."""
    ranked = items.with_position("position", [F.desc("total_revenue"), "item_name"])
    return ranked.with_totals(menu_size=F.count("*"))


def item_performance(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each item's totals, unweighted mean price, days sold, and revenue and volume ranks."""
    return _rank_items(
        _compute_item_statistics(_aggregate_price_spans(sales, by), by), by
    ).select(*by, *PERFORMANCE_COLUMNS)


def compute_chain_performance(sales: DataFrame) -> DataFrame:
    """Compute item performance across all stores, with the number of stores that sold each item."""
    spans = stage(_aggregate_price_spans(sales, ["store_id"]))
    store_counts = spans.groupBy("item_name").agg(
        F.count_distinct("store_id").alias("store_count")
    )
    items = _compute_item_statistics(spans, ()).join(store_counts, "item_name")
    return _rank_items(items, ()).select(*PERFORMANCE_COLUMNS, "store_count")


def select_best_and_worst_items(
    items: Groups, by: Sequence[str] = (), n: int = 3
) -> DataFrame:
    """Return the top and bottom ``n`` items from ``with_revenue_order``; short menus overlap."""
    list_names_sql = (
        f"array(if(position <= {n}, 'best', NULL),"
        f" if(position > menu_size - {n}, 'worst', NULL))"
    )
    return items.select(
        *by,
        F.expr(f"explode({list_names_sql}) AS list_name"),
        F.col("position").cast("int"),
        "item_name",
        "total_revenue",
        "total_quantity",
    ).filter("list_name IS NOT NULL")


def compute_category_mix(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, units, item count, revenue share and position per non-null category."""
    categories = (
        sales.filter("category IS NOT NULL")
        .groupBy(*by, "category")
        .agg(
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("sum(quantity) AS total_quantity"),
            F.expr("count(DISTINCT item_name) AS item_count"),
        )
    )
    shares = with_revenue_share(Groups.of(categories, by), "total_revenue")
    return shares.with_position(
        "position", [F.desc("total_revenue"), "category"]
    ).select(*categories.columns, "revenue_pct", F.col("position").cast("int"))


def with_revenue_share(groups: Groups, revenue_col: str) -> Groups:
    """Add ``revenue_pct``, rounded to one decimal, or 0 if the group's total is not positive."""
    group_revenue = F.col("group_revenue")
    share = F.when(
        group_revenue > 0,
        rounded_ratio(F.col(revenue_col) * 100, group_revenue, 1).cast("double"),
    )
    return groups.with_totals(group_revenue=F.sum(revenue_col)).with_columns(
        revenue_pct=share.otherwise(0.0)
    )


def pivot_units_by_weekday(sales: DataFrame, by: Sequence[str] = ()) -> Groups:
    """Pivot each item's units into weekday columns, filling nulls via ``with_open_days_filled``."""
    units = compute_item_totals(sales, by, weekdays=True).drop(
        "total_revenue", "total_quantity"
    )
    return with_open_days_filled(Groups.of(units, by))


def with_open_days_filled(items: Groups) -> Groups:
    """Fill nulls with 0 on weekdays when any item in the group has rows; closed days stay null."""
    weekday_mask_sql = " + ".join(
        f"if({day} IS NULL, 0, {1 << bit})" for bit, day in enumerate(WEEKDAYS)
    )
    return items.with_totals(
        open_weekdays=F.expr(f"bit_or({weekday_mask_sql})")
    ).with_columns(
        **{
            day: F.expr(
                f"if(bit_get(open_weekdays, {bit}) = 1, coalesce({day}, 0), NULL)"
            )
            for bit, day in enumerate(WEEKDAYS)
        }
    )


def build_heatmap_cells(
    units: DataFrame, wordings: Wordings, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot weekday columns to one row per item and open weekday, with day names in ``lang``."""
    cells = F.posexplode(F.array(*WEEKDAYS)).alias("weekday", "quantity")
    day_name = wordings.text_for("day", "weekday", range(len(WEEKDAYS)))
    return (
        units.select(*by, "item_name", "lang", cells)
        .filter("quantity IS NOT NULL")
        .select(
            *by, "item_name", "weekday", "lang", day_name.alias("day_name"), "quantity"
        )
    )


def with_weekend_lift(units: Groups) -> Groups:
    """Add mean units over open weekend days and over open workdays, and their ``ratio``.

    A workday mean of 0 is treated as 1 in the division. ``lift_above / lift_below`` is the ratio as
    an exact fraction with a positive denominator, for comparison and rounding.
    """

    def sum_units_sql(days: Sequence[str]) -> str:
        return f"CAST({' + '.join(f'coalesce({day}, 0)' for day in days)} AS DECIMAL(20,0))"

    def count_open_days_sql(days: Sequence[str]) -> str:
        return f"nullif({' + '.join(f'int({day} IS NOT NULL)' for day in days)}, 0)"

    totals = units.with_columns(
        weekend_units=F.expr(sum_units_sql(WEEKEND)),
        weekend_days=F.expr(count_open_days_sql(WEEKEND)),
        workday_units=F.expr(sum_units_sql(WORKDAYS)),
        workdays=F.expr(count_open_days_sql(WORKDAYS)),
    )
    fractions = totals.with_columns(
        weekend_avg=F.expr("double(weekend_units) / weekend_days"),
        weekday_avg=F.expr("double(workday_units) / workdays"),
        lift_above=F.expr("weekend_units * if(workday_units < 0, -workdays, workdays)"),
        lift_below=F.expr(
            "weekend_days * if(workday_units = 0, workdays, abs(workday_units))"
        ),
    )
    return fractions.with_columns(
        ratio=safe_divide(F.col("lift_above"), F.col("lift_below"))
    )


def _aggregate_price_spans(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate by item, price and 64-day bucket, so the full scan only sums integers."""
    span = day_bitmap_bucket("sale_date").alias("span")
    return (
        filter_named_items(sales)
        .groupBy(*by, "item_name", "unit_price", span)
        .agg(
            F.expr("sum(quantity) AS quantity"),
            F.expr("count(*) AS row_count"),
            day_bitmap_agg("sale_date").alias("days"),
        )
    )


def _compute_item_statistics(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    span_totals = spans.groupBy(*by, "item_name", "span").agg(
        F.expr("sum(quantity * unit_price) AS revenue"),
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(row_count * unit_price) AS price_sum"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("bit_count(bit_or(days)) AS days"),
    )
    return span_totals.groupBy(*by, "item_name").agg(
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("sum(quantity) AS total_quantity"),
        F.expr("double(sum(price_sum)) / sum(row_count) AS avg_price"),
        F.expr("sum(days) AS days_sold"),
    )


def _rank_items(items: DataFrame, by: Sequence[str]) -> Groups:
    return (
        Groups.of(items, by)
        .with_position("position", [F.desc("total_revenue"), "item_name"])
        .with_shared_rank("revenue_rank", "total_revenue", position="position")
        .with_position("volume_position", [F.desc("total_quantity"), "item_name"])
        .with_shared_rank("volume_rank", "total_quantity", position="volume_position")
        .with_columns(position=F.col("position").cast("int"))
    )
