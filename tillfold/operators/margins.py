"""Contribution margins: revenue minus ingredient costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import safe_divide, total
from tillfold.operators.joins import broadcast_if_small


def compute_category_margins(
    sales: DataFrame, costs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the contribution margin of each non-null category, over sales with a known cost.

    ``costs`` has ``item_name``, ``valid_from`` and ``unit_cost`` columns. Each sale uses its item's latest
    cost as of the sale date, taking the highest if several share a date. Costs are converted to
    non-overlapping validity periods, so the sales are joined once and never sorted by date.
    """
    item_window = Window.partitionBy("costed_item").orderBy("valid_from")
    cost_periods = (
        costs.dropna(subset=["item_name", "valid_from", "unit_cost"])
        .groupBy(F.col("item_name").alias("costed_item"), "valid_from")
        .agg(F.max("unit_cost").alias("unit_cost"))
        .withColumn("valid_until", F.lead("valid_from").over(item_window))
    )
    join_condition = "item_name = costed_item AND sale_date >= valid_from AND nvl(sale_date < valid_until, true)"
    category_totals = (
        sales.select(*by, "category", "item_name", "sale_date", "quantity", "revenue")
        .filter("category IS NOT NULL")
        .join(broadcast_if_small(cost_periods), F.expr(join_condition), "left")
        .groupBy(*by, "category")
        .agg(
            total("revenue").alias("total_revenue"),
            total("revenue", F.isnotnull("unit_cost")).alias("costed_revenue"),
            F.expr("count(*) - count(unit_cost) AS uncosted_rows"),
            total(F.expr("quantity * unit_cost"))
            .cast("decimal(38,4)")
            .alias("total_cost"),
        )
    )
    revenue = F.col("costed_revenue")
    margin = (revenue - F.col("total_cost")).cast("decimal(38,4)")
    margin_pct = F.when(revenue > 0, safe_divide(margin, revenue) * 100)
    return category_totals.withColumns({"margin": margin, "margin_pct": margin_pct})
