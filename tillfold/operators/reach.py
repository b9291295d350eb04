"""Estimate item reach across stores using HyperLogLog sketches that can be saved and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.operators.cleaning import filter_named_items

ALL_DATES = "all"


def build_monthly_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and HLL sketches of stores and store-days per item and month.

    A sketch has 2 ** ``precision`` registers regardless of cardinality. The default precision gives
    a relative error of about 0.8%.
    """
    month = F.expr("trunc(sale_date, 'month') AS month")
    sketches = (
        filter_named_items(sales)
        .groupBy("item_name", month)
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("store_id", precision).alias("stores"),
            F.hll_sketch_agg(F.xxhash64("store_id", "sale_date"), precision).alias(
                "store_days"
            ),
        )
    )
    return sketches.withColumn("period", F.date_format("month", "yyyy-MM")).drop(
        "month"
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores and store-days per item from sketches, by month and overall.

    Multiple sketches for the same month, such as those from late-arriving exports, merge without
    double-counting a store or store-day.
    """
    period_sketches = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit(ALL_DATES)))
    )
    return period_sketches.groupBy("item_name", "period").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(stores)) AS store_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(store_days)) AS store_days"),
    )
