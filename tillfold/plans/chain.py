"""Chain-wide comparisons of stores, areas and items."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.operators import chain, reach, spellings
from tillfold.plans import _data
from tillfold.sinks.outputs import OutputFolder


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest week with the previous week at store, area and chain level."""
    return chain.compute_area_rollup(
        _data.read_sales(spark, data_dir), _data.outlets(spark, data_dir)
    )


def store_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by the latest week's revenue, within their area and across the chain."""
    return chain.store_league(
        _data.read_sales(spark, data_dir), _data.outlets(spark, data_dir)
    )


def item_mix_vs_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's share of store revenue with its share in the other stores that sell it."""
    return chain.compare_item_mix_to_peers(_data.read_sales(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalogue item an ABC class based on its revenue contribution."""
    return chain.assign_abc_classes(_data.read_sales(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose category in a store differs from their most common category in the chain."""
    return chain.find_category_conflicts(_data.read_sales(spark, data_dir))


def item_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item name variants, which reports count separately, and propose a canonical name."""
    return spellings.cluster_item_names(_data.read_sales(spark, data_dir))


def approx_top_volume_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that account for at least 1% of an area's units sold."""
    return chain.find_top_volume_items(
        _data.read_sales(spark, data_dir), _data.outlets(spark, data_dir)
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct stores and store-days per item, by month and overall.

    Saves the monthly sketches that the estimates are computed from.
    """
    sketches = reach.build_monthly_sketches(_data.read_sales(spark, data_dir))
    output = OutputFolder.at(spark, output_dir)
    return reach.estimate_reach(output.save_table("item_reach", sketches, ["period"]))
