"""Suggest items for a store based on the menus of similar stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.dates import day_bitmap_agg, day_bitmap_bucket
from tillfold.models.segments import cluster_stores
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.groups import Groups
from tillfold.operators.joins import null_safe_join
from tillfold.operators.staging import stage, stage_and_measure
from tillfold.operators.stores import BY_STORE

# Pseudo-count, in stores, for smoothing segment scores toward the chain-wide prior.
_CHAIN_PRIOR_WEIGHT = 10


def get_store_menus(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Return the items that each store sold on at least ``min_days`` distinct dates."""
    return (
        filter_named_items(sales)
        .groupBy("store_id", "item_name", day_bitmap_bucket("sale_date"))
        .agg(day_bitmap_agg("sale_date").alias("days"))
        .groupBy("store_id", "item_name")
        .agg(F.expr("sum(bit_count(days)) AS days"))
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def hold_out_one_item(menus: DataFrame, min_items: int = 5) -> DataFrame:
    """Mark one item per menu ``is_hidden`` for leave-one-out evaluation.

    The item is selected by hash. Menus with fewer than ``min_items`` items have no holdout.
    """
    hashed_menus = menus.withColumn(
        "lot", F.expr("md5(concat(store_id, '|', item_name))")
    )
    return (
        Groups.of(hashed_menus, BY_STORE)
        .with_totals(menu_size=F.count("*"), first_lot=F.min("lot"))
        .with_columns(is_hidden=F.expr(f"menu_size >= {min_items} AND lot = first_lot"))
        .staged()
        .select("store_id", "item_name", "is_hidden")
    )


def suggest_items(menus: DataFrame, top_n: int = 10, segments: int = 8) -> DataFrame:
    """Return the ``top_n`` items missing from each store's menu, with ``position`` and ``score``.

    Stores are clustered by menu, and the score is the probability that a store in the same cluster
    carries the item. With one segment, this reduces to a popularity baseline.
    """
    if segments == 1:
        stores = menus.select("store_id").distinct().withColumn("segment", F.lit(1))
    else:
        stores = cluster_stores(_normalize_menu_vectors(menus), segments, starts=2)
    stores, store_count = stage_and_measure(stores, F.count("*"))
    rankings = _rank_items_by_segment(menus, stores, segments, store_count)

    # A store with n items only needs the first n + top_n entries of its segment's ranking.
    rank_limits = menus.groupBy("store_id").agg(F.expr(f"count(*) + {top_n} AS depth"))
    candidate_ranks = (
        stores.join(rank_limits, "store_id")
        .withColumn("start", F.expr("explode(sequence(1, depth, 10000))"))
        .repartition("store_id", "start")
        .selectExpr(
            "store_id",
            "segment",
            "explode(sequence(start, least(start + 9999, depth))) AS place",
        )
    )
    missing_items = null_safe_join(
        candidate_ranks, rankings, ["segment", "place"]
    ).join(menus, ["store_id", "item_name"], "left_anti")
    position = F.row_number().over(Window.partitionBy("store_id").orderBy("place"))
    return missing_items.select(
        "store_id", position.alias("position"), "item_name", "score"
    ).filter(F.col("position") <= top_n)


def with_hits(suggestions: DataFrame, menus: DataFrame) -> DataFrame:
    """Add ``is_hit``: whether the suggestion matches the item held out by ``hold_out_one_item``."""
    holdout = menus.filter("is_hidden").withColumnRenamed("is_hidden", "is_hit")
    return suggestions.join(holdout, ["store_id", "item_name"], "left").select(
        *suggestions.columns, F.expr("coalesce(is_hit, false) AS is_hit")
    )


def count_hits(suggestions: DataFrame, menus: DataFrame) -> int:
    """Count the held-out items that appear in the suggestions."""
    return with_hits(suggestions, menus).filter("is_hit").count()


def _normalize_menu_vectors(menus: DataFrame) -> DataFrame:
    """Encode menus as L2-normalized vectors, so similar menus are close regardless of size."""
    with_menu_size = Groups.of(menus, BY_STORE).with_totals(menu_size=F.count("*"))
    return with_menu_size.rows.selectExpr(
        "store_id", "item_name AS feature", "1 / sqrt(menu_size) AS value"
    )


def _rank_items_by_segment(
    menus: DataFrame, stores: DataFrame, segments: int, store_count: int
) -> DataFrame:
    """Compute every item's ``score`` and rank (``place``) in each segment."""
    segment_ids = range(1, segments + 1)
    segment_sizes = dict(stores.groupBy("segment").count().collect())
    prior = f"{_CHAIN_PRIOR_WEIGHT} * count(*) / {max(store_count, 1)}"
    scores = ", ".join(
        f"{segment_id}, (count_if(segment = {segment_id}) + {prior}) / {segment_sizes.get(segment_id, 0) + _CHAIN_PRIOR_WEIGHT}"
        for segment_id in segment_ids
    )
    items = (
        null_safe_join(menus, stores, BY_STORE)
        .groupBy("item_name")
        .agg(F.expr(f"map({scores}) AS scores"))
        .selectExpr("item_name", "explode(scores) AS (segment, score)")
    )
    return stage(
        Groups.of(items, ["segment"])
        .with_position("place", [F.desc("score"), "item_name"])
        .rows
    )
