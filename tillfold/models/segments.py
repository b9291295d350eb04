"""Cluster stores into segments by category mix."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import max_struct_by
from tillfold.models.vectors import compute_category_shares, hash_uniform_sql
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.operators.staging import stage, stage_and_measure
from tillfold.sources.tables import empty_table

_SEGMENT_KEYS = ("run", "segment")
# Squared distances are summed in fixed point at this resolution, so equal vectors get equal distances.
_RESOLUTION = 1e-15


def cluster_stores(
    features: DataFrame, k: int, starts: int, tolerance: float = 0.005
) -> DataFrame:
    """Assign each store a ``segment`` from 1 to ``k``, using the best of ``starts`` k-means runs.

    ``features`` has one ``value`` per ``store_id`` and ``feature``; vector norms must not exceed 1.
    Centroids use the same long format, so no feature is dropped, merged or collected. All runs share
    the same passes and stop when the best cost's relative improvement falls below ``tolerance``.
    """
    # A row with a null feature holds the vector's squared norm and joins to that of every centroid.
    squared_norms = features.groupBy("store_id").agg(
        F.expr("1D AS value"), F.expr("sum(value * value) AS square")
    )
    vectors = stage(
        squared_norms.unionByName(features, allowMissingColumns=True).fillna(
            {"square": 0}
        )
    )
    seeds = []
    assignments = vectors.filter("feature IS NULL").selectExpr(
        "store_id",
        f"explode(sequence(0, {starts - 1})) AS run",
        "1 AS segment",
        "1L AS gap",
    )
    for segment in range(1, k + 1):
        # As in k-means++, distant stores are more likely seeds; some runs weight distance more heavily.
        sampling_key = f"pow(greatest(gap, 0), 1 + run % 3) / -ln({hash_uniform_sql('store_id', 'run', str(segment))})"
        sampled_stores = (
            assignments.groupBy("run")
            .agg(F.expr(f"max(struct({sampling_key}, store_id)).store_id"))
            .collect()
        )
        if not sampled_stores:
            return empty_table(features.sparkSession, "store_id bigint, segment int")
        seeds += [
            f"({store_id}L, {run}, {segment})" for run, store_id in sampled_stores
        ]
        seed_assignments = features.sparkSession.sql(
            f"VALUES {', '.join(seeds)} AS seeds(store_id, run, segment)"
        )
        assignments = _assign_nearest_centroids(vectors, F.broadcast(seed_assignments))
    best_cost = math.inf
    costs_expr = F.array(
        *(F.expr(f"sum(if(run = {run}, double(gap), 0))") for run in range(starts))
    )
    while True:
        assignments, costs = stage_and_measure(assignments, costs_expr)
        if not 0 < min(costs) < best_cost * (1 - tolerance):
            return assignments.filter(F.col("run") == costs.index(min(costs))).select(
                "store_id", "segment"
            )
        best_cost = min(costs)
        assignments = _assign_nearest_centroids(vectors, assignments)


def _assign_nearest_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the nearest centroid's ``segment`` and squared distance (``gap``) per store and run."""
    totals = (
        vectors.join(assignments, "store_id")
        .groupBy(*_SEGMENT_KEYS, "feature")
        .agg(F.expr("sum(value) AS total"))
    )
    # Small enough to broadcast: one row per run and segment.
    segment_stats = F.broadcast(
        totals.groupBy(*_SEGMENT_KEYS).agg(
            F.expr("sum(total) FILTER (WHERE feature IS NULL) AS size"),
            F.expr("sum(total * total) FILTER (WHERE feature IS NOT NULL) AS squares"),
        )
    )
    weight = "if(feature IS NULL, squares / size, -2 * total) / size AS weight"
    centroids = totals.join(segment_stats, list(_SEGMENT_KEYS)).selectExpr(
        *_SEGMENT_KEYS, "feature", weight
    )
    return (
        null_safe_join(vectors, broadcast_if_small(centroids), ["feature"])
        .groupBy("store_id", *_SEGMENT_KEYS)
        .agg(F.expr(f"sum(bigint((square + value * weight) / {_RESOLUTION})) AS gap"))
        .groupBy("store_id", "run")
        .agg(F.expr("min(struct(gap, segment)) AS nearest"))
        .select("store_id", "run", "nearest.*")
    )


def segment_stores(
    sales: DataFrame, k: int = 6, starts: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Cluster stores into ``k`` segments with similar category mixes.

    Returns:
        A ``(stores, profiles)`` tuple. ``stores`` has each store's top category, segment and
        distance to the centroid. ``profiles`` has one row per segment and category, with the
        segment's size and mean share.
    """
    shares = compute_category_shares(sales)
    assignments = cluster_stores(
        shares.selectExpr("store_id", "category feature", "share value"), k, starts
    )
    member_shares = null_safe_join(shares, assignments, ["store_id"])
    # Per-segment tables have at most ``k`` rows, so they are safe to broadcast.
    segment_sizes = F.broadcast(
        assignments.groupBy("segment").agg(F.expr("count(*) AS store_count"))
    )
    profiles = stage(
        member_shares.groupBy("segment", "category")
        .agg(F.expr("sum(share) AS shares"))
        .join(segment_sizes, "segment")
        .selectExpr(
            "segment", "store_count", "category", "shares / store_count AS mean_share"
        )
    )
    # A store's missing categories contribute their squared mean shares: the sum over all categories
    # minus the sum over its own. Decimal sums cancel exactly when no category is missing.
    squared_share = "CAST(mean_share * mean_share AS DECIMAL(28,27))"
    squared_norms = F.broadcast(
        profiles.groupBy("segment").agg(F.expr(f"sum({squared_share}) AS all_squares"))
    )
    stores = (
        null_safe_join(member_shares, profiles, ["segment", "category"])
        .groupBy("store_id", "segment")
        .agg(
            max_struct_by("revenue", "category")["category"].alias("top_category"),
            F.expr("sum(pow(share - mean_share, 2)) AS gaps"),
            F.expr(f"sum({squared_share}) AS own_squares"),
        )
        .join(squared_norms, "segment")
        .selectExpr(
            "store_id",
            "top_category",
            "segment",
            "sqrt(gaps + (all_squares - own_squares)) AS distance",
        )
    )
    return stores, profiles
