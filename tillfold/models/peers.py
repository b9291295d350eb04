"""Approximate nearest-neighbor search over store category mixes, avoiding an all-pairs comparison.

A forest of random projection trees (Dasgupta and Freund, 2008) partitions stores into small blocks
with similar mixes. Exact distances over all categories are computed only within a block, so the
work per store does not grow with the chain. Neighbors split by one tree can share a block in another.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.models.vectors import compute_category_shares, hash_uniform_sql
from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.operators.staging import stage, stage_and_measure

_STORE_PAIR_KEY = ("store_id", "peer_store_id")
_SAMPLED_STORES = 100
_MAX_BRANCHES = 4
_MAX_BLOCK_SIZE = 2048
_CATEGORY_BATCH_SIZE = 4096


def peer_stores(
    sales: DataFrame,
    k: int = 5,
    min_recall: float = 0.95,
    trees: int = 10,
    block_size: int = 64,
) -> DataFrame:
    """Find each store's ``k`` nearest neighbors, ranked by ``position``, with their exact ``distance``.

    Each store is compared with at most ``trees * block_size`` others. If recall on a sample of
    stores is below ``min_recall``, more trees with larger blocks are added.
    """
    shares = compute_category_shares(sales)
    stores = stage(
        shares.groupBy("store_id").agg(
            F.expr("bit_xor(xxhash64(category, share)) AS mix")
        )
    )
    # Any number of stores may have an identical mix. They are equidistant from every other store,
    # so only ``k`` + 1 per mix are needed as candidates.
    candidates, candidate_count = stage_and_measure(
        _top_n_per_group(stores, k + 1, "mix", ["store_id"]), F.count("*")
    )
    same_mix_pairs = stores.join(
        candidates.selectExpr("mix", "store_id AS peer_store_id", "0D AS gap"), "mix"
    )
    vectors = _build_store_vectors(shares.join(candidates, "store_id", "left_semi"))
    neighbors = same_mix_pairs.drop("mix")
    radii = _exact_knn_radii(vectors, k)
    block_size = max(block_size, 2 * k + 4)
    for first_tree in itertools.count(0, trees):
        blocks = _assign_blocks(
            vectors, candidate_count, range(first_tree, first_tree + trees), block_size
        )
        neighbors = _find_nearest_within_blocks(
            vectors.join(blocks, "store_id"), k
        ).unionByName(neighbors)
        unique_pairs = (
            neighbors.where("store_id != peer_store_id")
            .groupBy(*_STORE_PAIR_KEY)
            .agg(F.min("gap").alias("gap"))
        )
        neighbors = stage(
            _top_n_per_group(
                unique_pairs, k, "store_id", ["gap", "peer_store_id"]
            ).drop("position")
        )
        [recall] = (
            neighbors.join(radii, "store_id")
            .selectExpr("avg(int(gap <= farthest + 1e-12))")
            .first()
        )
        if recall is None or recall >= min_recall or block_size >= candidate_count:
            break
        block_size = min(4 * block_size, _MAX_BLOCK_SIZE)
    pairs = neighbors.select(*_STORE_PAIR_KEY)
    return _top_n_per_group(
        _with_distance(pairs, shares), k, "store_id", ["distance", "peer_store_id"]
    ).select("store_id", "position", "peer_store_id", "distance")


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, order_by: list[str]
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies the limit in each task before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def _build_store_vectors(shares: DataFrame) -> DataFrame:
    """Build sparse store vectors with one ``value`` per ``axis``.

    Categories unique to a store are collapsed into one axis, which preserves all pairwise distances.
    """
    with_store_counts = (
        Groups.of(shares, ["category"]).with_totals(stores=F.count("*")).rows
    )
    axis = F.expr("if(stores > 1, xxhash64(category), xxhash64(store_id, 0)) AS axis")
    return stage(
        with_store_counts.groupBy("store_id", axis).agg(
            F.expr("sqrt(sum(share * share)) AS value")
        )
    )


def _exact_knn_radii(vectors: DataFrame, k: int) -> DataFrame:
    """Brute-force the squared distance to the k-th neighbor (``farthest``) for a sample of stores."""
    # Axis 0 holds the squared norms, so the join also matches stores with no category in common.
    squared_norms = vectors.groupBy("store_id").agg(
        F.expr("sum(value * value) AS square")
    )
    entries = vectors.unionByName(squared_norms, allowMissingColumns=True).fillna(0)
    sampled_stores = (
        squared_norms.select("store_id")
        .orderBy(F.xxhash64("store_id"))
        .limit(_SAMPLED_STORES)
    )
    squared_distances = (
        entries.toDF("peer_store_id", "axis", "peer_value", "peer_square")
        .join(
            broadcast_if_small(entries.join(F.broadcast(sampled_stores), "store_id")),
            "axis",
        )
        .where("store_id != peer_store_id")
        .groupBy(*_STORE_PAIR_KEY)
        .agg(F.expr("sum(square + peer_square - 2 * value * peer_value) AS gap"))
    )
    neighbors = _top_n_per_group(squared_distances, k, "store_id", ["gap"])
    return broadcast_if_small(
        neighbors.groupBy("store_id").agg(F.max("gap").alias("farthest"))
    )


def _assign_blocks(
    vectors: DataFrame, store_count: int, trees: range, block_size: int
) -> DataFrame:
    """Assign each store a ``block`` per ``tree``, splitting evenly on a random projection at each level.

    Odd-numbered trees sort first by an axis sampled in proportion to its squared value. This groups
    stores that share a rare category, however much they differ on other axes.
    """
    branching_factors = []
    while (size := store_count / math.prod(branching_factors)) > block_size:
        branching_factors.append(min(math.ceil(size / block_size), _MAX_BRANCHES))
    levels = range(len(branching_factors))
    projections = (
        f"sum(value * ({hash_uniform_sql('axis', 'tree', str(n))} - 0.5)) AS along_{n}"
        for n in levels
    )
    sampled_axis = f"if(tree % 2 = 0, 0, max_by(axis, value * value / -ln({hash_uniform_sql('axis', 'tree')}))) AS drawn"
    assignments = (
        vectors.withColumn(
            "tree", F.explode(F.lit(list(trees if branching_factors else trees[:1])))
        )
        .groupBy("store_id", "tree")
        .agg(*map(F.expr, ("0L AS block", sampled_axis, *projections)))
    )
    for level, num_branches in enumerate(branching_factors):
        order_by = [
            F.xxhash64("drawn", "tree"),
            F.round(f"along_{level}", 12),
            "store_id",
        ]
        ranked = (
            Groups.of(assignments, ["tree", "block"])
            .with_position("place", order_by)
            .with_totals(n=F.count("*"))
        )
        block = F.expr(f"block * {num_branches} + (place - 1) * {num_branches} div n")
        assignments = ranked.rows.withColumn("block", block).drop("place", "n")
    return assignments.select("store_id", "tree", "block")


def _find_nearest_within_blocks(vectors: DataFrame, k: int) -> DataFrame:
    def find_neighbors(block: pd.DataFrame) -> pd.DataFrame:
        row_idx, store_ids = pd.factorize(block["store_id"], sort=True)
        col_idx, axes = pd.factorize(block["axis"], sort=True)
        gram_matrix = np.zeros((len(store_ids), len(store_ids)))
        for offset in range(0, len(axes), _CATEGORY_BATCH_SIZE):
            batch = np.zeros(
                (len(store_ids), min(len(axes) - offset, _CATEGORY_BATCH_SIZE))
            )
            in_batch = (offset <= col_idx) & (col_idx < offset + _CATEGORY_BATCH_SIZE)
            batch[row_idx[in_batch], col_idx[in_batch] - offset] = block[
                "value"
            ].to_numpy()[in_batch]
            gram_matrix += batch @ batch.T
        squared_distances = (
            gram_matrix.diagonal()[:, None] + gram_matrix.diagonal() - 2 * gram_matrix
        )
        np.fill_diagonal(squared_distances, np.inf)
        neighbor_idx = squared_distances.argsort(kind="stable")[:, :-1][:, :k]
        return pd.DataFrame(
            {
                "store_id": store_ids.repeat(neighbor_idx.shape[1]),
                "peer_store_id": store_ids[neighbor_idx.ravel()],
                "gap": np.take_along_axis(
                    squared_distances, neighbor_idx, axis=1
                ).ravel(),
            }
        )

    schema = "store_id bigint, peer_store_id bigint, gap double"
    return vectors.groupBy("tree", "block").applyInPandas(find_neighbors, schema)


def _with_distance(pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """Add each pair's Euclidean distance over all categories, including rare ones."""
    pair_sides = pairs.selectExpr(
        "*", "stack(2, store_id, 1, peer_store_id, -1) AS (side, sign)"
    )
    return (
        null_safe_join(
            pair_sides, shares.withColumnRenamed("store_id", "side"), ["side"]
        )
        .groupBy(*pairs.columns, "category")
        .agg(F.expr("sum(sign * share) AS gap"))
        .groupBy(*pairs.columns)
        .agg(F.expr("sqrt(sum(gap * gap)) AS distance"))
    )
