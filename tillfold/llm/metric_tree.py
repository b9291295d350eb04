"""Exact top-k inner product search over a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are partitioned into regions by nearest pivot. Each region is split into shards of bounded size,
with one tree per shard. An extra coordinate maps a shard's vectors onto a sphere, where a higher inner
product with a query means a shorter Euclidean distance. Every page entry stores its distance to the
page's routing object and the covering radius of its subtree, so the triangle inequality can prune entries
before their distance is computed.

Regions also have covering radii. Each query searches its most promising region first, and is then routed
only to regions that could still match or beat those results.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.llm.tasks import (
    Columns,
    map_groups,
    prepare_executors,
    with_computed_columns,
)
from tillfold.operators.staging import stage, stage_and_measure

_MAX_SQUARED_NORM = 9e18
# Bounds are floating-point, so pruning allows this tolerance, relative to the magnitudes involved.
_BOUND_TOLERANCE = 1e-6
_LOWEST_SCORE = -(2**63)
_SAMPLE_PER_PIVOT = 16


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector ids at level 0, and child page indices at higher levels."""

    level: int
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Forest(NamedTuple):
    """The index: the ``pages`` of all trees, one per row, and each region's pivot and covering radius.

    The pages of a ``shard`` are numbered with the root last. Region i contains the shards from
    ``first_shards[i]`` to ``first_shards[i + 1]`` (exclusive).
    """

    pages: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: ``embedding`` multiplied by ``scale`` and rounded down.

    Rows are dropped if the id or embedding is null, if a component is null or not finite, or if the
    norm is so large that a score could overflow 64 bits. Other columns are ignored.
    """
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs(double(x)) * {scale} + 1, 2))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def build_forest(
    vectors: DataFrame,
    shard_rows: int = 32_768,
    page_entries: int = 128,
    max_regions: int = 1024,
) -> Forest:
    """Index the ``vector`` column. Rows are deduplicated, and shorter vectors are zero-padded.

    Up to ``max_regions`` pivots are chosen from a sample of 16 vectors per pivot. This choice affects
    search cost but never the results. Every region, even one of identical vectors, is
    hash-partitioned into shards of at most about ``shard_rows`` rows.
    """
    staged_df, count = stage_and_measure(_deduplicate_vectors(vectors), F.count("*"))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(shard_rows, max(math.ceil(count / parallelism), 8 * page_entries))
    pivots = _select_pivots(
        staged_df, count, min(math.ceil(count / shard_rows), max_regions)
    )

    def assign_region(batch: pa.Array) -> Iterator[Columns]:
        partial_distances = _to_matrix(batch, pivots.shape[1]) @ (-2 * pivots.T) + (
            pivots**2
        ).sum(axis=1)
        sq_distances = (
            partial_distances.min(axis=1)
            + np.linalg.norm(_to_matrix(batch), axis=1) ** 2
        )
        yield {
            "region": partial_distances.argmin(axis=1),
            "distance": np.sqrt(sq_distances.clip(0)),
        }

    def bulk_load(shard: pa.Table) -> Columns:
        shard = shard.sort_by("vec_id")
        pages = build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        columns = dict(
            zip(Page._fields, zip(*pages)),
            vectors=[page.vectors.ravel() for page in pages],
        )
        shard_keys = {
            name: shard[name][:1].to_pylist() * len(pages)
            for name in ("region", "shard")
        }
        return shard_keys | {"page": range(len(pages))} | columns

    routed_df = stage(
        with_computed_columns(
            staged_df, assign_region, "region int, distance double", "vector"
        )
    )
    num_shards = np.ones(len(pivots), int)
    radii = np.zeros(len(pivots))
    for region, size, radius in (
        routed_df.groupBy("region").agg(F.count("*"), F.max("distance")).collect()
    ):
        num_shards[region], radii[region] = math.ceil(size / shard_rows), radius
    first_shards = np.cumsum([0, *num_shards])
    sharded_df = routed_df.withColumn(
        "shard",
        _lookup_by_region(first_shards) + _hash_bucket(_lookup_by_region(num_shards)),
    )
    schema = (
        "region int, shard long, page int, level int, targets array<long>, vectors array<long>,"
        " radii array<double>, parent_distances array<double>"
    )
    return Forest(
        stage(map_groups(sharded_df, "shard", bulk_load, schema)),
        pivots,
        radii,
        first_shards,
    )


def top_k(
    forest: Forest, queries: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return the ``k`` highest inner products for each query ``vector``, excluding its own ``vec_id``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    Queries routed to a region are processed in blocks of about ``block_rows``. Queries are deduplicated.
    A query with fewer than ``k`` candidates returns all of them, and one with none produces no rows.
    """
    pivots, radii = forest.pivots, forest.radii

    def assign_home(batch: pa.Array) -> Iterator[Columns]:
        yield {"home": (_to_matrix(batch, pivots.shape[1]) @ pivots.T).argmax(axis=1)}

    def prune_regions(
        batch: pa.Array, home_regions: pa.Array, min_scores: pa.Array
    ) -> Iterator[Columns]:
        is_candidate = (
            score_upper_bounds(batch, pivots, radii) >= min_scores.to_numpy()[:, None]
        )
        is_candidate[np.arange(len(home_regions)), home_regions.to_numpy()] = False
        yield {
            "regions": [np.flatnonzero(mask).astype(np.int32) for mask in is_candidate]
        }

    queries_df = stage(
        with_computed_columns(
            _deduplicate_vectors(queries), assign_home, "home int", "vector"
        )
    )
    home_queries_df = queries_df.withColumns(
        {"regions": F.array("home"), "floor": F.lit(_LOWEST_SCORE)}
    )
    home_results_df = stage(
        _rank_top_k(_search_regions(forest, home_queries_df, k, block_rows), k)
    )
    min_scores_df = home_results_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_df = queries_df.join(min_scores_df, "vec_id", "left").fillna(
        {"floor": _LOWEST_SCORE}
    )
    fanout_df = stage(
        with_computed_columns(
            bounded_df, prune_regions, "regions array<int>", "vector", "home", "floor"
        )
    )
    return _rank_top_k(
        home_results_df.drop("rank").union(
            _search_regions(forest, fanout_df, k, block_rows)
        ),
        k,
    )


def score_upper_bounds(
    queries: pa.Array, pivots: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound, per query and region, on the inner product with any vector in that region."""
    padded_radii = radii + _BOUND_TOLERANCE * (radii + np.linalg.norm(pivots, axis=1))
    query_norms = np.linalg.norm(_to_matrix(queries), axis=1)
    return _to_matrix(queries, pivots.shape[1]) @ pivots.T + np.outer(
        query_norms, padded_radii
    )


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_entries: int) -> list[Page]:
    """Build a balanced M-tree bottom-up.

    Nearby objects are grouped into a page, and the most central one becomes its routing object.
    """
    if page_entries < 4:
        raise ValueError("A page must hold at least 4 entries")
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng, pages = np.random.default_rng(0), []
    objects = np.arange(len(ids))
    targets = ids
    radii = np.zeros(len(ids))
    while not pages or len(objects) > 1:
        level = pages[-1].level + 1 if pages else 0
        promoted = []
        for members in _partition_points(points[objects], page_entries, rng):
            page_points = points[objects[members]]
            centre = np.linalg.norm(
                page_points - page_points.mean(axis=0), axis=1
            ).argmin()
            distances = np.linalg.norm(page_points - page_points[centre], axis=1)
            promoted.append(
                (
                    objects[members[centre]],
                    len(pages),
                    (distances + radii[members]).max(),
                )
            )
            pages.append(
                Page(
                    level,
                    targets[members],
                    vectors[objects[members]],
                    radii[members],
                    distances,
                )
            )
        objects, targets, radii = map(np.array, zip(*promoted))
    # The root's routing object is the origin, so its parent distances equal the radius of the sphere.
    pages[-1].parent_distances[:] = np.sqrt(sq_norms.max())
    return pages


def best_first_search(
    pages: list[Page],
    query: np.ndarray,
    k: int,
    query_id: int,
    min_score: int = _LOWEST_SCORE,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Search one tree for the top ``k`` vectors scoring at least ``min_score``, excluding ``query_id``.

    Return their ids, their scores, and the number of inner products computed.
    """
    sphere_radius = pages[-1].parent_distances[0]
    query_norm = math.sqrt(query @ query)
    tolerance = _BOUND_TOLERANCE * (sphere_radius + query_norm)
    num_products = 0

    def to_distance(score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(sphere_radius**2 + query_norm**2 - 2.0 * score, 0))

    ids = scores = np.empty(0, np.int64)
    heap = [(0.0, len(pages) - 1, query_norm)]
    search_radius = to_distance(min_score) + tolerance
    while heap and heap[0][0] <= search_radius:
        _, page_index, parent_distance = heapq.heappop(heap)
        page = pages[page_index]
        candidates = (
            np.abs(parent_distance - page.parent_distances) - page.radii
            <= search_radius
        ).nonzero()[0]
        targets = page.targets[candidates]
        products = page.vectors.take(candidates, axis=0) @ query
        num_products += len(candidates)
        if page.level:
            distances = to_distance(products)
            lower_bounds = distances - page.radii[candidates]
            for entry in zip(
                lower_bounds.tolist(), targets.tolist(), distances.tolist()
            ):
                heapq.heappush(heap, entry)
        elif len(ids) < k or (products >= scores[-1]).any():
            is_eligible = (targets != query_id) & (products >= min_score)
            ids = np.append(ids, targets[is_eligible])
            scores = np.append(scores, products[is_eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            search_radius = (
                to_distance(scores[-1]) + tolerance if len(ids) == k else search_radius
            )
    return ids, scores, num_products


def _search_regions(
    forest: Forest, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches scoring at least ``floor`` from every tree in its ``regions``."""
    routed_df = queries.select(
        "vec_id", "vector", "floor", F.explode("regions").alias("region")
    )
    block_counts = np.zeros(len(forest.pivots), int)
    for region, count in routed_df.groupBy("region").count().collect():
        block_counts[region] = math.ceil(count / block_rows)
    num_blocks = _lookup_by_region(block_counts)
    shard_ids = F.sequence(
        _lookup_by_region(forest.first_shards),
        _lookup_by_region(forest.first_shards[1:] - 1),
    )
    queries_df = routed_df.withColumn("block", _hash_bucket(num_blocks)).withColumn(
        "shard", F.explode(shard_ids)
    )
    pages_df = forest.pages.filter(num_blocks > 0)
    trees_df = pages_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )

    def search_tree(block: pa.Table, page_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(block) and len(page_table):
            pages = list(_read_pages(page_table))
            vectors = _to_matrix(block["vector"], pages[0].vectors.shape[1])
            for query_id, query, min_score in zip(
                block["vec_id"].to_pylist(), vectors, block["floor"].to_pylist()
            ):
                ids, scores, _ = best_first_search(pages, query, k, query_id, min_score)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    prepare_executors(queries.sparkSession)
    # Each (shard, block) cogroup is small but CPU-heavy, so the partitions must not be coalesced by size.
    keys = ("shard", "block")
    num_groups = int(block_counts @ np.diff(forest.first_shards))
    num_partitions = min(
        2 * num_groups + 1, 16 * queries.sparkSession.sparkContext.defaultParallelism
    )
    queries_df, trees_df = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (queries_df, trees_df)
    )
    return queries_df.cogroup(trees_df).applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).distinct()


def _lookup_by_region(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[region]")


def _hash_bucket(num_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), num_buckets)


def _select_pivots(vectors: DataFrame, count: int, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` from a sample by k-means++ seeding, or the origin if the sample is empty."""
    sample_size = _SAMPLE_PER_PIVOT * max_pivots
    bucket = _hash_bucket(max(count, 1))
    sample = (
        vectors.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 0))
    points = _to_matrix(sample["vector"]).astype(float)
    rng = np.random.default_rng(0)
    pivot_indices = [0]
    sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(pivot_indices) < max_pivots and sq_distances.any():
        pivot_indices.append(
            rng.choice(len(points), p=sq_distances / sq_distances.sum())
        )
        sq_distances = np.minimum(
            sq_distances, ((points - points[pivot_indices[-1]]) ** 2).sum(axis=1)
        )
    return points[pivot_indices]


def _partition_points(
    points: np.ndarray, max_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Partition points by nearest sampled pivot, yielding groups of at most ``max_size`` indices."""
    stack = [np.arange(len(points))]
    while stack:
        members = stack.pop()
        if len(members) <= max_size:
            yield members
            continue
        num_groups = min(math.ceil(len(members) / max_size), max_size)
        pivots = points[rng.choice(members, num_groups, replace=False)]
        labels = (points[members] @ pivots.T).argmax(axis=1)
        groups = [members[labels == label] for label in np.unique(labels)]
        # Identical vectors all have the same nearest pivot, so fall back to an even split.
        stack += groups if len(groups) > 1 else np.array_split(members, num_groups)


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to ``width`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _read_pages(page_table: pa.Table) -> Iterator[Page]:
    columns = page_table.sort_by("page").select(Page._fields).columns
    for page in map(Page, *(column.to_numpy() for column in columns)):
        yield page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
