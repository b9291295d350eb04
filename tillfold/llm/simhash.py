"""Detect near-duplicate documents using SimHash and a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a
bit moves the point by one step, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. Each point is replicated to the grid cells within half the distance
threshold. Similar fingerprints therefore share a cell, where their exact distance is checked.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillfold.llm.rows import number_duplicates
from tillfold.llm.tasks import Batches, Columns, map_batches, with_computed_columns
from tillfold.operators.components import find_connected_components
from tillfold.operators.joins import broadcast_if_small, null_safe_join, join_lookup
from tillfold.operators.staging import stage
from tillfold.session import get_task_count

_SEED = 42
_SIGN_BIT = -(2**63)
# Parallel (SWAR) popcount masks, keyed by the width of the fields summed at each step.
_FIELD_MASKS = {
    1: 0x5555555555555555,
    2: 0x3333333333333333,
    4: 0x0F0F0F0F0F0F0F0F,
    8: 0x00FF00FF00FF00FF,
}
_MAX_PENDING_EDGES = 1_000_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per document.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest ``doc_id``. ``segment_bits`` and
    ``tile_rows`` affect performance only; see ``build_fingerprint_edges``.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    valid_df = docs.select("doc_id", "text").dropna(subset="doc_id")
    fingerprints_df = stage(with_fingerprint(valid_df, shingle_words).drop("text"))
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = stage(
        by_fingerprint.agg(F.expr("min(doc_id) AS first"), F.expr("count(*) AS n"))
    )
    edges_df = build_fingerprint_edges(
        distinct_df.select("fingerprint"), max_distance, segment_bits, tile_rows
    )
    roots_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = stage(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    # Most components are singletons. Filtering them out keeps both lookup tables small.
    components_df = members_df.groupBy("root").agg(
        F.expr("min(first) AS component_id"), F.expr("sum(n) AS size")
    )
    labels_df = join_lookup(
        members_df, components_df.filter("size > 1"), ["root"]
    ).select("fingerprint", "component_id")
    return join_lookup(fingerprints_df, labels_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to one row per component, keeping the smallest ``doc_id`` and all input columns."""
    components_df = near_duplicates(docs, shingle_words, max_distance)
    duplicates_df = (
        components_df.groupBy("doc_id")
        .agg(F.expr("every(component_id != doc_id) AS is_copy"))
        .filter("is_copy")
    )
    canonical_df = null_safe_join(
        docs.dropna(subset="doc_id"),
        broadcast_if_small(duplicates_df),
        ["doc_id"],
        "left_anti",
    )
    return number_duplicates(canonical_df).filter("copy = 0").select("row.*")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full ``text``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text shorter than a shingle is one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> Iterator[Columns]:
        encoded = texts.cast(pa.large_binary())
        yield {
            "fingerprint": [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in encoded
            ]
        }

    return with_computed_columns(docs, compute_fingerprints, "fingerprint long", "text")


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, segment_bits: int, tile_rows: int
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that connect all fingerprints within ``max_distance``.

    Narrower segments give a finer grid with very few false candidates, but more cells per point.
    To handle skew, a hot cell is split into tiles of about ``tile_rows`` rows, and each pair of tiles is
    compared independently. Tasks return spanning forests, so a dense cluster never emits all its pairs.
    """
    if segment_bits / 2 not in _FIELD_MASKS:
        raise ValueError("segment_bits must be 2, 4, 8 or 16")
    radius = (max_distance + 1) // 2
    # Fingerprints are small but explode into many cells, so partition by count rather than by size.
    num_partitions = get_task_count(fingerprints_df.sparkSession)
    points_df = fingerprints_df.withColumn(
        "cell", segment_popcounts(F.col("fingerprint"), segment_bits)
    )
    # A cell receives rows from a bounded number of points, so it can only be hot near a frequent point.
    frequent_points_df = (
        points_df.groupBy("cell").count().filter(F.col("count") > tile_rows // 64)
    )
    hot_cell_candidates = _explode_neighbour_cells(
        frequent_points_df, radius, segment_bits
    ).groupBy("cell")
    tile_counts_df = hot_cell_candidates.agg(
        F.ceil(F.sum("count") / tile_rows).alias("tiles")
    ).filter("tiles > 1")
    candidates_df = (
        _explode_neighbour_cells(
            points_df.repartition(num_partitions), radius, segment_bits
        )
        .join(broadcast_if_small(tile_counts_df), "cell", "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS meeting",
            "fingerprint",
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        pending_edges = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for pairs in _find_near_pairs(batches, max_distance):
            pending_edges.append(pairs)
            if (num_pending := num_pending + pairs.shape[1]) > _MAX_PENDING_EDGES:
                pending_edges = [_spanning_forest(np.hstack(pending_edges))]
                num_pending = 0
        yield dict(zip(("node", "root"), _spanning_forest(np.hstack(pending_edges))))

    return map_batches(
        candidates_df, verify_candidates, "node long, root long"
    ).distinct()


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Return a fingerprint's grid point, packed into a long in which each segment holds its popcount."""
    for width, mask in _FIELD_MASKS.items():
        if width < segment_bits:
            low, high = (
                F.shiftrightunsigned(fingerprint, shift).bitwiseAND(mask)
                for shift in (0, width)
            )
            # Offset by the sign bit, since the top field's sum would overflow a signed long.
            fingerprint = (low.bitwiseXOR(_SIGN_BIT) + high).bitwiseXOR(_SIGN_BIT)
    return fingerprint


def _explode_neighbour_cells(
    points_df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Replicate each row to every ``cell`` within Manhattan distance ``radius`` of its own."""
    columns = points_df.columns
    popcount = f"(cell >>> shift & {2**segment_bits - 1})"
    steps = [(0, 0), *itertools.product(range(0, 64, segment_bits), (-1, 1))]
    steps_sql = ", ".join(
        f"struct({shift} AS shift, {step} AS step)" for shift, step in steps
    )
    for hop in range(radius):
        points_df = (
            points_df.selectExpr("*", f"inline(array({steps_sql}))")
            .filter(f"{popcount} + step BETWEEN 0 AND {segment_bits}")
            .withColumn(
                "cell",
                F.expr(f"cell ^ shiftleft({popcount} ^ ({popcount} + step), shift)"),
            )
            .select(columns)
        )
        points_df = points_df.distinct() if hop else points_df
    return points_df


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _find_near_pairs(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance`` per blocking key (``meeting``). Input must be sorted by that key."""
    block_keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_block = block_keys == block_keys[-1:]
        block_keys = np.concatenate(
            [block_keys[in_last_block], batch["meeting"].to_numpy()]
        )
        fingerprints = np.concatenate(
            [fingerprints[in_last_block], batch["fingerprint"].to_numpy()]
        )
        rows = np.arange(np.count_nonzero(in_last_block), len(fingerprints))
        num_preceding = rows - block_keys.searchsorted(block_keys[rows])
        for lag in range(1, num_preceding.max(initial=0) + 1):
            rows = rows[num_preceding >= lag]
            num_preceding = num_preceding[num_preceding >= lag]
            pairs = np.stack([fingerprints[rows], fingerprints[rows - lag]])
            yield pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
