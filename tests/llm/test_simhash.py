"""Tests for SimHash connected components against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillfold.llm.plans import read_corpus_table, near_duplicate_components
from tillfold.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
    segment_popcounts,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, max_distance=2):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64).tolist()


def test_sample_corpus_components_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_corpus_table(spark, data_dir).collect()
    }
    components = brute_force_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(near_duplicate_components(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_rows"),
    [(2, 2, 2048), (2, 2, 8), (1, 4, 2048), (3, 8, 64), (0, 16, 64)],
)
def test_grid_blocking_preserves_connected_components(
    spark, distance, segment_bits, tile_rows
):
    rng = random.Random(distance)
    # Fingerprints with one set bit per bit pair share a grid point, which skews the cell sizes.
    values = [
        int("01" * 26 + "".join(rng.choices(["01", "10"], k=6)), 2) for _ in range(30)
    ]
    values += [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values = set(to_signed_int64(values))
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, distance, segment_bits, tile_rows)
    )
    assert reference_connected_components(values, edges) == brute_force_components(
        dict(zip(values, values)), distance
    )


def test_cells_are_compared_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    fingerprints_df = create_df(
        session, [(0b0001,), (0b0111,), (2**40 - 1,)], "fingerprint bigint"
    )
    assert collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, 2, 8, 2048)
    ) == [(0b0111, 0b0001)]


def test_grid_point_encodes_popcount_of_each_segment(spark):
    fingerprint = F.lit(to_signed_int64([0xFF0F_0100_7F00_0003])[0])
    assert (
        spark.range(1).select(F.hex(segment_popcounts(fingerprint, 8))).first()[0]
        == "804010007000002"
    )


def test_handles_edge_case_rows(cramped):
    docs = with_conflicting_columns(
        create_documents_df(cramped, EDGE_CASE_ROWS),
        "fingerprint",
        "component_id",
        "root",
    )
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if doc_id
    }
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, *to_signed_int64([fingerprints[doc_id]]), components[doc_id])
        for doc_id, *_ in EDGE_CASE_ROWS
        if doc_id
    ]
    assert collect_sorted_rows(near_duplicates(docs)) == expected
    assert [components[doc_id] for doc_id in (9001, 9002, 9003)] == [9001] * 3


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (8, f"{text} more"),
        (9, generate_text(2)),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "copy", "row", "is_copy"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "copy") == [
        (3, "mine"),
        (9, "mine"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()
