"""Tests for extendible hashing against a recursive reference implementation."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tillfold.llm.sharding import assign_shards, write_shards

ROWS = [(doc_id, "é" * (doc_id % 50) ** 2) for doc_id in range(600)] + [
    (600, "x" * 50_000)
]


def split(records, max_bytes, prefix="s"):
    """Recursively split (doc_id, hash bits, size) records and return a doc_id-to-shard mapping."""
    if len(records) <= 1 or sum(size for *_, size in records) <= max_bytes:
        return {doc_id: prefix for doc_id, *_ in records}
    buckets = (
        [record for record in records if record[1][len(prefix) - 1] == bit]
        for bit in "01"
    )
    return split(next(buckets), max_bytes, f"{prefix}0") | split(
        next(buckets), max_bytes, f"{prefix}1"
    )


@pytest.mark.parametrize("max_bytes", [6000, 10**9])
def test_only_oversized_buckets_are_split(spark, max_bytes):
    docs = create_documents_df(spark, ROWS)
    hashed_df = docs.selectExpr(
        "doc_id", "lpad(bin(xxhash64(doc_id, 0L)), 64, '0')", "octet_length(text)"
    )
    sharded_rows = assign_shards(docs, max_bytes).collect()
    assert {row.doc_id: row.shard for row in sharded_rows} == split(
        hashed_df.collect(), max_bytes
    )
    bytes_by_shard = Counter()
    for row in sharded_rows:
        bytes_by_shard[row.shard] += len(row.text.encode())
    assert all(row.shard_bytes == bytes_by_shard[row.shard] for row in sharded_rows)
    assert [row.doc_id for row in sharded_rows if row.oversized] == [600] * (
        max_bytes < 50_000
    )


def test_bucket_at_size_limit_is_not_split(spark):
    docs = create_documents_df(spark, [(1, "12345"), (2, "12345")])
    assert [
        len(set(collect_sorted_rows(assign_shards(docs, limit), "shard")))
        for limit in (10, 9)
    ] == [1, 2]


def test_adding_rows_only_extends_shard_prefixes(spark):
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(create_documents_df(spark, rows), 60_000),
                "doc_id",
                "shard",
            )
        )
        for rows in (ROWS[:400], ROWS[:600])
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_duplicate_rows_over_size_limit_are_split_across_shards(cramped):
    sharded_rows = assign_shards(
        create_documents_df(cramped, [(1, "0123456789")] * 60), 100
    ).collect()
    assert (
        len(sharded_rows) == 60
        and max(Counter(row.shard for row in sharded_rows).values()) <= 10
    )


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "row", "key", "bytes", "copy"
    )
    output_df = write_shards(
        with_conflicting_columns(docs, "Shard"), f"{tmp_path}/out", 1500
    )
    assert collect_sorted_rows(output_df, *docs.columns) == collect_sorted_rows(docs)
    assert collect_sorted_rows(output_df.filter("oversized"), "doc_id") == [(9005,)]
    assert len(list(tmp_path.glob("out/shard=*/*.parquet"))) == len(
        set(collect_sorted_rows(output_df, "shard"))
    )


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    assert write_shards(create_documents_df(spark, []), f"{tmp_path}/out", 10).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_documents_df(spark, []), f"{tmp_path}/out", 10)
