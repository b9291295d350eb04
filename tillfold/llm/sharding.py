"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard is a bucket of documents that share a hash prefix. The whole corpus starts in one bucket, and
a bucket is split on the next bit only while it exceeds the size limit. As the corpus grows, only the
documents in shards that split are reassigned.

The directory maps hash prefixes to buckets. Like a multi-level page table, it adds a level only under
slots that are still too large, so one deep bucket does not double the whole directory.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.llm.rows import number_duplicates
from tillfold.operators.joins import broadcast_if_small
from tillfold.operators.staging import stage_and_measure

HASH_BITS = 62

_MAX_LEVEL_BITS = 12
_SPARE_LEVEL_BITS = 4


class DirectoryLevel(NamedTuple):
    """Directory ``slots`` for hash prefixes of length ``bits``. A null ``bucket`` defers to the next level."""

    bits: int
    slots: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard``, ``shard_bytes`` and ``oversized`` columns, replacing any with the same names.

    A shard is named ``s`` followed by its binary hash prefix, and holds at most ``max_bytes`` of UTF-8
    ``text``. A larger document gets its own shard, flagged as ``oversized``. Null text counts as 0 bytes.
    Documents are hashed on ``doc_id``. Duplicate ids, including nulls, are salted with a row number so
    they can be split across shards.
    """
    return _assign_shards_with_directory(docs, max_bytes)[0]


def write_shards(docs: DataFrame, output_path: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard to a new directory, partitioned by ``shard``, and read it back."""
    sharded_df, directory = _assign_shards_with_directory(docs, max_bytes)
    num_partitions = max(
        sum(
            level.slots.select("bucket").dropna().distinct().count()
            for level in directory
        ),
        1,
    )
    # Equal-width hash ranges give each task about one shard; hash partitioning by name would cause skew.
    range_start = "bigint(conv(rpad(substring(shard, 2), 32, '0'), 2, 10))"
    partitioned_df = sharded_df.repartitionById(
        num_partitions, F.expr(f"int(shiftright({range_start} * {num_partitions}, 32))")
    )
    partitioned_df.write.partitionBy("shard").parquet(output_path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def build_directory(keys_df: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the hash directory from the ``key`` and ``bytes`` columns, scanning them once per level."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_df, max_slot_bytes = stage_and_measure(
        keys_df, F.expr("coalesce(sum(bytes), 0)")
    )
    levels, depth = [], 0
    while max_slot_bytes is not None:
        extra_bits = (
            math.ceil(math.log2(max(max_slot_bytes / max_bytes, 1))) + _SPARE_LEVEL_BITS
        )
        bits = min(depth + min(extra_bits, _MAX_LEVEL_BITS), HASH_BITS)
        pending_df = pending_df.withColumn("slot", _hash_prefix(bits))
        slots_df = broadcast_if_small(
            _split_buckets(pending_df, depth, bits, max_bytes)
        )
        levels.append(DirectoryLevel(bits, slots_df))
        overflow_df = slots_df.filter("bucket IS NULL")
        max_slot_bytes = overflow_df.agg(F.max("slot_bytes")).first()[0]
        depth = bits
        pending_df = pending_df.join(overflow_df, "slot", "left_semi")
    return levels


def _assign_shards_with_directory(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, list[DirectoryLevel]]:
    hash_key = F.shiftrightunsigned(F.xxhash64("doc_id", "copy"), 64 - HASH_BITS)
    text_bytes = F.expr("bigint(coalesce(octet_length(row.text), 0))")
    keyed_df = number_duplicates(docs).withColumns(
        {"key": hash_key, "bytes": text_bytes, "found": F.lit(None)}
    )
    directory = build_directory(keyed_df.select("key", "bytes"), max_bytes)
    for bits, slots_df in directory:
        joined_df = keyed_df.withColumn("slot", _hash_prefix(bits)).join(
            slots_df.select("slot", "bucket"), "slot", "left"
        )
        keyed_df = joined_df.select(
            "row", "key", F.coalesce("found", "bucket").alias("found")
        )
    shard_exprs = {
        "shard": "concat('s', substring(bin(shiftleft(1L, found.depth) | found.prefix), 2))",
        "shard_bytes": "found.bytes",
        "oversized": f"found.bytes > {max_bytes}",
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in shard_exprs
    ]
    return (
        keyed_df.select(
            *passthrough_cols,
            *(F.expr(expr).alias(name) for name, expr in shard_exprs.items()),
        ),
        directory,
    )


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("key", HASH_BITS - bits)


def _split_buckets(
    keys_df: DataFrame, depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` to its shortest prefix that needs no further split, or null if none fits in ``bits``."""
    slots_df = keys_df.groupBy("slot").agg(
        F.sum("bytes").alias("slot_bytes"), F.count("*").alias("slot_rows")
    )
    bucket_window = Window.partitionBy("depth", "prefix")
    buckets_df = (
        slots_df.withColumn("depth", F.expr(f"explode(sequence({depth}, {bits}))"))
        .withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
        .withColumns(
            {
                "bytes": F.sum("slot_bytes").over(bucket_window),
                "rows": F.sum("slot_rows").over(bucket_window),
            }
        )
    )
    stop_condition = f"bytes <= {max_bytes} OR rows = 1 OR depth = {HASH_BITS}"
    shallowest_bucket = F.expr(
        f"min(if({stop_condition}, struct(depth, prefix, bytes), NULL)) AS bucket"
    )
    return buckets_df.groupBy("slot", "slot_bytes").agg(shallowest_bucket)
