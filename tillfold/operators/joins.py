"""Join helpers for grouping keys that may be null or heavily skewed."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.operators.staging import stage_and_measure
from tillfold.session import MAX_BROADCAST_BYTES, limit

_BYTES_PER_FIELD = 24
_NUM_SALTS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Unless ``right`` is broadcast, both sides are shuffled immediately before the join. Adaptive
    query execution needs this plan shape to split a skewed key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


class TableStats(NamedTuple):
    """Statistics collected for a staged table."""

    fits_broadcast: bool
    has_nulls: bool
    also: Any


def stage_and_estimate_size(
    df: DataFrame, also: str = "0"
) -> tuple[DataFrame, TableStats]:
    """Stage ``df`` and check its size against ``spark.tillfold.maxBroadcastBytes``; ``also`` is an extra aggregate."""
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *length_exprs])
    any_null = " OR ".join(f"`{name}` IS NULL" for name in df.columns)
    max_bytes = limit(df.sparkSession, MAX_BROADCAST_BYTES)
    stats_expr = f"struct(coalesce(sum({row_bytes}), 0) <= {max_bytes}, count(if({any_null}, 1, NULL)) > 0, {also})"
    staged, stats = stage_and_measure(df, F.expr(stats_expr))
    return staged, TableStats(*stats)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage ``df`` and add a broadcast hint only if it fits within the broadcast limit.

    Spark estimates an aggregate's size from its input, so it would shuffle all the sales to join a tiny one.
    """
    staged, stats = stage_and_estimate_size(df)
    return F.broadcast(staged) if stats.fits_broadcast else staged


def split_join_candidates(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that cannot.

    The lookup keys are broadcast as a bounded bitmap (a single-hash Bloom filter), so key types must
    match on both sides. The false positive rate rises as the bitmap fills.
    """
    num_words = max(
        1, limit(df.sparkSession, MAX_BROADCAST_BYTES) // (2 * _BYTES_PER_FIELD)
    )
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {num_words})")
    mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.expr(f"(coalesce(_bits, 0L) & {mask}) != 0")
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a staged DataFrame to a lookup table with one row per key, avoiding skew on any key.

    A lookup too large to broadcast uses a salted join. Each lookup row is replicated only for the
    salts that occur with its key, so rare keys add no overhead.
    """
    lookup, stats = stage_and_estimate_size(lookup)
    if stats.fits_broadcast:
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("*"), F.lit(_NUM_SALTS)))
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")
