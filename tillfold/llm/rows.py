"""Filter documents, number duplicates and take samples of bounded size."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small, null_safe_join


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Return the rows whose annotations satisfy ``condition``, unchanged even if column names collide."""
    original_col = f"row_{uuid.uuid4().hex}"
    return (
        annotate(docs.withColumn(original_col, F.struct("*")))
        .filter(condition)
        .select(f"{original_col}.*")
    )


def number_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row as ``doc_id``, ``copy`` and a ``row`` struct of all its original columns.

    ``copy`` is a zero-based index among rows with the same ``doc_id``, treating null as a regular ID.
    Only rows with a duplicate ID are shuffled.
    """
    nested = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_ids = broadcast_if_small(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    columns = "doc_id", F.expr("0L AS copy"), "row"
    if duplicate_ids.isEmpty():
        return nested.select(*columns)
    unique, duplicates = (
        null_safe_join(nested, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    sort_keys = {
        "digest": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    numbered = Groups.of(duplicates.withColumns(sort_keys), ["doc_id"]).with_position(
        "place", list(sort_keys)
    )
    return unique.select(*columns).union(
        numbered.select("doc_id", F.expr("place - 1 AS copy"), "row")
    )


def bounded_sample(
    docs: DataFrame, group_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct documents per group, ranked from 1 in ``draw``.

    Selects the lowest ``doc_id`` hashes, so the sample does not depend on partitioning. Groups are
    counted and prefiltered first, so little more than the sample is shuffled.
    """
    group_sizes = broadcast_if_small(
        docs.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    candidates = null_safe_join(docs, group_sizes, group_cols).filter(
        sample_key * F.col("group_size") < 1.25 * size + 50
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(sample_key, "doc_id")
    )
    ranked = (
        candidates.drop("group_size")
        .dropDuplicates([*group_cols, "doc_id"])
        .withColumn("draw", rank)
    )
    return ranked.filter(F.col("draw") <= size)
