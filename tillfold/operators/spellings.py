"""Fuzzy-match item names to find spelling variants of the same item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import max_struct_by, sums
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.components import find_connected_components
from tillfold.operators.groups import Groups
from tillfold.operators.joins import null_safe_join
from tillfold.operators.staging import stage


def cluster_item_names(sales: DataFrame) -> DataFrame:
    """Cluster similar item names and assign each cluster a canonical name.

    Names are connected if their normalized forms are within edit distance 1. Each connected
    component is a cluster, and its most frequent spelling is the ``canonical_name``.
    """
    names = (
        filter_named_items(sales)
        .groupBy("item_name")
        .agg(F.expr("count(*) AS row_count"), *sums("revenue"))
    )
    names = stage(names.withColumn("text", normalize_name("item_name")))
    # Names are short but explode into many splits, so partition by count rather than by data size.
    nodes = names.select("text").repartition(
        sales.sparkSession.sparkContext.defaultParallelism, "text"
    )
    nodes = stage(nodes.distinct().withColumn("node", F.monotonically_increasing_id()))
    components = nodes.join(
        find_connected_components(build_one_edit_edges(nodes)), "node", "left"
    )
    members = null_safe_join(
        names, components.selectExpr("text", "coalesce(root, node) AS root"), ["text"]
    )
    clusters = Groups.of(members, ["root"]).with_totals(
        most_used=max_struct_by("row_count", "item_name"),
        cluster_size=F.count("*"),
        cluster_revenue=F.sum("revenue"),
    )
    return clusters.select(
        "item_name",
        F.expr("most_used.item_name AS canonical_name"),
        "row_count",
        "cluster_size",
        "cluster_revenue",
    )


def normalize_name(name_col: str) -> Column:
    """Apply Unicode NFKC normalization, lowercase the name, and collapse and trim whitespace."""
    # Spark has no function for NFKC, but ships the ICU library for its collations.
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name_col, F.lit(True)
    )
    return F.trim(F.regexp_replace(F.lower(normalized), r"\p{IsWhite_Space}+", " "))


def build_one_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from ``node`` to a smaller ``root`` that connect ``text`` values one edit apart.

    Each string is split into a prefix and suffix at every position, both with and without dropping
    a character. Strings that share a (prefix, suffix) pair differ by exactly one edit, so linking
    each to the smallest node is enough: edges scale with the number of strings, not pairs.
    Prefixes and suffixes are shuffled as 64-bit hashes to limit shuffle size for long names.
    """
    splits = nodes.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS place"
    ).selectExpr(
        "node",
        "xxhash64(left(text, place div 2)) AS before",
        "xxhash64(substring(text, (place + 1) div 2 + 1)) AS after",
    )
    shared_splits = (
        splits.groupBy("before", "after")
        .agg(F.expr("min(node) AS root"), F.expr("count(*) AS texts"))
        .filter("texts > 1")
    )
    edges = null_safe_join(splits, shared_splits, ["before", "after"]).filter(
        "node != root"
    )
    return edges.select("node", "root").distinct()
