"""Enrich per-store rows with attributes from the store dimension table.

The table grows with the chain, so it has no broadcast hint: Spark picks the join strategy by size.
Callers aggregate before joining to it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.wordings import resolve_language
from tillfold.operators.joins import broadcast_if_small

BY_STORE = ("store_id",)


def with_language(df: DataFrame, outlets: DataFrame, how: str = "left") -> DataFrame:
    """Add each store's ``lang``, defaulting to English for stores missing from ``outlets``."""
    joined = df.join(outlets.select("store_id", "lang"), "store_id", how)
    return joined.withColumn("lang", resolve_language(F.col("lang")))


def with_area(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add ``sales_area``, which is null for stores with no area or missing from ``outlets``."""
    return df.join(outlets.select("store_id", "sales_area"), "store_id", "left")


def get_all_stores(raw_df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return every store in either input with its language, even if all its rows are invalid."""
    return with_language(raw_df.select("store_id").distinct(), outlets, how="full")


def make_store_filter(reference_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters a DataFrame to the stores present in ``reference_df``."""
    store_ids = broadcast_if_small(reference_df.select("store_id").distinct())
    return lambda df: df.join(store_ids, "store_id", "left_semi").select(*df.columns)
