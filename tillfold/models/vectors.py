"""Store feature vectors in long format (one row per feature), supporting any number of features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import safe_divide
from tillfold.operators.groups import Groups
from tillfold.operators.stores import BY_STORE


def compute_category_shares(sales: DataFrame) -> DataFrame:
    """Compute each non-null category's ``revenue`` and ``share`` of store revenue, excluding refunds."""
    category_revenue = (
        sales.filter("category IS NOT NULL")
        .groupBy("store_id", "category")
        .agg(F.expr("sum(greatest(revenue, 0)) AS revenue"))
        .filter("revenue > 0")
    )
    # Scale amounts to integers, which are exact as doubles, so equal mixes get identical shares.
    share = safe_divide(F.expr("revenue * 10000"), F.expr("store_total * 10000"))
    totals = Groups.of(category_revenue, BY_STORE).with_totals(
        store_total=F.sum("revenue")
    )
    return (
        totals.with_columns(share=share)
        .staged()
        .select(*category_revenue.columns, "share")
    )


def hash_uniform_sql(*keys: str) -> str:
    """Return SQL that hashes the keys to a deterministic, uniformly distributed value in (0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}"
