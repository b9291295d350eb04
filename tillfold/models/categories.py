"""Predict an item's category from its name and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import max_struct_by
from tillfold.operators.cleaning import filter_named_items
from tillfold.operators.joins import null_safe_join
from tillfold.operators.staging import stage


def label_items(sales: DataFrame) -> DataFrame:
    """Return each item's most frequent category as ``known_category``, and its mean ``log_price``.

    About 3/16 of the labeled items are marked ``held_out``, based on a hash of the item name.
    """
    price_filter = "FILTER (WHERE unit_price > 0)"
    price_counts = (
        filter_named_items(sales).groupBy("item_name", "category", "unit_price").count()
    )
    category_stats = price_counts.groupBy("item_name", "category").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(
            f"sum(count * CAST(ln(unit_price) AS DECIMAL(6,3))) {price_filter} AS log_prices"
        ),
        F.expr(f"sum(count) {price_filter} AS priced_rows"),
    )
    items = category_stats.groupBy("item_name").agg(
        max_struct_by("row_count", "category")["category"].alias("known_category"),
        F.expr("double(sum(log_prices)) / sum(priced_rows) AS log_price"),
    )
    return items.withColumn(
        "held_out", F.expr("known_category IS NOT NULL AND md5(item_name) < '3'")
    )


def predict_categories(items: DataFrame) -> DataFrame:
    """Add ``predicted_category``, training on the ``label_items`` rows that are not held out.

    The features are word tokens, character 4-grams (robust to typos) and a price bucket. Each
    feature votes for its most frequent category, weighted by how reliably it predicts that
    category. Items with no features seen in training fall back to the most frequent category.
    """
    label = F.expr("if(held_out, NULL, known_category)")
    items = stage(items.withColumn("label", label))
    features = stage(_extract_features(items))
    top_label = max_struct_by("count", "label", "count")
    rules = (
        features.filter("label IS NOT NULL")
        .groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            top_label["label"].alias("guess"),
            (top_label["count"] / (F.sum("count") + 1)).alias("reliability"),
        )
    )
    predictions = (
        null_safe_join(features, rules, ["clue"])
        .groupBy("item_name", "guess")
        .agg(F.expr("sum(weight * bigint(1e9 * pow(reliability, 4))) AS votes"))
        .groupBy("item_name")
        .agg(max_struct_by("votes", "guess")["guess"].alias("guess"))
    )
    [default_category] = (
        items.groupBy("label")
        .count()
        .agg(max_struct_by("count", "label")["label"])
        .first()
    )
    return items.join(predictions, "item_name", "left").select(
        "item_name",
        "known_category",
        "held_out",
        F.coalesce("guess", F.lit(default_category)).alias("predicted_category"),
    )


def _extract_features(items: DataFrame) -> DataFrame:
    words = items.selectExpr(
        "item_name",
        "label",
        r"explode(array_distinct(regexp_extract_all(lower(item_name), r'[\p{L}\p{M}\p{N}]+', 0))) AS word",
    )
    ngram_offsets = words.withColumn(
        "start", F.expr("explode(sequence(1, greatest(1, length(word) - 1)))")
    )
    priced_items = items.filter("log_price IS NOT NULL")

    def select_feature(df: DataFrame, feature_sql: str, weight: int) -> DataFrame:
        return df.selectExpr(
            "item_name", "label", f"{feature_sql} AS clue", f"{weight} AS weight"
        )

    return (
        select_feature(words, "'word ' || word", 4)
        .union(
            select_feature(
                ngram_offsets, "'piece ' || substring(' ' || word || ' ', start, 4)", 1
            )
        )
        .union(select_feature(priced_items, "'price ' || floor(4 * log_price)", 4))
    )
