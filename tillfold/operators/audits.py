"""Data quality audits: dropped rows, coerced values and recoverable dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import sums, total
from tillfold.functions.dates import truncate_to_hour
from tillfold.functions.parsing import (
    has_fraction,
    is_below_one,
    parse_local_date,
    parse_sale_date,
)
from tillfold.operators.cleaning import conform_schema, parse_raw_rows
from tillfold.operators.stores import with_area

LOCAL_DATE_FORMATS = ("dd.MM.yyyy", "dd.MM.yyyy.", "yyyy/MM/dd")
FEED_COUNTS = ("rows_read", "bad_dates", "null_items", "zero_revenue_rows", "late_rows")


def with_raw_values(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse rows, preserving the original text in ``raw_date``, ``raw_quantity`` and ``raw_price``."""
    raw_cols = {
        "raw_date": "sale_date",
        "raw_quantity": "quantity",
        "raw_price": "unit_price",
    }
    df = conform_schema(raw).withColumns(
        {alias: F.expr(f"string({name})") for alias, name in raw_cols.items()}
    )
    return parse_raw_rows(df, date_formats)


def count_coercions(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count dropped rows, and retained rows with a value that was zeroed, truncated or nulled."""

    def was_zeroed(parsed_col: str, raw_col: str) -> Column:
        return F.when(F.col(parsed_col) == 0, ~is_below_one(raw_col)).otherwise(False)

    zeroed_quantity = was_zeroed("quantity", "raw_quantity")
    conditions = {
        "rows_kept": F.lit(True),
        "zeroed_quantities": zeroed_quantity,
        "zeroed_prices": was_zeroed("unit_price", "raw_price"),
        "truncated_quantities": has_fraction("raw_quantity") & ~zeroed_quantity,
        "negative_rows": F.expr(
            "quantity < 0 AND unit_price > 0 OR quantity > 0 AND unit_price < 0"
        ),
        "null_items": F.isnull("item_name"),
        "null_categories": F.isnull("category"),
    }
    has_valid_date = F.isnotnull("sale_date")
    return (
        with_raw_values(raw)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS rows_read"),
            F.expr("count_if(sale_date IS NULL) AS bad_dates"),
            *(
                F.count(F.when(has_valid_date & condition, 1)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def get_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that cleaning drops for an invalid date."""
    parsed = parse_raw_rows(raw.withColumn("_original", F.struct("*")))
    return parsed.filter("sale_date IS NULL").select("_original.*")


def recover_dates(
    raw: DataFrame, formats: Sequence[str] = LOCAL_DATE_FORMATS
) -> DataFrame:
    """Return the dropped rows, parsed, with the first matching format and the resulting date."""
    dates_by_format = {fmt: parse_local_date("raw_date", fmt) for fmt in formats}
    matches = (
        F.when(F.isnotnull(parsed_date), fmt)
        for fmt, parsed_date in dates_by_format.items()
    )
    return (
        with_raw_values(raw)
        .filter("sale_date IS NULL")
        .withColumns(
            {
                "matched_format": F.coalesce(*matches, F.expr("string(NULL)")),
                "sale_date": F.coalesce(
                    *dates_by_format.values(), F.expr("date(NULL)")
                ),
            }
        )
    )


def count_recovered_rows(
    raw: DataFrame, formats: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows kept and dropped with fallback ``formats``, and the kept rows that needed a fallback."""
    has_valid_date = F.isnotnull("sale_date")
    return (
        with_raw_values(raw, formats)
        .groupBy(*by)
        .agg(
            F.count_if(has_valid_date).alias("rows_kept"),
            F.count_if(has_valid_date & parse_sale_date("raw_date").isNull()).alias(
                "rows_recovered"
            ),
            F.count_if(~has_valid_date).alias("rows_dropped"),
            total("revenue", has_valid_date).alias("kept_revenue"),
        )
    )


def compute_feed_quality(
    raw: DataFrame, outlets: DataFrame, late_days: int = 2
) -> DataFrame:
    """Compute ``FEED_COUNTS`` per export hour and sales area. The last three exclude dropped rows."""
    exports = (
        parse_raw_rows(raw)
        .groupBy("store_id", "exported_at", "sale_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(sale_date) FILTER (WHERE item_name IS NULL) AS null_items"),
            F.expr(
                "count(sale_date) FILTER (WHERE quantity = 0 OR unit_price = 0) AS zero_revenue_rows"
            ),
        )
    )
    is_late = f"datediff(date(exported_at), sale_date) >= {late_days}"
    hour = truncate_to_hour("exported_at").alias("hour_start")
    return (
        with_area(exports, outlets)
        .groupBy(hour, "sales_area")
        .agg(
            F.expr("sum(row_count) AS rows_read"),
            F.expr("sum(if(sale_date IS NULL, row_count, 0)) AS bad_dates"),
            *sums("null_items", "zero_revenue_rows"),
            F.expr(f"sum(if({is_late}, row_count, 0)) AS late_rows"),
        )
    )
