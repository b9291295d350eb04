"""Parse and clean raw rows into the typed sales used by every analysis.

Rows are dropped only for an invalid date. An invalid quantity or price becomes 0 and a placeholder
name becomes null, so the rest of the row is still usable. Rows are not deduplicated.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import coalesce_zero
from tillfold.functions.parsing import (
    parse_local_date,
    parse_name,
    parse_price,
    parse_quantity,
    parse_sale_date,
)

log = logging.getLogger(__name__)

# The five sales columns and their types after cleaning.
SALES_TYPES = {
    "sale_date": "date",
    "item_name": "string",
    "category": "string",
    "quantity": "bigint",
    "unit_price": "decimal(18,4)",
}
_PARSERS = {
    "sale_date": parse_sale_date,
    "item_name": parse_name,
    "category": parse_name,
    "quantity": parse_quantity,
    "unit_price": parse_price,
}


def conform_schema(raw: DataFrame) -> DataFrame:
    """Ensure all five sales columns exist, each as either a string or its target type.

    Source files use ``date`` for ``sale_date``. Missing columns become null, with a warning; extras are kept.
    """
    if "sale_date" not in raw.columns:
        raw = raw.withColumnRenamed("date", "sale_date")
    source_types = dict(raw.dtypes)
    if missing := [name for name in SALES_TYPES if name not in source_types]:
        log.warning("The sales lack the columns %s", ", ".join(missing))
    casts = {
        name: (F.col(name) if name in source_types else F.lit(None)).cast("string")
        for name, target_type in SALES_TYPES.items()
        if source_types.get(name) not in ("string", target_type)
    }
    if source_types.get("sale_date", "").startswith("timestamp"):
        casts["sale_date"] = F.col("sale_date").cast("date")
    return raw.withColumns(casts) if casts else raw


def parse_raw_rows(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse every raw row and add its revenue. An invalid ``sale_date`` becomes null.

    Dates that are not ``yyyy-MM-dd`` fall back to the first matching format in ``date_formats``.
    """
    df = conform_schema(raw)
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    parsed_cols = {
        name: parse(name) for name, parse in _PARSERS.items() if name in string_cols
    }
    for numeric_col in ("quantity", "unit_price"):
        parsed_cols.setdefault(numeric_col, coalesce_zero(numeric_col))
    if "sale_date" in parsed_cols:
        # Wrap the date in explode() so it is parsed once. Otherwise the optimizer would inline
        # the parsing into every filter and join condition that references the column.
        fallback_dates = (parse_local_date("sale_date", fmt) for fmt in date_formats)
        parsed_cols["sale_date"] = F.explode(
            F.array(F.coalesce(parsed_cols["sale_date"], *fallback_dates))
        )
    select_exprs = [f"`{name}`" for name in df.columns if name != "revenue"]
    select_exprs.insert(
        select_exprs.index("`unit_price`") + 1, "quantity * unit_price AS revenue"
    )
    return df.withColumns(parsed_cols).selectExpr(*select_exprs)


def clean_sales(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows and drop those with an invalid date. Idempotent, and supports streaming input."""
    return filter_valid_dates(parse_raw_rows(raw, date_formats))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep parsed or pre-aggregated rows with a non-null ``sale_date``."""
    return df.filter("sale_date IS NOT NULL")


def filter_named_items(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``item_name``."""
    return sales.filter("item_name IS NOT NULL")


def log_dropped_rows(count: int, source: str = "the input") -> None:
    """Log the number of rows dropped for an invalid date, as a warning if it is nonzero."""
    level = logging.WARNING if count else logging.INFO
    log.log(level, "Dropped %d rows of %s for their date", count, source)
