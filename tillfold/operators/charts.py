"""Data sources and labels for the six charts of the weekly and menu jobs."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.wordings import SERBIAN

Label = tuple[str, str] | None


class Chart(NamedTuple):
    """A chart definition: its source ``table``, plotted columns and labels."""

    table: str
    point: str
    amount: str
    title: Label
    point_axis: Label = None
    amount_axis: Label = None


# Titles and axis labels, in English and Serbian.
_REVENUE_LABEL = ("Revenue (€)", "Prihod (€)")
WEEK_CHARTS = {
    "daily_revenue": Chart(
        "week_by_day",
        "date_label",
        "revenue",
        ("Daily Revenue", "Dnevni Prihod"),
        ("Date", "Datum"),
        _REVENUE_LABEL,
    ),
    "week_category_revenue": Chart(
        "week_by_category",
        "category",
        "revenue",
        ("Revenue by Category", "Prihod po Kategoriji"),
    ),
    "week_item_revenue": Chart(
        "week_by_item",
        "item_name",
        "revenue",
        ("Top Items by Revenue", "Top Stavke po Prihodu"),
        amount_axis=_REVENUE_LABEL,
    ),
}
MENU_CHARTS = {
    "item_performance": Chart(
        "menu_items",
        "item_name",
        "total_revenue",
        ("Best Performers (Revenue)", "Najbolji po Prihodu"),
        amount_axis=_REVENUE_LABEL,
    ),
    "weekday_heatmap": Chart(
        "menu_heatmap",
        "item_name",
        "quantity",
        ("Sales Heatmap: Items × Day of Week", "Mapa Prodaje: Stavke × Dan u Nedelji"),
        amount_axis=("Quantity", "Količina"),
    ),
    "category_revenue": Chart(
        "menu_categories",
        "category",
        "total_revenue",
        ("Category Revenue Breakdown", "Prihod po Kategoriji"),
    ),
}
CHART_POINTS_SCHEMA = (
    "store_id bigint, chart string, lang string, title string, point_axis string, amount_axis string,"
    " point string, weekday int, day_name string, amount decimal(38,4)"
)


def build_chart_labels(stores: DataFrame, charts: Mapping[str, Chart]) -> DataFrame:
    """Build the title and axis labels for each store and ``chart``, localized to the store's ``lang``."""

    def localize(label: Label) -> Column:
        english, serbian = label or (None, None)
        return (
            F.when(F.col("lang") == SERBIAN, serbian).otherwise(english).cast("string")
        )

    fields = "title", "point_axis", "amount_axis"
    labels = (
        F.struct(
            F.lit(name).alias("chart"),
            *(localize(getattr(chart, field)).alias(field) for field in fields),
        )
        for name, chart in charts.items()
    )
    return stores.select("store_id", "lang", F.inline(F.array(*labels)))


def build_chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build all labelled chart points (``CHART_POINTS_SCHEMA``) from the saved tables, keyed by name."""

    def select_points(name: str, chart: Chart) -> DataFrame:
        df = tables[chart.table]
        day_cols = (
            ("weekday", "day_name")
            if "weekday" in df.columns
            else ("int(NULL)", "string(NULL)")
        )
        columns = (
            "store_id",
            f"'{name}'",
            chart.point,
            *day_cols,
            f"CAST({chart.amount} AS DECIMAL(38,4))",
        )
        return df.selectExpr(*columns).toDF(
            "store_id", "chart", "point", "weekday", "day_name", "amount"
        )

    all_points = reduce(
        DataFrame.union,
        (select_points(*entry) for entry in (WEEK_CHARTS | MENU_CHARTS).items()),
    )
    return (
        tables["week_labels"]
        .union(tables["menu_labels"])
        .join(all_points, ["store_id", "chart"])
    )
