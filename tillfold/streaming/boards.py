"""Live per-store metrics, recomputed only for the stores present in each micro-batch.

Each class maintains two tables: running sales totals in ``sums`` and the derived results in ``board``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import sums
from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.operators.cleaning import clean_sales
from tillfold.operators.menu import compute_item_totals
from tillfold.operators.periods import filter_trailing_days, get_latest_date_per_group
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE, make_store_filter
from tillfold.operators.weekly import (
    KEY_FIGURES,
    aggregate_item_weeks,
    compute_key_figures,
)
from tillfold.sinks.saved_table import SavedTable, sum_by_key, upsert_by_key
from tillfold.streaming.live_table import LiveTable

_ITEM_DAY_KEYS = ("store_id", "sale_date", "item_name")


class LiveWeeklyMetrics(LiveTable):
    """Key metrics per store for the week ending on its latest sale date so far.

    That date never decreases, so late rows outside the trailing two weeks are not saved, and only
    dates within that window are read back.
    """

    name = "live_weekly_metrics"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        item_day_schema = (
            "store_id bigint, sale_date date, item_name string, quantity bigint,"
            " revenue decimal(38,4)"
        )
        metrics_schema = (
            "store_id bigint, total_revenue decimal(38,4), total_qty bigint, avg_daily double,"
            " wow_change double, top_seller string, slow_mover string, rising_star string,"
            " rising_star_pct double, start_date date, end_date date"
        )
        self.sums = SavedTable(
            spark,
            f"{self.folder}/sums",
            item_day_schema,
            sum_by_key(*_ITEM_DAY_KEYS),
            "sale_date",
        )
        self.board = SavedTable(
            spark, f"{self.folder}/board", metrics_schema, upsert_by_key("store_id")
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = clean_sales(batch_df)
        lookback_days = 2 * DAYS_PER_WEEK
        batch_ends_df = stage(get_latest_date_per_group(sales_df, BY_STORE))
        store_filter = make_store_filter(batch_ends_df)
        saved_ends_df = self.board.read(store_filter).selectExpr(
            "store_id", "end_date AS week_end"
        )
        ends_df = stage(
            batch_ends_df.union(saved_ends_df)
            .groupBy("store_id")
            .agg(F.expr("max(week_end) AS week_end"))
        )
        grouped_sales = filter_trailing_days(
            sales_df, ends_df, lookback_days, BY_STORE
        ).groupBy(*_ITEM_DAY_KEYS)
        self.sums.merge(grouped_sales.agg(*sums("quantity", "revenue")), str(batch_id))

        recent_totals_df = filter_trailing_days(
            self.sums.read(store_filter), ends_df, lookback_days, BY_STORE
        )
        metrics_df = compute_key_figures(
            aggregate_item_weeks(recent_totals_df, BY_STORE), BY_STORE
        )
        self.board.merge(metrics_df.select("store_id", *KEY_FIGURES), str(batch_id))

    def read(self) -> DataFrame:
        return self.board.read()


class LiveTopSellers(LiveTable):
    """Top items per store by units sold. All items are tracked, as refunds can move any into the top N."""

    name = "live_top_sellers"

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 3) -> None:
        super().__init__(spark, folder)
        item_schema = "item_name string, sold bigint, revenue decimal(38,4)"
        self.sums = SavedTable(
            spark,
            f"{self.folder}/sums",
            f"store_id bigint, {item_schema}",
            sum_by_key("store_id", "item_name"),
        )
        self.board = SavedTable(
            spark,
            f"{self.folder}/board",
            f"store_id bigint, position int, {item_schema}",
            upsert_by_key("store_id"),
        )
        self.length = top_n

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = compute_item_totals(clean_sales(batch_df), BY_STORE)
        increments_df = stage(
            totals_df.withColumnsRenamed(
                {"total_quantity": "sold", "total_revenue": "revenue"}
            )
        )
        self.sums.merge(increments_df, str(batch_id))

        items_df = self.sums.read(make_store_filter(increments_df))
        # Spark applies the row_number limit in each task before the shuffle, so a large menu
        # is never shuffled in full to a single partition.
        rank_window = Window.partitionBy("store_id").orderBy(
            F.desc("sold"), "item_name"
        )
        ranked_df = items_df.withColumn("position", F.row_number().over(rank_window))
        top_sellers_df = ranked_df.filter(F.col("position") <= self.length)
        self.board.merge(top_sellers_df, str(batch_id))

    def read(self) -> DataFrame:
        return self.board.read()
