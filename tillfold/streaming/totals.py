"""Live totals by date, updated as late rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import SALES_TOTALS, sales_totals, sums
from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.jobs.uploads import load_uploads
from tillfold.operators.cleaning import clean_sales, filter_valid_dates
from tillfold.operators.exports import keep_last_upload, last_uploads
from tillfold.operators.stores import with_area
from tillfold.sinks.saved_table import SavedTable, sum_by_key, reaggregate_with
from tillfold.streaming.live_table import LiveTable

_STORE_DAY_KEYS = ("store_id", "sale_date")
_WINDOW_KEYS = ("window_end", "sales_area", "category")
_TOTALS_SCHEMA = "row_count bigint, total_quantity bigint, total_revenue decimal(38,4)"


class DailyTotals(LiveTable):
    """Row count, quantity, revenue and latest export timestamp per store and sale date."""

    name = "daily_totals"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"store_id bigint, sale_date date, {_TOTALS_SCHEMA}, last_exported_at timestamp_ntz"
        self.days = SavedTable(
            spark,
            self.folder,
            schema,
            sum_by_key(*_STORE_DAY_KEYS, latest=["last_exported_at"]),
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        last_export = F.expr("max(exported_at) AS last_exported_at")
        self.days.merge(
            clean_sales(batch_df)
            .groupBy(*_STORE_DAY_KEYS)
            .agg(*sales_totals(), last_export),
            str(batch_id),
        )

    def read(self) -> DataFrame:
        return self.days.read()


class UploadedTotals(LiveTable):
    """Totals per store and sale date, from the store's latest upload with rows for that date."""

    name = "uploaded_totals"
    source = "upload_files"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = (
            "store_id bigint, sale_date date, uploaded_at timestamp_ntz, file_id bigint"
        )
        self.days = SavedTable(
            spark,
            self.folder,
            f"{key_schema}, {_TOTALS_SCHEMA}",
            reaggregate_with(keep_last_upload),
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(
            last_uploads(filter_valid_dates(load_uploads(batch_df))), str(batch_id)
        )

    def read(self) -> DataFrame:
        return self.days.read().drop("uploaded_at")


class SlidingWeeklyTotals(LiveTable):
    """Totals per sales area and category over a seven-day window that slides by one day.

    Rows are pre-aggregated by day, so only the daily totals are exploded into their seven windows.
    """

    name = "sliding_weeks"

    def __init__(self, spark: SparkSession, folder: str, outlets: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = (
            f"window_end date, sales_area string, category string, {_TOTALS_SCHEMA}"
        )
        self.windows = SavedTable(spark, self.folder, schema, sum_by_key(*_WINDOW_KEYS))
        self.outlets = outlets

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = clean_sales(batch_df).filter("category IS NOT NULL")
        store_totals_df = sales_df.groupBy(*_STORE_DAY_KEYS, "category").agg(
            *sales_totals()
        )
        window_totals_df = (
            with_area(store_totals_df, self.outlets)
            .groupBy("sale_date", "sales_area", "category")
            .agg(*sums(*SALES_TOTALS))
            .withColumn("ahead", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1}))"))
            .withColumn("window_end", F.date_add("sale_date", "ahead"))
            .groupBy(*_WINDOW_KEYS)
            .agg(*sums(*SALES_TOTALS))
        )
        self.windows.merge(window_totals_df, str(batch_id))

    def read(self) -> DataFrame:
        return self.windows.read()
