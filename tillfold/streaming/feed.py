"""Live tables that monitor the feed's data quality and export activity."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.operators.audits import FEED_COUNTS, compute_feed_quality
from tillfold.operators.exports import daily_spells, join_spells
from tillfold.sinks.saved_table import SavedTable, sum_by_key, reaggregate_with
from tillfold.streaming.live_table import LiveTable


class FeedQuality(LiveTable):
    """Counts of invalid dates, missing names, zero-price rows and late rows per export hour and sales area."""

    name = "feed_quality"

    def __init__(self, spark: SparkSession, folder: str, outlets: DataFrame) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in FEED_COUNTS)
        schema = f"hour_start timestamp_ntz, sales_area string, {counts_schema}"
        self.hours = SavedTable(
            spark, self.folder, schema, sum_by_key("hour_start", "sales_area")
        )
        self.outlets = outlets

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.merge(compute_feed_quality(batch_df, self.outlets), str(batch_id))

    def read(self) -> DataFrame:
        return self.hours.read()


class TillActivity(LiveTable):
    """Export sessions per till, split by inactivity gaps of more than 48 hours.

    A late row that bridges the gap between two sessions merges them.
    """

    name = "till_activity"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "store_id bigint, till_id bigint, first_export timestamp_ntz,"
            " last_export timestamp_ntz, row_count bigint"
        )
        self.spells = SavedTable(
            spark, self.folder, schema, reaggregate_with(join_spells)
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.spells.merge(join_spells(daily_spells(batch_df)), str(batch_id))

    def read(self) -> DataFrame:
        return self.spells.read()
