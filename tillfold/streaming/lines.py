"""Append-only live tables of individual sales lines."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import in_lookback_windows
from tillfold.jobs.loading import MOVED_LINE, SALES_LINE_SCHEMA
from tillfold.operators.cleaning import (
    clean_sales,
    filter_valid_dates,
    log_dropped_rows,
    parse_raw_rows,
)
from tillfold.operators.exports import LINE, line_runs
from tillfold.operators.gathering import gathered_distinct
from tillfold.operators.joins import split_join_candidates
from tillfold.sinks.saved_table import SavedTable, appending
from tillfold.streaming.live_table import LiveTable


class LiveSales(LiveTable):
    """Typed sales rows with a valid date. The number of dropped rows is logged per batch."""

    name = "live_sales"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = SavedTable(
            spark, self.folder, f"{SALES_LINE_SCHEMA}, remark string", appending
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in self.lines.applied_batches():
            observation = Observation()
            parsed_df = parse_raw_rows(batch_df).observe(
                observation, F.expr("count(*) - count(sale_date) AS dropped")
            )
            self.lines.merge(filter_valid_dates(parsed_df), str(batch_id))
            log_dropped_rows(observation.get["dropped"], f"batch {batch_id}")

    def read(self) -> DataFrame:
        return self.lines.read()


class DeduplicatedLines(LiveTable):
    """Exported lines, deduplicated regardless of how often or how late they are redelivered.

    Duplicates share the same ``exported_at``, so the table is partitioned by export day and each batch
    is checked only against the days it contains. Lines from a new export are shuffled only once.
    """

    name = "first_copies"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{SALES_LINE_SCHEMA}, export_day date"
        self.lines = SavedTable(spark, self.folder, schema, appending, "export_day")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = batch_df.withColumn("export_day", F.expr("date(exported_at)"))
        lines_df = clean_sales(raw_df).select("export_day", *MOVED_LINE)
        if self.lines.applied_batches():
            [export_days] = raw_df.agg(F.collect_set("export_day")).first()
            existing_df = (
                self.lines.read()
                .filter(in_lookback_windows("export_day", export_days, 1))
                .select(*LINE)
            )
            candidates_df, new_df = split_join_candidates(
                lines_df, existing_df, ["export_id"]
            )
            lines_df = new_df.unionByName(
                candidates_df.join(existing_df, list(LINE), "left_anti")
            )
        deduplicated_df = gathered_distinct(
            lines_df, "export_day", line_runs(), sized_like=raw_df
        )
        self.lines.merge(
            parse_raw_rows(deduplicated_df), str(batch_id), is_gathered=True
        )

    def read(self) -> DataFrame:
        return self.lines.read().drop("export_day")
