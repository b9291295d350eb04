"""Read and write job outputs.

Each output has its own subfolder, which a run overwrites in full. Reruns and restarts are therefore
idempotent: they leave no duplicate or stale data and do not touch anything else in the folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillfold.folders import Folder
from tillfold.operators.charts import build_chart_points
from tillfold.operators.requests import MENU_ANALYSIS, POST_PREFIX, WEEKLY_REPORT
from tillfold.session import resolve_output_dir
from tillfold.sources.tables import empty_table

_POSTS_DIR = "social"


@dataclass(frozen=True)
class OutputFolder:
    """A folder that stores text outputs as UTF-8 JSON Lines, one per line, and tables as Parquet.

    With ``plain_files``, each text is also written to its own .txt file for direct distribution.
    This scales to thousands of stores, but not millions.
    """

    spark: SparkSession
    path: str
    plain_files: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "OutputFolder":
        """Return the output folder at ``path``, defaulting to a new one in the shared directory."""
        return cls(spark, resolve_output_dir(spark, path))

    def save_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and read it back."""
        _make_overwrite_writer(df, *partition_by).parquet(self._folder(name).claim())
        return self._read_like(name, df)

    def save_partition(
        self, name: str, df: DataFrame, column: str, day: date
    ) -> DataFrame:
        """Overwrite the partition where ``column`` equals ``day`` and read back the whole table."""
        _make_overwrite_writer(df.drop(column)).parquet(
            f"{self._folder(name).claim()}/{column}={day.isoformat()}"
        )
        return self._read_like(name, df)

    def save_texts(
        self,
        name: str,
        texts: DataFrame,
        key: str = "store_id",
        kinds: Sequence[str] = ("lang",),
    ) -> DataFrame:
        """Overwrite the named text output, partitioned by ``kinds``, and read it back."""
        _make_overwrite_writer(texts, *kinds).json(self._folder(name).claim())
        self._folder(name).mark_complete()
        saved_df = self._read_texts(name, texts.schema.toDDL()).select(*texts.columns)
        plain_dir = self._folder(f"plain/{name}")
        if self.plain_files or plain_dir.is_claimed():
            # If plain_files is disabled, an empty overwrite clears the files from earlier runs.
            plain_df = saved_df.select(key, *kinds, "text").filter(
                F.lit(self.plain_files)
            )
            _make_overwrite_writer(plain_df, key, *kinds).text(plain_dir.claim())
        return saved_df

    def save_posts(self, posts: DataFrame) -> DataFrame:
        """Overwrite the posts, partitioned by content type and language, and read them back."""
        texts = posts.select("store_id", "content_type", "lang", "item_name", "text")
        return self.save_texts(_POSTS_DIR, texts, kinds=["content_type", "lang"])

    def saved_texts(self) -> DataFrame:
        """Read all saved reports and posts, labeled by ``output_name``. Incomplete outputs are skipped."""
        schema = "store_id bigint, lang string, text string, content_type string"
        output_names = {
            WEEKLY_REPORT: F.lit(WEEKLY_REPORT),
            MENU_ANALYSIS: F.lit(MENU_ANALYSIS),
            _POSTS_DIR: F.concat(F.lit(POST_PREFIX), "content_type"),
        }
        outputs = (
            self._read_texts(folder, schema).select(
                "store_id", name.alias("output_name"), "lang", "text"
            )
            for folder, name in output_names.items()
        )
        return reduce(DataFrame.unionByName, outputs)

    def saved_charts(self) -> DataFrame:
        """Read the chart points saved by the weekly and menu jobs, with titles and axis labels."""
        charts_dir = self._folder("charts")
        names = (name for name in charts_dir.names() if not name.startswith("."))
        return build_chart_points(
            {name: self.spark.read.parquet((charts_dir / name).path) for name in names}
        )

    def saved_days(self, name: str, column: str) -> list[date]:
        """List the existing partition dates of a table partitioned by ``column``."""
        partition_specs = (entry.partition("=") for entry in self._folder(name).names())
        return [
            date.fromisoformat(day) for key, _, day in partition_specs if key == column
        ]

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path) / name

    def _read_like(self, name: str, df: DataFrame) -> DataFrame:
        saved_df = self.spark.read.schema(df.schema).parquet(self._folder(name).path)
        return saved_df.select(*(f"`{column}`" for column in df.columns))

    def _read_texts(self, name: str, schema: str) -> DataFrame:
        if not self._folder(name).is_complete():
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            mode="FAILFAST", maxStringLen=2**31 - 1
        )
        return reader.json(self._folder(name).path)


def _make_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)
