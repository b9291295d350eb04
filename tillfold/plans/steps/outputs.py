"""Steps that resolve each store's translations and write reports and posts without chart data."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.functions.wordings import resolve_translations
from tillfold.operators.joins import broadcast_if_small
from tillfold.operators.requests import MENU_ANALYSIS, WEEKLY_REPORT
from tillfold.operators.stores import get_all_stores
from tillfold.plans import _data
from tillfold.plans.steps.menu import menu_report_text
from tillfold.plans.steps.posts import content_bundle
from tillfold.plans.steps.weekly import weekly_report_text
from tillfold.session import run_concurrently
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.tables import read_table


def localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every label and template in each store's language, falling back to English."""
    translations = broadcast_if_small(
        resolve_translations(read_table(spark, data_dir, "wordings"))
    )
    stores = get_all_stores(
        _data.till_rows(spark, data_dir), _data.outlets(spark, data_dir)
    )
    return stores.join(translations, "lang").select(
        "store_id", "lang", "text_key", "wording"
    )


def write_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the weekly reports and menu analyses, and return all text outputs in the folder."""
    output = OutputFolder.at(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output.save_texts(WEEKLY_REPORT, weekly_report_text(spark, data_dir)),
        lambda: output.save_texts(MENU_ANALYSIS, menu_report_text(spark, data_dir)),
    )
    return output.saved_texts()


def write_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the posts and return all text outputs in the folder."""
    output = OutputFolder.at(spark, output_dir)
    output.save_posts(content_bundle(spark, data_dir))
    return output.saved_texts()
