"""Process queued run requests into a single table of each store's current reports and posts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.jobs.inputs import Inputs
from tillfold.operators import posts, reports
from tillfold.operators.advice import assess_items
from tillfold.operators.cleaning import clean_sales
from tillfold.operators.digest import preaggregate_sales
from tillfold.operators.menu import compute_category_mix
from tillfold.operators.periods import batch_number
from tillfold.operators.requests import (
    MENU_ANALYSIS,
    POST_PREFIX,
    WEEKLY_REPORT,
    validate_requests,
    last_requested,
    route_requests,
)
from tillfold.operators.staging import stage, stage_and_measure
from tillfold.operators.stores import BY_STORE, make_store_filter
from tillfold.operators.weekly import compute_key_figures_as_of
from tillfold.session import run_concurrently
from tillfold.sinks.saved_table import SavedTable, appending, reaggregate_with

_WORK_ITEM_COLUMNS = (
    "batch",
    "store_id",
    "output_name",
    "requested_at",
    "request_id",
    "lang",
)
_SCHEMA = (
    "store_id bigint, output_name string, requested_at timestamp_ntz, request_id bigint,"
    " lang string, text string"
)


def process_requests(
    requests: DataFrame, inputs: Inputs, output_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the requested outputs into ``current_outputs`` in batches and return that table.

    Requests processed by an earlier run are skipped, and sales are aggregated only for requesting stores.
    Each batch processes only the latest request per output, and all batches share the same sales scans.
    A saved output is overwritten only by a later request, so the result does not depend on batch
    boundaries or order, and retries after an interruption are idempotent.
    """
    spark = requests.sparkSession
    outputs_table = SavedTable(
        spark,
        f"{output_dir}/current_outputs",
        _SCHEMA,
        reaggregate_with(last_requested),
    )
    processed_table = SavedTable(
        spark, f"{output_dir}/served_requests", "request_id bigint", appending
    )
    pending_df, pending_count = stage_and_measure(
        requests.join(processed_table.read(), "request_id", "left_anti"), F.count("*")
    )
    if pending_count:
        outputs_df = _render_outputs(pending_df, inputs, batches)
        for batch in range(batches):
            outputs_table.merge(outputs_df.filter(F.col("batch") == batch))
        processed_table.merge(pending_df)
    return outputs_table.read()


def _render_outputs(requests: DataFrame, inputs: Inputs, batches: int) -> DataFrame:
    spark = requests.sparkSession
    accepted_df = validate_requests(requests).filter("status = 'accepted'")
    sales = clean_sales(inputs.rows.transform(make_store_filter(accepted_df)))
    work_items_df, summary = run_concurrently(
        spark,
        partial(_build_work_items, requests, sales, batches),
        lambda: stage(preaggregate_sales(sales, BY_STORE)),
    )
    rendered_dfs = run_concurrently(
        spark,
        partial(_render_weekly_reports, work_items_df, sales, inputs),
        partial(_render_menu_analyses, work_items_df, summary, inputs),
        partial(_render_posts, work_items_df, summary, inputs),
    )
    return reduce(DataFrame.unionByName, rendered_dfs)


def _build_work_items(requests: DataFrame, sales: DataFrame, batches: int) -> DataFrame:
    """Return one row per output to write in each batch, keeping the latest request."""
    outputs_df = route_requests(requests, sales).withColumns(
        {
            "batch": batch_number(requests, "requested_at", batches),
            "output_name": F.explode("outputs"),
        }
    )
    return stage(
        last_requested(outputs_df.select(*_WORK_ITEM_COLUMNS, "week_end"), "batch")
    )


def _render_weekly_reports(
    orders: DataFrame, sales: DataFrame, inputs: Inputs
) -> DataFrame:
    requested_df = orders.filter(F.col("output_name") == WEEKLY_REPORT)
    key_figures_df = requested_df.join(
        compute_key_figures_as_of(sales, requested_df, BY_STORE),
        ["store_id", "week_end"],
    )
    return stage(
        key_figures_df.select(
            *_WORK_ITEM_COLUMNS,
            reports.format_weekly_report(inputs.wordings).alias("text"),
        )
    )


def _render_menu_analyses(
    orders: DataFrame, summary: DataFrame, inputs: Inputs
) -> DataFrame:
    requested_df = orders.filter(F.col("output_name") == MENU_ANALYSIS)
    items = assess_items(summary, BY_STORE).staged()
    categories = compute_category_mix(summary, BY_STORE)
    entries = reports.build_menu_entries(items, categories, BY_STORE)
    store_langs_df = requested_df.select("store_id", "lang").distinct()
    rendered_df = reports.concat_report_lines(
        reports.render_menu_lines(entries, store_langs_df, inputs.wordings, BY_STORE),
        BY_STORE,
    )
    return stage(
        requested_df.join(rendered_df, store_langs_df.columns).select(
            *_WORK_ITEM_COLUMNS, "text"
        )
    )


def _render_posts(orders: DataFrame, summary: DataFrame, inputs: Inputs) -> DataFrame:
    featured_df = (
        orders.filter(F.col("output_name").startswith(POST_PREFIX))
        .withColumn("content_type", F.replace("output_name", F.lit(POST_PREFIX)))
        .join(
            posts.select_featured_items(summary, BY_STORE),
            ["store_id", "content_type"],
            "left",
        )
    )
    rendered_df = posts.compose_posts(featured_df, inputs.descriptions, inputs.wordings)
    return stage(rendered_df.select(*_WORK_ITEM_COLUMNS, "text"))
