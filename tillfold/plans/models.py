"""Forecasts, store segments and suggestions. Models that can be evaluated log and save their scores."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillfold.models import categories, demand, forecasts, peers, segments, suggestions
from tillfold.operators.staging import stage
from tillfold.plans import _data
from tillfold.session import run_concurrently
from tillfold.sinks.outputs import OutputFolder

log = logging.getLogger(__name__)


def item_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily units per store and item.

    Returns the backtest for the last week and saves the forecast for the next week.
    """
    backtest, forecast = forecasts.forecast_item_units(
        _data.read_sales(spark, data_dir)
    )
    scores = backtest.selectExpr(
        "avg(abs(forecast_qty - actual_qty)) AS mean_error",
        "avg(abs(naive_qty - actual_qty)) AS naive_mean_error",
    )
    output = OutputFolder.at(spark, output_dir)
    output.save_table("item_forecast", forecast)
    _report_test_scores(output, "item_forecast", scores)
    return backtest


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily revenue per store with an 80% prediction interval.

    Returns the backtest for the last week and saves the forecast for the next week.
    """
    backtest, forecast = forecasts.forecast_store_revenue(
        _data.read_sales(spark, data_dir)
    )
    scores = backtest.selectExpr(
        "avg(abs(forecast - actual_revenue)) AS mean_error",
        "avg(abs(double(naive_revenue - actual_revenue))) AS naive_mean_error",
        "avg(int(actual_revenue BETWEEN low AND high)) AS share_within_range",
    )
    output = OutputFolder.at(spark, output_dir)
    output.save_table("revenue_forecast", forecast)
    _report_test_scores(output, "revenue_forecast", scores)
    return backtest


def item_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's popularity, controlling for the size of the stores that sell it."""
    return demand.item_appeal(_data.read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand."""
    return demand.price_elasticity(_data.read_sales(spark, data_dir))


def item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's eight-week trend per store, in units per day."""
    return demand.item_trends(_data.read_sales(spark, data_dir))


def predict_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's category from its name and price, and evaluate on held-out names."""
    items = categories.label_items(_data.read_sales(spark, data_dir))
    predictions = stage(categories.predict_categories(items))
    scores = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_names",
        "avg(int(predicted_category <=> known_category)) AS accuracy",
    )
    _report_test_scores(OutputFolder.at(spark, output_dir), "categories", scores)
    return predictions


def peer_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's five most similar stores by category mix, for use as benchmarks."""
    return peers.peer_stores(_data.read_sales(spark, data_dir))


def store_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster stores into six segments by category mix. Saves each segment's size and mean mix."""
    stores, profiles = segments.segment_stores(_data.read_sales(spark, data_dir))
    OutputFolder.at(spark, output_dir).save_table("segments", profiles)
    return stores


def suggest_menu_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest ten dishes for each store to add, and evaluate on one held-out item per menu."""
    menus = suggestions.hold_out_one_item(
        suggestions.get_store_menus(_data.read_sales(spark, data_dir))
    )
    train_menus = menus.filter("NOT is_hidden").drop("is_hidden")
    suggested, popularity_hits = run_concurrently(
        spark,
        lambda: stage(
            suggestions.with_hits(suggestions.suggest_items(train_menus), menus)
        ),
        lambda: suggestions.count_hits(
            suggestions.suggest_items(train_menus, segments=1), menus
        ),
    )
    scores = suggested.selectExpr(
        "count_if(is_hit) AS hits", f"{popularity_hits}L AS popularity_hits"
    )
    _report_test_scores(OutputFolder.at(spark, output_dir), "suggestions", scores)
    return suggested


def _report_test_scores(output: OutputFolder, model: str, scores: DataFrame) -> None:
    saved = output.save_table(f"scores/{model}", scores)
    log.info("Test scores of %s: %s", model, saved.first().asDict())
