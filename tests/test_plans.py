"""Compare plans with their reference SQL on sample, edge-case and empty data, and with large groups split."""

from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import pytest
from pyspark.sql import DataFrameWriter

from tests.cluster import assert_scalable_plan
from tests.comparing import assert_tables_equal, run_sql
from tillfold.plans.catalog import PLANS
from tillfold.plans.sql import has_statement, load_statement

END_TO_END_PLANS = [
    name for name, plan in PLANS.items() if ".steps." not in plan.__module__
]
SIZE_DEPENDENT_PLANS = [
    "full_suite",
    "requested_week_metrics",
    "week_category_revenue",
    "week_item_revenue",
    "item_performance",
    "chain_item_performance",
    "weekday_heatmap",
    "chain_recommendations",
    "recommendation_changes",
    "store_league",
    "item_mix_vs_chain",
    "item_abc_classes",
    "approx_top_volume_items",
    "price_outliers",
    "approx_price_quantiles",
]
CASES = [
    *(("awkward", name) for name in PLANS),
    *(("sample", name) for name in END_TO_END_PLANS if has_statement(name)),
    *(("empty", name) for name in END_TO_END_PLANS),
    *(("sliced", name) for name in SIZE_DEPENDENT_PLANS),
]
CASES = [
    (data, name)
    for data, name in CASES
    if name not in ("csv_folder_totals", "folder_suite")
]


@pytest.fixture(scope="module")
def settings(spark, cramped, data_root, awkward_dir, empty_dir):
    return {
        "awkward": (spark, awkward_dir),
        "sample": (spark, f"{data_root}/sf0.001"),
        "empty": (spark, empty_dir),
        "sliced": (cramped, awkward_dir),
    }


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Check the query plan before each checkpoint or write, since both truncate the result's lineage."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable_plan(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        for name in ("parquet", "json", "text", "csv", "save"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(getattr(DataFrameWriter, name), attrgetter("_df")),
            )
        yield


@pytest.fixture(scope="module")
def runs(request, settings, checked_steps):
    """Submit the selected cases to a thread pool, since query planning dominates runtime on small data."""

    def run_case(data, name):
        result_df = PLANS[name](*settings[data])
        return result_df, result_df.toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(run_case, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_plan(runs, settings, data, name):
    result_df, arrow_table = runs[data, name].result()

    assert data == "empty" or arrow_table.num_rows > 0
    if has_statement(name):
        assert_tables_equal(
            arrow_table, run_sql(load_statement(name), settings[data][1])
        )
    assert_scalable_plan(result_df)
