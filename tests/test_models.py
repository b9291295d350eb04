"""Validate models and approximate results against brute-force references or held-out data."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import date_at_offset, create_df
from tillfold.models import categories, forecasts
from tillfold.models.peers import peer_stores
from tillfold.models.segments import segment_stores
from tillfold.models.suggestions import suggest_items
from tillfold.operators.cleaning import clean_sales
from tillfold.plans import chain, models
from tillfold.plans.sql import inline_dependencies
from tillfold.sources.tables import read_table

MIX_SCHEMA = "store_id bigint, category string, revenue bigint"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def run_sales_query(data_dir, sql):
    return run_sql(
        inline_dependencies(f"-- uses: item_sales, aged_sales\n{sql}"), data_dir
    ).to_pandas()


def load_category_mixes(data_dir):
    sql = "SELECT store_id, category, sum(revenue) AS revenue FROM load_sales WHERE revenue > 0 GROUP BY ALL"
    return to_category_mixes(run_sales_query(data_dir, sql))


def to_category_mixes(revenue_pdf):
    valid_pdf = revenue_pdf.dropna().astype({"revenue": float})
    pivot_pdf = valid_pdf.pivot_table(
        "revenue", "store_id", "category", "sum", fill_value=0
    )
    return pivot_pdf.div(pivot_pdf.sum(axis=1), axis=0)


def check_peers_and_get_recall(peers_pdf, mixes_pdf):
    """Validate the shape and distances of ``peers_pdf`` and return recall against exact nearest neighbors."""
    k, hits = min(5, len(mixes_pdf) - 1), 0
    assert len(peers_pdf) == k * len(mixes_pdf)
    for store, neighbors in peers_pdf.sort_values("position").groupby("store_id"):
        distances = np.sqrt(
            ((mixes_pdf.drop(store) - mixes_pdf.loc[store]) ** 2).sum(axis=1)
        )
        assert list(neighbors.position) == list(range(1, k + 1))
        assert (
            neighbors.peer_store_id.is_unique
            and neighbors.distance.is_monotonic_increasing
        )
        assert np.allclose(
            neighbors.distance, distances[neighbors.peer_store_id], rtol=0, atol=1e-12
        )
        hits += (neighbors.distance <= distances.nsmallest(k).max() + 1e-12).sum()
    return hits / len(peers_pdf)


def best_kmeans_inertia(points, k):
    """Return the lowest inertia (sum of squared distances) over 300 random restarts of k-means."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(300):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_item_forecast_beats_seasonal_naive_baseline(spark, large_dir, tmp_path):
    result_pdf = models.item_demand_forecast(spark, large_dir, str(tmp_path)).toPandas()

    error, naive_error = (
        (result_pdf[c] - result_pdf.actual_qty).abs().sum()
        for c in ("forecast_qty", "naive_qty")
    )
    assert error <= 0.9 * naive_error
    assert result_pdf.forecast_qty.between(0, 1e9).all()
    upcoming_pdf = spark.read.parquet(str(tmp_path / "item_forecast")).toPandas()
    assert {
        (d - result_pdf.sale_date.max()).days for d in set(upcoming_pdf.sale_date)
    } == set(range(1, 8))


def test_revenue_forecast_beats_naive_baseline_with_calibrated_intervals(
    spark, large_dir, tmp_path
):
    result_pdf = models.store_revenue_forecast(
        spark, large_dir, str(tmp_path)
    ).toPandas()

    actual = result_pdf.actual_revenue.astype(float)
    naive = result_pdf.naive_revenue.astype(float)
    assert (result_pdf.forecast - actual).abs().sum() <= 0.9 * (
        naive - actual
    ).abs().sum()
    assert 0.72 <= actual.between(result_pdf.low, result_pdf.high).mean() <= 0.88
    assert result_pdf.forecast.between(result_pdf.low, result_pdf.high).all()
    upcoming_pdf = spark.read.parquet(str(tmp_path / "revenue_forecast")).toPandas()
    assert {
        (d - result_pdf.sale_date.max()).days for d in set(upcoming_pdf.sale_date)
    } == set(range(1, 8))


@pytest.mark.parametrize(
    "forecast, keys, amount",
    [
        (forecasts.forecast_item_units, ["store_id", "item_name"], "quantity"),
        (forecasts.forecast_store_revenue, ["store_id"], "revenue"),
    ],
)
def test_forecasts_cover_test_week_without_leakage(
    spark, awkward_dir, forecast, keys, amount
):
    sales_df = clean_sales(read_table(spark, awkward_dir, "till_rows"))
    daily_totals, active_keys = Counter(), set()
    for *key, sale_date, value in (
        sales_df.select(*keys, "sale_date", amount).dropna().collect()
    ):
        daily_totals[*key, sale_date] += value
        if date_at_offset(35) <= sale_date <= date_at_offset(62):
            active_keys.add(tuple(key))
    backtest_df = forecast(sales_df).tested
    assert [row[: len(keys) + 3] for row in collect_sorted_rows(backtest_df)] == [
        (
            *key,
            date_at_offset(n),
            daily_totals[*key, date_at_offset(n)],
            daily_totals[*key, date_at_offset(n - 7)],
        )
        for key in sorted(active_keys)
        for n in range(63, 70)
    ]

    perturbed_test_df = sales_df.withColumn(
        amount, F.expr(f"if(sale_date > '{date_at_offset(62)}', 777, {amount})")
    )
    actual_col = backtest_df.columns[len(keys) + 1]
    assert collect_sorted_rows(
        forecast(perturbed_test_df).tested.drop(actual_col)
    ) == collect_sorted_rows(backtest_df.drop(actual_col))

    perturbed_history_df = sales_df.withColumn(
        amount, F.expr(f"if(sale_date < '{date_at_offset(7)}', 2, 1) * {amount}")
    )
    assert collect_sorted_rows(
        forecast(perturbed_history_df).upcoming
    ) != collect_sorted_rows(forecast(sales_df).upcoming)


def test_item_appeal_matches_iterative_fit_in_pandas(spark, awkward_dir):
    pairs_pdf = run_sales_query(
        awkward_dir,
        """SELECT store_id, item_name, sum(quantity)::DOUBLE AS units, count(DISTINCT sale_date) AS days
           FROM item_sales WHERE quantity > 0 GROUP BY ALL""",
    )

    def fit_factor(fixed_factor, key):
        sums = (
            pairs_pdf.assign(weight=pairs_pdf.days * fixed_factor)
            .groupby(key)[["units", "weight"]]
            .transform("sum")
        )
        return sums.units / sums.weight

    store_size = 1
    for _ in range(20):
        appeal = fit_factor(store_size, "item_name")
        store_size = fit_factor(appeal, "store_id")
    expected_pdf = (
        pairs_pdf.assign(raw_rate=fit_factor(1, "item_name"), appeal=appeal)
        .groupby("item_name")
        .agg(
            store_count=("days", "size"),
            raw_rate=("raw_rate", "first"),
            appeal=("appeal", "first"),
        )
    )
    assert_tables_equal(
        models.item_appeal(spark, awkward_dir),
        spark.createDataFrame(expected_pdf.reset_index()),
    )


def test_approx_item_reach_is_within_tolerance(spark, large_dir):
    exact_pdf = (
        run_sales_query(
            large_dir,
            """SELECT item_name, period, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
                  count(DISTINCT (store_id, sale_date)) AS store_days
           FROM (SELECT *, unnest(['all', strftime(sale_date, '%Y-%m')]) AS period FROM item_sales)
           GROUP BY ALL""",
        )
        .set_index(["item_name", "period"])
        .sort_index()
    )
    approx_pdf = (
        chain.approx_item_reach(spark, large_dir)
        .toPandas()
        .set_index(exact_pdf.index.names)
        .sort_index()
    )

    assert approx_pdf.row_count.equals(exact_pdf.row_count)
    assert ((approx_pdf - exact_pdf).abs() <= np.maximum(0.05 * exact_pdf, 1)).all(
        axis=None
    )


def test_categories_are_predicted_for_unseen_names(spark, large_dir):
    result_pdf = models.predict_category(spark, large_dir).toPandas()

    holdout_mask = result_pdf.item_name.map(
        lambda name: hashlib.md5(name.encode()).hexdigest()[0] in "012"
    )
    assert result_pdf.held_out.equals(holdout_mask & result_pdf.known_category.notna())
    assert (result_pdf.predicted_category == result_pdf.known_category)[
        result_pdf.held_out
    ].mean() >= 0.75
    assert set(result_pdf.predicted_category) <= set(
        result_pdf.known_category[~result_pdf.held_out].dropna()
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    sales_df = clean_sales(read_table(spark, awkward_dir, "till_rows"))
    relabeled_df = sales_df.withColumn(
        "category", F.expr("if(md5(item_name) < '3', 'Other', category)")
    )
    before_df, after_df = (
        categories.predict_categories(categories.label_items(df))
        for df in (sales_df, relabeled_df)
    )
    assert after_df.where("held_out").count() > 0
    assert_tables_equal(
        *(
            result_df.select("item_name", "predicted_category")
            for result_df in (before_df, after_df)
        )
    )


def test_peer_search_has_high_recall(spark, large_dir):
    assert (
        check_peers_and_get_recall(
            models.peer_stores(spark, large_dir).toPandas(),
            load_category_mixes(large_dir),
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "session, stores", [("spark", 3), ("spark", 400), ("cramped", 24)]
)
def test_peer_search_has_full_recall_when_a_third_of_mixes_are_identical(
    request, session, stores
):
    rng = np.random.default_rng(1)
    rows = [(store, "Mains", store + 1) for store in range(0, stores, 3)]
    rows += [
        (store, str(category), int(rng.integers(1, 50)))
        for store in range(stores)
        if store % 3
        for category in rng.choice(["Mains", "Drinks", "Soups", "Sweets"], 3)
    ]
    sales_df = create_df(request.getfixturevalue(session), rows, MIX_SCHEMA)
    assert (
        check_peers_and_get_recall(
            peer_stores(sales_df).toPandas(), to_category_mixes(sales_df.toPandas())
        )
        == 1
    )


def test_distances_include_categories_unique_to_one_store(spark):
    rows = [
        (store, f"Own {store}-{n}", n + store + 1)
        for store in range(4)
        for n in range(90)
    ]
    sales_df = create_df(spark, rows, MIX_SCHEMA)
    assert (
        check_peers_and_get_recall(
            peer_stores(sales_df).toPandas(), to_category_mixes(sales_df.toPandas())
        )
        == 1
    )


def test_peer_search_handles_sparse_high_cardinality_categories(spark):
    rng = np.random.default_rng(2)
    rows = [
        (store, category, int(rng.integers(low, 2 * low)))
        for store in range(3000)
        for category, low in ((f"Kind {store % 500}", 500), ("Drinks", 300))
    ]
    sales_df = create_df(spark, rows, MIX_SCHEMA)
    peers_pdf = peer_stores(sales_df).toPandas()
    assert (
        len(peers_pdf) == 15_000
        and (peers_pdf.store_id % 500 == peers_pdf.peer_store_id % 500).mean() >= 0.99
    )


def test_peer_search_expands_until_recall_target_is_met(spark):
    rng = np.random.default_rng(3)
    rows = [
        (store, str(n), int(rng.integers(1, 99)))
        for store in range(500)
        for n in range(40)
    ]
    sales_df = create_df(spark, rows, MIX_SCHEMA)
    peers_pdf = peer_stores(sales_df, trees=4, block_size=32).toPandas()
    assert (
        check_peers_and_get_recall(peers_pdf, to_category_mixes(sales_df.toPandas()))
        >= 0.9
    )


def test_segments_separate_stores_that_differ_only_in_rare_categories(spark):
    rows = [
        (store, f"Common {n}", 10 + (store + n) % 2)
        for store in range(60)
        for n in range(300)
    ]
    rows += [(store, f"Rare {store // 10}", 1500) for store in range(60)]
    stores_df, _ = segment_stores(create_df(spark, rows, MIX_SCHEMA))
    assignments = set(
        collect_sorted_rows(stores_df.selectExpr("store_id div 10 AS kind", "segment"))
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == 6


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segment_inertia_is_close_to_kmeans_reference(spark, data_root, tmp_path, size):
    mixes_pdf = load_category_mixes(f"{data_root}/{size}")
    result_pdf = models.store_segments(
        spark, f"{data_root}/{size}", str(tmp_path)
    ).toPandas()
    result_pdf = result_pdf.set_index("store_id").sort_index()

    centroids = mixes_pdf.groupby(result_pdf.segment).transform("mean")
    assert set(result_pdf.segment) == {1, 2, 3, 4, 5, 6}
    assert list(result_pdf.top_category) == list(mixes_pdf.idxmax(axis=1))
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(mixes_pdf - centroids, axis=1),
        rtol=0,
        atol=1e-12,
    )
    assert (result_pdf.distance**2).sum() <= 1.25 * best_kmeans_inertia(
        mixes_pdf.to_numpy(), 6
    )
    sizes_df = spark.read.parquet(str(tmp_path / "segments")).select(
        "segment", "store_count"
    )
    assert dict(sizes_df.collect()) == result_pdf.segment.value_counts().to_dict()


def test_equal_mixes_share_a_segment(spark):
    rows = [
        (store, name, units * store)
        for store in (1, 3, 7)
        for name, units in (("A", 1), ("B", 2))
    ]
    stores_df, _ = segment_stores(
        create_df(spark, [*rows, (8, "A", 5), (9, "A", -5), (9, None, 5)], MIX_SCHEMA)
    )
    by_store = {row.store_id: row for row in stores_df.collect()}
    assert (
        by_store[1].segment
        == by_store[3].segment
        == by_store[7].segment
        != by_store[8].segment
    )
    assert [row.distance for row in by_store.values()] == pytest.approx([0] * 4)


def test_suggestions_beat_popularity_baseline(spark, large_dir):
    menus_pdf = run_sales_query(
        large_dir,
        """SELECT store_id, item_name, md5(store_id || '|' || item_name) AS lot,
                  count(*) OVER menu >= 5 AND lot = min(lot) OVER menu AS hidden
           FROM (SELECT store_id, item_name FROM item_sales
                 GROUP BY ALL HAVING count(DISTINCT sale_date) >= 3)
           WINDOW menu AS (PARTITION BY store_id)""",
    )
    test_pairs, train_pairs = (
        set(zip(m.store_id, m.item_name))
        for m in (menus_pdf[menus_pdf.hidden], menus_pdf[~menus_pdf.hidden])
    )
    store_counts = Counter(item for _, item in train_pairs)
    ranked_items = sorted(store_counts, key=lambda item: (-store_counts[item], item))
    baseline_pairs = {
        (store, item)
        for store in set(menus_pdf.store_id)
        for item in [item for item in ranked_items if (store, item) not in train_pairs][
            :10
        ]
    }

    result_pdf = (
        models.suggest_menu_items(spark, large_dir)
        .toPandas()
        .sort_values(["store_id", "position"])
    )

    pairs = list(zip(result_pdf.store_id, result_pdf.item_name))
    assert (
        list(result_pdf.position) == list(range(1, 11)) * menus_pdf.store_id.nunique()
    )
    assert len(set(pairs) - train_pairs) == len(pairs) and set(
        result_pdf.item_name
    ) <= set(store_counts)
    assert result_pdf.groupby("store_id").score.is_monotonic_decreasing.all()
    assert list(result_pdf.is_hit) == [pair in test_pairs for pair in pairs]
    assert result_pdf.is_hit.sum() >= 1.1 * len(baseline_pairs & test_pairs)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_suggests_all_missing_items_up_to_the_limit(request, session):
    rows = [(1, name) for name in "ABCDEFGHIJKLM"] + [(2, "A"), (2, "Z")]
    menus_df = create_df(
        request.getfixturevalue(session), rows, "store_id bigint, item_name string"
    )
    suggestions = collect_sorted_rows(suggest_items(menus_df), "store_id", "item_name")
    assert suggestions == [(1, "Z")] + [(2, name) for name in "BCDEFGHIJK"]
