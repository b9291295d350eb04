import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import date_at_offset, create_sales_df
from tillfold.functions.wordings import Wordings
from tillfold.operators import weekly
from tillfold.operators.cleaning import clean_sales
from tillfold.operators.reports import format_weekly_report
from tillfold.plans.sql import load_statement
from tillfold.plans.weekly import corrected_weekly_metrics
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.tables import read_table


def test_weeks_end_on_given_date_with_inclusive_bounds(spark):
    sales_df = create_sales_df(
        spark, *((offset, "Pie", 1, 1) for offset in (2, 3, 9, 10, 16, 17))
    )
    assert collect_sorted_rows(
        weekly.filter_two_weeks(sales_df, week_end=date_at_offset(16)),
        "sale_date",
        "period",
    ) == [
        (date_at_offset(3), "previous"),
        (date_at_offset(9), "previous"),
        (date_at_offset(10), "current"),
        (date_at_offset(16), "current"),
    ]


def test_new_items_have_zero_growth_and_unsold_items_are_not_slow_movers(spark):
    sales_df = create_sales_df(
        spark,
        (0, "Ale", 1, 100),
        (0, "Bun", 1, 100),
        (8, "Ale", 1, 50),
        (9, "Cod", 2, 250),
    )
    assert weekly.weekly_metrics(sales_df).first().asDict() == {
        "total_revenue": 550,
        "total_qty": 3,
        "avg_daily": 275,
        "wow_change": 175,
        "top_seller": "Cod",
        "slow_mover": "Ale",
        "rising_star": "Cod",
        "rising_star_pct": 0,
        "start_date": date_at_offset(8),
        "end_date": date_at_offset(9),
    }
    changes_df = weekly.compute_item_changes(weekly.filter_two_weeks(sales_df))
    assert collect_sorted_rows(changes_df, "item_name", "change_pct") == [
        ("Ale", -50),
        ("Bun", -100),
        ("Cod", 0),
    ]


@pytest.mark.parametrize(
    "first_price, second_price", [("3.10", "4.70"), ("4.70", "3.10")]
)
def test_growth_ties_are_broken_by_ascending_item_name(
    spark, first_price, second_price
):
    sales_df = create_sales_df(
        spark,
        (0, "Ale", 2, first_price),
        (7, "Ale", 3, first_price),
        (0, "Bun", 2, second_price),
        (7, "Bun", 3, second_price),
    )
    assert weekly.weekly_metrics(sales_df).first().rising_star == "Ale"


def test_maximum_amounts_do_not_lose_precision(spark):
    max_amount = 10**14 - 1
    sales_df = create_sales_df(
        spark,
        (0, "Ale", 1, "0.0001"),
        (7, "Ale", max_amount, max_amount),
        (7, "Bun", 1, 1),
    )
    metrics = weekly.weekly_metrics(sales_df).first()
    assert (metrics.total_revenue, metrics.rising_star) == (max_amount**2 + 1, "Ale")


def test_grouped_metrics_match_separate_run_per_group(spark, awkward_dir):
    sales_df = clean_sales(read_table(spark, awkward_dir, "till_rows"))
    grouped_df = weekly.weekly_metrics(sales_df, ["category"])
    for predicate in ("category IS NULL", "category = 'Drinks'"):
        assert_tables_equal(
            grouped_df.filter(predicate).drop("category"),
            weekly.weekly_metrics(sales_df.filter(predicate)),
        )


def test_corrected_metrics_match_metrics_of_corrected_sales(spark, awkward_dir):
    corrected_sales = run_sql(
        load_statement("merge_corrected_exports"), awkward_dir
    ).drop_columns("exported_at")
    expected_df = weekly.weekly_metrics(
        spark.createDataFrame(corrected_sales), ["store_id"]
    )
    assert_tables_equal(corrected_weekly_metrics(spark, awkward_dir), expected_df)


def test_report_layout(spark):
    sales_df = create_sales_df(
        spark,
        (0, "Ale", 1, 2000),
        (0, "Bun", 1, 10),
        (7, "Ale", 1, "1214.505"),
        (9, "Bun", 2, 10),
    )
    metrics_df = weekly.compute_key_figures(
        weekly.aggregate_item_weeks(weekly.filter_two_weeks(sales_df))
    )
    [text] = (
        metrics_df.selectExpr("*", "'en' AS lang")
        .select(format_weekly_report(Wordings.stock()))
        .first()
    )
    assert text.split("\n") == [
        "=" * 50,
        "  The Week in Sales",
        "  Mar 10 - Mar 12, 2025",
        "=" * 50,
        "  Revenue....................... €1,234.50 (-38.6% WoW)",
        "  Units sold.................... 3",
        "  Revenue per open day.......... €617.25",
        "  Earned most................... Ale",
        "  Earned least.................. Bun",
        "  Grew fastest.................. Bun (+100%)",
        "=" * 50,
    ]


def test_explicit_week_end_prunes_date_partitions(spark, tmp_path, capsys):
    sales_df = create_sales_df(spark, (0, "Ale", 1, 1), (30, "Ale", 2, 1))
    partitioned_df = OutputFolder(spark, str(tmp_path)).save_table(
        "sales", sales_df, ["sale_date"]
    )
    weekly.weekly_metrics(
        clean_sales(partitioned_df), ["store_id"], date_at_offset(30)
    ).explain("formatted")
    [partition_filters] = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    )
    assert (
        str(date_at_offset(17)) in partition_filters
        and str(date_at_offset(30)) in partition_filters
    )
