"""End-to-end tests for the reporting jobs: saved outputs, overwrite behavior and validation."""

import uuid
from pathlib import Path

import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import HEADER, date_at_offset, create_df, write_tables
from tillfold import cli
from tillfold.functions.wordings import Wordings
from tillfold.plans import loading, posts, reporting, weekly
from tillfold.plans.sql import load_statement, inline_dependencies
from tillfold.plans.steps.outputs import localize
from tillfold.sinks.outputs import OutputFolder

CHARTS = {
    "week_by_day": "daily_revenue",
    "week_by_category": "week_category_revenue",
    "week_by_item": "week_item_revenue",
    "menu_items": "revenue_position",
    "menu_heatmap": "weekday_heatmap",
    "menu_categories": "category_revenue",
}


def test_full_suite_overwrites_previous_output_and_saves_chart_data(
    spark, tmp_path, awkward_dir, caplog
):
    (tmp_path / "notes.txt").write_text("not ours")
    serbian_df = reporting.full_suite(spark, awkward_dir, str(tmp_path), lang="sr")
    assert collect_sorted_rows(serbian_df.select("lang").distinct()) == [("sr",)]

    texts_df = reporting.full_suite(spark, awkward_dir, str(tmp_path))

    assert_tables_equal(texts_df, run_sql(load_statement("full_suite"), awkward_dir))
    for chart, statement_name in CHARTS.items():
        saved_df = spark.read.parquet(str(tmp_path / "charts" / chart))
        assert_tables_equal(
            saved_df, run_sql(load_statement(statement_name), awkward_dir)
        )
    assert (tmp_path / "notes.txt").exists()
    assert (
        f"Dropped {run_sql(load_statement('recover_dates'), awkward_dir).num_rows} rows"
        in caplog.text
    )


def test_report_is_not_saved_for_store_with_empty_week(spark, tmp_path, awkward_dir):
    texts_df = reporting.weekly_report(
        spark, awkward_dir, str(tmp_path), "en", str(date_at_offset(36))
    )

    sql = f"""-- uses: weekly_texts
        SELECT store_id, lang, text FROM weekly_texts WHERE week_end = '{date_at_offset(36)}' AND lang = 'en'"""
    saved_df = OutputFolder(spark, str(tmp_path)).saved_texts().drop("output_name")
    assert collect_sorted_rows(saved_df, "store_id") == [(1,), (2,), (5,), (7,)]
    assert set(
        collect_sorted_rows(
            spark.createDataFrame(run_sql(inline_dependencies(sql), awkward_dir))
        )
    ) <= set(collect_sorted_rows(saved_df))
    assert collect_sorted_rows(texts_df.where("text LIKE 'No data%'"), "store_id") == [
        (3,),
        (4,),
        (6,),
        (8,),
    ]


@pytest.mark.parametrize(
    "argument", [{"command": "weekly"}, {"lang": "de"}, {"lang": ""}]
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, tmp_path, awkward_dir, argument
):
    with pytest.raises(ValueError, match="Unknown"):
        reporting.full_suite(spark, awkward_dir, str(tmp_path), **argument)
    assert not list(tmp_path.iterdir())


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path, awkward_dir):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "ledger.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        loading.load_sales(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "sales" / "ledger.csv").exists()


def test_request_queue_replay_is_idempotent_across_batch_counts(
    spark, tmp_path, awkward_dir
):
    expected = run_sql(load_statement("replace_saved_outputs"), awkward_dir)
    for num_batches in (3, 1):
        assert_tables_equal(
            reporting.replace_saved_outputs(
                spark, awkward_dir, str(tmp_path), num_batches
            ),
            expected,
        )
        assert len(list((tmp_path / "current_outputs" / "parts").iterdir())) == 3


def test_single_week_of_history_can_be_overwritten(
    spark, tmp_path, awkward_dir, empty_dir
):
    full_history = weekly.weekly_metrics_history(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    weeks = set(full_history["week_end"].to_pylist())

    remaining_df = weekly.weekly_metrics_history(
        spark, empty_dir, str(tmp_path), week_end=date_at_offset(27)
    )
    assert (
        {row.week_end for row in remaining_df.collect()}
        == weeks - {date_at_offset(27)}
        != weeks
    )
    assert_tables_equal(
        weekly.weekly_metrics_history(
            spark, awkward_dir, str(tmp_path), date_at_offset(27)
        ),
        full_history,
    )
    with pytest.raises(ValueError, match="does not end a week"):
        weekly.weekly_metrics_history(
            spark, awkward_dir, str(tmp_path), date_at_offset(28)
        )


def test_valid_and_quarantined_counts_reconcile_with_input(
    spark, tmp_path, awkward_dir, caplog
):
    valid_count = loading.load_sales(spark, awkward_dir, str(tmp_path)).count()
    audit_pdf = loading.coercion_audit(spark, awkward_dir, str(tmp_path)).toPandas()
    dropped_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert (audit_pdf.rows_kept.sum(), audit_pdf.rows_read.sum()) == (
        valid_count,
        valid_count + dropped_count,
    )
    assert f"Dropped {dropped_count} rows" in caplog.text


def test_each_named_dish_gets_one_post_per_language(spark, tmp_path):
    template = "{item}: {description} #{tag}"
    wordings = [
        ("post_daily_special", "en", template),
        ("prompt_daily_special", "sr", "!"),
    ]
    data_dir = write_tables(
        tmp_path, wordings=wordings, dish_descriptions=[("New Pie", "Warm")]
    )
    # The stub generator responds only to the Serbian prompt.
    posts_df = posts.dish_posts(
        spark, data_dir, ["New Pie", "New Pie", None], ["de", "sr"], {"!": "Pita!"}.get
    )
    assert collect_sorted_rows(posts_df.drop("prompt")) == [
        ("New Pie", "de", "en", "New Pie: Warm #NewPie"),
        ("New Pie", "sr", "sr", "Pita!"),
    ]


def test_custom_keys_are_localized_and_unknown_codes_are_uppercased(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wordings=[("greeting", "en", "Hello")],
        outlets=[(1, None, None, "sr")],
    )
    assert collect_sorted_rows(
        localize(spark, data_dir).where("text_key != wording")
    ) == [(1, "sr", "greeting", "Hello")]
    codes_df = create_df(
        spark, [("en", "remove"), ("en", "rename")], "lang string, action string"
    )
    label = Wordings.stock().text_for("action", "action", ["remove"])
    assert collect_sorted_rows(codes_df.select(label.alias("label"))) == [
        ("RENAME",),
        ("RETIRE",),
    ]


def test_disabling_plain_files_removes_stale_text_files(spark, tmp_path):
    texts_df = create_df(
        spark, [(1, "en", "Report")], "store_id bigint, lang string, text string"
    )
    for plain_files in (True, False):
        OutputFolder(spark, str(tmp_path), plain_files).save_texts(
            "weekly_report", texts_df
        )
        assert len(list(tmp_path.rglob("*.txt"))) == plain_files


def test_posts_fall_back_to_templates_without_generator(spark, awkward_dir):
    origins_df = posts.generated_posts(spark, awkward_dir).select("origin").distinct()
    assert collect_sorted_rows(origins_df) == [("template",)]


def test_cli_generates_reports_from_single_file(spark, tmp_path):
    sales_path = tmp_path / "sales.csv"
    output_dir = tmp_path / "out"
    sales_path.write_text(
        f"{HEADER}\n2025-03-03,Fish Pie,Mains,2,6\n2025-03-10,Fish Pie,Mains,3,6\n"
    )

    cli.main(
        [
            "all",
            "-i",
            str(sales_path),
            "-o",
            str(output_dir),
            "--lang",
            "sr",
            "--plain-files",
            "--generator",
            "string:capwords",
        ]
    )

    texts = {
        file.parent.relative_to(output_dir).as_posix(): file.read_text()
        for file in output_dir.rglob("*.txt")
    }
    assert len(texts) == 5
    assert "€18.00 (+50.0% WoW)" in texts["plain/weekly_report/store_id=1/lang=sr"]
    assert "[IZDVOJITI] Fish Pie" in texts["plain/menu_analysis/store_id=1/lang=sr"]
    assert (
        "5 Orders Of Fish Pie"
        in texts["plain/social/store_id=1/content_type=top_seller/lang=sr"]
    )


def test_cli_lists_and_runs_plans(spark, tmp_path, awkward_dir, capsys):
    cli.main(["plans"])
    assert "trading_gaps" in capsys.readouterr().out
    cli.main(["plan", "trading_gaps", "-i", awkward_dir, "-o", str(tmp_path)])
    saved_df = spark.read.parquet(str(tmp_path / "results" / "trading_gaps"))
    assert_tables_equal(saved_df, run_sql(load_statement("trading_gaps"), awkward_dir))
    with pytest.raises(SystemExit):
        cli.main(
            ["menu", "-i", awkward_dir, "-o", str(tmp_path), "--week-end", "2025-03-09"]
        )
