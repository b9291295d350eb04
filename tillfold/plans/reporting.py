"""The weekly, menu and social jobs, run on a schedule or at a store's request.

The jobs pass their ``loading`` arguments, such as ``date_formats`` and ``on_error``, to ``Inputs.at``.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.labels import snake_to_title
from tillfold.jobs.inputs import Inputs
from tillfold.jobs.requests import process_requests
from tillfold.jobs.suite import run_suite
from tillfold.jobs.uploads import count_files_per_store, generate_report_per_file
from tillfold.operators.audits import LOCAL_DATE_FORMATS, count_recovered_rows
from tillfold.operators.requests import (
    ALL,
    MENU,
    MENU_ANALYSIS,
    POST_PREFIX,
    REPORT,
    SOCIAL,
    WEEKLY_REPORT,
    route_requests,
)
from tillfold.operators.stores import BY_STORE
from tillfold.plans import _data
from tillfold.session import run_concurrently
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.uploads import read_uploads


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lang: str | None = None,
    week_end: date | str | None = None,
    **loading,
) -> DataFrame:
    """Generate each store's weekly sales report. Saves the reports that have data, and their chart data."""
    inputs = Inputs.at(spark, data_dir, **loading)
    output = OutputFolder.at(spark, output_dir)
    return run_suite(REPORT, inputs, output, lang, week_end)[REPORT]


def menu_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lang: str | None = None,
    **loading,
) -> DataFrame:
    """Generate each store's menu analysis. Saves the analyses that have data, and their chart data."""
    inputs = Inputs.at(spark, data_dir, **loading)
    output = OutputFolder.at(spark, output_dir)
    return run_suite(MENU, inputs, output, lang)[MENU]


def social_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lang: str | None = None,
    **loading,
) -> DataFrame:
    """Generate each store's three posts from templates. Saves them by content type and language."""
    inputs = Inputs.at(spark, data_dir, **loading)
    output = OutputFolder.at(spark, output_dir)
    return run_suite(SOCIAL, inputs, output, lang)[SOCIAL]


def full_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lang: str | None = None,
    command: str = ALL,
    **loading,
) -> DataFrame:
    """Run all three jobs, or the one selected by ``command``, and return all saved texts."""
    output = OutputFolder.at(spark, output_dir)
    run_suite(command, Inputs.at(spark, data_dir, **loading), output, lang)
    return output.saved_texts()


def folder_suite(
    spark: SparkSession, files_dir: str, output_dir: str | None = None, **loading
) -> DataFrame:
    """Run all three jobs on per-store file directories. Returns five texts per store, with file counts."""
    inputs = Inputs.at(spark, files_dir, kind="files", **loading)
    results = run_suite(ALL, inputs, OutputFolder.at(spark, output_dir))
    labels_by_job = {
        REPORT: (F.lit(WEEKLY_REPORT), F.expr("string(NULL)")),
        MENU: (F.lit(MENU_ANALYSIS), F.expr("string(NULL)")),
        SOCIAL: (
            F.concat(F.lit(POST_PREFIX), "content_type"),
            snake_to_title("content_type"),
        ),
    }
    texts = (
        results[job].select(
            "store_id", name.alias("output_name"), "lang", title.alias("title"), "text"
        )
        for job, (name, title) in labels_by_job.items()
    )
    return (
        reduce(DataFrame.union, texts)
        .join(count_files_per_store(inputs.files), "store_id", "left")
        .fillna(0)
    )


def local_date_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = LOCAL_DATE_FORMATS,
) -> DataFrame:
    """Generate each store's weekly report with local date formats enabled, and count recovered rows."""
    counts = count_recovered_rows(
        _data.till_rows(spark, data_dir), date_formats, BY_STORE
    )
    reports = weekly_report(spark, data_dir, output_dir, date_formats=date_formats)
    return counts.join(reports, "store_id", "right").fillna(0)


def labelled_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **loading
) -> DataFrame:
    """Run the weekly and menu jobs and return data for their six charts, in each store's language."""
    inputs = Inputs.at(spark, data_dir, **loading)
    output = OutputFolder.at(spark, output_dir)
    run_concurrently(
        spark, *(partial(run_suite, job, inputs, output) for job in (REPORT, MENU))
    )
    return output.saved_charts()


def weekly_report_per_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate an independent weekly report from each uploaded file. Saves those that have data."""
    return generate_report_per_file(
        read_uploads(spark, data_dir),
        _data.outlets(spark, data_dir),
        _data.wordings(spark, data_dir),
        OutputFolder.at(spark, output_dir),
    )


def dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's acceptance status and the outputs it will produce."""
    routed = route_requests(
        _data.read_requests(spark, data_dir), _data.read_sales(spark, data_dir)
    )
    return routed.select(
        "request_id",
        "store_id",
        "lang",
        "status",
        F.array_join("outputs", ",").alias("outputs"),
    )


def replace_saved_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Process all run requests and return the saved table of each store's latest requested outputs."""
    inputs = Inputs.at(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    saved = process_requests(
        _data.read_requests(spark, data_dir), inputs, output.path, batches
    )
    return saved.drop("requested_at")
