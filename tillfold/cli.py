"""Command-line interface for running the reporting jobs or any plan by name."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillfold.functions.wordings import LANGUAGES
from tillfold.jobs.inputs import INPUT_KINDS, Inputs
from tillfold.jobs.suite import run_suite
from tillfold.models.chat import ChatModel
from tillfold.operators.requests import ALL, MENU, REPORT, SOCIAL
from tillfold.plans.catalog import PLANS
from tillfold.session import session_builder
from tillfold.sinks.outputs import OutputFolder
from tillfold.sources.listing import ERROR_POLICIES, RAISE

log = logging.getLogger(__name__)

_JOBS = {
    REPORT: "save each store's weekly sales report and its chart data",
    MENU: "save each store's menu analysis and its chart data",
    SOCIAL: "save each store's three social posts",
    ALL: "run all three jobs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Invalid arguments exit before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        parser.print_help()
    elif args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:26}{inspect.getdoc(plan).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tillfold").setLevel(
            logging.WARNING if args.quiet else logging.INFO
        )
        handler = _run_plan if args.command == "plan" else _run_jobs
        handler(session_builder().getOrCreate(), args)
        log.info("Saved under %s", args.output)


def _run_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    run_suite(
        args.command,
        Inputs.at(
            spark,
            args.input,
            args.lookups,
            args.input_kind,
            args.on_error,
            args.date_format,
        ),
        OutputFolder(spark, args.output, args.plain_files),
        lang=args.lang,
        week_end=args.week_end,
        generator=args.generator or ChatModel.from_settings(spark),
    )


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = PLANS[args.name]
    writes_output = "output_dir" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, args.input, output_dir=args.output)
        if writes_output
        else plan(spark, args.input)
    )
    if args.save_result or not writes_output:
        OutputFolder(spark, args.output).save_table(f"results/{args.name}", result_df)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "-i", "--input", required=True, help="a data folder, or CSV or .xlsx files"
    )
    common_parser.add_argument(
        "-o", "--output", required=True, help="the folder to save into"
    )
    common_parser.add_argument(
        "-q", "--quiet", action="store_true", help="log warnings only"
    )

    parser = argparse.ArgumentParser(
        prog="tillfold", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command")
    input_kind_help = "; ".join(
        f"{kind}: {description}" for kind, description in INPUT_KINDS.items()
    )
    for name, help_text in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text
        )
        job_parser.set_defaults(week_end=None, generator=None)
        job_parser.add_argument(
            "-l", "--lang", choices=LANGUAGES, help="instead of each store's own"
        )
        job_parser.add_argument(
            "--input-kind", choices=INPUT_KINDS, help=input_kind_help
        )
        job_parser.add_argument(
            "--lookups", help="the folder of the lookup tables, if not the input"
        )
        job_parser.add_argument(
            "--on-error",
            choices=ERROR_POLICIES,
            default=RAISE,
            help="for unreadable input",
        )
        job_parser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="such as dd.MM.yyyy; repeatable",
        )
        job_parser.add_argument(
            "--plain-files", action="store_true", help="also save one .txt per text"
        )
        if name in (REPORT, ALL):
            job_parser.add_argument(
                "--week-end",
                type=date.fromisoformat,
                help="instead of each store's latest date",
            )
        if name in (SOCIAL, ALL):
            job_parser.add_argument(
                "--generator",
                type=pkgutil.resolve_name,
                metavar="MODULE:FUNCTION",
                help="writes a post from a prompt, in place of the templates",
            )

    subparsers.add_parser("plans", help="list the plans")
    plan_parser = subparsers.add_parser(
        "plan", parents=[common_parser], help="run one plan"
    )
    plan_parser.add_argument("name", choices=PLANS, metavar="NAME")
    plan_parser.add_argument(
        "--save-result",
        action="store_true",
        help="save the result even though the plan keeps outputs of its own",
    )
    return parser
