"""Validate run requests from stores and determine which outputs each one produces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import DAYS_PER_WEEK
from tillfold.functions.parsing import parse_iso_date
from tillfold.functions.wordings import ENGLISH, LANGUAGES
from tillfold.operators.joins import null_safe_join
from tillfold.operators.periods import get_latest_date_per_group
from tillfold.operators.posts import CONTENT_TYPES
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE

COMMANDS = REPORT, MENU, SOCIAL, ALL = ("report", "menu", "social", "all")
WEEKLY_REPORT = "weekly_report"
MENU_ANALYSIS = "menu_analysis"
POST_PREFIX = "social_"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` (accepted, help or rejected), default ``lang`` and parse ``week_end``."""
    lang = F.coalesce("lang", F.lit(ENGLISH))
    command = F.col("command")
    parsed_week_end = parse_iso_date("week_end")
    is_week_end_valid = F.isnull("week_end") | (
        command.eqNullSafe(REPORT)
        & (F.expr("week_end = ''") | F.isnotnull(parsed_week_end))
    )
    is_valid = (
        lang.isin(*LANGUAGES)
        & (F.isnull(command) | command.isin(*COMMANDS))
        & is_week_end_valid
    )
    status = (
        F.when(~is_valid, "rejected")
        .when(F.isnull(command), "help")
        .otherwise("accepted")
    )
    return requests.withColumns(
        {"status": status, "lang": lang, "week_end": parsed_week_end}
    )


def route_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate requests and add the array of ``outputs`` that each will write.

    A report requires sales in its week and a menu analysis requires sales on any date. Posts are
    always generated. A missing ``week_end`` defaults to the store's latest sale date.
    """
    store_dates = stage(sales.select("store_id", "sale_date").distinct())
    validated = validate_requests(requests)
    week_keys = ["store_id", "week_end"]
    weeks_with_sales = (
        validated.select(*week_keys)
        .distinct()
        .withColumn("days_back", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1}))"))
        .withColumn("sale_date", F.date_sub("week_end", "days_back"))
        .join(store_dates, ["store_id", "sale_date"], "left_semi")
        .groupBy(*week_keys)
        .agg(F.expr("count(*) AS days_with_sales"))
    )
    latest_dates = get_latest_date_per_group(store_dates, BY_STORE).withColumnRenamed(
        "week_end", "latest"
    )
    enriched = null_safe_join(
        null_safe_join(validated, weeks_with_sales, week_keys, "left"),
        latest_dates,
        BY_STORE,
        "left",
    )

    has_sales = F.isnotnull("latest")
    week_has_sales = F.isnotnull("days_with_sales") | (F.isnull("week_end") & has_sales)
    is_requested = {
        job: F.expr(f"status = 'accepted' AND command IN ('{job}', '{ALL}')")
        for job in (REPORT, MENU, SOCIAL)
    }
    outputs = F.array(
        F.when(is_requested[REPORT] & week_has_sales, WEEKLY_REPORT),
        F.when(is_requested[MENU] & has_sales, MENU_ANALYSIS),
        *(
            F.when(is_requested[SOCIAL], POST_PREFIX + content_type)
            for content_type in CONTENT_TYPES
        ),
    )
    return enriched.withColumns(
        {
            "outputs": F.array_compact(outputs),
            "week_end": F.coalesce("week_end", "latest"),
        }
    ).drop("days_with_sales", "latest")


def last_requested(outputs: DataFrame, *within: str) -> DataFrame:
    """Deduplicate by ``within``, store and ``output_name``, keeping the latest request's row."""
    keys = [*within, "store_id", "output_name"]
    sort_cols = ["requested_at", "request_id"]
    value_cols = [name for name in outputs.columns if name not in keys + sort_cols]
    latest = outputs.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols, *value_cols)).alias("last")
    )
    return latest.select(*keys, "last.*")
