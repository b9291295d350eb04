"""Render the weekly report and menu analysis as text, localized to each row's ``lang``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.labels import (
    align_left,
    align_right,
    format_growth,
    concat_text,
    format_number,
    format_period,
    format_ratio,
)
from tillfold.functions.wordings import Wordings
from tillfold.operators.advice import ACTIONS, RULES, build_recommendations
from tillfold.operators.groups import Groups
from tillfold.operators.joins import null_safe_join
from tillfold.operators.menu import select_best_and_worst_items

# Fallback messages for reports with no data.
NO_WEEKLY_DATA = "No data found for the specified week."
NO_MENU_DATA = "No data available for menu analysis."

MENU_SECTIONS = ("best_items", "worst_items", "categories", "advice")
_BEST, _WORST, _CATEGORIES, _ADVICE = range(1, len(MENU_SECTIONS) + 1)
LABEL_WIDTH = 30
ITEM_WIDTH = 25
CATEGORY_WIDTH = 20
MONEY_WIDTH = 8
_LINES_PER_PAGE = 2000


def format_weekly_report(wordings: Wordings) -> Column:
    """Format a row of ``weekly.compute_key_figures`` as the weekly report."""
    revenue = F.col("total_revenue")
    revenue_growth = format_growth(revenue, F.col("previous_revenue"), 1)
    star_growth = format_growth(
        F.col("star_revenue"), F.col("star_previous_revenue"), 0
    )
    metrics = {
        "total_revenue": concat_text(
            "€", format_number(revenue, 2, commas=True), " (", revenue_growth, " WoW)"
        ),
        "total_qty": F.expr("string(total_qty)"),
        "avg_daily": concat_text(
            "€", format_ratio(revenue, F.col("trading_days"), 2, commas=True)
        ),
        "top_seller": F.col("top_seller"),
        "slow_mover": F.col("slow_mover"),
        "rising_star": concat_text(F.col("rising_star"), " (", star_growth, ")"),
    }
    metric_lines = (
        concat_text("  ", align_left(wordings.text(key), LABEL_WIDTH, "."), " ", value)
        for key, value in metrics.items()
    )
    separator = F.lit("=" * 50)
    title = concat_text("  ", wordings.text("weekly_title"))
    date_range = concat_text("  ", format_period("start_date", "end_date"))
    return F.concat_ws(
        "\n", separator, title, date_range, separator, *metric_lines, separator
    )


def with_advice_text(recommendations: DataFrame, wordings: Wordings) -> DataFrame:
    """Add the action's ``label``, a ``reason`` citing the metrics, and a ``line`` combining both."""
    reason = wordings.text_for(
        "reason",
        "rule",
        RULES,
        revenue=format_number("total_revenue", 2),
        sold=F.expr("string(total_quantity)"),
        ratio=F.col("ratio_label"),
    )
    line = concat_text(
        "[", F.col("label"), "] ", F.col("item_name"), ": ", F.col("reason")
    )
    return (
        recommendations.withColumn(
            "ratio_label", format_ratio(F.col("lift_above"), F.col("lift_below"), 1)
        )
        .withColumns(
            {"label": wordings.text_for("action", "action", ACTIONS), "reason": reason}
        )
        .withColumn("line", line)
    )


def build_menu_entries(
    assessed_items: Groups, categories: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build the language-independent menu analysis entries, indexed by ``section`` and ``seq``.

    Takes the results of ``advice.assess_items`` and ``menu.compute_category_mix``.
    """
    item_entries = select_best_and_worst_items(assessed_items, by).withColumns(
        {
            "section": F.expr(f"if(list_name = 'best', {_BEST}, {_WORST})"),
            "seq": F.col("position"),
        }
    )
    category_entries = categories.withColumns(
        {"section": F.lit(_CATEGORIES), "seq": F.col("position")}
    )
    return (
        build_recommendations(assessed_items, by)
        .withColumn("section", F.lit(_ADVICE))
        .unionByName(item_entries, allowMissingColumns=True)
        .unionByName(category_entries, allowMissingColumns=True)
    )


def render_menu_lines(
    entries: DataFrame, audience: DataFrame, wordings: Wordings, by: Sequence[str]
) -> DataFrame:
    """Render the menu analysis for each group in ``audience``, one row per line.

    Sort by ``section`` and ``seq`` to get report order. Headings have a ``seq`` below 1.
    """
    audience = audience.select(*by, "lang")
    revenue_text = concat_text(
        " €", align_right(format_number("total_revenue", 2), MONEY_WIDTH), "  ("
    )
    units = F.expr("string(total_quantity)")
    share = format_number("revenue_pct", 1)
    item_line = concat_text(
        align_left("item_name", ITEM_WIDTH), revenue_text, units, " sold)"
    )
    category_line = concat_text(
        align_left("category", CATEGORY_WIDTH), revenue_text, share, "%)"
    )
    line = F.elt(F.col("section"), item_line, item_line, category_line, F.col("line"))
    entry_lines = with_advice_text(
        null_safe_join(entries, audience, by), wordings
    ).select(*by, "lang", "section", "seq", concat_text("  ", line).alias("line"))
    return entry_lines.unionByName(
        audience.select(*by, "lang", _build_menu_layout(wordings))
    )


def concat_report_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate the output of ``render_menu_lines`` into one ``text`` per group.

    Lines are sorted and concatenated per page in parallel, so the final task for a very long
    report only concatenates its pages. Use the individual lines instead if a report is too large
    for a single value.
    """

    def concat_sorted_lines(*sort_cols: str) -> Column:
        return F.expr(
            rf"array_join(sort_array(collect_list(struct({', '.join(sort_cols)}, line))).line, '\n')"
        )

    page = F.expr(f"seq div {_LINES_PER_PAGE} AS page")
    pages = lines.groupBy(*by, "lang", "section", page).agg(
        concat_sorted_lines("seq").alias("line")
    )
    return pages.groupBy(*by, "lang").agg(
        concat_sorted_lines("section", "page").alias("text")
    )


def _build_menu_layout(wordings: Wordings) -> Column:
    """Generate the title, headings and closing separator as (section, seq, line) rows."""
    separator = "=" * 55
    blocks = [[separator, concat_text("  ", wordings.text("menu_title")), separator]]
    blocks += [
        ["", concat_text("  ", wordings.text(key)), "  " + "-" * 40]
        for key in MENU_SECTIONS
    ]
    blocks += [[separator]]
    rows = [
        (section, seq, line)
        for section, block in enumerate(blocks)
        for seq, line in enumerate(block, start=1 - len(block))
    ]
    cells = (F.lit(cell) for row in rows for cell in row)
    return F.stack(F.lit(len(rows)), *cells).alias("section", "seq", "line")
