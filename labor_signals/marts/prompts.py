"""Model prompts rendered from monthly metrics. A null metric never produces a null prompt."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labor_signals.functions.formatting import (
    format_figure,
    fill_template,
    get_template_fields,
)

SUMMARY_LINE = (
    "{month}: unemployment {unemployment_rate}%, payrolls {nonfarm_payroll_k}K, "
    "layoffs {bls_total_layoffs_k}K, tech layoffs {fyi_tech_layoffs}, QQQ {qqq_return}%, "
    "IPO headlines {ipo_headline_count}, recession odds {recession_probability}%."
)
ECONOMIC_PROMPT = (
    "In three sentences, report on the labour market in the month below, and say whether its "
    "figures bear out the fear that AI is putting people out of work. N/A means not published.\n\n"
    "In the month of {month} unemployment was {unemployment_rate}%, payrolls were "
    "{nonfarm_payroll_k}K and layoffs were {total_layoffs_k}K.\n"
    "Of {headline_count} headlines, {ai_causal_count} blamed AI for lost jobs.\n"
    "The news themes were: {theme_summary}"
)
MARKET_PROMPT = (
    "In three sentences, relate the tech stocks, listing news and betting odds of the month below "
    "to its layoffs. N/A means not published.\n\n"
    "In the month of {month} unemployment was {unemployment_rate}%, payrolls were "
    "{nonfarm_payroll_k}K, all layoffs were {bls_total_layoffs_k}K and tech companies laid off "
    "{fyi_tech_layoffs} people.\n"
    "QQQ returned {qqq_return}% and MSFT {msft_return}%, while bettors put a recession at "
    "{recession_probability}% and questions on AI and jobs at {ai_jobs_market_probability}%.\n"
    "The themes of {ipo_headline_count} listing headlines were: {ipo_theme_summary}"
)

# Column groups that determine how template fields are formatted.
_COUNT_COLUMNS = (
    "headline_count",
    "ai_causal_count",
    "fyi_tech_layoffs",
    "ipo_headline_count",
)
_THOUSANDS_COLUMNS = ("nonfarm_payroll_k", "total_layoffs_k", "bls_total_layoffs_k")


def render_prompt(template: str) -> Column:
    """Replace each `{column}` placeholder with that digest metric, taken before nulls are filled.

    Rates and returns have one decimal place, and probabilities are whole percentages. Null counts
    render as 0, null summaries as 'none captured' and all other null metrics as N/A.
    """
    return fill_template(
        template, {name: _format_field(name) for name in get_template_fields(template)}
    )


def _format_field(col_name: str) -> Column:
    if col_name == "month":
        return F.col(col_name).cast("string")
    if col_name.endswith("_summary"):
        return F.coalesce(col_name, F.lit("none captured"))
    if col_name in _COUNT_COLUMNS:
        return format_figure(F.zeroifnull(col_name))
    if col_name.endswith("_probability"):
        formatted = format_figure(F.col(col_name) * 100)
    else:
        formatted = format_figure(
            col_name,
            0 if col_name in _THOUSANDS_COLUMNS else 1,
            signed=col_name.endswith("_return"),
        )
    return F.coalesce(formatted, F.lit("N/A"))
