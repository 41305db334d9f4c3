"""Default digest narratives: three rule-based sentences generated from each month's metrics.

A clause with a missing metric evaluates to null and is replaced by fallback text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labor_signals.functions.formatting import format_figure, fill_template

# The labour market counts as strained at or above either of the first two thresholds, and the news
# as blaming AI at or above the third. They are percentages of the labour force, payrolls and
# headlines, respectively.
HIGH_UNEMPLOYMENT_PCT = 5.0
HIGH_LAYOFF_PCT = 1.5
AI_CAUSAL_HEADLINE_PCT = 10.0


def economic_narrative() -> Column:
    """Summarise labour metrics and news, and whether they support fears of AI job loss."""
    layoff_pct = F.try_divide(F.col("total_layoffs_k") * 100, "nonfarm_payroll_k")
    is_strained = F.greatest(
        F.col("unemployment_rate") >= HIGH_UNEMPLOYMENT_PCT,
        layoff_pct >= HIGH_LAYOFF_PCT,
    )
    news_blames_ai = (
        F.col("ai_causal_count") * 100
        >= F.col("headline_count") * AI_CAUSAL_HEADLINE_PCT
    )
    conclusion = (
        F.when(F.isnull(is_strained), "Too few official figures are out to assess")
        .when(
            is_strained & news_blames_ai,
            "A strained labour market and news that blames AI both support",
        )
        .when(
            is_strained,
            "The labour market was strained, but the news gives little support to",
        )
        .when(
            news_blames_ai,
            "The news blamed AI, but a steady labour market does not support",
        )
        .otherwise("Neither the steady labour market nor the news supports")
    )
    news_clause = _format_clause(
        "Of {all} headlines, {blaming} blamed AI for lost jobs, and the themes were: {themes}",
        "No headlines were captured",
        all=format_figure("headline_count"),
        blaming=format_figure("ai_causal_count"),
        themes=F.col("theme_summary"),
    )
    return fill_template(
        "In {month}, unemployment was {unemployment}, payrolls were {payrolls} and layoffs were "
        "{layoffs}. {news}. {verdict} the fear that AI is displacing workers.",
        {
            "month": _month_name(),
            "unemployment": _official("unemployment_rate", "%", decimals=1),
            "payrolls": _official("nonfarm_payroll_k", " thousand"),
            "layoffs": _official("total_layoffs_k", " thousand"),
            "news": news_clause,
            "verdict": conclusion,
        },
    )


def market_narrative() -> Column:
    """Summarise layoffs, markets and IPO news, and whether tech stocks fell alongside layoffs."""
    has_tech_layoffs = F.zeroifnull("fyi_tech_layoffs") > 0
    qqq_fell = F.col("qqq_return") < 0
    conclusion = (
        F.when(
            F.isnull("qqq_return"),
            "Without a tech return, stocks cannot be set against layoffs",
        )
        .when(
            has_tech_layoffs & qqq_fell,
            "Tech stocks fell as tech jobs were cut, so the two point the same way",
        )
        .when(
            has_tech_layoffs,
            "Tech stocks held up as tech jobs were cut, so investors saw no distress",
        )
        .when(qqq_fell, "Tech stocks fell, but no tech job cuts were recorded")
        .otherwise("Tech stocks held up and no tech job cuts were recorded")
    )
    clauses = {
        "month": _month_name(),
        "tech": _format_clause(
            "tech companies laid off {persons} people",
            "no tech layoffs were recorded",
            persons=format_figure(F.nullifzero("fyi_tech_layoffs")),
        ),
        "layoffs": _official("bls_total_layoffs_k", " thousand"),
        "unemployment": _official("unemployment_rate", "%", decimals=1),
        "stocks": _format_clause(
            "QQQ returned {change}%",
            "QQQ has no return",
            change=format_figure("qqq_return", 1, signed=True),
        ),
        "odds": _format_clause(
            "bettors put a recession at {chance}%",
            "no recession odds were quoted",
            chance=format_figure(F.col("recession_probability") * 100),
        ),
        "listings": _format_clause(
            "the themes of {all} listing headlines were: {themes}",
            "there was no listing news",
            all=format_figure("ipo_headline_count"),
            themes=F.col("ipo_theme_summary"),
        ),
        "verdict": conclusion,
    }
    return fill_template(
        "In {month}, {tech}, layoffs in the whole economy were {layoffs} and unemployment was "
        "{unemployment}. {stocks}, {odds}, and {listings}. {verdict}.",
        clauses,
    )


def _month_name() -> Column:
    return F.date_format("month", "MMMM yyyy")


def _official(col_name: str, unit: str, decimals: int = 0) -> Column:
    return F.coalesce(
        F.concat(format_figure(col_name, decimals), F.lit(unit)), F.lit("not reported")
    )


def _format_clause(template: str, fallback: str, **fields: Column) -> Column:
    return F.coalesce(fill_template(template, fields), F.lit(fallback))
