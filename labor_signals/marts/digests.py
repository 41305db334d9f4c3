"""The two monthly digests: metrics from every source joined to a month spine, with a narrative.

Narratives are generated *before* nulls are filled, so a metric that has not been published yet is
never reported as 0.
"""

from pyspark.sql import Column, DataFrame

from labor_signals.marts import narratives, prompts
from labor_signals.marts.economy import labour_spine
from labor_signals.marts.layoffs import monthly_official_layoffs, monthly_tech_layoffs
from labor_signals.marts.markets import pivot_tickers
from labor_signals.models.generation import TextGenerator
from labor_signals.operators.reshape import join_to_spine, pivot

# Columns whose nulls are filled with 0 in the integrated digest.
_ZERO_FILL_COLUMNS = (
    "bls_total_layoffs_k",
    "bls_total_layoffs",
    "fyi_tech_layoffs",
    "ipo_headline_count",
    "ipo_flag_count",
)
_ODDS_COLUMNS = {
    "recession_probability": "recession",
    "unemployment_market_probability": "unemployment",
    "ai_jobs_market_probability": "ai_jobs",
    "ipo_market_probability": ("openai_ipo", "anthropic_ipo", "spacex_ipo"),
}


def economic_figures(
    staged_fred_df: DataFrame, staged_jolts_df: DataFrame, themes_df: DataFrame
) -> DataFrame:
    """Join each reporting month's labour metrics with its news themes and headline counts."""
    official_layoffs_df = monthly_official_layoffs(staged_jolts_df).selectExpr(
        "month", "bls_total_layoffs_k as total_layoffs_k"
    )
    return join_to_spine(labour_spine(staged_fred_df), [official_layoffs_df, themes_df])


def economic_digest(
    metrics_df: DataFrame, writer: TextGenerator | None = None
) -> DataFrame:
    """Add a narrative to `economic_figures` on whether the data supports fears of AI job loss."""
    return metrics_df.withColumn("narrative_digest", economic_narrative(writer)).drop(
        "theme_summary"
    )


def economic_narrative(writer: TextGenerator | None) -> Column:
    """Return the narrative for `economic_figures` rows, using the language model if provided."""
    if writer is None:
        return narratives.economic_narrative()
    return writer.complete(prompts.render_prompt(prompts.ECONOMIC_PROMPT))


def layoff_figures(
    staged_fred_df: DataFrame, staged_jolts_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Join each reporting month's labour metrics with economy-wide and tech layoffs."""
    layoff_dfs = [
        monthly_official_layoffs(staged_jolts_df),
        monthly_tech_layoffs(events_df),
    ]
    return join_to_spine(labour_spine(staged_fred_df), layoff_dfs)


def integrated_figures(
    staged_fred_df: DataFrame,
    staged_jolts_df: DataFrame,
    events_df: DataFrame,
    performance_df: DataFrame,
    ipo_sentiment_df: DataFrame,
    odds_df: DataFrame,
) -> DataFrame:
    """Join `layoff_figures` with tech stock performance, IPO news and prediction-market odds."""
    layoffs_df = layoff_figures(staged_fred_df, staged_jolts_df, events_df)
    stocks_df = pivot_tickers(performance_df, ["qqq", "msft", "googl"], "return")
    pivoted_odds_df = pivot(
        odds_df, "month", "market_category", "avg_probability", _ODDS_COLUMNS
    )
    return join_to_spine(layoffs_df, [stocks_df, ipo_sentiment_df, pivoted_odds_df])


def integrated_digest(
    metrics_df: DataFrame,
    writer: TextGenerator | None = None,
    fill_missing: bool = True,
) -> DataFrame:
    """Add a narrative to `integrated_figures` that relates market performance to layoffs.

    Filling missing layoffs with 0 distorts correlations; `fill_missing=False` keeps them null.
    """
    digest_df = metrics_df.withColumn("ipo_market_digest", market_narrative(writer))
    return fill_missing_counts(digest_df) if fill_missing else digest_df


def market_narrative(writer: TextGenerator | None) -> Column:
    """Return the narrative for `integrated_figures` rows, using the language model if provided."""
    if writer is None:
        return narratives.market_narrative()
    return writer.complete(prompts.render_prompt(prompts.MARKET_PROMPT))


def fill_missing_counts(metrics_df: DataFrame) -> DataFrame:
    """Fill null layoff and IPO counts with 0."""
    return metrics_df.fillna(
        0, subset=[name for name in _ZERO_FILL_COLUMNS if name in metrics_df.columns]
    )
