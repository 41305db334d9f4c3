"""Macroeconomic context: key indicators, market performance and job displacement signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals import presets
from labor_signals.analysis.series import get_latest_observations
from labor_signals.functions.text import map_display_name
from labor_signals.operators.ranking import latest_value_aggs, number_newest_first
from labor_signals.operators.reshape import pivot, combine_single_rows, unpivot
from labor_signals.operators.timeseries import rebase_to_common_start

# Maps each chart to its series labels and their source columns in the macro panel.
_DISPLACEMENT_CHARTS = {
    "postings": {
        "All postings": "postings_total_idx",
        "Software development": "postings_software_idx",
    },
    "unemployment": {
        "Overall": "unemployment_rate",
        "Ages 20-24": "youth_unemployment_rate",
    },
}


def get_latest_indicators(
    raw_series: DataFrame, monthly_labor: DataFrame, odds: DataFrame
) -> DataFrame:
    """Return one row with the latest jobless claims, claims change, unemployment and recession odds.

    Each indicator has its own date, since the monthly figures lag the weekly claims and the odds.
    """
    claims = get_latest_observations(
        raw_series.filter(F.col("series_id") == presets.JOBLESS_CLAIMS)
    )
    claims_columns = {
        "claims_date": "observation_date",
        "latest_claims": "value",
        "claims_change": "change",
    }
    labor_columns = {
        "unemployment_month": "month",
        "unemployment_rate": "unemployment_rate",
    }
    odds_columns = {
        "recession_month": "month",
        "recession_probability": "avg_probability",
    }
    return combine_single_rows(
        claims.agg(*latest_value_aggs(claims_columns, "observation_date")),
        monthly_labor.agg(*latest_value_aggs(labor_columns, "month")),
        odds.filter("market_category = 'recession'").agg(
            *latest_value_aggs(odds_columns, "month")
        ),
    )


def get_latest_macro_readings(macro: DataFrame) -> DataFrame:
    """Return one row with the rates for the latest month with CPI data, and the latest S&P 500 return."""
    inflation_columns = {
        name: name for name in ("cpi_yoy_pct", "core_cpi_yoy_pct", "fed_funds_rate")
    }
    market_columns = {"market_month": "month", "sp500_return_pct": "sp500_return_pct"}
    return macro.agg(
        *latest_value_aggs(
            {"inflation_month": "month", **inflation_columns},
            "month",
            F.isnotnull("cpi_yoy_pct"),
        ),
        *latest_value_aggs(market_columns, "month", F.isnotnull("sp500_return_pct")),
    )


def compute_market_vs_tech_returns(macro: DataFrame) -> DataFrame:
    """Compute cumulative S&P 500 and QQQ returns since their first common month."""
    change_columns = {"sp500_change_pct": "sp500_close", "qqq_change_pct": "qqq_close"}
    return rebase_to_common_start(macro, "month", change_columns)


def build_displacement_signals(macro: DataFrame) -> DataFrame:
    """Unpivot software vs. all postings and youth vs. overall unemployment into labeled series."""
    columns, chart_by_series = {}, {}
    for chart, series_columns in _DISPLACEMENT_CHARTS.items():
        columns |= {name: F.col(column) for name, column in series_columns.items()}
        chart_by_series |= dict.fromkeys(series_columns, chart)
    unpivoted = unpivot(macro, ["month"], columns, "series", "value").filter(
        F.isnotnull("value")
    )
    return unpivoted.select(
        "month",
        map_display_name("series", chart_by_series).alias("chart"),
        "series",
        "value",
    )


def pivot_odds_by_category(odds: DataFrame) -> DataFrame:
    """Pivot monthly mean odds to one column per category, including categories with no data."""
    columns = {
        name: name
        for name in (*presets.MARKET_CATEGORIES, presets.OTHER_MARKET_CATEGORY)
    }
    return pivot(odds, "month", "market_category", "avg_probability", columns)


def join_digests(integrated_digest: DataFrame, economic_digest: DataFrame) -> DataFrame:
    """Join each month's two digest narratives with its key metrics, ranked newest first."""
    narratives = economic_digest.selectExpr(
        "month", "narrative_digest as standard_digest"
    )
    return number_newest_first(
        integrated_digest.join(narratives, "month", "left")
    ).select(
        "month",
        "position",
        "unemployment_rate",
        "bls_total_layoffs_k",
        "fyi_tech_layoffs",
        "qqq_return",
        "msft_return",
        "standard_digest",
        "ipo_market_digest",
        "ipo_theme_summary",
    )
