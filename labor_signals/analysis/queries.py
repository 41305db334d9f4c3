"""Query entry points for the analyses.

`source` is either a data folder, in which case a query computes only the parts of the marts it
needs, or a `Warehouse`, in which case it reads the stored marts. Where accepted, `first` and `last`
define an inclusive date range. Months are represented by their first day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.analysis import companies, fear, layoffs, macro, milestones, series
from labor_signals.functions.dates import parse_period_month, is_in_date_range
from labor_signals.marts.inputs import Source, open_inputs
from labor_signals.operators.ranking import number_newest_first
from labor_signals.operators.reshape import union_with_label
from labor_signals.presets import (
    ANALYSIS_START,
    COVERAGE_DAYS,
    GENERIC_NAME_WORDS,
    JOBLESS_CLAIMS,
    MILESTONES,
    PROXY_TICKERS,
    TOPICS,
)
from labor_signals.sources.tables import CPS, FRED, JOLTS, POSTINGS, PRICES


def fear_vs_layoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Join monthly headline fear and spike flags with actual tech layoffs (the main analysis)."""
    inputs = open_inputs(spark, source)
    return fear.join_fear_with_layoffs(inputs.overall_fear(), inputs.events())


def fear_spikes_annotated(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months when fear spiked above its trailing baseline, with their news themes."""
    return fear.annotate_spikes(open_inputs(spark, source).fear_and_themes())


def outlet_fear_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly fear share and its spikes per news outlet."""
    return fear.compute_outlet_fear_spikes(open_inputs(spark, source).fear_signals())


def fear_share_by_source(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return monthly fear share as labeled series: press, tech community and both combined."""
    fear_index = open_inputs(spark, source).fear_index()
    return fear.compute_share_by_source(
        fear_index.filter(is_in_date_range("month", first, last))
    )


def yearly_fear_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize count-weighted headline fear, tech layoffs and unemployment by year."""
    inputs = open_inputs(spark, source)
    return fear.summarize_by_year(
        inputs.overall_fear(), inputs.labour(), inputs.events()
    )


def fear_layoff_correlation(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Correlate monthly headline fear with economy-wide layoffs and with tech layoffs."""
    inputs = open_inputs(spark, source)
    panel = inputs.layoff_panel().filter(is_in_date_range("month", first, last))
    return fear.compute_layoff_correlations(inputs.overall_fear(), panel)


def layoff_correlation(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Correlate tech layoffs with economy-wide layoffs."""
    panel = open_inputs(spark, source).layoff_panel()
    return layoffs.compute_economy_correlation(
        panel.filter(is_in_date_range("month", first, last))
    )


def layoff_trend_comparison(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return monthly economy-wide and tech layoffs on a common scale, in long format."""
    panel = open_inputs(spark, source).layoff_panel()
    return layoffs.build_trend_comparison(
        panel.filter(is_in_date_range("month", first, last))
    )


def layoff_control_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate tech layoffs with business-cycle controls: rates, inflation, postings, returns."""
    inputs = open_inputs(spark, source)
    return layoffs.compute_control_correlations(inputs.macro(), inputs.events())


def series_layoff_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each JOLTS turnover series with tech layoffs."""
    inputs = open_inputs(spark, source)
    return layoffs.compute_turnover_correlations(
        inputs.view("stg_bls_jolts"), inputs.events()
    )


def layoffs_by_industry(
    spark: SparkSession,
    source: Source,
    first: date = ANALYSIS_START,
    last: date | None = None,
) -> DataFrame:
    """Pivot monthly JOLTS layoffs for three industries into one column each."""
    turnover = open_inputs(spark, source).view("stg_bls_jolts")
    return layoffs.pivot_by_industry(
        turnover.filter(is_in_date_range("month_date", first, last))
    )


def hiring_firing_cycle(
    spark: SparkSession,
    source: Source,
    first: date = ANALYSIS_START,
    last: date | None = None,
) -> DataFrame:
    """Return monthly economy-wide openings, hires, quits and layoffs with display names."""
    turnover = open_inputs(spark, source).view("stg_bls_jolts")
    return layoffs.build_turnover_cycle(
        turnover.filter(is_in_date_range("month_date", first, last))
    )


def weekly_layoff_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of tech employees laid off per week."""
    return layoffs.compute_weekly_totals(open_inputs(spark, source).events())


def top_layoff_groups(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` industries and funding stages by number of employees laid off."""
    return layoffs.get_top_groups(open_inputs(spark, source).events(), k)


def largest_layoff_events(
    spark: SparkSession, source: Source, k: int = 15
) -> DataFrame:
    """Return the `k` largest layoff events."""
    return layoffs.get_largest_events(open_inputs(spark, source).view("stg_layoffs"), k)


def layoff_event_coverage(
    spark: SparkSession,
    source: Source,
    generic_words: Sequence[str] = GENERIC_NAME_WORDS,
    days: int = COVERAGE_DAYS,
) -> DataFrame:
    """Report fearful or AI-blaming coverage around each layoff, including layoffs with none."""
    inputs = open_inputs(spark, source)
    events = inputs.view("stg_layoffs")
    articles = inputs.classified()
    return companies.compute_layoff_event_coverage(
        events, articles, generic_words, days
    )


def ipo_proxy_panel(
    spark: SparkSession,
    source: Source,
    proxies: Mapping[str, Sequence[str]] = PROXY_TICKERS,
) -> DataFrame:
    """Join each private company's monthly IPO news and odds with its proxy stocks."""
    inputs = open_inputs(spark, source)
    return companies.build_proxy_panel(
        inputs.listings(), inputs.performance(), inputs.odds(), proxies
    )


def latest_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest jobless claims and their change, unemployment and recession odds."""
    inputs = open_inputs(spark, source)
    return macro.get_latest_indicators(inputs.raw(FRED), inputs.labour(), inputs.odds())


def latest_macro_readings(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return the latest published inflation, policy rate and overall market return."""
    panel = open_inputs(spark, source).macro(jobs=False)
    return macro.get_latest_macro_readings(
        panel.filter(is_in_date_range("month", first, last))
    )


def market_vs_tech_rebased(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Compute cumulative market and tech index returns, rebased to a common start month."""
    panel = open_inputs(spark, source).macro(jobs=False)
    return macro.compute_market_vs_tech_returns(
        panel.filter(is_in_date_range("month", first, last))
    )


def displacement_signals_long(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Compare software vs. total job postings and youth vs. overall unemployment by month."""
    panel = open_inputs(spark, source).macro(stocks=False)
    return macro.build_displacement_signals(
        panel.filter(is_in_date_range("month", first, last))
    )


def market_odds_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly mean prediction market odds into one column per category."""
    return macro.pivot_odds_by_category(open_inputs(spark, source).odds())


def reporting_months(spark: SparkSession, source: Source) -> DataFrame:
    """List the months with a digest available for selection, newest first."""
    return number_newest_first(open_inputs(spark, source).labour().select("month"))


def digest_by_month(
    spark: SparkSession, source: Source, month: date | None = None
) -> DataFrame:
    """Return both digest narratives and key metrics per reporting month, or only for `month`."""
    inputs = open_inputs(spark, source)
    integrated_digest = inputs.integrated_digest()
    if month is not None:
        integrated_digest = integrated_digest.filter(
            F.col("month") == month.replace(day=1)
        )
    return macro.join_digests(integrated_digest, inputs.economic_digest())


def normalized_stock_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticker's daily close as a percent change from the table's first trading day."""
    return series.normalize_prices(open_inputs(spark, source).raw(PRICES))


def watchlist_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot changes since the first trading day for the two indexes and six AI-exposed stocks."""
    return series.pivot_watchlist(normalized_stock_prices(spark, source))


def jobless_claims_trend(
    spark: SparkSession,
    source: Source,
    first: date = ANALYSIS_START,
    last: date | None = None,
) -> DataFrame:
    """Return weekly initial jobless claims, the earliest official indicator of rising layoffs."""
    claims = (
        open_inputs(spark, source)
        .raw(FRED)
        .filter(F.col("series_id") == JOBLESS_CLAIMS)
    )
    weekly_claims = series.deduplicate_observations(claims).filter(
        is_in_date_range("observation_date", first, last)
    )
    return weekly_claims.select(
        "observation_date", F.col("value").alias("initial_claims")
    )


def series_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's series count, date range and default chart start date."""
    inputs = open_inputs(spark, source)
    coverage_by_table = {}
    for table in (JOLTS, CPS, FRED, POSTINGS, PRICES):
        date_col = (
            parse_period_month("year", "period")
            if "period" in table.key
            else "observation_date"
        )
        coverage_by_table[table.name] = series.summarize_coverage(
            inputs.raw(table), table.key[0], date_col
        )
    return union_with_label(coverage_by_table, "table_name")


def series_monthly_yoy(
    spark: SparkSession, source: Source, by_calendar: bool = False
) -> DataFrame:
    """Resample each economic series to monthly and add its change over 12 rows or months."""
    observations = open_inputs(spark, source).raw(FRED)
    return series.compute_monthly_yoy(observations, by_calendar=by_calendar)


def series_calendar_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each series' year-over-year change by calendar month, allowing for missing months."""
    return series_monthly_yoy(spark, source, by_calendar=True)


def series_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Return observations that spike above their trailing baseline, across all economic series."""
    return series.detect_spikes(open_inputs(spark, source).raw(FRED))


def series_latest_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest value and change for each economic series, postings index and ticker."""
    inputs = open_inputs(spark, source)
    latest_by_table = {
        table.name: series.get_latest_observations(inputs.raw(table).toDF(*FRED.types))
        for table in (FRED, POSTINGS, PRICES)
    }
    return union_with_label(latest_by_table, "table_name")


def series_event_markers(
    spark: SparkSession, source: Source, markers: Mapping[date, str] = MILESTONES
) -> DataFrame:
    """Return the milestones that fall within each economic series' date range."""
    return series.get_markers_in_range(open_inputs(spark, source).raw(FRED), markers)


def milestone_before_after(
    spark: SparkSession,
    source: Source,
    markers: Mapping[date, str] = MILESTONES,
    span_days: int = 365,
) -> DataFrame:
    """Compare headline fear, tech layoffs and job postings before and after each milestone."""
    inputs = open_inputs(spark, source)
    tables = (inputs.classified(), inputs.events(), inputs.raw(POSTINGS))
    return milestones.compare_before_and_after(*tables, markers, span_days)
