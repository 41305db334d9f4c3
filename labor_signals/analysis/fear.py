"""Compare fear in news coverage with layoffs and unemployment.

`overall_fear` holds fear metrics aggregated across all sources, one row per month. `panel` has the
layoff and unemployment columns of the integrated digest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.statistics import pearson_corr
from labor_signals.functions.text import map_display_name
from labor_signals.marts.layoffs import monthly_tech_layoffs
from labor_signals.marts.news import count_fear_headlines, roll_up_fear_counts
from labor_signals.operators.ranking import number_newest_first
from labor_signals.operators.timeseries import SpikeRule, flag_spikes
from labor_signals.presets import MIN_MONTHLY_HEADLINES

EXCERPT_CHARS = 500

_SOURCE_GROUP_NAMES = {
    "mainstream_press": "Mainstream press",
    "tech_community": "Tech community",
}


def add_spike_flags(
    monthly_fear: DataFrame,
    *partition_cols: str,
    min_headlines: int = MIN_MONTHLY_HEADLINES,
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Add the `spike_baseline` and `is_spike` columns.

    Months with fewer than `min_headlines` are never flagged, but still count toward the baseline.
    """
    flagged = flag_spikes(monthly_fear, "fear_share_pct", "month", partition_cols, rule)
    is_valid_spike = F.col("is_spike") & (F.col("headline_count") >= min_headlines)
    return flagged.withColumn("is_spike", is_valid_spike).withColumnRenamed(
        "baseline", "spike_baseline"
    )


def join_fear_with_layoffs(overall_fear: DataFrame, events: DataFrame) -> DataFrame:
    """Join monthly fear metrics and spike flags with reported tech layoffs."""
    joined = add_spike_flags(overall_fear).join(
        monthly_tech_layoffs(events), "month", "left"
    )
    return joined.select(
        "month",
        "headline_count",
        "fear_share_pct",
        "ai_causal_share_pct",
        "spike_baseline",
        "is_spike",
        "fyi_tech_layoffs",
    )


def compute_outlet_fear_spikes(signals: DataFrame) -> DataFrame:
    """Compute each non-null outlet's monthly fear share and flag spikes against its own baseline."""
    outlet_fear = count_fear_headlines(
        signals.filter(F.isnotnull("source_name")), ["source_name", "month"]
    )
    return add_spike_flags(outlet_fear, "source_name").select(
        "source_name",
        "month",
        "headline_count",
        "fear_share_pct",
        "spike_baseline",
        "is_spike",
    )


def annotate_spikes(fear_and_themes: DataFrame) -> DataFrame:
    """Return the spike months, ranked newest first, each with an excerpt of its theme summary."""
    excerpt = F.substring("theme_summary", 1, EXCERPT_CHARS).alias("theme_excerpt")
    return number_newest_first(
        add_spike_flags(fear_and_themes).filter("is_spike")
    ).select(
        "month",
        "position",
        "headline_count",
        "fear_share_pct",
        "spike_baseline",
        excerpt,
    )


def compute_share_by_source(fear_index: DataFrame) -> DataFrame:
    """Compute the monthly fear share per source group (by display name) and across all sources."""
    series_names = F.array(
        map_display_name("source_group", _SOURCE_GROUP_NAMES, keep_unmapped=True),
        F.lit("All sources"),
    )
    exploded = fear_index.withColumn("series", F.explode(series_names))
    return roll_up_fear_counts(exploded, ["month", "series"]).select(
        "month", "series", "headline_count", "fear_share_pct"
    )


def summarize_by_year(
    overall_fear: DataFrame, monthly_labor: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate reporting months by year: count-weighted fear shares, mean layoffs and unemployment."""
    yearly = roll_up_fear_counts(
        overall_fear.join(monthly_labor, "month").join(
            monthly_tech_layoffs(events), "month", "left"
        ),
        [F.year("month").alias("year")],
        F.avg(F.zeroifnull("fyi_tech_layoffs")).alias("tech_layoffs_per_month"),
        F.avg("unemployment_rate").alias("avg_unemployment_rate"),
    )
    return yearly.select(
        "year",
        F.col("headline_count").alias("headlines"),
        "fear_share_pct",
        "ai_causal_share_pct",
        "tech_layoffs_per_month",
        "avg_unemployment_rate",
    )


def compute_layoff_correlations(
    overall_fear: DataFrame,
    panel: DataFrame,
    min_headlines: int = MIN_MONTHLY_HEADLINES,
) -> DataFrame:
    """Correlate fear share with economy-wide and tech layoffs, over months meeting `min_headlines`."""
    eligible_months = overall_fear.filter(
        F.col("headline_count") >= min_headlines
    ).join(panel, "month")
    return eligible_months.agg(
        F.count("*").alias("month_count"),
        pearson_corr("fear_share_pct", "bls_total_layoffs").alias("corr_fear_bls"),
        pearson_corr("fear_share_pct", "fyi_tech_layoffs").alias("corr_fear_tech"),
    )
