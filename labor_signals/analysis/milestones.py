"""Compare news fear, layoffs and job postings before and after each milestone."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.dates import is_in_date_range
from labor_signals.marts import news
from labor_signals.operators.reshape import union_all, unpivot

_SUMMED_SIGNAL = "tech_layoffs"


def compare_before_and_after(
    classified_news: DataFrame,
    events: DataFrame,
    postings: DataFrame,
    markers: Mapping[date, str],
    window_days: int,
) -> DataFrame:
    """Return row counts and values before and after each marker, per signal and segment.

    The marker date belongs to the "after" window. Layoffs are summed and other signals averaged.
    Each input is pre-aggregated by segment and day before being paired with the markers, whose
    windows may overlap.
    """
    start_date = min(markers) - timedelta(window_days)
    end_date = max(markers) + timedelta(window_days - 1)

    def aggregate_daily(
        df: DataFrame, date_col: str, segment: Column, **signals: Column
    ) -> DataFrame:
        in_range = df.filter(
            is_in_date_range(date_col, start_date, end_date)
        ).withColumns({"day": F.to_date(date_col), "segment": segment})
        readings = unpivot(in_range, ["day", "segment"], signals, "signal", "reading")
        return (
            readings.filter("segment is not null and reading is not null")
            .groupBy("signal", "segment", "day")
            .agg(F.count("*").alias("rows"), F.sum("reading").alias("total"))
        )

    def flag_to_percent(flag: Column) -> Column:
        return F.when(flag, 100).otherwise(0)

    share_signals = {
        "fear_share_pct": flag_to_percent(news.is_fearful()),
        "ai_causal_share_pct": flag_to_percent(F.col("ai_causal_flag")),
    }
    articles = classified_news.withColumn("is_forum", news.is_from_forum())
    daily_dfs = [
        aggregate_daily(articles, "published_at", news.source_group(), **share_signals),
        aggregate_daily(
            events,
            "laid_off_date",
            F.col("industry"),
            tech_layoffs=F.col("laid_off_count"),
        ),
        aggregate_daily(
            postings,
            "observation_date",
            F.col("series_id"),
            postings_index=F.col("value"),
        ),
    ]
    return _aggregate_around_markers(union_all(daily_dfs), markers, window_days)


def _aggregate_around_markers(
    daily_totals: DataFrame, markers: Mapping[date, str], window_days: int
) -> DataFrame:
    marker_structs = [
        F.struct(F.lit(marker_date).alias("marker_date"), F.lit(label).alias("label"))
        for marker_date, label in markers.items()
    ]
    day_offset = F.date_diff("day", "marker_date")
    in_window = daily_totals.select("*", F.inline(F.array(*marker_structs))).filter(
        day_offset.between(-window_days, window_days - 1)
    )
    count_aggs, value_aggs = [], []
    for period, in_period in {
        "before": day_offset < 0,
        "after": day_offset >= 0,
    }.items():
        row_count, total = (
            F.zeroifnull(F.sum(F.when(in_period, F.col(column))))
            for column in ("rows", "total")
        )
        mean = F.try_divide(total, row_count)
        value = F.when(F.col("signal") == _SUMMED_SIGNAL, total).otherwise(mean)
        count_aggs.append(row_count.alias(f"{period}_count"))
        value_aggs.append(value.alias(f"{period}_value"))
    return in_window.groupBy("marker_date", "label", "signal", "segment").agg(
        *count_aggs, *value_aggs
    )
