"""Monthly news theme summaries. Each summary uses all of the month's articles, without sampling."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import collect_in_order
from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.statistics import percent_of
from labor_signals.functions.text import (
    distinct_words,
    is_stop_word_or_number,
    map_display_name,
)
from labor_signals.marts.news import is_fearful
from labor_signals.marts.theme_phrases import select_top_phrases, extract_theme_phrases
from labor_signals.models.generation import TextGenerator
from labor_signals.operators.ranking import order_by_score, top_k_per_group
from labor_signals.operators.terms import (
    GROUP_TOTAL_TOKEN,
    count_words,
    keyness,
    majority_label,
    with_group_sizes,
)

_NO_THEMES_MESSAGE = "no themes, as the headlines hold no words"


@dataclass(frozen=True)
class SummaryConfig:
    """Settings for a monthly summary.

    `instruction` is passed to the language model. Without a model, the summary lists the top
    `themes` words, each with the majority stance of the articles containing it. `stances` maps
    article categories to stances.
    """

    instruction: str
    stances: Mapping[str, str]
    themes: int


LABOUR_SUMMARY_CONFIG = SummaryConfig(
    "Name the three to five themes that dominate these headlines on work and AI. Say briefly for "
    "each whether it points to displacement, to opportunity or to neither.",
    {
        "layoff": "displacement",
        "ai_fear": "displacement",
        "hiring": "opportunity",
        "ai_positive": "opportunity",
        "policy": "neither",
        "neutral": "neither",
    },
    themes=5,
)
LISTING_SUMMARY_CONFIG = SummaryConfig(
    "In a sentence or two, give the leading themes of these headlines on tech listings, funding "
    "and valuations, and say whether their mood is optimistic or pessimistic.",
    {
        "ipo_optimism": "optimistic",
        "ipo_pessimism": "pessimistic",
        "valuation_hype": "hyped",
        "layoff_fear": "fearful",
        "neutral": "neutral",
    },
    themes=3,
)


def sentiment_themes(
    classified_df: DataFrame, writer: TextGenerator | None = None, phrases: bool = False
) -> DataFrame:
    """Return each month's labour theme summary, headline count and AI-causal headline count.

    With `phrases`, months with at least three phrases from `extract_theme_phrases` use those as
    their summary.
    """
    monthly_df = _summarize_months(
        classified_df, "ai_causal_flag", LABOUR_SUMMARY_CONFIG, writer
    )
    monthly_df = monthly_df.toDF(
        "month", "theme_summary", "headline_count", "ai_causal_count"
    )
    if not phrases:
        return monthly_df
    phrases_df = extract_theme_phrases(classified_df).replace(
        "unrelated", "neither", "stance"
    )
    return _apply_phrase_summaries(
        monthly_df, "theme_summary", phrases_df, LABOUR_SUMMARY_CONFIG
    )


def themes_with_fear(classified_df: DataFrame) -> DataFrame:
    """Compute the monthly `sentiment_themes` summary, headline count and fear share in one pass."""
    monthly_df = _summarize_months(
        classified_df, is_fearful(), LABOUR_SUMMARY_CONFIG, None
    )
    counts_df = monthly_df.toDF("month", "theme_summary", "headline_count", "fearful")
    fear_share = percent_of(F.col("fearful"), "headline_count")
    return counts_df.withColumn("fear_share_pct", fear_share).drop("fearful")


def listing_sentiment(
    classified_listings_df: DataFrame,
    writer: TextGenerator | None = None,
    phrases: bool = False,
) -> DataFrame:
    """Return each month's listing theme summary, headline count and funding headline count.

    With `phrases`, months with at least two phrases from `extract_listing_phrases` use those as
    their summary.
    """
    monthly_df = _summarize_months(
        classified_listings_df, "ipo_flag", LISTING_SUMMARY_CONFIG, writer
    )
    monthly_df = monthly_df.toDF(
        "month", "ipo_theme_summary", "ipo_headline_count", "ipo_flag_count"
    )
    if not phrases:
        return monthly_df
    phrases_df = extract_listing_phrases(classified_listings_df)
    return _apply_phrase_summaries(
        monthly_df, "ipo_theme_summary", phrases_df, LISTING_SUMMARY_CONFIG
    )


def extract_listing_phrases(classified_listings_df: DataFrame) -> DataFrame:
    """Return each month's top listing news phrases, with their articles' majority sentiment."""
    stance_conditions = {
        stance: F.col("category") == label
        for label, stance in LISTING_SUMMARY_CONFIG.stances.items()
    }
    return select_top_phrases(
        classified_listings_df,
        LISTING_SUMMARY_CONFIG.themes,
        stance_conditions,
        otherwise="mixed",
    )


def _summarize_months(
    classified_df: DataFrame,
    flag: Column | str,
    config: SummaryConfig,
    writer: TextGenerator | None,
) -> DataFrame:
    """Return four columns, in order: month, summary, article count and flagged article count."""
    articles_df = classified_df.withColumn("month", truncate_to_month("published_at"))
    flagged_count = F.count_if(flag).alias("flagged")
    if writer is None:
        return _summarize_by_top_words(articles_df, flagged_count, config)
    summaries_df = writer.summarize(
        articles_df, "month", "article_id", "full_text", config.instruction
    )
    return summaries_df.join(
        articles_df.groupBy("month").agg(F.count("*"), flagged_count), "month"
    )


def _apply_phrase_summaries(
    monthly_df: DataFrame,
    summary_col: str,
    phrases_df: DataFrame,
    config: SummaryConfig,
) -> DataFrame:
    """Overwrite `summary_col` with the month's phrases, most frequent first.

    Only applies to months whose phrase count is more than half of `config.themes`.
    """
    phrases_by_month = phrases_df.withColumn("rank", -F.col("article_count")).groupBy(
        "month"
    )
    phrase_labels = collect_in_order(
        F.format_string("%s (%s)", "phrase", "stance"), "rank"
    )
    phrase_summary = F.when(
        2 * F.count("*") > config.themes, F.array_join(phrase_labels, "; ")
    )
    joined_df = monthly_df.join(
        phrases_by_month.agg(phrase_summary.alias("phrases")), "month", "left"
    )
    return joined_df.withColumn(summary_col, F.coalesce("phrases", summary_col)).drop(
        "phrases"
    )


def _summarize_by_top_words(
    articles_df: DataFrame, flagged_count: Column, config: SummaryConfig
) -> DataFrame:
    """Compute keyword summaries and counts in a single pass over the articles.

    Words are ranked by keyness (monthly frequency relative to overall frequency), so words common
    to every month rank low. Stop words and numbers rank last.
    """
    labelled_df = articles_df.withColumn(
        "stance", map_display_name("category", config.stances)
    )
    stance = majority_label(
        "stance", list(dict.fromkeys(config.stances.values()))
    ).alias("stance")
    word_counts_df = count_words(
        labelled_df, ["month"], distinct_words("full_text"), stance, flagged_count
    )
    scored_df = with_group_sizes(word_counts_df, "month").withColumn("score", keyness())

    is_word = F.col("word") != GROUP_TOTAL_TOKEN
    sort_keys = [is_word, is_stop_word_or_number("word"), *order_by_score("word")]
    top_words_df = top_k_per_group(scored_df, ["month"], sort_keys, config.themes + 1)
    theme_label = F.when(is_word, F.format_string("%s (%s)", "word", "stance"))
    theme_list = F.array_join(collect_in_order(theme_label, "rank"), "; ")
    summary = F.when(F.bool_or(is_word), theme_list).otherwise(_NO_THEMES_MESSAGE)
    return top_words_df.groupBy("month").agg(
        summary, F.max("text_count"), F.max("flagged")
    )
