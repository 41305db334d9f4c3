"""Article marts and the fear index aggregated from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals import presets
from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.statistics import percent_of
from labor_signals.functions.text import (
    contains_any,
    first_matching_label,
    has_any_term,
)
from labor_signals.models import tasks
from labor_signals.models.scorers import KEYWORD_SCORER, Scorer
from labor_signals.operators.dedup import (
    deduplicate_by_load_time,
    deduplicate_wide_by_load_time,
)

ARTICLE_KEY = ("article_id",)
FEAR_COUNTS = ("headline_count", "fear_headline_count", "ai_causal_count")

_ARTICLE_COLUMNS = ("article_id", "source_name", "published_at", "full_text")


def get_first_versions(staged_headlines_df: DataFrame) -> DataFrame:
    """Deduplicate by article ID, keeping the earliest-loaded version with text in the analysis period."""
    versions_df = staged_headlines_df.select(*_ARTICLE_COLUMNS, "loaded_at")
    return deduplicate_wide_by_load_time(versions_df, ARTICLE_KEY)


def filter_first_versions(
    staged_headlines_df: DataFrame, condition: Column
) -> DataFrame:
    """Return the articles whose first version meets the condition.

    Filtering before deduplication would let a later version replace a non-matching first version.
    Non-matching versions are therefore included in deduplication, with everything but their ID and
    load time set to null to reduce the shuffle size.
    """
    masked_cols = {
        name: F.when(F.col("wanted"), F.col(name)) for name in _ARTICLE_COLUMNS[1:]
    }
    versions_df = staged_headlines_df.withColumn("wanted", condition).withColumns(
        masked_cols
    )
    return get_first_versions(versions_df).filter(F.isnotnull("full_text"))


def classify(articles: DataFrame, scorer: Scorer = KEYWORD_SCORER) -> DataFrame:
    """Add each headline's `category` and a flag for whether it attributes job loss to AI."""
    return scorer.label(articles, "full_text", tasks.NEWS_TASK)


def embed(classified_df: DataFrame, scorer: Scorer = KEYWORD_SCORER) -> DataFrame:
    """Add a text `embedding` to each classified article."""
    metadata_cols = ("published_at", "category", "source_name", "ai_causal_flag")
    return scorer.embed(
        classified_df.select("article_id", "full_text", *metadata_cols), "full_text"
    )


def is_listing_news(whole_words: bool = False) -> Column:
    """Return whether the text contains an IPO or valuation keyword.

    Unless `whole_words` is set, keywords match as substrings, so 'tripod' matches 'ipo'.
    """
    match_fn = has_any_term if whole_words else contains_any
    return match_fn(F.lower("full_text"), presets.LISTING_KEYWORDS)


def listing_articles(articles: DataFrame, whole_words: bool = False) -> DataFrame:
    """Filter articles to IPO news and label each with its `target_company`."""
    company = first_matching_label(
        F.lower("full_text"), presets.WATCHED_COMPANIES, presets.OTHER_COMPANY
    )
    listings = articles.filter(is_listing_news(whole_words))
    return listings.select(*_ARTICLE_COLUMNS, company.alias("target_company"))


def classify_listings(
    listings: DataFrame, scorer: Scorer = KEYWORD_SCORER
) -> DataFrame:
    """Add each IPO headline's sentiment `category` and a flag for whether it discusses funding."""
    return scorer.label(listings, "full_text", tasks.LISTINGS_TASK)


def is_from_forum() -> Column:
    """Return whether `source_name` is the tech forum. Other values, including null, count as press."""
    return F.col("source_name").eqNullSafe(presets.FORUM_SOURCE)


def is_fearful(category_col: str = "category") -> Column:
    """Return whether the category is one of the fear categories."""
    return F.col(category_col).isin(*presets.FEAR_CATEGORIES)


def fear_signals(classified_df: DataFrame) -> DataFrame:
    """Derive the month and flags for the fear index, dropping the timestamp, text and category."""
    signal_cols = {
        "month": truncate_to_month("published_at"),
        "is_forum": is_from_forum(),
        "is_fear": is_fearful(),
    }
    return classified_df.withColumns(signal_cols).drop(
        "published_at", "full_text", "category"
    )


def keyword_fear_signals(staged_headlines_df: DataFrame) -> DataFrame:
    """Compute `fear_signals` directly from staged headlines using keyword rules.

    The rules are cheap, so they run before deduplication. The shuffle then carries a few flags
    per article instead of its full text.
    """
    versions_df = staged_headlines_df.select(*_ARTICLE_COLUMNS, "loaded_at")
    return deduplicate_by_load_time(fear_signals(classify(versions_df)), ARTICLE_KEY)


def count_fear_headlines(
    signals_df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count total, fear and AI-causal headlines per group, with their percentage shares."""
    counts_df = signals_df.groupBy(*group_cols).agg(
        F.count("*").alias("headline_count"),
        F.count_if("is_fear").alias("fear_headline_count"),
        F.count_if("ai_causal_flag").alias("ai_causal_count"),
    )
    return _add_percentages(counts_df)


def roll_up_fear_counts(
    counts_df: DataFrame, group_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Roll up `count_fear_headlines` output. Counts are summed and shares recomputed, not averaged."""
    sum_aggs = [F.sum(name).alias(name) for name in FEAR_COUNTS]
    return _add_percentages(counts_df.groupBy(*group_cols).agg(*sum_aggs, *extra_aggs))


def source_group() -> Column:
    """Return the `source_group` column for `fear_signals` rows."""
    group = F.when(F.col("is_forum"), "tech_community").otherwise("mainstream_press")
    return group.alias("source_group")


def fear_index(classified_df: DataFrame) -> DataFrame:
    """Compute the monthly fear index by source group, since the source mix shifts over time."""
    return count_fear_headlines(fear_signals(classified_df), ["month", source_group()])


def _add_percentages(counts_df: DataFrame) -> DataFrame:
    return counts_df.select(
        *(name for name in counts_df.columns if name not in FEAR_COUNTS),
        "headline_count",
        "fear_headline_count",
        percent_of(F.col("fear_headline_count"), "headline_count").alias(
            "fear_share_pct"
        ),
        "ai_causal_count",
        percent_of(F.col("ai_causal_count"), "headline_count").alias(
            "ai_causal_share_pct"
        ),
    )
