"""Monthly key phrase extraction, labelling each phrase with its articles' majority stance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.text import is_stop_word_or_number, words
from labor_signals.operators.phrases import (
    find_frequent_phrases,
    distinct_ngrams,
    with_containing_counts,
)
from labor_signals.operators.ranking import SCORE_DECIMALS

THEME_PHRASES_TABLE = "monthly_theme_phrases"
LISTING_PHRASES_TABLE = "monthly_listing_phrases"

THEMES_PER_MONTH = 5
MAX_PHRASE_WORDS = 5
# Minimum support for a theme, as a share of the month's articles and as an article count.
MIN_SHARE, MIN_ARTICLES = 0.01, 2
# Thresholds for a *burst*: the minimum lift (monthly frequency over overall frequency) and the
# minimum article count.
BURST_LIFT, BURST_ARTICLES = 10, 5

# Function words that cannot start or end a phrase.
CONNECTOR_WORDS = ("a", "an", "and", "as", "at", "for", "in", "of", "on", "the", "to")


def extract_theme_phrases(
    classified_df: DataFrame, themes: int = THEMES_PER_MONTH
) -> DataFrame:
    """Return each month's top news phrases, labelled AI displacement, opportunity or unrelated."""
    stance_conditions = {
        "displacement": F.col("ai_causal_flag") | (F.col("category") == "ai_fear"),
        "opportunity": F.col("category") == "ai_positive",
    }
    return select_top_phrases(
        classified_df, themes, stance_conditions, otherwise="unrelated"
    )


def select_top_phrases(
    classified_df: DataFrame,
    themes: int,
    stance_conditions: Mapping[str, Column],
    otherwise: str,
) -> DataFrame:
    """Select up to `themes` phrases per month, no two of which share a bigram.

    Bursts rank first. Beyond that, phrases are ranked by their monthly frequency relative to all
    months and by their cohesion. A subphrase counts only where it occurs outside the longer phrase,
    and two themes share a content word only if the month has no other candidates. `stance` is the
    first stance whose condition holds for over half of the phrase's `article_count` articles, or
    `otherwise` if there is none.
    """
    articles_df = classified_df.select(
        truncate_to_month("published_at").alias("month"),
        words("full_text").alias("words"),
        *(condition.alias(stance) for stance, condition in stance_conditions.items()),
    )
    phrases_df = find_frequent_phrases(
        articles_df,
        "month",
        MIN_SHARE,
        MIN_ARTICLES,
        MAX_PHRASE_WORDS,
        *stance_conditions,
    )
    first_word, last_word = (
        F.substring_index("phrase", " ", position) for position in (1, -1)
    )
    valid_phrases_df = phrases_df.filter(
        ~first_word.isin(*CONNECTOR_WORDS) & ~last_word.isin(*CONNECTOR_WORDS)
    )
    article_count = F.col("text_count")
    majority_stances = [
        F.when(2 * F.col(stance) > article_count, stance)
        for stance in stance_conditions
    ]
    phrase_words = F.split("phrase", " ")
    bigrams = distinct_ngrams(phrase_words, 2)
    candidate = F.struct(
        (~_is_burst()).alias("is_steady"),
        (is_stop_word_or_number(first_word) | is_stop_word_or_number(last_word)).alias(
            "dangles"
        ),
        F.round(-_salience_score(), SCORE_DECIMALS).alias("rank"),
        "phrase",
        article_count.alias("article_count"),
        F.coalesce(*majority_stances, F.lit(otherwise)).alias("stance"),
        bigrams.alias("word_pairs"),
        F.concat(
            bigrams, F.filter(phrase_words, lambda word: ~is_stop_word_or_number(word))
        ).alias("subjects"),
    )
    # The collected list is bounded regardless of article count: a month has at most 400 candidates
    # per word of its average article.
    candidates_df = (
        with_containing_counts(valid_phrases_df, "month", MAX_PHRASE_WORDS)
        .groupBy("month")
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
    )
    diverse_phrases = _append_non_overlapping(
        F.slice("candidates", 1, 0), themes, unshared="subjects"
    )
    selected_df = candidates_df.select(
        "month",
        F.inline(
            _append_non_overlapping(diverse_phrases, themes, unshared="word_pairs")
        ),
    )
    return selected_df.select("month", "phrase", "article_count", "stance")


def _is_burst() -> Column:
    month_count, overall_count = (
        F.col(name).cast("decimal(19)") for name in ("text_count", "overall_count")
    )
    has_min_lift = month_count * F.col("all_texts") >= overall_count * (
        F.col("group_texts") * BURST_LIFT
    )
    return (month_count >= BURST_ARTICLES) & has_min_lift


def _salience_score() -> Column:
    expected_count = F.col("overall_count") / F.col("all_texts") * F.col("group_texts")
    standalone_count = F.col("text_count") - F.col("containing_count")
    return (
        standalone_count
        * F.log1p(F.col("text_count") / (expected_count + 0.5)) ** 2
        * F.sqrt("cohesion")
    )


def _append_non_overlapping(selected: Column, max_size: int, unshared: str) -> Column:
    """Greedily extend `selected` from `candidates`, up to `max_size` elements.

    A candidate is skipped if its array field named by `unshared` overlaps that of a selected one.
    """

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        overlaps = F.arrays_overlap(F.flatten(acc[unshared]), candidate[unshared])
        is_eligible = (F.size(acc) < max_size) & ~overlaps
        return F.when(is_eligible, F.array_append(acc, candidate)).otherwise(acc)

    return F.aggregate("candidates", selected, append_if_eligible)
