"""Word statistics per group of texts, such as a month of headlines.

There are only a few, very large groups, so all operations are keyed by group *and* word, with
partial aggregation in each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.text import distinct_words
from labor_signals.storage.folders import materialize

# Sentinel token appended to every text. Its row holds the group totals, which avoids a second pass
# over the texts.
GROUP_TOTAL_TOKEN = ""


def count_words(
    texts_df: DataFrame,
    group_cols: Sequence[str],
    words_col: Column | str,
    *aggs: Column
) -> DataFrame:
    """Compute `text_count` and `aggs` per group and `word`, including `GROUP_TOTAL_TOKEN`.

    `words_col` must be an array of each text's distinct words.
    """
    exploded_df = texts_df.withColumn(
        "word", F.explode(F.array_append(words_col, GROUP_TOTAL_TOKEN))
    )
    return exploded_df.groupBy(*group_cols, "word").agg(
        F.count("*").alias("text_count"), *aggs
    )


def majority_label(label_col: str, labels: Sequence[str]) -> Column:
    """Return an aggregate for the most frequent label, breaking ties by order in `labels`."""
    label_counts = F.array(
        *(F.count_if(F.equal_null(label_col, F.lit(label))) for label in labels)
    )
    max_position = F.array_position(label_counts, F.array_max(label_counts)).cast("int")
    return F.element_at(F.lit(list(labels)), max_position)


def with_group_sizes(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add `group_texts`, `all_texts` and `all_groups` to the output of `count_words`.

    The counts are materialized to avoid rescanning the texts. Group sizes are broadcast, so
    `group_col` must have low cardinality (e.g. calendar months).
    """
    counts_df = materialize(counts_df, "word-counts").read()
    group_sizes_df = counts_df.filter(F.col("word") == GROUP_TOTAL_TOKEN).select(
        group_col,
        F.col("text_count").alias("group_texts"),
        F.sum("text_count").over(Window.partitionBy("word")).alias("all_texts"),
        F.count("*").over(Window.partitionBy("word")).alias("all_groups"),
    )
    return counts_df.join(F.broadcast(group_sizes_df), group_col)


def keyness() -> Column:
    """Score a word's frequency in its group against its overall frequency.

    Applies to the output of `with_group_sizes`. The score is the signed log-likelihood ratio of a
    Poisson count (Dunning, 1993). The expected count is smoothed by adding 0.5, so that a word
    that occurs only once does not score highly.
    """
    overall_rate = F.sum("text_count").over(Window.partitionBy("word")) / F.col(
        "all_texts"
    )
    observed = F.col("text_count")
    expected = overall_rate * F.col("group_texts") + 0.5
    return F.signum(observed - expected) * (
        observed * F.log(observed / expected) - observed + expected
    )


def find_frequent_words(
    texts_df: DataFrame, group_col: str, text_col: str, min_share: float
) -> DataFrame:
    """Return each `word` found in at least `min_share` of its group's texts, with its counts.

    Counts are exact: Spark's partial aggregation spills to disk when needed, and is cheaper than
    passing every word through an approximate sketch in Python.
    """
    counts_df = with_group_sizes(
        count_words(texts_df, [group_col], distinct_words(text_col)), group_col
    )
    is_frequent = F.col("text_count") >= F.round(F.col("group_texts") * min_share, 9)
    frequent_df = counts_df.filter((F.col("word") != GROUP_TOTAL_TOKEN) & is_frequent)
    return frequent_df.select(group_col, "word", "text_count", "group_texts")
