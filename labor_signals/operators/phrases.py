"""Mine frequent phrases from each group of texts, such as a month of headlines.

Phrases are built level by level with Apriori pruning (El-Kishky et al., 2014). An n-gram can be
frequent only if its (n-1)-word prefix and suffix both are. Other candidates are pruned map-side, so
rare phrases, which are the majority, are never counted or shuffled. All work is keyed by group and
phrase and partially aggregated within each task, so no group ever lands in a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.operators.reshape import union_all
from labor_signals.storage.folders import MaterializedRows, materialize


def find_frequent_phrases(
    texts_df: DataFrame,
    group_col: str,
    min_support: float,
    min_texts: int,
    max_length: int,
    *flag_cols: str,
) -> DataFrame:
    """Find the frequent phrases of 2 to `max_length` words in each group.

    A phrase must occur in at least `min_texts` texts and a `min_support` fraction of its group.
    `texts_df` must have a `words` array and a small number of groups. Each `phrase` is returned with
    its `length`, its `text_count`, the number of those texts with each of `flag_cols` set, and:

        group_texts, all_texts    the number of texts in its group, and in all groups
        overall_count             the number of texts containing it across all groups
        cohesion                  `text_count` divided by the geometric mean of the prefix and
                                  suffix text counts; at most 1
    """
    tokenized_df = materialize(
        texts_df.select(group_col, "words", *flag_cols), "worded"
    ).read()
    sizes_df = tokenized_df.groupBy(group_col).agg(F.count("*").alias("group_texts"))
    sizes_df = sizes_df.withColumn(
        "all_texts", F.sum("group_texts").over(Window.partitionBy())
    )
    sizes_df = F.broadcast(materialize(sizes_df, "group-sizes").read())
    min_count = F.greatest(
        F.round(F.col("group_texts") * min_support, 9), F.lit(min_texts)
    )

    levels = []
    for length in range(1, max_length + 1):
        candidates_df = tokenized_df.withColumn(
            "phrase", F.explode(distinct_ngrams("words", length))
        )
        # If the previous level is too large to broadcast, counting everything shuffles less than a join.
        if levels and levels[-1].is_small():
            candidates_df = _filter_by_frequent_subphrases(
                candidates_df, levels[-1], length
            )
        counts_df = candidates_df.groupBy(group_col, "phrase").agg(
            F.count("*").alias("text_count"),
            *(F.count_if(flag).alias(flag) for flag in flag_cols),
        )
        overall_count = F.sum("text_count").over(Window.partitionBy("phrase"))
        counts_df = counts_df.withColumns(
            {"overall_count": overall_count, "length": F.lit(length)}
        )
        frequent_df = counts_df.join(sizes_df, group_col).filter(
            F.col("text_count") >= min_count
        )
        levels.append(materialize(frequent_df, "phrases"))
    return _with_cohesion(union_all(level.read() for level in levels), group_col)


def with_containing_counts(
    phrases_df: DataFrame, group_col: str, max_length: int
) -> DataFrame:
    """Add `containing_count`: the highest `text_count` of any longer phrase containing each phrase."""
    subphrases = F.array_compact(
        F.array(*(distinct_ngrams("words", n) for n in range(2, max_length)))
    )
    tokenized_df = phrases_df.select(
        group_col, "text_count", "phrase", F.split("phrase", " ").alias("words")
    )
    containing_df = (
        tokenized_df.withColumn("part", F.explode(F.flatten(subphrases)))
        .filter("part != phrase")
        .groupBy(group_col, F.col("part").alias("phrase"))
        .agg(F.max("text_count").alias("containing_count"))
    )
    return phrases_df.join(containing_df, [group_col, "phrase"], "left").fillna(
        {"containing_count": 0}
    )


def distinct_ngrams(words: Column | str, length: int) -> Column:
    """Return the distinct n-grams of `length` words, as space-separated strings."""
    last_start = F.array_size(words) - length + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )
    return F.array_distinct(ngrams)


def _prefix_and_suffix(length: int | str) -> list[Column]:
    return [
        F.expr(f"substring_index(phrase, ' ', {sign}({length} - 1))") for sign in "+-"
    ]


def _filter_by_frequent_subphrases(
    candidates_df: DataFrame, previous_level: MaterializedRows, length: int
) -> DataFrame:
    """Keep the candidates whose prefix and suffix are both frequent.

    They may be frequent in any group, so that a phrase is still counted across all groups.
    """
    frequent_df = F.broadcast(
        previous_level.read().select(F.col("phrase").alias("half"))
    )
    for subphrase in _prefix_and_suffix(length):
        candidates_df = candidates_df.join(
            frequent_df, subphrase == F.col("half"), "left_semi"
        )
    return candidates_df


def _with_cohesion(phrases_df: DataFrame, group_col: str) -> DataFrame:
    multiword_df = phrases_df.filter("length > 1")
    for count_col, subphrase in zip(("head", "tail"), _prefix_and_suffix("length")):
        counts_df = phrases_df.selectExpr(
            group_col, "phrase as half", f"text_count as {count_col}"
        )
        multiword_df = multiword_df.withColumn("half", subphrase).join(
            counts_df, [group_col, "half"]
        )
    cohesion = F.col("text_count") / F.sqrt("head") / F.sqrt("tail")
    return multiword_df.withColumn("cohesion", cohesion).drop("half", "head", "tail")
