"""Unsupervised clustering of each month's headlines into themes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.arrays import collect_in_order
from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.text import distinct_words, is_stop_word_or_number
from labor_signals.models.embedding import hash_word_lists
from labor_signals.operators import kmeans
from labor_signals.operators.ranking import top_k_per_group
from labor_signals.operators.terms import GROUP_TOTAL_TOKEN, count_words
from labor_signals.storage.folders import materialize


def cluster_themes(
    articles_df: DataFrame,
    num_themes: int = 5,
    num_iterations: int = 2,
    num_terms: int = 5,
    max_centroids: int = kmeans.MAX_CENTROIDS,
) -> DataFrame:
    """Return each article's `month`, `theme` (numbered per month, largest first) and `theme_terms`.

    K-means runs on hashed word vectors, for all months at once. Each cluster is seeded with a
    distinct word set that stays pinned to it, so a month has fewer than `num_themes` themes only if
    it has fewer distinct word sets. `max_centroids` caps the total number of centroids across all
    months, since they are broadcast; the default is enough for a thousand years of data.
    """
    tokenized_df = articles_df.select(
        "article_id",
        truncate_to_month("published_at").alias("month"),
        F.sort_array(distinct_words("full_text")).alias("words"),
    )
    points_df = materialize(
        tokenized_df.withColumn("word_set", F.xxhash64("words")), "word-sets"
    ).read()
    seeds = materialize(_select_seed_points(points_df, num_themes), "theme-seeds")

    centroids = kmeans.seed_centroids(
        seeds.read(), "month", _vectorize_batch, max_centroids
    )
    for _ in range(num_iterations):
        centroids = kmeans.refine_centroids(
            points_df.select("month", "words"), "month", _vectorize_batch, centroids
        )
    assigned_df = (
        kmeans.with_nearest_cluster(points_df, "month", _vectorize_batch, centroids)
        .join(seeds.join_side().drop("words"), ["month", "word_set"], "left")
        .select(
            "article_id",
            "month",
            "words",
            F.expr("coalesce(cluster, nearest) as cluster"),
        )
    )
    members_df = materialize(assigned_df, "theme-members").read()
    # Safe to broadcast: there is one row per centroid, and `kmeans` has checked the centroid count.
    descriptions_df = F.broadcast(_describe_clusters(members_df, num_terms))
    return members_df.join(descriptions_df, ["month", "cluster"]).select(
        "article_id", "month", "theme", "theme_terms"
    )


def _vectorize_batch(batch: pa.RecordBatch) -> np.ndarray:
    return hash_word_lists(batch["words"])


def _select_seed_points(points_df: DataFrame, num_themes: int) -> DataFrame:
    """Select each month's distinct word sets with the lowest hashes, ranking the empty set last."""
    word_sets_df = points_df.select("month", "word_set", "words").distinct()
    sort_keys = [F.array_size("words") == 0, "word_set"]
    seeds_df = top_k_per_group(word_sets_df, ["month"], sort_keys, num_themes)
    return seeds_df.withColumn("cluster", F.col("rank") - 1).drop("rank")


def _describe_clusters(members_df: DataFrame, num_terms: int) -> DataFrame:
    """Return each cluster's `theme` number and most frequent words, stop words and numbers last."""
    cluster_keys = ["month", "cluster"]
    sort_keys = [
        F.col("word") != GROUP_TOTAL_TOKEN,
        is_stop_word_or_number("word"),
        F.desc("text_count"),
        "word",
    ]
    top_words_df = top_k_per_group(
        count_words(members_df, cluster_keys, "words"),
        cluster_keys,
        sort_keys,
        num_terms + 1,
    )
    clusters_df = top_words_df.groupBy(cluster_keys).agg(
        F.max("text_count").alias("size"),
        F.array_remove(collect_in_order("word", "rank"), GROUP_TOTAL_TOKEN).alias(
            "theme_terms"
        ),
    )
    size_window = Window.partitionBy("month").orderBy(F.desc("size"), "cluster")
    return clusters_df.withColumn("theme", F.row_number().over(size_window))
