"""A text embedding trained on the headlines, so that paraphrased stories get similar vectors.

A vector concatenates three components, each normalised to unit length before weighting:

    semantic    the sum of the text's fitted word vectors, with rarer words weighted higher
    category    each category's likelihood, from naive Bayes trained on the readers' labels
    lexical     the hashed words, so that out-of-vocabulary names still match

For a given saved model, a vector depends only on the words of its text.
"""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.arrays import dot_product
from labor_signals.functions.text import distinct_words, is_stop_word_or_number
from labor_signals.models import embedding, word_vectors
from labor_signals.models.identity import with_model_name
from labor_signals.models.scorers import KEYWORD_SCORER, KeywordScorer, Scorer
from labor_signals.models.tasks import NEWS_TASK
from labor_signals.operators.matrices import to_list_array, to_matrix, normalize_rows
from labor_signals.operators.reshape import union_with_label
from labor_signals.operators.terms import GROUP_TOTAL_TOKEN, count_words
from labor_signals.storage.folders import materialize
from labor_signals.storage.warehouse import Warehouse

DEFAULT_MODEL_NAME = "headline-embedding"
QUALITY_TABLE = "embedding_quality"

_COMPONENT_WEIGHTS = (1.0, 1.1, 0.5)
_SMOOTHING = 0.1
_STOP_WORD_WEIGHT = 0.1
_MAX_WORD_LENGTH = 64

# Evaluation sampling: the approximate size of each random group, and the pairs drawn per article.
_GROUP_SIZE, _PAIRS_PER_ARTICLE = 200, 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmbeddingSize:
    """Vocabulary size, number of context words, vector dimensions and co-occurrence window.

    The vocabulary consists of the most frequent words.
    """

    words: int = 100_000
    contexts: int = 1_024
    dimensions: int = 64
    window: int = 10


class FittedScorer(KeywordScorer):
    """Embeds with a named model stored in the warehouse, and classifies with the keyword rules.

    Vectors are tagged with the model's content hash, so they are never mixed with those of an
    earlier model version.
    """

    def __init__(self, warehouse: Warehouse, name: str = DEFAULT_MODEL_NAME):
        self._warehouse = warehouse
        self._name = name
        self._table = f"models/{name}"

    def train(
        self,
        articles_df: DataFrame,
        labels_df: DataFrame,
        size: EmbeddingSize = EmbeddingSize(),
    ) -> "FittedScorer":
        """Fit on all articles and the non-holdout labels, then save the model and its metrics."""
        targets_df = labels_df.select(
            "article_id", F.col("category").alias("label"), "holdout"
        )
        texts_df = articles_df.select("article_id", "full_text").join(
            targets_df, "article_id", "left"
        )
        texts_df = materialize(
            texts_df.withColumn("words", distinct_words("full_text")), "texts"
        ).read()
        model = _fit_word_weights(
            texts_df.withColumn("label", F.when(~F.col("holdout"), F.col("label"))),
            size,
        )
        digest = hashlib.sha256(model.serialize()).hexdigest()
        metadata = {
            "model": f"{self._name}-{digest[:12]}",
            "dimensions": size.dimensions,
        }
        model_df = self._warehouse.spark.createDataFrame(
            pa.table(model.columns, model.column_names)
        )
        self._warehouse.replace(self._table, model_df.coalesce(1), metadata)

        holdout_df = texts_df.filter("holdout and label is not null")
        scorers = {metadata["model"]: self, embedding.MODEL_NAME: KEYWORD_SCORER}
        metrics = self._warehouse.append(
            QUALITY_TABLE, evaluate_on_holdout(holdout_df, scorers)
        )
        for row in metrics.read().collect():
            log.info("%s", row)
        return self

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a unit-length `embedding` from the saved model; all zeros for text with no words."""
        model = self._warehouse.read(self._table).toArrow()
        metadata = self._warehouse.last_note(self._table)
        broadcast_model = df.sparkSession.sparkContext.broadcast(model)
        dimensions = metadata["dimensions"]

        @F.arrow_udf("array<float>")
        def fitted_embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, weights = (
                column.combine_chunks() for column in broadcast_model.value.columns
            )
            weights = (
                weights.flatten()
                .to_numpy()
                .reshape(-1, dimensions + len(NEWS_TASK.categories))
            )
            for word_lists in batches:
                word_indices, row_indices = word_vectors.lookup_word_indices(
                    word_lists, vocabulary
                )
                sums = [
                    np.bincount(row_indices, dim_weights[word_indices], len(word_lists))
                    for dim_weights in weights.T
                ]
                semantic, log_ratios = np.hsplit(np.column_stack(sums), [dimensions])
                category = _relative_likelihoods(
                    log_ratios, np.bincount(row_indices, minlength=len(word_lists))
                )
                components = (semantic, category, embedding.hash_word_lists(word_lists))
                vectors = np.hstack(
                    [
                        normalize_rows(component) * weight
                        for component, weight in zip(components, _COMPONENT_WEIGHTS)
                    ]
                )
                yield to_list_array(normalize_rows(vectors).astype(np.float32))

        embedded_df = df.withColumn(
            "embedding", fitted_embedding(distinct_words(text_col))
        )
        return with_model_name(embedded_df, metadata["model"])


def evaluate_on_holdout(
    labelled_df: DataFrame, scorers: dict[str, Scorer]
) -> DataFrame:
    """Compute two AUC metrics per `model`, ranking article pairs by cosine similarity.

    `paraphrase_auc`: among pairs with no shared words, the probability that a pair with the same
    `label` outranks a pair with different labels.
    `wording_auc`: among same-label pairs, the probability that a pair sharing at least three words
    outranks a pair sharing none.
    Ties count as half. Each article is paired with a fixed number of others, sampled by hash.
    """
    num_groups = max(labelled_df.count() // _GROUP_SIZE, 1)
    embedded_by_model = {
        name: scorer.embed(labelled_df, "full_text") for name, scorer in scorers.items()
    }
    article_hash = F.xxhash64("article_id")
    group_window = Window.partitionBy(
        "model", F.pmod(article_hash, F.lit(num_groups))
    ).orderBy(article_hash)
    paired_articles = F.collect_list(F.struct("label", "words", "embedding"))
    pairs_df = (
        union_with_label(embedded_by_model, "model")
        .withColumn(
            "others",
            paired_articles.over(group_window.rowsBetween(1, _PAIRS_PER_ARTICLE)),
        )
        .select(
            "model", "label", "words", "embedding", F.explode("others").alias("other")
        )
        .select(
            "model",
            F.round(dot_product("embedding", "other.embedding"), 3).alias("cosine"),
            F.size(F.array_intersect("words", "other.words")).alias("shared"),
            (F.col("label") == F.col("other.label")).alias("alike"),
        )
    )
    counts_df = pairs_df.groupBy("model", "cosine").agg(
        F.expr("count_if(not alike and shared = 0) as unlike"),
        F.expr("count_if(alike and shared = 0) as paraphrased"),
        F.expr("count_if(alike and shared >= 3) as reworded"),
    )
    auc_aggs = []
    metric_specs = {
        "paraphrase_auc": ("paraphrased", "unlike"),
        "wording_auc": ("reworded", "paraphrased"),
    }
    for name, (positive_col, negative_col) in metric_specs.items():
        cumulative_negatives = F.sum(negative_col).over(
            Window.partitionBy("model").orderBy("cosine")
        )
        counts_df = counts_df.withColumn(
            name, F.col(positive_col) * (cumulative_negatives - F.col(negative_col) / 2)
        )
        auc = F.try_divide(
            F.try_divide(F.sum(name), F.sum(positive_col)), F.sum(negative_col)
        )
        auc_aggs.append(auc.alias(name))
    return counts_df.groupBy("model").agg(*auc_aggs)


def _fit_word_weights(texts_df: DataFrame, size: EmbeddingSize) -> pa.RecordBatch:
    """Fit the `weights` of each `word`: its semantic vector followed by its category log ratios."""
    category_counts = [
        F.count_if(F.col("label") == name) for name in NEWS_TASK.categories
    ]
    word_counts_df = count_words(
        texts_df, [], "words", F.array(*category_counts).alias("taught")
    )
    eligible_df = word_counts_df.filter(
        (F.col("text_count") > 1) & (F.length("word") <= _MAX_WORD_LENGTH)
    )
    top_words_df = eligible_df.orderBy(F.desc("text_count"), "word").limit(
        size.words + 1
    )
    total_texts = F.max("text_count").over(Window.partitionBy())
    weight = F.log1p(total_texts / F.col("text_count"))
    weight *= F.when(is_stop_word_or_number("word"), _STOP_WORD_WEIGHT).otherwise(1)
    vocab_table = (
        top_words_df.withColumn("weight", weight)
        .filter(F.col("word") != GROUP_TOTAL_TOKEN)
        .toArrow()
    )
    vocab_table = vocab_table.sort_by(
        [("text_count", "descending"), ("word", "ascending")]
    )
    vocabulary = vocab_table["word"].combine_chunks()
    weights = np.empty((0, 0))
    if vocab_table.num_rows:
        num_contexts = min(size.contexts, len(vocab_table))
        co_occurrences_df = word_vectors.count_co_occurrences(
            texts_df, vocabulary, num_contexts, size.window
        )
        materialized_df = materialize(co_occurrences_df, "co-occurrences").read()
        vectors = word_vectors.factorize(
            materialized_df, len(vocab_table), num_contexts, size.dimensions
        )
        semantic = vectors * vocab_table["weight"].to_numpy()[:, None]
        weights = np.hstack(
            [semantic, _category_log_ratios(to_matrix(vocab_table["taught"]))]
        )
    return pa.record_batch(
        {"word": vocabulary, "weights": to_list_array(weights.astype(np.float32))}
    )


def _category_log_ratios(category_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of observed to expected counts per word and category."""
    category_shares = category_counts.sum(axis=0) / max(category_counts.sum(), 1)
    expected_counts = category_counts.sum(axis=1, keepdims=True) * category_shares
    return np.log((category_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))


def _relative_likelihoods(
    log_ratios: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return each category's likelihood minus the row minimum; zeros if there is no evidence.

    Log ratios are scaled by word count, so a short query scores as confidently as a full article.
    """
    scale = 2 / np.sqrt(np.maximum(word_counts, 1))[:, None]
    likelihoods = np.exp((log_ratios - log_ratios.max(axis=1, keepdims=True)) * scale)
    return likelihoods - likelihoods.min(axis=1, keepdims=True)
