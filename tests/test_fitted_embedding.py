import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labor_signals.marts.inputs import open_inputs
from labor_signals.models import embedding, queries, word_vectors
from labor_signals.models.fitted_embedding import QUALITY_TABLE, FittedScorer
from labor_signals.models.identity import get_model_name
from labor_signals.operators.matrices import normalize_rows
from labor_signals.search.queries import paraphrase_search
from labor_signals.sources.tables import HEADLINE_LABELS, read_table
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    make_headline,
    collect_sorted_rows,
    tokenize_words,
    write_data_dir,
)


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    warehouse = Warehouse.scratch(spark)
    return warehouse, queries.train_headline_embeddings(
        spark, small_dir, warehouse, "mine"
    )


def compute_auc(positive_scores, negative_scores):
    negative_scores = np.sort(negative_scores)
    doubled_ranks = np.searchsorted(negative_scores, positive_scores) + np.searchsorted(
        negative_scores, positive_scores, "right"
    )
    return doubled_ranks.mean() / 2 / len(negative_scores)


def test_holdout_paraphrases_are_similar_and_auc_matches_quality_report(
    spark, small_dir, trained
):
    warehouse, embeddings_df = trained
    labels = read_table(spark, small_dir, HEADLINE_LABELS).filter(
        "holdout and category is not null"
    )
    articles = open_inputs(spark, small_dir).articles().join(labels, "article_id")
    rows = articles.join(embeddings_df, "article_id").collect()
    vectors = np.array([row.embedding for row in rows])
    words = [tokenize_words(row.full_text) for row in rows]
    left_idx, right_idx = np.triu_indices(len(rows), 1)
    cosines = (vectors @ vectors.T)[left_idx, right_idx]
    word_overlap = np.array(
        [len(set(words[i]).intersection(words[j])) for i, j in zip(left_idx, right_idx)]
    )
    categories = np.array([row.category for row in rows])
    same_category = categories[left_idx] == categories[right_idx]
    paraphrase_cosines = cosines[same_category & (word_overlap == 0)]
    auc_scores = (
        compute_auc(paraphrase_cosines, cosines[~same_category & (word_overlap == 0)]),
        compute_auc(cosines[same_category & (word_overlap >= 3)], paraphrase_cosines),
    )
    assert min(auc_scores) > 0.85

    report = {
        name: metrics for name, *metrics in warehouse.read(QUALITY_TABLE).collect()
    }
    assert report[get_model_name(embeddings_df)] == pytest.approx(auc_scores, abs=0.04)
    assert report[embedding.MODEL_NAME][0] < 0.6


def test_saved_model_embeds_unseen_text_from_tokens_only(spark, trained):
    scorer = FittedScorer(Warehouse(spark, trained[0].root), "mine")
    texts = ["Layoffs!", "LAYOFFS", "job cuts", "hiring", "zzzqx", "", None]
    texts_df = make_df(spark, "text string", [(text,) for text in texts])
    vectors = {
        text: np.array(vector)
        for text, vector in scorer.embed(texts_df, "text").collect()
    }
    layoffs, uppercase, cuts, hiring, unknown, empty, null = map(vectors.get, texts)
    synonym_cosine = float(layoffs @ cuts)
    antonym_cosine = float(layoffs @ hiring)
    assert (layoffs == uppercase).all()
    assert synonym_cosine > antonym_cosine + 0.2
    assert unknown @ unknown == pytest.approx(1) and not empty.any() and not null.any()


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir, warehouse):
    articles = open_inputs(spark, tiny_dir).articles()
    labels = read_table(spark, tiny_dir, HEADLINE_LABELS)
    corrupted_category = F.when(F.col("holdout"), "policy").otherwise(F.col("category"))
    cosines = []
    for training_labels in (labels, labels.withColumn("category", corrupted_category)):
        embeddings_df = (
            FittedScorer(warehouse)
            .train(articles, training_labels)
            .embed(articles, "full_text")
        )
        vectors = np.array(
            [
                vector
                for _, vector in collect_sorted_rows(
                    embeddings_df, "article_id", "embedding"
                )
            ]
        )
        cosines.append(vectors @ vectors.T)
    assert np.allclose(*cosines, atol=1e-4)


def test_word_vectors_match_dense_svd(spark):
    rng, vocabulary = random.Random(0), "abcdefghijkl"
    texts = [rng.sample(vocabulary + "?", rng.randrange(7)) for _ in range(60)]
    words_df = make_df(spark, "words array<string>", [(text,) for text in texts])
    co_occurrences = word_vectors.count_co_occurrences(
        words_df, pa.array(vocabulary), contexts=8, window=2
    )
    encoded_texts = [
        [vocabulary.index(word) for word in text if word != "?"] for text in texts
    ]
    counts = Counter(
        (word, context)
        for text in encoded_texts
        for i, word in enumerate(text)
        for context in text[max(i - 2, 0) : i] + text[i + 1 : i + 3]
        if context < 8
    )
    assert_rows_equal(
        co_occurrences, [(*pair, count) for pair, count in counts.items()]
    )

    dense = np.array(
        [[counts[word, context] for context in range(8)] for word in range(12)]
    )
    context_weights = dense.sum(axis=0) ** 0.75
    word_totals = dense.sum(axis=1, keepdims=True)
    ppmi = normalize_rows(
        np.log(
            np.maximum(
                dense / word_totals / (context_weights / context_weights.sum()), 1
            )
        )
    )
    ppmi -= np.average(ppmi, axis=0, weights=np.log1p(word_totals).ravel())
    expected = normalize_rows(
        ppmi @ np.linalg.svd(ppmi * np.sqrt(np.log1p(word_totals))).Vh[:3].T
    )
    actual = word_vectors.factorize(co_occurrences, words=12, contexts=8, dimensions=3)
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=1e-5)


def test_paraphrase_search_finds_synonyms_without_labels(spark, tmp_path):
    rng = random.Random(0)

    def make_topic_text(topic):
        return " ".join(rng.sample([f"{topic}{i}" for i in range(12)], 4))

    texts = [f"layoffs {make_topic_text('loss')}" for _ in range(8)]
    texts += [f"redundancies {make_topic_text('loss')}" for _ in range(40)]
    texts += [
        make_topic_text(topic)
        for topic in ("rain", "sport", "food", "film")
        for _ in range(60)
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_news_headlines=[make_headline(i, text) for i, text in enumerate(texts)],
        search_requests=[{"request_id": 1, "query_text": "Layoffs"}],
    )
    hits = paraphrase_search(spark, data_dir).collect()
    first_word_counts = Counter(hit.full_text.split()[0] for hit in hits)
    assert first_word_counts == {"layoffs": 8, "redundancies": 12}


@pytest.mark.parametrize("texts", [[], ["one", "one", ""], ["two words"] * 2])
def test_degenerate_corpus_produces_finite_embeddings(spark, tmp_path, texts):
    rows = [make_headline(i, text) for i, text in enumerate(texts)]
    data_dir = write_data_dir(tmp_path, raw_news_headlines=rows)
    embeddings_df = queries.train_headline_embeddings(spark, data_dir)
    vectors = [row.embedding for row in embeddings_df.collect()]
    assert len(vectors) == len(texts) and np.isfinite(vectors).all()
