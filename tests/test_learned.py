from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from labor_signals.marts.inputs import open_inputs
from labor_signals.models import learned, queries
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


def align_with_holdout(spark, data_dir, predictions_df, prediction_col, label_col):
    """Return predictions and holdout labels as two arrays aligned by article."""
    labels_df = read_table(spark, data_dir, HEADLINE_LABELS).filter(
        f"holdout and {label_col} is not null"
    )
    joined_df = predictions_df.join(
        labels_df.select("article_id", F.col(label_col).alias("truth")), "article_id"
    )
    return np.array(collect_sorted_rows(joined_df, prediction_col, "truth")).T


def write_labelled_data_dir(data_dir, labels):
    texts = [
        "Plant fires staff",
        "PLANT FIRES STAFF",
        "Bank seeks staff",
        "",
        "Bank seeks tellers",
    ]
    headlines = [
        make_headline(i, f"{text} ipo" if text else text)
        for i, text in enumerate(texts)
    ]
    return write_data_dir(
        data_dir, raw_news_headlines=headlines, headline_labels=labels
    )


def test_category_classifier_meets_and_records_holdout_accuracy(
    spark, small_dir, warehouse
):
    predictions_df = queries.train_headline_classifier(spark, small_dir, warehouse)
    articles_df = open_inputs(spark, small_dir).articles()
    assert_rows_equal(
        predictions_df.drop("category"),
        articles_df.select("article_id", "published_at"),
    )
    y_pred, y_true = align_with_holdout(
        spark, small_dir, predictions_df, "category", "category"
    )
    accuracy = (y_pred == y_true).mean()
    assert accuracy >= 0.9
    assert warehouse.read(learned.QUALITY_TABLE).first().accuracy == pytest.approx(
        accuracy
    )

    reloaded_model = learned.LearnedClassifier(
        Warehouse(spark, warehouse.root), learned.CATEGORY_TARGET
    )
    unseen_df = learned.with_features(
        make_df(spark, "full_text string", [("Acme confirms LAYOFFS of 40",)])
    )
    assert collect_sorted_rows(
        reloaded_model.predict(unseen_df, "category"), "category"
    ) == [("layoff",)]


def test_causal_flagger_meets_minimum_f1_with_single_threshold(spark, small_dir):
    predictions_df = queries.train_ai_causal_flagger(spark, small_dir)
    y_pred, y_true = align_with_holdout(
        spark, small_dir, predictions_df, "ai_causal_flag", "ai_causal_flag"
    )
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= 0.8
    scores, flags = np.array(
        collect_sorted_rows(predictions_df, "score", "ai_causal_flag")
    ).T
    assert (
        0
        <= scores.min()
        <= scores[flags == 0].max()
        < scores[flags == 1].min()
        <= scores.max()
        <= 1
    )


def test_ipo_classifiers_meet_minimum_accuracy(spark, small_dir):
    predictions_df = queries.train_ipo_classifier(spark, small_dir)
    company_cols = ["article_id", "target_company"]
    assert_rows_equal(
        predictions_df.select(company_cols),
        open_inputs(spark, small_dir).listings().select(company_cols),
    )
    for prediction_col, label_col in (
        ("category", "ipo_category"),
        ("ipo_flag", "ipo_flag"),
    ):
        y_pred, y_true = align_with_holdout(
            spark, small_dir, predictions_df, prediction_col, label_col
        )
        assert (y_pred == y_true).mean() >= 0.85


def test_predicted_fear_share_is_close_to_labelled_share(spark, small_dir):
    months = queries.learned_fear_index(spark, small_dir).collect()
    labels_df = read_table(spark, small_dir, HEADLINE_LABELS).join(
        open_inputs(spark, small_dir).articles(), "article_id"
    )
    labelled_share = labels_df.agg(
        F.avg(F.col("category").isin("layoff", "ai_fear").cast("int"))
    ).first()[0]
    predicted_share = sum(month.model_fear_count for month in months) / sum(
        month.headline_count for month in months
    )
    assert predicted_share == pytest.approx(labelled_share, abs=0.03)
    for month in months:
        count_diff = abs(month.model_fear_count - month.rule_fear_count)
        assert (
            month.disagreement_count >= count_diff
            and (month.disagreement_count - count_diff) % 2 == 0
        )


def test_holdout_labels_do_not_leak_into_causal_flagger(spark, tmp_path):
    training_labels = [
        {"article_id": "0", "ai_causal_flag": True, "holdout": False},
        {"article_id": "2", "ai_causal_flag": False, "holdout": False},
    ]
    runs = []
    for label in (True, False):
        holdout_labels = [
            {"article_id": article_id, "ai_causal_flag": label, "holdout": True}
            for article_id in "134"
        ]
        data_dir = write_labelled_data_dir(
            tmp_path / str(label), training_labels + holdout_labels
        )
        runs.append(
            collect_sorted_rows(queries.train_ai_causal_flagger(spark, data_dir))
        )
    assert_rows_equal(*runs)
    assert [flag for _, _, flag in runs[0]] == [True, True, False, False, False]
    assert runs[0][0][1] == runs[0][1][1]


@pytest.mark.parametrize(
    "train", [queries.train_headline_classifier, queries.train_ipo_classifier]
)
def test_holdout_labels_do_not_leak_into_category_classifiers(spark, tmp_path, train):
    negative = {"category": "layoff", "ipo_category": "layoff_fear", "ipo_flag": True}
    positive = {"category": "hiring", "ipo_category": "ipo_optimism", "ipo_flag": False}
    training_labels = [
        {"article_id": "0", **negative, "holdout": False},
        {"article_id": "2", **positive, "holdout": False},
    ]
    runs = []
    for labels in (negative, positive):
        holdout_labels = [
            {"article_id": article_id, **labels, "holdout": True}
            for article_id in "134"
        ]
        data_dir = write_labelled_data_dir(
            tmp_path / labels["category"], training_labels + holdout_labels
        )
        runs.append(sorted(train(spark, data_dir).collect()))
    assert runs[0] == runs[1]
    assert (
        runs[0][1].category in negative.values()
        and runs[0][-1].category in positive.values()
    )


def test_predicts_default_classes_without_valid_labels(spark, tmp_path):
    data_dir = write_labelled_data_dir(
        tmp_path, [{"article_id": "0", "ipo_category": "unheard of", "holdout": False}]
    )
    ipo_predictions = set(
        collect_sorted_rows(
            queries.train_ipo_classifier(spark, data_dir), "category", "ipo_flag"
        )
    )
    assert ipo_predictions == {("neutral", False)}
    flags = set(
        collect_sorted_rows(
            queries.train_ai_causal_flagger(spark, data_dir), "ai_causal_flag"
        )
    )
    assert flags == {(False,)}


def test_monthly_theme_clusters_are_well_formed_and_cohesive(spark, any_dir):
    words_by_article = {
        row.article_id: frozenset(tokenize_words(row.full_text))
        for row in open_inputs(spark, any_dir).articles().collect()
    }
    clustered_rows = queries.cluster_headline_themes(spark, any_dir).collect()
    assert sorted(row.article_id for row in clustered_rows) == sorted(words_by_article)
    rows_by_month = defaultdict(list)
    for row in clustered_rows:
        rows_by_month[row.month].append(row)

    intra_cluster, inter_cluster = [], []
    for rows in rows_by_month.values():
        clusters = [
            [row for row in rows if row.theme == theme_id] for theme_id in range(1, 6)
        ]
        word_sets = {words_by_article[row.article_id] for row in rows}
        assert list(map(len, clusters)) == sorted(map(len, clusters), reverse=True)
        assert sum(map(bool, clusters)) == min(5, len(word_sets))
        assert len(
            {(words_by_article[row.article_id], row.theme) for row in rows}
        ) == len(word_sets)
        for members in filter(None, clusters):
            (terms,) = {tuple(row.theme_terms) for row in members}
            vocabulary = set().union(
                *(words_by_article[row.article_id] for row in members)
            )
            assert set(terms) <= vocabulary and len(terms) == min(5, len(vocabulary))
        intra, inter = jaccard_by_theme(
            [row for row in rows if words_by_article[row.article_id]], words_by_article
        )
        intra_cluster += intra
        inter_cluster += inter
    assert not clustered_rows or np.mean(intra_cluster) >= 1.7 * np.mean(inter_cluster)


def jaccard_by_theme(rows, words_by_article):
    vocabulary = sorted(
        set().union(*(words_by_article[row.article_id] for row in rows))
    )
    term_matrix = np.array(
        [
            [word in words_by_article[row.article_id] for word in vocabulary]
            for row in rows
        ],
        float,
        ndmin=2,
    )
    left, right = np.triu_indices(len(rows), 1)
    intersection = (term_matrix @ term_matrix.T)[left, right]
    sizes = term_matrix.sum(axis=1)
    similarity = intersection / (sizes[left] + sizes[right] - intersection)
    themes = np.array([row.theme for row in rows])
    same_theme = themes[left] == themes[right]
    return similarity[same_theme].tolist(), similarity[~same_theme].tolist()


def test_small_month_gets_one_theme_per_distinct_word_set(spark, tmp_path):
    texts = ["job cuts", "Cuts, job cuts!", "CUTS job", "?", "", "job cut"]
    rows = [make_headline(i, text) for i, text in enumerate(texts)]
    themes_df = queries.cluster_headline_themes(
        spark, write_data_dir(tmp_path, raw_news_headlines=rows)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(themes_df, "article_id", "theme", "theme_terms")
    ] == [
        *[(1, ["cuts", "job"])] * 3,
        *[(2, [])] * 2,
        (3, ["cut", "job"]),
    ]
