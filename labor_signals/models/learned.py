"""Multinomial naive Bayes classifiers trained on hand-labelled text with hashed word features.

Training is a single aggregation, regardless of the number of examples. Feature hashing needs no
fitting, so predictions use only the text as input, and holdout labels are used only for the
evaluation metrics.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.concurrency import run_concurrently
from labor_signals.functions.text import words
from labor_signals.models.scorers import KeywordScorer
from labor_signals.models.tasks import LISTINGS_TASK, NEWS_TASK, Task
from labor_signals.storage.folders import materialize
from labor_signals.storage.warehouse import Warehouse

QUALITY_TABLE = "model_quality"

_NUM_HASHED_FEATURES = 2**15
_SMOOTHING = 0.02

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A label column and its classes. With no training examples, the first class is predicted."""

    label: str
    classes: Sequence[str | bool]

    def class_number(self) -> Column:
        """Return the zero-based class index of each row's label, or null for an unknown label."""
        position = F.array_position(F.lit(list(self.classes)), F.col(self.label))
        return (F.nullifzero(position) - 1).cast("double")


CATEGORY_TARGET = Target("category", NEWS_TASK.categories[::-1])
AI_CAUSAL_TARGET = Target(NEWS_TASK.flag, (False, True))
LISTING_CATEGORY_TARGET = Target("ipo_category", LISTINGS_TASK.categories[::-1])
LISTING_FLAG_TARGET = Target(LISTINGS_TASK.flag, (False, True))
ALL_TARGETS = (
    CATEGORY_TARGET,
    AI_CAUSAL_TARGET,
    LISTING_CATEGORY_TARGET,
    LISTING_FLAG_TARGET,
)


def with_features(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Add a `features` column with a case-insensitive, binary bag of hashed words."""
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("words", words(text_col))).drop("words")


class LearnedClassifier:
    """A classifier for one target, persisted in a warehouse. Retraining overwrites the model."""

    def __init__(self, warehouse: Warehouse, target: Target):
        self._warehouse = warehouse
        self._target = target
        self._name = f"models/{target.label}"
        self._loaded: dict[str, NaiveBayesModel] = {}

    def train(self, examples_df: DataFrame) -> "LearnedClassifier":
        """Fit on the non-holdout examples, save the model, and record its holdout metrics."""
        indexed_df = examples_df.select(
            "features", "holdout", self._target.class_number().alias("label")
        )
        valid_df = indexed_df.filter(F.isnotnull("label"))
        train_df = (
            valid_df.filter("not holdout")
            .drop("holdout")
            .unionByName(self._blank_examples())
        )
        model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)
        with self._warehouse.new_folder(self._name, replace=True) as path:
            model.save(path)
        metrics_df = self._quality(
            self._saved_model().transform(valid_df.filter("holdout"))
        )
        for row in self._warehouse.append(QUALITY_TABLE, metrics_df).read().collect():
            log.info("holdout quality: %s", row.asDict())
        return self

    def predict(
        self, features_df: DataFrame, prediction_col: str, score: str | None = None
    ) -> DataFrame:
        """Add the saved model's predicted class to the output of `with_features`.

        For a boolean target, `score` names an extra column for the positive class probability.
        """
        scored_df = self._saved_model().transform(features_df)
        output_cols = {
            prediction_col: F.get(
                F.lit(list(self._target.classes)), F.col("prediction").cast("int")
            )
        }
        if score is not None:
            output_cols[score] = F.zeroifnull(F.get(vector_to_array("probability"), 1))
            output_cols[prediction_col] = output_cols[score] > 0.5
        return scored_df.withColumns(output_cols).select(
            *features_df.columns, *output_cols
        )

    def _saved_model(self) -> NaiveBayesModel:
        if not self._warehouse.exists(self._name):
            raise LookupError(f"no model for {self._target.label} has been trained")
        (path,) = self._warehouse.folders(self._name)
        if path not in self._loaded:
            self._loaded = {path: NaiveBayesModel.load(path)}
        return self._loaded[path]

    def _blank_examples(self) -> DataFrame:
        """Return one empty example per class, so a class with no training data keeps its index."""
        class_ids_df = self._warehouse.spark.range(
            len(self._target.classes), numPartitions=1
        )
        placeholders_df = class_ids_df.selectExpr(
            "'' as full_text", "double(id) as label"
        )
        return with_features(placeholders_df).drop("full_text")

    def _quality(self, predictions_df: DataFrame) -> DataFrame:
        """Compute per-class holdout support, precision, recall and F1, plus overall accuracy."""
        confusion_df = predictions_df.groupBy("label", "prediction").count()
        class_names = F.lit([str(name).lower() for name in self._target.classes])
        per_class_df = confusion_df.select(
            "*", F.posexplode(class_names).alias("number", "class_name")
        )
        counts_df = per_class_df.groupBy("class_name").agg(
            F.expr("sum(if(label = number, count, 0)) as labelled"),
            F.expr("sum(if(prediction = number, count, 0)) as predicted"),
            F.expr(
                "sum(if(label = number and prediction = number, count, 0)) as agreed"
            ),
            F.expr("sum(if(label = prediction, count, 0)) / sum(count) as accuracy"),
        )
        return counts_df.select(
            F.lit(self._target.label).alias("target"),
            F.lit(self._warehouse.version(self._name)).alias("model_version"),
            "class_name",
            "labelled",
            F.try_divide("agreed", "predicted").alias("precision"),
            F.try_divide("agreed", "labelled").alias("recall"),
            F.expr("try_divide(2 * agreed, labelled + predicted) as f1"),
            "accuracy",
        )


def train_classifiers(
    warehouse: Warehouse,
    articles_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[Target] = ALL_TARGETS,
) -> list[LearnedClassifier]:
    """Train and save a model per target. The article-label join is materialized once and reused."""
    labelled_df = articles_df.select("article_id", "full_text").join(
        labels_df, "article_id"
    )
    examples_df = with_features(materialize(labelled_df, "examples").read())
    classifiers = [LearnedClassifier(warehouse, target) for target in targets]
    return run_concurrently(
        warehouse.spark, *(partial(clf.train, examples_df) for clf in classifiers)
    )


class LearnedScorer(KeywordScorer):
    """Labels the article marts with a warehouse's saved classifiers. Embeddings still use hashing."""

    def __init__(self, warehouse: Warehouse):
        self._classifiers = {
            NEWS_TASK.flag: [
                LearnedClassifier(warehouse, target)
                for target in (CATEGORY_TARGET, AI_CAUSAL_TARGET)
            ],
            LISTINGS_TASK.flag: [
                LearnedClassifier(warehouse, target)
                for target in (LISTING_CATEGORY_TARGET, LISTING_FLAG_TARGET)
            ],
        }

    def label(self, df: DataFrame, text_col: str, task: Task) -> DataFrame:
        """Add the predictions of the task's category and flag classifiers."""
        category_classifier, flag_classifier = self._classifiers[task.flag]
        classified_df = category_classifier.predict(
            with_features(df, text_col), "category"
        )
        return flag_classifier.predict(classified_df, task.flag).drop("features")
