"""Interchangeable scorers that label and embed text for the article marts and search."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from math import ceil
from operator import and_
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from labor_signals.functions.text import (
    contains_any,
    first_matching_label,
    has_any_term,
)
from labor_signals.models.embedding import MODEL_NAME, embed_text
from labor_signals.models.identity import with_model_name
from labor_signals.models.tasks import Cue, Task
from labor_signals.storage.folders import materialize_compressed


class Scorer(Protocol):
    """The model interface used by the article marts and search."""

    def label(self, df: DataFrame, text_col: str, task: Task) -> DataFrame:
        """Add the `category` column and the task's flag column, based on each row's text."""

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an `embedding` of each row's text as a fixed-length `array<float>`.

        The column is tagged with the model name; see `identity.with_model_name`.
        """


class TextModel(Protocol):
    """A user-supplied model that runs on the executors and returns batch results in input order."""

    def classify(self, texts: list[str], labels: Sequence[str]) -> Sequence[str | None]:
        """Return one of `labels` for each text."""

    def flag(self, texts: list[str], statement: str) -> Sequence[bool]:
        """Return whether `statement` is true of each text."""

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""


class KeywordScorer:
    """The default scorer, using keyword rules evaluated in the JVM and hashed word vectors."""

    def label(self, df: DataFrame, text_col: str, task: Task) -> DataFrame:
        """Assign the first category with a keyword match, and set the flag if all its rules match."""
        lowercase_text = F.lower(text_col)
        category = first_matching_label(
            lowercase_text, task.category_cues, task.default_category
        )
        flag = reduce(
            and_, (_matches_rule(lowercase_text, rule) for rule in task.flag_cues)
        )
        return df.withColumns({"category": category, task.flag: flag})

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an embedding of the text's hashed words and stems."""
        return with_model_name(
            df.withColumn("embedding", embed_text(text_col)), MODEL_NAME
        )


KEYWORD_SCORER = KeywordScorer()


@dataclass(frozen=True)
class ModelScorer:
    """Scores with a `TextModel`. `load_model` is called once per task, on the executor.

    Spark sizes tasks by bytes, but inference cost scales with row count. The input is therefore
    counted and repartitioned into at least one task per core, with at most `task_rows` rows each.
    This also limits the work that is recomputed when an executor is lost.

    `name` is stored with the embeddings and defaults to the name of `load_model`. Change it
    whenever the weights change.
    """

    load_model: Callable[[], TextModel]
    batch_size: int = 512
    task_rows: int = 20_000
    name: str | None = None

    def label(self, df: DataFrame, text_col: str, task: Task) -> DataFrame:
        """Add the predicted category and flag. Unknown categories fall back to the default."""

        def label_batch(model: TextModel, texts: list[str]) -> list[tuple[str, bool]]:
            predictions = zip(
                model.classify(texts, task.categories),
                model.flag(texts, task.statement),
            )
            return [
                (
                    category if category in task.categories else task.default_category,
                    bool(flag),
                )
                for category, flag in predictions
            ]

        return_type = pa.struct({"category": pa.string(), task.flag: pa.bool_()})
        return self._with_answers(
            df, text_col, label_batch, "answer", return_type
        ).select(*df.columns, "answer.*")

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the model's embedding. Non-finite values fail the job to avoid corrupting search."""

        def embed_batch(model: TextModel, texts: list[str]) -> list[np.ndarray]:
            vectors = np.asarray(model.embed(texts), dtype=np.float32)
            if vectors.ndim != 2 or not np.isfinite(vectors).all():
                raise ValueError(
                    "the model must embed each text as a row of finite numbers"
                )
            return list(vectors)

        model_name = self.name or _qualified_name(self.load_model)
        embedded_df = self._with_answers(
            df, text_col, embed_batch, "embedding", pa.list_(pa.float32())
        )
        return with_model_name(embedded_df, model_name)

    def _with_answers(
        self,
        df: DataFrame,
        text_col: str,
        predict_fn: Callable,
        output_col: str,
        return_type: pa.DataType,
    ) -> DataFrame:
        inputs = materialize_compressed(df, "model-inputs")
        num_tasks = compute_num_tasks(df.sparkSession, inputs.count, self.task_rows)
        predictions = predict_in_batches(
            text_col, self.load_model, predict_fn, return_type, self.batch_size
        )
        # Materialized rows are read in a deterministic order, so assign partitions round-robin
        # and avoid the sort that a plain `repartition` performs.
        partition_id = F.pmod(F.monotonically_increasing_id(), F.lit(num_tasks)).cast(
            "int"
        )
        repartitioned_df = (
            inputs.read()
            .withColumn("_turn", partition_id)
            .repartitionById(num_tasks, "_turn")
        )
        return repartitioned_df.drop("_turn").withColumn(output_col, predictions)


class VectorScorer(ModelScorer):
    """Embeds with a model that only needs to implement `embed`, and labels with the keyword rules."""

    def label(self, df: DataFrame, text_col: str, task: Task) -> DataFrame:
        """Add the category and flag using the keyword rules."""
        return KEYWORD_SCORER.label(df, text_col, task)


def compute_num_tasks(
    spark: SparkSession, num_items: int, max_items_per_task: int
) -> int:
    """Return a task count that respects `max_items_per_task` and uses every core if possible."""
    return max(
        ceil(num_items / max_items_per_task),
        min(num_items, spark.sparkContext.defaultParallelism),
        1,
    )


def predict_in_batches(
    text_col: Column | str,
    load_model: Callable[[], Any],
    predict_fn: Callable[[Any, list[str]], Sequence[Any]],
    return_type: pa.DataType,
    batch_size: int,
) -> Column:
    """Return a column of `predict_fn(model, texts)` results, with at most `batch_size` texts per call."""

    @F.arrow_udf(from_arrow_type(return_type))
    def predict_udf(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_model = cache(load_model)
        for chunk in chunks:
            texts = chunk.fill_null("").to_pylist()
            predictions = []
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                outputs = predict_fn(get_model(), batch)
                if len(outputs) != len(batch):
                    raise ValueError(
                        f"the model gave {len(outputs)} answers to {len(batch)} texts"
                    )
                predictions.extend(outputs)
            yield pa.array(predictions, return_type)

    # Spark may copy a deterministic expression into a filter, which would run inference twice.
    return predict_udf.asNondeterministic()(text_col)


def _qualified_name(factory: Callable) -> str:
    if isinstance(factory, partial):
        return f"{_qualified_name(factory.func)}{(*factory.args, *sorted(factory.keywords.items()))}"
    if getattr(factory, "__name__", "<lambda>") == "<lambda>":
        raise ValueError("a model that embeds needs a name, but its factory has none")
    return f"{factory.__module__}:{factory.__qualname__}"


def _matches_rule(lowercase_text: Column, rule: Cue) -> Column:
    has_substring = contains_any(lowercase_text, rule.substrings)
    return (
        has_substring | has_any_term(lowercase_text, rule.terms)
        if rule.terms
        else has_substring
    )
