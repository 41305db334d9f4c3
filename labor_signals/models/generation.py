"""Text generation with a user-supplied language model: row completions and group summaries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import collect_in_order
from labor_signals.models.scorers import predict_in_batches, compute_num_tasks
from labor_signals.storage.folders import materialize

_NO_PROGRESS_MESSAGE = "the model's summaries are no shorter than what they summarise, so they cannot merge"


class LanguageModel(Protocol):
    """A user-supplied model that runs on the executors and completes a batch of prompts in order.

    A prompt consists of an instruction, a blank line and the input text.
    """

    def complete(self, prompts: list[str]) -> Sequence[str]:
        """Return one completion per prompt."""


@dataclass(frozen=True)
class TextGenerator:
    """Runs a `LanguageModel`. `load_model` is called once per task, on the executor.

    `context_chars` is the maximum length of input text per prompt, and `batch_size` the maximum
    number of prompts per call. Each summarisation task handles about `task_batches` calls, which
    bounds the work recomputed after an executor is lost.
    """

    load_model: Callable[[], LanguageModel]
    context_chars: int = 8_000
    batch_size: int = 32
    task_batches: int = 16

    def complete(self, prompt: Column) -> Column:
        """Return the model's completion for each row's prompt."""

        def complete_batch(model: LanguageModel, prompts: list[str]) -> Sequence[str]:
            return model.complete(prompts)

        return predict_in_batches(
            prompt, self.load_model, complete_batch, pa.string(), self.batch_size
        )

    def summarize(
        self,
        texts_df: DataFrame,
        group_col: str,
        id_col: str,
        text_col: str,
        instruction: str,
    ) -> DataFrame:
        """Return one `summary` per group, applying the instruction to all of the group's texts.

        Each group, whatever its size, is hash-partitioned into bundles of about one batch of
        prompts, which are summarised in parallel. The partial summaries are bundled and summarised
        again until one remains, which may have any length. Long texts and summaries are split into
        pieces, never truncated. The job fails only if a pass does not reduce the total text length.
        """
        pending_df = self._cut_into_pieces(texts_df, group_col, id_col, text_col)
        completed_df = texts_df.select(group_col, F.lit("").alias("summary")).limit(0)
        previous_chars = inf
        while True:
            summaries_df = self._summarize_bundles(pending_df, group_col, instruction)
            materialized_df = materialize(summaries_df, "summaries").read()
            completed_df = completed_df.union(
                materialized_df.filter("bundles = 1").select(group_col, "summary")
            )
            unmerged_df = materialized_df.filter("bundles > 1")
            remaining_chars = unmerged_df.agg(F.sum(F.length("summary") + 1)).first()[0]
            if remaining_chars is None:
                return completed_df
            if remaining_chars >= previous_chars:
                raise ValueError(_NO_PROGRESS_MESSAGE)
            pending_df = self._cut_into_pieces(
                unmerged_df, group_col, "bundle", "summary"
            )
            previous_chars = remaining_chars

    def _cut_into_pieces(
        self, texts_df: DataFrame, group_col: str, id_col: str, text_col: str
    ) -> DataFrame:
        pieces = F.regexp_extract_all(
            text_col, F.lit(f"(?s).{{1,{self.context_chars}}}"), 0
        )
        exploded_df = texts_df.select(
            group_col, id_col, F.posexplode_outer(pieces).alias("place", "piece")
        )
        return exploded_df.select(
            group_col,
            F.xxhash64(id_col, "place").alias("piece_id"),
            F.coalesce("piece", F.lit("")).alias("piece"),
        )

    def _summarize_bundles(
        self, pieces: DataFrame, group_col: str, instruction: str
    ) -> DataFrame:
        reduce_bundle = partial(
            _summarize_recursively,
            instruction=instruction,
            context_chars=self.context_chars,
            batch_size=self.batch_size,
        )
        load_model = self.load_model

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = load_model()
            for batch in batches:
                summaries = [
                    reduce_bundle(model, bundle.as_py()) for bundle in batch["pieces"]
                ]
                yield batch.drop_columns("pieces").append_column(
                    "summary", pa.array(summaries)
                )

        bundle_chars = self.context_chars * max(self.batch_size, 2)
        num_bundles = F.ceil(F.sum(F.length("piece") + 1) / bundle_chars).alias(
            "bundles"
        )
        group_sizes = materialize(
            pieces.groupBy(group_col).agg(num_bundles), "group-sizes"
        )
        total_bundles = group_sizes.read().agg(F.sum("bundles")).first()[0] or 0
        bundles_df = (
            pieces.join(group_sizes.join_side(), group_col)
            .withColumn("bundle", F.pmod("piece_id", "bundles"))
            .repartition(
                compute_num_tasks(
                    pieces.sparkSession, total_bundles, self.task_batches
                ),
                group_col,
                "bundle",
            )
            .groupBy(group_col, "bundles", "bundle")
            .agg(collect_in_order("piece", "piece_id").alias("pieces"))
        )
        output_schema = (
            bundles_df.drop("pieces")
            .withColumn("summary", F.lit(None).cast("string"))
            .schema
        )
        return bundles_df.mapInArrow(summarize_partition, output_schema)


def _summarize_recursively(
    model: LanguageModel,
    pieces: list[str],
    instruction: str,
    context_chars: int,
    batch_size: int,
) -> str:
    """Summarise one bundle in chunks, then summarise the partial summaries until one remains."""
    while True:
        prompts = [
            f"{instruction}\n\n{chunk}"
            for chunk in _pack_into_chunks(pieces, context_chars)
        ]
        completions = [
            completion
            for start in range(0, len(prompts), batch_size)
            for completion in model.complete(prompts[start : start + batch_size])
        ]
        if len(completions) != len(prompts):
            raise ValueError(
                f"the model gave {len(completions)} answers to {len(prompts)} prompts"
            )
        if len(completions) == 1:
            return completions[0]
        if len("\n".join(completions)) >= len("\n".join(pieces)):
            raise ValueError(_NO_PROGRESS_MESSAGE)
        pieces = completions


def _pack_into_chunks(pieces: list[str], context_chars: int) -> Iterator[str]:
    """Yield newline-joined chunks of at most `context_chars`, splitting any longer piece."""
    lines, used_chars = [], 0
    for piece in pieces:
        for start in range(0, max(len(piece), 1), context_chars):
            line = piece[start : start + context_chars]
            if lines and used_chars + len(line) > context_chars:
                yield "\n".join(lines)
                lines, used_chars = [], 0
            lines.append(line)
            used_chars += len(line) + 1
    yield "\n".join(lines)
