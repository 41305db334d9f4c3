"""Word vectors from co-occurrence: positive pointwise mutual information (PPMI) and truncated SVD.

Words that occur in similar contexts get similar vectors (Levy et al., 2015). Counts cover the full
corpus. The data collected to the driver is bounded by the configured numbers of words and contexts:
the vocabulary, one context-by-context matrix, and the vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.matrices import to_list_array, to_matrix, normalize_rows

# Smoothing exponent for context counts, which reduces PMI's bias towards rare contexts.
_CONTEXT_POWER = 0.75
_ROWS_PER_BATCH = 1_024


def lookup_word_indices(
    word_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and parent list index of each in-vocabulary word."""
    word_indices = pc.index_in(word_lists.flatten(), vocabulary)
    list_indices = pc.list_parent_indices(word_lists).filter(word_indices.is_valid())
    return word_indices.drop_null().to_numpy(), list_indices.to_numpy()


def count_co_occurrences(
    texts_df: DataFrame, vocabulary: pa.Array, contexts: int, window: int
) -> DataFrame:
    """Return the `count` of each (`word`, `context`) pair within `window` in-vocabulary words.

    `texts_df` must have a `words` array column. `word` and `context` are vocabulary indices, and
    the first `contexts` vocabulary entries serve as contexts. Pairs are pre-aggregated within each
    task, so frequent pairs do not become hot keys.
    """
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, text_indices = lookup_word_indices(
                batch["words"], broadcast_vocabulary.value
            )
            pair_ids = []
            for distance in range(1, window + 1):
                is_same_text = text_indices[distance:] == text_indices[:-distance]
                pair = (
                    word_indices[distance:][is_same_text],
                    word_indices[:-distance][is_same_text],
                )
                for word, context in (pair, pair[::-1]):
                    pair_ids.append(
                        (word.astype(np.int64) * contexts + context)[context < contexts]
                    )
            pair_ids, counts = np.unique(np.concatenate(pair_ids), return_counts=True)
            columns = [*np.divmod(pair_ids, contexts), counts]
            yield pa.record_batch(columns, ["word", "context", "count"])

    partial_counts_df = texts_df.select("words").mapInArrow(
        count_pairs, "word long, context long, count long"
    )
    return partial_counts_df.groupBy("word", "context").agg(
        F.sum("count").alias("count")
    )


def factorize(
    pairs_df: DataFrame, words: int, contexts: int, dimensions: int
) -> np.ndarray:
    """Compute a unit vector per word from the materialized output of `count_co_occurrences`.

    Words with no co-occurrences get a zero vector. The PPMI rows are mean-centred to remove the
    component shared by all words. Their right singular vectors are then the eigenvectors of the
    context scatter matrix, which is aggregated across tasks.
    """
    context_totals = (
        pairs_df.groupBy("context").agg(F.sum("count").alias("count")).toArrow()
    )
    context_probs = np.zeros(contexts)
    context_probs[context_totals["context"].to_numpy()] = (
        context_totals["count"].to_numpy() ** _CONTEXT_POWER
    )
    context_probs /= max(context_probs.sum(), 1)
    sparse_rows_df = pairs_df.groupBy("word").agg(
        F.collect_list(F.struct("context", "count")).alias("cells")
    )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = 0
        for _, ppmi, weights in _ppmi_rows(batches, context_probs):
            # Append a column of ones so the same product also yields the weighted sum of the rows.
            augmented = np.column_stack([ppmi, np.ones(len(ppmi))])
            gram += augmented.T @ (augmented * weights)
        if np.ndim(gram):
            yield pa.record_batch(
                {"context": np.arange(len(gram)), "sums": to_list_array(gram)}
            )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    gram_df = (
        sparse_rows_df.mapInArrow(
            compute_partial_gram, "context long, sums array<double>"
        )
        .groupBy("context")
        .agg(vector_sum)
    )
    gram_table = gram_df.toArrow().sort_by("context")
    vectors = np.zeros((words, dimensions), np.float32)
    if gram_table.num_rows == 0:
        return vectors
    moments = to_matrix(gram_table["sums"])
    moments /= moments[-1, -1]
    mean = moments[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    components = eigenvectors[:, eigenvalues > 1e-12][:, ::-1][:, :dimensions]
    components = components * np.where(components.sum(axis=0) < 0, -1, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_indices, ppmi, _ in _ppmi_rows(batches, context_probs):
            reduced = normalize_rows((ppmi - mean) @ components).astype(np.float32)
            yield pa.record_batch(
                {"word": word_indices, "vector": to_list_array(reduced)}
            )

    projected = sparse_rows_df.mapInArrow(
        project, "word long, vector array<float>"
    ).toArrow()
    vectors[projected["word"].to_numpy(), : components.shape[1]] = to_matrix(
        projected["vector"]
    )
    return vectors


def _ppmi_rows(
    batches: Iterator[pa.RecordBatch], context_probs: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of word indices, their L2-normalized PPMI rows, and log-count weights."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
            context_indices, counts = (
                column.to_numpy() for column in chunk["cells"].flatten().flatten()
            )
            row_indices = pc.list_parent_indices(chunk["cells"]).to_numpy()
            word_totals = np.bincount(row_indices, counts)
            ppmi = np.zeros((len(chunk), len(context_probs)))
            ppmi[row_indices, context_indices] = np.maximum(
                np.log(
                    counts / word_totals[row_indices] / context_probs[context_indices]
                ),
                0,
            )
            yield chunk["word"], normalize_rows(ppmi), np.log1p(word_totals)[:, None]
