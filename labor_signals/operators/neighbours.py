"""Exact nearest-neighbour search by cosine similarity.

The cross product is never materialized as rows. Each task multiplies a bounded block of queries by
a bounded block of the corpus and emits only the top k hits per query, which Spark then merges. Both
tables must store their vectors in an `embedding` column.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from labor_signals.operators.matrices import to_normalized_matrix
from labor_signals.operators.ranking import (
    SCORE_DECIMALS,
    order_by_score,
    top_k_per_group,
)
from labor_signals.storage.folders import materialize

# Maximum number of queries to broadcast, and the rows per side of a tile above that threshold.
BLOCK_ROWS = 8_192

_MAX_SCORES_PER_BATCH = 2**19


@dataclass(frozen=True)
class TopKSearch:
    """A search for each query's top `k` corpus rows, with ties broken by lowest `item_id`.

    `admits` is an optional pre-filter, applied before the top-k selection. It takes a block of
    queries and a block of the corpus and returns a boolean mask of the eligible pairs.
    """

    query_id: str
    item_id: str
    k: int
    admits: Callable[[pa.Table, pa.Table], np.ndarray] | None = None

    def best_in_block(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top k items in the block, as query id, item columns and `score`."""
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if queries.num_rows and items.num_rows:
            items = items.sort_by(self.item_id)
            item_matrix = to_normalized_matrix(items["embedding"])
            batch_size = max(1, _MAX_SCORES_PER_BATCH // items.num_rows)
            for start in range(0, queries.num_rows, batch_size):
                query_idx, item_idx, scores = self._best(
                    queries.slice(start, batch_size), items, item_matrix
                )
                results.append((query_idx + start, item_idx, scores))
        query_idx, item_idx, scores = map(np.concatenate, zip(*results))
        hits = (
            items.drop_columns("embedding")
            .take(item_idx)
            .append_column("score", [scores])
        )
        return hits.add_column(0, self.query_id, queries[self.query_id].take(query_idx))

    def hit_schema(self, queries: DataFrame, corpus: DataFrame) -> StructType:
        """Return the output schema of `best_in_block`."""
        fields = [queries.schema[self.query_id], *corpus.drop("embedding").schema]
        nullable_fields = [StructField(field.name, field.dataType) for field in fields]
        return StructType([*nullable_fields, StructField("score", DoubleType())])

    def merge(self, hits_df: DataFrame) -> DataFrame:
        """Return each query's top k hits across all blocks, with their `rank`."""
        return top_k_per_group(
            hits_df, [self.query_id], order_by_score(self.item_id), self.k
        )

    def _best(
        self, queries: pa.Table, items: pa.Table, item_matrix: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = to_normalized_matrix(queries["embedding"]) @ item_matrix.T
        # A single sort key orders by rounded score and then by row index, which is id order. This
        # yields exactly k hits even when thousands of scores are tied.
        sort_keys = np.rint(scores * 10**SCORE_DECIMALS)
        sort_keys -= np.arange(len(item_matrix)) / len(item_matrix)
        if self.admits is not None:
            sort_keys[~self.admits(queries, items)] = -np.inf
        k = min(self.k, len(item_matrix))
        item_idx = np.argpartition(sort_keys, -k, axis=1)[:, -k:].ravel()
        query_idx = np.repeat(np.arange(len(scores)), k)
        is_eligible = np.isfinite(sort_keys[query_idx, item_idx])
        return (
            query_idx[is_eligible],
            item_idx[is_eligible],
            scores[query_idx, item_idx][is_eligible],
        )


def exact_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    search: TopKSearch,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's exact k nearest neighbours.

    The result has the query id, the corpus columns except `embedding`, `score` and `rank`.

    Up to `block_rows` queries are broadcast, and the corpus is scanned once without a shuffle.
    Larger query sets are compared with the corpus tile by tile.
    """
    collected_queries = queries.limit(block_rows + 1).toArrow()
    if collected_queries.num_rows > block_rows:
        return _search_tiles(
            materialize(queries, "queries").read(), corpus, search, block_rows
        )
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(collected_queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search.best_in_block(
                broadcast_queries.value, pa.table(batch)
            ).to_batches()

    return search.merge(
        corpus.mapInArrow(search_batches, search.hit_schema(queries, corpus))
    )


def _search_tiles(
    queries: DataFrame, corpus: DataFrame, search: TopKSearch, block_rows: int
) -> DataFrame:
    """Split both sides into blocks of about `block_rows` rows and search each pair as a cogroup."""
    num_query_blocks, num_corpus_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (queries, corpus)
    )

    def hash_to_block(id_col: str, num_blocks: int) -> Column:
        return F.pmod(F.hash(id_col), F.lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    tile_cols = ["tile_row", "tile_column"]
    tiled_queries = queries.withColumn(
        "tile_row", hash_to_block(search.query_id, num_query_blocks)
    )
    tiled_queries = tiled_queries.withColumn(
        "tile_column", explode_block_ids(num_corpus_blocks)
    )
    tiled_corpus = corpus.withColumn("tile_row", explode_block_ids(num_query_blocks))
    tiled_corpus = tiled_corpus.withColumn(
        "tile_column", hash_to_block(search.item_id, num_corpus_blocks)
    )

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return search.best_in_block(query_block, item_block.drop_columns(tile_cols))

    tiles = tiled_queries.groupBy(*tile_cols).cogroup(tiled_corpus.groupBy(*tile_cols))
    return search.merge(
        tiles.applyInArrow(search_tile, search.hit_schema(queries, corpus))
    )
