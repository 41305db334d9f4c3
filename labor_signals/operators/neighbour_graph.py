"""Near neighbours of every vector among all the others, without comparing all pairs.

A random *partition* puts each vector into the cell of the random directions that it is nearest to
(Andoni et al., 2015), and the vectors of a cell are compared with one another. A crowded cell is
cut into blocks along a finer random order. One partition thus costs each vector a bounded number of
comparisons, however large or skewed the corpus is. Partitions are added until enough of the true
neighbours have been met: a few where vectors cluster, and more where they do not.
"""

import logging
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.matrices import to_normalized_matrix, normalize_rows
from labor_signals.operators.neighbours import TopKSearch, exact_neighbours
from labor_signals.operators.partitioning import bounded_sample, add_row_positions
from labor_signals.operators.ranking import SCORE_DECIMALS
from labor_signals.storage.folders import MaterializedRows, materialize

# A cell is named by one or more choices among at most this many directions.
_NUM_PROJECTIONS = 256
_SORT_KEY_BITS = 62
# A pass tries at most this many times the partitions so far, as its estimate may be too high.
_GROWTH_FACTOR = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchParams:
    """How hard to look.

    The search ends once it has found the share `recall` of the true neighbours of at most
    `sample_queries` vectors, drawn by hash and searched exactly. Cells hold `cell_rows` vectors on
    average, and no block more than twice that.
    """

    recall: float = 0.72
    cell_rows: int = 512
    sample_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """The `hits` of a search, and what it took and achieved."""

    hits: DataFrame
    partitions: int
    pairs_scored: int
    sample_recall: float


def build_neighbour_graph(
    vectors: DataFrame, item_id: str, k: int, effort: SearchParams = SearchParams()
) -> NeighbourGraph:
    """Up to `k` hits per vector: `query_id`, the neighbour's id, its true `score` and `rank`."""
    if not 0 <= effort.recall < 1:
        raise ValueError(
            "recall must be at least 0 and below 1; use the exact search for all"
        )

    def others(queries: pa.Table, items: pa.Table) -> np.ndarray:
        return queries["query_id"].to_numpy()[:, None] != items[item_id].to_numpy()

    ranking = TopKSearch("query_id", item_id, k, others)
    corpus = materialize(vectors.select(item_id, "embedding"), "vectors")
    truth = _sample_ground_truth(corpus, ranking, effort)
    lists, done, wanted = None, 0, 1
    while True:
        blocks = _assign_blocks(corpus, item_id, range(done, wanted), effort)
        found = _search_blocks(corpus.read(), blocks, ranking)
        merged = _merge(found if lists is None else lists.unionByName(found), k)
        lists = materialize(merged, "neighbour-lists").read()
        done = wanted
        recall = _recall(lists, truth)
        logger.info("%d partitions meet %.2f of the sampled neighbours", done, recall)
        if recall >= effort.recall:
            break
        # Partitions are independent, so each meets the same share of what is still missing.
        wanted = ceil(
            done
            * min(log(1 - effort.recall) / log(1 - max(recall, 1e-9)), _GROWTH_FACTOR)
        )

    hits = lists.select("query_id", F.posexplode("hits")).selectExpr(
        "query_id", f"col.id AS `{item_id}`", "col.score", "pos + 1 AS rank"
    )
    return NeighbourGraph(
        hits, done, lists.agg(F.sum("scored")).first()[0] or 0, recall
    )


def _sample_ground_truth(
    corpus: MaterializedRows, ranking: TopKSearch, effort: SearchParams
) -> MaterializedRows:
    """For each sampled query, how many neighbours it `has`, and the score of the `last`."""
    lot = F.xxhash64(ranking.item_id, F.lit(effort.seed))
    sample = bounded_sample(corpus.read(), corpus.count, effort.sample_queries, lot)
    exact = exact_neighbours(
        sample.toDF("query_id", "embedding"), corpus.read(), ranking
    )
    last = F.min(F.round("score", SCORE_DECIMALS)).alias("last")
    return materialize(
        exact.groupBy("query_id").agg(F.count("*").alias("has"), last), "truth"
    )


def _recall(lists: DataFrame, truth: MaterializedRows) -> float:
    good = F.filter("hits", lambda hit: -hit["distance"] >= F.col("last"))
    share = F.sum(F.array_size(good)) / F.sum("has")
    return (
        lists.join(truth.join_side(), "query_id")
        .agg(F.coalesce(share, F.lit(1.0)))
        .first()[0]
    )


def _assign_blocks(
    corpus: MaterializedRows, item_id: str, partitions: range, effort: SearchParams
) -> DataFrame:
    """Each id with its `blocks`, one in each of the partitions."""
    cells = max(corpus.count / effort.cell_rows, 1)

    @F.arrow_udf("array<struct<partition: long, cell: long, order: long>>")
    def places(embeddings: pa.Array) -> pa.Array:
        points = to_normalized_matrix(embeddings)
        fields = np.stack(
            [_assign_cells(points, cells, effort.seed, each) for each in partitions],
            axis=2,
        )
        names = ["partition", "cell", "order"]
        entries = pa.StructArray.from_arrays(list(fields.reshape(3, -1)), names)
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * len(partitions), entries
        )

    cell = ["partition", "cell"]
    placed = corpus.read().select(item_id, F.inline(places("embedding")))
    ordered, _ = add_row_positions(placed, *cell, "order", item_id)
    extent = F.min("position").alias("first"), F.count("*").alias("size")
    extents = ordered.groupBy(*cell).agg(*extent)
    parts = F.ceil(F.col("size") / (2 * effort.cell_rows))
    block = F.col("first") + F.floor(
        (F.col("position") - F.col("first")) / F.col("size") * parts
    )
    located = ordered.join(materialize(extents, "cells").join_side(), cell)
    return located.groupBy(item_id).agg(F.collect_list(block).alias("blocks"))


def _assign_cells(
    points: np.ndarray, cells: float, seed: int, partition: int
) -> np.ndarray:
    """Three rows: the partition, each point's cell in it, and the point's order within the cell."""
    rng = np.random.default_rng([seed, partition])
    dimensions = points.shape[1]
    choices = max(ceil(log(cells, _NUM_PROJECTIONS)), 1)
    options = ceil(cells ** (1 / choices))
    cell = np.zeros(len(points), np.int64)
    for _ in range(choices):
        directions = normalize_rows(rng.standard_normal((options, dimensions)))
        cell = cell * options + (points @ directions.T).argmax(axis=1)
    sides = points @ rng.standard_normal((dimensions, _SORT_KEY_BITS)) > 0
    return np.stack(
        [
            np.full(len(points), partition),
            cell,
            sides @ (1 << np.arange(_SORT_KEY_BITS)),
        ]
    )


def _search_blocks(
    corpus: DataFrame, blocks: DataFrame, ranking: TopKSearch
) -> DataFrame:
    """A row per vector and block, with its best `hits` there and how many pairs it `scored`."""
    item_id = ranking.item_id
    id_type = dict(corpus.dtypes)[ranking.item_id]

    def search(block: pa.Table) -> pa.Table:
        items = block.select([item_id, "embedding"])
        hits = ranking.best_in_block(
            items.rename_columns(["query_id", "embedding"]), items
        )
        offsets = np.arange(len(items) + 1) * (len(hits) // len(items))
        lists = [
            pa.ListArray.from_arrays(offsets, hits[name].combine_chunks())
            for name in (item_id, "score")
        ]
        scored = np.full(len(items), len(items) - 1)
        return pa.table(
            [items[item_id], *lists, scored], ["query_id", "ids", "scores", "scored"]
        )

    def hit(neighbour, score):
        distance = 0 - F.round(score, SCORE_DECIMALS)
        return F.struct(
            distance.alias("distance"), neighbour.alias("id"), score.alias("score")
        )

    members = (
        corpus.join(blocks, item_id)
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    layout = (
        f"query_id {id_type}, ids array<{id_type}>, scores array<double>, scored long"
    )
    found = members.groupBy("block").applyInArrow(search, layout)
    return found.select(
        "query_id", F.zip_with("ids", "scores", hit).alias("hits"), "scored"
    )


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """One row per query with its k best distinct hits. It has a list per partition to merge."""
    pooled = lists.groupBy("query_id").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.sum("scored").alias("scored"),
    )
    distinct = F.filter(
        "hits", lambda hit, at: ~hit["id"].eqNullSafe(F.get("hits", at - 1)["id"])
    )
    return pooled.withColumn("hits", F.slice(distinct, 1, k))
