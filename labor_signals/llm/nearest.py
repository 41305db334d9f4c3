"""Approximate nearest neighbour search by cosine similarity, using multiprobe LSH.

Each vector is hashed into one bucket per table. A query probes its own bucket and the most
promising adjacent ones. Candidates from all tables are merged and reranked by exact cosine.

The search uses whichever of two partitioning strategies shuffles fewer rows; results are identical.
With few queries, each vector shard indexes its part of all tables and the queries are replicated to
every shard. With many, each table's buckets are grouped into *cells*, and vectors and queries are
*routed* to their cells. Oversized cells are sharded to bound the vectors and queries per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.llm.arrays import iter_bounded_slices, expand_ranges, find_run_starts
from labor_signals.llm.hash_tuning import Workload, select_hash_params
from labor_signals.llm.stable_hashes import EXACT_SEARCH, StableHashes
from labor_signals.llm.vectors import (
    group_by_dimension,
    is_finite_nonzero,
    normalize_vectors,
)
from labor_signals.operators.matrices import to_list_array
from labor_signals.operators.partitioning import Shards, bounded_sample
from labor_signals.storage.folders import MaterializedRows, materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_KEYS_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 2**20
# Well above the floating-point error that summation order can introduce in a cosine.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TuningConfig:
    """Parameters for tuning the LSH index.

    Neighbour and background distances are estimated from the exact neighbours of at most
    `sample_queries` queries and from as many corpus vectors, all sampled by hash. Bucket width,
    hash count, table count (up to `tables`) and probes per table (up to `max_probes`) are then
    chosen jointly to reach the target `recall` with the fewest candidates. More tables are added
    only if the target cannot be met. `shard_rows` bounds task memory and does not affect results.
    """

    recall: float = 0.96
    tables: int = 64
    max_probes: int = 64
    sample_queries: int = 256
    shard_rows: int = 32_768
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. The score is the cosine similarity in double
    precision, ties are broken by the smaller id, and vectors with the query's own id are excluded.
    Queries with fewer than `k` candidates fall back to exact search, so a query gets fewer than `k`
    results only if the corpus is too small.

    Rows with a null id and null, zero or non-finite vectors are ignored. Only vectors of the same
    dimension are compared. Duplicate ids count once, with their highest score. Other columns are
    ignored. If either input is empty, no rows are returned.
    """
    corpus, query_set = _prepare_inputs(vectors, queries, k)
    hashes, probes = fit_hashes(corpus, query_set, k, tuning)
    approx_results = _search(corpus, query_set, k, hashes, probes, tuning.shard_rows)
    approx_results = materialize(approx_results, "neighbours").read()
    complete_ids = approx_results.filter(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(
        query_set.read().join(complete_ids, "query_id", "left_anti"), "short-queries"
    )
    if fallback_queries.count == 0:
        return approx_results
    exact_results = _search(
        corpus, fallback_queries, k, EXACT_SEARCH, 1, tuning.shard_rows
    )
    return approx_results.join(complete_ids, "query_id", "left_semi").union(
        exact_results
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the exact result that `nearest_neighbours` approximates, by blocked brute force."""
    corpus, query_set = _prepare_inputs(vectors, queries, k)
    return _search(corpus, query_set, k, EXACT_SEARCH, 1, TuningConfig.shard_rows)


def fit_hashes(
    corpus: MaterializedRows, query_set: MaterializedRows, k: int, tuning: TuningConfig
) -> tuple[StableHashes, int]:
    """Return the hashes and probes per table that reach the target recall on a query sample."""
    sampling_hash = F.xxhash64("query_id", F.lit(tuning.seed))
    sample = bounded_sample(
        query_set.read(), query_set.count, tuning.sample_queries, sampling_hash
    )
    sample = materialize(sample, "sample-queries")
    ground_truth = _search(corpus, sample, k, EXACT_SEARCH, 1, tuning.shard_rows)
    ground_truth = materialize(
        ground_truth.join(sample.join_side(), "query_id"), "true-neighbours"
    )
    pairs = (
        corpus.read()
        .join(ground_truth.join_side(), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    queries, neighbours = (column.combine_chunks() for column in pairs.columns)
    groups = [
        (points, normalize_vectors(neighbours.filter(mask)))
        for mask, points in group_by_dimension(queries)
    ]
    if not groups:
        return StableHashes(1, 1, seed=tuning.seed), 1

    neighbour_distances = np.concatenate(
        [np.linalg.norm(points - targets, axis=1) for points, targets in groups]
    )
    workload = Workload(
        corpus.count,
        query_set.count,
        neighbour_distances,
        _sample_background_distances(corpus, queries, tuning),
    )
    max_tables = tuning.tables
    max_probes = tuning.max_probes
    while (
        hashes := select_hash_params(
            workload, tuning.recall, max_tables, max_probes, tuning.seed
        )
    ) is None:
        max_tables *= 2
    # Predicted recall is an average over random projections, so validate these ones on the sample.
    while True:
        probe_counts = np.concatenate(
            [_required_probes(hashes, *group, max_probes) for group in groups]
        )
        required_probes = int(np.quantile(probe_counts, tuning.recall, method="higher"))
        if required_probes <= max_probes:
            return hashes, required_probes
        hashes = replace(hashes, tables=ceil(1.25 * hashes.tables))


def _sample_background_distances(
    corpus: MaterializedRows, queries: pa.Array, tuning: TuningConfig
) -> np.ndarray:
    """Return query distances to a corpus sample, or sqrt(2) (orthogonal) if no dimensions match."""
    sampling_hash = F.xxhash64(F.lit(tuning.seed), "vec_id", "embedding")
    sample = bounded_sample(
        corpus.read(), corpus.count, tuning.sample_queries, sampling_hash
    ).toArrow()
    cosines = [
        (query_vectors @ corpus_vectors.T).ravel()
        for _, corpus_vectors in group_by_dimension(
            sample["embedding"].combine_chunks()
        )
        for _, query_vectors in group_by_dimension(queries)
        if query_vectors.shape[1] == corpus_vectors.shape[1]
    ]
    return np.sqrt(np.maximum(2 - 2 * np.concatenate(cosines or [[0]]), 0))


def _prepare_inputs(
    vectors: DataFrame, queries: DataFrame, k: int
) -> tuple[MaterializedRows, MaterializedRows]:
    if k < 1:
        raise ValueError("k must be positive")
    corpus, query_set = (
        df.select(F.col("vec_id").cast("long"), "embedding").filter(
            is_finite_nonzero("embedding") & F.isnotnull("vec_id")
        )
        for df in (vectors, queries)
    )
    # Identical vectors tie, so keep their k smallest ids, plus one in case a self-match is excluded.
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    corpus = (
        corpus.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )
    query_set = query_set.distinct().toDF("query_id", "query")
    return materialize(corpus.distinct(), "indexed-vectors"), materialize(
        query_set, "queries"
    )


def _required_probes(
    hashes: StableHashes, queries: np.ndarray, targets: np.ndarray, most: int
) -> np.ndarray:
    """Return the probes per table each query needs to find its target, or `most` + 1 on a miss."""
    is_hit = np.zeros((len(queries), most + 1), bool)
    is_hit[:, most] = True
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    for table in range(hashes.tables):
        keys = hashes.probes(unique_queries, table, most)[inverse]
        is_hit[:, : keys.shape[1]] |= keys == hashes.buckets(targets, table)[:, None]
    return is_hit.argmax(axis=1) + 1


def routing_pays(
    vectors: int, queries: int, tables: int, probes: int, shard_rows: int
) -> bool:
    """Return whether routing by bucket shuffles fewer rows than replicating queries to all shards."""
    replication_cost = vectors * ceil(queries / shard_rows) + queries * ceil(
        vectors / shard_rows
    )
    return tables * (vectors + queries * probes) < replication_cost


def _search(
    corpus: MaterializedRows,
    query_set: MaterializedRows,
    k: int,
    hashes: StableHashes,
    probes: int,
    shard_rows: int,
) -> DataFrame:
    corpus_df = corpus.read()
    query_df = query_set.read()
    if hashes.hashes and routing_pays(
        corpus.count, query_set.count, hashes.tables, probes, shard_rows
    ):
        num_cells = ceil(2 * corpus.count / shard_rows)
        corpus_df = _route_to_cells(corpus_df, "embedding", hashes, 1, num_cells)
        query_df = _route_to_cells(query_df, "query", hashes, probes, num_cells)
    else:
        corpus_df = corpus_df.withColumn("cell", F.array_size("embedding"))
        query_df = query_df.withColumn("cell", F.array_size("query"))
    corpus_shards = Shards.measure(corpus_df, "cell", shard_rows)
    query_shards = Shards.measure(query_df, "cell", shard_rows)
    corpus_df = query_shards.replicate(
        _assign_shards(corpus_df, corpus_shards, "shard"), "turn"
    )
    query_df = corpus_shards.replicate(
        _assign_shards(query_df, query_shards, "turn"), "shard"
    )
    group_keys = ["cell", "shard", "turn"]
    cogrouped = corpus_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    hits = cogrouped.applyInArrow(
        lambda left, right: _rerank(left, right, k, hashes, probes), _HITS_SCHEMA
    )

    merged = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = merged.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _assign_shards(rows: DataFrame, shards: Shards, name: str) -> DataFrame:
    """Assign rows to shards by hashing both id and vector, since either alone may be skewed."""
    shard_hash = F.xxhash64(*rows.columns[:2])
    return shards.deal(rows.withColumn("lot", shard_hash), "lot", name).drop("lot")


def _route_to_cells(
    rows: DataFrame, vector: str, hashes: StableHashes, probes: int, num_cells: int
) -> DataFrame:
    """Explode each vector into one row per probed `cell`, with the bucket `keys` in that cell."""

    @F.arrow_udf("array<array<long>>")
    def keys_by_table(vectors: pa.Array) -> pa.Array:
        keys = _keys(hashes, probes, vectors).reshape(-1, probes)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * hashes.tables
        return pa.ListArray.from_arrays(offsets, to_list_array(keys))

    def partition_id(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_cells))

    per_table = rows.select(
        "*", F.posexplode(keys_by_table(vector)).alias("table", "keys")
    )
    per_cell = per_table.withColumn(
        "part", F.explode(F.array_distinct(F.transform("keys", partition_id)))
    )
    return per_cell.select(
        *rows.columns,
        F.struct(F.array_size(vector).alias("length"), "table", "part").alias("cell"),
        F.filter("keys", lambda key: partition_id(key) == F.col("part")).alias("keys"),
    )


def _keys(hashes: StableHashes, probes: int, vectors: pa.Array) -> np.ndarray:
    """Compute the bucket keys of the first `probes` probes, indexed by vector and table."""
    keys = np.empty((len(vectors), hashes.tables, probes), np.int64)
    for batch in iter_bounded_slices(np.full(len(vectors), probes), _KEYS_PER_BATCH):
        for mask, points in group_by_dimension(vectors[batch]):
            for table in range(hashes.tables):
                keys[batch][mask, table] = hashes.probes(points, table, probes)
    return keys


def _iter_probe_keys(
    rows: pa.Table, vector: str, hashes: StableHashes, probes: int
) -> Iterator[np.ndarray]:
    """Yield each row's routing keys if present, otherwise compute its keys for all tables."""
    if "keys" in rows.column_names:
        yield from rows["keys"].to_numpy()
        return
    vectors = rows[vector].combine_chunks()
    keys_per_row = hashes.tables * probes
    for batch in iter_bounded_slices(
        np.full(len(vectors), keys_per_row), _KEYS_PER_BATCH
    ):
        yield from _keys(hashes, probes, vectors[batch]).reshape(-1, keys_per_row)


def _rerank(
    corpus_shard: pa.Table,
    query_shard: pa.Table,
    k: int,
    hashes: StableHashes,
    probes: int,
) -> pa.Table:
    """Return the top `k` ids for each query row across the buckets it probes in this shard."""
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(corpus_shard) and len(query_shard):
        corpus_shard = corpus_shard.sort_by("vec_id")
        ids = corpus_shard["vec_id"].to_numpy()
        vectors = normalize_vectors(corpus_shard["embedding"])
        keys = np.stack(list(_iter_probe_keys(corpus_shard, "embedding", hashes, 1)))
        order = np.argsort(keys, axis=None)
        keys, vector_idx = keys.ravel()[order], order // keys.shape[1]
        query_ids = query_shard["query_id"].to_numpy()
        queries = normalize_vectors(query_shard["query"])
        bucket_starts = find_run_starts(keys)
        buckets = keys[bucket_starts], np.append(bucket_starts, len(keys)), vector_idx
        cost_per_query = len(ids) + hashes.tables * probes
        probe_keys = _iter_probe_keys(query_shard, "query", hashes, probes)
        for batch in iter_bounded_slices(
            np.full(len(query_shard), cost_per_query), _PAIRS_PER_BATCH
        ):
            is_candidate = _candidate_mask(
                *buckets, list(islice(probe_keys, batch.stop - batch.start)), len(ids)
            )
            is_candidate &= query_ids[batch, None] != ids
            query_idx, top_ids, scores = _best(
                queries[batch], ids, vectors, is_candidate, k
            )
            hits.append((query_ids[batch][query_idx], top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _candidate_mask(
    keys: np.ndarray,
    offsets: np.ndarray,
    members: np.ndarray,
    probe_keys: list[np.ndarray],
    size: int,
) -> np.ndarray:
    """Build a query-by-vector mask that is true where the vector is in a bucket the query probes."""
    flat_keys = np.concatenate(probe_keys)
    query_idx = np.repeat(np.arange(len(probe_keys)), list(map(len, probe_keys)))
    bucket_idx = np.minimum(keys.searchsorted(flat_keys), len(keys) - 1)
    exists = keys[bucket_idx] == flat_keys
    query_idx = query_idx[exists]
    starts = offsets[bucket_idx[exists]]
    stops = offsets[bucket_idx[exists] + 1]
    is_candidate = np.zeros((len(probe_keys), size), bool)
    for batch in iter_bounded_slices(stops - starts, _PAIRS_PER_BATCH):
        vector_idx = members[expand_ranges(starts[batch], stops[batch])]
        is_candidate[
            np.repeat(query_idx[batch], stops[batch] - starts[batch]), vector_idx
        ] = True
    return is_candidate


def _best(
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    is_candidate: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, id and score of each query's top `k` candidates.

    `ids` must be sorted in ascending order and may contain duplicates.
    """
    vector_idx = np.flatnonzero(is_candidate.any(axis=0))
    ids = ids[vector_idx]
    vectors = vectors[vector_idx]
    is_candidate = is_candidate[:, vector_idx]
    run_starts = find_run_starts(ids)
    if len(run_starts) > k:
        approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        max_by_id = (
            np.maximum.reduceat(approx_scores, run_starts, axis=1)
            if len(run_starts) < len(ids)
            else approx_scores
        )
        is_candidate = is_candidate & (
            approx_scores
            >= np.partition(max_by_id, -k, axis=1)[:, [-k]] - _ROUNDING_TOLERANCE
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    # Rescore pairwise: unlike a matrix product, this rounds identically in every shard and batch.
    scores = np.empty(len(vector_idx))
    for batch in iter_bounded_slices(
        np.full(len(vector_idx), queries.shape[1]), _PAIRS_PER_BATCH
    ):
        scores[batch] = np.einsum(
            "ij,ij->i", queries[query_idx[batch]], vectors[vector_idx[batch]]
        )
    run_starts = find_run_starts(query_idx, ids[vector_idx])
    query_idx = query_idx[run_starts]
    ids = ids[vector_idx[run_starts]]
    scores = np.maximum.reduceat(scores, run_starts)
    order = np.lexsort((-scores, query_idx))
    top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    return query_idx[top_k], ids[top_k], scores[top_k]
