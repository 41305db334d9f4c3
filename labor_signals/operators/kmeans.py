"""Spherical k-means (Dhillon and Modha, 2001) for many groups at once.

MLlib fits one model per job; here each group, such as a month, has its own centroids, and all are
updated in the same pass over the data. A pass shuffles only per-task partial sums, never points, so
skewed group sizes are not a problem.
"""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.matrices import to_list_array, normalize_rows

# Maps each group to a matrix with one L2-normalized row per cluster.
Centroids = dict[Any, np.ndarray]

# Converts a batch of points to a matrix of L2-normalized rows.
Vectorizer = Callable[[pa.RecordBatch], np.ndarray]

MAX_CENTROIDS = 65_536


def seed_centroids(
    seeds_df: DataFrame,
    group_col: str,
    vectorize: Vectorizer,
    max_centroids: int = MAX_CENTROIDS,
) -> Centroids:
    """Initialize centroids from seed points, whose `cluster` indices run from 0 in each group.

    Centroids are collected and broadcast, so more than `max_centroids` in total raises ValueError.
    """
    table = seeds_df.limit(max_centroids + 1).toArrow()
    if table.num_rows > max_centroids:
        raise ValueError(
            f"more than {max_centroids} centroids; raise max_centroids if they fit"
        )
    centroids = {}
    for batch in table.sort_by("cluster").combine_chunks().to_batches():
        for group, _, vectors in _iter_group_vectors(batch, group_col, vectorize):
            centroids[group] = vectors
    return centroids


def refine_centroids(
    points_df: DataFrame, group_col: str, vectorize: Vectorizer, centroids: Centroids
) -> Centroids:
    """Run one iteration, updating each centroid to the normalized mean of its assigned points."""
    broadcast_centroids = points_df.sparkSession.sparkContext.broadcast(centroids)
    group_type = dict(points_df.dtypes)[group_col]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, key_type = {}, None
        for batch in batches:
            key_type = batch.schema.field(group_col).type
            for group, _, vectors in _iter_group_vectors(batch, group_col, vectorize):
                total = sums.setdefault(
                    group, np.zeros_like(broadcast_centroids.value[group])
                )
                np.add.at(
                    total,
                    _nearest_centroid(vectors, broadcast_centroids.value[group]),
                    vectors,
                )
        for group, total in sums.items():
            cluster_ids = np.flatnonzero(total.any(axis=1)).astype(np.int32)
            groups = pa.array([group] * len(cluster_ids), key_type)
            yield pa.record_batch(
                {
                    group_col: groups,
                    "cluster": cluster_ids,
                    "total": to_list_array(total[cluster_ids]),
                }
            )

    totals_pdf = (
        points_df.mapInArrow(
            compute_partial_sums,
            f"{group_col} {group_type}, cluster int, total array<double>",
        )
        .select(group_col, "cluster", F.posexplode("total").alias("axis", "part"))
        .groupBy(group_col, "cluster", "axis")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .to_pandas()
    )
    updated_centroids = {group: matrix.copy() for group, matrix in centroids.items()}
    for group, group_pdf in totals_pdf.groupby(group_col):
        updated_centroids[group][group_pdf["cluster"], group_pdf["axis"]] = group_pdf[
            "total"
        ]
    return {
        group: normalize_rows(matrix) for group, matrix in updated_centroids.items()
    }


def with_nearest_cluster(
    points_df: DataFrame, group_col: str, vectorize: Vectorizer, centroids: Centroids
) -> DataFrame:
    """Add a `nearest` column with the index of each point's nearest centroid."""
    broadcast_centroids = points_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.empty(batch.num_rows, np.int32)
            for group, row_indices, vectors in _iter_group_vectors(
                batch, group_col, vectorize
            ):
                nearest[row_indices] = _nearest_centroid(
                    vectors, broadcast_centroids.value[group]
                )
            yield batch.append_column("nearest", pa.array(nearest))

    return points_df.mapInArrow(
        assign_clusters, points_df.withColumn("nearest", F.lit(None).cast("int")).schema
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each unit vector's nearest centroid, breaking ties by lowest index."""
    # Round so that identical points get the same cluster despite floating-point noise in the product.
    return np.round(points @ centroids.T, 12).argmax(axis=1)


def _iter_group_vectors(
    batch: pa.RecordBatch, group_col: str, vectorize: Vectorizer
) -> Iterator[tuple[Any, np.ndarray, np.ndarray]]:
    """Yield (group value, row indices, vectors) for each group in the batch."""
    if batch.num_rows == 0:
        return
    vectors = vectorize(batch)
    groups = batch[group_col].dictionary_encode()
    codes = groups.indices.to_numpy()
    for code, group in enumerate(groups.dictionary.to_pylist()):
        row_indices = np.flatnonzero(codes == code)
        yield group, row_indices, vectors[row_indices]
