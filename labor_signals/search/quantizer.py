"""Inverted file with product quantization (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted *list* of its nearest centroid. Its *code* has one byte per
subvector, holding the index of the nearest of 256 codewords (Jégou et al., 2011).
"""

from dataclasses import dataclass

import numpy as np

from labor_signals.operators.matrices import normalize_rows

COMPONENTS_PER_BYTE = 4
NUM_CODEWORDS = 256

_KMEANS_ITERATIONS = 6
_CODEBOOK_SAMPLE_SIZE = 32 * NUM_CODEWORDS
_MAX_DISTANCES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Quantizer:
    """List centroids and PQ codebooks. Row c of `codewords` holds codeword c of every subspace."""

    centroids: np.ndarray
    codewords: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "Quantizer":
        """Fit the centroids and codebooks with k-means on a shuffled sample of unit vectors."""
        sample = sample.astype(np.float32)
        codebooks = (
            _k_means(part, NUM_CODEWORDS)
            for part in _parts(sample[:_CODEBOOK_SAMPLE_SIZE])
        )
        codewords = np.hstack(
            [np.resize(cb, (NUM_CODEWORDS, cb.shape[1])) for cb in codebooks]
        )
        return cls(_k_means(sample, num_lists, spherical=True), codewords)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list id and PQ code (a row of bytes) of each unit vector."""
        vectors = vectors.astype(np.float32)
        codes = list(map(_nearest_codeword, _parts(vectors), _parts(self.codewords)))
        return _nearest(vectors, self.centroids), np.column_stack(codes).astype(
            np.uint8
        )


def decode(codes: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Reconstruct approximate vectors from their PQ codes."""
    components = np.arange(codewords.shape[1])
    return codewords[codes[:, components // COMPONENTS_PER_BYTE], components]


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(
        vectors, range(COMPONENTS_PER_BYTE, vectors.shape[1], COMPONENTS_PER_BYTE)
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(
        points, len(points) * len(centroids) // _MAX_DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _nearest_codeword(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Encode subvectors, using one lookup for the all-zero ones that dominate sparse vectors."""
    nonzero_rows = np.flatnonzero(subvectors.any(axis=1))
    codes = np.repeat(_nearest(np.zeros_like(codebook[:1]), codebook), len(subvectors))
    codes[nonzero_rows] = _nearest(subvectors[nonzero_rows], codebook)
    return codes


def _k_means(points: np.ndarray, k: int, spherical: bool = False) -> np.ndarray:
    """Fit up to k centroids. Points are deduplicated so that repeats take only one centroid."""
    points = np.ascontiguousarray(points)
    as_bytes = points.view(f"V{points.shape[1] * points.itemsize}").ravel()
    points = points[np.sort(np.unique(as_bytes, return_index=True)[1])]
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS if len(points) > k else 0):
        assignments = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=k)[:, None].astype(points.dtype)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        centroids = normalize_rows(centroids) if spherical else centroids
    return centroids
