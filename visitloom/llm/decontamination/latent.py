"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD.

The matrix has one row per corpus or benchmark passage and one column per term. The corpus and the
benchmark get equal total weight so that the benchmark's few rows still influence the latent space.
Each task multiplies its rows into a thin random sketch, and only the sketches are aggregated
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011, section 5.4).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitloom.llm.common.arrays import (
    lengths_to_offsets,
    equal_run_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from visitloom.llm.decontamination.passages import from_bundles

OVERSAMPLING = 16

_BAND_VALUES = 2**13
_ROWS_PER_CHUNK = 256
_COSINES_PER_CHUNK = 2**19
_FAN_IN = 16


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted latent term vectors and the benchmark passages projected into that space."""

    term_vectors: np.ndarray
    queries: np.ndarray

    def candidates(
        self, term_sets: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, benchmark passage, cosine) scoring at least ``min_cosine``.

        A passage's norm is clamped to at least the norm of the benchmark passage. Otherwise a
        single rare word surrounded by out-of-vocabulary words would be a perfect match.
        """
        query_norms = np.maximum(np.linalg.norm(self.queries, axis=1), 1e-9)
        unit_queries = np.ascontiguousarray((self.queries / query_norms[:, None]).T)
        chunk_size = max(_COSINES_PER_CHUNK // len(self.queries), _ROWS_PER_CHUNK)
        for start in range(0, len(term_sets), chunk_size):
            vectors = sum_rows(self.term_vectors, term_sets[start : start + chunk_size])
            projections = vectors @ unit_queries
            candidate_idx = np.flatnonzero(projections >= min_cosine * query_norms)
            passage_idx, query_idx = np.divmod(candidate_idx, len(self.queries))
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[passage_idx]
            cosines = projections.ravel()[candidate_idx] / np.maximum(
                norms, query_norms[query_idx]
            )
            is_similar = cosines >= min_cosine
            yield start + passage_idx[is_similar], query_idx[is_similar], cosines[
                is_similar
            ]


def compute_idf(
    bundles: DataFrame, queries: np.ndarray, terms: int
) -> tuple[np.ndarray, float]:
    """Return term IDFs over all passages and the corpus TF-IDF matrix's squared Frobenius norm."""
    corpus_counts = _sum_over_corpus(
        bundles, partial(_count_terms, terms=terms), (terms,), np.int64
    )
    counts = corpus_counts + _count_terms(queries, terms)[1]
    idf = np.log((counts[0] + 1) / (counts + 0.5))
    idf[0] = 0
    return idf.astype(np.float32), float(corpus_counts @ idf**2)


def fit_latent_space(
    bundles: DataFrame,
    queries: np.ndarray,
    idf: np.ndarray,
    corpus_squared_norm: float,
    rank: int,
    seed: int,
) -> LatentSpace:
    """Estimate the top ``rank`` right singular vectors in one pass over the corpus.

    ``queries`` holds the benchmark term sets. The test matrix is built from random linear
    combinations of those rows, which biases the sketch towards the benchmark's subspace.
    """
    term_weights = idf[:, None]
    row_weights = 1 / sum_rows(term_weights**2, queries)
    width = min(rank + OVERSAMPLING, len(queries), len(idf) - 1)
    gaussian = np.random.default_rng(seed).standard_normal(
        (len(queries), width), np.float32
    )
    test_matrix = np.zeros((len(idf), width), np.float32)
    np.add.at(
        test_matrix, *_sum_vectors_by_term(queries, gaussian * np.sqrt(row_weights))
    )
    test_matrix = np.linalg.qr(test_matrix * term_weights).Q

    sketch_rows = partial(_gram_product, vectors=test_matrix * term_weights)
    sketch = _sum_over_corpus(bundles, sketch_rows, test_matrix.shape, np.float32)
    sketch *= len(queries) / max(corpus_squared_norm, 1)
    np.add.at(sketch, *sketch_rows(queries, row_weights=row_weights))
    sketch *= term_weights

    eigvals, eigvecs = np.linalg.eigh((test_matrix.T @ sketch).astype(np.float64))
    significant = eigvals > eigvals[-1] * 1e-6
    factor = sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])).astype(
        np.float32
    )
    term_vectors = np.linalg.svd(factor, full_matrices=False).U[:, :rank] * term_weights
    return LatentSpace(term_vectors, sum_rows(term_vectors, queries))


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return an array whose row i is the sum of the rows ``matrix[indices[i]]``."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), _ROWS_PER_CHUNK):
        chunk = sums[start : start + _ROWS_PER_CHUNK]
        for column in indices[start : start + _ROWS_PER_CHUNK].T:
            chunk += matrix.take(column, axis=0)
    return sums


def _sum_vectors_by_term(
    term_sets: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and, for each, the summed vectors of the passages containing it."""
    postings = (
        term_sets.astype(np.int64) << 32 | np.arange(1, len(term_sets) + 1)[:, None]
    )
    postings = np.sort(postings[term_sets > 0])
    offsets = equal_run_offsets(postings >> 32)
    group_offsets = lengths_to_offsets(-(-np.diff(offsets) // _FAN_IN))
    indices = np.zeros(group_offsets[-1] * _FAN_IN, np.int32)
    indices[concat_ranges(group_offsets[:-1] * _FAN_IN, np.diff(offsets))] = (
        postings.astype(np.int32)
    )
    sums = sum_rows(np.pad(vectors, [(1, 0), (0, 0)]), indices.reshape(-1, _FAN_IN))
    return postings[offsets[:-1]] >> 32, np.add.reduceat(sums, group_offsets[:-1])


def _gram_product(
    term_sets: np.ndarray, vectors: np.ndarray, row_weights: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    return _sum_vectors_by_term(term_sets, sum_rows(vectors, term_sets) * row_weights)


def _count_terms(term_sets: np.ndarray, terms: int) -> tuple[slice, np.ndarray]:
    """Count the passages containing each term; index 0 holds the total passage count."""
    counts = np.bincount(term_sets.ravel(), minlength=terms)
    counts[0] = len(term_sets)
    return slice(None), counts


def _sum_over_corpus(
    bundles: DataFrame,
    map_fn: Callable[[np.ndarray], tuple],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the (indices, values) updates that ``map_fn`` returns for each bundle's term sets.

    Each task computes a partial sum. These are split into narrow bands, each reduced by one task,
    so that only the final array is collected to the driver.
    """
    size = int(np.prod(shape))
    band_offsets = np.append(np.arange(0, size, _BAND_VALUES), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for _, texts in from_bundles(batches):
            indices, values = map_fn(texts.passages().term_sets())
            total[indices] += values
        bands = to_binary(total.ravel(), band_offsets)
        yield pa.record_batch({"band": np.arange(len(bands)), "values": bands})

    def sum_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            from_binary(rows["values"], dtype)[0].reshape(len(rows), -1)
            for rows in batches
        )
        total = sum(part.sum(axis=0, dtype=np.float64) for part in parts).astype(dtype)
        yield pa.record_batch({"band": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "band long, values binary"
    sums = (
        bundles.mapInArrow(sum_partition, schema)
        .groupBy("band")
        .applyInArrow(sum_band, schema)
    )
    total = np.zeros(size, dtype)
    for band, values in sums.collect():
        total[band_offsets[band] : band_offsets[band + 1]] = np.frombuffer(
            values, dtype
        )
    return total.reshape(shape)
