"""Approximate maximum inner product search (MIPS) by collision counting.

The index is query-aware LSH (Huang, Feng, Zhang, Fang and Ng, 2015), with one sorted array per
random projection. A vector collides with a query in an array if it lies in a window centred on the
query's own projection. Vectors with enough collisions are scored exactly. The windows then widen
("virtual rehashing") until the search radius covers the distance to the k-th neighbour.

Vectors are hash-partitioned into segments and queries into groups, both by id, so duplicate vectors
spread evenly. Each task indexes one segment, runs one query group and returns each query's top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from visitloom.operators.ordering import top_per_group

# Values per segment and per query group: 16,384 and 4,096 vectors of dimension 64.
SEGMENT_VALUES = 2**20
GROUP_VALUES = 2**18

# Pages per sorted array. A window always covers whole pages.
_PAGES = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionSettings:
    """Parameters for collision-counting LSH.

    ``confidence`` is the minimum probability that a vector within the search radius is verified.
    Radii are distances between unit vectors. A window extends ``window`` radii to either side, and
    each round multiplies the radius by at most ``growth``.
    """

    projections: int = 128
    window: float = 1.5
    confidence: float = 0.95
    first_radius: float = 0.25
    growth: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            1 <= self.projections <= 255 and self.first_radius > 0 and self.growth > 1
        ):
            raise ValueError(
                "Use 1 to 255 projections and a positive radius that grows"
            )

    @property
    def threshold(self) -> int:
        """The collision count a vector at the search radius reaches with the given confidence."""
        collision_prob = 2 * NormalDist().cdf(self.window) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return int(
            NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                1 - self.confidence
            )
        )


class CollisionIndex:
    """An LSH index of sorted random projections for vectors of the same dimension.

    An extra coordinate maps all vectors onto a sphere, where a query's nearest neighbour is the
    vector with the largest inner product (Neyshabur and Srebro, 2015).
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self.verified = 0
        self._threshold = settings.threshold
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(augmented.shape[1], settings)

        projected = self._directions @ augmented.T
        self._page_starts = np.sort(projected)[
            :, np.arange(1, _PAGES) * len(ids) // _PAGES
        ]
        self._pages = np.empty(projected.shape, np.uint8)
        for pages, starts, values in zip(self._pages, self._page_starts, projected):
            pages[:] = np.searchsorted(starts, values, "right")
        self._scratch = np.empty_like(self._pages)

    def search(
        self, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and inner products of the top ``count`` matches, excluding ``query_id``."""
        norm = np.hypot.reduce(query, initial=0)
        centres = self._directions[:, :-1] @ (query / norm)
        unseen = self.ids != query_id
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = self.settings.first_radius
        while unseen.any():
            collisions = self._collisions(centres, radius * self.settings.window)
            min_collisions = self._threshold
            if not len(top_ids):
                # In the first round, also verify the most promising vectors to bound the radius.
                min_collisions = min(
                    min_collisions,
                    np.sort(collisions[unseen], kind="stable")[-count:][0],
                )
            candidates = np.flatnonzero(unseen & (collisions >= min_collisions))
            unseen[candidates] = False
            self.verified += len(candidates)

            top_ids = np.concatenate([top_ids, self.ids[candidates]])
            scores = np.concatenate(
                [scores, (self.vectors[candidates] * query).sum(axis=1)]
            )
            order = np.lexsort((top_ids, -scores))[:count]
            top_ids, scores = top_ids[order], scores[order]
            distance = math.sqrt(max(2 - 2 * scores[-1] / norm / self._scale, 0))
            if not distance > radius:
                break
            radius = min(radius * self.settings.growth, distance)
        return top_ids, scores

    def _collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        first_page, last_page = (
            (self._page_starts <= edge[:, None]).sum(
                axis=1, dtype=np.uint8, keepdims=True
            )
            for edge in (centres - half_width, centres + half_width)
        )
        # Pages before first_page wrap to large uint8 values, so one comparison checks both bounds.
        np.subtract(self._pages, first_page, out=self._scratch)
        np.less_equal(
            self._scratch, last_page - first_page, out=self._scratch.view(bool)
        )
        return self._scratch.sum(axis=0, dtype=np.uint8)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``count`` matches found per query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Every valid vector is
    indexed. The score is the exact inner product in double precision, with ties broken by the
    smaller id. A query searches all vectors of the same dimension except those with its own id,
    and returns them all if there are at most ``count``.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate vectors are separate candidates; queries are deduplicated by id,
    keeping the vector that sorts first. The result is empty if either input is.
    """
    if count < 1:
        raise ValueError("Ask for at least one neighbour")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_segments = _required_partitions(vectors, SEGMENT_VALUES)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        _required_partitions(queries, GROUP_VALUES),
        math.ceil(2 * parallelism / n_segments),
    )

    def assign_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

    def explode_partitions(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    tiled_vectors = vectors.select(
        "*",
        assign_partition(n_segments).alias("segment"),
        explode_partitions(n_groups).alias("group"),
    )
    tiled_queries = queries.select(
        "*",
        explode_partitions(n_segments).alias("segment"),
        assign_partition(n_groups).alias("group"),
    )
    tiles = tiled_vectors.groupBy("segment", "group").cogroup(
        tiled_queries.groupBy("segment", "group")
    )
    candidates = tiles.applyInArrow(
        lambda segment, group: _search_tile(segment, group, count, settings),
        "query_id long, vec_id long, score double",
    )
    top_matches = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], count
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a non-zero embedding that has no null or non-finite values.

    Spark orders NaN above infinity, so checking the min and max detects any non-finite value.
    """
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = array_size(array_compact("embedding")) == array_size("embedding")
    is_valid = (
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _required_partitions(df: DataFrame, values_per_partition: int) -> int:
    """Return the number of partitions needed to hold the embeddings.

    Each vector counts as at least 64 values, since short vectors still need memory for projections.
    """
    total_values = df.agg(F.sum(greatest(array_size("embedding"), lit(64)))).first()[0]
    return math.ceil((total_values or 1) / values_per_partition)


def _search_tile(
    segment: pa.Table, group: pa.Table, count: int, settings: CollisionSettings
) -> pa.Table:
    results = []
    dims = [
        pc.list_value_length(table["embedding"]).to_numpy()
        for table in (segment, group)
    ]
    for dim in np.intersect1d(*dims):
        index = CollisionIndex(
            *_ids_and_matrix(segment.filter(dims[0] == dim)), settings
        )
        for query_id, query in zip(*_ids_and_matrix(group.filter(dims[1] == dim))):
            ids, scores = index.search(query_id, query, count)
            results.append((np.full(len(ids), query_id), ids, scores))
    if not results:
        return _RESULT_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _directions(dim: int, settings: CollisionSettings) -> np.ndarray:
    """Generate random projection directions in orthogonal blocks.

    Orthogonal directions give collision counts with lower variance than independent ones.
    """
    rng = np.random.default_rng(settings.seed)
    block_size = min(dim, settings.projections)
    blocks = rng.standard_normal(
        (math.ceil(settings.projections / block_size), dim, block_size)
    )
    directions = np.linalg.qr(blocks).Q.transpose(0, 2, 1).reshape(-1, dim)
    return directions[: settings.projections] * math.sqrt(dim)
