"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from visitloom.llm.common.frames import checkpoint_and_free_shuffles

# Number of Arrow batches a task contracts at once: a million edges with Spark's defaults.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column edge list ``edges``.

    ``root`` is the smallest node in the component and has no row of its own. Each task first
    contracts its edges locally. Rounds of hooking and shortcutting (Liu and Tarjan, "Simple
    Concurrent Connected Components Algorithms", 2022) then run until the graph is a star forest.
    """
    graph = _orient_edges(edges).hint("rebalance", "node")
    graph = checkpoint_and_free_shuffles(
        graph.mapInArrow(_contract_edges, "node long, root long")
    )
    while not _is_star_forest(graph):
        graph = checkpoint_and_free_shuffles(_hook_and_shortcut(graph))
    return graph


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter(col("one") != col("other"))
    larger = greatest("one", "other")
    smaller = least("one", "other")
    return endpoints.select(larger.alias("node"), smaller.alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
        node_ids, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(node_ids))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = node_ids != node_ids[roots]
        yield pa.record_batch(
            {"node": node_ids[is_child], "root": node_ids[roots[is_child]]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Move each edge's endpoints to their smallest neighbours and point nodes at their grandparents.

    The parents are checkpointed first so that Spark's skew join can split a high-degree root.
    """
    parents = checkpoint_and_free_shuffles(
        edges.groupBy("node").agg(F.min("root").alias("parent"))
    )
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    source = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    return _orient_edges(joined.select(source, coalesce("above", "root"))).distinct()
