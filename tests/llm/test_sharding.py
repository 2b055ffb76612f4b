"""Tests for the Feistel permutation and the shard assignment built on it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from visitloom.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_large_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(10**12, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.04
    )


def test_edge_case_rows_are_sharded_evenly_regardless_of_partitioning(spark):
    rows = [
        *((n * 97 - 5000, f"t{n}") for n in range(200)),
        (2**63 - 1, "last"),
        (-(2**63), ""),
    ]
    rows += [(doc_id, text) for doc_id in (None, 5) for text in EDGE_CASE_TEXTS] * 2
    docs = documents(spark, rows, "slot", "_cell", "_number", "a.b")
    docs = docs.withColumn("tags", create_map(lit("k"), "doc_id"))
    sharded, repartitioned = (
        assign_shards(df, 7).collect() for df in (docs, docs.repartition(5))
    )
    assert_same_rows(sharded, repartitioned)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert {row[name] for row in sharded for name in ("_cell", "_number", "a.b")} == {
        "mine"
    }

    sharded.sort(key=lambda row: row.row_number)
    ids = [row.doc_id for row in sharded]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    positions = FeistelPermutation(len(rows), 42).forward(np.arange(len(rows)))
    assert [(row.slot, row.shard) for row in sharded] == [
        divmod(pos, 7) for pos in positions
    ]


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    docs = documents(spark, [(n, f"t{n}") for n in range(50)])
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=1/piece=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(0, 10)), list(range(10, 20)), list(range(20, 25))]
