"""Tests for the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, prose, words
from tests.llm.test_tokens import reference_token_ids
from visitloom.llm import queries
from visitloom.runtime import map_concurrently

TABLES = ("documents", "embeddings", "benchmark", "labels")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def by_id(spark, small_dir):
    return lambda job: job(spark, small_dir).toPandas().sort_values("doc_id")


def test_jaccard_components_match_reference_sql(spark, small_dir):
    result = queries.jaccard_components(spark, small_dir)
    assert_matches_sql(result, small_dir, queries.JACCARD_COMPONENTS_SQL)


def test_shards_contain_every_document(by_id, texts):
    rows = by_id(queries.shuffled_shards)
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in texts]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    assert sorted(rows.slot * 16 + rows.shard) == list(range(len(texts)))


def test_substring_digests_match_brute_force(by_id, texts):
    rows = by_id(queries.repeated_substrings)
    expected = [
        (sum(end - start for start, end in spans), len(spans), sha256(kept_bytes))
        for spans, kept_bytes in brute_force.remove_duplicate_substrings(texts, 100)
    ]
    assert list(zip(rows.n_removed, rows.n_spans, rows.kept_sha256)) == expected


def test_secret_digests_match_brute_force(by_id, texts):
    rows = by_id(queries.secret_findings)
    expected_spans = list(map(brute_force.base_secrets, texts))
    serialized = [
        ",".join(":".join(map(str, span)) for span in spans) for spans in expected_spans
    ]
    assert list(rows.base_sha256) == [sha256(spans.encode()) for spans in serialized]
    assert list(rows.n_assign + rows.n_access + rows.n_hex) == list(
        map(len, expected_spans)
    )


def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    jobs = [
        queries.shuffled_shards,
        queries.repeated_substrings,
        queries.benchmark_leaks,
        queries.embedding_neighbours,
        queries.secret_findings,
        corpus_pipeline.run,
    ]
    assert (
        map_concurrently(spark, lambda job: job(spark, str(tmp_path)).collect(), jobs)
        == [[]] * 6
    )
    empty_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.keep_uncontaminated(spark, empty_df, small_dir).collect() == []
    )


def test_pipeline_applies_every_stage(spark, workspace, tmp_path):
    rng = random.Random(14)
    clean = [prose(rng, 30_000 if n == 5 else 150) for n in range(90)]
    benchmark_text = prose(rng, 30)
    junk = [*(" | ".join(words(rng, 60)) for _ in range(12)), None, ""]
    duplicates = [clean[0], replace_random_words(rng, clean[1], 1)]
    contaminated = f"{prose(rng, 50)} {benchmark_text}"
    texts = [*clean, *junk, *duplicates, contaminated]
    rows = [*enumerate(texts), (2, clean[2]), (None, prose(rng, 99))]
    sources = ["hot", "hot", "hot", "hot", "small", None]
    table = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "text": text,
                "source": sources[n % 6],
                "slot": 1,
                "document": 2,
            }
            for n, (doc_id, text) in enumerate(rows)
        ]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    stream = corpus_pipeline.run(spark, str(tmp_path), workspace=workspace).toPandas()
    *filter_stages, _ = dict(corpus_pipeline.STAGES)
    stage_tables = {
        name: pq.read_table(workspace.table_path(name)) for name in filter_stages
    }
    assert all(
        stage.column_names == table.column_names for stage in stage_tables.values()
    )
    stage_texts = {
        name: sorted(stage["text"].to_pylist()) for name, stage in stage_tables.items()
    }
    assert stage_texts["quality"] == sorted(
        text for _, text in rows if text not in junk
    )
    assert stage_texts["near_duplicates"] == sorted([*clean, contaminated, rows[-1][1]])
    assert stage_texts["decontamination"] == sorted([*clean, rows[-1][1]])

    mixed = stage_tables["mixing"].to_pandas()
    assert (mixed.source != "hot").sum() == 30
    assert 30 < (mixed.source == "hot").sum() < 50
    expected_ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in reference_token_ids(mixed.text)
    ]
    assert list(stream.sort_values("start").ids_crc32) == list(
        map(zlib.crc32, expected_ids)
    )

    files = set(tmp_path.rglob("*"))
    assert corpus_pipeline.run(
        spark, str(tmp_path), workspace=workspace
    ).count() == len(stream)
    assert set(tmp_path.rglob("*")) == files
