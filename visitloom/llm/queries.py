"""Predefined jobs for the corpus operators, each taking a Spark session and a data directory.

Each job runs its operator over a full table and returns a compact summary, with digests in place of
texts and token ids. Call the operators directly for the full output.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from visitloom.llm.common.tables import read_corpus_table
from visitloom.llm.decontamination.search import flag_contaminated
from visitloom.llm.jaccard import JaccardJoin
from visitloom.llm.mixing import capped_weights, mix_sources
from visitloom.llm.neighbours import nearest_neighbours
from visitloom.llm.quality.classifier import fit_quality_model, score_quality
from visitloom.llm.secret_scan import BASE_RULES, BlobLedger
from visitloom.llm.sharding import assign_shards
from visitloom.llm.suffixes.dedup import remove_repeated_substrings
from visitloom.llm.tokens.dataset import read_token_files, write_token_files
from visitloom.sources.workspace import Workspace

__all__ = [
    "benchmark_leaks",
    "embedding_neighbours",
    "jaccard_components",
    "quality_scores",
    "repeated_substrings",
    "secret_findings",
    "shuffled_shards",
    "source_mix",
    "token_files",
]

# DuckDB SQL equivalent of ``jaccard_components``, without any filtering.
JACCARD_COMPONENTS_SQL = (
    Path(__file__).with_name("jaccard_components.sql").read_text("utf-8")
)


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle with equal row counts.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. ``grown_shard`` is null,
    because adding a shard under this strategy reassigns all rows.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stream position, with weights capped at that of a typical source."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, capped_weights(docs))


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_substrings(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and best match."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: Workspace | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to the ``tokens`` export, then read back a summary of each one."""
    export_path = (workspace or Workspace.scratch(spark)).export_path("tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), export_path, tokenizer_path
    )
    return token_digests(spark, export_path)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's stream offset, token count and the CRC-32 of its token ids."""
    tokenised_docs = read_token_files(spark, folder)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, every: int = 20, count: int = 20
) -> DataFrame:
    """Return the top ``count`` neighbours by inner product for each id divisible by ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % every == 0), count
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and its ``good``, ``abusive`` and ``keep`` flags."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def secret_findings(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Scans are recorded in the ``secret_ledger`` table, so later runs in the same workspace are
    incremental.
    """
    ledger = BlobLedger(
        spark, (workspace or Workspace.scratch(spark)).table_path("secret_ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            array_size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def jaccard_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, shingle_words, threshold).components()
