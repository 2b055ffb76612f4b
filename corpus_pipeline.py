"""Corpus pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
All stages except the last return rows of ``documents`` with the schema unchanged. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from visitloom import Workspace
from visitloom.llm.common.files import has_manifest
from visitloom.llm.common.frames import file_order_keys
from visitloom.llm.common.tables import read_corpus_table
from visitloom.llm.decontamination.search import drop_contaminated
from visitloom.llm.jaccard import drop_near_duplicates
from visitloom.llm.mixing import capped_weights, mix_sources
from visitloom.llm.quality.classifier import drop_rejected, fit_quality_model
from visitloom.llm.queries import token_digests
from visitloom.llm.tokens.dataset import write_token_files
from visitloom.sources.folders import exists

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and zero-word documents, plus abusive ones if a ``labels`` table exists."""
    has_labels = exists(spark, f"{sf_dir}/labels.parquet")
    labels = read_corpus_table(spark, sf_dir, "labels") if has_labels else None
    return drop_rejected(docs, fit_quality_model(docs, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8).

    Duplicate rows are collapsed to one. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents interleaved by source, downsampling overrepresented sources.

    Rows with a null source are treated as one additional source.
    """
    packed_df = docs.select("doc_id", "source", struct("*").alias("document"))
    scheduled_df = mix_sources(packed_df, capped_weights(packed_df))
    return scheduled_df.filter("in_mix").orderBy("slot", "place").select("document.*")


def encode(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the ``tokens`` export and return each document's position, read back from the files.

    The token stream preserves the stored document order, which is set by the mixing stage. A
    completed export in ``workspace`` is reused without being rewritten.
    """
    export_dir = (workspace or Workspace.scratch(spark)).export_path("tokens")
    if not has_manifest(spark, export_dir):
        write_token_files(docs, export_dir, order=file_order_keys(docs))
    return token_digests(spark, export_dir)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("tokens", encode),
]


def run(
    spark: SparkSession, sf_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages on ``documents``, saving each intermediate result as a table.

    Rerunning with the same ``workspace`` resumes after the last completed stage, so use a new
    workspace whenever the input changes.
    """
    workspace = workspace or Workspace.scratch(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        if not exists(spark, f"{workspace.table_path(name)}/_SUCCESS"):
            workspace.save_table(name, stage(spark, docs, sf_dir))
        docs = workspace.table(name)
    return final_stage(spark, docs, sf_dir, workspace)
