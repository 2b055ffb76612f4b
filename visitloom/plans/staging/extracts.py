"""Extract a period into numbered chunks. Reruns overwrite chunks and never duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.features.sessions import session_extract
from visitloom.functions.draws import SEED
from visitloom.functions.sessions import session_day
from visitloom.operators.sampling import stratified_sample
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.reports.audits import summarize_by_chunk
from visitloom.sources.chunks import ChunkDirectory
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace


def weekly_extract_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    chunk_days: int = 7,
    folder: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Backfill sessions into weekly chunks and return a summary of each stored chunk.

    If ``resume`` is set, complete chunks are skipped and their source dates are not read.
    """
    folder = folder or Workspace.scratch(spark).table_path("weekly_extract")
    chunks = ChunkDirectory(spark, folder, period, chunk_days)
    pending_chunks = chunks.missing() if resume else chunks.numbers
    extract = session_extract(
        read_sessions(spark, data_dir).filter(chunks.covers(pending_chunks))
    )
    chunks.write(extract.withColumn("date", session_day()), only=pending_chunks)
    return summarize_by_chunk(chunks)


def sampled_extract_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    chunk_days: int = 1,
    share: float = 0.1,
    seed: int = SEED,
    folder: str | None = None,
) -> DataFrame:
    """Stage an exact-fraction sample of sessions, stratified by date, for smaller experiments.

    The ``hits`` column is written to the chunks but dropped from the returned DataFrame.
    """
    folder = folder or Workspace.scratch(spark).table_path("sampled_extract")
    chunks = ChunkDirectory(spark, folder, period, chunk_days)
    extract = session_extract(read_sessions(spark, data_dir, period))
    chunks.write(stratified_sample(extract, ["date"], share, seed))
    return chunks.read(may_be_empty=True).select("chunk", *extract.columns).drop("hits")
