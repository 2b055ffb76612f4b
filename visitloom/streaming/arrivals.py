"""Append-only streams that write one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from visitloom.functions.arithmetic import sum_columns, flag
from visitloom.functions.sessions import session_day
from visitloom.models.predictor import Predictor
from visitloom.operators.nested import decode_json_columns, flatten_records
from visitloom.runtime import create_local_dataframe
from visitloom.sources.schemas import SESSION_STRUCTS
from visitloom.streaming.tables import CompactingTable


def parse_session_exports(exports: DataFrame) -> DataFrame:
    """Parse exports into flat, typed rows, flagging rows with malformed JSON as ``unreadable``."""
    non_null_count = sum_columns(
        flag(col(name).isNotNull()) for name in SESSION_STRUCTS
    )
    raw = exports.drop("hits").withColumns(
        {"date": session_day(), "_delivered": non_null_count}
    )
    decoded = decode_json_columns(raw, SESSION_STRUCTS)
    flagged = decoded.withColumn("unreadable", non_null_count < col("_delivered")).drop(
        "_delivered"
    )
    return flatten_records(flagged)


def create_date_partitioned_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet stream writer partitioned by ``date``. The file sink is exactly-once."""
    writer = df.hint("rebalance", "date").writeStream
    return writer.format("parquet").partitionBy("date").option("path", path)


def build_scoring_stream(
    df: DataFrame, classifier: Predictor, path: str
) -> tuple[DataStreamWriter, CompactingTable]:
    """Return a stream writer that classifies incoming rows, and the table it appends them to."""
    spark = df.sparkSession
    schema = classifier.classify(create_local_dataframe(spark, [], df.schema)).schema
    table = CompactingTable(spark, path, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(classifier.classify(batch_df), batch_id)

    return df.writeStream.foreachBatch(process_batch), table
