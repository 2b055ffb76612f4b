"""Readers and writers for CSV files with headers, configured for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, col
from pyspark.sql.types import StructType

from visitloom.operators.columns import require_columns
from visitloom.operators.joins import row_bytes

# Escape quotes by doubling them (RFC 4180). Preserve surrounding whitespace and embedded newlines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep them well below Spark's default input
# partition size of 128 MiB.
BYTES_PER_FILE = 64 * 2**20


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer that encodes nulls as empty fields and empty strings as ``""``.

    Spark can only cap file size by row count, so the average row size is computed first.
    """
    # Rename columns by position, since a dot in a name would be parsed as nested field access.
    renamed = df.toDF(*map(str, range(len(df.columns))))
    avg_row_bytes = renamed.agg(avg(row_bytes(renamed.schema))).first()[0] or 1
    rows_per_file = max(int(BYTES_PER_FILE / avg_row_bytes), 1)
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export. Without a schema, types are inferred, which parses IDs as numbers."""
    if schema is None:
        return _create_csv_reader(spark).csv(path, inferSchema=True)
    return _create_csv_reader(spark).csv(path, schema=schema, enforceSchema=False)


def read_csv_columns(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read columns by header name and cast them. Values that cannot be cast become null."""
    raw = _create_csv_reader(spark).csv(path)
    require_columns(raw, column_types)
    return raw.select(
        *[col(name).try_cast(data_type) for name, data_type in column_types.items()]
    )


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a null sentinel that matches no real value, so only unquoted empty fields become null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
