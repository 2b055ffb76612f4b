"""Read and write WARC files, with one task per file and one record in memory at a time."""

from __future__ import annotations

import io
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, lower, regexp_substr
from pyspark.sql.pandas.types import from_arrow_schema

from visitloom.llm.common.files import (
    create_file,
    folder_uri,
    repartition_by_file,
    open_file,
    read_manifest,
    require_no_manifest,
    write_manifest,
)
from visitloom.llm.warc.payloads import GZIP_MAGIC
from visitloom.llm.warc.records import (
    headers_to_dict,
    parse_content_length,
    digest_matches,
    split_message,
)

FILE_BYTES = 2**30

_BATCH_BYTES = 4 * 2**20
_DECOMPRESS_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20
_HEADER_PATTERN = re.compile(rb"[\r\n]*+(WARC/(?:[^\r\n][^\n]*+\n)++\r?\n)")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "digest_matches": pa.bool_(),
        "head": pa.binary(),
        "block": pa.binary(),
    }
)


def write_archives(
    records: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write raw records (``warc_type, record``) to ``.warc.gz`` files, split by record type.

    Each record is a separate gzip member, as archive tools expect. A task rolls over to new files
    after ``file_bytes``. Null records are skipped, and the folder must not already have a manifest.
    Returns the manifest: ``file, warc_type, n_records, n_bytes``.
    """
    spark = records.sparkSession
    require_no_manifest(spark, folder)
    warc_type = coalesce(regexp_substr(lower("warc_type"), lit("[a-z]+")), lit("other"))
    non_null_df = records.where(col("record").isNotNull()).select(warc_type, "record")
    write_partition = partial(
        _write_files, uri=folder_uri(spark, folder), file_bytes=file_bytes
    )
    manifest_df = non_null_df.mapInArrow(
        write_partition, "file string, warc_type string, n_records long, n_bytes long"
    )
    return write_manifest(manifest_df, folder)


def list_written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest written by ``write_archives``, with ``file`` expanded to a full URI."""
    prefix = lit(folder_uri(spark, folder) + "/")
    return read_manifest(spark, folder).withColumn("file", concat(prefix, "file"))


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``file`` URIs that match a path or glob pattern, such as a crawler's output."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("_metadata.file_path").alias("file"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read records from the plain or gzipped WARC files whose URIs are in the ``file`` column.

    Returns ``file``, the raw ``record``, its ``headers`` (first value per lowercase name), its
    ``block``, and ``digest_matches`` for the block. A corrupt or truncated file yields the records
    read before the error, followed by one row with only ``file`` set.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        return to_record_batches(
            chain.from_iterable(map(_read_file, uris)), _RECORD_SCHEMA, "block"
        )

    parsed_df = repartition_by_file(archives.select("file")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    record = concat("head", "block", lit(b"\r\n\r\n")).alias("record")
    return parsed_df.select("file", record, "headers", "block", "digest_matches")


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes, estimating size from ``payload_field``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[payload_field] or b"") + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for first_row in rows:
        file_names, sinks, counts, sizes = {}, {}, Counter(), Counter()
        with ExitStack() as stack:
            for warc_type, record in chain([first_row], rows):
                if warc_type not in sinks:
                    file_names[warc_type], sink = create_file(
                        uri, warc_type, ".warc.gz"
                    )
                    sinks[warc_type] = stack.enter_context(sink)
                counts[warc_type] += 1
                sizes[warc_type] += sinks[warc_type].write(
                    zlib.compress(record, level=1, wbits=31)
                )
                if sizes.total() >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": name,
                    "warc_type": warc_type,
                    "n_records": counts[warc_type],
                    "n_bytes": sizes[warc_type],
                }
                for warc_type, name in file_names.items()
            ]
        )


def _read_file(uri: str) -> Iterator[dict]:
    with open_file(uri) as source:
        try:
            for head, fields, block in _read_records(
                _iter_decompressed_chunks(io.BufferedReader(source, 2**20))
            ):
                digest_ok = digest_matches(fields.get("warc-block-digest"), block)
                yield dict(
                    file=uri,
                    headers=fields,
                    digest_matches=digest_ok,
                    head=head,
                    block=block,
                )
        except (EOFError, zlib.error):
            yield {"file": uri, "block": None}


def _iter_decompressed_chunks(stream: io.BufferedReader) -> Iterator[bytes]:
    """Yield the stream's bytes in chunks, decompressing them if the stream is gzipped."""
    chunks = iter(partial(stream.read, _DECOMPRESS_CHUNK_BYTES), b"")
    if not stream.peek().startswith(GZIP_MAGIC):
        yield from chunks
        return
    decompressor = zlib.decompressobj(wbits=31)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("The last gzip member is cut off")


def _read_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    buffer, record_end = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= record_end and (match := _HEADER_PATTERN.match(buffer)):
            head = bytes(match[1])
            fields = headers_to_dict(split_message(head)[1])
            if (length := parse_content_length(fields)) is None:
                raise EOFError("A record does not say where it ends")
            record_end = match.end() + length
            if len(buffer) >= record_end:
                yield head, fields, bytes(buffer[match.end() : record_end])
                del buffer[:record_end]
                record_end = 0
        if not record_end and len(buffer) > _MAX_HEADER_BYTES:
            raise EOFError("No record starts here")
    if buffer.strip():
        raise EOFError("The last record is cut off")
