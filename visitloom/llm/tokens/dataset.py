"""Read and write a corpus as an ordered token stream in plane-compressed files with a manifest."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, xxhash64

from visitloom.llm.common.arrays import lengths_to_offsets, chunk_ranges, to_binary
from visitloom.llm.common.files import (
    create_file,
    folder_uri,
    repartition_by_file,
    open_file,
    read_manifest,
    require_no_manifest,
    write_manifest,
)
from visitloom.llm.common.frames import checkpoint_and_free_shuffles
from visitloom.llm.common.words import slice_by_text_bytes
from visitloom.llm.tokens.encoder import TextEncoder
from visitloom.llm.tokens.planes import (
    DOCUMENT_DTYPE,
    PlaneLayout,
    TokenFileReader,
    TokenFileWriter,
)
from visitloom.operators.ordering import with_running_totals

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 4 * 2**20
_READ_BATCH_SIZE = 2**20
_WRITE_RESULT_SCHEMA = (
    "task long, turn long, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    *,
    order: Sequence[Column | str] = ("doc_id",),
    end_id: int = 0,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    file_ids: int = 2**28,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the ids in ascending ``order``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to the byte-level BPE in
    ``TOKENIZER_DIR``. The writer rolls over after the first batch of documents that brings a file
    to ``file_ids`` tokens. Returns the manifest: each ``file`` with its ``first_token`` offset in
    the stream, ``n_documents``, ``n_tokens`` and ``n_bytes``. Fails if ``output_dir`` already has a
    manifest.

    Null or empty text produces only ``end_id``. Nulls in ``order`` sort last, ties are broken by id
    and text hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    require_no_manifest(spark, output_dir)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text("utf-8")
    id_bits = max(TextEncoder(tokenizer_json).largest_id, end_id).bit_length()

    key_names = [f"key_{i}" for i in range(len(order))]
    text = coalesce(col("text").cast("string"), lit(""))
    df = docs.select(*order, col("doc_id").cast("long"), text).toDF(
        *key_names, "doc_id", "text"
    )
    keys = [*map(asc_nulls_last, [*key_names, "doc_id"]), xxhash64("text")]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )
    write_fn = partial(
        _write_files,
        tokenizer=spark.sparkContext.broadcast({"definition": tokenizer_json}),
        uri=folder_uri(spark, output_dir),
        layout=PlaneLayout(id_bits, plane_bits, block_ids),
        end_id=end_id,
        file_ids=file_ids,
    )
    files_df = checkpoint_and_free_shuffles(
        sorted_df.mapInArrow(write_fn, _WRITE_RESULT_SCHEMA)
    )
    first_token = (col("n_tokens_so_far") - col("n_tokens")).alias("first_token")
    manifest_df = with_running_totals(
        files_df, [], ["task", "turn"], ["n_tokens"]
    ).select("file", first_token, "n_documents", "n_tokens", "n_bytes")
    return write_manifest(manifest_df.hint("rebalance"), output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    files_df = repartition_by_file(
        read_manifest(spark, input_dir).select("file", "first_token")
    )
    read_fn = partial(_read_files, uri=folder_uri(spark, input_dir))
    return files_df.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _get_worker_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return the encoder, kept on the worker's broadcast copy to reuse its cache across tasks."""
    if "encoder" not in tokenizer.value:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows in slice_by_text_bytes(batch, _ENCODE_BATCH_BYTES):
            ids, offsets = _get_worker_encoder(tokenizer).encode(rows["text"])
            documents = np.empty(len(rows), DOCUMENT_DTYPE)
            documents["doc_id"] = rows["doc_id"].fill_null(0)
            documents["has_id"] = rows["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets) + 1
            yield documents, np.insert(ids, offsets[1:], end_id)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    uri: str,
    layout: PlaneLayout,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    encoded = _encode_batches(batches, tokenizer, end_id)
    for file_index, first_batch in enumerate(encoded):
        name, sink = create_file(
            uri, f"tokens-{partition_id:06d}-{file_index:03d}", ".planes"
        )
        with sink:
            writer = TokenFileWriter(sink, layout)
            for documents, ids in chain([first_batch], encoded):
                writer.add(documents, ids)
                if writer.n_tokens >= file_ids:
                    break
            size = writer.finish()
        stats = {
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_bytes": size,
        }
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "turn": file_index, "file": name, **stats}]
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{uri}/{entry['file']}") as source:
            reader = TokenFileReader(source)
            doc_offsets = lengths_to_offsets(reader.documents["n_tokens"])
            for start, end in chunk_ranges(doc_offsets, _READ_BATCH_SIZE):
                documents, offsets = (
                    reader.documents[start:end],
                    doc_offsets[start : end + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": offsets[:-1] + entry["first_token"],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(
                            reader.read(int(offsets[0]), int(offsets[-1])),
                            offsets - offsets[0],
                        ),
                    }
                )
