"""Tests for text encoding (against the reference tokenizer) and token file round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from visitloom.llm.tokens import encoder
from visitloom.llm.tokens.dataset import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from visitloom.llm.tokens.planes import (
    DOCUMENT_DTYPE,
    PlaneLayout,
    TokenFileReader,
    TokenFileWriter,
)

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1f\x85\xa0 　.,;:!?'_é文😀7s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(encoder, "MEMO_BYTES", 50_000)
    rng = random.Random(6)
    text_encoder = encoder.TextEncoder(read_tokenizer_definition(name))
    random_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(1500)]
        for _ in range(3)
    ]
    for texts in [*random_batches, random_batches[0], EDGE_CASE_TEXTS, [None]]:
        ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def serialize_token_file(layout, ids):
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, layout)
    for part in np.array_split(ids, 3):
        writer.add(np.array([(7, True, len(part))], DOCUMENT_DTYPE), part)
    assert writer.finish() == sink.tell()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [3, 16, 17, 32])
def test_range_reads_return_written_token_ids(plane_bits, id_bits):
    ids = np.random.default_rng(id_bits).integers(
        2**id_bits, size=1001, dtype=np.uint32
    )
    content = serialize_token_file(PlaneLayout(id_bits, plane_bits, 100), ids)
    reader = TokenFileReader(pa.BufferReader(content))
    for start, end in [
        (0, 1001),
        (0, 0),
        (99, 101),
        (200, 300),
        (1000, 1001),
        (1001, 1001),
    ]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_corruption_is_detected_and_isolated_to_one_chunk():
    # Simulate corruption by truncating the file and by flipping a bit.
    content = bytearray(
        serialize_token_file(PlaneLayout(16, 8, 100), np.arange(1000, dtype=np.uint32))
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))
    content[30] ^= 1
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.read(100, 102).tolist() == [100, 101]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


def test_edge_case_documents_round_trip_as_one_stream_in_id_order(
    spark, tmp_path, as_if_large
):
    rng = random.Random(7)
    output_dir = str(tmp_path / "with space")
    texts = [*(prose(rng, n) for n in range(60)), *EDGE_CASE_TEXTS, "!!! <|endoftext|>"]
    rows = [*enumerate(texts, start=-9), (99, "twice"), (99, "twice"), (None, "no id")]
    docs = documents(spark, rng.sample(rows, len(rows)), "start", "key_0")
    manifest = write_token_files(docs, output_dir, block_ids=64).collect()
    assert len(manifest) > 1
    # Simulate a partial file left behind by a lost task.
    Path(output_dir, "tokens-000000-000-lost.planes").write_bytes(b"half a file")

    stored = read_token_files(spark, output_dir).toPandas().sort_values("start")
    expected = [[*ids, 0] for ids in reference_token_ids(text for _, text in rows)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in stored.ids] == expected
    assert list(stored.doc_id.dropna()) == [doc_id for doc_id, _ in rows[:-1]]
    assert list(stored.start) == list(stored.n_tokens.cumsum() - stored.n_tokens)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir)
