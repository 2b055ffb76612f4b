"""Token file format: fixed-size blocks of ids, split into separately compressed bit or byte planes.

    chunks     for each block of ids, one zstandard frame per plane, least significant bits first
    index      the offset of every frame and the end of the last, as unsigned 64-bit integers
    documents  one zstandard frame of ``DOCUMENT_DTYPE`` records
    footer     ``_FOOTER_FORMAT``

All numbers are little-endian, and only a file's last block may be partial. The low and high bits of
ids follow very different distributions, so planes compress better than the raw ids.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_MAGIC = b"PLANES01"
# Bits per id, bits per plane, ids per block, total ids, index offset, documents offset, magic.
_FOOTER_FORMAT = "<BBIQQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


@dataclass(frozen=True)
class PlaneLayout:
    """Encoding parameters: bits per id, bits per plane (1 or 8) and ids per block."""

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 2**16

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(
                "Planes have 1 or 8 bits, ids up to 32, and blocks at least one id"
            )

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split one block of ids into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes."""
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = np.frombuffer(plane, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(np.uint32) << shift
        return ids


class TokenFileWriter:
    """Streams documents to a token file, buffering less than one block of ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout) -> None:
        self.n_documents = self.n_tokens = 0
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._offsets = [0]
        self._documents = []
        self._held = np.empty(0, np.uint32)

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and all their token ids."""
        if len(ids) and int(ids.max()) >> self._layout.id_bits:
            raise ValueError(
                f"Id {ids.max()} does not fit in {self._layout.id_bits} bits"
            )
        self._documents.append(documents.tobytes())
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        self._held = np.concatenate([self._held, ids])
        while len(self._held) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> int:
        """Flush buffered ids, write the index, documents and footer, and return the file size."""
        if len(self._held):
            self._write_block()
        index = np.array(self._offsets, "<u8").tobytes()
        layout = self._layout
        index_offset = self._offsets[-1]
        sizes = layout.id_bits, layout.plane_bits, layout.block_ids, self.n_tokens
        footer = struct.pack(
            _FOOTER_FORMAT, *sizes, index_offset, index_offset + len(index), _MAGIC
        )
        documents = self._compressor.compress(b"".join(self._documents))
        return index_offset + self._sink.write(index + documents + footer)

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._layout.block_ids])
        for plane in self._layout.split(block):
            bytes_written = self._sink.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class TokenFileReader:
    """Reads any range of ids from a token file, decompressing only the chunks it overlaps."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        *layout, self.n_tokens, index_offset, documents_offset, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self.layout = PlaneLayout(*layout)
        self._source = source
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._offsets = np.frombuffer(
            source.read_at(documents_offset - index_offset, index_offset), "<u8"
        )
        documents = source.read_at(footer_offset - documents_offset, documents_offset)
        self.documents = np.frombuffer(self._decompress(documents), DOCUMENT_DTYPE)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, relative to the start of the file."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"The file has {self.n_tokens} ids")
        block_size = self.layout.block_ids
        chunks = [
            self._chunk(i) for i in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % block_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = len(self.layout.shifts)
        block_size = self.layout.block_ids
        offsets = self._offsets[chunk_index * n_planes :][: n_planes + 1].tolist()
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        bounds = [offset - offsets[0] for offset in offsets]
        planes = [
            self._decompress(frames[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        return self.layout.join(
            planes, min(block_size, self.n_tokens - chunk_index * block_size)
        )
