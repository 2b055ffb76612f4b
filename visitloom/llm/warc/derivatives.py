"""Derive linked metadata records and plain-text conversion records from WARC responses.

Both derivatives reference their response in ``WARC-Refers-To`` and each other in
``WARC-Concurrent-To``. They copy its target URI, date, digests and any truncation marker, and the
metadata record contains all its WARC and HTTP headers. Ids and dates are derived deterministically
from the response, so reruns produce byte-identical records.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from visitloom.llm.warc.archives import to_record_batches
from visitloom.llm.warc.payloads import Page, decode_text, parse_html, dechunk_body
from visitloom.llm.warc.records import (
    Record,
    headers_to_dict,
    digest,
    digest_matches,
    split_message,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "refers_to": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from WARC responses in the binary ``record`` column.

    Returns ``warc_type``, ``refers_to``, ``problem`` and the new ``record``. Every response yields
    a JSON ``metadata`` record. An HTML or plain-text payload of any length, including an empty one,
    also yields a ``conversion`` record with its full text. Other record types are skipped.

    ``problem`` is null, ``digest mismatch`` (derivatives are still emitted) or ``undecodable
    payload`` (no conversion record). A null or malformed record yields one row with only
    ``problem`` set, to ``malformed record``. A response without an id is referenced by a digest of
    its bytes. Rows are not deduplicated, other columns are ignored, and empty input yields no rows.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (value.as_py() for batch in batches for value in batch["record"])
        return to_record_batches(
            (row for raw in raw_records for row in _build_derivatives(raw)),
            _DERIVED_SCHEMA,
            "record",
        )

    raw_df = records.select(col("record").cast("binary"))
    return raw_df.mapInArrow(derive_partition, from_arrow_schema(_DERIVED_SCHEMA))


def _build_derivatives(raw: bytes | None) -> Iterator[dict]:
    source = Record.parse(raw)
    if source is None:
        yield {"problem": "malformed record", "record": None}
        return
    fields = headers_to_dict(source.headers)
    if fields.get("warc-type", "").lower() != "response":
        return

    source_id = fields.get("warc-record-id") or f"<urn:{digest(raw)}>"
    envelope, page, problem = _parse_response(source, fields)
    metadata = json.dumps({"Envelope": envelope}, separators=(",", ":")).encode()
    blocks = {"metadata": ("application/json", metadata)}
    if page:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )
    ids = {warc_type: _record_id(source_id, warc_type) for warc_type in blocks}

    for warc_type, (content_type, block) in blocks.items():
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", fields.get("warc-date") or "1970-01-01T00:00:00Z"),
            ("WARC-Target-URI", fields.get("warc-target-uri")),
            ("WARC-Truncated", fields.get("warc-truncated")),
            ("WARC-Refers-To", source_id),
            *(
                ("WARC-Concurrent-To", ids[other])
                for other in blocks
                if other != warc_type
            ),
            ("WARC-Source-Block-Digest", envelope["Block-Digest"]),
            ("WARC-Source-Payload-Digest", envelope["Payload-Digest"]),
            ("Content-Type", content_type),
        ]
        record = Record(
            [(name, value) for name, value in headers if value], block
        ).to_bytes()
        yield {
            "warc_type": warc_type,
            "refers_to": source_id,
            "problem": problem,
            "record": record,
        }


def _record_id(source_id: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"


def _parse_response(
    source: Record, fields: dict[str, str]
) -> tuple[dict, Page | None, str | None]:
    """Return the metadata envelope, the parsed page (if any) and the problem (if any)."""
    is_http = source.block.startswith(b"HTTP/")
    status, headers, body = (
        split_message(source.block) if is_http else (None, [], source.block)
    )
    content_headers = headers_to_dict(headers) if is_http else fields
    payload = dechunk_body(body, content_headers)

    declared_digests = fields.get("warc-block-digest"), fields.get(
        "warc-payload-digest"
    )
    # Crawlers differ in whether the payload digest covers the chunk sizes.
    digest_checks = [
        digest_matches(declared_digests[0], source.block),
        digest_matches(declared_digests[1], payload)
        or digest_matches(declared_digests[1], body),
    ]
    problem = "digest mismatch" if False in digest_checks else None

    page = None
    media_type = (
        content_headers.get("content-type", "").partition(";")[0].strip().lower()
    )
    is_html = (
        media_type in _HTML_TYPES
        or not media_type
        and payload.lstrip().startswith(b"<")
    )
    if is_html or media_type == "text/plain":
        text = decode_text(payload, content_headers)
        if text is None:
            problem = "undecodable payload"
        else:
            page = parse_html(text) if is_html else Page(text, None, [], [])

    envelope = {
        "WARC-Headers": source.headers,
        "Block-Digest": declared_digests[0] or digest(source.block),
        "Block-Digest-Matches": digest_checks[0],
        "Payload-Digest": declared_digests[1] or digest(payload),
        "Payload-Digest-Matches": digest_checks[1],
        "Payload-Length": len(payload),
        "HTTP-Status-Line": status,
        "HTTP-Headers": headers,
    }
    if page and is_html:
        envelope["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    return envelope, page, problem
