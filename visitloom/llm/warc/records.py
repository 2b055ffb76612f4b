"""Parse and serialize WARC records, and compute and verify their digests."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple

Headers = list[tuple[str, str]]

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class Record(NamedTuple):
    """A WARC record: its headers, in their original order and case, and its content block."""

    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, raw: bytes | None) -> Record | None:
        """Parse a record, or return None if it is malformed or shorter than its declared length."""
        version, headers, body = split_message(raw or b"")
        length = parse_content_length(headers_to_dict(headers))
        if not version.startswith("WARC/") or length is None or length > len(body):
            return None
        return cls(headers, body[:length])

    def to_bytes(self) -> bytes:
        """Serialize the record, appending the block digest and content length headers."""
        block_headers = [
            ("WARC-Block-Digest", digest(self.block)),
            ("Content-Length", len(self.block)),
        ]
        lines = [f"{name}: {value}" for name, value in [*self.headers, *block_headers]]
        escaped = [
            line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
            for line in lines
        ]
        return (
            "\r\n".join(["WARC/1.1", *escaped, "", ""]).encode()
            + self.block
            + b"\r\n\r\n"
        )


def split_message(raw: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, *body = _BLANK_LINE_PATTERN.split(raw, maxsplit=1)
    text = head.decode(errors="replace")
    start_line, *lines = (
        _HEADER_FOLD_PATTERN.sub(" ", text) if "\n " in text or "\n\t" in text else text
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercase header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Check a hex or base32 digest against the content; return None if it cannot be checked."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
