"""Extract visible text, title, meta tags and links from an HTTP response body."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections.abc import Mapping
from itertools import chain, compress, repeat
from typing import NamedTuple

# A body that decompresses beyond this size is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 * 2**20

GZIP_MAGIC = b"\x1f\x8b"

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    tr ul""".split()
)
_TAG_SEPARATORS = {slash + tag: "\0" for tag in _BLOCK_TAGS for slash in ("", "/")} | {
    "td": " ",
    "th": " ",
}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

_TAG_BODY_PATTERN = r"""(?:[^=>]+|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_TAG_BODY_PATTERN}>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ ;][^\n]*|\r)?\n")
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block element; URLs in ``links`` are unresolved."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(markup: str) -> Page:
    """Parse possibly malformed HTML, ignoring scripts, styles, templates and comments."""
    leading_text, *parts = _MARKUP_PATTERN.split(markup.replace("\0", ""))
    hidden_tags, hidden_texts, tags, tag_bodies, tail_texts = (
        parts[n::5] for n in range(5)
    )
    tags = [tag and tag.lower() for tag in tags]
    metas, links = [], []
    for tag, tag_body in compress(zip(tags, tag_bodies), tag_bodies):
        if tag == "meta":
            metas.append(_parse_attributes(tag_body))
        elif (name := _LINK_ATTRIBUTES.get(tag)) and (
            url := _parse_attributes(tag_body).get(name)
        ):
            links.append({"path": f"{tag.upper()}@/{name}", "url": url})
    elements = compress(zip(hidden_tags, hidden_texts), hidden_tags)
    title = next(
        (
            _normalize_whitespace(text)
            for tag, text in elements
            if tag.lower() == "title"
        ),
        None,
    )
    body = "".join(
        chain(
            [leading_text], *zip(map(_TAG_SEPARATORS.get, tags, repeat("")), tail_texts)
        )
    )
    lines = [title, *map(_normalize_whitespace, filter(None, body.split("\0")))]
    return Page("\n".join(filter(None, lines)), title, metas, links)


def dechunk_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    """Decode chunked transfer encoding. A body the crawler already decoded is left unchanged."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def decode_text(payload: bytes, headers: Mapping[str, str]) -> str | None:
    """Decode the payload, or return None if its content encoding is unknown, corrupt or truncated.

    The charset comes from a byte order mark, the Content-Type header or the start of the document,
    in that order, and defaults to UTF-8. Invalid bytes are replaced with U+FFFD.
    """
    content = _decompress_payload(payload, headers.get("content-encoding", "").lower())
    if content is None:
        return None
    bom_encodings = [
        name for bom, name in _BOM_ENCODINGS.items() if content.startswith(bom)
    ]
    for source in (headers.get("content-type", "").encode(), content[:1024]):
        if not bom_encodings and (charset_match := _CHARSET_PATTERN.search(source)):
            try:
                return content.decode(charset_match[1].decode(), "replace")
            except (LookupError, ValueError):
                continue
    return content.decode(bom_encodings[0] if bom_encodings else "utf-8", "replace")


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes | None:
    if content_encoding in ("", "identity") or not payload:
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then raw deflate, which some servers send.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                return _decompress_members(payload, wbits)
            except zlib.error:
                continue
    return None


def _decompress_members(payload: bytes, wbits: int) -> bytes | None:
    """Decompress a stream and any trailing gzip members; return None if truncated or too large."""
    members, remaining_bytes = [], MAX_INFLATED_BYTES
    while not members or payload.startswith(GZIP_MAGIC):
        decompressor = zlib.decompressobj(wbits)
        members.append(decompressor.decompress(payload, remaining_bytes))
        payload = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
        if not (decompressor.eof and remaining_bytes):
            return None
    return b"".join(members)


def _parse_attributes(tag_body: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(tag_body))
    return {name.lower(): html.unescape("".join(values)) for name, *values in matches}


def _normalize_whitespace(text: str) -> str:
    text = html.unescape(text)
    # Space is the only printable whitespace character, so most lines can skip the split and join.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
