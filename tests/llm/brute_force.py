"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

_ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
_BASE_SECRETS = [
    ("assign", _ASSIGNMENT, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def jaccard_edges(
    sets: Mapping[int, set], threshold: str
) -> dict[tuple[int, int], Fraction]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += n_shingles
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    min_similarity = Fraction(threshold)
    return {
        pair: value for pair, value in similarities.items() if value >= min_similarity
    }


def find_component_roots(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def remove_duplicate_substrings(
    texts: Sequence[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Deduplicate substrings in input order; return (removed ranges, remaining bytes) per text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", mask)], remaining)
        )
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in _BASE_SECRETS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_by_inner_product(vectors: np.ndarray, query_index: int, k: int) -> list[int]:
    ranked = np.argsort(-(vectors * vectors[query_index]).sum(axis=1), kind="stable")
    return ranked[ranked != query_index][:k].tolist()


def longest_common_subsequence(one: Sequence, other: Sequence) -> int:
    row = [0] * (len(other) + 1)
    for item in one:
        prev_row, row = row, [0]
        for j, candidate in enumerate(other):
            row.append(
                prev_row[j] + 1 if item == candidate else max(prev_row[j + 1], row[-1])
            )
    return row[-1]
