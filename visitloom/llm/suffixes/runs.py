"""Front coding of sorted suffix runs for the shuffle, and a loser tree for the k-way merge.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Sentinel for an exhausted run. Its negative common prefix length loses every comparison.
_END_OF_RUN = (-1, b"")


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]
    return np.argsort(strings, kind="stable")


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1).astype(np.int16)


def decode_run(
    shared: Iterable[int], sizes: Iterable[int], tails: bytes
) -> Iterator[tuple[int, bytes]]:
    """Decode a front-coded run, yielding (LCP length with the previous string, string) pairs."""
    string, offset = b"", 0
    for lcp, size in zip(shared, sizes):
        string = string[:lcp] + tails[offset : offset + size - lcp]
        offset += size - lcp
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge decoded runs, yielding each string's run index and LCP length with the previous string.

    Each node of the loser tree stores the loser of its comparison and that string's LCP length with
    the winner. A string moving up the previous winner's path carries its own LCP length with that
    winner. The longer LCP wins without a string comparison. Bytes are only compared on a tie,
    starting after the common prefix.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    losers = [-1] * num_runs
    lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(runs[run], _END_OF_RUN)
        node = (num_runs + run) >> 1
        while node:
            stored_run, stored_lcp = losers[node], lcps[node]
            if stored_run < 0:
                # During initialization, store the first run to reach an empty node and stop.
                losers[node], lcps[node] = run, lcp
                break
            if stored_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, stored_run, stored_lcp
            elif stored_lcp == lcp >= 0:
                lcps[node], stored_is_smaller = _compare(
                    heads[stored_run], heads[run], lcp
                )
                if stored_is_smaller:
                    losers[node], run = run, stored_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield winner, lcp
        winner, lcp = advance(winner)


def _compare(one: bytes, other: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP length and whether ``one < other``, given ``known`` equal leading bytes."""
    one, other = one[known:], other[known:]
    if one[:1] != other[:1]:
        return known, one < other
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return known + length - (diff_bits.bit_length() + 7) // 8, one < other
