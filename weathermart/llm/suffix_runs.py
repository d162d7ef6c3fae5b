"""Front coding and k-way merging of sorted suffix runs with an LCP-aware loser tree.

Follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Each run entry is
``(lcp, suffix, payload)``, where ``lcp`` is the length of the longest common prefix (LCP) with the previous entry.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

Entry = tuple[int, bytes, bytes]

_ENTRY_HEADER = struct.Struct("<III")
_EXHAUSTED = (-1, b"", b"")


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    left, right = left[known:end], right[known:end]
    if left == right:
        return end
    return end - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8


def sort_run(suffixes: Iterable[tuple[bytes, bytes]]) -> Iterator[Entry]:
    """Sort ``(suffix, payload)`` pairs into a run."""
    previous = b""
    for suffix, payload in sorted(suffixes):
        yield common_prefix(previous, suffix), suffix, payload
        previous = suffix


def front_code(run: Iterable[Entry]) -> bytes:
    """Serialise a run, omitting the prefix that each suffix shares with the previous one."""
    return b"".join(
        _ENTRY_HEADER.pack(lcp, len(suffix) - lcp, len(payload))
        + suffix[lcp:]
        + payload
        for lcp, suffix, payload in run
    )


def read_run(encoded: bytes) -> Iterator[Entry]:
    """Decode the entries of a front-coded run."""
    suffix, offset = b"", 0
    while offset < len(encoded):
        lcp, tail_size, payload_size = _ENTRY_HEADER.unpack_from(encoded, offset)
        payload_offset = offset + _ENTRY_HEADER.size + tail_size
        suffix = suffix[:lcp] + encoded[payload_offset - tail_size : payload_offset]
        offset = payload_offset + payload_size
        yield lcp, suffix, encoded[payload_offset:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted run.

    Each tree node stores the loser of its comparison, and ``lcps`` stores that loser's LCP with the winner. On the
    path from a leaf to the root, both LCPs are therefore relative to the last emitted suffix. The longer LCP wins
    without a byte comparison; only ties compare bytes, starting after the known prefix.
    """
    if not runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def compare_heads(i: int, j: int) -> tuple[int, int]:
        if lcps[i] != lcps[j] or lcps[i] < 0:
            return (i, j) if lcps[i] > lcps[j] else (j, i)
        suffix_i, suffix_j = heads[i][1], heads[j][1]
        lcp = common_prefix(suffix_i, suffix_j, lcps[i])
        if suffix_i[lcp : lcp + 1] > suffix_j[lcp : lcp + 1]:
            i, j = j, i
        lcps[j] = lcp
        return i, j

    num_leaves = len(runs)
    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (num_leaves + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
