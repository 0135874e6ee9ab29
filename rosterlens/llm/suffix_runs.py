"""Front-coded runs of sorted strings, merged with a longest common prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting".
"""

import struct
from collections.abc import Iterable, Iterator

import zstandard

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, bytes]

LONGEST_STRING = 60_000

_HEADER = "<HHH"
_HEADER_BYTES = struct.calcsize(_HEADER)
_EXHAUSTED = (-1, b"", b"")


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_run(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort ``(string, payload)`` pairs, front-code the strings and compress the result."""
    parts, previous = [], b""
    for string, payload in sorted(entries):
        lcp = common_prefix(previous, string)
        header = struct.pack(_HEADER, lcp, len(string) - lcp, len(payload))
        parts += header, string[lcp:], payload
        previous = string
    return zstandard.compress(b"".join(parts), level=1)


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the entries of an encoded run in sorted order."""
    data = zstandard.decompress(run)
    offset = 0
    string = b""
    while offset < len(data):
        lcp, suffix_len, payload_len = struct.unpack_from(_HEADER, data, offset)
        payload_start = offset + _HEADER_BYTES + suffix_len
        string = string[:lcp] + data[payload_start - suffix_len : payload_start]
        offset = payload_start + payload_len
        yield lcp, string, data[payload_start:offset]


def merge_runs(runs: list[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, yielding each entry with its LCP relative to the previous one.

    Each tree node stores the losing run and the LCP of its head with the winner. The winning run's
    next head replays the same path, so at every node both LCPs are relative to the last string
    emitted. The head with the longer LCP sorts first. Bytes are compared only on a tie, starting
    after the common prefix.
    """
    if not runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[tuple[int, int] | None] = [None] * len(runs)

    def sift_up(run: int) -> tuple[int, int] | None:
        lcp, node = heads[run][0], (len(runs) + run) // 2
        while node:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp >= 0:
                current = heads[run][1]
                other = heads[other_run][1]
                pair_lcp = common_prefix(current, other, lcp)
                if other[pair_lcp : pair_lcp + 1] < current[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = other_run, pair_lcp
            node //= 2
        return run, lcp

    # Build the tree. A run stops at the first empty node, so only the last call returns a winner.
    *_, (winner, lcp) = map(sift_up, range(len(runs)))
    while lcp >= 0:
        yield lcp, *heads[winner][1:]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
