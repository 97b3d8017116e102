"""Merge sorted, front-coded runs of byte strings without comparing known common prefixes again."""
from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of equal length that share ``known`` bytes."""
    while known < len(a):
        x, y = a[known:known + 8], b[known:known + 8]
        if x != y:
            return known + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        known += 8
    return len(a)


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Yield (prefix shared with the string before, run, string) in ascending order.

    Each run yields (prefix shared with its string before, string); all strings have one length. An inner node
    of the tree keeps the run that lost there and the prefix its string shares with the winner's. The next
    string of the last winner shares a known prefix with it too, so two strings are compared only where both
    prefixes are equally long, and only from there on.
    """
    n = 1 << max(len(runs) - 1, 0).bit_length()
    strings: list[bytes | None] = [None] * n
    shared = [-1] * n  # an ended run shares less than any string and so always loses
    for i, run in enumerate(runs):
        if item := next(run, None):
            shared[i], strings[i] = 0, item[1]
    losers = [0] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = strings[a], strings[b]
        known = common_prefix(x, y, shared[a])
        a, b = (a, b) if x[known:known + 1] <= y[known:known + 1] else (b, a)
        shared[b] = known
        return a, b

    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    while strings[best] is not None:
        yield shared[best], best, strings[best]
        shared[best], strings[best] = next(runs[best], (-1, None))
        node = best + n >> 1
        while node:
            other = losers[node]
            if shared[other] >= shared[best]:
                best, losers[node] = play(best, other)
            node >>= 1
