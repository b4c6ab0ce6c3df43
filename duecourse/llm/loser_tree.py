"""K-way merging with loser trees.

Each internal node stores the run that lost its comparison, so replacing the overall winner replays
one leaf-to-root path. This takes log k comparisons per item and holds one item per run in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

Item = TypeVar("Item")
#: The longest common prefix (LCP) length with the previous string, the string, and its payload.
LcpEntry = tuple[int, bytes, Any]


def merge_runs(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """Merge ascending runs into a single ascending run."""
    heads = [next(run, None) for run in runs]
    for winner in _tournament(heads, lambda one, other: heads[one] < heads[other]):
        yield heads[winner]
        heads[winner] = next(runs[winner], None)


def merge_strings(runs: Sequence[Iterator[LcpEntry]]) -> Iterator[LcpEntry]:
    """Merge ascending runs of LCP-annotated strings into a single LCP-annotated run.

    Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Both
    strings in a comparison carry their LCP length with the last output string. If the lengths
    differ, the longer LCP wins without reading any bytes; otherwise the comparison starts at that
    offset. The loser then stores its LCP with the winner, so a known prefix is never compared again.
    """
    heads = [next(run, None) for run in runs]
    lcp_lengths = [0] * len(runs)

    def is_less(one: int, other: int) -> bool:
        if lcp_lengths[one] != lcp_lengths[other]:
            return lcp_lengths[one] > lcp_lengths[other]
        left, right = heads[one][1], heads[other][1]
        lcp = common_prefix(left, right, lcp_lengths[one])
        left_wins = left[lcp : lcp + 1] < right[lcp : lcp + 1]
        lcp_lengths[other if left_wins else one] = lcp
        return left_wins

    for winner in _tournament(heads, is_less):
        _, string, payload = heads[winner]
        yield lcp_lengths[winner], string, payload
        head = heads[winner] = next(runs[winner], None)
        lcp_lengths[winner] = head[0] if head else 0


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming that their first ``known`` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def _tournament(heads: list, is_less: Callable[[int, int], bool]) -> Iterator[int]:
    """Repeatedly yield the index of the run with the smallest head.

    The caller must replace that head after each yield, using None once the run is exhausted.
    """
    num_runs = len(heads)
    losers: list[int | None] = [None] * num_runs

    def replay_to_root(run: int) -> int | None:
        node = (run + num_runs) // 2
        while node:
            stored_run = losers[node]
            if stored_run is None:
                # During tree construction, store the first run to reach a node without comparing.
                losers[node] = run
                return None
            if heads[run] is None or (
                heads[stored_run] is not None and is_less(stored_run, run)
            ):
                losers[node], run = run, stored_run
            node //= 2
        return run

    winner = None
    for run in range(num_runs):
        winner = replay_to_root(run)
    while winner is not None and heads[winner] is not None:
        yield winner
        winner = replay_to_root(winner)
