"""Front coding of sorted suffix runs, and detection of repeated spans in the merged runs."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import zstandard

from duecourse.llm.loser_tree import LcpEntry, common_prefix

#: ``(after, before, doc_id, position)``: the suffix up to the end of its last window, the preceding
#: bytes back to the start of its first window (reversed), its document id and its byte offset.
Suffix = tuple[bytes, bytes, int, int]
#: ``(doc_id, start, end)``: a byte range within a document.
Span = tuple[int, int, int]

_HEADER_FIELDS = 5


def whole_span(suffix: Suffix) -> Span:
    """Return the span that covers all of a suffix's windows."""
    after, before, doc_id, position = suffix
    return doc_id, position - len(before), position + len(after)


def encode_run(suffixes: list[Suffix]) -> bytes:
    """Sort and front-code suffixes, omitting the prefix each shares with its predecessor."""
    header, body, previous = [], [], b""
    for after, before, doc_id, position in sorted(suffixes):
        lcp = common_prefix(previous, after)
        header.append((lcp, len(after) - lcp, len(before), doc_id, position))
        body += after[lcp:], before
        previous = after
    packed_header = np.append(len(header), np.array(header, "<i8").T).astype("<i8")
    return zstandard.compress(b"".join([packed_header.tobytes(), *body]), 1)


def decode_run(run: bytes) -> Iterator[LcpEntry]:
    """Yield a run's suffixes in order, each preceded by its LCP length with the previous one."""
    raw = zstandard.decompress(run)
    num_suffixes = int.from_bytes(raw[:8], "little")
    header = np.frombuffer(raw, "<i8", _HEADER_FIELDS * num_suffixes, 8).reshape(
        _HEADER_FIELDS, num_suffixes
    )
    offset, after = 8 + header.nbytes, b""
    for lcp, tail_length, before_length, doc_id, position in header.T.tolist():
        after = after[:lcp] + raw[offset : offset + tail_length]
        offset += tail_length + before_length
        yield lcp, after, (raw[offset - before_length : offset], doc_id, position)


def repeated_spans(
    sorted_entries: Iterable[LcpEntry], window: int, min_lcp: int
) -> Iterator[Span]:
    """Yield spans where suffixes match on at least ``window`` bytes, forward plus backward.

    Adjacent groups of sorted suffixes are merged small-to-large in order of decreasing longest
    common prefix (LCP), and each group stays sorted by the bytes preceding its suffixes. An
    inserted suffix is compared only with its two new neighbours. No other member matches further
    in either direction, so a block of n suffixes takes O(n log n) comparisons rather than O(n^2).
    """
    stack: list[tuple[int, list]] = []
    for lcp, _, member in chain(sorted_entries, [(0, b"", None)]):
        while len(stack) > 1 and stack[-1][0] >= lcp:
            forward_lcp, right = stack.pop()
            outer_lcp, left = stack.pop()
            small, large = (left, right) if len(left) < len(right) else (right, left)
            for item in small:
                index = bisect(large, item)
                for neighbour in large[max(index - 1, 0) : index + 1]:
                    backward_lcp = common_prefix(item[0], neighbour[0])
                    if backward_lcp + forward_lcp >= window:
                        for _, doc_id, position in (item, neighbour):
                            yield doc_id, position - backward_lcp, position + forward_lcp
                large.insert(index, item)
            stack.append((outer_lcp, large))
        if lcp < min_lcp:
            stack.clear()
        stack.append((lcp, [member]))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans within each document and return them sorted."""
    merged: list[Span] = []
    for doc_id, start, end in sorted(spans):
        if merged and merged[-1][0] == doc_id and start <= merged[-1][2]:
            if end > merged[-1][2]:
                merged[-1] = doc_id, merged[-1][1], end
        else:
            merged.append((doc_id, start, end))
    return merged
