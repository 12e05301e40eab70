"""Find maximal repeats with an enhanced suffix array, for a bucket that fits in a single task.

LCP intervals (ranges of suffixes that share a prefix) form a tree, which is traversed bottom-up in
one pass with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix cannot be
extended to the right. If the bytes before its suffixes differ, it cannot be extended to the left
either: it is a maximal repeat, and the interval lists all of its occurrences.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

# Sentinel for a suffix at the start of its text, or for suffixes whose preceding bytes differ.
_LEFT_DIVERSE = -1


@dataclass(slots=True)
class _LcpInterval:
    length: int
    first: int
    before: int


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix (LCP)."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def left_diverse_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first, end) for each maximal repeat of at least ``min_length`` bytes.

    ``lcp[i]`` is the common prefix length of sorted suffixes i and i + 1, and
    ``preceding_bytes[i]`` is the byte before suffix i.
    """
    stack = [_LcpInterval(0, 0, _LEFT_DIVERSE)]
    for last, (length, preceding) in enumerate(zip([*lcp, 0], preceding_bytes)):
        first = last
        while length <= stack[-1].length:
            parent = stack[-1]
            if parent.before != preceding:
                parent.before = _LEFT_DIVERSE
            if length == parent.length:
                break
            stack.pop()
            first, preceding = parent.first, parent.before
            if preceding == _LEFT_DIVERSE and parent.length >= min_length:
                yield parent.length, first, last + 1
        if length > stack[-1].length:
            stack.append(_LcpInterval(length, first, preceding))


def anchored_repeats(
    strings: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Find maximal repeats whose occurrences start the same distance before their anchors.

    Yields (length, distance, string indices). The suffix array is sparse: two strings can only be
    left-diverse at the distance where they diverge when read backwards from their anchors. It is
    built for one distance at a time, so memory use stays linear in the input size.
    """
    reversed_prefixes = sorted(
        string[:anchor][::-1] for string, anchor in zip(strings, anchors)
    )
    for distance in sorted(
        {common_prefix_length(a, b) for a, b in pairwise(reversed_prefixes)}
    ):
        entries = sorted(
            (string[start:], index, string[start - 1] if start else _LEFT_DIVERSE)
            for index, (string, anchor) in enumerate(zip(strings, anchors))
            if (start := anchor - distance) >= 0
        )
        suffixes, string_indices, preceding_bytes = zip(*entries)
        lcp = [common_prefix_length(a, b) for a, b in pairwise(suffixes)]
        for length, first, end in left_diverse_intervals(
            lcp, preceding_bytes, min_length
        ):
            yield length, distance, list(string_indices[first:end])
