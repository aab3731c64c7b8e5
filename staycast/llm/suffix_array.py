"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
LEFT_DIVERSE = -1


def find_maximal_repeats(
    suffixes: Sequence[bytes], prev_bytes: Sequence[int], min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (length, suffix indices) for each maximal common prefix of at least `min_length`.

    Sorted suffixes with a common prefix form an LCP interval, and these intervals nest as a tree,
    traversed bottom-up in one pass with a stack. Every interval is right-maximal. It is also
    left-maximal if its suffixes are left-diverse according to `prev_bytes`.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcps = (
        _common_prefix_length(suffixes[a], suffixes[b])
        for a, b in itertools.pairwise(suffix_array)
    )
    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (suffix_index, next_lcp) in enumerate(
        zip(suffix_array, itertools.chain(lcps, [0]))
    ):
        start, prev_byte = rank, prev_bytes[suffix_index]
        while next_lcp <= stack[-1][0] and len(stack) > 1:
            length, start, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if length > next_lcp and length >= min_length and prev_byte == LEFT_DIVERSE:
                yield length, suffix_array[start : rank + 1]
        stack.append((next_lcp, start, prev_byte))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
