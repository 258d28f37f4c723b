"""Banded alignment of two sequences, allowing only insertions and deletions."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

STRIP_WIDTH = 2048


def has_common_subsequence(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    min_length: int,
    strip_width: int = STRIP_WIDTH,
) -> bool:
    """Return whether the longest common subsequence (LCS) has at least ``min_length`` symbols.

    Such an alignment skips a bounded number of symbols, so it stays within a band around the diagonal of the LCS
    table. The band is computed in strips of columns. Each row of a strip is a bit vector whose zero bits mark
    where the LCS length increases (Hyyro's bit-parallel algorithm), and its carry propagates to the next strip.
    """
    max_left_skips = len(left) - min_length
    max_right_skips = len(right) - min_length
    if min(max_left_skips, max_right_skips) < 0:
        return False
    carries, lcs_length = [0] * len(left), 0
    for start in range(0, len(right), strip_width):
        columns = right[start : start + strip_width]
        width, symbol_masks = len(columns), {}
        for position, symbol in enumerate(columns):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
        row_bits = full_mask = (1 << width) - 1
        for row in range(
            max(start - max_right_skips, 0),
            min(start + width + max_left_skips, len(left)),
        ):
            match_bits = row_bits & symbol_masks.get(left[row], 0)
            total = row_bits + match_bits + carries[row]
            carries[row] = total >> width
            row_bits = total & full_mask | row_bits - match_bits
        lcs_length += width - row_bits.bit_count()
        if start + width - lcs_length > max_right_skips:
            return False
    return True
