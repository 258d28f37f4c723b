"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment with a lower total_before, so searches can skip the segments in between.
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (start, length, score) for the best segment and, recursively, the best ones to its left and right.

    ``positive_scores`` holds the position of each positive score and the cumulative sums before and after it.
    Segments always start and end on a positive score, so other positions can be skipped.
    """
    segments: list[_Segment] = []
    for position, total_before, total_after in positive_scores:
        start, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].total_before >= total_before:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].total_after >= total_after:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            start, total_before, prev_idx = (
                prev_segment.start,
                prev_segment.total_before,
                prev_segment.lower,
            )
        segments.append(
            _Segment(start, position + 1, total_before, total_after, prev_idx)
        )
    return [
        (start, end - start, total_after - total_before)
        for start, end, total_before, total_after, _ in segments
    ]
