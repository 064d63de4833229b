"""Utilities for spans: half-open ranges of positions within a text."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if not result or start > result[-1][1]:
            result.append((start, end))
        elif end > result[-1][1]:
            result[-1] = (result[-1][0], end)
    return result


def remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove byte spans from the text. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8
