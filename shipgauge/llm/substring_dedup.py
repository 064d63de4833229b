"""Deduplicate passages with relative Lempel-Ziv parsing, keeping the first occurrence.

A text is factored greedily against an indexed reference (Kuruppu, Puglisi and Zobel, 2010): each
factor is the longest word sequence found in the reference. Long factors are duplicate spans. Greedy
parsing can split a duplicate window in two, so windows that cross a factor boundary are looked up
as well, which makes the result exact.

The reference is all earlier text. ``find_matches`` partitions it into blocks by anchor, and routes
each document segment to the only block that can contain a long factor of it.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipgauge.llm.documents import unwrap_rows
from shipgauge.llm.segments import (
    MAX_BUCKET_SEGMENTS,
    WORDS,
    Match,
    Segment,
    SegmentSearch,
    decode_covered_spans,
    find_matches,
    with_spans,
)
from shipgauge.llm.spans import (
    SPANS_TYPE,
    Span,
    common_prefix_length,
    merged,
    remove_spans,
)
from shipgauge.llm.tasks import apply_text_udf

_WORD = re.compile(rb"\S+")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, max_bucket_segments: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``removed`` (word index ranges) and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a sequence of ``min_words`` words that also starts earlier: in a document with a smaller
    id, or at a lower offset in the same one. Sequences are matched against the original input and
    may overlap. A word's trailing whitespace is removed with it, and all other text is preserved;
    a null text becomes empty. Duplicate rows do not count as earlier occurrences of each other.
    ``max_bucket_segments`` only affects how the work is partitioned.
    """
    matcher = partial(_duplicate_spans, min_words=min_words)
    search = SegmentSearch(
        WORDS, min_words, matcher, max_bucket_segments, spares_first=True
    )
    matches = find_matches(docs, search)

    def remove_matches(text: bytes, packed_spans: list[int] | None) -> tuple:
        spans = decode_covered_spans(packed_spans)
        word_offsets = (
            [*(word.start() for word in _WORD.finditer(text)), len(text)]
            if spans
            else []
        )
        kept_bytes = remove_spans(
            text, [(word_offsets[start], word_offsets[end]) for start, end in spans]
        )
        return len(text.split()), spans, kept_bytes.decode(errors="replace")

    schema_ddl = f"n_words long, removed {SPANS_TYPE}, kept_text string"
    return unwrap_rows(
        with_spans(docs, matches, min_words),
        apply_text_udf(remove_matches, schema_ddl, col("spans")),
    )


def word_suffixes(text: bytes) -> list[bytes]:
    """Return the suffix starting at each word, with a single space after every word."""
    suffixes, remaining = [], text + b" "
    while remaining:
        suffixes.append(remaining)
        remaining = remaining.partition(b" ")[2]
    return suffixes


class ReferenceBlock:
    """Reference texts indexed by their sorted ``word_suffixes``."""

    def __init__(self):
        self._suffixes = [b""]

    def add(self, suffixes: list[bytes]) -> None:
        """Add a text's suffixes to the reference index."""
        for suffix in suffixes:
            insort(self._suffixes, suffix)

    def longest_match(self, suffix: bytes) -> int:
        """Return the length in words of the longest prefix of ``suffix`` found in the reference."""
        index = bisect_left(self._suffixes, suffix)
        prefix_length = max(
            [
                common_prefix_length(suffix, neighbour)
                for neighbour in self._suffixes[index - 1 : index + 1]
            ]
        )
        return suffix.count(b" ", 0, prefix_length)

    def factors(self, suffixes: list[bytes]) -> Iterator[Span]:
        """Yield the factors of a text's greedy parse, skipping words not in the reference."""
        start = 0
        while start < len(suffixes):
            if length := self.longest_match(suffixes[start]):
                yield start, start + length
            start += length or 1

    def duplicates(self, suffixes: list[bytes], min_words: int) -> list[Span]:
        """Return the merged spans covered by reference matches of at least ``min_words`` words."""
        factors = list(self.factors(suffixes))
        spans = list(factors)
        # A match starting in one factor cannot extend past the next, or that one would be longer.
        for (start, boundary), (_, end) in pairwise(factors):
            crossing_starts = range(
                max(start, boundary - min_words) + 1, min(boundary, end - min_words + 1)
            )
            spans.extend(
                (index, index + self.longest_match(suffixes[index]))
                for index in crossing_starts
            )
        return merged((start, end) for start, end in spans if end - start >= min_words)


def _duplicate_spans(bucket: list[Segment], min_words: int) -> Iterator[Match]:
    """Yield duplicate spans by factoring each segment against the preceding segments."""
    reference = ReferenceBlock()
    for index, segment in enumerate(bucket):
        suffixes = word_suffixes(segment.text)
        if index > 0:
            for start, end in reference.duplicates(suffixes, min_words):
                yield Match(index, start, end - start)
        if index < len(bucket) - 1:
            reference.add(suffixes)
        if segment.copies > 1:
            # Once the first occurrence is in the reference, each later one is a single factor.
            yield Match(index, 0, len(suffixes), spares_first=True)
