"""Remove all copies of long repeated strings, found as maximal repeats in enhanced suffix arrays.

This follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). One stack-based pass over the longest common prefix (LCP) array traverses the LCP interval
tree. An interval represents all occurrences of a string that cannot be extended to the right. It is
a maximal repeat if the bytes preceding those occurrences are not all the same.

The full corpus suffix array is never materialized: ``find_matches`` partitions the suffixes so that
any two with a long common prefix end up in the same bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nullif, struct, xxhash64
from xxhash import xxh3_64_intdigest

from shipgauge.llm.documents import KEY, MISSING_ID, saved, unwrap_rows
from shipgauge.llm.segments import (
    BYTES,
    MAX_BUCKET_SEGMENTS,
    Match,
    Segment,
    SegmentSearch,
    decode_covered_spans,
    find_matches,
    with_spans,
)
from shipgauge.llm.spans import SPANS_TYPE, common_prefix_length, merged, remove_spans
from shipgauge.llm.tasks import apply_text_udf
from shipgauge.operators.joins import salted_join


class Suffix(NamedTuple):
    """The ``text`` of a bucket's ``segment``, starting at ``offset``."""

    text: bytes
    segment: int
    offset: int


class Interval(NamedTuple):
    """An LCP interval: the suffixes in ``[first, stop)`` share a prefix of ``length`` bytes."""

    length: int
    first: int
    stop: int


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove repeats, adding ``removed`` (the merged byte ranges they cover) and ``kept_bytes``.

    A repeat is a string of at least ``min_bytes`` that occurs at two positions, even if they
    overlap or are in the same document. Every occurrence is removed, including the first, and
    duplicate rows count as copies of each other. A removal may split a multi-byte character, so the
    output is binary. A null text yields empty bytes. ``max_bucket_segments`` only affects how the
    work is partitioned.
    """
    matcher = partial(_covered_spans, min_bytes=min_bytes)
    matches = find_matches(
        docs, SegmentSearch(BYTES, min_bytes, matcher, max_bucket_segments)
    )

    def remove_matches(text: bytes, packed_spans: list[int] | None) -> tuple:
        spans = decode_covered_spans(packed_spans)
        return spans, remove_spans(text, spans)

    result = apply_text_udf(
        remove_matches, f"removed {SPANS_TYPE}, kept_bytes binary", col("spans")
    )
    return unwrap_rows(with_spans(docs, matches, min_bytes), result)


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return ``repeat_id``, ``length``, ``doc_id`` and ``start`` for every repeat occurrence.

    Each bucket yields repeats that are maximal within its segments. Repeats that overlap and always
    co-occur are merged, so a duplicated passage of any length forms one group. If part of it has
    additional copies, that part forms its own group, which overlaps the groups on both sides.
    Duplicate rows are listed once.
    """
    matcher = partial(_find_repeat_occurrences, min_bytes=min_bytes)
    search = SegmentSearch(
        BYTES, min_bytes, matcher, max_bucket_segments, labelled=True
    )
    matches = saved(find_matches(docs, search).distinct())
    merged_repeats = salted_join(
        matches.drop("length"), saved(_merge_repeat_chains(matches)), ["label"], "inner"
    )
    doc_id = nullif("doc", lit(MISSING_ID)).alias("doc_id")
    return merged_repeats.select(
        col("label").alias("repeat_id"), "length", doc_id, "start"
    )


def build_suffix_array(bucket: list[Segment], min_bytes: int) -> list[Suffix]:
    """Return the sorted suffixes that can start a maximal repeat, twice for duplicated segments.

    Identical windows start at the same distance before the anchor. A repeat can therefore only
    start where two segments, read backwards from the anchor, diverge or end. Other suffixes are
    omitted.
    """
    indexed_segments = [
        (index, segment)
        for index, segment in enumerate(bucket)
        for _ in range(min(segment.copies, 2))
    ]
    reversed_prefixes = sorted(
        segment.text[: segment.lead][::-1] for _, segment in indexed_segments
    )
    distances = {
        common_prefix_length(left, right) for left, right in pairwise(reversed_prefixes)
    }
    return sorted(
        Suffix(text[anchor_offset - distance :], index, anchor_offset - distance)
        for index, (text, anchor_offset, _) in indexed_segments
        for distance in distances
        if 0 <= anchor_offset - distance <= len(text) - min_bytes
    )


def find_maximal_repeats(
    bucket: list[Segment], suffixes: list[Suffix], min_bytes: int
) -> Iterator[Interval]:
    """Yield the left-diverse LCP intervals of at least ``min_bytes``, children before parents."""
    lcp_array = [
        common_prefix_length(left.text, right.text)
        for left, right in pairwise(suffixes)
    ]
    # Each open interval is (LCP length, first suffix index, byte preceding all its suffixes).
    # The byte is None if the preceding bytes differ or a suffix is at the start of its segment.
    stack: list[tuple[int, int, int | None]] = [(0, 0, None)]
    for index, (suffix, lcp) in enumerate(zip(suffixes, [*lcp_array, 0])):
        left_byte = (
            bucket[suffix.segment].text[suffix.offset - 1] if suffix.offset else None
        )
        first = index
        while stack[-1][0] > lcp:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else None
            if left_byte is None and length >= min_bytes:
                yield Interval(length, first, index + 1)
        if stack[-1][0] == lcp:
            _, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else None
        stack.append((lcp, first, left_byte))


def _merge_repeat_chains(matches: DataFrame) -> DataFrame:
    """Return the first ``label`` and total ``length`` per chain of repeats that always co-occur."""
    first_occurrences = matches.groupBy("label").agg(
        F.min(struct(*KEY, "start")).alias("first")
    )
    position_hash = xxhash64(*KEY, col("start") - col("first.start")).cast(
        "decimal(20)"
    )
    repeats = (
        salted_join(matches, saved(first_occurrences), ["label"], "inner")
        .groupBy("label", "first", "length")
        .agg(F.sum(position_hash).alias("places"))
        .selectExpr("label", "places", "first.*", "first.start + length AS stop")
    )
    window_spec = Window.partitionBy("places", *KEY).orderBy("start", "label")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("breaks", col("start") > previous_max_stop)
        .withColumn("chain", count_if("breaks").over(window_spec))
        .groupBy("places", *KEY, "chain")
        .agg(
            expr("min_by(label, start) AS label"),
            expr("max(stop) - min(start) AS length"),
        )
        .select("label", "length")
    )


def _find_repeat_occurrences(bucket: list[Segment], min_bytes: int) -> Iterator[Match]:
    suffixes = build_suffix_array(bucket, min_bytes)
    for length, first, stop in find_maximal_repeats(bucket, suffixes, min_bytes):
        repeat_id = xxh3_64_intdigest(suffixes[first].text[:length]) - 2**63
        for suffix in dict.fromkeys(suffixes[first:stop]):
            yield Match(suffix.segment, suffix.offset, length, repeat_id)


def _covered_spans(bucket: list[Segment], min_bytes: int) -> Iterator[Match]:
    """Yield the union of ``_find_repeat_occurrences``, which stays small at any nesting depth."""
    suffixes = build_suffix_array(bucket, min_bytes)
    max_lengths = np.zeros(len(suffixes), np.int64)
    for length, first, stop in reversed(
        list(find_maximal_repeats(bucket, suffixes, min_bytes))
    ):
        max_lengths[first:stop] = length
    spans_by_segment = [[] for _ in bucket]
    for (_, segment_index, offset), length in zip(suffixes, max_lengths.tolist()):
        if length:
            spans_by_segment[segment_index].append((offset, offset + length))
    for segment_index, spans in enumerate(spans_by_segment):
        yield from (
            Match(segment_index, start, end - start) for start, end in merged(spans)
        )
