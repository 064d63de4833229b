"""Partition a corpus into bounded-size buckets of segments that may share a window.

Every window of a text has an anchor (minimizer): the k-gram inside it with the smallest hash.
Consecutive windows usually share an anchor, and together they form a segment. Identical windows
have identical anchors, so indexing the segments of one anchor finds the same matches for their
windows as indexing the whole corpus. This allows suffix arrays to be built in many small tasks:

1. Only hashes are shuffled at first, and segments whose anchor occurs once are filtered out.
2. Segments are deduplicated and counted, and text is fetched only for the first occurrence.
3. A bucket with too many distinct segments is split by re-segmenting them with longer k-grams.
   At the last level the k-gram is the window itself, so no bucket remains oversized.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    floor,
    lit,
    shiftleft,
    struct,
)
from xxhash import xxh3_64_intdigest

from shipgauge.llm.documents import KEY, with_document_key, saved, join_findings
from shipgauge.llm.spans import Span, merged
from shipgauge.llm.tasks import map_columns, map_rows
from shipgauge.operators.joins import salted_join, broadcast_or_salted_join

MAX_BUCKET_SEGMENTS = 256

_SLACK_DIVISOR = 20
_POSITION_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A text is a whole document or, in recursive searches, a segment that starts at ``origin``.
_TEXT_KEY = [*KEY, "origin"]
_CONTENT_KEY = ["anchor", "digest"]
_DISTINCT_SEGMENT_COLUMNS = [*_CONTENT_KEY, *KEY, "start", "copies"]
_SEGMENTS_SCHEMA = """
    doc long, variant long, origin int, copies long,
    start int, size int, lead int, anchor long, digest long"""
_MATCHES_SCHEMA = """
    anchor long, digest long, doc long, variant long, start int, copies long,
    offset int, length int, label long, spares_first boolean"""


class Units(NamedTuple):
    """Functions to split a text into units (bytes or words), join them, and encode them as ints."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]


BYTES = Units(bytes, bytes, lambda text: np.frombuffer(text, np.uint8))
WORDS = Units(
    bytes.split,
    b" ".join,
    lambda words: np.fromiter(map(xxh3_64_intdigest, words), np.uint64),
)


class Segment(NamedTuple):
    """A segment's ``text``, anchor offset in units (``lead``) and occurrence count (``copies``)."""

    text: bytes
    lead: int
    copies: int


class Match(NamedTuple):
    """A span matched in every occurrence of a bucket's segment, optionally excluding the first."""

    segment: int
    offset: int
    length: int
    label: int = 0
    spares_first: bool = False


# Receives the distinct segments of one anchor, ordered by first occurrence.
Matcher = Callable[[list[Segment]], Iterable[Match]]


class SegmentSearch(NamedTuple):
    """Settings for finding matches of at least ``window`` units.

    ``spares_first`` excludes first occurrences. Unless the matches are ``labelled``, only their
    coverage matters, so they may be merged.
    """

    units: Units
    window: int
    matcher: Matcher
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS
    spares_first: bool = False
    labelled: bool = False


def find_matches(docs: DataFrame, search: SegmentSearch) -> DataFrame:
    """Return the ``KEY``, ``start``, ``length`` and ``label`` of every match occurrence."""
    if search.window < 1:
        raise ValueError("a window has at least one unit")
    texts = with_document_key(docs).selectExpr(
        *KEY, "0 AS origin", "1L AS copies", "binary(text) AS text"
    )
    matches = _search(search, texts, slack=search.window * 2 // 3)
    return matches.filter("NOT spares_first").select(*KEY, "start", "length", "label")


def iter_segments(
    codes: np.ndarray, window: int, slack: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield start, size, lead, anchor and digest arrays for a text's segments, block by block.

    Each window belongs to exactly one segment. On ties, the leftmost k-gram is the anchor.
    """
    block_size = 2 ** (_POSITION_BITS - 1)
    view = memoryview(codes)
    for block_start in range(0, len(codes) - window + 1, block_size):
        block = codes[block_start : block_start + block_size + window - 1].astype(
            np.uint64
        )
        kgram_hashes = _mix_hashes(
            _sliding_reduce(
                block, window - slack, lambda left, right: _mix_hashes(left) + right
            )
        )
        position_bits = max(_POSITION_BITS, slack.bit_length() + 1)
        sort_keys = kgram_hashes >> position_bits << position_bits | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        min_positions = (
            _sliding_reduce(sort_keys, slack + 1, np.minimum) & (2**position_bits - 1)
        ).view(np.int64)
        change_points = (min_positions[1:] != min_positions[:-1]).nonzero()[0] + 1
        bounds = np.concatenate([[0], change_points, [len(min_positions)]])
        starts = block_start + bounds[:-1]
        ends = block_start + bounds[1:] + window - 1
        anchor_positions = min_positions[bounds[:-1]]
        contents = map(view.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        )
        yield starts, ends - starts, anchor_positions - bounds[:-1], kgram_hashes[
            anchor_positions
        ].view(np.int64), digests


def with_spans(docs: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    """Return keyed documents with packed match ``spans`` or null; see ``decode_covered_spans``."""
    # Matches that start within one window overlap, so a text needs at most one span per window.
    by_window = matches.groupBy(*KEY, floor(col("start") / window))
    spans = by_window.agg(
        expr("min(start) start"), expr("max(start + length) - min(start) length")
    )
    return join_findings(docs, saved(spans.groupBy(*KEY).agg(_collect_packed_spans())))


def decode_covered_spans(spans: list[int] | None) -> list[Span]:
    """Unpack a ``spans`` value from ``with_spans`` into sorted, merged spans."""
    return merged(map(divmod, spans or (), repeat(2**32)))


def _search(search: SegmentSearch, texts: DataFrame, slack: int) -> DataFrame:
    """Find matches using k-grams that are ``slack`` units shorter than the window."""
    segments = saved(_split_into_segments(search, texts, slack))
    if slack:
        segments = _filter_repeated_anchors(segments)
        matches = _search_buckets(
            search, texts, saved(_deduplicate_segments(segments)), slack
        )
    else:
        matches = _match_single_windows(search, _deduplicate_segments(segments))

    matches = saved(
        matches.withColumn("first", struct(*KEY, "start")).drop(*KEY, "start")
    )
    occurrences = salted_join(
        segments.drop("copies"), matches, _CONTENT_KEY, "inner", size_column="copies"
    )
    is_excluded = col("spares_first") & (struct(*KEY, "start") == col("first"))
    start = (col("start") + col("offset")).alias("start")
    return occurrences.select(
        *_TEXT_KEY, start, "length", "label", is_excluded.alias("spares_first")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct segment, with its total ``copies``."""
    first = F.min(struct(*KEY, "start", "origin", "size", "lead")).alias("first")
    distinct_segments = segments.groupBy(*_CONTENT_KEY).agg(
        F.sum("copies").alias("copies"), first
    )
    return distinct_segments.select(*_CONTENT_KEY, "copies", "first.*")


def _search_buckets(
    search: SegmentSearch, texts: DataFrame, distinct_segments: DataFrame, slack: int
) -> DataFrame:
    """Find the matches in each distinct segment, searching oversized buckets recursively."""
    bucket_sizes = distinct_segments.groupBy("anchor").count()
    oversized_buckets = saved(
        bucket_sizes.filter(col("count") > search.max_bucket_segments)
    )
    segment_texts = _with_segment_text(search, texts, distinct_segments)
    if not (num_oversized := oversized_buckets.count()):
        return _match_buckets(search, segment_texts)

    segment_texts = saved(
        broadcast_or_salted_join(
            segment_texts,
            oversized_buckets,
            ["anchor"],
            "left",
            num_oversized,
            size_column="count",
        )
    )
    segments_to_split = saved(
        segment_texts.filter("count IS NOT NULL").withColumnRenamed("start", "origin")
    )
    recursive_matches = _search(
        search,
        segments_to_split.select(*_TEXT_KEY, "copies", "text"),
        slack // _SLACK_DIVISOR,
    )
    recursive_matches = (
        recursive_matches
        if search.labelled
        else _merge_matches_per_text(recursive_matches)
    )
    recursive_matches = broadcast_or_salted_join(
        recursive_matches,
        segments_to_split.select(*_TEXT_KEY, *_CONTENT_KEY, "copies"),
        _TEXT_KEY,
        "inner",
    )
    relative_positions = {
        "offset": col("start") - col("origin"),
        "start": col("origin"),
    }
    direct_matches = _match_buckets(search, segment_texts.filter("count IS NULL"))
    return direct_matches.unionByName(
        recursive_matches.withColumns(relative_positions).drop("origin")
    )


def _merge_matches_per_text(matches: DataFrame) -> DataFrame:
    """Merge a segment's many short matches before the join fans them out to all its copies."""

    def merge_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *group_key, spans in rows:
            yield from (
                (*group_key, start, end - start, 0)
                for start, end in decode_covered_spans(spans.tolist())
            )

    schema_ddl = """
        doc long, variant long, origin int, spares_first boolean,
        start int, length int, label long"""
    return map_rows(
        matches.groupBy(*_TEXT_KEY, "spares_first").agg(_collect_packed_spans()),
        merge_spans,
        schema_ddl,
    )


def _collect_packed_spans() -> Column:
    start = col("start").cast("long")
    return collect_set(shiftleft(start, 32) + start + col("length")).alias("spans")


def _match_single_windows(
    search: SegmentSearch, distinct_segments: DataFrame
) -> DataFrame:
    """Return each duplicated window as a match; single-window buckets need no index."""
    return distinct_segments.filter("copies > 1").select(
        *_DISTINCT_SEGMENT_COLUMNS,
        lit(0).alias("offset"),
        col("size").alias("length"),
        col("digest").alias("label"),
        lit(search.spares_first).alias("spares_first"),
    )


def _split_into_segments(
    search: SegmentSearch, texts: DataFrame, slack: int
) -> DataFrame:
    def split_text(
        doc: int, variant: int, origin: int, copies: int, text: bytes
    ) -> Iterator[tuple]:
        codes = search.units.codes(search.units.split(text))
        for starts, *other_columns in iter_segments(codes, search.window, slack):
            yield doc, variant, origin, copies, origin + starts, *other_columns

    return map_columns(texts, split_text, _SEGMENTS_SCHEMA)


def _with_segment_text(
    search: SegmentSearch, texts: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Add the ``text`` of each distinct segment, taken from its first occurrence."""

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, variant, origin, text, records in rows:
            units = search.units.split(text)
            for start, size, lead, anchor, digest, copies in records.reshape(
                -1, 6
            ).tolist():
                content = search.units.join(
                    units[start - origin : start - origin + size]
                )
                yield anchor, digest, doc, variant, start, content, lead, copies

    record = array("start", "size", "lead", *_CONTENT_KEY, "copies")
    records_by_text = distinct_segments.groupBy(*_TEXT_KEY).agg(
        flatten(collect_list(record)).alias("wanted")
    )
    joined = texts.join(records_by_text.hint("shuffle_hash"), _TEXT_KEY).select(
        *_TEXT_KEY, "text", "wanted"
    )
    schema_ddl = """
        anchor long, digest long, doc long, variant long, start int,
        text binary, lead int, copies long"""
    return map_rows(
        joined, lambda rows: extract_segments(_skip_duplicate_rows(rows)), schema_ddl
    )


def _match_buckets(search: SegmentSearch, segment_texts: DataFrame) -> DataFrame:
    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            bucket = {
                (*key, copies): Segment(text, lead, copies)
                for *key, copies, lead, text in group
            }
            segment_keys = list(bucket)
            for segment_index, *match_fields in search.matcher(list(bucket.values())):
                yield *segment_keys[segment_index], *match_fields

    sorted_segments = segment_texts.repartition("anchor").sortWithinPartitions(
        "anchor", *KEY, col("start") + col("lead")
    )
    return map_rows(
        sorted_segments.select(*_DISTINCT_SEGMENT_COLUMNS, "lead", "text"),
        match_partition,
        _MATCHES_SCHEMA,
    )


def _sliding_reduce(values: np.ndarray, window: int, combine: Callable) -> np.ndarray:
    """Reduce every ``window`` consecutive values, doubling the covered width in each pass."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> 29
    return product


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("count"))
    repeated_anchors = saved(anchor_counts.filter("count > 1"))
    return saved(
        salted_join(
            segments, repeated_anchors, ["anchor"], "left_semi", size_column="count"
        )
    )


def _skip_duplicate_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Deduplicate a partition by text key, so duplicate input rows cannot inflate a bucket."""
    seen = set()
    for row in rows:
        if (key := row[: len(_TEXT_KEY)]) not in seen:
            seen.add(key)
            yield row
