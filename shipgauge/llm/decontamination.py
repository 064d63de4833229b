"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton.

The automaton holds every word n-gram of every benchmark item. Words are encoded as three-character
codes, which halves its size and lets a match offset be converted directly to a word index.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import product, repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shipgauge.llm.documents import (
    KEY,
    with_document_key,
    saved,
    unwrap_rows,
    join_findings,
    wrap_rows,
)
from shipgauge.llm.spans import SPANS_TYPE, Span, merged
from shipgauge.llm.tasks import map_rows, apply_text_udf, broadcast_per_worker

# Maximum bytes of n-grams per automaton. The automaton uses about eight times as much memory.
MAX_AUTOMATON_BYTES = 32 * 1024**2
_WINDOW_OVERHEAD_BYTES = 24

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_CODE_LENGTH = 3
_UNKNOWN_WORD = " " * _CODE_LENGTH

_HITS_SCHEMA = "spans array<array<long>>, item_ids array<string>"
_REPORT_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>, contaminated boolean"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns; pass a question and its answer as two rows
    with the same ID. Matching ignores ASCII case and ASCII punctuation. A word is a hit if it is
    part of a sequence matching ``window_words`` consecutive words of an item, or an entire shorter
    item. ``hits`` holds the spans of these words as code point offsets into the original text, and
    ``item_ids`` is a sorted array of strings. A document is contaminated if it has at least one
    hit and at least ``max_percent`` percent of its words are hits.

    Items without words match nothing. Items with a null ID produce hits but are omitted from
    ``item_ids``. The corpus is scanned once, without a shuffle. If the benchmark's n-grams exceed
    ``max_automaton_bytes``, they are partitioned across several automata, which gives the same
    result at the cost of one scan each.
    """
    return unwrap_rows(
        *_build_contamination_reports(
            docs, benchmark, window_words, max_percent, max_automaton_bytes
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags and return the rest unchanged."""
    wrapped_docs, report = _build_contamination_reports(
        docs, benchmark, window_words, max_percent, max_automaton_bytes
    )
    return wrapped_docs.filter(~report["contaminated"]).select("row.*")


def normalize_words(text: bytes) -> list[bytes]:
    """Split text into words and lowercase ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class WindowMatcher:
    """An Aho-Corasick matcher built from (space-separated n-gram, item ID) pairs."""

    def __init__(self, ngrams: list[tuple[bytes, str | None]]):
        items_by_ngram = defaultdict(set)
        for ngram, item_id in ngrams:
            items_by_ngram[ngram].add(item_id)
        self._codes = _word_codes(
            {word for ngram in items_by_ngram for word in ngram.split()}
        )
        self._automaton = ahocorasick.Automaton()
        interned: dict[tuple, tuple] = {}
        for ngram, item_ids in items_by_ngram.items():
            words = ngram.split()
            value = len(words), frozenset(item_ids - {None})
            self._automaton.add_word(
                self._spelled(words), interned.setdefault(value, value)
            )
        self._automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[Span], list[str]]:
        """Return the merged word spans of all matching n-grams, and their sorted item IDs."""
        matches = (
            list(self._automaton.iter(self._spelled(words))) if self._codes else []
        )
        match_ends = (
            (end_offset // _CODE_LENGTH + 1, length)
            for end_offset, (length, _) in matches
        )
        item_ids = set().union(*{ids for _, (_, ids) in matches})
        return merged((end - length, end) for end, length in match_ends), sorted(
            item_ids
        )

    def _spelled(self, words: list[bytes]) -> str:
        return "".join(map(self._codes.get, words, repeat(_UNKNOWN_WORD)))


def _build_contamination_reports(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_percent: int,
    max_automaton_bytes: int,
) -> tuple[DataFrame, Column]:
    """Return the wrapped documents and a column expression for their contamination reports."""
    *earlier_partitions, last_partition = _partition_benchmark(
        benchmark, window_words, max_automaton_bytes
    )
    if earlier_partitions:
        wrapped_docs = join_findings(
            docs, _find_partition_hits(docs, earlier_partitions)
        )
    else:
        wrapped_docs = wrap_rows(docs).withColumn(
            "earlier", lit(None).cast(f"struct<{_HITS_SCHEMA}>")
        )
    get_matcher = _broadcast_matcher(last_partition)

    def build_report(text: bytes, earlier_hits: dict | None) -> tuple:
        words = normalize_words(text)
        spans, item_ids = get_matcher().scan(words)
        if earlier_hits:
            spans = merged([*spans, *map(tuple, earlier_hits["spans"])])
            item_ids = sorted({*item_ids, *earlier_hits["item_ids"]})
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit > 0 and 100 * n_hit >= max_percent * len(words)
        return (
            len(words),
            n_hit,
            _to_original_offsets(text, spans),
            item_ids,
            contaminated,
        )

    return wrapped_docs, apply_text_udf(build_report, _REPORT_SCHEMA, col("earlier"))


def _word_codes(words: set[bytes]) -> dict[bytes, str]:
    """Assign a fixed-length code to each word.

    Each position in a code uses a separate alphabet, so matches align with word boundaries.
    """
    base = int(len(words) ** (1 / _CODE_LENGTH)) + 1
    alphabet_starts = range(ord("!"), ord("!") + _CODE_LENGTH * base, base)
    alphabets = [
        list(map(chr, range(start, start + base))) for start in alphabet_starts
    ]
    return dict(zip(words, map("".join, product(*alphabets))))


def _to_original_offsets(text: bytes, spans: list[Span]) -> list[Span]:
    if not spans:
        return []
    word_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    return [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans]


def _partition_benchmark(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct (n-gram, item ID) pairs, up to about ``max_bytes`` each."""

    def generate_ngrams(items: Iterator[tuple]) -> Iterator[tuple]:
        for text, item_ids in items:
            words = normalize_words(text)
            for start in range(max(len(words) - window_words + 1, 1) if words else 0):
                yield b" ".join(words[start : start + window_words]), *item_ids

    items = wrap_rows(benchmark).selectExpr(
        "binary(text)", "array(string(row.item_id)) AS item_ids"
    )
    ngrams = saved(
        map_rows(items, generate_ngrams, "words binary, item_id string").distinct()
    )
    row_bytes = F.length("words") + coalesce(octet_length("item_id"), lit(0))
    total_bytes = ngrams.agg(F.sum(row_bytes + _WINDOW_OVERHEAD_BYTES)).first()[0] or 1
    num_partitions = math.ceil(total_bytes / max_bytes)
    partition_id = pmod(xxhash64("words", "item_id"), lit(num_partitions))
    return [ngrams.filter(partition_id == i) for i in range(num_partitions)]


def _broadcast_matcher(partition: DataFrame):
    ngrams = [(bytes(words), item_id) for words, item_id in partition.collect()]
    return broadcast_per_worker(partition.sparkSession, WindowMatcher, ngrams)


def _find_partition_hits(docs: DataFrame, partitions: list[DataFrame]) -> DataFrame:
    """Collect each document's matching word spans and item IDs into an ``earlier`` struct.

    Documents with no hits in any of the benchmark ``partitions`` are omitted.
    """

    def find_hits(partition: DataFrame) -> DataFrame:
        get_matcher = _broadcast_matcher(partition)
        hits = apply_text_udf(
            lambda text: get_matcher().scan(normalize_words(text)), _HITS_SCHEMA
        )
        return saved(
            with_document_key(docs)
            .select(*KEY, inline(array(hits)))
            .filter("size(spans) > 0")
        )

    def collect_flattened(name: str) -> Column:
        return flatten(collect_set(name)).alias(name)

    earlier_hits = struct(
        collect_flattened("spans"), collect_flattened("item_ids")
    ).alias("earlier")
    return (
        reduce(DataFrame.union, map(find_hits, partitions))
        .groupBy(*KEY)
        .agg(earlier_hits)
    )
