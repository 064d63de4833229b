"""Test suffix array deduplication against a brute-force comparison of all sliding windows."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipgauge.llm.queries import suffix_array_dedup
from shipgauge.llm.segments import BYTES, Segment, iter_segments
from shipgauge.llm.suffix_dedup import (
    Suffix,
    find_maximal_repeats,
    remove_repeats,
    find_repeat_groups,
)
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_overlapping_sequences,
    generate_prose,
    read_stored_rows,
)

small_alphabet_bytes = st.text("ab", max_size=30).map(str.encode)


@settings(deadline=None, database=None)
@given(st.lists(small_alphabet_bytes, max_size=4), st.integers(1, 4))
def test_finds_all_maximal_repeats_and_their_occurrences(texts, min_length):
    substring_index = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                substring_index[text[start:end]].add((text_idx, start))

    def has_distinct_context(occurrences: set, offset: int) -> bool:
        context_bytes = [
            texts[i][pos + offset]
            for i, pos in occurrences
            if 0 <= pos + offset < len(texts[i])
        ]
        return len(context_bytes) < len(occurrences) or len(set(context_bytes)) > 1

    expected = {
        substring: occurrences
        for substring, occurrences in substring_index.items()
        if len(occurrences) > 1
        and has_distinct_context(occurrences, -1)
        and has_distinct_context(occurrences, len(substring))
    }
    suffixes = sorted(
        Suffix(t[pos:], i, pos) for i, t in enumerate(texts) for pos in range(len(t))
    )
    intervals = find_maximal_repeats(
        [Segment(text, 0, 1) for text in texts], suffixes, min_length
    )
    assert expected == {
        suffixes[first].text[:length]: {suffix[1:] for suffix in suffixes[first:stop]}
        for length, first, stop in intervals
    }


@pytest.mark.parametrize(
    ("size", "window", "slack"), [(300, 9, 6), (50, 5, 0), (140_000, 12, 8)]
)
def test_segments_partition_windows_and_equal_windows_share_anchor(size, window, slack):
    text = bytes(random.Random(1).choices(b"ab", k=size))
    window_starts = []
    anchors_by_window = defaultdict(set)
    for block in iter_segments(BYTES.codes(text), window, slack):
        for start, length, anchor_offset, anchor, _ in zip(
            *(column.tolist() for column in block)
        ):
            for pos in range(start, start + length - window + 1):
                window_starts.append(pos)
                anchors_by_window[text[pos : pos + window]].add(
                    (anchor, start + anchor_offset - pos)
                )
    assert window_starts == list(range(size - window + 1))
    assert {len(anchors) for anchors in anchors_by_window.values()} == {1}


@pytest.mark.parametrize(
    ("size", "bucket", "letters"), [(12, 256, "abé"), (36, 2, "abcd")]
)
def test_dedup_matches_brute_force(spark, as_on_a_cluster, size, bucket, letters):
    sequences = generate_overlapping_sequences(
        random.Random(size), list(letters), 30, 6 * size
    )
    boundary_cases = [
        "x" * size,
        "y" * (size + 1),
        "z" * (size - 1),
        "z" * (size - 1),
        "pq" * size,
    ]
    docs = assign_random_ids(
        [*map("".join, sequences), *boundary_cases, *EDGE_CASE_TEXTS]
    )
    result_df = remove_repeats(
        create_docs_df(spark, docs), size, max_bucket_segments=bucket
    )
    rows = normalized_rows(
        result_df.selectExpr("doc_id", "size(removed)", "kept_bytes")
    )
    assert rows == brute_force.dedup_substrings(docs, size)


def test_removes_long_periodic_text_as_single_span(spark):
    row = remove_repeats(
        create_docs_df(spark, [(1, "<" + "a" * 500_000 + ">")])
    ).first()
    assert (row.removed, bytes(row.kept_bytes)) == ([(1, 500_001)], b"<>")


def test_repeat_group_includes_non_adjacent_occurrences(spark):
    docs = [
        (1, "A0123456789B"),
        (2, "CC0123456789D"),
        (3, "0123456789E0123456789"),
        (4, "012345"),
    ]
    groups = normalized_rows(find_repeat_groups(create_docs_df(spark, docs), 10))
    assert [row[1:] for row in groups] == [
        (10, 1, 1),
        (10, 2, 2),
        (10, 3, 0),
        (10, 3, 11),
    ]
    assert len({row[0] for row in groups}) == 1


@pytest.mark.parametrize("bucket", [256, 1])
def test_multi_segment_passage_forms_single_repeat_group(spark, bucket):
    passage_a, passage_b = (generate_prose(random.Random(seed), 150) for seed in (1, 2))
    docs = [
        (1, f"<{passage_a}>{passage_b}"),
        (2, f"[[{passage_a}]{passage_b}"),
        (3, passage_a),
    ]
    groups = normalized_rows(
        find_repeat_groups(create_docs_df(spark, docs), 40, bucket)
    )
    assert {row[1:] for row in groups} == {
        *(
            (len(passage_a), doc_id, start)
            for doc_id, start in ((1, 1), (2, 2), (3, 0))
        ),
        *(
            (len(passage_b), doc_id, len(passage_a) + start)
            for doc_id, start in ((1, 2), (2, 3))
        ),
    }
    assert (len(groups), len({row[0] for row in groups})) == (5, 2)


def test_query_matches_brute_force(spark, tiny_dir):
    docs = read_stored_rows(tiny_dir, "documents")
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert normalized_rows(suffix_array_dedup(spark, tiny_dir)) == [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            n_spans,
            brute_force.digest(kept_bytes),
        )
        for doc_id, n_spans, kept_bytes in brute_force.dedup_substrings(docs, 400)
    ]
