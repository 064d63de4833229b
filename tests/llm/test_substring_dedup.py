"""Test duplicate spans from greedy factorization against a brute-force sliding-window lookup."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipgauge.llm.queries import substring_dedup
from shipgauge.llm.substring_dedup import (
    ReferenceBlock,
    remove_repeated_passages,
    word_suffixes,
)
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_overlapping_sequences,
    read_stored_rows,
)

word_sequences = st.lists(
    st.sampled_from([b"a", b"ab", b"a\x01"]), min_size=1, max_size=25
).map(tuple)


def make_reference_block(*texts: bytes) -> ReferenceBlock:
    block = ReferenceBlock()
    for text in texts:
        block.add(word_suffixes(text))
    return block


def test_finds_duplicate_window_spanning_two_short_factors():
    block = make_reference_block(b"a b c", b"b c d e")
    suffixes = word_suffixes(b"a b c d e f")
    assert list(block.factors(suffixes)) == [(0, 3), (3, 5)]
    assert block.duplicates(suffixes, 4) == [(1, 5)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(word_sequences, max_size=4), word_sequences, st.integers(1, 6))
def test_duplicate_spans_match_brute_force_window_coverage(references, words, size):
    reference_windows = {
        window
        for text in references
        for window in brute_force.sliding_windows(text, size)
    }
    flags = [
        window in reference_windows
        for window in brute_force.sliding_windows(words, size)
    ]
    spans = make_reference_block(*map(b" ".join, references)).duplicates(
        word_suffixes(b" ".join(words)), size
    )
    assert {
        pos for span in spans for pos in range(*span)
    } == brute_force.covered_positions(flags, size)


@pytest.mark.parametrize(("size", "bucket"), [(7, 256), (9, 2)])
def test_dedup_matches_brute_force(spark, as_on_a_cluster, size, bucket):
    rng = random.Random(size)
    sequences = generate_overlapping_sequences(rng, ["a", "A", "ab", "é"], 40, 6 * size)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in sequences]
    docs = assign_random_ids(
        [*texts, "x " * size, "y " * (size + 1), "p q " * size, *EDGE_CASE_TEXTS]
    )
    result_df = remove_repeated_passages(
        create_docs_df(spark, docs), size, max_bucket_segments=bucket
    )
    rows = normalized_rows(result_df.select("doc_id", "n_words", "kept_text"))
    actual = [
        (doc_id, n_words, brute_force.WORD.findall(text))
        for doc_id, n_words, text in rows
    ]
    assert actual == brute_force.dedup_passages(docs, size)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    docs = [(2, " up\ta b\nc  down\n"), (1, "a b c")]
    result_df = remove_repeated_passages(create_docs_df(spark, docs), 3).select(
        "doc_id", "kept_text"
    )
    assert normalized_rows(result_df) == [(1, "a b c"), (2, " up\tdown\n")]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.dedup_passages(read_stored_rows(sample_dir, "documents"), 20)
    assert normalized_rows(substring_dedup(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            brute_force.digest(" ".join(kept_words)),
        )
        for doc_id, n_words, kept_words in expected
    ]
