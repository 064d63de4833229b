"""Test automaton-based decontamination against a brute-force n-gram lookup."""

import random

import pytest

from shipgauge.llm.decontamination import drop_contaminated, find_contamination
from shipgauge.llm.queries import benchmark_decontamination
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_overlapping_sequences,
    read_stored_rows,
)


@pytest.mark.parametrize("automaton_bytes", [10**6, 2000])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(4)
    sequences = generate_overlapping_sequences(
        rng, ["a", "A", "ab", "b", "É", "é", "7"], 40, 16
    )
    texts = [rng.choice([" ", ", ", "_", "\n"]).join(words) for words in sequences]
    docs = assign_random_ids([*texts, *EDGE_CASE_TEXTS])
    items = [
        *enumerate(texts[::9]),
        (10, "ab 7 ab"),
        (9, "ab 7 AB"),
        (10, "one"),
        (None, "words"),
    ]
    items += [(11, None), (12, "?!"), items[0]]
    benchmark_df = create_docs_df(spark, items, "item_id")
    result_df = find_contamination(
        create_docs_df(spark, docs), benchmark_df, 5, 5, automaton_bytes
    )
    assert normalized_rows(
        result_df.drop("text", "hits")
    ) == brute_force.measure_contamination(docs, items, 5)


def test_hit_offsets_index_original_text(spark):
    text = "Café 🙂 -- WHAT, is\n2+2? somewhat is 2 2"
    benchmark_df = create_docs_df(spark, [(1, "what is 2 + 2")], "item_id")
    (hit,) = (
        find_contamination(create_docs_df(spark, [(1, text)]), benchmark_df)
        .first()
        .hits
    )
    assert text[hit.start : hit.end] == "WHAT, is\n2+2"


def test_drops_at_five_percent_overlap_and_keeps_all_for_empty_benchmark(spark):
    docs_df = create_docs_df(
        spark, [(1, "secret" + " x" * 19), (2, "secret" + " x" * 20), (3, None)]
    )
    benchmark_df = create_docs_df(spark, [(1, "secret")], "item_id")
    assert normalized_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id")
    ) == [(2,), (3,)]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_query_matches_brute_force(spark, sample_dir):
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = brute_force.measure_contamination(
        read_stored_rows(sample_dir, "documents"), items
    )
    assert normalized_rows(benchmark_decontamination(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            n_matched_words,
            len(item_ids),
            brute_force.digest(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_matched_words, item_ids, contaminated in expected
    ]
