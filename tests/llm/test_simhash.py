"""Test the SimHash multi-index search against an all-pairs fingerprint comparison."""

import random

import pytest

from shipgauge.llm.queries import simhash_near_dedup
from shipgauge.llm.simhash import drop_near_duplicates, fingerprint, find_hamming_edges
from shipgauge.runtime import create_small_df
from tests.comparison import normalized_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_stored_rows,
)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a tie of four"], ids=range(len(EDGE_CASE_TEXTS) + 1)
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint((text or "").encode(), 3) % 2**64 == brute_force.simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"la " * 140_000 + b"an end", 3) == fingerprint(b"LA la la", 3)


@pytest.mark.parametrize(
    ("distance", "bucket"), [(3, 2048), (3, 3), (1, 2048), (4, 2048)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, as_on_a_cluster, distance, bucket
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(150):
        bits = rng.sample(
            rng.choice([range(64), range(8), range(28, 36)]), rng.randint(1, 5)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    signed_values = {value - 2**64 * (value >= 2**63) for value in values}
    fingerprints_df = create_small_df(spark, zip(signed_values), "fingerprint long")
    labels = {value: value for value in signed_values}
    for edge in normalized_rows(
        find_hamming_edges(fingerprints_df, distance, bucket).distinct()
    ):
        min_label, max_label = sorted(labels[vertex] for vertex in edge)
        labels = {
            value: min_label if label == max_label else label
            for value, label in labels.items()
        }
    assert labels == brute_force.hamming_components(
        {value: value for value in signed_values}, distance
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_prose(random.Random(1), 3000)
    docs = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, ""),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(
        create_docs_df(spark, [*docs, (9, "something else")])
    )
    assert normalized_rows(deduped_df.select("doc_id")) == [(3,), (7,), (9,)]


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_stored_rows(sample_dir, "documents")
    }
    components = brute_force.hamming_components(fingerprints, 3)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert normalized_rows(simhash_near_dedup(spark, sample_dir)) == expected
