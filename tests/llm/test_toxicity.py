"""Tests for string kernel correctness and toxicity classification of unseen insult variants."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shipgauge.llm import queries, toxicity
from shipgauge.llm.string_kernel import GAP_DECAY, MAX_GAP, Nystroem
from shipgauge.llm.toxicity import score_toxicity, train_toxicity
from shipgauge.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_stored_rows,
)

# Synthetic test data.
INSULTS = ["snurfwit", "quonkhead", "dwerzzle"]
WORDS = ["banana", "bandana", "a", "ab", "naïve", "🙂x🙂", "aaaaaaa"]


def kernel(left_word: str, right_word: str) -> float:
    def extract_features(word: str) -> Counter:
        features, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            if (gap := indices[2] - indices[0] - 2) <= MAX_GAP:
                features[tuple(padded[i] for i in indices)] += GAP_DECAY**gap
        return features

    def dot(first: Counter, second: Counter) -> float:
        return sum(weight * second[trigram] for trigram, weight in first.items())

    left = extract_features(left_word)
    right = extract_features(right_word)
    return dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5


def test_kernel_and_nystroem_approximation_match_brute_force():
    nystroem = Nystroem(WORDS[:4])
    expected = np.array(
        [[kernel(word, landmark) for landmark in WORDS[:4]] for word in WORDS]
    )
    assert nystroem.kernel(WORDS) == pytest.approx(expected, abs=1e-5)
    assert nystroem.embed(WORDS) @ nystroem.embed(WORDS[:4]).T == pytest.approx(
        expected, abs=1e-5
    )
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    margins = nystroem.scorer(weights, 0.25).margins(WORDS)
    assert margins == pytest.approx(nystroem.embed(WORDS) @ weights + 0.25, abs=1e-5)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) if doc_id % 4 == 0 else "" for doc_id in range(400)]
    rows = [
        (
            doc_id,
            f"{generate_prose(rng, 6)} {insult} {generate_prose(rng, 6)}",
            int(insult != ""),
        )
        for doc_id, insult in enumerate(insults)
    ]
    return create_small_df(spark, rows, "doc_id long, text string, toxic int")


def test_detects_obfuscated_insults_and_insults_in_long_text(spark, labelled):
    rng = random.Random(2)
    obfuscated = [
        "SNURFWIT!",
        "snurxfwit",
        "quoonkhead",
        "d.w.e.r.z.z.l.e",
        "s n u r f w i t",
    ]
    toxic = [
        f"{generate_prose(rng, 8)} {insult} {generate_prose(rng, 4)}"
        for insult in obfuscated
    ]
    toxic += [generate_prose(rng, 300) + " dwerzzle. snurfwit. quonkhead"]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 5000),
        "ba" * 500,
        *(generate_prose(rng, 12) for _ in range(50)),
    ]
    docs_df = create_docs_df(spark, list(enumerate(toxic + clean)))
    rows = score_toxicity(docs_df, train_toxicity(labelled, labelled)).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.text for row in rows if row.score >= 0.5} == set(toxic)


@pytest.mark.parametrize("kept", ["false", "toxic = 0", "toxic = 1"])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labelled, kept):
    model = train_toxicity(labelled, labelled.filter(kept))
    (score,) = {row.score for row in score_toxicity(labelled, model).collect()}
    assert (score >= 0.5) == (kept == "toxic = 1")


def test_training_sample_respects_limits_regardless_of_partitioning(
    labelled, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit_model", lambda texts, toxic, landmarks: texts)
    assert len(train_toxicity(labelled, labelled, max_texts_per_label=7)) == 14
    texts = train_toxicity(labelled, labelled, max_bytes_per_label=500)
    assert 800 < sum(map(len, texts)) <= 1000
    assert (
        train_toxicity(labelled.repartition(5), labelled, max_bytes_per_label=500)
        == texts
    )


def test_toxicity_scores_are_accurate_on_held_out_labels(
    spark, sample_dir, monkeypatch
):
    train_ids = []

    def train_spy(docs_df, labels_df):
        train_ids.extend(row.doc_id for row in labels_df.collect())
        return train_toxicity(docs_df, labels_df)

    monkeypatch.setattr(queries, "train_toxicity", train_spy)
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    held_out_ids = {
        doc_id for doc_id in rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {doc_id for doc_id, row in rows.items() if row.held_out}
    assert held_out_ids.isdisjoint(train_ids)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, rows[doc_id].predicted)
        for doc_id, toxic in labels
        if doc_id in held_out_ids
    ]
    assert np.mean([toxic == predicted for toxic, predicted in outcomes]) >= 0.93
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.7
