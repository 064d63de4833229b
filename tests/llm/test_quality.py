"""Test that estimates are robust to outliers and that quality is assessed per document group."""

import random

import numpy as np
import pytest

from shipgauge.llm.quality import assess_quality, text_statistics
from shipgauge.llm.queries import quality_rules
from shipgauge.llm.robust import chi_square_quantile, fit_mcd
from shipgauge.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, read_stored_rows


def test_text_statistics_match_brute_force():
    eight_words = "a b c d e f g h "
    for text in [
        *EDGE_CASE_TEXTS,
        eight_words * 2,
        eight_words + "x " + eight_words[:-2],
        "z " * 9,
        "a\n \na\n \na \n",
    ]:
        assert (
            text_statistics((text or "").encode())[:5]
            == brute_force.base_statistics(text)[:5]
        )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.01)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.346, rel=0.01)


def test_mcd_center_and_covariance_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 4000)
    groups = {
        1: np.vstack([inliers, rng.normal([4, -9], 1, (2000, 2))]),
        2: -inliers,
        3: inliers * 0,
    }
    rows = [
        (model_id, x) for model_id, points in groups.items() for x in points.tolist()
    ]
    points_df = create_small_df(spark, rows, "model long, x array<double>").repartition(
        3
    )
    models = {row.model: row for row in fit_mcd(points_df, [0.01, 0.01]).collect()}
    for model_id, center in {1: [1, -2], 2: [-1, 2]}.items():
        whitening = np.reshape(models[model_id].whitening, (2, 2))
        assert models[model_id].center == pytest.approx(center, abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.15
        )
    assert models[3].whitening == pytest.approx([100, 0, 0, 100])


def test_outliers_are_detected_per_source(spark, as_on_a_cluster):
    rng = random.Random(1)

    def generate_table_text() -> str:
        return generate_prose(rng, 80).replace(" ", " | ")

    expected = {
        ("en", "news", True): [
            generate_prose(rng, rng.randrange(30, 300)) for _ in range(60)
        ],
        ("en", "news", False): [
            generate_prose(rng, 90).upper(),
            generate_prose(rng, 19),
            None,
            *[generate_table_text()] * 99,
        ],
        (None, None, True): [generate_table_text() for _ in range(30)],
        ("en", "rare", True): [generate_prose(rng, 20)],
        ("en", "rare", False): [generate_table_text()],
        (None, "rare", True): [generate_table_text()],
    }
    cases = [(text, *group) for group, texts in expected.items() for text in texts]
    schema = "doc_id long, text string, lang string, source string, kept boolean"
    docs_df = create_small_df(
        spark, [(doc_id, *case) for doc_id, case in enumerate(cases)], schema
    )
    result_df = assess_quality(docs_df, min_group_documents=25).select("doc_id", "kept")
    assert sorted(result_df.collect()) == sorted(
        docs_df.select("doc_id", "kept").collect()
    )


def test_query_matches_brute_force_and_quality_labels(spark, sample_dir):
    rows_by_id = {row.doc_id: row for row in quality_rules(spark, sample_dir).collect()}
    docs = read_stored_rows(sample_dir, "documents")
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: brute_force.base_statistics(text) for doc_id, text in docs
    }
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    labeled_predictions = [
        (rows_by_id[doc_id].kept, high_quality)
        for doc_id, high_quality in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert (
        np.mean([kept for kept, high_quality in labeled_predictions if high_quality])
        >= 0.99
    )
    assert (
        np.mean(
            [kept for kept, high_quality in labeled_predictions if not high_quality]
        )
        <= 0.1
    )
