"""Test models against a brute-force reference solver, and forecasts against holdout data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shipgauge.ml import experiments, features, forecasts, newton, scoring
from shipgauge.ml.drift import feature_drift
from shipgauge.ml.forecasts import cycle_time_forecast, issue_resolution_forecast
from shipgauge.ml.per_repo import fit_per_repo, per_repo_merge_models
from shipgauge.ml.preprocessing import Scaling
from shipgauge.ml.segments import contributor_segments
from shipgauge.models.activity import ACTIVITY_COUNTS
from shipgauge.models.marts import author_statistics
from shipgauge.models.staging import read_pull_requests
from shipgauge.operators.sampling import allocate_holdout_quotas
from shipgauge.plans.scoring import score_with_logged_models
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS
from shipgauge.streaming.pull_requests import stream_merge_scoring
from tests.brute_force import fit_logistic_regression, roc_auc
from tests.comparison import assert_same_rows, run_reference_sql, normalized_rows
from tests.rows import commit, issue, pull_request, make_response, tracked, update

FEATURES = list(features.FEATURES)
COUNTS = list(PULL_REQUEST_COUNTS)
APPROX_TOLERANCE = {"abs": 2e-3}
MERGED_AT = "2024-01-02T00:00:00Z"


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def load_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def get_train_test_split(spark, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pull_requests_df = read_pull_requests(spark, data_dir)
    authors_df = features.build_author_features(author_statistics(pull_requests_df))
    training, test_df = experiments.train_test_split(pull_requests_df, authors_df)
    return training.rows.toPandas(), test_df.toPandas()


def test_features_use_interpolated_median_and_population_stddev(spark, data, warehouse):
    rows = [pull_request(n, additions=n, commits=3) for n in (1, 2, 3, 10)]
    scaled_df = features.scaled_features(
        spark, data(raw_pull_requests=rows), warehouse.root
    )
    assert set(normalized_rows(scaled_df.select("commits", "deletions"))) == {
        (0.0, 0.0)
    }
    scaling = Scaling.from_frame(warehouse.table("feature_scaling").read())
    assert scaling.means["additions"] == 4
    assert scaling.scales["additions"] == pytest.approx(12.5**0.5)
    imputed_df = features.imputed_features(
        spark, data(raw_pull_requests=[pull_request(11)])
    )
    assert imputed_df.where("pr_number = 11").first().additions == 2.5


def test_stratified_split_has_exact_class_sizes(spark, any_dir):
    split_df = features.stratified_split(spark, any_dir)
    examples = run_reference_sql(any_dir, "imputed_features").select(
        features.EXAMPLE_COLUMNS
    )
    assert_same_rows(split_df.drop("subset"), examples)
    test_counts = dict(
        split_df.where("subset = 'test'").groupBy("label").count().collect()
    )
    assert sum(test_counts.values()) == math.ceil(examples.num_rows / 5)
    assert test_counts == allocate_holdout_quotas(
        Counter(examples["label"].to_pylist()), 0.2
    )


def test_approx_medians_are_within_rank_tolerance(spark, any_dir):
    features_pdf = load_pandas_table(any_dir, "merge_features")
    rows = features.approx_feature_medians(spark, any_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        values = features_pdf[row.feature].dropna()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(features_pdf) - len(values),
        )
        if values.empty:
            assert row[3:] == (None, None, None)
        else:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert (values < row.median_value).mean() <= 0.501
            assert (values <= row.median_value).mean() >= 0.499


def test_saved_weights_and_open_pull_request_scores_match_reference(
    spark, filled_dir, out_dir
):
    features_pdf = load_pandas_table(filled_dir, "imputed_features")
    reference = fit_logistic_regression(features_pdf[FEATURES], features_pdf.label)
    coefficients_df = scoring.merge_model_coefficients(spark, filled_dir, out_dir)
    terms = coefficients_df.toPandas().set_index("term")
    assert list(terms.weight[["intercept", *FEATURES]]) == pytest.approx(
        reference.coefficients, **APPROX_TOLERANCE
    )
    assert list(terms.feature_mean[FEATURES]) == pytest.approx(reference.means)
    assert list(terms.feature_scale[FEATURES]) == pytest.approx(reference.scales)

    training = load_pandas_table(filled_dir, "merge_features")
    authors = training[
        ["repo", "author_login", *features.AUTHOR_FEATURES]
    ].drop_duplicates()
    updates = load_pandas_table(filled_dir, "typed_pull_updates").query(
        "state == 'open'"
    )
    updates = updates.dropna(subset=["pr_number", "author_login"]).merge(
        authors, how="left"
    )
    updates[FEATURES] = updates[FEATURES].fillna(training[COUNTS].median()).fillna(0)
    updates["merge_probability"] = reference.probabilities(updates[FEATURES])
    for job, expected, sort_keys in (
        (
            scoring.score_open_pull_requests,
            updates.query("recency == 1"),
            ["repo", "pr_number"],
        ),
        (stream_merge_scoring, updates.drop_duplicates("update_id"), ["update_id"]),
    ):
        scores = job(spark, filled_dir, out_dir).toPandas().sort_values(sort_keys)
        for column in ("pr_number", "author_total_prs", "merge_probability"):
            expected_values = list(expected.sort_values(sort_keys)[column])
            assert list(scores[column]) == pytest.approx(
                expected_values, **APPROX_TOLERANCE
            )


def test_constant_feature_has_zero_weight_and_single_class_has_no_coefficients(
    spark, data
):
    data_dir = data(
        raw_pull_requests=[pull_request(n, commits=3, additions=n) for n in range(4)]
    )
    assert scoring.merge_model_coefficients(spark, data_dir).isEmpty()
    data(
        raw_pull_requests=[pull_request(9, commits=3, additions=9, merged_at=MERGED_AT)]
    )
    terms = {
        row.term: row[1:]
        for row in scoring.merge_model_coefficients(spark, data_dir).collect()
    }
    assert terms["commits"] == (3.0, 1.0, 0.0)
    assert terms["additions"][2] > 0


def test_predictions_match_reference_on_same_split(spark, filled_dir):
    train, test = get_train_test_split(spark, filled_dir)
    test["merge_probability"] = fit_logistic_regression(
        train[FEATURES], train.label
    ).probabilities(test[FEATURES])
    columns = [*features.EXAMPLE_COLUMNS, "merge_probability"]
    predictions = sorted(experiments.merge_predictions(spark, filled_dir).collect())
    for row, expected in zip(
        predictions, sorted(test[columns].values.tolist()), strict=True
    ):
        assert list(row[:4]) == pytest.approx(expected, **APPROX_TOLERANCE)
        assert row.prediction == (row.merge_probability > 0.5)
    holdout_df = features.stratified_split(spark, filled_dir).where("subset = 'test'")
    assert [row[:3] for row in predictions] == normalized_rows(
        holdout_df.drop("subset")
    )


def test_cross_validation_saves_model_with_best_regularization(
    spark, tiny_dir, warehouse
):
    features_pdf = load_pandas_table(tiny_dir, "imputed_features")
    results = experiments.merge_model_cross_validation(
        spark, tiny_dir, warehouse.root
    ).toPandas()
    assert len(results) == 15
    for row in results.itertuples():
        train, test = (
            features_pdf[(features_pdf.pr_number % 5 == row.fold) == is_test]
            for is_test in (False, True)
        )
        probabilities = fit_logistic_regression(
            train[FEATURES], train.label, row.c
        ).probabilities(test[FEATURES])
        assert (row.train_size, row.test_size) == (len(train), len(test))
        assert row.roc_auc == pytest.approx(
            roc_auc(test.label, probabilities), **APPROX_TOLERANCE
        )
    best_c = results.groupby("c").roc_auc.mean().idxmax()
    assert list(results.is_best) == list(results.c == best_c)
    weights = list(scoring.Scorer.load(warehouse).model.weights.values())
    reference = fit_logistic_regression(
        features_pdf[FEATURES], features_pdf.label, best_c
    )
    assert weights == pytest.approx(reference.coefficients[1:], **APPROX_TOLERANCE)


def assert_optimal_per_repo(models, features_pdf: pd.DataFrame) -> None:
    examples_by_repo = {
        repo: repo_pdf
        for repo, repo_pdf in features_pdf.groupby("repo")
        if 5 <= repo_pdf.label.sum() <= len(repo_pdf) - 5
    }
    models = models.collect()
    assert sorted(model.repo for model in models) == sorted(examples_by_repo)
    for model in models:
        repo_pdf = examples_by_repo[model.repo]
        reference = fit_logistic_regression(repo_pdf[FEATURES], repo_pdf.label)
        assert (model.examples, model.merged_examples) == (
            len(repo_pdf),
            repo_pdf.label.sum(),
        )
        assert [model.intercept, *model.weights] == pytest.approx(
            reference.coefficients, abs=1e-4
        )
        assert model.objective == pytest.approx(reference.objective)


def test_per_repo_models_match_reference(spark, any_dir):
    models_df = per_repo_merge_models(spark, any_dir)
    assert_optimal_per_repo(models_df, load_pandas_table(any_dir, "imputed_features"))


def test_per_repo_models_match_reference_above_task_row_limit(spark, sample_dir):
    features_table = run_reference_sql(sample_dir, "imputed_features")
    models_df = fit_per_repo(spark.createDataFrame(features_table), rows_per_task=40)
    assert_optimal_per_repo(models_df, features_table.to_pandas())


def test_cycle_time_forecast_beats_training_mean_baseline(spark, sample_dir):
    raw = load_pandas_table(sample_dir, "typed_pull_requests").query(
        "pr_number.notna() and known_hours >= 0"
    )
    train_mean = np.log1p(raw.query("extracted_at < '2025-01-01'").known_hours).mean()
    scored = cycle_time_forecast(spark, sample_dir).toPandas()
    actual = np.log1p(scored.cycle_time_hours)
    predicted = np.log1p(scored.predicted_hours)
    assert len(scored) == (raw.extracted_at >= "2025-01-01").sum()
    assert np.linalg.norm(actual - predicted) < 0.85 * np.linalg.norm(
        actual - train_mean
    )


def test_resolution_forecast_ranks_issues_resolved_within_48h_higher(spark, sample_dir):
    scored = issue_resolution_forecast(spark, sample_dir).toPandas()
    assert roc_auc(scored.resolved_within_48h, scored.probability) > 0.75


@pytest.mark.parametrize("training_hours", [[], [5.0, 5.0], [1.0, 9.0, 70.0, 200.0]])
def test_forecasts_handle_small_training_sets_without_target_leakage(
    spark, data, training_hours
):
    def make_rows(row_factory, hours_column: str) -> list[dict]:
        test_fields = {"extracted_at": "2025-02-01", "repo": "new/repo"}
        train_rows = [
            row_factory(n, additions=n, **{hours_column: h})
            for n, h in enumerate(training_hours)
        ]
        return train_rows + [
            row_factory(7, author_login="fast", **{hours_column: 0.0}, **test_fields),
            row_factory(8, author_login=None, **{hours_column: 9000.0}, **test_fields),
        ]

    data_dir = data(
        raw_pull_requests=make_rows(pull_request, "cycle_time_hours"),
        raw_issues=make_rows(issue, "resolution_hours"),
    )
    for job, upper_bound in (
        (cycle_time_forecast, 200),
        (issue_resolution_forecast, 1),
    ):
        fast_prediction, slow_prediction = (
            row[-1] for row in job(spark, data_dir).collect()
        )
        assert 0 <= fast_prediction == slow_prediction <= upper_bound


def test_segments_are_compact_and_converged(spark, filled_dir):
    segments_df = contributor_segments(spark, filled_dir)
    contributors = run_reference_sql(filled_dir, "contributor_directory").select(
        ["author_login", *ACTIVITY_COUNTS]
    )
    assert_same_rows(segments_df.drop("segment"), contributors)
    segments_pdf = segments_df.toPandas()
    points = np.log1p(segments_pdf[ACTIVITY_COUNTS])
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean()) ** 2).sum().sum() / 2
    )


@pytest.mark.parametrize("commits_each", [[1, 1], [1] * 50 + [2, 3, 400]])
def test_up_to_four_distinct_points_get_separate_segments(spark, data, commits_each):
    logins = [
        f"u{user_id}"
        for user_id, count in enumerate(commits_each)
        for _ in range(count)
    ]
    data_dir = data(raw_commits=[commit("s", author_login=login) for login in logins])
    segments_df = contributor_segments(spark, data_dir).select(
        "segment", "total_commits"
    )
    assert normalized_rows(segments_df.distinct()) == list(
        enumerate(sorted(set(commits_each)))
    )


def test_fit_raises_on_non_convergence(spark, awkward_dir, tiny_dir, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    monkeypatch.setattr(forecasts, "MAX_ITERATIONS", 1)
    features_df = spark.createDataFrame(
        run_reference_sql(awkward_dir, "imputed_features")
    )
    for rows_per_task in (1, 10**6):
        with pytest.raises(Exception, match="did not converge"):
            fit_per_repo(features_df, rows_per_task=rows_per_task).collect()
    with pytest.raises(ArithmeticError):
        issue_resolution_forecast(spark, tiny_dir)


def test_scoring_uses_latest_logged_models_and_older_models_stay_loadable(
    spark, data, warehouse
):
    def collect_scores(scores_df) -> set[tuple]:
        assert scores_df.count() == 6
        return set(
            normalized_rows(scores_df.drop("run_name", "repo", "merge_probability"))
        )

    outcomes = [
        {"merged_at": MERGED_AT, "additions": 1},
        {"merged_at": None, "additions": 99},
    ]
    unseen_author = {"author": {"login": "bob"}}
    data_dir = data(
        raw_pull_requests=[pull_request(n, **outcomes[n % 2]) for n in range(10)],
        pull_updates=[
            update(1, 1, "2025-01-01", additions=1),
            update(2, 2, "2025-01-01", additions=99, **unseen_author),
        ],
        tracked_repos=tracked(),
    )
    assert scoring.score_from_run_log(spark, data_dir, warehouse.root).isEmpty()
    assert collect_scores(
        score_with_logged_models(spark, data_dir, warehouse.root)
    ) == {
        (1, 8, 10, 1),
        (2, 8, 0, 0),
    }

    # The fetched data reverses the relationship: only the large pull requests are merged.
    fetched_prs = [
        {
            "number": n,
            "user": {"login": "ann"},
            **outcomes[n % 2],
            "additions": 99 - n % 2 * 98,
        }
        for n in range(20)
    ]
    data(api_pages=[make_response(1, "pulls", 1, fetched_prs)])
    assert collect_scores(
        score_with_logged_models(spark, data_dir, warehouse.root)
    ) == {
        (1, 16, 20, 0),
        (2, 16, 0, 1),
    }
    oldest_run = warehouse.table("run_log").read().orderBy("experiment_no").first()
    scorer = scoring.Scorer.load(
        warehouse, oldest_run.model_table, oldest_run.authors_table
    )
    assert (
        scorer.model.weights["additions"] < 0
        and scorer.authors.first().author_total_prs == 10
    )


def test_drift_is_not_flagged_at_exact_threshold(spark, data, out_dir):
    rows = [
        pull_request(n, additions=n, merged_at=MERGED_AT if n % 2 else None)
        for n in range(1, 6)
    ]
    sizes = [2, None, 4, 5, 6]
    updates = [
        update(n, n, "2025-01-01", additions=size) for n, size in enumerate(sizes)
    ]
    data_dir = data(raw_pull_requests=rows, pull_updates=updates)
    for threshold, drifted in ((0.2, False), (0.19, True)):
        report = feature_drift(spark, data_dir, out_dir, threshold=threshold).collect()
        metrics = {row.feature: row[1:] for row in report}
        assert metrics["additions"] == pytest.approx(
            (5, 5, 3, 4, 0.5**0.5, 0.2, drifted, drifted)
        )
        assert metrics["commits"] == (5, 5, 0, 0, 0, 0, False, drifted)
