"""Train, compare and log merge classifiers."""

import logging
from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, lit, pmod, struct

from shipgauge.functions.columns import lookup_by_key
from shipgauge.ml.classifier import DEFAULT_C, DEFAULT_MAX_ITER, TrainingSet
from shipgauge.ml.evaluation import METRICS, RATIOS, evaluate_scores, with_class_counts
from shipgauge.ml.features import (
    EXAMPLE_COLUMNS,
    FEATURES,
    build_author_features,
    count_examples_by_label,
    compute_count_medians,
    build_model_inputs,
    split_examples,
    materialize_examples,
    with_author_features,
)
from shipgauge.ml.preprocessing import fill_missing
from shipgauge.ml.scoring import RUN_LOG, save_model
from shipgauge.models.marts import author_statistics
from shipgauge.models.staging import read_pull_requests
from shipgauge.runtime import (
    checkpoint,
    map_concurrently,
    new_run_id,
    checkpoint_to_parquet,
    run_concurrently,
    create_small_df,
)
from shipgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunConfig(NamedTuple):
    """Hyperparameters for one run; a smaller ``c`` means stronger regularization."""

    run_name: str
    c: float
    max_iter: int


# Run configurations used by the daily pipeline.
RUN_CONFIGS = (
    RunConfig("baseline", DEFAULT_C, DEFAULT_MAX_ITER),
    RunConfig("high_regularization", 0.1, 200),
    RunConfig("low_regularization", 10.0, 500),
)
NUM_FOLDS = 5
# Limit concurrency because each fit caches its training data.
CONCURRENT_FITS = 3

_SETTINGS_SCHEMA = """
    run_name string, c double, max_iter bigint, train_size bigint, features array<string>,
    model_table string"""


def train_test_split(
    pull_requests: DataFrame, authors: DataFrame
) -> tuple[TrainingSet, DataFrame]:
    """Split the examples deterministically into a training set and a held-out test set."""
    medians, df = run_concurrently(
        authors.sparkSession,
        lambda: compute_count_medians(pull_requests),
        lambda: split_examples(pull_requests),
    )
    split = checkpoint_to_parquet(
        fill_missing(with_author_features(df, authors), FEATURES, medians)
    )
    train_set = TrainingSet.of(split.filter("subset = 'train'"), FEATURES, medians)
    return train_set, split.filter("subset = 'test'")


def run_experiments(
    pull_requests: DataFrame,
    author_stats: DataFrame,
    warehouse: Warehouse,
    experiment_id: str,
    runs: Sequence[RunConfig] = RUN_CONFIGS,
) -> DataFrame:
    """Fit all runs on the same split, save their models, and return their ``run_log`` rows.

    The log retains and numbers earlier experiments, and appends are idempotent per
    ``experiment_id``. It is written last, so every logged model and its author features exist.
    """
    run_log = warehouse.table(RUN_LOG)
    if not run_log.has_batch(experiment_id):
        model_dir = f"models/{quote(experiment_id, safe='')}"
        authors = warehouse.store(
            f"{model_dir}/authors", build_author_features(author_stats)
        )
        train_set, test_df = train_test_split(pull_requests, authors)
        metadata_columns = {
            "authors_table": lit(f"{model_dir}/authors"),
            "experiment_id": lit(experiment_id),
            "experiment_no": lit(run_log.manifest().number + 1),
        }
        entries = _fit_and_evaluate(runs, train_set, test_df, warehouse, model_dir)
        run_log.append(entries.withColumns(metadata_columns), experiment_id)
    return run_log.read().filter(col("experiment_id") == experiment_id)


def cross_validate(
    inputs: DataFrame,
    medians: Mapping[str, float],
    runs: Sequence[RunConfig] = RUN_CONFIGS,
) -> DataFrame:
    """Compute the ROC-AUC for each run's ``c`` on each fold, training on the remaining folds.

    Folds are assigned by pull request number so duplicates never leak between train and test.
    """
    spark = inputs.sparkSession
    df = inputs.withColumn("fold", pmod("pr_number", lit(NUM_FOLDS)))
    fold_sizes = dict(df.groupBy("fold").count().collect())

    def train(train_set: TrainingSet) -> dict[float, Column]:
        return {run.c: train_set.fit(run.c, run.max_iter).probability() for run in runs}

    subsets = TrainingSet.subsets(
        df, FEATURES, medians, [f"fold != {fold}" for fold in fold_sizes]
    )
    by_fold = dict(
        zip(fold_sizes, map_concurrently(spark, train, subsets, CONCURRENT_FITS))
    )
    scores = {
        run.c: lookup_by_key(
            "fold", {fold: models[run.c] for fold, models in by_fold.items()}
        )
        for run in runs
    }
    train_size = (sum(fold_sizes.values()) - col("test_size")).alias("train_size")
    results = _evaluate_scores(df, "c", scores, "fold")
    return results.select("c", "fold", train_size, "test_size", "roc_auc")


def select_best_c(results: Sequence[Row]) -> float:
    """Return the ``c`` with the highest mean ROC-AUC across folds; ties go to the smallest."""

    def mean_auc(c: float) -> float:
        fold_aucs = [
            row.roc_auc for row in results if row.c == c and row.roc_auc is not None
        ]
        return fmean(fold_aucs) if fold_aucs else 0.0

    return max(sorted({row.c for row in results}), key=mean_auc, default=DEFAULT_C)


def merge_model_experiments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate, log and save three merge classifiers that differ in regularization."""
    pull_requests = materialize_examples(read_pull_requests(spark, data_dir))
    log.info("examples by label: %s", count_examples_by_label(pull_requests))
    author_stats = author_statistics(pull_requests)
    entries = run_experiments(
        pull_requests, author_stats, Warehouse(spark, out_dir), new_run_id()
    )
    return entries.select(*RunConfig._fields, "train_size", "test_size", *METRICS)


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out pull requests with the baseline merge classifier."""
    pull_requests = materialize_examples(read_pull_requests(spark, data_dir))
    train_set, test_df = train_test_split(
        pull_requests, build_author_features(author_statistics(pull_requests))
    )
    scored = train_set.fit().score(test_df)
    return scored.select(*EXAMPLE_COLUMNS, "merge_probability", "prediction")


def merge_model_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune regularization by five-fold cross-validation, then refit and save the best model."""
    pull_requests = materialize_examples(read_pull_requests(spark, data_dir))
    medians = compute_count_medians(pull_requests)
    inputs = checkpoint_to_parquet(build_model_inputs(pull_requests, medians))
    results = checkpoint(cross_validate(inputs, medians))
    best_c = select_best_c(results.collect())
    max_iter = max(run.max_iter for run in RUN_CONFIGS)
    model = TrainingSet.of(inputs, FEATURES, medians).fit(best_c, max_iter)
    save_model(model, pull_requests, Warehouse(spark, out_dir))
    return results.withColumn("is_best", col("c") == best_c)


def _fit_and_evaluate(
    runs: Sequence[RunConfig],
    train_set: TrainingSet,
    test_df: DataFrame,
    warehouse: Warehouse,
    model_dir: str,
) -> DataFrame:
    """Fit and save one model per run, and return its settings, test metrics and table name."""
    spark = warehouse.spark
    model_tables = {run: f"{model_dir}/{run.run_name}" for run in runs}

    def train(run: RunConfig) -> tuple[str, Column]:
        model = train_set.fit(run.c, run.max_iter)
        warehouse.table(model_tables[run]).replace(model.to_frame(spark))
        return run.run_name, model.probability()

    metrics = _evaluate_scores(
        test_df, "run_name", dict(map_concurrently(spark, train, runs))
    )
    settings = [
        (*run, train_set.size, list(FEATURES), model_tables[run]) for run in runs
    ]
    entries = create_small_df(spark, settings, _SETTINGS_SCHEMA).join(
        metrics, "run_name", "left"
    )
    return entries.fillna(0, ["test_size", *RATIOS])


def _evaluate_scores(
    df: DataFrame, id_column: str, scores: Mapping[object, Column], *keys: str
) -> DataFrame:
    """Compute ``test_size`` and ``METRICS`` for each named score in one pass over labelled rows."""
    structs = [
        struct(lit(key).alias(id_column), score.alias("score"))
        for key, score in scores.items()
    ]
    scored = with_class_counts(df.select(*keys, "label", inline(array(*structs))))
    test_size = (col("positives") + col("negatives")).alias("test_size")
    return evaluate_scores(scored, [id_column, *keys], "score").select(
        id_column, *keys, test_size, *METRICS
    )
