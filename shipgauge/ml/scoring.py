"""Save the merge classifier and score open pull requests with the saved model."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipgauge.ml.classifier import MergeModel, TrainingSet
from shipgauge.ml.features import (
    AUTHOR_FEATURES,
    FEATURES,
    build_author_features,
    compute_count_medians,
    build_model_inputs,
)
from shipgauge.ml.preprocessing import fill_missing
from shipgauge.models.marts import AUTHOR_KEY, author_statistics
from shipgauge.models.staging import read_pull_requests
from shipgauge.models.versions import get_latest_versions
from shipgauge.operators.joins import salted_join
from shipgauge.operators.latest import get_latest_rows
from shipgauge.runtime import checkpoint_to_parquet, create_small_df
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse

MODEL_TABLE = "merge_model"
AUTHORS_TABLE = "merge_model_authors"
RUN_LOG = "run_log"

_RUN_SCORES_SCHEMA = """
    run_name string, repo string, pr_number bigint, train_size bigint, author_total_prs bigint,
    merge_probability double, prediction bigint, experiment_id string"""


class Scorer(NamedTuple):
    """A saved model and the author features it was trained on."""

    model: MergeModel
    authors: DataFrame

    @classmethod
    def load(
        cls,
        warehouse: Warehouse,
        model_table: str = MODEL_TABLE,
        authors_table: str = AUTHORS_TABLE,
    ) -> "Scorer":
        """Load the tables written by ``save_model``, or those referenced by a run log entry."""
        model = MergeModel.from_frame(warehouse.table(model_table).read())
        return cls(model, warehouse.table(authors_table).read())

    def features(self, pull_requests: DataFrame) -> DataFrame:
        """Return imputed, unscaled features for pull requests with author and count columns."""
        return fill_missing(
            self._with_authors(pull_requests), FEATURES, self.model.fills
        )

    def score(self, pull_requests: DataFrame) -> DataFrame:
        """Score rows with author and count columns. Unseen authors' features default to 0."""
        return self.model.score(self._with_authors(pull_requests))

    def _with_authors(self, pull_requests: DataFrame) -> DataFrame:
        return salted_join(pull_requests, self.authors, AUTHOR_KEY).fillna(
            0, list(AUTHOR_FEATURES)
        )


def save_model(
    model: MergeModel, pull_requests: DataFrame, warehouse: Warehouse
) -> None:
    """Save a model and the author features of the staged pull requests it was trained on."""
    warehouse.table(AUTHORS_TABLE).replace(
        build_author_features(author_statistics(pull_requests))
    )
    warehouse.table(MODEL_TABLE).replace(model.to_frame(warehouse.spark))


def train_and_save(pull_requests: DataFrame, warehouse: Warehouse) -> None:
    """Fit the baseline classifier on all examples and save it."""
    medians = compute_count_medians(pull_requests)
    inputs = checkpoint_to_parquet(
        build_model_inputs(pull_requests, medians).select("label", *FEATURES)
    )
    save_model(
        TrainingSet.of(inputs, FEATURES, medians).fit(), pull_requests, warehouse
    )


def load_or_train_scorer(data_dir: str, warehouse: Warehouse) -> Scorer:
    """Load the saved model, first training one on ``data_dir`` if none exists."""
    if not warehouse.table(MODEL_TABLE).exists():
        train_and_save(read_pull_requests(warehouse.spark, data_dir), warehouse)
    return Scorer.load(warehouse)


def is_scorable() -> Column:
    """Return a predicate for pull request versions that are open and have an author."""
    return (col("state") == "open") & col("author_login").isNotNull()


def read_open_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each pull request's latest version, keeping those that are open and have an author."""
    updates = read_table(spark, data_dir, "pull_updates")
    latest = get_latest_versions(
        updates, "pr_number", "state", "author_login", *PULL_REQUEST_COUNTS
    )
    return latest.filter(is_scorable())


def merge_model_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the merge classifier on all examples, save it, and return the saved weights.

    Weights are per standard deviation of a feature. They are only meaningful if the training data
    contains both classes; otherwise the result is empty.
    """
    warehouse = Warehouse(spark, out_dir)
    train_and_save(read_pull_requests(spark, data_dir), warehouse)
    model_df = warehouse.table(MODEL_TABLE).read()
    terms = model_df.select("term", "feature_mean", "feature_scale", "weight")
    return terms if MergeModel.from_frame(model_df).saw_both_classes else terms.limit(0)


def score_open_pull_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score open pull requests with the saved classifier and write their merge probabilities."""
    warehouse = Warehouse(spark, out_dir)
    predictions = load_or_train_scorer(data_dir, warehouse).score(
        read_open_pull_requests(spark, data_dir)
    )
    scores = predictions.select(
        "repo",
        "pr_number",
        "author_login",
        "author_total_prs",
        "merge_probability",
        "prediction",
    )
    return warehouse.store("open_pull_request_scores", scores)


def score_from_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score open pull requests with the latest logged model per run name, without retraining.

    Scores are tagged with their experiment ID and written to ``logged_model_scores``.
    """
    warehouse = Warehouse(spark, out_dir)
    scores = create_small_df(spark, [], _RUN_SCORES_SCHEMA)
    run_log = warehouse.table(RUN_LOG)
    if run_log.exists():
        pull_requests = checkpoint_to_parquet(read_open_pull_requests(spark, data_dir))
        for run in get_latest_rows(
            run_log.read(), ["run_name"], ["experiment_no"]
        ).collect():
            predictions = Scorer.load(
                warehouse, run.model_table, run.authors_table
            ).score(pull_requests)
            tags = {
                name: lit(run[name])
                for name in ("run_name", "train_size", "experiment_id")
            }
            scores = scores.union(predictions.withColumns(tags).select(*scores.columns))
    return warehouse.store("logged_model_scores", scores)
