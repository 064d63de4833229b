"""The daily pipeline: ingest, build models, run schema tests, validate and train.

Each task reads the output of upstream tasks. A failed task is retried once; if it fails again,
downstream tasks are skipped. Daily scheduling is left to an external orchestrator.

Completed tasks are checkpointed under the run ID, and writes to the raw tables, marts and run log
are idempotent per run ID, so restarting an interrupted run with the same ID resumes it.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from time import sleep
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shipgauge.ingest.snapshot import load_feeds
from shipgauge.ml.experiments import run_experiments
from shipgauge.ml.features import count_examples_by_label, materialize_examples
from shipgauge.models.build import publish_models
from shipgauge.models.staging import StagedTables, read_staged
from shipgauge.operators.totals import union_by_name
from shipgauge.quality.gate import get_blocking_failures, run_schema_tests
from shipgauge.quality.validation import DEFAULT_THRESHOLDS, Thresholds, run_validation
from shipgauge.runtime import new_run_id, create_small_df
from shipgauge.sources.files import Location
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TASKS = (
    "ingest_snapshot",
    "build_models",
    "schema_tests",
    "validation_run",
    "merge_model_experiments",
)
MAX_ATTEMPTS = 2
# A stratified split needs a training and a test example of each class.
MIN_CLASS_SIZE = 2

_REPORT_SCHEMA = (
    "step_no bigint, task string, status string, attempts bigint, result_count bigint"
)


class TaskFailedError(RuntimeError):
    """Raised when a task completes with a result that must stop the pipeline."""

    def __init__(self, reason: str, result_count: int):
        super().__init__(reason)
        self.result_count = result_count


class TaskOutcome(NamedTuple):
    """The result of a task, with status 'success', 'failed' or 'skipped'."""

    status: str
    attempts: int
    result_count: int | None


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run. Each entry in ``TASKS`` names a method that returns a result count."""

    data_dir: str
    warehouse: Warehouse
    run_id: str
    start_at: str = TASKS[0]
    retry_delay: float = 0.0
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def run(self) -> DataFrame:
        """Run the tasks starting at ``start_at`` and return one row per task, even on failure."""
        log.info("starting run %s in %s", self.run_id, self.warehouse.root)
        start_index = TASKS.index(self.start_at)
        rows, upstream_ok = [], True
        for step_no, task in enumerate(TASKS[start_index:], start=start_index + 1):
            outcome = (
                self._finish(task) if upstream_ok else TaskOutcome("skipped", 0, None)
            )
            upstream_ok = outcome.status == "success"
            log.info("%s: %s", task, outcome)
            rows.append((step_no, task, *outcome))
        return create_small_df(self.warehouse.spark, rows, _REPORT_SCHEMA)

    def ingest_snapshot(self) -> int:
        """Overwrite the three raw tables and return their total row count."""
        tables = load_feeds(self.data_dir, self.warehouse, batch=self.run_id)
        return _row_count(tables.values())

    def build_models(self) -> int:
        """Publish the staging views, write both marts and return the marts' total row count."""
        _, marts = publish_models(self._staged, self.warehouse, self.run_id)
        return _row_count(marts)

    def schema_tests(self) -> int:
        """Run the schema tests and return the number that passed; raise on blocking failures."""
        results = run_schema_tests(self._staged, self.warehouse).collect()
        passed_count = sum(result.status == "pass" for result in results)
        if failed := get_blocking_failures(results):
            raise TaskFailedError(
                f"failed schema tests: {', '.join(failed)}", passed_count
            )
        return passed_count

    def validation_run(self) -> int:
        """Run the validation checks and return the number that passed."""
        tracked = read_table(self.warehouse.spark, self.data_dir, "tracked_repos")
        results = run_validation(self._staged, tracked, self.warehouse, self.thresholds)
        return results.filter("passed").count()

    def merge_model_experiments(self) -> int:
        """Train and log the merge classifiers, and return the number of runs logged."""
        pull_requests = materialize_examples(self._staged.stg_pull_requests)
        class_sizes = count_examples_by_label(pull_requests)
        log.info("examples by label: %s", class_sizes)
        if min(class_sizes.values()) < MIN_CLASS_SIZE:
            raise TaskFailedError("a class has too few examples to train on", 0)
        developers = self.warehouse.table("developer_metrics").read()
        return run_experiments(
            pull_requests, developers, self.warehouse, self.run_id
        ).count()

    @cached_property
    def _staged(self) -> StagedTables:
        """Tables staged from this run's ingestion, or from ``data_dir`` if ingestion is skipped."""
        raw_dir = self.warehouse.root if self.start_at == TASKS[0] else self.data_dir
        return read_staged(self.warehouse.spark, raw_dir)

    def _finish(self, task: str) -> TaskOutcome:
        """Return the task's checkpointed outcome for this run, or run the task if there is none."""
        path = self.warehouse.path(f"runs/{quote(self.run_id, safe='')}/{task}")
        checkpoint_dir = Location(self.warehouse.spark, path)
        # The outcome is encoded in an empty marker file's name, so it cannot be partially written.
        if markers := checkpoint_dir.names():
            return TaskOutcome("success", *map(int, markers[0].split("-")))
        outcome = self._attempt(task)
        if outcome.status == "success":
            (checkpoint_dir / f"{outcome.attempts}-{outcome.result_count}").create()
        return outcome

    def _attempt(self, task: str) -> TaskOutcome:
        result_count = None
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                sleep(self.retry_delay)
            try:
                return TaskOutcome("success", attempt, getattr(self, task)())
            except TaskFailedError as exc:
                log.error("attempt %d of %s: %s", attempt, task, exc)
                result_count = exc.result_count
            except Exception:
                log.exception("attempt %d of %s broke off", attempt, task)
        return TaskOutcome("failed", MAX_ATTEMPTS, result_count)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: str | None = None,
    retry_delay: float = 0.0,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the daily pipeline from landed pages to trained models, and report each task's status.

    Pass the ``run_id`` of an interrupted run to resume it. ``retry_delay`` is in seconds.
    """
    warehouse = Warehouse(spark, out_dir)
    pipeline = DailyRun(
        data_dir, warehouse, run_id or new_run_id(), TASKS[0], retry_delay, thresholds
    )
    return pipeline.run().drop("attempts")


def refresh_from_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_at: str = "build_models",
    run_id: str | None = None,
    retry_delay: float = 0.0,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the daily pipeline starting at ``start_at``, using the raw tables in ``data_dir``."""
    warehouse = Warehouse(spark, out_dir)
    pipeline = DailyRun(
        data_dir, warehouse, run_id or new_run_id(), start_at, retry_delay, thresholds
    )
    return pipeline.run()


def _row_count(tables: Iterable[DataFrame]) -> int:
    return union_by_name(*(table.select("repo") for table in tables)).count()
