"""Quality gate: nine schema tests that determine whether downstream tasks may use staged tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import bool_and, broadcast, col, lit, when

from shipgauge.models.staging import StagedTables, read_staged
from shipgauge.operators.totals import union_by_name
from shipgauge.quality import checks
from shipgauge.runtime import create_small_df
from shipgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SchemaTest(NamedTuple):
    """A 'not_null' or 'unique' test. Failures with severity 'error' block downstream tasks."""

    column_name: str
    test_name: str = "not_null"
    severity: str = "error"

    def check(self, df: DataFrame) -> checks.Check:
        """Build the check that implements this test for a table."""
        if self.test_name == "unique":
            return checks.no_duplicates(df, self.column_name)
        return checks.not_null(self.column_name)


SCHEMA_TESTS = {
    "stg_commits": [
        SchemaTest("sha"),
        SchemaTest("sha", "unique"),
        SchemaTest("repo"),
        SchemaTest("committed_at"),
    ],
    "stg_pull_requests": [
        SchemaTest("pr_number"),
        SchemaTest("repo"),
        # Cycle time is null for every unmerged pull request.
        SchemaTest("cycle_time_hours", severity="warn"),
    ],
    "stg_issues": [SchemaTest("issue_number"), SchemaTest("repo")],
}


class SchemaTestError(RuntimeError):
    """Raised when a schema test with severity 'error' fails."""


def run_schema_tests(staged: StagedTables, warehouse: Warehouse) -> DataFrame:
    """Run all schema tests, log the results and write them to ``schema_test_results``."""
    outcomes = union_by_name(
        *(
            _run_table_tests(name, getattr(staged, name), tests)
            for name, tests in SCHEMA_TESTS.items()
        )
    )
    gate_open = bool_and(col("status") != "fail").over(Window.partitionBy())
    results = warehouse.store(
        "schema_test_results", outcomes.withColumn("gate_open", gate_open)
    )
    for row in results.collect():
        level = logging.INFO if row.status == "pass" else logging.WARNING
        log.log(
            level,
            "%s %s (%d failures)",
            row.status.upper(),
            _format_test_title(row),
            row.failures,
        )
    return results


def get_blocking_failures(results: Sequence[Row]) -> list[str]:
    """Return the titles of failed tests that block downstream tasks, excluding warnings."""
    return [_format_test_title(result) for result in results if result.status == "fail"]


def schema_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enforce: bool = False,
) -> DataFrame:
    """Run the nine schema tests; ``gate_open`` indicates whether downstream tasks may run.

    With ``enforce``, a blocking failure raises ``SchemaTestError`` after the results are written.
    """
    results = run_schema_tests(read_staged(spark, data_dir), Warehouse(spark, out_dir))
    if enforce and (failed := get_blocking_failures(results.collect())):
        raise SchemaTestError(f"failed schema tests: {', '.join(failed)}")
    return results


def _run_table_tests(
    table_name: str, df: DataFrame, tests: Sequence[SchemaTest]
) -> DataFrame:
    results = checks.evaluate_checks(df, [test.check(df) for test in tests])
    test_metadata = create_small_df(
        df.sparkSession,
        [(number, *test) for number, test in enumerate(tests, start=1)],
        "check_no bigint, column_name string, test_name string, severity string",
    )
    status = when(col("passed"), "pass").when(col("severity") == "warn", "warn")
    return results.join(broadcast(test_metadata), "check_no").select(
        lit(table_name).alias("table_name"),
        *SchemaTest._fields,
        col("observed").cast("long").alias("failures"),
        status.otherwise("fail").alias("status"),
    )


def _format_test_title(result: Row) -> str:
    return f"{result.test_name} on {result.table_name}.{result.column_name}"
