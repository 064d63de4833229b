"""Test the pass and fail conditions of each type of data quality check."""

import logging

import pytest

from shipgauge.quality import checks
from shipgauge.quality.gate import SchemaTestError, schema_tests
from shipgauge.quality.quarantine import read_clean_rows, quarantine_bad_rows
from shipgauge.quality.validation import Thresholds, validation_run
from shipgauge.runtime import create_small_df
from shipgauge.sources.schemas import RAW_KEYS
from shipgauge.sources.tables import read_table
from tests.comparison import assert_same_rows, normalized_rows
from tests.rows import commit, issue, pull_request, tracked


def test_each_check_type_passes_and_fails_as_expected(spark):
    df = create_small_df(
        spark,
        [
            (1, 5, "a", True),
            (2, 5, "b", True),
            (3, 5, "c", True),
            (4, -1, "d", True),
            (0, None, None, False),
        ],
        "good int, bad int, sparse string, flag boolean",
    )
    cases = [
        (checks.not_null("good"), 0, True),
        (checks.not_null("bad"), 1, False),
        (checks.not_null_where("bad", "flag"), 0, True),
        (checks.unique_and_not_null("good"), 0, True),
        (checks.unique_and_not_null("sparse"), 1, False),
        (checks.unique_and_not_null("bad"), 3, False),
        (checks.no_duplicates(df, "sparse"), 0, True),
        (checks.no_duplicates(df, "bad"), 1, False),
        (checks.accepted_values("sparse", "abcd"), 1, False),
        (checks.referential_integrity(df, "good", df), 0, True),
        (checks.referential_integrity(df, "bad", df.filter("bad < 0")), 4, False),
        (checks.not_negative("good"), 0, True),
        (checks.not_negative("bad"), 1, False),
        (checks.min_completeness("bad", 0.8), 0.8, True),
        (checks.min_completeness("bad", 0.81), 0.8, False),
        (checks.row_count(5, 5), 5, True),
        (checks.row_count(6), 5, False),
        (checks.row_count(1, 4), 5, False),
    ]
    results = checks.evaluate_checks(df, [check for check, *_ in cases]).collect()
    assert [(row.observed, row.passed) for row in results] == [
        case[1:] for case in cases
    ]


def test_quality_gate_allows_warnings_and_raises_on_errors(spark, data):
    data_dir = data(raw_commits=[commit("s1")], raw_pull_requests=[pull_request(1)])
    results_df = schema_tests(spark, data_dir, enforce=True)
    assert set(normalized_rows(results_df.select("status", "gate_open"))) == {
        ("pass", True),
        ("warn", True),
    }
    data(raw_commits=[commit("s1", repo="a/fork")])
    with pytest.raises(SchemaTestError, match="unique on stg_commits.sha"):
        schema_tests(spark, data_dir, enforce=True)


def test_validation_logs_every_result_and_applies_thresholds(spark, data, caplog):
    data_dir = data(
        raw_commits=[commit("s1")],
        raw_pull_requests=[pull_request(1, merged_at="unknown")],
        raw_issues=[issue(1)],
        tracked_repos=tracked(),
    )
    lenient_thresholds = Thresholds(min_commits=1, min_pull_requests=1, min_issues=1)
    with caplog.at_level(logging.INFO, "shipgauge"):
        totals_df = validation_run(spark, data_dir, thresholds=lenient_thresholds)
    assert normalized_rows(totals_df.filter("suite = 'total'")) == [
        ("total", 3, 22, 21, 1)
    ]
    assert (
        sorted(message[:4] for message in caplog.messages) == ["FAIL"] + ["PASS"] * 21
    )


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward_dir, warehouse
):
    report_df = quarantine_bad_rows(spark, awkward_dir, warehouse.root)
    counts = dict(report_df.groupBy("table_name").count().collect())
    for name in RAW_KEYS:
        raw_df = read_table(spark, awkward_dir, name)
        quarantined_df = (
            warehouse.table(f"screened_{name}").read().filter("verdict = 'quarantined'")
        )
        assert quarantined_df.count() == counts[name]
        assert_same_rows(
            read_clean_rows(warehouse, name).union(
                quarantined_df.select(*raw_df.columns)
            ),
            raw_df,
        )
