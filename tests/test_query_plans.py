"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shipgauge.ingest.feeds import commit_feed
from shipgauge.ingest.records import ISSUES
from shipgauge.jobs import all_jobs
from shipgauge.models.build import read_marts
from shipgauge.operators import joins
from shipgauge.reports.rankings import contributor_leaderboard
from shipgauge.runtime import create_small_df
from shipgauge.sources.tables import read_table
from tests.comparison import normalized_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_marts_scan_each_table_once_with_column_pruning(spark, tiny_dir, plan_of):
    for mart_df in read_marts(spark, tiny_dir):
        plan = plan_of(mart_df)
        schemas = re.findall(r"ReadSchema: (.*)", plan)
        assert (
            len(schemas)
            == len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
            == 2
        )
        assert not any("title" in schema for schema in schemas)
        assert "IsNotNull(pr_number)" in plan


def test_limits_apply_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 500, Partial" in plan_of(commit_feed(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan_of(contributor_leaderboard(spark, tiny_dir))


def test_pages_are_parsed_once_with_downstream_filters(spark, tiny_dir, plan_of):
    issues_df = ISSUES.rows(ISSUES.flattened(read_table(spark, tiny_dir, "api_pages")))
    plan = plan_of(issues_df.filter("issue_number > 0"))
    assert (
        plan.count("from_json(StructField(pair,MapType(StringType,ArrayType(StructType")
        == 1
    )
    assert "EqualTo(feed,issues)" in plan


@pytest.fixture
def updated_table(spark, warehouse):
    """Return a factory for a table with two 2-key updates, applied by replace_keys or upsert."""

    def make_df(value: str, *keys):
        return create_small_df(
            spark, [(value, key) for key in keys], "value string, key long"
        )

    def build_table(use_replace_keys: bool):
        table = warehouse.table("values")
        table.replace(make_df("first", None, 1, 2, 3))
        for update_df in (make_df("second", None, 1), make_df("third", 1, 2)):
            if use_replace_keys:
                table.replace_keys(update_df.select("key"), update_df)
            else:
                table.upsert(update_df, ["key"])
        return table

    return build_table


@pytest.mark.parametrize("listed", [False, True])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(4, True), (3, False)])
def test_broadcast_of_updated_keys_depends_on_row_count_not_file_size(
    updated_table, plan_of, monkeypatch, listed, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = updated_table(listed).read()
    assert normalized_rows(df) == [
        ("first", 3),
        ("third", 1),
        ("third", 2),
        ("second", None),
    ]
    assert ("BroadcastExchange" in plan_of(df)) == is_broadcast


def test_only_matching_rows_are_shuffled_when_updated_keys_exceed_broadcast_limit(
    spark, updated_table, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    df = updated_table(use_replace_keys=True).read_matching(
        create_small_df(spark, [(1,), (3,)], "key long")
    )
    assert re.findall(r"(\w+Join) (Left\w+)", plan_of(df)) == [
        ("SortMergeJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]
    assert normalized_rows(df) == [("first", 3), ("third", 1)]


@pytest.fixture
def all_plans_of(spark, tiny_dir, plan_of, monkeypatch):
    """Return a function that runs a job and captures the plans of its result and Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda job_name: "".join(
        [plan_of(all_jobs()[job_name](spark, tiny_dir)), *plans]
    )


@pytest.mark.parametrize("name", ["ingest_issues", "paged_scan", "snapshot_diff"])
def test_pages_are_parsed_once_without_shuffle_or_cache(
    as_on_a_cluster, all_plans_of, name
):
    plans = all_plans_of(name).split("== Physical")
    (parse_plan,) = (plan for plan in plans if "StructField(pair" in plan)
    assert not re.search("Exchange|InMemoryRelation", parse_plan)


def test_ingest_never_shuffles_or_sorts_body_and_training_scans_raw_table_once(
    all_plans_of,
):
    assert not re.search(
        r"\) (Exchange|Sort)\nInput .*body", all_plans_of("ingest_commits")
    )
    assert (
        all_plans_of("merge_model_experiments").count("raw_pull_requests.parquet") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "commit_concentration",
        "cycle_time_by_size",
        "landed_without_merge",
        "open_issues_by_label",
        "snapshot_diff",
        "validate_commits",
        "weekly_open_backlog",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_unbounded_aggregates(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(all_jobs()[name](spark, tiny_dir))
    assert not re.search(
        r"Cartesian|NestedLoop|EvalPython|collect_(list|set)|percentile\(", plan
    )
