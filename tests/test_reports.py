"""Test stored report datasets, generated documents and summaries."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from shipgauge.reports import chat
from shipgauge.reports.briefs import (
    CONTRIBUTORS_HEADING,
    LEGEND,
    REPOS_HEADING,
    dashboard_context,
    insight_context,
    repo_briefs,
)
from shipgauge.reports.dashboard import PANEL_METRICS, dashboard_refresh
from shipgauge.reports.rankings import repo_scorecards
from shipgauge.reports.summaries import executive_summaries
from tests.comparison import run_reference_sql, normalized_rows
from tests.rows import issue, pull_request


def merges(repo: str, count: int) -> list[dict]:
    merge_fields = {"merged_at": "2024-01-01T01:30:00Z", "cycle_time_hours": 1.5}
    return [pull_request(number, repo=repo, **merge_fields) for number in range(count)]


def test_scorecard_labels_round_half_to_even(spark, data):
    scorecards_df = repo_scorecards(
        spark, data(raw_pull_requests=merges("a/x/y", 3) + merges("bare", 9))
    )
    assert normalized_rows(
        scorecards_df.select("place", "short_name", "deploys_label", "merged_label")
    ) == [
        (2, "x", "0.2 deploys/wk", "3 PRs merged"),
        (1, None, "0.8 deploys/wk", "9 PRs merged"),
    ]


def test_each_panel_is_stored_with_its_metric(spark, tiny_dir, warehouse):
    entries_df = dashboard_refresh(spark, tiny_dir, warehouse.root)
    row_counts = dict(entries_df.groupBy("panel").count().collect())
    for panel, metric in PANEL_METRICS.items():
        panel_df = warehouse.table(f"dashboard_{panel}").read()
        assert {"place", "repo", metric} <= set(panel_df.columns)
        assert panel_df.count() == row_counts[panel]


def test_document_preserves_line_order_across_part_files(
    spark, sample_dir, out_dir, as_on_a_cluster
):
    rows = sorted(insight_context(spark, sample_dir, out_dir).collect())
    repo_lines = [row.line for row in rows if row.section == "repositories"]
    contributor_lines = [row.line for row in rows if row.section == "contributors"]
    part_files = sorted(Path(out_dir).glob("insight_documents/*/part-*"))
    repo_section, contributor_section, legend = (
        section.splitlines()
        for section in "".join(map(Path.read_text, part_files)).split("\n\n")
    )
    assert len(part_files) > 1
    assert (repo_section[0], repo_section[2:]) == (REPOS_HEADING, repo_lines)
    assert (contributor_section[0], contributor_section[2:]) == (
        CONTRIBUTORS_HEADING,
        contributor_lines,
    )
    assert repo_section[1].startswith("repo | total_prs") and contributor_section[
        1
    ].startswith("author_login | repo")
    assert legend == LEGEND


def test_briefs_list_top_contributors_per_repo_in_rank_order(spark, any_dir):
    logins = {
        repo: []
        for repo in run_reference_sql(any_dir, "repo_health_metrics")[
            "repo"
        ].to_pylist()
    }
    top_contributors = run_reference_sql(any_dir, "top_contributors_per_repo").select(
        ["repo", "place", "author_login"]
    )
    for repo, _, login in normalized_rows(top_contributors):
        logins[repo].append(login)
    rows = sorted(repo_briefs(spark, any_dir).collect())
    assert [row[:3] for row in rows] == sorted(
        (r, len(v), ", ".join(v)) for r, v in logins.items()
    )
    for row in rows:
        assert [line.split(" | ")[0] for line in row.brief.split("\n")[6:]] == logins[
            row.repo
        ]


def test_brief_formats_metrics_to_two_decimals_and_nulls_as_na(spark, data):
    lines = (
        repo_briefs(spark, data(raw_pull_requests=merges("a/x", 6)))
        .first()
        .brief.split("\n")
    )
    assert lines[2] == "a/x | 6 | 6 | 1.50 | 0.00 | 0.50 | 0"
    assert lines[6] == "ann | 6 | 6 | 1.50 | 1.00 | n/a"


def test_summaries_fall_back_to_template_without_model(spark, data):
    rows = [*merges("a/x", 6), pull_request(1, repo="b/y")]
    data_dir = data(
        raw_pull_requests=rows, raw_issues=[issue(9, resolution_hours=50.0)]
    )
    assert normalized_rows(
        executive_summaries(spark, data_dir).select("summary", "written_by")
    ) == [
        (
            "a/x merged 6 of 6 pull requests, 0.50 a week. A merge took 1.5 hours on average. "
            "0 of 1 issues were resolved within 48 hours. Highest merge rates: ann. "
            "Triage new issues sooner.",
            "template",
        ),
        (
            "b/y merged 0 of 1 pull requests, 0.00 a week. "
            "Find out why most pull requests close unmerged.",
            "template",
        ),
    ]


def test_model_is_called_only_for_new_or_unanswered_briefs(spark, data, out_dir):
    def generate_summaries(data_dir: str, response: str, fail_on: str) -> list[tuple]:
        # Stub language model that returns canned responses.
        def stub_model():
            return lambda prompts: [
                None if fail_on in prompt else response for prompt in prompts
            ]

        df = executive_summaries(
            spark, data_dir, out_dir, model=stub_model, model_name="stub"
        )
        return normalized_rows(df.drop("prompt_hash"))

    data_dir = data(
        raw_pull_requests=merges("r/1", 1) + merges("r/2", 1) + merges("r/3", 1)
    )
    first_run = generate_summaries(data_dir, "first", fail_on="r/3")
    assert [row[2] for row in first_run] == ["stub", "stub", "template"]
    assert generate_summaries(
        data(raw_pull_requests=merges("r/2", 1)), "second", fail_on="r/4"
    ) == [
        ("r/1", "first", "stub"),
        ("r/2", "second", "stub"),
        ("r/3", "second", "stub"),
    ]


def test_chat_endpoint_failures_are_isolated_per_prompt(monkeypatch):
    # The URL, API key and responses are fake, and no network requests are made.
    valid_body = json.dumps({"choices": [{"message": {"content": "All is well."}}]})
    responses = {
        "busy at first": [429, valid_body],
        "slow, then cut off": [TimeoutError(), valid_body[:9], valid_body],
        "down": [503, ConnectionResetError(), 503],
        "nonsense": ["{}", '{"choices": []}', "null"],
        "too long": [400],
        "bad key": [401],
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer not-a-key"
        (message,) = json.loads(request.data)["messages"]
        response = responses[message["content"]].pop(0)
        if isinstance(response, str):
            return io.StringIO(response)
        raise (
            HTTPError("", response, "", None, None)
            if isinstance(response, int)
            else response
        )

    monkeypatch.setattr(chat, "urlopen", fake_urlopen)
    monkeypatch.setattr(chat, "sleep", lambda seconds: None)
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    generate = chat.create_chat_model(
        "https://model.invalid/chat", "small", "MODEL_KEY"
    )()
    assert generate(list(responses)[:-1]) == [
        "All is well.",
        "All is well.",
        None,
        None,
        None,
    ]
    with pytest.raises(RuntimeError, match="401"):
        generate(["bad key"])
    assert not any(responses.values())


def test_dashboard_context_orders_by_deploys_and_can_use_stored_marts(
    spark, data, out_dir
):
    rows = [*merges("b/y", 6), pull_request(7, repo="b/y"), pull_request(1, repo="a/x")]
    lines_df = dashboard_context(spark, data(raw_pull_requests=rows), out_dir)
    assert sorted(normalized_rows(lines_df.drop("author_login", "line"))) == [
        ("contributors", 1, "b/y", 6 / 7),
        ("repositories", 1, "b/y", 6 / 7),
        ("repositories", 2, "a/x", 0.0),
    ]
    part_files = sorted(Path(out_dir).glob("dashboard_documents/*/part-*"))
    heading, column_header, *repo_lines = "".join(
        path.read_text() for path in part_files
    ).splitlines()[:4]
    assert heading == REPOS_HEADING and column_header.endswith(
        "total_issues | merge_rate"
    )
    assert repo_lines == [
        "b/y | 7 | 6 | 1.50 | 0.00 | 0.50 | 0 | 0.86",
        "a/x | 1 | 0 | n/a | 0.00 | 0.00 | 0 | 0.00",
    ]
    assert normalized_rows(dashboard_context(spark, out_dir)) == normalized_rows(
        lines_df
    )
