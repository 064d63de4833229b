"""Render the marts as text context for summaries: one overall document and one per repository."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
)

from shipgauge.functions.text import format_fixed_point
from shipgauge.models.build import Marts, read_marts
from shipgauge.models.marts import merge_rate
from shipgauge.operators.ranking import rank_all
from shipgauge.operators.totals import union_by_name
from shipgauge.reports.rankings import (
    CONTRIBUTOR_METRICS,
    REPO_METRICS,
    TOP_CONTRIBUTORS,
    get_top_contributors,
    get_top_contributors_by_repo,
    rank_repos_by_deploys,
)
from shipgauge.runtime import create_small_df
from shipgauge.sources.warehouse import Warehouse

SEPARATOR = " | "
NULL_PLACEHOLDER = "n/a"
REPOS_HEADING = "## Repository health"
CONTRIBUTORS_HEADING = "## Contributors with the highest merge rates"
LEGEND = [
    "## How to read the columns",
    "avg_pr_cycle_time_hours, avg_cycle_time_hours: mean hours that a merged change waited.",
    "avg_resolution_hours: mean hours that an issue stayed open; 0 without resolved issues.",
    "avg_weekly_deploys: merged pull requests divided by twelve weeks.",
    "merge_rate: merged_prs as a share of total_prs.",
    f"{NULL_PLACEHOLDER}: there was nothing to measure.",
]

_REPO_COLUMNS = ["repo", *REPO_METRICS]
_CONTRIBUTOR_COLUMNS = ["author_login", "repo", *CONTRIBUTOR_METRICS]


def format_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Format columns as a delimited line, with two-decimal doubles and a placeholder for nulls."""
    dtypes = dict(df.dtypes)
    cells = (
        (
            format_fixed_point(name, 2)
            if dtypes[name] == "double"
            else col(name).cast("string")
        )
        for name in columns
    )
    return array_join(array(*cells), SEPARATOR, NULL_PLACEHOLDER)


def build_context_lines(repos: DataFrame, developers: DataFrame) -> DataFrame:
    """Build the data lines for the repositories (ranked by ``place``) and the top contributors."""
    contributors = get_top_contributors(developers, TOP_CONTRIBUTORS)
    sections = (
        df.withColumns({"section": lit(section), "line": format_row(df, columns)})
        for section, df, columns in (
            ("repositories", repos, repos.drop("place").columns),
            ("contributors", contributors, _CONTRIBUTOR_COLUMNS),
        )
    )
    lines = union_by_name(*sections)
    return lines.select(
        "section", "place", "repo", "author_login", "merge_rate", "line"
    )


def build_context_document(lines: DataFrame, repo_columns: Sequence[str]) -> DataFrame:
    """Sort ``build_context_lines`` output, adding headings, column headers and a final legend."""
    section_headers = {
        "repositories": [REPOS_HEADING, SEPARATOR.join(repo_columns)],
        "contributors": [
            "",
            CONTRIBUTORS_HEADING,
            SEPARATOR.join(_CONTRIBUTOR_COLUMNS),
        ],
        "legend": ["", *LEGEND],
    }
    headers_df = create_small_df(
        lines.sparkSession,
        [
            (section, 0, "\n".join(header))
            for section, header in section_headers.items()
        ],
        "section string, place bigint, line string",
    )
    section_order = array_position(lit(list(section_headers)), col("section"))
    return (
        union_by_name(lines, headers_df).orderBy(section_order, "place").select("line")
    )


def build_repo_briefs(marts: Marts) -> DataFrame:
    """Add each repository's top contributor logins and ``brief`` text to the repository mart."""
    contributor_columns = ["author_login", *CONTRIBUTOR_METRICS]
    contributors = get_top_contributors_by_repo(marts.developer_metrics)
    entry = struct(
        "place",
        "author_login",
        format_row(contributors, contributor_columns).alias("line"),
    )
    top_by_repo = contributors.groupBy("repo").agg(
        sort_array(collect_list(entry)).alias("top")
    )
    repos = marts.repo_health_metrics
    brief = concat_ws(
        "\n",
        lit(f"{REPOS_HEADING}\n{SEPARATOR.join(_REPO_COLUMNS)}"),
        format_row(repos, _REPO_COLUMNS),
        lit(f"\n{CONTRIBUTORS_HEADING}\n{SEPARATOR.join(contributor_columns)}"),
        "top.line",
    )
    return repos.join(top_by_repo, "repo", "left").select(
        *repos.columns,
        coalesce(array_size("top"), lit(0)).cast("long").alias("contributors_listed"),
        concat_ws(", ", "top.author_login").alias("top_logins"),
        brief.alias("brief"),
    )


def insight_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the context document for a cross-repository summary and return its data lines.

    The document is written to a new directory under ``insight_documents``. Read its part files in
    filename order.
    """
    warehouse = Warehouse(spark, out_dir)
    marts = read_marts(spark, data_dir)
    repos = marts.repo_health_metrics.select(*_REPO_COLUMNS)
    ranked_repos = rank_all(repos, ["avg_pr_cycle_time_hours", "repo"])
    lines = build_context_lines(ranked_repos, marts.developer_metrics).drop(
        "merge_rate"
    )
    lines = warehouse.store("insight_context", lines)
    build_context_document(lines, repos.columns).write.text(
        warehouse.new_folder("insight_documents")
    )
    return lines


def dashboard_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard summary's context: repositories by deploy frequency, with merge rates.

    Reuses the marts stored in ``data_dir`` if present; otherwise builds and stores them first. The
    document is written to a new directory under ``dashboard_documents``. Read its part files in
    filename order.
    """
    warehouse = Warehouse(spark, out_dir)
    source = Warehouse(spark, data_dir)
    marts = Marts.load(source) or read_marts(spark, data_dir).stored(warehouse)
    repos = marts.repo_health_metrics.select(*_REPO_COLUMNS, merge_rate())
    lines = build_context_lines(rank_repos_by_deploys(repos), marts.developer_metrics)
    lines = warehouse.store("dashboard_context", lines)
    build_context_document(lines, repos.columns).write.text(
        warehouse.new_folder("dashboard_documents")
    )
    return lines


def repo_briefs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one text brief per repository, with its health metrics and top contributors."""
    briefs = build_repo_briefs(read_marts(spark, data_dir))
    briefs = briefs.select("repo", "contributors_listed", "top_logins", "brief")
    return Warehouse(spark, out_dir).store(
        "repo_briefs", briefs.sortWithinPartitions("repo")
    )
