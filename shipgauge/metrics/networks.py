"""Graph metrics: identity resolution, fork families and contributor influence."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    nullif,
    split,
    translate,
    trim,
    when,
)

from shipgauge.functions.text import is_bot
from shipgauge.models.marts import AUTHOR_KEY
from shipgauge.models.staging import read_commits, read_pull_requests
from shipgauge.operators.graphs import connected_components, page_rank
from shipgauge.operators.joins import salted_join, broadcast_or_salted_join
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import checkpoint_to_parquet

NAME_KEY = ["repo", "name_key"]


def link_identities(commits: DataFrame) -> DataFrame:
    """Map each author alias to a canonical ``person_login``, the smallest linked login.

    Two logins are linked when they commit under the same name in one repository. A name used by
    more than two logins in that repository is treated as ambiguous and creates no links.
    """
    aliases = checkpoint_to_parquet(
        commits.groupBy(*AUTHOR_KEY, "author_name")
        .agg(count("*").alias("commit_rows"))
        .withColumn("name_key", _normalize_name("author_name"))
    )
    name_edges = checkpoint_to_parquet(
        aliases.dropna(subset=["author_login", "name_key"])
        .groupBy(*NAME_KEY)
        .agg(
            F.min("author_login").alias("src"),
            F.max("author_login").alias("dst"),
            count_distinct("author_login").alias("logins"),
        )
        .filter("logins <= 2")
    )
    components = connected_components(name_edges.select("src", "dst"))

    login_aliases = aliases.dropna(subset="author_login").withColumn(
        "node", col("author_login")
    )
    anonymous_aliases = aliases.filter(isnull("author_login")).join(
        name_edges.select(*NAME_KEY, col("src").alias("node")), NAME_KEY, "left"
    )
    return broadcast_or_salted_join(
        login_aliases.unionByName(anonymous_aliases), components, ["node"]
    ).select(
        *AUTHOR_KEY,
        "author_name",
        "commit_rows",
        coalesce("component", "node").alias("person_login"),
    )


def find_fork_families(commits: DataFrame) -> DataFrame:
    """Return each repository's fork family and commit counts.

    A family is identified by its smallest repository name. Each SHA links the repositories that
    contain it to ``home``, the one with the smallest name. This yields the same connected
    components as linking all pairs, and counting a SHA only in ``home`` deduplicates it per family.
    """
    shared_sha = when(F.min("repo") < F.max("repo"), col("sha"))
    # One row per shared SHA, plus one row per repository for all the SHAs unique to it.
    home_counts = checkpoint_to_parquet(
        commits.groupBy("sha")
        .agg(
            F.min("repo").alias("home"),
            shared_sha.alias("shared"),
            count("*").alias("size"),
        )
        .groupBy("home", col("shared").alias("sha"))
        .agg(count("*").alias("home_commits"), F.sum("size").alias("size"))
    )
    shared_commits = home_counts.dropna(subset="sha").drop("home_commits")
    repo_edges = checkpoint_to_parquet(
        broadcast_or_salted_join(
            commits.select("repo", "sha"),
            shared_commits,
            ["sha"],
            "inner",
            size_column="size",
        )
        .filter("repo != home")
        .groupBy("repo", "home")
        .agg(count_distinct("sha").alias("borrowed_commits"))
    )
    components = connected_components(
        repo_edges.select("repo", "home").toDF("src", "dst")
    )

    own_commits = when(isnull("sha"), col("home_commits")).alias("own_commits")
    repo_counts = home_counts.select(
        col("home").alias("repo"), "home_commits", own_commits
    )
    members = checkpoint_to_parquet(
        sum_by_keys(union_by_name(repo_counts, repo_edges.drop("home")), ["repo"])
        .join(components, col("repo") == col("node"), "left")
        .withColumn("family", coalesce("component", "repo"))
        .withColumn("repo_commits", col("home_commits") + col("borrowed_commits"))
    )
    family_totals = members.groupBy("family").agg(
        count("*").alias("family_size"), F.sum("home_commits").alias("family_commits")
    )
    return salted_join(
        members, family_totals, ["family"], size_column="family_size"
    ).select(
        "repo", "family", "family_size", "repo_commits", "own_commits", "family_commits"
    )


def compute_influence_scores(
    pull_requests: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on the author-repository graph, weighted by merged pull request count."""

    def build_node_id(node_type: str, name_col: str) -> Column:
        return concat(lit(f"{node_type}:"), name_col)

    edges = (
        pull_requests.filter(col("is_merged") & ~is_bot("author_login"))
        .groupBy(*AUTHOR_KEY)
        .agg(count_distinct("pr_number").alias("weight"))
        .select(
            build_node_id("author", "author_login"),
            build_node_id("repo", "repo"),
            "weight",
        )
        .toDF("src", "dst", "weight")
    )
    node_parts = split("node", ":", 2)
    return page_rank(edges, iterations, damping).select(
        node_parts[0].alias("node_type"),
        node_parts[1].alias("node_name"),
        "strength",
        "score",
    )


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logins and names to people, to attribute anonymous and secondary-account commits."""
    return link_identities(read_commits(spark, data_dir))


def repo_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories that share commits into families, counting each family's commits once."""
    return find_fork_families(read_commits(spark, data_dir))


def contributor_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score contributors and repositories by centrality in the graph of merged pull requests."""
    return compute_influence_scores(
        read_pull_requests(spark, data_dir), iterations, damping
    )


def _normalize_name(name_col: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    normalized = translate(
        trim(name_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return nullif(normalized, lit(""))
