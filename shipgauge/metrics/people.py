"""The developer mart aggregated by person rather than by login."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull

from shipgauge.metrics.networks import link_identities
from shipgauge.models.marts import (
    AUTHOR_KEY,
    author_issue_totals,
    author_pull_request_totals,
    developer_figures,
)
from shipgauge.models.staging import StagedTables, read_staged
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.warehouse import Warehouse

PERSON_KEY = ["repo", "person_login"]


def build_person_mart(staged: StagedTables) -> DataFrame:
    """Build one row per repository and person with a pull request, combining all their logins.

    Sums and counts are pre-aggregated by login, so only totals are joined to the identity mapping.
    """
    identities = checkpoint_to_parquet(
        link_identities(staged.stg_commits).dropna(subset="person_login")
    )
    login_to_person = checkpoint_to_parquet(
        identities.select("author_login", "person_login").dropna().distinct()
    )
    item_totals = union_by_name(
        author_pull_request_totals(staged.stg_pull_requests),
        author_issue_totals(staged.stg_issues),
    )
    item_totals = broadcast_or_salted_join(
        item_totals, login_to_person, ["author_login"]
    ).withColumn("person_login", coalesce("person_login", "author_login"))
    commit_totals = identities.drop("author_name").withColumnRenamed(
        "commit_rows", "total_commits"
    )
    login_totals = sum_by_keys(
        union_by_name(item_totals, commit_totals), [*AUTHOR_KEY, "person_login"]
    )
    with_login_count = login_totals.withColumn(
        "logins", isnotnull("author_login").cast("long")
    )
    person_totals = sum_by_keys(
        with_login_count.drop("author_login"), PERSON_KEY
    ).filter("total_prs > 0")
    return person_totals.select(
        *PERSON_KEY, "logins", *developer_figures(), "total_commits"
    )


def person_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the developer mart, combining each person's logins and anonymous commits."""
    mart = build_person_mart(read_staged(spark, data_dir))
    return Warehouse(spark, out_dir).store("person_metrics", mart)
