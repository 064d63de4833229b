"""Combined activity counts for commits, pull requests and issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shipgauge.models.marts import AUTHOR_KEY
from shipgauge.models.staging import StagedTables
from shipgauge.operators.totals import union_by_name

ACTIVITY_COUNTS = ["total_commits", "total_prs", "merged_prs", "total_issues"]


def activity_by_author(staged: StagedTables) -> DataFrame:
    """Compute ``ACTIVITY_COUNTS`` and first and last activity times per repository and author.

    Null authors are included.
    """

    def to_events(
        df: DataFrame, kind: str, time_column: str, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            *AUTHOR_KEY,
            lit(kind).alias("kind"),
            col(time_column).alias("at"),
            *extra_columns
        )

    events = union_by_name(
        to_events(staged.stg_commits, "commit", "committed_at"),
        to_events(staged.stg_pull_requests, "pull_request", "created_at", "is_merged"),
        to_events(staged.stg_issues, "issue", "created_at"),
    )
    kind = col("kind")
    return events.groupBy(*AUTHOR_KEY).agg(
        count_if(kind == "commit").alias("total_commits"),
        count_if(kind == "pull_request").alias("total_prs"),
        count_if("is_merged").alias("merged_prs"),
        count_if(kind == "issue").alias("total_issues"),
        F.min("at").alias("first_active_at"),
        F.max("at").alias("last_active_at"),
    )
