"""Input table schemas, as Spark DDL strings."""

TABLE_SCHEMAS = {
    "tracked_repos": "repo string, default_branch string",
    "api_pages": """
        response_id bigint, repo string, feed string, page_no bigint, http_status bigint,
        fetched_at timestamp, body string""",
    "raw_commits": """
        repo string, sha string, author_login string, author_name string, message string,
        committed_at string, extracted_at string""",
    "raw_pull_requests": """
        repo string, pr_number bigint, title string, state string, author_login string,
        created_at string, merged_at string, closed_at string, cycle_time_hours double,
        review_comments bigint, commits bigint, additions bigint, deletions bigint,
        extracted_at string""",
    "raw_issues": """
        repo string, issue_number bigint, title string, state string, author_login string,
        labels string, created_at string, closed_at string, resolution_hours double,
        comments bigint, extracted_at string""",
    "pull_updates": """
        update_id bigint, repo string, pr_number bigint, title string, state string,
        author struct<login: string>, base_ref string, created_at string, merged_at string,
        closed_at string, review_comments bigint, commits bigint, additions bigint,
        deletions bigint, updated_at timestamp, received_at timestamp""",
    "issue_updates": """
        update_id bigint, repo string, issue_number bigint, title string, state string,
        author struct<login: string>, labels array<struct<name: string>>, created_at string,
        closed_at string, comments bigint, pull_request struct<merged_at: string>,
        updated_at timestamp, received_at timestamp""",
}

# Key column that identifies a record within its repository, for each raw table.
RAW_KEYS = {
    "raw_commits": "sha",
    "raw_pull_requests": "pr_number",
    "raw_issues": "issue_number",
}
COMMIT_KEY = ["repo", "sha"]
PULL_REQUEST_KEY = ["repo", "pr_number"]
ISSUE_KEY = ["repo", "issue_number"]

# Count columns on a pull request record.
PULL_REQUEST_COUNTS = ("review_comments", "commits", "additions", "deletions")
