"""Builders for small test input tables. All names, logins and text are synthetic."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
COUNT = pa.int64()
HOURS = pa.float64()
TIME = pa.timestamp("us", "UTC")
_AUTHOR = pa.struct({"login": TEXT})
_COUNTS = dict.fromkeys(["review_comments", "commits", "additions", "deletions"], COUNT)


def _string_columns(names: str) -> dict:
    return dict.fromkeys(names.split(), TEXT)


COLUMNS = {
    "tracked_repos": _string_columns("repo default_branch"),
    "api_pages": {
        "response_id": COUNT,
        **_string_columns("repo feed"),
        "page_no": pa.int32(),
        "http_status": pa.int32(),
        "fetched_at": TIME,
        "body": TEXT,
    },
    "raw_commits": _string_columns(
        "repo sha author_login author_name message committed_at extracted_at"
    ),
    "raw_pull_requests": {
        "repo": TEXT,
        "pr_number": COUNT,
        **_string_columns("title state author_login created_at merged_at closed_at"),
        "cycle_time_hours": HOURS,
        **_COUNTS,
        "extracted_at": TEXT,
    },
    "raw_issues": {
        "repo": TEXT,
        "issue_number": COUNT,
        **_string_columns("title state author_login labels created_at closed_at"),
        "resolution_hours": HOURS,
        "comments": COUNT,
        "extracted_at": TEXT,
    },
    "pull_updates": {
        "update_id": COUNT,
        "repo": TEXT,
        "pr_number": COUNT,
        **_string_columns("title state"),
        "author": _AUTHOR,
        **_string_columns("base_ref created_at merged_at closed_at"),
        **_COUNTS,
        "updated_at": TIME,
        "received_at": TIME,
    },
    "issue_updates": {
        "update_id": COUNT,
        "repo": TEXT,
        "issue_number": COUNT,
        **_string_columns("title state"),
        "author": _AUTHOR,
        "labels": pa.list_(pa.struct({"name": TEXT})),
        **_string_columns("created_at closed_at"),
        "comments": COUNT,
        "pull_request": pa.struct({"merged_at": TEXT}),
        "updated_at": TIME,
        "received_at": TIME,
    },
}

REPO = "a/x"
EXTRACTED_AT = "2024-01-16T00:00:00.000000"


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append rows as new Parquet files. Unspecified tables are created empty if missing."""
    for table_name, columns in COLUMNS.items():
        table_dir = data_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            for part in range(files):
                table = pa.Table.from_pylist(
                    tables.get(table_name, [])[part::files], pa.schema(columns)
                )
                # Write to a hidden file, then rename, so a running stream never reads a partial file.
                pq.write_table(table, table_dir / ".incomplete")
                (table_dir / ".incomplete").rename(
                    table_dir / f"{uuid.uuid4().hex}.parquet"
                )
    return str(data_dir)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def tracked(*repos: str) -> list[dict]:
    return [{"repo": repo, "default_branch": "main"} for repo in repos or [REPO]]


def make_response(response_id: int, feed: str, page_no: int, body, **fields) -> dict:
    """Build an HTTP 200 response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "response_id": response_id,
        "repo": REPO,
        "feed": feed,
        "page_no": page_no,
        "http_status": 200,
        "fetched_at": at("2025-04-01T06:00"),
        "body": body if isinstance(body, str | None) else json.dumps(body),
        **fields,
    }


def commit(sha: str | None, **fields) -> dict:
    defaults = {
        "author_login": "ann",
        "message": "",
        "committed_at": "2024-01-01T00:00:00Z",
    }
    return {
        "repo": REPO,
        "sha": sha,
        "extracted_at": EXTRACTED_AT,
        **defaults,
        **fields,
    }


def pull_request(number: int | None, **fields) -> dict:
    return {"pr_number": number, **_make_raw_item(), **fields}


def issue(number: int | None, **fields) -> dict:
    return {"issue_number": number, "labels": "", **_make_raw_item(), **fields}


def update(update_id: int, number: int | None, event_time: str, **fields) -> dict:
    """Build an update row for an open pull request or issue, received at its event time."""
    return {
        **_make_raw_item(),
        "update_id": update_id,
        "pr_number": number,
        "issue_number": number,
        "state": "open",
        "author": {"login": "ann"},
        "updated_at": at(event_time),
        "received_at": at(event_time),
        **fields,
    }


def _make_raw_item() -> dict:
    return {
        "repo": REPO,
        "title": "",
        "state": "closed",
        "author_login": "ann",
        "created_at": "2024-01-01T00:00:00Z",
        "extracted_at": EXTRACTED_AT,
    }
