"""Generate small random tables of edge cases. All data is synthetic, including corrupt records."""

import json
import math
import random
from datetime import timedelta

from tests.rows import at

REPOS = ["hot/repo"] * 5 + ["a/x", "a/X", "a/y/z", "b/x", "noslash", "/", "é/￮", "é/😀"]
LOGINS = ["hot"] * 5 + [
    "ann",
    "Ann",
    "bob",
    "cy",
    "di",
    "",
    "x[bot]",
    "￮",
    "😀",
    None,
    None,
]
TEXTS = [
    "",
    "plain",
    'a "b" \\ c\t',
    "two\nlines (#3)",
    "é" * 299 + "😀😀" * 120,
    "é ",
]
LABELS = ["bug", "Bug", "bug", "", " pad ", "a, b", "🔥", None]
STATES = ["closed"] * 6 + ["open"] * 3 + ["CLOSED", None]
COUNTS = [0, 0, 1, 2, 3, 9, 10, 99, 100, 990, -1, 10**12, None, None]
HOURS = [
    0.0,
    0.01,
    -0.01,
    0.12,
    24.0,
    48.0,
    48.01,
    -3.5,
    9000.25,
    None,
    math.nan,
    -math.inf,
]
LOADS = [
    "2024-12-31T23:59:59.999999",
    "2025-01-01T00:00:00.000000",
    "2025-02-01T06:00:00.000000",
]
MALFORMED_TIMES = [
    "",
    "unknown",
    "2024",
    "2024-12-01",
    "2024-12-01 10:00:00",
    "2024-12-01T10:00Z",
    "2024-13-01T00:00:00Z",
    "2023-02-29T00:00:00Z",
    "2024-12-01T24:00:00Z",
    "2024-12-01T00:00:60Z",
    "2024-12-01T00:00:00+0530",
    "2024-12-01T00:00:00Z\n",
    " 2024-12-01T00:00:00Z",
    "0000-00-00T00:00:00Z",
]
_COUNT_NAMES = ("review_comments", "commits", "additions", "deletions")


class _RowGenerator(random.Random):
    def moment(self):
        """Return a random timestamp, often within one second of an hour, day or week boundary."""
        days = self.choice([0, 1, 2, 7, 28, 30, 31, 35, 62, 84, 91, -9, -40, -340])
        hours = self.choice([0, 0, 1, 13])
        seconds = self.choice([0, 0, 0, 1, -1, 54, 450])
        return at("2024-12-01T00:00") + timedelta(days, hours=hours, seconds=seconds)

    def time(self, null_rate: float = 0.05) -> str | None:
        if self.random() < null_rate:
            return None
        if self.random() < 0.1:
            return self.choice(MALFORMED_TIMES)
        suffix = self.choice(["Z", "Z", "Z", "", "+05:30", "-08:00", ".5Z", ".000001"])
        return f"{self.moment():%Y-%m-%dT%H:%M:%S}{suffix}"

    def number(self) -> int | None:
        return self.choice([None, 1, 1, 1, 1, -2, *range(20)])

    def sha(self) -> str | None:
        return self.choice([None, "s1", "S1", *[f"s{self.randrange(4000)}"] * 60])

    def item(self) -> dict:
        """Generate pull request and issue fields for use in both raw rows and updates."""
        login, number = self.choice(LOGINS), self.number()
        return {
            "repo": self.choice(REPOS),
            "pr_number": number,
            "issue_number": number,
            "title": self.choice(TEXTS),
            "state": self.choice(STATES),
            "author_login": login,
            "author": self.choice([{"login": login}] * 9 + [None]),
            "base_ref": self.choice(["main", "main", "dev", None]),
            "created_at": self.time(),
            "merged_at": self.time(0.4),
            "closed_at": self.time(0.3),
            "cycle_time_hours": self.choice(HOURS),
            "resolution_hours": self.choice(HOURS),
            **{name: self.choice(COUNTS) for name in (*_COUNT_NAMES, "comments")},
            "extracted_at": self.choice(LOADS),
        }

    def labels(self) -> list[dict]:
        return [{"name": name} for name in self.choices(LABELS, k=self.randrange(4))]

    def raw_issue(self) -> dict:
        names = [label["name"] for label in self.labels() if label["name"] is not None]
        repo = self.choice([*REPOS[:-1], "only/issues"])
        return {**self.item(), "repo": repo, "labels": ", ".join(names)}

    def raw_commit(self) -> dict:
        name = self.choice(
            [None, " ", "É", "é", "Jo ", "jo", *[f"N{self.randrange(90)}"] * 20]
        )
        suffix = self.choice(
            ["", f" (#{self.number()})", "(#03)", "(#4) ", "(#5)\r\n", "(#6)\nx"]
        )
        return {
            "repo": self.choice([*REPOS, "only/commits"]),
            "sha": self.sha(),
            "author_login": self.choice([*LOGINS, *[f"dev{self.randrange(150)}"] * 20]),
            "author_name": name,
            "message": self.choice(TEXTS) + suffix,
            "committed_at": self.time(),
            "extracted_at": self.choice(LOADS),
        }

    def update(self, update_id: int) -> dict:
        return {
            **self.item(),
            "update_id": update_id,
            "title": self.choice([*TEXTS, None]),
            "labels": self.choice([self.labels()] * 8 + [None, [None]]),
            "pull_request": self.choice([None, None, None, {"merged_at": None}]),
            "updated_at": self.choice([self.moment()] * 9 + [None]),
            "received_at": self.moment(),
        }

    def record(self, feed: str) -> dict:
        """Generate an API record for ``feed`` in which any field may be missing or null."""
        item, commit = self.item(), self.raw_commit()
        if feed == "commits":
            signature = {"name": commit["author_name"], "date": commit["committed_at"]}
            git_author = self.choice([signature] * 9 + [None])
            details = {"message": commit["message"], "author": git_author}
            fields = {"sha": commit["sha"], "author": item["author"], "commit": details}
        else:
            common_fields = (
                "title",
                "state",
                "created_at",
                "merged_at",
                "closed_at",
                "comments",
            )
            fields = {name: item[name] for name in (*common_fields, *_COUNT_NAMES)}
            fields |= {
                "number": item["pr_number"],
                "user": item["author"],
                "labels": self.labels(),
            }
            if self.random() < 0.3:
                fields["pull_request"] = self.choice([None, {}, {"merged_at": None}])
        extras = {
            "Title": self.choice([1, "1", []]),
            "a.b": self.choice([1, 1.0]),
            "flag": True,
        }
        sampled = [
            pair
            for pair in {**fields, **extras, "void": None}.items()
            if self.random() > 0.07
        ]
        return {key: value if self.random() > 0.05 else None for key, value in sampled}

    def body(self, feed: str) -> str | None:
        records = [self.record(feed) for _ in range(self.randrange(1, 5))]
        records += self.choice([[]] * 6 + [records[:1], [7, None, "text", [{}]]])
        text = json.dumps(
            records, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        corrupt = [
            text[:-3],
            text + "]",
            text + " []",
            "[{'number': 1}]",
            "{}",
            "null",
            "",
            None,
        ]
        return self.choice([text] * 40 + ["[]", " [\n\t] ", "[ ]"] + corrupt)

    def responses(self) -> list[dict]:
        attempts = [
            {
                "repo": repo,
                "feed": feed,
                "page_no": self.randrange(1, 8),
                "http_status": self.choice([200] * 12 + [403, 502, None]),
                "fetched_at": self.moment(),
                "body": self.body(feed),
            }
            for repo in REPOS
            for feed in ["commits", "pulls", "issues"] * 5 + ["stars"]
        ]
        self.shuffle(attempts)
        return [
            {"response_id": response_id, **row}
            for response_id, row in enumerate(attempts)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30
        self.shuffle(with_duplicates)
        return with_duplicates


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, respecting only their not-null and uniqueness constraints."""
    gen = _RowGenerator(seed)
    tracked = [*sorted(set(REPOS) - {"a/X"}), "no/data"]
    return {
        "tracked_repos": [
            {"repo": repo, "default_branch": gen.choice(["main", "dev", None])}
            for repo in tracked
        ],
        "api_pages": gen.responses(),
        "raw_commits": gen.with_copies([gen.raw_commit() for _ in range(300)]),
        "raw_pull_requests": gen.with_copies([gen.item() for _ in range(500)]),
        "raw_issues": gen.with_copies([gen.raw_issue() for _ in range(250)]),
        "pull_updates": gen.with_copies(
            [gen.update(update_id) for update_id in range(400)]
        ),
        "issue_updates": gen.with_copies(
            [gen.update(update_id) for update_id in range(400)]
        ),
    }
