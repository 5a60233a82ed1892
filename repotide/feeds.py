"""Definitions of the five API response feeds that a poller collects from a code-hosting service.

A *run* is identified by ``fetched_at``; a *poll* is one repo in one run. Polls overlap heavily,
and rows may be delivered more than once.
"""

from dataclasses import dataclass

from pyspark.sql.types import ArrayType, StructType

from repotide.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, make_schema

# The service reports commits and traffic for this many days before a poll.
LOOKBACK_DAYS = 14

POLL_KEY = ["repo", "fetched_at"]


@dataclass(frozen=True)
class Feed:
    """The table, schema and key of one API response type.

    ``key`` lists the required fields. ``repeats_agree`` means that duplicates of a key within a
    poll are expected to be identical. Issues and pull requests can change during pagination, so
    they may appear twice with different contents.
    """

    name: str
    table: str
    schema: StructType
    key: tuple[str, ...]
    repeats_agree: bool


_DAILY_TRAFFIC_TYPE = ArrayType(
    make_schema(timestamp=TIMESTAMP, count=LONG, uniques=LONG)
)

REPOS = Feed(
    name="repos",
    table="repo_polls",
    schema=make_schema(
        repo=STRING,
        fetched_at=TIMESTAMP,
        fork=BOOLEAN,
        stargazers_count=LONG,
        open_issues_count=LONG,
    ),
    key=("repo", "fetched_at"),
    repeats_agree=True,
)

COMMITS = Feed(
    name="commits",
    table="commit_polls",
    schema=make_schema(
        repo=STRING,
        fetched_at=TIMESTAMP,
        sha=STRING,
        commit=make_schema(
            author=make_schema(date=TIMESTAMP),
            committer=make_schema(date=TIMESTAMP),
            message=STRING,
        ),
    ),
    key=("repo", "fetched_at", "sha"),
    repeats_agree=True,
)

ISSUES = Feed(
    name="issues",
    table="issue_polls",
    schema=make_schema(
        repo=STRING,
        fetched_at=TIMESTAMP,
        number=LONG,
        state=STRING,
        title=STRING,
        labels=ArrayType(make_schema(name=STRING)),
    ),
    key=("repo", "fetched_at", "number"),
    repeats_agree=False,
)

PULLS = Feed(
    name="pulls",
    table="pull_polls",
    schema=make_schema(repo=STRING, fetched_at=TIMESTAMP, number=LONG, state=STRING),
    key=("repo", "fetched_at", "number"),
    repeats_agree=False,
)

TRAFFIC = Feed(
    name="traffic",
    table="traffic_polls",
    schema=make_schema(
        repo=STRING,
        fetched_at=TIMESTAMP,
        views=_DAILY_TRAFFIC_TYPE,
        clones=_DAILY_TRAFFIC_TYPE,
        referrers=ArrayType(make_schema(referrer=STRING, count=LONG, uniques=LONG)),
    ),
    key=("repo", "fetched_at"),
    repeats_agree=True,
)

ALL = (REPOS, COMMITS, ISSUES, PULLS, TRAFFIC)
