"""Small synthetic test tables that cover as many edge cases as their key constraints allow.

They include nulls at every nesting level, ties, negative counts, duplicate rows, timestamps on day
and lookback boundaries, strings that stress CSV escaping and sorting, and malformed JSON lines.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from repotide import datasets, feeds
from repotide.sources.landed import LINES_SCHEMA
from tests.support import at, day

EDGE_CASE_TEXTS = [
    *[
        "bug",
        "Bug",
        "BUG ",
        "question",
        "unlabeled",
        "(?)",
        "",
        " ",
        "null",
        "007",
        "a/b",
    ],
    *[
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "ÉTUDE",
        "￦",
        "\U0001f41e",
    ],
]
STABLE_REPOS = [
    *[
        "demo-org/sandbox",
        "demo-org/mirror",
        "demo-org/Mirror",
        "no-slash",
        "a/b/c",
        "/rooted",
    ],
    *["Zed/x", "zed/x", "é/ü", 'q/"a,b"', "u/￦", "u/\U0001f41e", "org/one", "org/two"],
]
RUN_TIMES = [
    at(50, 19),
    at(53, 0),
    at(60, 23.999),
    at(66, 5),
    at(66, 17),
    at(70, 10),
    at(86),
    at(99),
]
# Each of these names is polled once, so together they form a long chain of renames.
RENAMED_REPOS = [f"chain/name-{9 - i}" for i in range(len(RUN_TIMES))]

_ONE_MICROSECOND = datetime.timedelta(microseconds=1)
_LOOKBACK = datetime.timedelta(days=14)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all twelve tables as Parquet. Tables missing from ``tables`` are written empty."""
    schemas = {table.table: table.schema for table in (*feeds.ALL, *datasets.ALL)}
    for name, schema in {**schemas, "landed_lines": LINES_SCHEMA}.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    generator = _DataGenerator(seed)
    polls = {feed: generator.polls(feed) for feed in feeds.ALL}
    return {
        **{feed.table: rows for feed, rows in polls.items()},
        **{dataset.table: generator.history(dataset) for dataset in datasets.ALL},
        "landed_lines": generator.landed_lines(polls),
    }


class _DataGenerator(random.Random):
    def polls(self, feed: feeds.Feed) -> list[dict]:
        rows = [
            {"repo": repo, "fetched_at": run_time, **response}
            for index, run_time in enumerate(RUN_TIMES)
            for repo in [*self.sample(STABLE_REPOS, 12), RENAMED_REPOS[index]]
            for response in getattr(self, feed.name)(repo, run_time)
        ]
        rows += self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def repos(self, repo, run_time):
        stars, open_issues = (self.choice([None, 0, 3, 3, 3]) for _ in range(2))
        fork = self.choice([True, None, False, False, False])
        return [
            {"fork": fork, "stargazers_count": stars, "open_issues_count": open_issues}
        ]

    def commits(self, repo, run_time):
        index = RUN_TIMES.index(run_time)
        sha_prefix = "chain" if repo in RENAMED_REPOS else STABLE_REPOS.index(repo) // 3
        commit_numbers = {index, index + 1} | set(
            self.sample(range(14), 5) if sha_prefix != "chain" else []
        )
        return [
            {"sha": f"{sha_prefix}-{n}", "commit": self.commit(run_time)}
            for n in sorted(commit_numbers)
        ]

    def commit(self, run_time):
        author, committer = (
            self.maybe({"date": self.instant(run_time)}) for _ in range(2)
        )
        message = self.choice([*EDGE_CASE_TEXTS, None, "long " * 40])
        return self.maybe(
            {"author": author, "committer": committer, "message": message}
        )

    def pulls(self, repo, run_time):
        return [{"number": self.randint(4, 7), "state": self.state()} for _ in range(3)]

    def issues(self, repo, run_time):
        return [
            {
                "number": self.randint(-1, 4),
                "state": self.state(),
                "title": self.text(),
                "labels": self.entries(lambda: {"name": self.text()}),
            }
            for _ in range(self.randint(0, 7))
        ]

    def traffic(self, repo, run_time):
        def make_daily_entry():
            return {
                "timestamp": self.instant(run_time),
                "count": self.count(),
                "uniques": self.count(),
            }

        def make_referrer_entry():
            return {
                "referrer": self.text(),
                "count": self.count(),
                "uniques": self.count(),
            }

        factories = {
            "views": make_daily_entry,
            "clones": make_daily_entry,
            "referrers": make_referrer_entry,
        }
        return [{name: self.entries(factory) for name, factory in factories.items()}]

    def history(self, dataset: datasets.Dataset) -> list[dict]:
        repos = self.sample([*STABLE_REPOS, *RENAMED_REPOS[:3], "gone/away"], 15)
        factories = {
            "date": lambda: day(
                self.choice([self.randint(-70, 5), self.randint(25, 50)])
            ),
            "repo": lambda: self.choice(repos),
            "site": self.text,
            "label": self.text,
            "issue_nr": lambda: self.randint(-1, 6),
        }
        rows = [
            {name: factories.get(name, self.count)() for name in dataset.schema.names}
            for _ in range(700)
        ]
        return list(
            {tuple(row[name] for name in dataset.key): row for row in rows}.values()
        )

    def landed_lines(self, polls: dict[feeds.Feed, list[dict]]) -> list[dict]:
        lines = [
            (self.choice([feed.name] * 30 + [feed.name.title()]), self.line(row))
            for feed, rows in polls.items()
            for row in rows + self.polls(feed)[:40]
        ]
        self.shuffle(lines)
        return [
            dict(zip(LINES_SCHEMA.names, (i - 5, *line)))
            for i, line in enumerate(lines)
        ]

    def line(self, row: dict) -> str | None:
        tz = datetime.timezone(datetime.timedelta(hours=self.choice([0, -8, 5.5])))
        field = self.choice([name for name in row if name not in ("repo", "sha")])
        corruptions = [
            {field: self.choice(["soon", 7, True, [7], None])},
            {
                "error": self.choice(
                    [{"status": 403}, {"status": "403"}, "down", False, None]
                )
            },
            {"repo": None},
        ]
        response = {**row, **self.choice(corruptions + [{}] * 12)}
        text = json.dumps(
            response, default=lambda timestamp: timestamp.astimezone(tz).isoformat()
        )
        return self.choice(
            [None, "", text[:-2], f"[{text}]", text + text] + [text] * 60
        )

    def instant(self, run_time):
        boundary = self.choice(
            [
                run_time,
                run_time - _LOOKBACK,
                run_time.replace(hour=0, minute=0, second=0),
            ]
        )
        near_boundary = boundary + self.choice([-1, 0, 1]) * _ONE_MICROSECOND
        random_time = run_time - datetime.timedelta(hours=self.randint(-30, 400))
        return self.maybe(
            self.choice(
                [near_boundary, random_time, random_time, at(200)][: self.randint(3, 4)]
            )
        )

    def entries(self, factory):
        return self.maybe([self.maybe(factory()) for _ in range(self.randint(0, 5))])

    def state(self):
        return self.choice(["open"] * 5 + ["closed"] * 3 + ["Open", None])

    def text(self):
        return self.maybe(
            self.choice(EDGE_CASE_TEXTS[: self.choice([3, len(EDGE_CASE_TEXTS)])])
        )

    def count(self):
        return self.choice([None, -2, 0, 1, 1, 2, 2, 10, 60])

    def maybe(self, value):
        return None if self.random() < 0.1 else value
