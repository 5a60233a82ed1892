"""Definitions of the six metric datasets, retained beyond the service's short retention period."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from repotide import feeds
from repotide.feeds import Feed
from repotide.schemas import DATE, LONG, STRING, TIMESTAMP, extend_schema, make_schema


@dataclass(frozen=True)
class Dataset:
    """A keyed table with one row per ``key``, sorted by key and stored as ``table``."""

    name: str
    table: str
    schema: StructType
    key: tuple[str, ...]
    sources: tuple[Feed, ...] = ()

    @property
    def date_column(self) -> str | None:
        """The leading key column if it is a date, otherwise None."""
        return self.key[0] if self.schema[self.key[0]].dataType == DATE else None

    @property
    def measures(self) -> list[str]:
        """The names of the non-key count columns."""
        return [
            f.name for f in self.schema if f.dataType == LONG and f.name not in self.key
        ]

    @property
    def is_all_key(self) -> bool:
        """Whether every column is part of the key, which makes upserts insert-only."""
        return set(self.key) == set(self.schema.names)

    def keyed_by(self, *key: str) -> "Dataset":
        """Return a copy of the dataset with a different upsert key."""
        return replace(self, key=key)

    def stamped(self) -> "Dataset":
        """Return the dataset with ``fetched_at``, so late polls cannot overwrite newer rows.

        Key-only datasets have no values to overwrite and are returned unchanged.
        """
        if "fetched_at" in self.schema.names or self.is_all_key:
            return self
        return replace(self, schema=extend_schema(self.schema, fetched_at=TIMESTAMP))


COMMITS = Dataset(
    name="commits",
    table="hist_commits",
    schema=make_schema(date=DATE, repo=STRING, commits=LONG),
    key=("date", "repo"),
    sources=(feeds.REPOS, feeds.COMMITS),
)

VIEWS = Dataset(
    name="views",
    table="hist_views",
    schema=make_schema(date=DATE, repo=STRING, views=LONG),
    key=("date", "repo"),
    sources=(feeds.REPOS, feeds.TRAFFIC),
)

CLONES = Dataset(
    name="clones",
    table="hist_clones",
    schema=make_schema(date=DATE, repo=STRING, clones=LONG),
    key=("date", "repo"),
    sources=(feeds.REPOS, feeds.TRAFFIC),
)

REFERRERS = Dataset(
    name="referrers",
    table="hist_refs",
    schema=make_schema(date=DATE, repo=STRING, site=STRING, views=LONG),
    key=("date", "repo"),
    sources=(feeds.REPOS, feeds.TRAFFIC),
)

GENERAL = Dataset(
    name="general",
    table="hist_general",
    schema=make_schema(
        repo=STRING,
        open_issues=LONG,
        stars=LONG,
        open_prs=LONG,
        closed_prs=LONG,
        recent_activity=LONG,
        date=DATE,
    ),
    key=("date", "repo"),
    sources=(feeds.REPOS, feeds.PULLS, feeds.COMMITS),
)

LABELS = Dataset(
    name="labels",
    table="hist_labels",
    schema=make_schema(repo=STRING, label=STRING, issue_nr=LONG),
    key=("repo", "label", "issue_nr"),
    sources=(feeds.REPOS, feeds.ISSUES),
)

ALL = (COMMITS, VIEWS, CLONES, REFERRERS, GENERAL, LABELS)
NAMES = tuple(dataset.name for dataset in ALL)

# The default key keeps only the last-listed site per date and repo; this key keeps every site.
REFERRERS_BY_SITE = REFERRERS.keyed_by("date", "repo", "site")


def resolve_datasets(chosen: Iterable[str | Dataset]) -> list[Dataset]:
    """Resolve names to datasets, deduplicated by name. Raise ValueError for an unknown name."""
    datasets_by_name = {dataset.name: dataset for dataset in ALL}
    resolved = {}
    for item in chosen:
        dataset = item if isinstance(item, Dataset) else datasets_by_name.get(item)
        if dataset is None:
            raise ValueError(
                f"unknown dataset {item!r}; choose from {', '.join(NAMES)}"
            )
        resolved[dataset.name] = dataset
    return list(resolved.values())
