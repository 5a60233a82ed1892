"""Column expressions for extracting and normalizing feed fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
)

OPEN = "open"
CLOSED = "closed"
UNLABELED = "unlabeled"


def committed_at() -> Column:
    """Return when a commit entered the repo: the committer timestamp, not the author's."""
    return col("commit.committer.date")


def is_fork() -> Column:
    """Check whether a catalog entry is a fork. A null flag is treated as false."""
    return col("fork").eqNullSafe(True)


def normalize_label(name: Column | str) -> Column:
    """Lowercase a label without trimming it, defaulting to ``unlabeled`` if null."""
    return coalesce(lower(name), lit(UNLABELED))


def extract_owner(repo: Column | str) -> Column:
    """Return the owner from ``owner/name``, or the whole string if it has no slash."""
    return substring_index(repo, "/", 1)


def tokenize_title(title: Column | str) -> Column:
    """Return the distinct lowercase words of a title, or an empty array if it is null."""
    text = lower(coalesce(title, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
