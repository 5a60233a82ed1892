"""Atomic writes through versioning: write a new numbered directory, then add a commit marker.

Readers see only committed directories. A failed write therefore leaves the previous data active,
a job can overwrite its own input, and nothing relies on renames, which are not atomic on object
stores. Each versioned folder supports a single writer and at most one concurrent merge.
"""

import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from repotide.storage import files

FULL_SNAPSHOT_TAG = "whole"
# Number of accumulated versions at which appending jobs trigger a compaction.
COMPACT_FROM = 16
_MERGED_TAG_PREFIX = "merged-from-"
_COMPLETE_MARKER = "_COMPLETE."


class Version(NamedTuple):
    """The directory path and tag of a version."""

    path: str
    tag: str

    @property
    def is_addition(self) -> bool:
        """Whether this version is incremental rather than a full snapshot or a merge."""
        return self.tag != FULL_SNAPSHOT_TAG and not self.tag.startswith(
            _MERGED_TAG_PREFIX
        )

    @property
    def reaches_back_to(self) -> int:
        """The lowest version number that this version covers."""
        if self.is_addition:
            return _parse_version_number(self.path)
        return (
            0
            if self.tag == FULL_SNAPSHOT_TAG
            else int(self.tag.removeprefix(_MERGED_TAG_PREFIX))
        )


class VersionedFolder:
    """Manages the version directories ``<path>/version=<n>``.

    Each committed version has a tag. A version tagged ``FULL_SNAPSHOT_TAG`` supersedes all earlier
    versions, and a merged version supersedes its source versions. Any other version is incremental
    and overwrites only the partitions (``<column>=<value>`` directories) that it contains.

    A merge of the versions up to ``n`` is named ``version=<n>.<attempt>``. It sorts before any
    version written concurrently, so it needs no lock and never shadows those writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def in_force(self) -> list[Version]:
        """Return the active versions, oldest first, without opening superseded directories."""
        active: list[Version] = []
        for path in files.glob_reversed(self.spark, self.path, "version=*"):
            if active and _parse_version_number(path) >= active[-1].reaches_back_to:
                continue
            for marker in files.glob(self.spark, path, f"{_COMPLETE_MARKER}*"):
                active.append(
                    Version(
                        path, posixpath.basename(marker).removeprefix(_COMPLETE_MARKER)
                    )
                )
            if active and active[-1].reaches_back_to <= 1:
                break
        return active[::-1]

    def current(self) -> list[str]:
        """Return the paths of the active versions, oldest first."""
        return [version.path for version in self.in_force()]

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each partition name to its active path."""
        return {posixpath.basename(path): path for path in self._partition_folders()}

    def locations(self) -> list[str]:
        """Return paths that any tool can read directly to get each current row exactly once."""
        unpartitioned = (
            path for path in self.current() if files.glob(self.spark, path, "part-*")
        )
        return list(self.partitions().values() or unpartitioned)

    def tagged(self, tag: str) -> list[str]:
        """Return the paths of all committed versions with this tag, including superseded ones."""
        markers = files.glob(
            self.spark, self.path, f"version=*/{_COMPLETE_MARKER}{tag}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def publish(
        self, write_fn: Callable[[str], None], tag: str = FULL_SNAPSHOT_TAG
    ) -> str:
        """Write the next version with ``write_fn``, commit it and return its path."""
        return self.commit(self.stage(write_fn, tag))

    def stage(
        self, write_fn: Callable[[str], None], tag: str = FULL_SNAPSHOT_TAG
    ) -> Version:
        """Write the next version with ``write_fn``. Readers do not see it until ``commit``."""
        latest_path = next(
            files.glob_reversed(self.spark, self.path, "version=*"), None
        )
        path = f"{self.path}/version={_parse_version_number(latest_path) + 1 if latest_path else 1:08d}"
        write_fn(path)
        return Version(path, tag)

    def commit(self, staged: Version) -> str:
        """Write the commit marker for a staged version and return its fully qualified path."""
        files.create_marker(self.spark, f"{staged.path}/{_COMPLETE_MARKER}{staged.tag}")
        return files.qualify_path(self.spark, staged.path)

    def stage_merge(
        self, write_fn: Callable[[list[Version], str], None], min_versions: int
    ) -> Version | None:
        """Stage a merge of the latest versions with ``write_fn``, if at least ``min_versions`` qualify.

        An earlier merge is included only once the later versions add up to its size. This keeps
        both the number of rewrites per row and the number of active versions logarithmic.
        """
        active = self.in_force()
        selected = []
        total_bytes = 0
        for version in reversed(active if len(active) >= min_versions else []):
            version_bytes = files.size(self.spark, version.path)
            if version_bytes > total_bytes and not version.is_addition:
                break
            selected.insert(0, version)
            total_bytes += version_bytes
        if len(selected) < min_versions:
            return None
        attempts = [
            int(path.rpartition(".")[2])
            for path in self._merges_up_to(selected[-1].path)
        ]
        dir_name = f"version={_parse_version_number(selected[-1].path):08d}.{max(attempts, default=0) + 1:04d}"
        write_fn(selected, f"{self.path}/{dir_name}")
        return Version(
            f"{self.path}/{dir_name}",
            f"{_MERGED_TAG_PREFIX}{selected[0].reaches_back_to}",
        )

    def superseded(self) -> list[str]:
        """Return the superseded and abandoned directories, which new readers will not open.

        They are not deleted here because only the owner knows when existing readers have finished.
        """
        retained, partition_paths = self.current(), set(self.partitions().values())
        pending_merges = {
            path
            for base in retained
            for path in self._merges_up_to(base)
            if path > base
        }
        if partition_paths:
            # Retain the first version even if it has no active partitions: its marker hides older versions.
            retained = [retained[0], *map(posixpath.dirname, partition_paths)]
        version_paths = files.glob(self.spark, self.path, "version=*")
        candidates = [
            path for path in version_paths if path < max(retained, default="")
        ]
        candidates += [
            p for p in self._partition_folders() if posixpath.dirname(p) in retained
        ]
        return sorted(
            set(candidates) - set(retained) - partition_paths - pending_merges
        )

    def _merges_up_to(self, version_path: str) -> list[str]:
        return files.glob(
            self.spark,
            self.path,
            f"version={_parse_version_number(version_path):08d}.*",
        )

    def _partition_folders(self) -> list[str]:
        return [
            partition
            for path in self.current()
            for partition in files.glob(self.spark, path, "*=*")
        ]


def list_current_paths(spark: SparkSession, base_path: str, pattern: str) -> list[str]:
    """List directly readable paths to the current data of tables in ``base_path`` matching ``pattern``."""
    table_paths = files.glob(spark, base_path, pattern)
    return [
        path
        for table_path in table_paths
        for path in VersionedFolder(spark, table_path).locations()
    ]


def _parse_version_number(version_path: str) -> int:
    return int(version_path.rpartition("=")[2].partition(".")[0])
