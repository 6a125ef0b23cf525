"""Atomic, versioned writes.

Spark's overwrite mode deletes before it writes, and cannot write to a path that the same job reads. Here each
write goes to a new version directory (``v00000001``, ``v00000002``, ...) and becomes visible only once its empty
``_COMMITTED`` marker exists. An interrupted job leaves at most an uncommitted directory, which readers ignore.
Nothing is deleted, and concurrent writers are not supported.

A commit may carry a *tag*, such as a micro-batch ID. Committing a recent tag again is a no-op, which makes replays
idempotent. The latest commit holds all the metadata a reader needs, so older commits add no read overhead.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from flatworth.sources.filesystem import Folder

_MARKER, _RECORD = "_COMMITTED", "_commit.json"
_VERSION_NAME_PATTERN = "v" + "[0-9]" * 8
_MAX_RETAINED_TAGS = 16


def format_version_name(version: int) -> str:
    return f"v{version:08d}"


def version_number(path: str) -> int:
    """Parse the version number from a path relative to the version log's root."""
    return int(path.partition("/")[0].removeprefix("v"))


@dataclass(frozen=True)
class Commit:
    """A commit's version, previous version, recent tag versions and writer metadata. Version 0 means no commit."""

    number: int = 0
    previous: int = 0
    tags: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, Any] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return self.number > 0


class VersionLog:
    """Tracks the version directories under a path, listing them once and then probing sequentially for new ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._last_seen = 0

    def folder(self, version: int) -> Folder:
        return self.root / format_version_name(version)

    def latest(self, before: str | None = None) -> Commit:
        """Return the latest commit or, if the tag ``before`` has been committed, the commit preceding that tag."""
        version = self._last_begun()
        while version and not (self.folder(version) / _MARKER).exists():
            version -= 1
        commit = self.read(version)
        return (
            self.read(self.read(commit.tags[before]).previous)
            if before in commit.tags
            else commit
        )

    def read(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self.folder(version).read_text(_RECORD)))
            if version
            else Commit()
        )

    def committed(self) -> list[int]:
        """Return all committed version numbers, oldest first. Requires a full directory listing."""
        return [
            version_number(marker)
            for marker in self.root.glob(f"{_VERSION_NAME_PATTERN}/{_MARKER}")
        ]

    def commit(
        self,
        write_version: Callable[[str], Mapping[str, Any] | None],
        tag: str | None = None,
    ) -> None:
        """Run ``write_version`` on the next version directory and, if it succeeds, commit with the details it returns."""
        latest = self.latest()
        if tag in latest.tags:
            return
        version = self._last_begun() + 1
        tags = (
            [*latest.tags.items(), (tag, version)][-_MAX_RETAINED_TAGS:]
            if tag
            else latest.tags
        )
        version_dir = self.folder(version)
        commit = Commit(
            version, latest.number, dict(tags), write_version(version_dir.path) or {}
        )
        version_dir.write_text(_RECORD, json.dumps(asdict(commit)))
        version_dir.write_text(_MARKER)

    def _last_begun(self) -> int:
        if not self.folder(self._last_seen).exists():
            self._last_seen = max(
                map(version_number, self.root.glob(_VERSION_NAME_PATTERN)), default=0
            )
        while self.folder(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen
