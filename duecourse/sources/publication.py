"""Atomic publishing of versioned datasets.

Overwriting a folder in place destroys the old output before the new one has been validated.
Instead, each version is staged and validated in its own folder, then made current by writing a
small commit file::

    feature_store/
        _versions/00000002.json    the highest-numbered commit file lists the current folders
        v00000001-5f0c2a9e/
        v00000002-91b7d3c4/

If a job stops before writing its commit file, none of its changes are visible to readers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from duecourse.errors import StorageError
from duecourse.sources.files import ClusterPath

_VERSION_LOG_FOLDER = "_versions"
_DATA_FOLDER_PATTERN = re.compile(r"v\d{8}-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A published snapshot: its data folders, oldest first, and its metadata properties."""

    number: int = 0
    folders: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    def next_folder(self) -> str:
        """Generate a folder name for the next version that avoids collisions with failed writes."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class StagedVersion:
    """The staging folder for a dataset's next version, invisible to readers until committed."""

    publication: VersionedDataset
    previous: Version
    name: str

    @property
    def folder(self) -> ClusterPath:
        """The output path for the new version."""
        return self.publication.root / self.name

    def commit(self, **properties: Any) -> None:
        """Commit this folder as the current version, replacing all earlier folders."""
        self.publication.commit(self.previous, [self.name], properties)


class VersionedDataset:
    """A versioned output that supports a single writer and any number of concurrent readers."""

    def __init__(self, root: ClusterPath):
        self.root = root
        self._newest_seen = 0

    def latest(self) -> Version:
        """Return the current version, or version 0 if nothing has been published."""
        # Streaming jobs call this after every batch, so list the log once, then probe for commits.
        number = self._newest_seen or self._newest_listed()
        while self._record(number + 1).exists():
            number += 1
        self._newest_seen = number
        return (
            Version(**json.loads(self._record(number).read_text()))
            if number
            else Version()
        )

    def current(self) -> Version:
        """Return the current version, or raise ``StorageError`` if nothing has been published."""
        version = self.latest()
        if not version.number:
            raise StorageError(f"Nothing has been published at {self.root.uri}")
        return version

    def current_folder(self) -> ClusterPath:
        """Return the single current folder of a dataset that is always fully overwritten."""
        (name,) = self.current().folders
        return self.root / name

    def draft(self) -> StagedVersion:
        """Stage a new version that will fully replace the current one."""
        previous = self.latest()
        return StagedVersion(self, previous, previous.next_folder())

    def commit(
        self,
        previous: Version,
        folders: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the folders as a new version. Fail if another job committed after ``previous``."""
        version = Version(previous.number + 1, list(folders), dict(properties or {}))
        self._record(version.number).create_text(json.dumps(asdict(version), indent=2))

    def superseded_folders(self) -> list[ClusterPath]:
        """List folders from older versions or failed writes. Cleanup is up to the dataset owner."""
        version = self.latest()
        return [
            self.root / name
            for name in self.root.children()
            if _DATA_FOLDER_PATTERN.fullmatch(name)
            and int(name[1:9]) <= version.number
            and name not in version.folders
        ]

    def _record(self, number: int) -> ClusterPath:
        return self.root / _VERSION_LOG_FOLDER / f"{number:08d}.json"

    def _newest_listed(self) -> int:
        commit_files = [
            name
            for name in (self.root / _VERSION_LOG_FOLDER).children()
            if name.endswith(".json")
        ]
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0
