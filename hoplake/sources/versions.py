"""Table versioning. Each version is a small manifest that references immutable data directories.

Data is written once to a new directory and committed by writing the manifest. Nothing is renamed
or copied, and if a write is interrupted, readers still see the previous version.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from hoplake.errors import LakeError
from hoplake.sources.filesystem import FileSystem

WRITE_COLUMN = "write"

_MANIFEST, _EXPIRY = ".json", ".expired"


@dataclass(frozen=True)
class Part:
    """A write directory and its row count. If set, ``only`` lists the subdirectories to include."""

    write: str
    rows: int
    only: list[str] | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of the data, numbered from 1. ``source`` identifies its input."""

    number: int = 0
    source: str | None = None
    parts: tuple[Part, ...] = ()

    def parts_to_fold(self, max_parts: int) -> tuple[Part, ...]:
        """Return the newest parts to compact into one when there are more than ``max_parts``.

        Extra parts are included only if no larger than all newer parts combined, so large parts
        are rarely rewritten.
        """
        if len(self.parts) <= max_parts:
            return ()
        start = max_parts - 1
        while start and self.parts[start - 1].rows <= sum(
            part.rows for part in self.parts[start:]
        ):
            start -= 1
        return self.parts[start:]


@dataclass(frozen=True)
class VersionLog:
    """A log of manifests at ``<folder>/<number>.json``. Partially written manifests are ignored."""

    files: FileSystem
    folder: str

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, including expired ones, newest first."""
        return filter(None, map(self._read, self._numbers(_MANIFEST)))

    def latest(self) -> Version:
        return next(self.history(), Version())

    def readable(self) -> list[Version]:
        """Return the unexpired versions, newest first."""
        last_expired = max(self._numbers(_EXPIRY), default=0)
        numbers = (
            number for number in self._numbers(_MANIFEST) if number > last_expired
        )
        return list(filter(None, map(self._read, numbers)))

    def publish(self, version: Version) -> None:
        path = self._path(version.number, _MANIFEST)
        exists = self.files.exists(path)
        if exists and self._read(version.number):
            raise LakeError(f"Another writer has published {path} meanwhile.")
        self.files.write_text(path, json.dumps(asdict(version)), overwrite=exists)

    def expire(self, keep: int) -> list[Version]:
        """Expire all but the newest ``keep`` versions and return the retained versions."""
        if keep < 1:
            raise ValueError("At least one version must be kept.")
        versions = self.readable()
        if len(versions) > keep:
            self.files.write_text(self._path(versions[keep].number, _EXPIRY), "")
        return versions[:keep]

    def _path(self, number: int, suffix: str) -> str:
        return f"{self.folder}/{number}{suffix}"

    def _numbers(self, suffix: str) -> list[int]:
        names = (
            name for name in self.files.children(self.folder) if name.endswith(suffix)
        )
        return sorted((int(name.removesuffix(suffix)) for name in names), reverse=True)

    def _read(self, number: int) -> Version | None:
        try:
            manifest = json.loads(self.files.read_text(self._path(number, _MANIFEST)))
        except json.JSONDecodeError:
            return None
        return Version(
            **manifest | {"parts": tuple(Part(**part) for part in manifest["parts"])}
        )


@dataclass(frozen=True)
class WriteTracker:
    """Tracks the write directories created by a run, which are the only ones it may delete."""

    _folders: set[str] = field(default_factory=set)

    @contextmanager
    def new(self, fs: FileSystem, root: str) -> Iterator[str]:
        """Yield a new directory name under ``root``. Delete the directory if the block raises."""
        write_dir = (
            f"{WRITE_COLUMN}={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        self._folders.add(f"{root}/{write_dir}")
        try:
            yield write_dir
        except Exception:
            self.remove(fs, f"{root}/{write_dir}")
            raise

    def remove(self, fs: FileSystem, path: str) -> bool:
        """Delete ``path`` if it is a tracked directory or inside one, and return True if so."""
        is_tracked = any(
            f"{path}/".startswith(f"{tracked}/") for tracked in self._folders
        )
        if is_tracked:
            fs.remove(path)
        return is_tracked
