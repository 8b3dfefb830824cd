"""Atomic, versioned outputs: each write goes to a new numbered folder and is committed with a marker file.

An interrupted job leaves an uncommitted folder that readers ignore. Published versions are never
modified or deleted. Writers reserve version numbers, so concurrent writers never share a folder.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.errors import MissingInputError
from reviewlens.sources.storage import Folder, resolve_job_folder, read_parquet_folders

VERSION_COLUMN = "version"
PUBLISHED_MARKER = "_PUBLISHED"
NOTE_FILE = "_NOTE"
CLAIMS_DIR = "_claims"


@dataclass(frozen=True)
class VersionedOutput:
    """The versions of one output, kept as ``version=000001``, ``version=000002``, ... below ``root``."""

    root: Folder

    @contextmanager
    def publish(self, note: str = "") -> Iterator[Folder]:
        """Yield a new version folder and publish it if the block exits without an exception."""
        number = max(map(version_number, self._started()), default=0) + 1
        while not (self.root / CLAIMS_DIR / str(number)).claim():
            number += 1
        folder = self.root / f"{VERSION_COLUMN}={number:06d}"
        yield folder
        if note:
            folder.write_text(NOTE_FILE, note)
        folder.write_text(PUBLISHED_MARKER, "")

    def newest_first(self) -> Iterator[Folder]:
        version_folders = sorted(self._started(), key=version_number, reverse=True)
        return (folder for folder in version_folders if is_published(folder))

    def current(self) -> Folder | None:
        return next(self.newest_first(), None)

    def noted(self, note: str) -> Folder | None:
        """Return the latest version published with the given note, if any."""
        return next(
            (
                version
                for version in self.newest_first()
                if read_version_note(version) == note
            ),
            None,
        )

    def require_current(self) -> Folder:
        current = self.current()
        if current is None:
            raise MissingInputError(f"nothing has been published in {self.root.path}")
        return current

    def read_all(self, schema: StructType | str, table: str = "") -> DataFrame:
        """Read the union of all published versions, for append-only outputs."""
        folders = [version / table for version in self.newest_first()]
        return read_parquet_folders(self.root.spark, folders, schema)

    def _started(self) -> list[Folder]:
        return self.root.children(f"{VERSION_COLUMN}=")


def version_number(version: Folder) -> int:
    return int(version.name.partition("=")[2])


def is_published(version: Folder) -> bool:
    return (version / PUBLISHED_MARKER).exists()


def read_version_note(version: Folder | None) -> str:
    """Return the note published with the version, or an empty string if there is none."""
    return (
        version.read_text(NOTE_FILE)
        if version and (version / NOTE_FILE).exists()
        else ""
    )


def publish_job_outputs(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[Folder]:
    """Open a version folder for a job run's outputs. On success they atomically supersede the previous run's."""
    return VersionedOutput(resolve_job_folder(spark, output_dir)).publish()
