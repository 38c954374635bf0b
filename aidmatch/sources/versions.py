"""Versioned output directories with atomic commits.

Parquet has no transactions. A job that needs atomic, exactly-once output writes to a new directory and adds a
commit marker last. A crash leaves an uncommitted directory, which readers ignore.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aidmatch.sources.files import HadoopFileSystem, TempFolderManager
from aidmatch.sources.tables import append_in_parallel

_VERSION_NAME_PATTERN = re.compile(r"([0-9]{12})-[0-9a-f]{32}")
_NOTES, _COMPLETE = "_notes.json", "_COMPLETE"


@dataclass(frozen=True)
class Version:
    """A numbered output directory. ``notes`` holds the JSON metadata stored with it."""

    number: int
    folder: str
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each DataFrame to a subdirectory named after its table."""
        append_in_parallel(
            {self.path(table_name): df for table_name, df in tables.items()}
        )


class VersionStore:
    """Manages the versions under a root directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._own = TempFolderManager(spark)

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._files.names(self.root)):
            path = f"{self.root}/{name}"
            name_match = _VERSION_NAME_PATTERN.fullmatch(name)
            if name_match and self._files.exists(f"{path}/{_COMPLETE}"):
                yield Version(
                    int(name_match[1]),
                    path,
                    json.loads(self._files.read_text(f"{path}/{_NOTES}")),
                )

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def draft(self, previous: Version | None) -> Version:
        """Create an empty, uncommitted directory for the version after ``previous``."""
        number = previous.number + 1 if previous else 0
        return Version(number, self._own.make(self.root, f"{number:012d}"))

    def complete(self, draft: Version, metadata: dict) -> None:
        """Commit a draft with its ``metadata``, making both visible to readers."""
        self._files.write_text(draft.path(_NOTES), json.dumps(metadata))
        self._files.write_text(draft.path(_COMPLETE), "")

    def prune(self, keep: Collection[str]) -> None:
        """Delete the directories created by this instance, except ``keep``. Those from earlier runs are retained."""
        self._own.remove_all(keep)
