"""Tracks the paths that this run has written to each table and is therefore allowed to delete.

A run is one Spark application. Paths are registered only at write time, never from a directory listing or a version
file, so files that another writer has added to a table's folder or referenced in its metadata cannot be deleted.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from time import monotonic

from pyspark.sql import SparkSession

from ladderworks.sources.files import OwnPath, Size


@dataclass
class WriteRegistry:
    """Tracks version files by number, and the folders of completed or failed writes with their remaining partitions."""

    versions: dict[int, OwnPath] = field(default_factory=dict)
    folders: dict[OwnPath, list[OwnPath]] = field(default_factory=dict)
    published_at: dict[int, float] = field(default_factory=dict)

    def add_version(self, number: int, version_file: OwnPath) -> None:
        self.versions[number], self.published_at[number] = version_file, monotonic()

    def current_within(self, seconds: float) -> int:
        """Count the versions that were current at any point in the last ``seconds`` and may still have readers."""
        cutoff = monotonic() - seconds
        return 1 + sum(
            publish_time > cutoff for publish_time in self.published_at.values()
        )

    def remove_except(
        self, retained_versions: Collection[int], referenced_folders: Collection[str]
    ) -> Size:
        """Delete registered paths except ``retained_versions`` and ``referenced_folders``; return the storage freed.

        Version files are deleted before their data, and a path is unregistered only after it is deleted. If cleanup is
        interrupted, every remaining version is therefore intact, and the next call finishes the work.
        """
        freed = Size()
        in_use = {name.partition("/")[0] for name in referenced_folders}
        for number in sorted(self.versions.keys() - retained_versions):
            freed += self.versions[number].remove()
            del self.versions[number], self.published_at[number]
        for folder, partitions in list(self.folders.items()):
            if folder.name not in in_use:
                freed += folder.remove()
                del self.folders[folder]
                continue
            for part in [
                part
                for part in partitions
                if f"{folder.name}/{part.name}" not in referenced_folders
            ]:
                freed += part.remove()
                partitions.remove(part)
        return freed


_REGISTRIES_BY_TABLE: dict[tuple[str, str], WriteRegistry] = defaultdict(WriteRegistry)


def get_write_registry(spark: SparkSession, table_path: str) -> WriteRegistry:
    """Return the current Spark application's write registry for a table."""
    return _REGISTRIES_BY_TABLE[spark.sparkContext.applicationId, table_path]
