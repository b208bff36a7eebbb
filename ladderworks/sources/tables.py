"""Versioned tables with atomic writes on plain files.

Spark's overwrite mode deletes a table before it writes the new rows, so a failure loses both. Here every
write goes to a new folder, and becomes visible only once a small version file references it::

    players/
        _versions/000000000002.json    manifest of the table's current folders
        3f9c.../range=0/part-00000...parquet

Files are immutable and the latest few versions stay readable, so readers are isolated from writes. A table supports one
writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from ladderworks.operators.bloom import BloomFilter
from ladderworks.sources import files
from ladderworks.sources.files import OwnPath, Size
from ladderworks.sources.retention import get_write_registry
from ladderworks.sources.scratch import tidying

# Session config: number of recent table versions to retain. Older versions expire after each write.
KEPT_VERSIONS = "spark.ladderworks.keptVersions"
_DEFAULT_KEPT_VERSIONS = 5

# Session config: grace period before a superseded version can expire automatically, however many writes follow.
READER_GRACE_SECONDS = "spark.ladderworks.readerGraceSeconds"

# Delete marker: a row with this column set to true supersedes the existing row and is excluded from reads.
TOMBSTONE_COLUMN = "_removed"

# Up to this row count, a broadcast or shuffle is cheaper than the work needed to avoid it.
FEW_ROWS = 20_000

_FOLDER_NAME_PATTERN = "[0-9a-f]" * 32

Key = int | str | None


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch for idempotent writes. A table tracks each stream's last committed batch and skips replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. Version 0 means that nothing has been published yet.

    ``folders`` maps each data folder, oldest first, to the start key of its range, if any. ``row_counts`` and
    ``layout`` apply only to range-partitioned tables.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, Key] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)

    @property
    def cuts(self) -> list:
        return sorted(set(self.folders.values()) - {None})

    @property
    def ranges(self) -> dict[Key, list[str]]:
        """The data folders grouped by range start key."""
        ranges = defaultdict(list)
        for folder, start in self.folders.items():
            ranges[start].append(folder)
        return ranges

    def holds(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def get_latest_writes(
    writes: Sequence[DataFrame], identity: Sequence[str]
) -> DataFrame:
    """For each ``identity`` value, return its rows from the latest of the ``writes`` that contains it."""
    if len(writes) == 1:
        return writes[0]
    sequenced_df = reduce(
        DataFrame.unionByName,
        [df.withColumn("_write", lit(i)) for i, df in enumerate(writes)],
    )
    latest_write = F.max("_write").over(Window.partitionBy(*identity))
    return (
        sequenced_df.withColumn("_last", latest_write)
        .filter("_write = _last")
        .drop("_write", "_last")
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstone rows and drop ``TOMBSTONE_COLUMN``."""
    return df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)


def apply_writes(
    base_df: DataFrame,
    writes: Sequence[DataFrame],
    identity: Sequence[str],
    write_row_count: int | None = None,
) -> DataFrame:
    """Upsert ``writes`` into ``base_df``, retaining tombstones. Pass ``write_row_count`` to avoid a count job.

    Only the base rows that are likely to be replaced are shuffled. The rest pass through unchanged.
    """
    write_keys_df = reduce(
        DataFrame.union, [write_df.select(*identity) for write_df in writes]
    )
    write_row_count = (
        write_keys_df.count() if write_row_count is None else write_row_count
    )
    base_df = base_df.withColumn(TOMBSTONE_COLUMN, lit(False))
    if write_row_count <= FEW_ROWS:
        unchanged_df = base_df.join(
            broadcast(write_keys_df), list(identity), "left_anti"
        ).select(base_df.columns)
        return unchanged_df.unionByName(get_latest_writes(writes, identity))
    bloom_filter = BloomFilter.of(write_keys_df, write_row_count)
    return bloom_filter.stopped(base_df).unionByName(
        get_latest_writes([bloom_filter.passed(base_df), *writes], identity)
    )


class Table:
    """A versioned, file-based table. Set ``kept_versions`` to None to expire versions only via :meth:`expire`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.initial = initial
        self.file_format = file_format
        self.kept_versions: int | None = int(
            spark.conf.get(KEPT_VERSIONS, str(_DEFAULT_KEPT_VERSIONS))
        )
        self.grace_seconds = float(spark.conf.get(READER_GRACE_SECONDS, "0"))

    def version(self) -> Version:
        """Return the latest published version."""
        name = files.get_max_file_name(self.spark, f"{self.path}/_versions/*.json")
        return self._read_version(name) if name else Version()

    def versions(self, count: int) -> list[Version]:
        """Return up to ``count`` of the latest unexpired versions, oldest first."""
        if count < 1:
            raise ValueError("At least one version of a table must be kept")
        latest = self.version()
        earlier_files = map(
            _version_file_name, range(max(1, latest.number - count + 1), latest.number)
        )
        existing_files = [
            name
            for name in earlier_files
            if files.exists(self.spark, f"{self.path}/_versions/{name}")
        ]
        return (
            [*map(self._read_version, existing_files), latest] if latest.number else []
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def locations(self) -> list[str]:
        """Return the folder paths that contain exactly the current rows, for external readers."""
        version = self.version()
        if version.layout.get("identity") and len(version.ranges) < len(
            version.folders
        ):
            raise ValueError(f"{self.path} holds replaced rows; compact it first")
        return [f"{self.path}/{folder}" for folder in version.folders]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), or return ``initial`` before the first write.

        The result is a snapshot: it is unaffected by later writes and stays valid until that version expires.
        """
        version = version or self.version()
        return self._rows(version, version.ranges.values())

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the table with ``df``. Tables written with ``partition_by`` only support overwrites."""
        version = self.version()
        if not version.holds(batch):
            with self._new_folder() as folder:
                self._save(df, folder, partition_by)
                self._publish(
                    version,
                    Version(schema=df.schema.jsonValue(), folders={folder.name: None}),
                    batch,
                )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` without reading the existing rows."""
        version = self.version()
        if not version.number and self.initial is not None:
            df = self.initial.unionByName(df)
        if not version.holds(batch):
            with self._new_folder() as folder:
                self._save(df, folder)
                snapshot = Version(
                    schema=df.schema.jsonValue(),
                    folders=version.folders | {folder.name: None},
                )
                self._publish(version, snapshot, batch)

    def mark(self, batch: BatchId) -> None:
        """Commit a metadata-only version to record a ``batch`` that made no changes to the published table."""
        version = self.version()
        if version.number and not version.holds(batch):
            self._publish(version, version, batch)

    def expire(self, versions_to_keep: int) -> Size:
        """Delete this run's files not needed by the latest ``versions_to_keep`` versions; return the storage freed.

        This includes the output of failed writes. Files from earlier runs are not deleted; :meth:`unused` lists them.
        """
        retained = self.versions(versions_to_keep)
        referenced = {folder for version in retained for folder in version.folders}
        return get_write_registry(self.spark, self.path).remove_except(
            {version.number for version in retained}, referenced
        )

    def unused(self, versions_to_keep: int) -> list[str]:
        """List the paths that the retained versions do not need. Delete them in order, while no writer is active."""
        retained = self.versions(versions_to_keep)
        referenced = {
            name
            for version in retained
            for name in [
                f"_versions/{_version_file_name(version.number)}",
                *version.folders,
            ]
        }
        partitioned = {name.partition("/")[0] for name in referenced if "/" in name}
        candidates = [
            f"_versions/{name}"
            for name in files.names(
                self.spark, f"{self.path}/_versions/*.{{json,draft}}"
            )
        ]
        for folder in files.names(self.spark, f"{self.path}/{_FOLDER_NAME_PATTERN}"):
            partitions = (
                files.names(self.spark, f"{self.path}/{folder}/range=*")
                if folder in partitioned
                else []
            )
            candidates += [f"{folder}/{name}" for name in partitions] or [folder]
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def _read_version(self, name: str) -> Version:
        return Version(
            **json.loads(files.read_text(self.spark, f"{self.path}/_versions/{name}"))
        )

    def _rows(self, version: Version, ranges: Iterable[list[str]]) -> DataFrame:
        if not version.number:
            if self.initial is None:
                raise FileNotFoundError(f"Nothing has been published at {self.path}")
            return self.initial
        identity = version.layout.get("identity")
        scan_ranges = []
        merge_ranges = []
        for folders in ranges:
            (merge_ranges if identity and len(folders) > 1 else scan_ranges).append(
                folders
            )
        df = self._scan(version, chain.from_iterable(scan_ranges))
        if not merge_ranges:
            return df
        base_df = self._scan(version, [folders[0] for folders in merge_ranges])
        delta_folders = [folders[1:] for folders in merge_ranges]
        counts = [
            version.row_counts.get(folder)
            for folder in chain.from_iterable(delta_folders)
        ]
        merged_df = apply_writes(
            base_df,
            self._writes(version, delta_folders),
            identity,
            None if None in counts else sum(counts),
        )
        return df.union(drop_tombstones(merged_df))

    def _writes(self, version: Version, ranges: Iterable[list[str]]) -> list[DataFrame]:
        """Read the nth folder of every range into the nth DataFrame, including ``TOMBSTONE_COLUMN``."""
        return [
            self._scan(version, filter(None, folders), TOMBSTONE_COLUMN)
            for folders in zip_longest(*ranges)
        ]

    def _scan(
        self, version: Version, folders: Iterable[str], *flag_columns: str
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        schema = StructType.fromJson(version.schema)
        for column in flag_columns:
            schema.add(column, "boolean")
        reader = self.spark.read.options(**files.FORMAT_OPTIONS[self.file_format])
        return (
            reader.load(paths, self.file_format, schema)
            if paths
            else empty_frame(self.spark, schema)
        )

    @contextmanager
    def _new_folder(self) -> Iterator[OwnPath]:
        """Yield a new folder path to write and publish, then expire unneeded files on success or failure."""
        folder = files.new_folder_path(self.spark, self.path)
        registry = get_write_registry(self.spark, self.path)
        try:
            yield folder
        finally:
            registry.folders.setdefault(folder, [])
            if self.kept_versions:
                with tidying(self.path):
                    self.expire(
                        max(
                            self.kept_versions,
                            registry.current_within(self.grace_seconds),
                        )
                    )
            # Straggler tasks of a failed job may recreate the folder, so re-register it for the next expiry.
            registry.folders.setdefault(folder, [])

    def _save(
        self,
        df: DataFrame,
        folder: OwnPath,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        options |= files.FORMAT_OPTIONS[self.file_format]
        df.write.save(
            folder.path,
            self.file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )

    def _publish(
        self, base_version: Version, snapshot: Version, batch: BatchId | None
    ) -> None:
        last_batches = base_version.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        version = replace(
            snapshot, number=base_version.number + 1, last_batches=last_batches
        )
        path = f"{self.path}/_versions/{_version_file_name(version.number)}"
        registry = get_write_registry(self.spark, self.path)
        registry.add_version(
            version.number,
            files.create_text(self.spark, path, json.dumps(asdict(version))),
        )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
