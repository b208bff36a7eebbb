"""Range-partitioned tables with low write amplification.

Each range has a base folder, and new rows are appended as delta folders. To keep reads cheap, a write compacts the
latest deltas of a range that already has eight folders. It compacts the whole range once the deltas reach half the size
of the base, provided there are superseded rows to drop or the range needs to be split.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import StructType

from ladderworks.functions.ordering import bucket_index
from ladderworks.operators.bloom import BloomFilter
from ladderworks.sources.retention import get_write_registry
from ladderworks.sources.scratch import scratch_scope, stage_with_metrics
from ladderworks.sources.tables import (
    FEW_ROWS,
    TOMBSTONE_COLUMN,
    BatchId,
    Key,
    Table,
    Version,
    empty_frame,
    get_latest_writes,
    apply_writes,
    drop_tombstones,
)

# Session config: target row count per key range. A range is split once it reaches twice this size.
ROWS_PER_RANGE = "spark.ladderworks.rowsPerRange"
_DEFAULT_ROWS_PER_RANGE = 8_000_000
_SAMPLES_PER_RANGE = 16

MAX_FOLDERS_PER_RANGE = 8

# A task writes one file per range in its data. Above this limit, rows are repartitioned by range first.
_MAX_FILES_PER_TASK = 32

# Parquet's default 1 MB dictionary page fits about 12,000 player ids; a file with more falls back to plain encoding.
_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(16 * 2**20)}


class Extent(NamedTuple):
    """Row count and min/max key of a change set. Saves a Spark job when both keys fall in the same range."""

    rows: int
    low: Key
    high: Key

    @staticmethod
    def sql(key: str, condition: str = "true") -> str:
        """Build the SQL aggregate that computes these statistics for the rows matching ``condition``."""
        key_expr = f"if({condition}, {key}, NULL)"
        return f"struct(count_if({condition}) AS rows, min({key_expr}) AS low, max({key_expr}) AS high)"


class RangedTable(Table):
    """A table range-partitioned by ``key``, an integer or string SQL expression.

    The table is seeded from ``initial``, or starts empty if that is a schema. Ranges are pruned by the keys of each
    change, so unaffected ranges are never listed, read or written. In the methods below, ``keys_df`` is a single-column
    DataFrame of partition keys, roughly one per incoming row.

    If ``identity`` is set, new rows replace all existing rows with the same identity. Its columns must be non-null and
    determine the partition key. Files are written with a Parquet Bloom filter for each of the ``lookup_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        initial: DataFrame | StructType | str | None = None,
        identity: Sequence[str] = (),
        lookup_columns: Sequence[str] = (),
    ):
        self._starts_empty = isinstance(initial, StructType | str)
        super().__init__(
            spark, path, empty_frame(spark, initial) if self._starts_empty else initial
        )
        self.key = key
        self.identity = list(identity)
        self.lookup_columns = list(lookup_columns)

    def near(
        self,
        keys_df: DataFrame,
        extent: Extent | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read all rows of the ranges that the given keys fall into, as of ``version`` (default: latest)."""
        version = version or self.version()
        ranges = version.ranges
        return self._rows(
            version,
            [ranges[start] for start in _get_affected_ranges(version, keys_df, extent)],
        )

    def likely_among(
        self, lookup_df: DataFrame, extent: Extent, version: Version | None = None
    ) -> DataFrame:
        """Read all rows whose identity is in ``lookup_df`` (described by ``extent``), plus a few false positives.

        A Bloom filter is applied as each folder is scanned, so only candidate rows are shuffled for deduplication.
        """
        version = version or self.version()
        bloom_filter = BloomFilter.of(lookup_df.select(self.identity), extent.rows)
        in_key_bounds = expr(self.key).between(extent.low, extent.high)
        ranges = version.ranges
        affected = [
            ranges[start]
            for start in _get_affected_ranges(
                version, lookup_df.selectExpr(self.key), extent
            )
        ]
        if all(len(folders) < 2 for folders in affected):
            return bloom_filter.passed(
                self._rows(version, affected).filter(in_key_bounds)
            )
        writes = [
            bloom_filter.passed(df.filter(in_key_bounds))
            for df in self._writes(version, affected)
        ]
        return drop_tombstones(get_latest_writes(writes, self.identity))

    def missing(
        self, df: DataFrame, identity: list[str], extent: Extent | None = None
    ) -> DataFrame:
        """Anti-join ``df`` against the table on the ``identity`` columns, which must determine the partition key."""
        return df.join(
            self.near(df.selectExpr(self.key), extent), identity, "left_anti"
        ).select(df.columns)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the table with ``df``, computing new range boundaries."""
        version = self.version()
        if not version.holds(batch):
            bounds, count = self._new_cuts([], df.selectExpr(self.key))
            self._write(
                version,
                df,
                bounds,
                list(version.folders),
                batch,
                _can_skip_repartition(count, len(bounds) + 1),
            )

    def rewrite(
        self, keys_df: DataFrame, transform: Callable, batch: BatchId | None = None
    ) -> None:
        """Rewrite the ranges that the given keys fall into by applying ``transform`` to their rows."""
        version = self.version()
        if not version.holds(batch):
            ranges = version.ranges
            affected = [
                ranges[start] for start in _get_affected_ranges(version, keys_df)
            ]
            existing_df = self._rows(version, affected)
            bounds, count = self._new_cuts(
                version.cuts, existing_df.selectExpr(self.key).union(keys_df)
            )
            skip_shuffle = _can_skip_repartition(count, len(affected) + len(bounds))
            self._write(
                version,
                transform(existing_df),
                sorted({*version.cuts, *bounds}),
                list(chain(*affected)),
                batch,
                skip_shuffle,
            )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, extent: Extent | None = None
    ) -> None:
        """Append rows to their ranges. ``df`` is evaluated more than once, so it should be staged.

        If ``identity`` is set, this is an upsert and ``df`` may include ``TOMBSTONE_COLUMN``. Empty input is a no-op
        for a published table.
        """
        version = self.version()
        keys_df = df.selectExpr(self.key)
        if version.holds(batch):
            return
        if self.identity and TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        count = extent.rows if extent else None
        if version.number:
            if incoming_counts := _count_keys_per_range(version, keys_df, extent):
                self._add(version, df, incoming_counts, batch)
        elif self._starts_empty and extent and extent.rows < 2 * self._rows_per_range:
            self._write(
                version,
                self._combined(self.initial, df, count),
                [],
                [],
                batch,
                _can_skip_repartition(count, 1),
            )
        else:
            self.rewrite(
                keys_df, lambda initial: self._combined(initial, df, count), batch
            )

    @scratch_scope()
    def append_staged(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Stage ``df``, then :meth:`append` it. Use this when ``df`` is expensive to recompute."""
        staged_df, metrics = stage_with_metrics(
            df, dense=True, extent=Extent.sql(self.key)
        )
        self.append(staged_df, batch, metrics["extent"])

    def append_missing(self, df: DataFrame, extent: Extent | None = None) -> None:
        """Idempotently insert the rows whose key is not in the table yet. The key must be a plain column.

        If ``extent`` is provided, ``df`` is assumed to be staged already.
        """
        if extent and (not extent.rows or self._starts_empty and not self.exists()):
            self.append(df, extent=extent)
        else:
            self.append_staged(self.missing(df, [self.key], extent))

    def compact(self) -> None:
        """Compact each multi-folder range into a single folder without changing the table's contents."""
        version = self.version()
        if fragmented := [
            folders for folders in version.ranges.values() if len(folders) > 1
        ]:
            self._write(
                version,
                self._rows(version, fragmented),
                version.cuts,
                list(chain(*fragmented)),
                None,
            )

    @property
    def _rows_per_range(self) -> int:
        return int(self.spark.conf.get(ROWS_PER_RANGE, str(_DEFAULT_ROWS_PER_RANGE)))

    def _combined(
        self, initial: DataFrame, df: DataFrame, count: int | None
    ) -> DataFrame:
        if self.identity and not self._starts_empty:
            return drop_tombstones(apply_writes(initial, [df], self.identity, count))
        return initial.unionByName(drop_tombstones(df) if self.identity else df)

    def _add(
        self,
        version: Version,
        df: DataFrame,
        incoming_counts: dict[Key, int],
        batch: BatchId | None,
    ) -> None:
        """Write ``df``, merging in any folders that are due for compaction."""
        ranges = version.ranges
        starts = [None, *version.cuts]
        target_rows = self._rows_per_range
        base_folders, delta_folders, oversized = {}, [], set()
        for start, count in incoming_counts.items():
            base_count, *delta_counts = [
                version.row_counts.get(folder, target_rows) for folder in ranges[start]
            ] or [0]
            added_count = sum(delta_counts) + count
            is_oversized = base_count + added_count >= 2 * target_rows
            if 2 * added_count >= base_count and (self.identity or is_oversized):
                base_folders[start], num_retained = ranges[start][:1], 0
                oversized |= {start} if is_oversized else set()
            else:
                num_retained = _count_folders_to_keep(delta_counts, count)
            delta_folders.append(ranges[start][1 + num_retained :])

        def count_rows(folders: Iterable[str]) -> int:
            return sum(
                version.row_counts.get(folder, target_rows) for folder in folders
            )

        to_compact, new_count, bounds = (
            list(chain(*base_folders.values(), *delta_folders)),
            sum(incoming_counts.values()),
            [],
        )
        if oversized:
            keys_df = df.selectExpr(self.key).union(
                self._scan(version, to_compact).selectExpr(self.key)
            )
            bounds, _ = self._new_cuts(starts[1:], keys_df)
            bounds = [
                bound
                for bound in bounds
                if starts[bisect_right(starts, bound, 1) - 1] in oversized
            ]

        if self.identity:
            writes = [*self._writes(version, delta_folders), df]
            # Retain a tombstone as long as an older folder may still contain the deleted row.
            full_compaction_indexes = [
                index for index, start in enumerate(starts) if start in base_folders
            ]
            is_purgeable = expr(f"{TOMBSTONE_COLUMN} IS TRUE") & _range_index(
                expr(self.key), starts[1:]
            ).isin(full_compaction_indexes)
            if folders := list(chain(*base_folders.values())):
                df = apply_writes(
                    self._scan(version, folders),
                    writes,
                    self.identity,
                    new_count + count_rows(chain(*delta_folders)),
                )
            else:
                df = get_latest_writes(writes, self.identity)
            df = df.filter(~is_purgeable)
        elif to_compact:
            df = df.unionByName(self._scan(version, to_compact))

        columns = [field["name"] for field in version.schema["fields"]] + [
            TOMBSTONE_COLUMN
        ] * bool(self.identity)
        skip_shuffle = _can_skip_repartition(
            new_count + count_rows(to_compact), len(incoming_counts) + len(bounds)
        )
        self._write(
            version,
            df.select(columns),
            sorted({*starts[1:], *bounds}),
            to_compact,
            batch,
            skip_shuffle,
        )

    def _new_cuts(self, bounds: list, keys_df: DataFrame) -> tuple[list, int]:
        """Sample ``keys_df`` and return new boundaries that split oversized ranges, plus the estimated key count."""
        stride = min(_SAMPLES_PER_RANGE, self._rows_per_range)
        sample = sorted(
            key
            for (key,) in keys_df.dropna()
            .sample(stride / self._rows_per_range, seed=1)
            .collect()
        )
        keys_by_range = [
            list(keys)
            for _, keys in groupby(sample, lambda key: bisect_right(bounds, key))
        ]
        new_bounds = sorted(
            {
                key
                for keys in keys_by_range
                for key in keys[stride : len(keys) - stride + 1 : stride]
            }
        )
        return new_bounds, len(sample) * self._rows_per_range // stride

    def _write(
        self,
        base_version: Version,
        df: DataFrame,
        bounds: list,
        replaced_folders: list,
        batch: BatchId | None,
        skip_shuffle: bool = False,
    ) -> None:
        """Write ``df`` partitioned by the range ``bounds``, and publish it in place of ``replaced_folders``.

        Rows are repartitioned by range first, unless ``skip_shuffle`` is set.
        """
        ranged_df = df.withColumn("range", _range_index(expr(self.key), bounds))
        observation = Observation()
        output_df = (
            ranged_df if skip_shuffle else ranged_df.hint("rebalance", "range")
        ).observe(observation, F.count("*").alias("n"))
        options = _DICTIONARY_OPTIONS | _bloom_filter_options(self.lookup_columns)
        with self._new_folder() as folder:
            self._save(
                output_df.sortWithinPartitions("range", expr(self.key)),
                folder,
                ["range"],
                **options,
            )
            partitions = get_write_registry(self.spark, self.path).folders[folder] = (
                folder.children("range=*")
            )
            if len(partitions) > 1:
                range_counts = dict(
                    self.spark.read.parquet(folder.path)
                    .groupBy("range")
                    .count()
                    .collect()
                )
            else:
                range_counts = {
                    int(part.name.removeprefix("range=")): observation.get["n"]
                    for part in partitions
                }

            starts = [None, *bounds]
            replaced = set(replaced_folders)
            folders = {
                name: start
                for name, start in base_version.folders.items()
                if name not in replaced
            }
            row_counts = {
                name: count
                for name, count in base_version.row_counts.items()
                if name not in replaced
            }
            for index, row_count in sorted(range_counts.items()):
                name = f"{folder.name}/range={index}"
                folders[name], row_counts[name] = starts[index], row_count
            layout = {
                "key": self.key,
                "identity": self.identity,
                "lookup_columns": self.lookup_columns,
            }
            schema = df.drop(TOMBSTONE_COLUMN).schema.jsonValue()
            self._publish(
                base_version,
                Version(
                    schema=schema, folders=folders, row_counts=row_counts, layout=layout
                ),
                batch,
            )


def _can_skip_repartition(num_rows: int, num_ranges: int) -> bool:
    """Return whether writing ``num_rows`` to ``num_ranges`` yields reasonably sized files without a shuffle."""
    return num_ranges <= _MAX_FILES_PER_TASK and num_rows > num_ranges * FEW_ROWS


def _count_folders_to_keep(delta_counts: list[int], incoming_count: int) -> int:
    """Return how many of a range's delta folders to leave uncompacted, given their row counts.

    At the folder limit, the latest delta is compacted, as is each preceding one no larger than the output so far.
    """
    num_retained = len(delta_counts)
    if num_retained > MAX_FOLDERS_PER_RANGE - 2:
        num_retained = MAX_FOLDERS_PER_RANGE - 2
        while num_retained and delta_counts[num_retained - 1] <= incoming_count + sum(
            delta_counts[num_retained:]
        ):
            num_retained -= 1
    return num_retained


def _bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Build Parquet options for adaptive Bloom filters (2 KB to 4 MB per row group, omitted if dictionary-encoded)."""
    options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 * 2**20),
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "12"
    return options if columns else {}


def _range_index(key: Column, bounds: list) -> Column:
    array_type = (
        "array<string>" if bounds and isinstance(bounds[0], str) else "array<bigint>"
    )
    return bucket_index(
        key, from_json(lit(json.dumps(bounds)), array_type), len(bounds)
    )


def _count_keys_per_range(
    version: Version, keys_df: DataFrame, extent: Extent | None
) -> dict[Key, int]:
    """Return the number of keys in each affected range, indexed by range start."""
    bounds = version.cuts
    starts = [None, *bounds]
    if extent and not extent.rows:
        return {}
    if (
        extent
        and extent.low is not None
        and bisect_right(bounds, extent.low) == bisect_right(bounds, extent.high)
    ):
        return {starts[bisect_right(bounds, extent.low)]: extent.rows}
    counts_df = (
        keys_df.select(_range_index(keys_df[0], bounds).alias("number"))
        .groupBy("number")
        .count()
    )
    return {starts[index]: count for index, count in counts_df.collect()}


def _get_affected_ranges(
    version: Version, keys_df: DataFrame, extent: Extent | None = None
) -> list[Key]:
    return (
        list(_count_keys_per_range(version, keys_df, extent))
        if version.cuts
        else [None]
    )
