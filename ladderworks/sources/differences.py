"""Diff two retained table versions, at a cost that scales with the data written between them.

Versions share unchanged folders, so a row can differ only if its identity key appears in a folder that belongs to just
one version. Only the key ranges containing those candidate keys are scanned, and only their rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ladderworks.sources.ranges import Extent, RangedTable
from ladderworks.sources.scratch import stage_with_metrics
from ladderworks.sources.tables import Version

_CHANGE_TYPE_SQL = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"


def diff_versions(
    table: RangedTable,
    old_version: Version,
    new_version: Version,
    key_cols: list[str],
    value_cols: list[str],
) -> DataFrame:
    """Return rows whose ``value_cols`` differ between two published versions of a table with an identity key.

    ``key_cols`` is the primary key, which includes the identity key. The result has the key, the ``change`` type
    (``added``, ``changed`` or ``removed``) and ``before`` and ``after`` structs, which are null if the row is absent.
    The comparison is null-safe. Rows rewritten with the same values, e.g. by compaction, are not reported.
    """
    if not (table.identity and old_version.number and new_version.number):
        raise ValueError(
            "Only published versions of a table with an identity can be compared"
        )
    # Without a layout, the folders are read unmerged, including superseded rows and tombstones.
    delta_version = Version(
        new_version.number,
        new_version.schema,
        dict.fromkeys(sorted(old_version.folders.keys() ^ new_version.folders.keys())),
    )
    candidate_keys = table.read(delta_version).select(table.identity).distinct()
    candidate_keys, metrics = stage_with_metrics(
        candidate_keys, extent=Extent.sql(table.key)
    )

    def read_candidates(version: Version, alias: str) -> DataFrame:
        return table.likely_among(candidate_keys, metrics["extent"], version).select(
            *key_cols, struct(*value_cols).alias(alias)
        )

    candidate_changes = (
        read_candidates(old_version, "before")
        .join(read_candidates(new_version, "after"), key_cols, "full")
        .filter("before IS DISTINCT FROM after")
    )
    # Drop the filter's false positives: the versions may be partitioned differently, so they can appear on one side only.
    changes = candidate_changes.join(candidate_keys, table.identity, "left_semi")
    return changes.selectExpr(
        *key_cols, f"{_CHANGE_TYPE_SQL} AS change", "before", "after"
    )
