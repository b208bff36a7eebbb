"""Tests that diffs between table versions are exact and read only the range partitions written in between."""

from itertools import pairwise

import pytest

from ladderworks.sources.differences import diff_versions
from ladderworks.sources.ranges import RangedTable
from ladderworks.sources.tables import TOMBSTONE_COLUMN, Version
from tests.support import folders_read, settings, collect_tuples


def rows(spark, start: int, end: int, value_expr: str = "id", *extra_exprs: str):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"bigint({value_expr}) AS value", *extra_exprs
    )


def collect_diff(table, old_version: Version, new_version: Version) -> list[tuple]:
    changes_df = diff_versions(table, old_version, new_version, ["id"], ["value"])
    return collect_tuples(
        changes_df.selectExpr(
            "id", "change", "before.value AS before", "after.value AS after"
        )
    )


def diff_brute_force(before: dict, after: dict) -> list[tuple]:
    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    changed_keys = sorted({key for key, _ in before.items() ^ after.items()})
    return [
        (
            key,
            change_types[key in before, key in after],
            before.get(key),
            after.get(key),
        )
        for key in changed_keys
    ]


@pytest.fixture
def table(spark, tmp_path, small_ranges):
    table = RangedTable(spark, str(tmp_path / "table"), "id", identity=["id"])
    table.kept_versions = None
    table.replace(rows(spark, 0, 40))
    return table


def test_diff_matches_full_snapshot_comparison_for_each_write_type(spark, table):
    writes = [
        lambda: table.append(rows(spark, 6, 10, "if(id % 2 = 0, id, NULL)")),
        lambda: table.append(
            rows(spark, 15, 24, "NULL", f"true AS {TOMBSTONE_COLUMN}")
        ),
        lambda: table.append(rows(spark, 38, 60, "nullif(id, 50)")),
        table.compact,
    ]
    versions = [table.version()]
    for write in writes:
        write()
        versions.append(table.version())
    assert set(versions[0].cuts) - set(versions[-1].cuts) and set(
        versions[-1].cuts
    ) - set(versions[0].cuts)

    snapshots = {
        version.number: dict(collect_tuples(table.read(version)))
        for version in versions
    }
    for old_version, new_version in [*pairwise(versions), (versions[-1], versions[0])]:
        assert collect_diff(table, old_version, new_version) == diff_brute_force(
            snapshots[old_version.number], snapshots[new_version.number]
        )


def test_diff_handles_written_keys_exceeding_broadcast_threshold(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path), "id", identity=["id"])
    table.replace(rows(spark, 0, 1000))
    for step in (1, 2, 3):
        table.append(rows(spark, 10 * step, 10 * step + 20, f"-{step}"))
    old_version, new_version = table.versions(2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_diff(table, old_version, new_version) == [
            (n, "changed", -2 if n < 40 else n, -3) for n in range(30, 50)
        ]


def test_diff_reads_only_changed_partition(spark, table):
    old_version = table.version()
    table.append(rows(spark, 20, 21, "-1"))
    with folders_read(table) as scanned_folders:
        assert collect_diff(table, old_version, table.version()) == [
            (20, "changed", 20, -1)
        ]
    assert len(scanned_folders) == 2 and len(old_version.folders) == 5


def test_diff_is_empty_for_same_version_and_rejects_unpublished_version(table):
    assert collect_diff(table, table.version(), table.version()) == []
    with pytest.raises(ValueError, match="published"):
        collect_diff(table, Version(), table.version())


def test_rows_missing_from_replaced_group_are_reported_as_removed(spark, tmp_path):
    boards = RangedTable(spark, str(tmp_path), "board", identity=["board"])
    boards.replace(rows(spark, 0, 30, "id", "id DIV 3 AS board"))
    old_version = boards.version()
    boards.append(rows(spark, 4, 6, "4", "1L AS board"))
    changes_df = diff_versions(
        boards, old_version, boards.version(), ["board", "id"], ["value"]
    )
    assert collect_tuples(changes_df, "id", "change") == [
        (3, "removed"),
        (5, "changed"),
    ]
