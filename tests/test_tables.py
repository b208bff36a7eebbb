import random

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from ladderworks.sources.ranges import (
    MAX_FOLDERS_PER_RANGE,
    ROWS_PER_RANGE,
    RangedTable,
)
from ladderworks.sources.tables import TOMBSTONE_COLUMN, BatchId, Table
from tests.support import (
    folders_read,
    rows_written,
    settings,
    get_file_row_counts,
    collect_tuples,
)


def make_range_df(spark, start: int, end: int, value: str = "old", files: int = 1):
    return spark.range(start, end, numPartitions=files).withColumn("value", lit(value))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def ranged(spark, tmp_path):
    with settings(spark, {ROWS_PER_RANGE: "10"}):
        yield RangedTable(
            spark, str(tmp_path / "a ranged table"), "id", make_range_df(spark, 0, 0)
        )


def upsert(table, rows):
    keys_df = rows.select(table.key)
    table.rewrite(
        keys_df,
        lambda existing_df: existing_df.join(
            keys_df, table.key, "left_anti"
        ).unionByName(rows),
    )


def test_reading_an_unpublished_table_fails(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_initial_rows_are_used_until_first_write(spark, tmp_path):
    table = Table(spark, str(tmp_path), initial=make_range_df(spark, 0, 2))
    assert not table.exists() and table.read().count() == 2
    table.append(make_range_df(spark, 2, 3))
    assert collect_tuples(
        Table(spark, str(tmp_path), initial=make_range_df(spark, 7, 9)).read(), "id"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("kind, write", [("table", Table.replace), ("ranged", upsert)])
def test_failed_write_raises_and_preserves_existing_rows(spark, request, kind, write):
    table = request.getfixturevalue(kind)
    table.replace(make_range_df(spark, 0, 3))
    failing_df = make_range_df(spark, 0, 100, files=4).withColumn(
        "value", expr("if(id = 90, raise_error('full'), 'new')")
    )
    with pytest.raises(Exception, match="full"):
        write(table, failing_df)
    assert collect_tuples(table.read()) == [(0, "old"), (1, "old"), (2, "old")]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(make_range_df(spark, 0, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_rewrite_fails_on_concurrent_commit(spark, ranged):
    ranged.replace(make_range_df(spark, 0, 3))

    def delete_with_concurrent_append(existing_df):
        ranged.append(make_range_df(spark, 3, 4))
        return existing_df.limit(0)

    with pytest.raises(FileExistsError):
        ranged.rewrite(spark.range(1), delete_with_concurrent_append)
    assert ranged.read().count() == 4


@pytest.mark.parametrize("kind", ["table", "ranged"])
def test_replayed_batch_is_ignored(spark, request, kind):
    table = request.getfixturevalue(kind)
    for batch_id in (
        BatchId("s", 0),
        BatchId("s", 1),
        BatchId("s", 1),
        BatchId("other", 0),
    ):
        table.append(make_range_df(spark, 0, 1), batch_id)
    assert table.read().count() == 3


def test_append_missing_skips_commit_when_all_keys_exist(spark, ranged):
    for end in (2, 3, 3):
        ranged.append_missing(make_range_df(spark, 0, end))
    assert (ranged.read().count(), ranged.version().number) == (3, 2)


def test_upsert_reads_and_rewrites_only_affected_ranges(spark, ranged):
    ranged.replace(make_range_df(spark, 0, 200, files=3))
    original_folders = ranged.version().folders
    assert ranged.version().cuts == list(range(10, 200, 10))

    with folders_read(ranged) as scanned_folders:
        upsert(ranged, make_range_df(spark, 18, 22, "new"))
        upsert(ranged, make_range_df(spark, -5, 0, "new"))

    assert scanned_folders == set(original_folders) - set(ranged.version().folders)
    assert {original_folders[folder] for folder in scanned_folders} == {None, 10, 20}
    assert collect_tuples(ranged.read()) == [
        (n, "new" if n < 0 or 18 <= n < 22 else "old") for n in range(-5, 200)
    ]


def test_range_splits_on_growth_and_is_dropped_when_empty(spark, ranged):
    for start in (0, 15, 30):
        ranged.append(make_range_df(spark, start, start + 15))
    assert ranged.version().cuts == [10, 20, 30]
    ranged.rewrite(spark.range(0, 21, 20), lambda existing_df: existing_df.limit(0))
    assert ranged.version().cuts == [10, 30]
    ranged.append_missing(make_range_df(spark, 0, 45))
    assert collect_tuples(ranged.read(), "id") == [(n,) for n in range(45)]


def test_string_keys_are_partitioned_in_code_point_order(spark, tmp_path):
    keys = ["", " ", "A", "a", "a ", "é", "\uffff", "😀"]
    df = spark.range(1).select(
        explode(lit(keys)).alias("name"), lit("old").alias("value")
    )
    with settings(spark, {ROWS_PER_RANGE: "1"}):
        table = RangedTable(spark, str(tmp_path), "name", df.limit(0))
        table.replace(df)
    assert [
        collect_tuples(table.near(spark.range(1).select(lit(key))), "name")
        for key in keys
    ] == [[(k,)] for k in keys]


def test_append_missing_writes_only_new_rows_and_is_idempotent(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path), "id", "id BIGINT, value STRING")
    table.append_missing(make_range_df(spark, 0, 200_000))
    for end, expected_count in [(200_001, 1), (200_001, 0), (200_002, 1), (200_003, 1)]:
        with rows_written(table) as written_counts:
            table.append_missing(make_range_df(spark, 199_990, end))
        assert written_counts == [expected_count]
    assert sum(get_file_row_counts(table).values()) == table.read().count() == 200_003


def test_repeated_appends_bound_folder_count_without_rewriting_large_folder(
    spark, tmp_path
):
    table = RangedTable(spark, str(tmp_path), "id", make_range_df(spark, 0, 1000))
    table.append(make_range_df(spark, 0, 0))
    [large_folder] = table.version().folders
    for key in range(1000, 1016):
        table.append(make_range_df(spark, key, key + 1))
        version = table.version()
        assert (
            large_folder in version.folders
            and len(version.folders) <= MAX_FOLDERS_PER_RANGE
        )
        assert sum(version.row_counts.values()) == key + 1
    assert collect_tuples(table.read(), "id") == [(n,) for n in range(1016)]


def test_upserts_and_deletes_match_dict_model(spark, tmp_path):
    rng, model, peak_folder_count = (
        random.Random(3),
        dict.fromkeys(range(0, 240, 2), "old"),
        0,
    )
    table = RangedTable(
        spark,
        str(tmp_path),
        "id",
        make_range_df(spark, 0, 240).filter("id % 2 = 0"),
        identity=["id"],
    )
    with settings(spark, {ROWS_PER_RANGE: "60"}):
        for step in range(13):
            keys = rng.sample(range(8), 2) + (
                list(range(200, 500)) if step == 10 else [rng.randrange(230, 236)]
            )
            deleted_keys = [key for key in keys if rng.random() < 0.3]
            keys_df = spark.range(1).select(
                explode(lit(keys).cast("array<bigint>")).alias("id")
            )
            table.append(
                keys_df.withColumns(
                    {
                        TOMBSTONE_COLUMN: col("id").isin(deleted_keys),
                        "value": lit(str(step)),
                    }
                )
            )
            model = {
                key: value
                for key, value in (model | dict.fromkeys(keys, str(step))).items()
                if key not in deleted_keys
            }
            assert collect_tuples(Table(spark, table.path).read()) == sorted(
                model.items()
            )
            peak_folder_count = max(
                peak_folder_count, *map(len, table.version().ranges.values())
            )
    assert peak_folder_count == MAX_FOLDERS_PER_RANGE and len(table.version().cuts) > 1

    with pytest.raises(ValueError, match="compact"):
        table.locations()
    table.compact()
    assert collect_tuples(
        spark.read.schema("id BIGINT, value STRING").parquet(*table.locations())
    ) == sorted(model.items())
