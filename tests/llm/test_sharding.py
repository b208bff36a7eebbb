import bisect
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, xxhash64

from ladderworks.llm.balanced_tree import BalancedTree
from ladderworks.llm.queries import shard_manifest
from ladderworks.llm.sharding import (
    best_fit_decreasing,
    pack_evenly,
    pack_shards,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import settings, collect_tuples


def reference_best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Return the shard that naive best-fit decreasing assigns to each size, in descending size order."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, n) for n, free in enumerate(free_space) if free >= size),
            default=(capacity, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        assignments.append(shard)
    return assignments


def count_sizes(sizes: list[int]) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def assert_contiguous_slots(shard_slots: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=200))
def test_balanced_tree_matches_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for step, (is_insert, value) in enumerate(operations):
        if is_insert:
            tree.add((value, step))
            bisect.insort(keys, (value, step))
        else:
            index = bisect.bisect_left(keys, (value, 0))
            assert tree.pop_ceiling((value, 0)) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


def test_tree_stays_balanced_on_sorted_inserts():
    tree = BalancedTree()
    for key in range(4095):
        tree.add((key,))
    assert tree.height == 12


@given(st.lists(st.integers(1, 40), max_size=80), st.integers(1, 60))
def test_best_fit_decreasing_on_size_counts_matches_reference(sizes, capacity):
    packing = best_fit_decreasing(count_sizes(sizes), capacity)
    assignments = [
        packing.run_shards[bisect.bisect_left(packing.run_ends, rank + 1)]
        for rank in range(len(sizes))
    ]
    assert assignments == reference_best_fit_decreasing(sizes, capacity)


@given(st.lists(st.integers(1, 10**6), max_size=60), st.integers(1, 20))
def test_pack_evenly_preserves_total_size_within_shard_limit(sizes, num_shards):
    loads = pack_evenly(count_sizes(sizes), num_shards).loads
    assert len(loads) <= num_shards and sum(loads) == sum(sizes)


@given(
    st.lists(st.integers(1, 12) | st.integers(1, 400), max_size=80), st.integers(1, 20)
)
def test_pack_evenly_matches_reference_and_leaves_no_empty_shards(sizes, num_shards):
    sizes, num_shared = sorted(sizes, reverse=True), num_shards
    while sizes[num_shards - num_shared :] and sizes[
        num_shards - num_shared
    ] * num_shared > sum(sizes[num_shards - num_shared :]):
        num_shared -= 1
    free_space = [sum(sizes[num_shards - num_shared :]) // num_shared] * num_shards
    expected = []
    for size in sizes:
        expected.append(
            free_space.index(
                min(
                    (free for free in free_space if free >= size),
                    default=max(free_space),
                )
            )
        )
        free_space[expected[-1]] -= size

    packing = pack_evenly(count_sizes(sizes), num_shards)
    assert [
        packing.run_shards[bisect.bisect_left(packing.run_ends, n + 1)]
        for n in range(len(sizes))
    ] == expected
    assert len(packing.loads) == min(num_shards, len(sizes))


@pytest.mark.parametrize("groups", [16, 33, 161])
@pytest.mark.parametrize("size", [1, 7, 1000])
def test_equal_size_groups_are_balanced_across_all_shards(groups, size):
    loads = pack_evenly([(size, groups)], 16).loads
    assert len(loads) == 16 and max(loads) - min(loads) <= size


def test_pack_shards_matches_reference_when_hot_keys_are_split(
    spark, small_keys_are_hot
):
    rng = random.Random(1)
    texts = [
        "copied" if n % 3 == 0 else generate_text(n % 170, rng.choice([1, 3, 9]))
        for n in range(400)
    ]
    packed_df = pack_shards(documents(spark, list(enumerate(texts))), capacity=150)
    rows = packed_df.withColumn("hash", xxhash64("text")).collect()

    sizes = Counter()
    for row in rows:
        sizes[row.hash] += len(row.text) + 1
    expected = dict(
        zip(
            sorted(sizes, key=lambda key: (-sizes[key], key)),
            reference_best_fit_decreasing(list(sizes.values()), 150),
        )
    )
    assert len(rows) == 400 and all(row.shard == expected[row.hash] for row in rows)
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == sorted(
        rows, key=lambda row: (row.shard, row.doc_id)
    )


def test_slot_assignment_for_null_id_duplicates_is_spread_across_tasks(
    spark, small_keys_are_hot
):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [(n, generate_text(n, 3)) if n % 3 else (None, "copy") for n in range(600)],
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            pack_shards(docs_df, shards=4)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(rows) == 600
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    duplicates = [row for row in rows if row.doc_id is None]
    assert sorted((row.shard, row.slot) for row in duplicates) == [
        (duplicates[0].shard, slot) for slot in range(200)
    ]
    assert max(Counter(row.task for row in duplicates).values()) < 150


def test_oversized_group_does_not_skew_other_shards():
    assert pack_evenly([(5000, 1), (1, 300)], 4).loads == [5000, 100, 100, 100]


def test_assigns_slots_to_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, "é"),
        (3, "x"),
        (3, "x"),
        (3, "yy"),
        (4, "z" * 2_000_000),
    ]
    packed_df = pack_shards(with_clashing_columns(documents(spark, rows)), shards=16)
    assert collect_tuples(packed_df, "shard", "slot", "doc_id", "size") == [
        (0, 0, 4, 2_000_001),
        (1, 0, None, 3),
        (1, 1, None, 3),
        (2, 0, 3, 2),
        (2, 1, 3, 2),
        (3, 0, 3, 3),
        (4, 0, 1, 1),
        (4, 1, 2, 1),
    ]
    assert_extra_columns_preserved(packed_df, "size", "shard", "slot")


def test_supports_custom_group_and_size_columns(spark):
    docs_df = documents(spark, [(n, None) for n in range(6)])
    packed_df = pack_shards(
        docs_df, capacity=9, group=col("doc_id") % 2, size=nullif(col("doc_id"), lit(2))
    )
    expected = [(0, 1, 1), (1, 1, 0), (2, 1, 1), (3, 3, 0), (4, 4, 1), (5, 5, 0)]
    assert collect_tuples(packed_df, "doc_id", "size", "shard") == expected


@pytest.mark.parametrize("options", [{"shards": 4}, {"capacity": 10}])
def test_empty_input_returns_no_rows(spark, options):
    assert pack_shards(documents(spark, []), **options).collect() == []


@pytest.mark.parametrize("options", [{}, {"shards": 0}, {"shards": 2, "capacity": 2}])
def test_requires_exactly_one_positive_shard_count_or_capacity(spark, options):
    with pytest.raises(ValueError):
        pack_shards(documents(spark, []), **options)


def test_write_shards_partitions_by_shard_and_preserves_rows(spark, tmp_path):
    packed_df = pack_shards(
        documents(spark, [(n, generate_text(n, 5)) for n in range(50)]), shards=3
    )
    write_shards(packed_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *packed_df.columns
    ) == collect_tuples(packed_df)


def test_sample_manifest_is_balanced_and_colocates_duplicates(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    manifest_df = shard_manifest(spark, sample_dir)
    assert "text#" not in get_physical_plan(manifest_df)
    rows = manifest_df.collect()
    loads = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        loads[row.shard] += row.size
        shards_by_text[text].add(row.shard)
    assert len(rows) == len(texts) and sorted(loads) == list(range(16))
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
