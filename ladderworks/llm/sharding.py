"""Assign documents to shards using best-fit decreasing bin packing, without splitting groups.

Groups of the same size are interchangeable, so packing needs only a histogram of group sizes, which has at most
sqrt(2 * total size) entries. Spark builds the histogram and ranks the groups; packing the histogram then maps ranges
of ranks to shards. The result is the same as placing the groups one at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from ladderworks.llm.balanced_tree import BalancedTree
from ladderworks.llm.frames import id_key, restore_columns, stash_columns, text_or_empty
from ladderworks.operators.skew import HotKeys, find_hot_keys, skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.sources.scratch import checkpoint_rows, stage, stage_with_metrics

SizeCounts = Sequence[tuple[int, int]]

_MEMBER_KEY = ["id_key", "group_key"]


@dataclass
class Packing:
    """Maps group ranks (1-based, largest first) to shards: the run ending at ``run_ends[i]`` to ``run_shards[i]``."""

    loads: list[int] = field(default_factory=list)
    run_ends: list[int] = field(default_factory=list)
    run_shards: list[int] = field(default_factory=list)

    def place(self, shard: int, num_groups: int, size: int) -> None:
        if shard == len(self.loads):
            self.loads.append(0)
        if self.run_shards[-1:] != [shard]:
            self.run_shards.append(shard)
            self.run_ends.append(self.run_ends[-1] if self.run_ends else 0)
        self.loads[shard] += num_groups * size
        self.run_ends[-1] += num_groups


def pack_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its 0-based position in the shard, ordered by ``doc_id``).

    Pass either a per-shard ``capacity`` to keep the shard count low, or a number of ``shards`` to balance the load.
    Rows with the same ``group`` (default: the text) share a shard. ``size`` defaults to the text's UTF-8 byte length
    plus one for a separator. A group that exceeds the capacity gets its own shard.

    The other columns are shuffled once. To build only a manifest, omit the text and pass ``size`` and ``group``.

    Null text is treated as empty, and very long text is only measured and hashed. Null groups form one group, sizes
    that are null or below 1 count as 1, and null ids sort first. Ties between equal-sized groups are broken by hash,
    and ties between shards by lowest shard id. Duplicate rows each get a slot. With fewer groups than shards, the last
    shards stay empty. Empty input gives empty output. Other columns are preserved unless an added one overwrites them.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    size = octet_length(text_or_empty()) + 1 if size is None else size
    df = stash_columns(
        docs,
        id_key().alias("id_key"),
        xxhash64(text_or_empty() if group is None else group).alias("group_key"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    members, metrics = stage_with_metrics(
        df.select(*_MEMBER_KEY, "size"), count="count(*)"
    )
    groups = stage(members.groupBy("group_key").agg(F.sum("size").alias("size")))

    size_counts = sorted(
        zip(*groups.groupBy("size").count().toArrow().to_pydict().values()),
        reverse=True,
    )
    packing = (
        best_fit_decreasing(size_counts, capacity)
        if capacity
        else pack_evenly(size_counts, shards)
    )

    hot_keys = find_hot_keys(members, ["group_key"], metrics["count"])
    sharded = skew_join(
        members.drop("size"),
        stage(_assign_group_shards(groups, packing)),
        ["group_key"],
        hot=hot_keys,
    )
    member_counts = stage(
        sharded.groupBy(*_MEMBER_KEY, "shard").agg(F.count("*").alias("repeats"))
    )
    slot_ranges = (
        Timeline.of(member_counts, ["shard"], _MEMBER_KEY)
        .running_sum(end_slot="repeats")
        .rows
    )
    joined = _join_slots(
        df, slot_ranges, find_hot_keys(members, _MEMBER_KEY, metrics["count"])
    )
    return restore_columns(
        joined.withColumn("slot", col("end_slot") - col("repeat")),
        "size",
        "shard",
        "slot",
    )


def write_shards(packed: DataFrame, path: str) -> None:
    """Write the result of :func:`pack_shards` to the new directory ``path`` as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Its files hold consecutive slots, in filename order.
    """
    sorted_docs = packed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(size_counts: SizeCounts, capacity: int) -> Packing:
    """Assign each group to the fullest shard it fits in, or to a new shard if there is none.

    ``size_counts`` holds (size, group count) pairs in descending order of size.
    """
    packing, free_space = Packing(), BalancedTree()
    for size, count in size_counts:
        while count:
            available, shard = free_space.pop_ceiling((size, 0)) or (
                capacity,
                len(packing.loads),
            )
            # The best-fit shard remains the best fit as it fills, so assign as many groups of this size as it can hold.
            num_assigned = min(count, max(1, available // size))
            packing.place(shard, num_assigned, size)
            count -= num_assigned
            if available > num_assigned * size:
                free_space.add((available - num_assigned * size, shard))
    return packing


def pack_evenly(size_counts: SizeCounts, shards: int) -> Packing:
    """Run best-fit decreasing on ``shards`` equal-capacity shards. A group that fits nowhere goes to the emptiest."""
    remaining_size = sum(size * count for size, count in size_counts)
    remaining_shards = shards
    for size, count in size_counts:
        if size * remaining_shards <= remaining_size:
            break
        # A group larger than the average load gets its own shard, so exclude both from the target capacity.
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    packing, free_space = Packing(), BalancedTree()
    for shard in range(shards):
        free_space.add((remaining_size // remaining_shards, shard))
    for size, count in size_counts:
        while count:
            available, shard = free_space.pop_ceiling(
                (min(size, free_space.last[0]), 0)
            )
            num_assigned = min(count, max(1, available // size))
            packing.place(shard, num_assigned, size)
            count -= num_assigned
            free_space.add((available - num_assigned * size, shard))
    return packing


def _join_slots(df: DataFrame, slot_ranges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join rows to their slot ranges and add ``repeat``, the row number within each (id, group) key.

    One key can cover much of the input, e.g. a heavily duplicated text with null ids. Hot keys are numbered in slices.
    """
    row_number = F.row_number().over(Window.partitionBy(*_MEMBER_KEY).orderBy(lit(0)))
    is_hot = hot_keys.contain(_MEMBER_KEY) if hot_keys else lit(False)
    regular_rows = (
        df.filter(~is_hot)
        .join(slot_ranges, _MEMBER_KEY)
        .withColumn("repeat", row_number)
    )
    if not hot_keys:
        return regular_rows
    hot_rows = checkpoint_rows(
        df.filter(is_hot).withColumn("copy", monotonically_increasing_id())
    )
    numbered_hot_rows = (
        Timeline.of(hot_rows, _MEMBER_KEY, ["copy"])
        .numbered("repeat")
        .rows.drop("copy")
    )
    # Safe to broadcast: there is one slot range per hot key, so at most two per shuffle partition.
    return regular_rows.unionByName(
        numbered_hot_rows.join(broadcast(slot_ranges.filter(is_hot)), _MEMBER_KEY)
    )


def _assign_group_shards(groups: DataFrame, packing: Packing) -> DataFrame:
    runs_bc = groups.sparkSession.sparkContext.broadcast(
        (np.array(packing.run_ends), np.array(packing.run_shards))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        run_ends, run_shards = runs_bc.value
        return pa.array(
            run_shards[np.searchsorted(run_ends, ranks.to_numpy())], pa.int32()
        )

    ranked = Timeline.of(groups, [], ["~size", "group_key"]).numbered("rank").rows
    return ranked.select("group_key", lookup_shard("rank").alias("shard"))
