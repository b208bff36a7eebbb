"""Distributed greedy set cover: select a small number of sets that together cover every item."""

import heapq
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from ladderworks.operators.skew import HotKeys, find_hot_keys, skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.sources.scratch import checkpoint_rows

# A set's priority (``claim``) is its uncovered item count times this factor, minus its id, so ties go to the lowest id.
_PRIORITY_PER_ITEM = 2**40


def greedy_set_cover(
    sets: DataFrame, order_by: list[str], sets_per_block: int = 20_000
) -> DataFrame:
    """Select a cover with no redundant sets from ``sets``, whose rows each hold a short array of distinct ``items``.

    Returns the selected rows with ``sole_items``, the number of items that no other selected set covers.

    The result is a subset of the sequential greedy solution, which repeatedly selects the set with the most uncovered
    items, breaking ties by ``order_by``. Greedy always selects a set that outranks every set it shares an uncovered
    item with, so all such sets can be selected in parallel. Each iteration does this in blocks of ``sets_per_block``
    consecutive sets, and continues within each block as earlier selections make further sets safe to select.
    """
    sets = checkpoint_rows(
        Timeline.of(checkpoint_rows(sets.filter("size(items) > 0")), [], order_by)
        .numbered("id")
        .rows
    )
    hot_keys = find_hot_keys(sets.selectExpr("explode(items) AS item"), ["item"])

    uncovered = sets
    selections = [sets.select("id").limit(0)]
    while not uncovered.isEmpty():
        selections.append(
            checkpoint_rows(_select_safe_sets(uncovered, sets_per_block, hot_keys))
        )
        covered = (
            uncovered.join(selections[-1], "id", "left_semi")
            .selectExpr("explode(items) AS item")
            .distinct()
        )
        remaining = skew_join(
            uncovered.selectExpr("id", "explode(items) AS item"),
            covered,
            ["item"],
            "left_anti",
            hot_keys,
        )
        uncovered = checkpoint_rows(
            remaining.groupBy("id").agg(collect_list("item").alias("items"))
        )

    minimal_cover = _drop_redundant_sets(
        sets.join(reduce(DataFrame.union, selections), "id", "left_semi")
    )
    return sets.join(minimal_cover.select("id", "sole_items"), "id").drop("id")


def _select_safe_sets(
    sets: DataFrame, sets_per_block: int, hot_keys: HotKeys
) -> DataFrame:
    """Return the set ids safe to select in this iteration. An item's ``rival`` is its top priority in other blocks."""
    numbered = (
        Timeline.of(sets.select("id", "items"), [], ["id"]).numbered("place").rows
    )
    memberships = numbered.selectExpr(
        "id",
        f"(place - 1) DIV {sets_per_block} AS block",
        f"size(items) * {_PRIORITY_PER_ITEM} - id AS claim",
        "explode(items) AS item",
    )
    block_priorities = memberships.groupBy("item", "block").agg(
        expr("max(claim) AS claim")
    )
    top_two = expr(
        "slice(sort_array(collect_list(struct(claim, block)), false), 1, 2) AS best"
    )
    joined = skew_join(
        memberships,
        block_priorities.groupBy("item").agg(top_two),
        ["item"],
        hot=hot_keys,
    )
    rival_sql = "coalesce(get(filter(best, other -> other.block <> block), 0).claim, 0) AS rival"
    blocks = joined.selectExpr("block", "id", "item", rival_sql).groupBy("block")
    return blocks.applyInArrow(_make_greedy_solver(), "id BIGINT")


def _make_greedy_solver() -> Callable[[pa.Table], pa.Table]:
    """Return the per-block solver as a closure, so it is pickled by value and executors do not need this package."""

    def solve_block(memberships: pa.Table) -> pa.Table:
        items_by_set, competing_priorities = defaultdict(set), {}
        for set_id, item, competing_priority in zip(
            *memberships.select(["id", "item", "rival"]).to_pydict().values()
        ):
            items_by_set[set_id].add(item)
            competing_priorities[item] = competing_priority
        heap = sorted(
            (set_id - len(items) * _PRIORITY_PER_ITEM, set_id)
            for set_id, items in items_by_set.items()
        )
        covered, selected_ids = set(), []
        while heap:
            heap_key, set_id = heapq.heappop(heap)
            uncovered = items_by_set[set_id] - covered
            priority = len(uncovered) * _PRIORITY_PER_ITEM - set_id
            if not uncovered:
                continue
            if priority < -heap_key:
                heapq.heappush(heap, (-priority, set_id))
            elif all(competing_priorities[item] < priority for item in uncovered):
                selected_ids.append(set_id)
                covered |= uncovered
            else:
                # Defer this set, which depends on one in another block, and any lower-priority sets that overlap it.
                competing_priorities |= {
                    item: max(competing_priorities[item], priority)
                    for item in uncovered
                }
        return pa.table({"id": pa.array(selected_ids, pa.int64())})

    return solve_block


def _drop_redundant_sets(selected: DataFrame) -> DataFrame:
    """Keep one set per item, preferring non-redundant sets, until every remaining set uniquely covers an item."""
    scored = _with_votes(selected, "size(items)")
    while not scored.filter("sole_items = 0").isEmpty():
        scored = _with_votes(
            scored.filter("votes > 0"), "struct(sole_items > 0, size(items))"
        )
    return scored


def _with_votes(sets: DataFrame, score_sql: str) -> DataFrame:
    """Add ``sole_items`` and ``votes``, the number of items for which the set ranks highest by ``score_sql``."""
    candidates = sets.selectExpr(
        "explode(items) AS item",
        f"struct({score_sql} AS merit, xxhash64(id) AS lot, id) AS offer",
    )
    votes = (
        candidates.groupBy("item")
        .agg(expr("max(offer).id AS id"), expr("count(*) AS holders"))
        .drop("item")
    )
    sets_and_votes = sets.select("id", "items").unionByName(
        votes, allowMissingColumns=True
    )
    agg_exprs = [
        "first(items, true) AS items",
        "count(holders) AS votes",
        "count_if(holders = 1) AS sole_items",
    ]
    return checkpoint_rows(sets_and_votes.groupBy("id").agg(*map(expr, agg_exprs)))
