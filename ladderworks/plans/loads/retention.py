"""Snapshot retention: keep the latest table snapshots readable across loads and reclaim storage from expired ones."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ladderworks.operators.counts import log_counts
from ladderworks.operators.timeline import Timeline
from ladderworks.plans.loads.batches import load_batches
from ladderworks.plans.loads.leaderboards import load_ladders
from ladderworks.schemas import (
    COUNTERS,
    FACT_KEY,
    LEADERBOARD_SIZE,
    PARTICIPANT_STATS_SCHEMA,
    PLAYERS_SCHEMA,
)
from ladderworks.sources.differences import diff_versions
from ladderworks.sources.files import Size
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import scratch_scope, stage_with_metrics
from ladderworks.sources.tables import BatchId, Table, Version
from ladderworks.sources.warehouse import Warehouse

LoadFn = Callable[[BatchId], object]
Snapshots = dict[int, Version]


def fact_table_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    loads: int = 6,
    kept_states: int = 3,
) -> DataFrame:
    """Upsert pending batches over several ``loads``, retaining only the last ``kept_states`` snapshots.

    Every load creates a snapshot, even if it is a no-op, and snapshots share unchanged files. Files that no retained
    snapshot references are deleted after each load, and the reclaimed storage is logged at the end. Rerunning or
    resuming on the same batches produces the same snapshots. Returns the retained snapshots' rows with ``state_no``.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    snapshots = _load_facts(
        read_table(spark, data_dir, "participant_batches"),
        warehouse,
        loads,
        kept_states,
    )
    return _read_snapshots(warehouse.facts, snapshots, PARTICIPANT_STATS_SCHEMA.names)


def fact_state_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    loads: int = 6,
    kept_states: int = 3,
) -> DataFrame:
    """Run the same loads as ``fact_table_retention`` and return the changes between consecutive retained snapshots.

    A replica can apply this change feed without rescanning the fact table. Each row has its ``state_no``, ``change``
    type, and old and new counters. Writes within a load are collapsed to their net change. Nothing is loaded if the
    warehouse has already ingested the batches.
    """
    if loads < 2 or kept_states < 2:
        raise ValueError("It takes two loads and two kept states to compare any")
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    snapshots = _load_facts(
        read_table(spark, data_dir, "participant_batches"),
        warehouse,
        loads,
        kept_states,
    )
    old_counters = [f"before.{name} AS old_{name}" for name in COUNTERS]
    diffs = [
        diff_versions(
            warehouse.facts, old_version, new_version, FACT_KEY, COUNTERS
        ).withColumn("state_no", lit(state_no))
        for (_, old_version), (state_no, new_version) in pairwise(snapshots.items())
    ]
    if not diffs:
        raise ValueError("Only one state of these loads is left in the warehouse")
    return reduce(DataFrame.union, diffs).selectExpr(
        "state_no", *FACT_KEY, "change", *old_counters, "after.*"
    )


def leaderboard_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    loads: int = 4,
    kept_states: int = 2,
) -> DataFrame:
    """Refresh the leaderboards over several ``loads``, retaining only the last ``kept_states`` snapshots.

    Responses are loaded in arrival order. Each snapshot writes only the changed ladders, so a page served from the
    previous snapshot stays consistent even if a refresh fails. Files from failed refreshes and expired snapshots are
    deleted. Returns the retained snapshots' rows with ``state_no``.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    series_id, chunks = batch_runs(
        read_table(spark, data_dir, "ladder_fetches"), loads, "fetch_seq", "fetch_seq"
    )
    load_fns = [
        partial(load_ladders, chunk, warehouse, LEADERBOARD_SIZE) for chunk in chunks
    ]
    snapshots = load_with_snapshots(
        "leaderboard retention", warehouse.players, series_id, load_fns, kept_states
    )
    return _read_snapshots(warehouse.players, snapshots, PLAYERS_SCHEMA.names)


def load_with_snapshots(
    label: str,
    table: Table,
    series_id: str,
    load_fns: Sequence[LoadFn],
    kept_states: int,
) -> Snapshots:
    """Create one snapshot of ``table`` per load function and return the retained ones, keyed by 1-based load number.

    Each function receives its batch ID within the series and writes at most once. Cleanup is logged under ``label``.
    """
    if kept_states < 1:
        raise ValueError("kept_states must be positive")
    table.kept_versions, freed = None, Size()
    if not table.exists():
        table.replace(table.read())
    for state_no, load_fn in enumerate(load_fns, 1):
        load_fn(BatchId(series_id, state_no))
        table.mark(BatchId(series_id, state_no))
        freed += table.expire(kept_states)
    unused_count = len(table.unused(kept_states))
    log_counts(
        label,
        {
            "freed_files": freed.files,
            "freed_bytes": freed.bytes,
            "unused_paths": unused_count,
        },
    )

    # Unrelated loads carry the last snapshot number forward, so use the earliest version with each number.
    snapshots = {
        version.last_batches.get(series_id): version
        for version in reversed(table.versions(kept_states))
    }
    return {
        state_no: version
        for state_no, version in reversed(snapshots.items())
        if state_no
    }


@scratch_scope()
def batch_runs(
    rows: DataFrame, parts: int, batch: str = "batch_id", sequence: str = "row_seq"
) -> tuple[str, list[DataFrame]]:
    """Split ``rows`` on the ``batch`` column into ``parts`` contiguous chunks of whole batches.

    Chunk sizes differ by at most one batch, with larger chunks first. Returns ``(series_id, chunks)``, where the series
    ID changes whenever the rows' ``sequence`` numbers do.
    """
    if parts < 1:
        raise ValueError("The number of loads must be positive")
    batch_ids = rows.groupBy(batch).agg(expr(f"sum(hash({sequence})) AS checksum"))
    batch_ids, metrics = stage_with_metrics(
        batch_ids,
        count="count(*)",
        checksum=f"coalesce(bit_xor(xxhash64({batch}, checksum)), 0)",
    )
    chunk_size, remainder = divmod(metrics["count"], parts)
    offsets = list(
        accumulate((chunk_size + (i < remainder) for i in range(parts)), initial=0)
    )

    numbered = Timeline.of(batch_ids, [], [batch]).numbered("place").rows
    boundaries = numbered.filter(
        col("place").isin(offsets) | (col("place") - 1).isin(offsets)
    )
    id_by_position = dict(boundaries.select("place", batch).collect())
    chunks = [
        (
            rows.filter(
                col(batch).between(id_by_position[start + 1], id_by_position[end])
            )
            if start < end
            else rows.limit(0)
        )
        for start, end in pairwise(offsets)
    ]
    return f"batches-{parts}-{metrics['checksum'] % 2**64:016x}", chunks


def _load_facts(
    batches: DataFrame, warehouse: Warehouse, num_loads: int, kept_states: int
) -> Snapshots:
    series_id, chunks = batch_runs(batches, num_loads)
    load_fns = [partial(load_batches, chunk, warehouse) for chunk in chunks]
    return load_with_snapshots(
        "fact table retention", warehouse.facts, series_id, load_fns, kept_states
    )


def _read_snapshots(
    table: Table, snapshots: Snapshots, columns: list[str]
) -> DataFrame:
    dfs = [
        table.read(version).select(lit(state_no).alias("state_no"), *columns)
        for state_no, version in snapshots.items()
    ]
    return reduce(DataFrame.union, dfs)
