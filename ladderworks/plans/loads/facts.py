"""Writes to the ``participant_stats`` fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.bloom import BloomFilter
from ladderworks.operators.skew import skew_join
from ladderworks.operators.upsert import get_effective_writes, as_inserts, merge
from ladderworks.schemas import FACT_KEY
from ladderworks.sources.ranges import Extent, RangedTable
from ladderworks.sources.scratch import scratch_scope, stage_with_metrics
from ladderworks.sources.tables import FEW_ROWS, BatchId
from ladderworks.sources.warehouse import Warehouse


@scratch_scope()
def apply_changes(
    changes: DataFrame,
    extent: Extent,
    warehouse: Warehouse,
    batch: BatchId | None = None,
) -> None:
    """Atomically upsert staged net changes. ``extent`` holds the key statistics of their match ids.

    Only existing rows that are likely to match are merged. The first load writes the whole table. Later loads read only
    the affected match id ranges and write only the changed rows. If nothing changes, the table is left untouched.
    """
    facts = warehouse.facts
    if not facts.exists():
        bloom_filter = BloomFilter.of(changes.select(FACT_KEY), extent.rows)
        facts.rewrite(
            changes.select("match_id"),
            lambda existing: merge(bloom_filter.passed(existing), changes).unionByName(
                bloom_filter.stopped(existing)
            ),
            batch,
        )
    elif extent.rows:
        facts.append_staged(plan_writes(changes, extent, facts).drop("effect"), batch)


def plan_writes(changes: DataFrame, extent: Extent, facts: RangedTable) -> DataFrame:
    """Return the rows that the staged net changes would append to ``facts``, each with its ``effect``.

    For large change sets, a Bloom filter limits the shuffle to changes that are likely to match an existing row.
    """
    existing = facts.likely_among(changes, extent)
    if extent.rows <= FEW_ROWS:
        return get_effective_writes(existing, changes)
    existing, metrics = stage_with_metrics(existing, dense=True, count="count(*)")
    bloom_filter = BloomFilter.of(existing.select(FACT_KEY), metrics["count"])
    return get_effective_writes(existing, bloom_filter.passed(changes)).unionByName(
        as_inserts(bloom_filter.stopped(changes))
    )


def fill_ladder_placeholders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``lp`` and ``ladder_rank``, which the loads leave null, with each ranked player's points and rank.

    Returns the fact table, read back after the write.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    warehouse.facts.replace(
        with_standings(warehouse.facts.read(), warehouse.read_players())
    )
    return warehouse.read_facts()


def with_standings(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Set ``lp`` and ``ladder_rank`` from each player's best-ranked entry; unmatched players keep their values."""
    best_standings = players.groupBy("puuid").agg(
        expr("min(struct(leaderboard_rank, ladder_id, league_points)) AS best")
    )
    standing_cols = {
        "lp": expr("if(best IS NULL, lp, best.league_points)"),
        "ladder_rank": expr("if(best IS NULL, ladder_rank, best.leaderboard_rank)"),
    }
    return (
        skew_join(facts, best_standings, ["puuid"], "left")
        .withColumns(standing_cols)
        .select(facts.columns)
    )
