"""Champion recommendations using item-based collaborative filtering."""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.plans.models.evaluation import held_out
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows, stage

log = logging.getLogger(__name__)

# The k in k-NN: how many of its most frequently co-occurring champions each champion votes for.
NUM_NEIGHBORS = 40
# The champion co-occurrence matrix is computed in square tiles, one batch of players per matrix product.
_TILE_SIZE = 512
_PLAYERS_PER_PRODUCT = 4096
_TILE_KEY = ["own_block", "other_block"]
_PAIRS_SCHEMA = "champion INT, other INT, count BIGINT"


def champion_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    neighbors: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Recommend the ``count`` new champions each player is most likely to play next.

    Logs the hit count on the holdout matches alongside a popularity baseline.
    """
    return recommend(read_table(spark, data_dir, "participant_stats"), count, neighbors)


def recommend(
    facts: DataFrame, count: int, neighbors: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return each player's top unplayed champions by ``pick_rank``, training without the holdout matches.

    Uses a k-NN model over all champions, stored as a table. Each of a player's champions votes for its ``neighbors``,
    weighted by the share of its players who also play them. Champions without votes rank last, by play count.
    """
    picks = facts.filter("champion_name IS NOT NULL").select("*", held_out())
    play_counts = checkpoint_rows(
        picks.filter("NOT held_out").groupBy("champion_name").count()
    )
    champions = (
        Timeline.of(play_counts, [], ["-count", "champion_name"]).numbered("place").rows
    )
    champions = stage(
        champions.selectExpr("champion_name", "int(place - 1) AS champion")
    )
    pools = stage(_build_champion_pools(skew_join(picks, champions, ["champion_name"])))

    unplayed_sql = f"array_except(sequence(0, least(size(played) + {count}, {champions.count()}) - 1), played)"
    candidates = pools.join(
        _rank_candidates(pools, stage(_find_neighbors(pools, neighbors)), count),
        "puuid",
        "left",
    )
    recommendations = checkpoint_rows(
        candidates.selectExpr(
            "puuid",
            "played_later",
            f"slice(array_union(coalesce(suggestions, array()), {unplayed_sql}), 1, {count}) AS recommended",
            f"slice({unplayed_sql}, 1, {count}) AS most_played",
        )
    )
    hit_aggs = [
        f"sum(size(array_intersect({name}, played_later))) AS {name}"
        for name in ("recommended", "most_played")
    ]
    log.info(
        "recommendation hits in held-out matches: %s",
        recommendations.selectExpr(hit_aggs).first().asDict(),
    )

    ranked = recommendations.selectExpr(
        "puuid", "posexplode(recommended) AS (position, champion)"
    )
    with_names = skew_join(ranked, champions, ["champion"])
    return with_names.selectExpr("puuid", "position + 1 AS pick_rank", "champion_name")


def _build_champion_pools(picks: DataFrame) -> DataFrame:
    """Collect each player's champions from the training set, and those they play only in the holdout set."""
    play_counts = picks.groupBy("puuid", "champion").agg(
        expr("count_if(NOT held_out) AS plays")
    )
    pools = play_counts.groupBy("puuid").agg(
        expr("collect_list(champion) FILTER (WHERE plays > 0) AS played"),
        expr("collect_list(champion) FILTER (WHERE plays = 0) AS played_later"),
    )
    return pools.filter("size(played) > 0")


def _find_neighbors(pools: DataFrame, count: int) -> DataFrame:
    """Find each champion's top ``count`` co-occurring champions, with their ``vote`` weight in parts per million."""
    player_counts = (
        pools.selectExpr("explode(played) AS champion")
        .groupBy("champion")
        .agg(expr("count(*) AS players"))
    )
    rank = expr("row_number() OVER (PARTITION BY champion ORDER BY count DESC, other)")
    top_pairs = (
        _count_cooccurrences(pools, count)
        .withColumn("place", rank)
        .filter(f"place <= {count}")
    )
    votes = expr(
        "collect_list(struct(other, 1000000 * count DIV players AS vote)) AS votes"
    )
    return top_pairs.join(player_counts, "champion").groupBy("champion").agg(votes)


def _count_cooccurrences(pools: DataFrame, count: int) -> DataFrame:
    """Count players of both ``champion`` and ``other``, for all pairs that could be in a champion's top ``count``.

    A tile processed by a single task returns only its local top pairs. Hot tiles are salted by player across
    several tasks, so their partial counts are all kept and then summed.
    """
    tiles = _explode_to_tiles(pools)
    hot_keys = find_hot_keys(tiles, _TILE_KEY)
    is_hot = hot_keys.contain(_TILE_KEY) if hot_keys else lit(False)
    salt = pmod(
        F.hash("puuid"),
        lit(int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    unsalted_counts = (
        tiles.filter(~is_hot)
        .drop("puuid")
        .groupBy(_TILE_KEY)
        .applyInArrow(_make_tile_counter(count), _PAIRS_SCHEMA)
    )
    salted = tiles.filter(is_hot).withColumn("salt", salt).drop("puuid")
    partial_counts = salted.groupBy(*_TILE_KEY, "salt").applyInArrow(
        _make_tile_counter(_TILE_SIZE), _PAIRS_SCHEMA
    )
    return unsalted_counts.unionByName(
        partial_counts.groupBy("champion", "other").agg(expr("sum(count) AS count"))
    )


def _explode_to_tiles(pools: DataFrame) -> DataFrame:
    """Explode to one row per player and tile, with the player's champions on each axis as ``own`` and ``others``."""
    block_ids_sql = (
        f"array_distinct(transform(played, champion -> champion DIV {_TILE_SIZE}))"
    )
    block_sql = (
        f"struct(block, filter(played, champion -> champion DIV {_TILE_SIZE} = block))"
    )
    return (
        pools.selectExpr(
            "puuid", f"transform({block_ids_sql}, block -> {block_sql}) AS parts"
        )
        .selectExpr("puuid", "parts", "inline(parts) AS (own_block, own)")
        .selectExpr(
            "puuid", "own_block", "own", "inline(parts) AS (other_block, others)"
        )
    )


def _make_tile_counter(top_k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that counts co-occurrences in one tile and returns each champion's ``top_k`` pairs."""

    def build_incidence_matrix(pools: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(pools), _TILE_SIZE), np.float32)
        player_idx = np.repeat(np.arange(len(pools)), pools.value_lengths().to_numpy())
        matrix[player_idx, pools.flatten().to_numpy() % _TILE_SIZE] = 1
        return matrix

    def count_tile_pairs(tile: pa.Table) -> pa.Table:
        row_offset, col_offset = (
            _TILE_SIZE * tile[block_col][0].as_py() for block_col in _TILE_KEY
        )
        counts = np.zeros((_TILE_SIZE, _TILE_SIZE), np.int64)
        for batch in tile.to_batches(_PLAYERS_PER_PRODUCT):
            # Per-batch counts are small enough to be exact in float32.
            counts += (
                build_incidence_matrix(batch["own"]).T
                @ build_incidence_matrix(batch["others"])
            ).astype(np.int64)
        if row_offset == col_offset:
            np.fill_diagonal(counts, 0)
        np.put_along_axis(
            counts, np.argsort(-counts, kind="stable")[:, top_k:], 0, axis=1
        )
        row_idx, col_idx = np.nonzero(counts)
        champion_ids = (row_offset + row_idx).astype(np.int32)
        other_ids = (col_offset + col_idx).astype(np.int32)
        return pa.table(
            {
                "champion": champion_ids,
                "other": other_ids,
                "count": counts[row_idx, col_idx],
            }
        )

    return count_tile_pairs


def _rank_candidates(pools: DataFrame, neighbors: DataFrame, count: int) -> DataFrame:
    """Return each player's top ``count`` unplayed champions by total vote. A null vote marks a champion as played."""
    played = skew_join(
        pools.selectExpr("puuid", "explode(played) AS champion"),
        neighbors,
        ["champion"],
        "left",
    )
    votes_sql = "array_append(coalesce(votes, array()), struct(champion AS other, bigint(NULL) AS vote))"
    votes = played.repartition("puuid").selectExpr("puuid", f"inline({votes_sql})")
    totals = votes.groupBy("puuid", "other").agg(
        expr("sum(vote) AS vote"), expr("any(vote IS NULL) AS is_played")
    )
    top_candidates = expr(
        f"slice(sort_array(collect_list(struct(-vote AS order, other))).other, 1, {count}) AS suggestions"
    )
    return totals.filter("NOT is_played").groupBy("puuid").agg(top_candidates)
