"""Crawl coverage: player reachability, and seed selection to reduce requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ladderworks.operators.cover import greedy_set_cover
from ladderworks.operators.histories import latest_histories
from ladderworks.operators.ladders import seeds
from ladderworks.operators.matches import parse_matches, player_ids
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.operators.skew import prepared_join
from ladderworks.schemas import MATCHES_PER_SEED, SEEDS_PER_LADDER
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import cached, checkpoint_rows

# Above this many BFS layers, merge them into one checkpoint so the query plan stays small at any crawl depth.
_MAX_BFS_DEPTH = 10


def crawl_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Return the players that a snowball crawl reaches from the seeds, with the minimum ``hops`` to each.

    One hop goes from a player to all participants in the documents of their recent matches.
    """
    players, histories, records = read_tables(
        spark, data_dir, "players", "history_fetches", "match_fetches"
    )
    return find_reachable_players(
        seeds(players, seeds_per_ladder), histories, records, matches_per_seed
    )


def crawl_seed_cover(
    spark: SparkSession, data_dir: str, *, matches_per_seed: int = MATCHES_PER_SEED
) -> DataFrame:
    """Select a small set of players whose histories cover every recent match, to reduce history requests."""
    return select_covering_players(
        read_table(spark, data_dir, "history_fetches"), matches_per_seed
    )


def find_reachable_players(
    seed_players: DataFrame,
    histories: DataFrame,
    records: DataFrame,
    max_matches: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Run a breadth-first search from ``seed_players`` over the bipartite graph of players and match refs.

    Building player-to-player edges would multiply the players who list a match by its participants. Traversing
    each hop's distinct refs avoids that fan-out. Histories and rosters are partitioned once and not reshuffled.
    """
    matches = parse_matches(repartition_for_parsing(records)).filter(
        "size(participants) > 0"
    )
    rosters = checkpoint_rows(
        matches.select("match_ref", player_ids().alias("puuids")).distinct()
    )
    frontier = checkpoint_rows(seed_players.withColumn("hops", lit(0)))
    layers = [frontier]
    with (
        cached(
            latest_histories(histories, max_matches).select("puuid", "body")
        ) as match_lists,
        prepared_join(rosters, ["match_ref"]) as join_rosters,
    ):
        while not frontier.isEmpty():
            if len(layers) > _MAX_BFS_DEPTH:
                layers = [
                    checkpoint_rows(
                        reduce(DataFrame.union, layers).repartition("puuid")
                    )
                ]
            refs = (
                match_lists.hint("merge")
                .join(frontier, "puuid")
                .selectExpr("explode(body) AS match_ref", "hops")
            )
            neighbors = join_rosters(refs.distinct()).selectExpr(
                "explode(puuids) AS puuid", "hops + 1 AS hops"
            )
            frontier = checkpoint_rows(
                _get_unvisited_players(neighbors, reduce(DataFrame.union, layers))
            )
            layers.append(frontier)
    return reduce(DataFrame.union, layers)


def select_covering_players(
    histories: DataFrame, max_matches: int = MATCHES_PER_SEED
) -> DataFrame:
    """Select players by greedy set cover.

    ``sole_refs`` counts the matches that no other selected player covers, and is never 0.
    """
    ref_sets = latest_histories(histories, max_matches).selectExpr(
        "puuid", "array_except(body, array(NULL)) AS items"
    )
    return greedy_set_cover(ref_sets, ["puuid"]).selectExpr(
        "puuid", "size(items) AS ref_count", "int(sole_items) AS sole_refs"
    )


def _get_unvisited_players(neighbors: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the distinct players in ``neighbors`` that are not in ``visited``, using a single shuffle."""
    combined = neighbors.withColumn("is_new", lit(True)).union(
        visited.withColumn("is_new", lit(False))
    )
    players = combined.groupBy("puuid").agg(
        expr("min(hops) AS hops"), expr("bool_and(is_new) AS is_new")
    )
    return players.filter("is_new").drop("is_new")
