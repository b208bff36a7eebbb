"""Player social graph: frequent teammates, friend groups and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.functions.rates import play_count_aggs, win_rate
from ladderworks.operators.communities import find_communities
from ladderworks.operators.graphs import connected_components, with_node_ids
from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.operators.teams import full_matches, explode_subsets, explode_teams
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows

MIN_MATCHES = 5
MIN_MATCH_SHARE = 0.25


def premade_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_matches: int = MIN_MATCHES,
    min_part: float = MIN_MATCH_SHARE,
) -> DataFrame:
    """Find pairs of players who are teammates so often that they probably queue together."""
    return find_frequent_teammates(
        read_table(spark, data_dir, "participant_stats"), min_matches, min_part
    )


def premade_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_matches: int = MIN_MATCHES,
    min_part: float = MIN_MATCH_SHARE,
) -> DataFrame:
    """Find friend groups as the connected components of the frequent-teammate graph."""
    return find_friend_groups(
        premade_pairs(spark, data_dir, min_matches=min_matches, min_part=min_part)
    )


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored players into matchmaking pools: communities whose members are mostly matched together.

    A crawl reaches only the pools that its seeds play in, so each community should have a seed.
    """
    return detect_communities(read_table(spark, data_dir, "participant_stats"))


def find_frequent_teammates(
    facts: DataFrame, min_matches: int = MIN_MATCHES, min_part: float = MIN_MATCH_SHARE
) -> DataFrame:
    """Find pairs who were teammates in at least ``min_matches`` matches and a ``min_part`` share of each one's total.

    Only 5v5 matches count. Each team yields ten pairs, so the cost is linear in the number of matches.
    """
    subsets = explode_teams(full_matches(facts, "puuid")).select(
        explode_subsets("members", [1, 2], ["puuid_a", "puuid_b"]), "win"
    )
    counts = checkpoint_rows(
        subsets.groupBy("puuid_a", "puuid_b")
        .agg(*play_count_aggs())
        .filter(f"play_count >= {min_matches}")
    )

    player_totals = counts.filter("puuid_b IS NULL").select("puuid_a", "play_count")
    pairs = counts.filter("puuid_b IS NOT NULL")
    hot_keys = find_hot_keys(_explode_pairs(pairs), ["puuid"])
    for side in "ab":
        pairs = skew_join(
            pairs,
            player_totals.toDF(f"puuid_{side}", f"plays_{side}"),
            [f"puuid_{side}"],
            hot=hot_keys,
        )
        pairs = pairs.filter(f"play_count >= {min_part} * plays_{side}")
    return pairs.select(
        "puuid_a",
        "puuid_b",
        "play_count",
        "win_count",
        win_rate(),
        "plays_a",
        "plays_b",
    )


def find_friend_groups(pairs: DataFrame) -> DataFrame:
    """Assign each player in ``pairs`` to a connected component. ``group_id`` is its smallest player ID."""
    edges = checkpoint_rows(pairs.select("puuid_a", "puuid_b"))
    members = connected_components(edges).toDF("puuid", "group_id")
    group_sizes = members.groupBy("group_id").agg(expr("count(*) AS group_size"))
    partner_counts = (
        _explode_pairs(edges)
        .groupBy("puuid")
        .agg(expr("int(count(*)) AS partner_count"))
    )
    joined = skew_join(members, group_sizes, ["group_id"]).join(partner_counts, "puuid")
    return joined.select("puuid", "group_id", "group_size", "partner_count")


def detect_communities(facts: DataFrame) -> DataFrame:
    """Assign each player to a community. ``community_id`` is its most active player, which makes a good crawl seed."""
    players, participants = with_node_ids(
        facts.select("puuid", "match_id"), "puuid", "count(*) AS play_count"
    )
    members = checkpoint_rows(players.join(find_communities(participants), "node"))
    communities = members.groupBy("label").agg(
        expr("min(struct(-play_count, puuid)).puuid AS community_id"),
        expr("count(*) AS community_size"),
    )
    return skew_join(members, communities, ["label"]).select(
        "puuid", "community_id", "community_size", "play_count"
    )


def _explode_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(puuid_a, puuid_b)) AS puuid")
