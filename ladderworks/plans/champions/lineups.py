"""Champion matchup and team composition reports.

Both reports use only five-versus-five matches, so each match expands to a fixed number of rows, which are
aggregated map-side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ladderworks.functions.rates import play_count_aggs, rollup_count_aggs, win_rate
from ladderworks.operators.teams import full_matches, explode_subsets, explode_teams
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows

MIN_TEAMS = 5
MIN_ONE_TEAM_IN = 5000

_MEMBER_COLUMNS = ["champion_1", "champion_2", "champion_3"]


def champion_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's win rate against every champion it has faced, including mirror matchups."""
    return compute_matchups(read_table(spark, data_dir, "participant_stats"))


def champion_team_combos(
    spark: SparkSession,
    data_dir: str,
    *,
    min_teams: int = MIN_TEAMS,
    min_one_team_in: int = MIN_ONE_TEAM_IN,
) -> DataFrame:
    """Report the champion pairs and trios that frequently share a team, with their win rates."""
    return find_frequent_combos(
        read_table(spark, data_dir, "participant_stats"), min_teams, min_one_team_in
    )


def compute_matchups(facts: DataFrame) -> DataFrame:
    """Count plays and wins per (champion, opponent) pair by aggregating (winner, loser) pairs and mirroring them."""
    win_counts = (
        full_matches(facts, "champion_name")
        .selectExpr("explode(winners) AS winner", "losers")
        .selectExpr("winner", "explode(losers) AS loser")
        .groupBy("winner", "loser")
        .agg(expr("count(*) AS play_count"))
    )
    unpivot_expr = "stack(2, winner, loser, play_count, loser, winner, 0L) AS (champion_name, opponent_name, win_count)"
    totals = (
        win_counts.selectExpr(unpivot_expr, "play_count")
        .groupBy("champion_name", "opponent_name")
        .agg(*rollup_count_aggs())
    )
    return totals.select("*", win_rate())


def find_frequent_combos(
    facts: DataFrame, min_teams: int = MIN_TEAMS, min_one_team_in: int = MIN_ONE_TEAM_IN
) -> DataFrame:
    """Find champion pairs and trios that occur in at least ``min_teams`` teams with support >= ``1 / min_one_team_in``.

    ``lift`` is the ratio of a combination's observed frequency to that expected if picks were independent.
    """
    lineups = explode_teams(full_matches(facts, "champion_name")).selectExpr(
        "array_distinct(members) AS members", "win"
    )
    # The empty itemset gives the team count and singletons give each champion's support, so one pass is enough.
    itemsets = lineups.select(
        explode_subsets("members", range(4), _MEMBER_COLUMNS), "win"
    ).filter("fits")
    counts = checkpoint_rows(
        itemsets.groupBy(*_MEMBER_COLUMNS)
        .agg(*play_count_aggs())
        .filter(f"play_count >= {min_teams}")
    )
    team_count = counts.agg(F.max("play_count")).first()[0] or 1

    champion_support = counts.filter("champion_2 IS NULL").selectExpr(
        "champion_1", f"play_count / {team_count}"
    )
    combos = counts.filter(
        f"champion_2 IS NOT NULL AND play_count * {min_one_team_in} >= {team_count}"
    )
    for index, member_col in enumerate(_MEMBER_COLUMNS, 1):
        combos = combos.join(
            champion_support.toDF(member_col, f"share_{index}"), member_col, "left"
        )
    lift = expr(
        f"play_count / {team_count} / (share_1 * share_2 * coalesce(share_3, 1)) AS lift"
    )
    return combos.select(*_MEMBER_COLUMNS, "play_count", "win_count", win_rate(), lift)
