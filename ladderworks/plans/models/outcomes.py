"""Match outcome models based on players, champion picks and kill/death/assist counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.functions.rates import chance
from ladderworks.operators.graphs import with_node_ids
from ladderworks.operators.logistic import fit_log_odds
from ladderworks.operators.ratings import fit_ratings
from ladderworks.operators.skew import skew_join
from ladderworks.operators.teams import full_matches, explode_teams
from ladderworks.plans.models.evaluation import held_out, log_evaluation_metrics
from ladderworks.schemas import COUNTERS, FACT_KEY
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows

DRAFT_PENALTY = 1.0


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all players, on a leaderboard or not, from their match results, adjusting for teammates and opponents."""
    return rate_players(read_table(spark, data_dir, "participant_stats"))


def draft_win_model(
    spark: SparkSession, data_dir: str, *, penalty: float = DRAFT_PENALTY
) -> DataFrame:
    """Predict each match's winner from both teams' champions, and log the holdout loss and accuracy."""
    return predict_drafts(read_table(spark, data_dir, "participant_stats"), penalty)


def performance_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each performance by the win probability predicted from its counters, and log the holdout loss."""
    return score_performances(read_table(spark, data_dir, "participant_stats"))


def rate_players(facts: DataFrame) -> DataFrame:
    """Fit a ``rating`` for each player from 5v5 matches.

    A team's log odds of winning are the sum of its ratings minus the opposing team's. Ratings are regularized toward 0
    so that a few lucky games do not produce a high rating.
    """
    return _rate_members(
        checkpoint_rows(explode_teams(full_matches(facts, "puuid"))), "puuid"
    )


def predict_drafts(facts: DataFrame, penalty: float = DRAFT_PENALTY) -> DataFrame:
    """Predict team A's win probability for each 5v5 match.

    Team A is the team with the smallest player ID, which does not leak the outcome. The model is a logistic
    regression with one coefficient per champion and an L2 ``penalty``, trained without the holdout matches.
    """
    matches = checkpoint_rows(
        full_matches(facts, "champion_name", a_won="min_by(win, puuid)").select(
            "*", held_out()
        )
    )
    ratings = _rate_members(
        explode_teams(matches.filter("NOT held_out")), "champion_name", penalty=penalty
    )
    picks = explode_teams(matches).selectExpr(
        "match_id", "explode(members) AS champion_name", "win"
    )
    # Decimal sums are order-independent, so identical drafts get exactly the same probability.
    margin = expr(
        "double(sum(CAST(if(win, rating, -rating) AS DECIMAL(18, 14)))) AS winners_lead"
    )
    margins = (
        skew_join(picks, ratings, ["champion_name"]).groupBy("match_id").agg(margin)
    )
    a_win_prob = chance(expr("if(a_won, 1, -1) * coalesce(winners_lead, 0)")).alias(
        "a_win_chance"
    )
    predictions = checkpoint_rows(
        matches.join(margins, "match_id", "left").select(
            "match_id", "held_out", "a_won", a_win_prob
        )
    )
    log_evaluation_metrics("draft model", predictions, "a_won", "a_win_chance")
    return predictions


def score_performances(facts: DataFrame) -> DataFrame:
    """Predict the win probability, as ``score``, for each row where all three counters are non-null.

    The model is a logistic regression trained without the holdout matches. Rows with identical counters are
    pre-aggregated, so the fit iterates over a few thousand weighted rows instead of the fact table.
    """
    complete_rows = facts.dropna(subset=COUNTERS).select("*", held_out())
    weighted_rows = checkpoint_rows(
        complete_rows.filter("win IS NOT NULL")
        .groupBy("held_out", "win", *COUNTERS)
        .count()
    )
    score = chance(
        expr(
            fit_log_odds(weighted_rows.filter("NOT held_out"), COUNTERS, "win", "count")
        )
    ).alias("score")
    log_evaluation_metrics(
        "performance model",
        weighted_rows.select("*", score),
        "win",
        "score",
        weight="count",
    )
    return complete_rows.select(*FACT_KEY, "held_out", "win", score)


def _rate_members(lineups: DataFrame, member_col: str, **options: float) -> DataFrame:
    """Compute ``play_count``, ``win_count`` and ``rating`` for each value in ``members``, keyed by ``member_col``."""
    participants = lineups.selectExpr(
        "match_id", f"explode(members) AS {member_col}", "win"
    )
    members, participants = with_node_ids(
        participants, member_col, "count(*) AS play_count", "count_if(win) AS win_count"
    )
    return members.join(fit_ratings(members, participants, **options), "node").drop(
        "node"
    )
