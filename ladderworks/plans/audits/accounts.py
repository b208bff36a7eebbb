"""Outlier detection for accounts whose performance distorts win rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, sqrt

from ladderworks.functions.rates import win_rate
from ladderworks.operators.ladders import best_ranks, standing
from ladderworks.operators.skew import skew_join
from ladderworks.schemas import COUNTERS
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import stage

# A signed square-root transform makes each counter's variance roughly independent of its mean.
_MEASURES = {
    "win": "double(win)",
    **{name: f"sign({name}) * sqrt(abs(double({name})))" for name in COUNTERS},
}
# Prior weight, in plays, that shrinks a champion's baseline toward the standing's mean to stabilize rare picks.
_PRIOR_PLAYS = 50
# Spread of true means across typical players, in standard deviations of a single play.
_BETWEEN_ACCOUNT_SPREAD = 0.15


def unusual_accounts(
    spark: SparkSession, data_dir: str, *, min_plays: int = 5, threshold: float = 4.5
) -> DataFrame:
    """Flag accounts whose wins, kills, deaths or assists are far from the baseline for their champions and standing.

    Each ``*_z`` is the account's z-score against that baseline, and ``score`` is the Euclidean norm of all four.
    ``finding`` is ``overperforming``, typical of a strong player's second account, or ``underperforming``,
    typical of bots and deliberate losing. Rows are sorted by descending score.
    """
    scores = score_accounts(
        read_table(spark, data_dir, "participant_stats"),
        read_table(spark, data_dir, "players"),
    )
    return scores.filter(f"play_count >= {min_plays} AND score >= {threshold}").orderBy(
        desc("score"), "puuid"
    )


def score_accounts(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each account's outlier score from the rows that have a champion, an outcome and all counters.

    The variance includes both sampling noise, which shrinks with more plays, and between-player variation,
    which does not. Otherwise every high-volume account would eventually be flagged.
    """
    player_stats = (
        facts.dropna(subset=["champion_name", *_MEASURES])
        .groupBy("puuid", "champion_name")
        .agg(
            F.expr("count(*) AS plays"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in _MEASURES.items()],
            *[
                F.expr(f"sum(pow({expr}, 2)) AS {name}_squares")
                for name, expr in _MEASURES.items()
            ],
        )
    )
    player_stats = stage(
        player_stats.join(best_ranks(players), "puuid", "left").withColumn(
            "standing", standing()
        )
    )
    accounts = (
        skew_join(
            player_stats,
            stage(_compute_baselines(player_stats)),
            ["standing", "champion_name"],
        )
        .groupBy("puuid", "standing")
        .agg(
            F.expr("sum(plays) AS play_count"),
            F.expr("bigint(sum(win)) AS win_count"),
            F.expr("100 * sum(plays * win_norm) / sum(plays) AS expected_win_rate"),
            *[F.expr(f"{_z_score_sql(name)} AS {name}_z") for name in _MEASURES],
        )
    )
    z_scores = [f"{name}_z" for name in _MEASURES]
    return accounts.select(
        "puuid",
        "standing",
        "play_count",
        win_rate(),
        "expected_win_rate",
        *z_scores,
        sqrt(sum(F.pow(z, 2) for z in z_scores)).alias("score"),
        F.expr(
            "if(win_z + kills_z + assists_z > deaths_z, 'overperforming', 'underperforming') AS finding"
        ),
    )


def _compute_baselines(player_stats: DataFrame) -> DataFrame:
    """Compute each measure's smoothed mean per standing and champion, and its variance within the standing."""
    sum_cols = ["plays", *_MEASURES, *[f"{name}_squares" for name in _MEASURES]]
    totals = player_stats.groupBy("standing", "champion_name").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in sum_cols]
    )

    def mean_sql(name: str) -> str:
        return f"sum({name}) OVER (PARTITION BY standing) / sum(plays) OVER (PARTITION BY standing)"

    return totals.selectExpr(
        "standing",
        "champion_name",
        *[
            f"({name} + {_PRIOR_PLAYS} * {mean_sql(name)}) / (plays + {_PRIOR_PLAYS}) AS {name}_norm"
            for name in _MEASURES
        ],
        *[
            f"greatest({mean_sql(name + '_squares')} - pow({mean_sql(name)}, 2), 1e-6) AS {name}_variance"
            for name in _MEASURES
        ],
    )


def _z_score_sql(name: str) -> str:
    variance = f"sum(plays * {name}_variance) * (1 + sum(plays) * {_BETWEEN_ACCOUNT_SPREAD**2}D)"
    return f"sum({name} - plays * {name}_norm) / sqrt({variance})"
