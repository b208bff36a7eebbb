"""Fit skill ratings to team results with a Bradley-Terry model, where team strength is the sum of player ratings.

There is one weight per player, too many for MLlib, which stores all weights in a single vector and broadcasts it.
The ratings are kept in a DataFrame instead, and each iteration is one join and two aggregations.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderworks.operators.skew import Join, prepared_join
from ladderworks.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

# Clip each rating update to this magnitude to prevent a large step from overshooting.
_MAX_STEP_SIZE = 1.0


def fit_ratings(
    nodes_df: DataFrame,
    participants_df: DataFrame,
    penalty: float = 2.0,
    tolerance: float = 0.019,
    max_iter: int = 500,
) -> DataFrame:
    """Fit a ``rating`` per ``node``, minimising the winners' log loss plus ``penalty`` times the squared ratings (L2).

    ``nodes_df`` has ``play_count`` and ``win_count``, and ``participants_df`` has ``match_id``, ``node`` and ``win``.
    The fit converges when every node's gradient is within ``tolerance * sqrt(play_count)`` of zero.

    Uses gradient descent with Barzilai-Borwein (1988) step sizes. Each gradient is divided by a bound on the node's
    curvature, so frequent and infrequent players converge at similar rates. Convergence takes about ten iterations.
    """
    state_df = nodes_df.selectExpr(
        "node",
        "play_count",
        f"{2 * penalty}D + play_count / 4 AS curvature",
        "0D AS rating",
        "win_count - play_count / 2 AS slope",
    )
    step_size = 1.0
    with prepared_join(participants_df, ["node"]) as join_participants:
        for iteration in range(1, max_iter + 1):
            update_sql = f"greatest(-{_MAX_STEP_SIZE}D, least({_MAX_STEP_SIZE}D, {step_size!r}D * slope / curvature))"
            updated_df = state_df.selectExpr(
                "node",
                "play_count",
                "curvature",
                f"{update_sql} AS move",
                f"rating + {update_sql} AS rating",
                "slope AS old_slope",
            )
            neg_gradient = expr(f"surprise - {2 * penalty}D * rating")
            state_df = checkpoint_rows(
                updated_df.hint("merge")
                .join(_win_residuals(updated_df, join_participants), "node")
                .withColumn("slope", neg_gradient)
            )
            max_scaled_gradient, next_step_size = state_df.selectExpr(
                "coalesce(max(abs(slope) / sqrt(play_count)), 0)",
                "try_divide(sum(move * (old_slope - slope)), sum(pow(old_slope - slope, 2) / curvature))",
            ).first()
            log.info(
                "rating step %d: worst scaled slope %.4f",
                iteration,
                max_scaled_gradient,
            )
            if max_scaled_gradient <= tolerance:
                return state_df.select("node", "rating")
            step_size = next_step_size
    raise RuntimeError(f"The ratings did not converge in {max_iter} steps")


def _win_residuals(ratings_df: DataFrame, join_participants: Join) -> DataFrame:
    """Return each node's actual wins minus the wins predicted by the ratings."""
    matches_df = (
        join_participants(ratings_df.select("node", "rating"))
        .groupBy("match_id")
        .agg(
            expr("1 / (1 + exp(sum(if(win, rating, -rating)))) AS upset_chance"),
            expr("collect_list(struct(node, win)) AS lineup"),
        )
    )
    participants_df = matches_df.selectExpr("inline(lineup)", "upset_chance")
    return participants_df.groupBy("node").agg(
        expr("sum(if(win, upset_chance, -upset_chance)) AS surprise")
    )
