"""Train/holdout split by match, and evaluation metrics on the holdout set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)


def held_out() -> Column:
    """Flag one in five matches as holdout. Splitting on match ID is deterministic and keeps a match's rows together."""
    return expr("match_id % 5 = 0 AS held_out")


def log_evaluation_metrics(
    model_name: str,
    predictions: DataFrame,
    label_col: str,
    prob_col: str,
    weight: str = "1",
) -> dict:
    """Log and return the mean log loss and accuracy over holdout rows with a non-null label."""
    metrics = (
        predictions.filter(f"held_out AND {label_col} IS NOT NULL")
        .selectExpr(
            f"sum({weight}) AS held_out_rows",
            f"-sum({weight} * ln(if({label_col}, {prob_col}, 1 - {prob_col}))) / sum({weight}) AS log_loss",
            f"sum(if({label_col} = ({prob_col} > 0.5), {weight}, 0)) / sum({weight}) AS accuracy",
        )
        .first()
        .asDict()
    )
    log.info("%s: %s", model_name, metrics)
    return metrics
