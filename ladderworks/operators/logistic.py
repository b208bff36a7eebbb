"""Unregularised logistic regression on a small number of features, using Newton's method.

Each iteration runs one aggregation. The method is scale-invariant, so features need no scaling or clipping,
and a single extreme outlier cannot stall convergence as it does with gradient descent.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame


def fit_log_odds(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight_col: str,
    tolerance: float = 1e-9,
) -> str:
    """Fit a weighted model with an intercept and return the log odds of ``label_col`` as SQL over ``feature_cols``.

    Fitting stops when the next step is expected to reduce the total log loss by no more than ``tolerance``.
    """
    terms = ["1D", *(f"double({name})" for name in feature_cols)]
    coefficients = step = np.zeros(len(terms))
    best_loss = expected_decrease = math.inf
    while expected_decrease > tolerance:
        loss, neg_gradient, hessian = _loss_and_derivatives(
            df, terms, coefficients + step, label_col, weight_col
        )
        if loss < best_loss:
            coefficients = coefficients + step
            best_loss = loss
            scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
            step = (
                np.linalg.lstsq(
                    hessian / np.outer(scale, scale), neg_gradient / scale, rcond=1e-12
                )[0]
                / scale
            )
            expected_decrease = neg_gradient @ step / 2
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
    return _linear_predictor_sql(terms, coefficients)


def _loss_and_derivatives(
    df: DataFrame,
    terms: list[str],
    coefficients: np.ndarray,
    label_col: str,
    weight_col: str,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total weighted log loss, its negative gradient and its Hessian."""
    margins_df = df.selectExpr(
        "*",
        f"if({label_col}, 1, -1) AS _sign",
        f"_sign * {_linear_predictor_sql(terms, coefficients)} AS _margin",
    )
    loss_sql = "(log1p(exp(-abs(_margin))) - least(_margin, 0))"
    neg_gradient_exprs = [f"{term} * _sign / (1 + exp(_margin))" for term in terms]
    hessian_exprs = [
        f"{a} * {b} / (2 + 2 * cosh(_margin))" for a, b in product(terms, terms)
    ]
    agg_exprs = [
        f"coalesce(sum({weight_col} * {expr}), 0)"
        for expr in [loss_sql, *neg_gradient_exprs, *hessian_exprs]
    ]
    loss, *derivatives = margins_df.selectExpr(agg_exprs).first()
    return (
        loss,
        np.array(derivatives[: len(terms)]),
        np.reshape(derivatives[len(terms) :], (len(terms), -1)),
    )


def _linear_predictor_sql(terms: list[str], coefficients: np.ndarray) -> str:
    return f"({' + '.join(f'{coef!r}D * {term}' for term, coef in zip(terms, coefficients.tolist()))})"
