"""Explanatory logistic regression that finds the exact optimum or reports why none exists.

MLlib always returns coefficients, even when the likelihood has no maximum. Newton's method exposes
that case and needs few iterations, each a single aggregation of the gradient and Hessian. If it
fails to converge, "no optimum" is reported only when proven; otherwise the fit raises an error.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted, sql
from tallyworks.operators.separation import (
    are_linearly_dependent,
    are_linearly_separable,
)
from tallyworks.sources.workspace import materialize

_MAX_PASSES = 60
_RELATIVE_STEP_TOLERANCE = 1e-7
_SINGULARITY_TOLERANCE = 1e-11


class LogisticFit(NamedTuple):
    """A ``term, coefficient, odds_ratio, rows_used`` table and the failure reason, if any."""

    terms: DataFrame
    failure: str | None

    @property
    def converged(self) -> bool:
        """Whether the fit reached a unique finite optimum."""
        return self.failure is None


class _NoOptimumError(Exception):
    """Raised when the likelihood has no unique finite maximum."""


def _compute_loss_and_derivatives(
    patterns: DataFrame, coefficients: np.ndarray, centre: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log loss, its negative gradient and Hessian for features centred on ``centre``."""
    num_terms = len(coefficients)
    logit_expr = " + ".join(
        f"{weight!r}D * x{i}" for i, weight in enumerate(coefficients.tolist())
    )
    upper_indices = np.triu_indices(num_terms)
    sums = (
        patterns.selectExpr(
            "yes",
            "no",
            f"{logit_expr} AS logit",
            *(
                f"x{i} - {offset!r}D AS z{i}"
                for i, offset in enumerate(centre.tolist())
            ),
        )
        .selectExpr("*", "1 / (1 + exp(-logit)) AS p", "1 / (1 + exp(logit)) AS q")
        .selectExpr(
            "sum((yes + no) * log1p(exp(-abs(logit))) + abs(logit) * if(logit > 0, no, yes))",
            *(f"sum((yes * q - no * p) * z{i})" for i in range(num_terms)),
            *(f"sum((yes + no) * p * q * z{i} * z{j})" for i, j in zip(*upper_indices)),
        )
        .first()
    )
    hessian = np.empty((num_terms, num_terms))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[1 + num_terms :]
    return sums[0], np.array(sums[1 : 1 + num_terms]), hessian


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    scale = np.sqrt(np.diag(hessian))
    if (
        not scale.all()
        or np.linalg.eigvalsh(hessian / np.outer(scale, scale))[0]
        < _SINGULARITY_TOLERANCE
    ):
        raise ArithmeticError("the likelihood is flat to double precision")
    step = np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale) / scale
    step[0] -= step @ centre
    return step


def _maximize_likelihood(patterns: DataFrame, num_terms: int) -> list[float]:
    positive_count, negative_count, means, ranges = patterns.selectExpr(
        "sum(yes)",
        "sum(no)",
        f"array({', '.join(f'avg(x{i})' for i in range(1, num_terms))})",
        f"array({', '.join(f'max(x{i}) - min(x{i})' for i in range(1, num_terms))})",
    ).first()
    if not positive_count or not negative_count:
        raise _NoOptimumError("there are fewer than two classes")
    if not all(ranges):
        raise _NoOptimumError("a column is constant")

    coef_scales = 1 / np.array([1.0, *ranges])
    centre = np.array([0.0, *means])
    best_coefs = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = np.inf
    best_coefs[0] = np.log(positive_count / negative_count)
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            patterns, best_coefs + step, centre
        )
        if not loss <= best_loss * (1 + 1e-12):
            step /= 2
            continue
        # Any misclassified row adds at least ln 2, so a lower loss implies complete separation.
        if loss < np.log(2):
            raise _NoOptimumError("the columns separate the classes")
        best_coefs, best_loss = best_coefs + step, loss
        step = _newton_step(gradient, hessian, centre)
        if (
            np.abs(step)
            <= _RELATIVE_STEP_TOLERANCE * np.maximum(np.abs(best_coefs), coef_scales)
        ).all():
            return (best_coefs + step).tolist()
        # Recentre on the weighted mean to keep the Hessian well conditioned despite outliers.
        centre[1:] += hessian[0, 1:] / hessian[0, 0]
    raise ArithmeticError(f"the coefficients still moved after {_MAX_PASSES} passes")


def _fit_coefficients(patterns: DataFrame, num_terms: int) -> list[float]:
    try:
        return _maximize_likelihood(patterns, num_terms)
    except ArithmeticError as error:
        with_signs = patterns.selectExpr(
            "*", "explode(array(sign(yes), -sign(no))) AS side"
        )
        signed_df = with_signs.filter("side != 0").selectExpr(
            *(f"side * x{i} AS x{i}" for i in range(num_terms))
        )
        if are_linearly_dependent(signed_df):
            raise _NoOptimumError("the columns are linearly dependent") from error
        if are_linearly_separable(signed_df):
            raise _NoOptimumError("the columns separate the classes") from error
        raise ArithmeticError(
            f"an optimum exists, but wasn't reached: {error}"
        ) from error


def fit_logistic(df: DataFrame, label: str, features: Sequence[str]) -> LogisticFit:
    """Fit an unregularized model with an intercept to a 0/1 label, dropping incomplete rows."""
    terms = ["intercept", *features]
    feature_exprs = [
        f"double({quoted(name)}) AS x{i}" for i, name in enumerate(features, start=1)
    ]
    training_df = df.selectExpr(
        f"{quoted(label)} AS label", "1D AS x0", *feature_exprs
    ).dropna()
    patterns = materialize(
        training_df.groupBy(*training_df.columns[1:]).agg(
            *sql("count_if(label = 1) AS yes", "count_if(label = 0) AS no")
        )
    )
    try:
        coefficients, failure = _fit_coefficients(patterns, len(terms)), None
    except _NoOptimumError as error:
        coefficients, failure = [None] * len(terms), str(error)
    term_structs = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip(terms, coefficients)
    )
    terms_df = (
        patterns.selectExpr("coalesce(sum(yes + no), 0) AS rows_used")
        .select(F.inline(F.array(*term_structs)), "rows_used")
        .selectExpr(
            "term", "coefficient", "exp(coefficient) AS odds_ratio", "rows_used"
        )
    )
    return LogisticFit(terms_df, failure)
