"""Collinearity and separation checks that prove a logistic regression has no unique finite optimum.

Both checks take the design matrix with each row multiplied by 1 or -1 according to its class. They
use constraint generation: solve for a direction over a small working set of rows in exact
arithmetic, then use Spark to find the worst violating row and add it to the set. This repeats until
there are no violations or no feasible direction remains.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

Vector = list[Fraction]

_ROUNDING_TOLERANCE = 1e-14


def _to_fractions(values: Sequence[float]) -> Vector:
    return [Fraction(repr(value)) for value in values]


def _dot(left: Vector, right: Vector) -> Fraction:
    return sum(a * b for a, b in zip(left, right))


def _orthogonal_component(vector: Vector, rows: Sequence[Vector]) -> Vector:
    """Return the component of ``vector`` orthogonal to all ``rows``, using Gram-Schmidt."""
    basis: list[Vector] = []
    for residual in (*rows, vector):
        for basis_vector in filter(any, basis):
            coefficient = _dot(residual, basis_vector) / _dot(
                basis_vector, basis_vector
            )
            residual = [a - coefficient * b for a, b in zip(residual, basis_vector)]
        basis.append(residual)
    return basis[-1]


def _project_onto_cone(
    target: Vector, constraints: Sequence[Vector], active_set: Sequence[Vector] = ()
) -> Vector:
    """Project ``target`` onto the cone where ``constraints @ x >= 0`` and ``active_set @ x == 0``."""
    direction = _orthogonal_component(target, active_set)
    for index, row in enumerate(constraints):
        if _dot(row, direction) < 0:
            direction = _project_onto_cone(
                target, constraints[:index], [*active_set, row]
            )
    return direction


def _find_worst_violation(
    signed_df: DataFrame, direction: Vector, either_side: bool
) -> Vector | None:
    """Return the row with the most negative margin beyond the rounding tolerance, if any.

    With ``either_side``, use the largest absolute margin instead.
    """
    max_norm = max(map(abs, direction))
    terms = [
        f"{float(w / max_norm)!r}D * {name}"
        for w, name in zip(direction, signed_df.columns)
    ]
    margin = f"try_divide({' + '.join(terms)}, {' + '.join(f'abs({term})' for term in terms)})"
    scored_df = signed_df.selectExpr(
        "array(*) AS row", f"{'abs' if either_side else '-'}({margin}) AS off"
    )
    (worst_row,) = (
        scored_df.filter(f"off > {_ROUNDING_TOLERANCE}")
        .selectExpr("max_by(row, off)")
        .first()
    )
    return worst_row and _to_fractions(worst_row)


def are_linearly_dependent(signed_df: DataFrame) -> bool:
    """Return whether a nontrivial linear combination of the columns is zero in every row."""
    num_columns = len(signed_df.columns)
    constraints = []
    unit_vectors = [
        [Fraction(i == j) for j in range(num_columns)] for i in range(num_columns)
    ]
    while direction := next(
        filter(any, (_orthogonal_component(v, constraints) for v in unit_vectors)), None
    ):
        if (
            row := _find_worst_violation(signed_df, direction, either_side=True)
        ) is None:
            return True
        constraints.append(row)
    return False


def are_linearly_separable(signed_df: DataFrame) -> bool:
    """Return whether a hyperplane separates the classes, allowing rows to lie on it."""
    column_sums = _to_fractions(signed_df.groupBy().sum().first())
    constraints = []
    while any(direction := _project_onto_cone(column_sums, constraints)):
        if (
            row := _find_worst_violation(signed_df, direction, either_side=False)
        ) is None:
            return True
        constraints.insert(0, row)
    return False
