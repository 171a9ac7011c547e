"""Ordinary least squares for a large number of groups at once.

Spark aggregates each group to its means and covariances, which can be merged across partitions. Only the resulting
small matrices are passed to NumPy.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

# Relative tolerance below which a standard deviation or an eigenvalue is treated as rounding error.
NOISE_TOLERANCE = 1e-12


def fit_least_squares(
    points: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit each group, returning ``n_train`` and ``coefficients``: the intercept, then one per column in ``features``.

    A constant feature gets a zero coefficient, and collinear features share their weight. ``standardized`` holds the
    coefficients for features scaled to zero mean and unit variance, which makes them comparable with each other.
    """
    variables = [*features, target]
    means = ", ".join(f"sum({name}) / count(*)" for name in variables)
    covariances = ", ".join(
        f"var_pop({first})" if first == second else f"covar_pop({first}, {second})"
        for first, second in combinations_with_replacement(variables, 2)
    )
    stddevs = ", ".join(f"sqrt(var_pop({feature}))" for feature in features)
    moments = points.groupBy(*keys).agg(
        expr("count(*) AS n_train"),
        expr(f"array({means}) AS means"),
        expr(f"array({covariances}) AS covariances"),
        expr(f"array({stddevs}) AS spreads"),
    )
    fitted = moments.withColumn(
        "coefficients", pandas_udf(_solve, "array<double>")("means", "covariances")
    )
    scaled_slopes = (
        "transform(spreads, (spread, index) -> spread * coefficients[index + 1])"
    )
    return fitted.selectExpr(
        *keys,
        "n_train",
        "coefficients",
        f"slice(means, -1, 1) || {scaled_slopes} AS standardized",
    )


def predict_linear(features: Sequence[str]) -> Column:
    """Return the linear prediction from each row's ``coefficients`` and feature columns."""
    coefficients = col("coefficients")
    return sum(
        (
            coefficients[index] * col(feature)
            for index, feature in enumerate(features, 1)
        ),
        coefficients[0],
    )


def invert_symmetric(flat_matrix: Column) -> Column:
    """Invert a small positive semi-definite matrix in row-major order; return null if it is numerically singular."""
    return pandas_udf(_invert, "array<double>")(flat_matrix)


def _solve(means: pd.Series, covariances: pd.Series) -> pd.Series:
    group_means = np.stack(means.to_numpy())
    n_groups, n_variables = group_means.shape
    rows, columns = np.triu_indices(n_variables)
    cov = np.zeros((n_groups, n_variables, n_variables))
    cov[:, rows, columns] = cov[:, columns, rows] = np.stack(covariances.to_numpy())
    has_variance = np.einsum("gii->gi", cov) > (NOISE_TOLERANCE * group_means) ** 2
    cov = np.where(has_variance[:, :, None] & has_variance[:, None, :], cov, 0.0)
    solutions, _ = _solve_scaled(cov[:, :-1, :-1], cov[:, :-1, -1:])
    slopes = solutions[:, :, 0]
    intercepts = group_means[:, -1] - (slopes * group_means[:, :-1]).sum(axis=1)
    return pd.Series(list(np.column_stack([intercepts, slopes])))


def _invert(flat: pd.Series) -> pd.Series:
    dim = round(len(flat.iloc[0]) ** 0.5)
    inverses, full_rank = _solve_scaled(
        np.stack(flat.to_numpy()).reshape(-1, dim, dim), np.eye(dim)
    )
    return pd.Series(
        [
            inverse.ravel() if is_invertible else None
            for inverse, is_invertible in zip(inverses, full_rank)
        ]
    )


def _solve_scaled(
    matrices: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve symmetric systems and flag those with full rank. Scaling to a unit diagonal removes the effect of units."""
    matrices = np.nan_to_num(matrices, nan=0.0, posinf=0.0, neginf=0.0)
    sqrt_diagonal = np.sqrt(np.einsum("gii->gi", matrices))
    scale = np.divide(
        1.0, sqrt_diagonal, out=np.zeros_like(sqrt_diagonal), where=sqrt_diagonal > 0
    )[:, :, None]
    eigvals, eigvecs = np.linalg.eigh(matrices * scale * scale.transpose(0, 2, 1))
    inv_eigvals = np.divide(
        1.0, eigvals, out=np.zeros_like(eigvals), where=eigvals > NOISE_TOLERANCE
    )[:, :, None]
    solutions = scale * (
        eigvecs @ (inv_eigvals * (eigvecs.transpose(0, 2, 1) @ (scale * rhs)))
    )
    return solutions, (eigvals > NOISE_TOLERANCE).all(axis=1)
