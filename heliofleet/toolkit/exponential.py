"""Least-squares fits of y = amplitude * exp(rate * x) + offset, in one pass over the points.

For a fixed rate the curve is linear in the other two parameters, so only the rate has to be searched (variable
projection; Golub and Pereyra, 1973). Evaluating a rate would normally cost a pass over the data. Instead, x is split
into bins narrow enough that a low-degree Taylor polynomial matches the exponential to about ten digits at any allowed
rate. Spark aggregates the power sums of x per bin once, and the search then runs on those few dozen sums per group.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expm1,
    expr,
    flatten,
    log1p,
    pandas_udf,
    rint,
    sort_array,
)

from heliofleet.functions.numeric import count_distinct_up_to_three

TAYLOR_DEGREE = 6
# Upper bound on a bin's width times the largest rate at which the exponential is still non-negligible in that bin.
MAX_BIN_EXPONENT = 0.25
# Value of rate * (range of x) below which the curve is effectively linear.
LINEARITY_THRESHOLD = 1e-6
# Value of rate * x above which the amplitude would not fit into a double.
MAX_EXPONENT = 650.0

N_COARSE_RATES = 80
N_FINE_RATES = 17
N_REFINEMENTS = 7


def fit_exponential(
    points: DataFrame,
    keys: Sequence[str],
    max_rate: float,
    decay_from: str | None = None,
) -> DataFrame:
    """Fit each group of ``x, y`` points, returning ``amplitude``, ``rate``, ``offset``, ``n_points`` and ``x_span``.

    The absolute rate is at most ``max_rate``. If ``decay_from`` names a column with the group's minimum x, only
    negative rates are searched, and bins widen with their distance from it to keep the bin count low for any range.
    Groups with fewer than three distinct x values are excluded.
    """
    x = col("x")
    if decay_from is None:
        bin_width = MAX_BIN_EXPONENT / max_rate
        centre = rint(x / bin_width) * bin_width
    else:
        log_step = math.log1p(MAX_BIN_EXPONENT)
        bin_index = rint(log1p((x - col(decay_from)) * max_rate) / log_step)
        centre = col(decay_from) + expm1(bin_index * log_step) / max_rate
    powers = [
        " * ".join(["1D", *["shift"] * order]) for order in range(2 * TAYLOR_DEGREE + 1)
    ]
    bin_stats = [
        "centre",
        "min(x)",
        "max(x)",
        "var_pop(y)",
        *[f"sum({power})" for power in powers],
        *[f"sum({power} * y)" for power in powers[: TAYLOR_DEGREE + 1]],
    ]
    groups = (
        points.withColumn("centre", centre)
        .withColumn("shift", x - col("centre"))
        .groupBy(*keys, "centre")
        .agg(
            expr(f"array({', '.join(bin_stats)}) AS bin"),
            count("*").alias("n_points"),
            count_distinct_up_to_three(x).alias("levels"),
        )
        .groupBy(*keys)
        .agg(
            flatten(sort_array(collect_list("bin"))).alias("bins"),
            F.sum("n_points").alias("n_points"),
            (F.max(col("bin")[2]) - F.min(col("bin")[1])).alias("x_span"),
            F.sum("levels").alias("levels"),
        )
    )
    signs = (-1.0, 1.0) if decay_from is None else (-1.0,)
    n_stats = len(bin_stats)

    @pandas_udf("amplitude double, rate double, offset double")
    def fit_curves(bins: pd.Series) -> pd.DataFrame:
        curves = [
            _BinSums(flat_stats.reshape(-1, n_stats)).best_curve(max_rate, signs)
            for flat_stats in bins
        ]
        return pd.DataFrame(curves, columns=["amplitude", "rate", "offset"])

    fitted = groups.where(col("levels") >= 3).withColumn("curve", fit_curves("bins"))
    return fitted.select(*keys, "n_points", "x_span", "curve.*")


class _BinSums:
    """Per-bin sufficient statistics for fitting one group."""

    def __init__(self, table: np.ndarray):
        self.centres = table[:, 0]
        self.low = table[:, 1].min()
        self.high = table[:, 2].max()
        power_sums = table[:, 4 : 5 + 2 * TAYLOR_DEGREE]
        weighted_sums = table[:, 5 + 2 * TAYLOR_DEGREE :]
        counts = power_sums[:, 0]
        self.count = counts.sum()
        self.mean = weighted_sums[:, 0].sum() / self.count
        self.variation = (
            counts * (table[:, 3] + (weighted_sums[:, 0] / counts - self.mean) ** 2)
        ).sum()
        self.orders = np.arange(TAYLOR_DEGREE + 1)
        self.powers = power_sums[:, : TAYLOR_DEGREE + 1]
        self.products = power_sums[:, self.orders[:, None] + self.orders]
        self.weighted = weighted_sums - self.mean * self.powers

    def best_curve(
        self, max_rate: float, signs: Sequence[float]
    ) -> tuple[float, float, float]:
        """Return the best amplitude, rate and offset from a log-spaced grid search with iterative refinement."""
        return min(self._best_of_sign(max_rate, sign) for sign in signs)[1:]

    def _best_of_sign(
        self, max_rate: float, sign: float
    ) -> tuple[float, float, float, float]:
        x_ref = self.high if sign > 0 else self.low
        rate_limit = min(max_rate, MAX_EXPONENT / abs(x_ref)) if x_ref else max_rate
        abs_rates = np.geomspace(
            min(LINEARITY_THRESHOLD / (self.high - self.low), rate_limit),
            rate_limit,
            N_COARSE_RATES,
        )
        for _ in range(N_REFINEMENTS):
            best = self._curves(sign * abs_rates, x_ref)[0].argmin()
            abs_rates = np.linspace(
                abs_rates[max(best - 1, 0)],
                abs_rates[min(best + 1, len(abs_rates) - 1)],
                N_FINE_RATES,
            )
        errors, slopes, offsets = self._curves(sign * abs_rates, x_ref)
        best = errors.argmin()
        rate = sign * abs_rates[best]
        return errors[best], slopes[best] * math.exp(-rate * x_ref), rate, offsets[best]

    def _curves(
        self, rates: np.ndarray, x_ref: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Regress y on z = expm1(rate * (x - x_ref)) for each rate, returning squared errors, slopes and offsets."""
        exponents = np.outer(self.centres - x_ref, rates)
        taylor_coeffs = rates[:, None] ** self.orders / np.cumprod(
            np.maximum(self.orders, 1)
        )
        z = np.exp(exponents)[:, :, None] * taylor_coeffs
        z[:, :, 0] = np.expm1(exponents)
        mean_z = np.einsum("brk,bk->r", z, self.powers) / self.count
        ss_zz = np.einsum("brk,brk->r", z @ self.products, z) - self.count * mean_z**2
        ss_zy = np.einsum("brk,bk->r", z, self.weighted)
        slopes = np.divide(ss_zy, ss_zz, out=np.zeros_like(ss_zy), where=ss_zz > 0)
        return (
            self.variation - slopes * ss_zy,
            slopes,
            self.mean - slopes * (mean_z + 1),
        )
