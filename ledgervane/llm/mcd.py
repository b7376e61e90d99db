"""Distributed minimum covariance determinant (MCD) estimation per group, without sampling.

Uses concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the points closest to the
current estimate and refit on them. A C-step never increases the determinant. Instead of random restarts,
each group is initialized twice, from the half closest to its coordinate-wise median and from all its
points, and the result with the smaller determinant is used.

A group's points are never collected in a single task. Spark aggregates their moments into narrow distance
buckets (shells), so each update only needs a few hundred shells, regardless of group size.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.frames import broadcast_if_small, checkpoint_to_parquet
from ledgervane.operators.joins import skew_join

_ESTIMATE_SCHEMA = "center array<double>, whitening array<double>, log_det double"
_SHELLS_PER_DOUBLING = 16
_INITIAL_SUPPORT_FRACTIONS = [0.5, 1.0]


@dataclass(frozen=True)
class RobustEstimates:
    """Per-group MCD estimates. `table` has `group` and `estimate` columns and at most `rows` rows."""

    table: DataFrame
    rows: int
    dimensions: int

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Join each row to its group's `estimate` and add the Mahalanobis `distance` of its `point`.

        Both columns are null for groups without an estimate.
        """
        n_dims = self.dimensions
        centered = [
            f"(point[{axis}] - estimate.center[{axis}])" for axis in range(n_dims)
        ]
        whitened = [
            " + ".join(
                f"estimate.whitening[{row * n_dims + axis}] * {centered[axis]}"
                for axis in range(row + 1)
            )
            for row in range(n_dims)
        ]
        squared_distance = functools.reduce(
            operator.add, [F.pow(F.expr(expr), 2) for expr in whitened]
        )
        estimates = broadcast_if_small(self.table, self.rows * 8 * (n_dims + 2) ** 2)
        return skew_join(points, estimates, ["group"], "left").withColumn(
            "distance", F.sqrt(squared_distance)
        )


def fit_estimates(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.05,
    max_steps: int = 20,
) -> RobustEstimates:
    """Estimate each `group`'s center and covariance from the `support` fraction of its distinct `point` arrays.

    `floors` are per-dimension standard deviations used to regularize the covariance. They keep it invertible
    when most points are identical and set the scale of negligible differences. Groups with at most
    dimensions + 1 points use all of them, so they have no outliers. Iteration stops when no group's
    log determinant changes by more than `tolerance`, or after `max_steps`.
    """
    n_dims = len(floors)
    points = checkpoint_to_parquet(points.select("group", "point").distinct(), "points")
    coordinates = [F.col("point")[axis] for axis in range(n_dims)]
    # Round to limit the number of distinct values the exact median has to track.
    medians = [
        F.median(F.round(value / floor, 1)) * floor
        for value, floor in zip(coordinates, floors)
    ]
    initial_estimate = F.struct(
        F.array(*medians).alias("center"),
        F.lit(np.diag(1 / np.array(floors)).ravel()).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )
    initial_df = (
        points.groupBy("group")
        .agg(initial_estimate.alias("estimate"))
        .withColumn("start", F.explode(F.lit(_INITIAL_SUPPORT_FRACTIONS)))
    )
    estimates = checkpoint_to_parquet(initial_df, "estimates")
    n_trials = estimates.count()

    terms = ["1d", *[f"point[{axis}]" for axis in range(n_dims)]]
    moments = [
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*np.triu_indices(n_dims + 1))
    ]
    c_step_udf = F.arrow_udf(
        lambda *columns: _run_concentration_step(*columns, np.array(floors), support),
        _ESTIMATE_SCHEMA,
    )
    shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(F.col("distance") + 0.01)).alias(
        "shell"
    )
    for fraction in [F.col("start"), *[F.lit(support)] * max_steps]:
        estimates = checkpoint_to_parquet(
            RobustEstimates(
                estimates.select("group", "start", "estimate"), n_trials, n_dims
            )
            .with_distance(points)
            .groupBy(
                "group", "start", F.col("estimate.log_det").alias("earlier"), shell
            )
            .agg(F.expr(f"array({', '.join(moments)})").alias("moments"))
            .groupBy("group", "start", "earlier")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments")))[
                    "moments"
                ].alias("shells")
            )
            .select(
                "group",
                "start",
                "earlier",
                c_step_udf("shells", fraction).alias("estimate"),
            ),
            "estimates",
        )
        if estimates.filter(
            F.abs(F.col("estimate.log_det") - F.col("earlier")) > tolerance
        ).isEmpty():
            break
    best_estimate = F.min_by("estimate", F.struct("estimate.log_det", "start")).alias(
        "estimate"
    )
    return RobustEstimates(
        estimates.groupBy("group").agg(best_estimate), n_trials, n_dims
    )


def _run_concentration_step(
    groups: pa.Array, fractions: pa.Array, floors: np.ndarray, support: float
) -> pa.Array:
    """Refit each group on the closest fraction of its points. The boundary shell gets a partial weight."""
    n_dims, estimates = len(floors), []
    upper = np.triu_indices(n_dims + 1)
    consistency_factor = support / _chi_square_cdf(
        _chi_square_quantile(support, n_dims), n_dims + 2
    )
    for group, fraction in zip(groups, fractions.to_pylist()):
        shells = group.values.flatten().to_numpy().reshape(len(group), -1)
        counts = shells[:, 0]
        n_support = max(
            math.ceil(fraction * counts.sum()), (counts.sum() + n_dims + 1) // 2
        )
        moments = np.empty((n_dims + 1, n_dims + 1))
        moments[upper] = moments.T[upper] = (
            np.clip((n_support - np.cumsum(counts)) / counts + 1, 0, 1) @ shells
        )
        center = moments[0, 1:] / moments[0, 0]
        covariance = consistency_factor * (
            moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        ) + np.diag(floors**2)
        cholesky = np.linalg.cholesky(covariance)
        log_det = 2 * np.log(np.diag(cholesky)).sum()
        estimates.append(
            {
                "center": center,
                "whitening": np.linalg.inv(cholesky).ravel(),
                "log_det": log_det,
            }
        )
    vector_type = pa.list_(pa.float64())
    return pa.array(
        estimates,
        pa.struct(
            {"center": vector_type, "whitening": vector_type, "log_det": pa.float64()}
        ),
    )


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = [dof / 2 + term for term in range(100 + 2 * dof)]
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 50.0 + 3 * dof
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
