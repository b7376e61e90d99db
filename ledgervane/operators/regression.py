"""Ordinary least squares with standard errors.

MLlib's solver silently falls back to an approximation when the solution is not unique, and does not
treat weights as frequency weights. Here Spark aggregates the centred cross products, and only that
small matrix is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.session import checkpoint

# Features count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12
_TERM_SCHEMA = pa.schema(
    {
        "term": "string",
        "coefficient": "double",
        "standard_error": "double",
        "row_count": "int64",
    }
)


def fit_least_squares(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Fit an OLS model and return `coefficient`, `standard_error` and `row_count` for the intercept and each feature.

    `weight_col` holds frequency weights: the number of observations each row represents. Coefficients
    and standard errors are null if there are too few observations or the solution is not unique.
    """
    training_df = checkpoint(
        df.select(
            weight_col,
            *[F.col(name).cast("double") for name in (*feature_cols, label_col)],
        )
    )
    weight = F.col(weight_col)

    def compute_weighted_sums(*values: Column) -> np.ndarray:
        return np.array(
            training_df.agg(*[F.sum(weight * value) for value in values]).first()
        )

    summary_df = training_df.agg(
        F.coalesce(F.sum(weight), F.lit(0)),
        F.array(*[F.min(name) < F.max(name) for name in feature_cols]),
        F.array(
            *[
                F.sum(weight * F.col(name)) / F.sum(weight)
                for name in (*feature_cols, label_col)
            ]
        ),
    )
    row_count, features_vary, (*means, label_mean) = summary_df.first()
    degrees_of_freedom, estimates = row_count - len(feature_cols) - 1, [
        (None, None)
    ] * (len(feature_cols) + 1)
    if degrees_of_freedom > 0 and all(features_vary):
        xs = [F.col(name) - mean for name, mean in zip(feature_cols, means)]
        y = F.col(label_col) - label_mean
        cross_products = compute_weighted_sums(
            *[x * other for x in xs for other in (*xs, y)]
        ).reshape(len(xs), -1)
        inverse = _invert_cross_products(cross_products[:, :-1])
        if inverse is not None:
            slopes = inverse @ cross_products[:, -1]
            residual = y - sum(x * slope for x, slope in zip(xs, slopes.tolist()))
            residual_variance = (
                compute_weighted_sums(residual * residual)[0] / degrees_of_freedom
            )
            standard_errors = np.sqrt(
                residual_variance
                * np.array([1 / row_count + means @ inverse @ means, *np.diag(inverse)])
            )
            estimates = list(
                zip(
                    [float(label_mean - slopes @ means), *slopes.tolist()],
                    standard_errors.tolist(),
                )
            )
    terms = [
        (term, *estimate, row_count)
        for term, estimate in zip(("intercept", *feature_cols), estimates)
    ]
    return df.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*terms))), schema=_TERM_SCHEMA)
    )


def _invert_cross_products(cross_products: np.ndarray) -> np.ndarray | None:
    """Invert the cross-product matrix, or return None if the features are collinear.

    The matrix is scaled to correlations first so that feature units do not matter.
    """
    norms = np.sqrt(np.diag(cross_products))
    scale = np.outer(norms, norms)
    correlations = cross_products / scale
    return (
        np.linalg.inv(correlations) / scale
        if np.linalg.eigvalsh(correlations)[0] > _COLLINEARITY_TOLERANCE
        else None
    )
