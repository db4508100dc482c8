"""Linear regression models returned as column expressions, so scoring is plain arithmetic."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    train_df: DataFrame, target: Column, features: Sequence[Column], ridge: float = 0.0
) -> Column:
    """Fit a linear model with an intercept and return its prediction, or null for empty input.

    Means and covariances are computed in one aggregation. Constant and collinear features are
    supported. ``ridge`` shrinks the coefficients towards zero, like adding that many examples in
    which the features and ``target`` are uncorrelated.
    """
    variables = [*features, target]
    count, means, covariances = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in variables)) for x in features)),
    ).first()
    if not count:
        return F.lit(None).cast("double")

    feature_cov = np.array(covariances)[:, :-1]
    target_cov = np.array(covariances)[:, -1]
    stddev = np.sqrt(np.abs(np.diag(feature_cov)))
    has_variance = stddev > 1e-9 * np.abs(means[:-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)
    normal_matrix = feature_cov * np.outer(scale, scale) + ridge / count * np.eye(
        len(features)
    )
    coefficients = (
        scale * np.linalg.lstsq(normal_matrix, target_cov * scale, rcond=1e-10)[0]
    )
    terms = (
        float(coef) * (x - mean) for coef, x, mean in zip(coefficients, features, means)
    )
    return sum(terms, F.lit(means[-1]))
