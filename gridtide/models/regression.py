"""Linear models fitted once across all series and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_STRENGTH = 10


def fit_ridge(
    train_df: DataFrame,
    target: Column,
    features: Sequence[Column],
    prior: Sequence[float],
) -> Column:
    """Fit a ridge regression with weights shrunk towards ``prior`` and return the prediction column.

    The prior has the weight of ``PRIOR_STRENGTH`` average training rows, so it determines the fit
    when there are none and matters less as the data grows. Features must not be null. A single
    aggregation computes the normal equations, whose size depends only on the number of features.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    design_df = train_df.select(*features, target).toDF(*feature_names, "y")
    products = [
        F.array(*(F.sum(F.col(a) * F.col(b)) for b in design_df.columns))
        for a in feature_names
    ]
    n_samples, *equations = design_df.agg(F.count("*"), *products).first()
    matrix = np.nan_to_num(np.array(equations, float))
    gram, moments = matrix[:, :-1], matrix[:, -1]
    penalty = np.diag(gram.diagonal()) * PRIOR_STRENGTH / max(n_samples, 1)
    weights = (
        prior + np.linalg.lstsq(gram + penalty, moments - gram @ prior, rcond=1e-10)[0]
    )
    return sum(
        (w * feature for w, feature in zip(weights.tolist(), features)), F.lit(0.0)
    )
