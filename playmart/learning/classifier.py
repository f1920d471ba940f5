"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def fit_probability(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float,
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    If the examples have fewer than two classes, return the smoothed base rate for every row.
    """
    total, positives = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        log.warning(
            "%d of %d examples are %s: using the base rate", positives, total, label_col
        )
        return F.lit((positives + 1) / (total + 2))

    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    training = vectors.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training)
    weights = dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    log.info("Learned %s from %d examples: %s", label_col, total, weights)
    margin = sum(
        (F.col(name) * weight for name, weight in weights.items()),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))
