"""Logistic regression on plain numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the weights finite when a feature perfectly separates a small training set.
REGULARIZATION = 0.01
MAX_ITERATIONS = 50
# Scores are rounded to this many decimal places; further digits depend on summation order.
SCORE_DIGITS = 6


def fit_probability(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a model for a boolean label and return its predicted probability as a column expression.

    If the training data has fewer than two classes, return the Laplace-smoothed base rate instead.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS).fit(
        vectors.select("features", F.col(label).cast("double").alias("label"))
    )
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return F.round(1 / (1 + F.exp(-log_odds)), SCORE_DIGITS)
