"""Logistic regression whose fitted model is an ordinary column expression."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.plans.scratch import checkpoint_eagerly

L2_PENALTY = 1e-3
TOLERANCE = 1e-5


def fit_log_odds(cases: DataFrame, features: Sequence[Column]) -> Column:
    """Fit on rows that each stand for `n` cases, `n_true` of them positive.

    The returned expression gives the log odds for any rows on which `features` can be computed, so
    scoring stays in generated code. Without cases of both kinds it is a constant.
    """
    totals = checkpoint_eagerly(
        cases.groupBy(
            F.array(*(feature.cast("double") for feature in features)).alias("values")
        ).agg(
            F.sum("n_true").alias("n_true"),
            F.sum(F.col("n") - F.col("n_true")).alias("n_false"),
        )
    )
    n_true, n_false = totals.agg(
        F.zeroifnull(F.sum("n_true")), F.zeroifnull(F.sum("n_false"))
    ).first()
    if not n_true or not n_false:
        return F.lit(math.log((n_true + 1) / (n_false + 1)))

    examples = totals.select(
        array_to_vector(F.col("values")).alias("features"),
        F.posexplode(F.array("n_false", "n_true")).alias("label", "weight"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY, tol=TOLERANCE
    ).fit(examples.where(F.col("weight") > 0))
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(bounded / (1 - bounded))
