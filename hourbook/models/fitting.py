"""Lightweight models shared by the prediction jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit

from hourbook.functions.amounts import zero_if_null
from hourbook.operators.lineage import materialise

# Round predictions so that they do not depend on Spark's floating-point summation order.
ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A global mean plus one effect per categorical factor, such as account or assignee.

    The effect tables have one row per id, so they are joined rather than collected to the driver.
    """

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        factors: Sequence[str],
        shrinkage: float = 5.0,
    ) -> Self:
        """Fit each factor to the residuals of the preceding ones, shrinking the effects of rare ids towards 0."""
        model = cls(train_df.agg(avg(target)).first()[0] or 0.0, {})
        effect = F.sum(col(target) - col("estimate")) / (count("*") + shrinkage)
        for factor in factors:
            predictions = model.with_estimate(train_df.filter(col(factor).isNotNull()))
            effects_df = materialise(
                predictions.groupBy(factor).agg(effect.alias("effect"))
            )
            model = cls(model.mean, {**model.effects, factor: effects_df})
        return model

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the prediction as `estimate`. Null and unseen ids have an effect of 0."""
        df = df.withColumn("estimate", lit(self.mean))
        for factor, effects_df in self.effects.items():
            df = df.join(effects_df, factor, "left")
            df = df.withColumn(
                "estimate", col("estimate") + zero_if_null("effect")
            ).drop("effect")
        return df


def fit_probability(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression of `label` on non-null `features` and return the probability as a column expression.

    If the training set does not contain both classes, skip fitting and return the smoothed positive rate.
    """
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    labelled = materialise(
        train_df.select(label.cast("double").alias("label"), vector.alias("features"))
    )
    total, positives = labelled.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    # With so few features, iteratively reweighted least squares needs far fewer data passes than gradient methods.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1 / total, tol=1e-5
    ).fit(labelled)
    log_odds = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return F.round(1 / (1 + exp(-log_odds)), ROUNDING_DIGITS)
