"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.session import cached

REG_PARAM = 0.001


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model of a boolean label and return the predicted probability as an expression over the feature columns.

    Null features are imputed with their mean. If either class has no examples, return the smoothed positive rate.
    """
    with cached(
        examples.select(*feature_cols, F.col(label_col).cast("double").alias("label"))
    ) as training_data:
        means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in feature_cols]
        total_count, positive_count, *means = training_data.agg(
            F.count("*"), F.count_if(F.col("label") == 1), *means
        ).first()
        if positive_count in (0, total_count):
            return F.lit((positive_count + 1) / (total_count + 2))
        centred_features = [
            F.coalesce(F.col(name) - mean, F.lit(0.0))
            for name, mean in zip(feature_cols, means, strict=True)
        ]
        vectors = training_data.select(
            "label", array_to_vector(F.array(*centred_features)).alias("features")
        )
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(vectors)
    terms = (
        weight * feature
        for weight, feature in zip(
            model.coefficients.toArray().tolist(), centred_features, strict=True
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
