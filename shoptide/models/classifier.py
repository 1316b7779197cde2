"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit


def fit_binary_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the boolean ``label_col`` and return a probability expression over ``feature_cols``.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    n_rows, n_positive = train_df.agg(count("*"), count_if(label_col)).collect()[0]
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        assembled_df.select("features", col(label_col).cast("double").alias("label"))
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
