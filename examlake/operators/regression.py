"""Ridge regression on categorical features, with one coefficient per category seen in training.

Rows with identical features are aggregated into one weighted row before being passed to MLlib, so
fitting scans the data once regardless of the iteration count. Nulls and unseen categories
contribute zero, so every row gets a prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators import fitting
from examlake.sources.scratch import materialize

# Ridge penalties, expressed as the row count at which a category's coefficient is shrunk by half.
_LINEAR_PRIOR_ROWS = 20
_LOGISTIC_PRIOR_ROWS = 8
_TOLERANCE = 1e-4
_MAX_CATEGORIES = 2**31 - 1

# Adds a prediction column with the given name to a DataFrame.
Predictor = Callable[[DataFrame, str], DataFrame]


def fit_linear(
    train_df: DataFrame, features: Sequence[str], target: Column, without_data: float
) -> Predictor:
    """Fit a linear model on the rows where `target` is finite and return its predictor."""
    cells = materialize(
        train_df.filter(F.abs(target) < float("inf"))
        .groupBy(*features)
        .agg(F.count("*").alias("_weight"), F.avg(target).alias("_label"))
    )
    num_rows, stddev = cells.agg(F.sum("_weight"), F.stddev_pop("_label")).first()
    if not num_rows:
        return lambda df, output_col: df.withColumn(output_col, F.lit(without_data))
    # MLlib averages the loss over the rows and divides the penalty by the label standard deviation.
    estimator = LinearRegression(
        regParam=_LINEAR_PRIOR_ROWS * stddev / num_rows, solver="l-bfgs"
    )
    return _fit(cells, features, estimator, lambda score: score)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], outcome: Column
) -> Predictor:
    """Fit a predictor of the probability that `outcome` is true, ignoring null outcomes."""
    labelled = train_df.withColumn("_label", outcome.cast("double")).filter(
        "_label IS NOT NULL"
    )
    cells = materialize(
        labelled.groupBy(*features, "_label").agg(F.count("*").alias("_weight"))
    )
    (num_rows,) = cells.agg(F.sum("_weight")).first()
    if not num_rows:
        return lambda df, output_col: df.withColumn(output_col, F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=_LOGISTIC_PRIOR_ROWS / num_rows
    )
    return _fit(cells, features, estimator, lambda score: 1 / (1 + F.exp(-score)))


def _fit(
    cells: DataFrame,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    inverse_link: Callable[[Column], Column],
) -> Predictor:
    # MLlib requires at least one term, so add an empty-string term to every row.
    feature_terms = (F.concat(F.lit(f"{name}="), name) for name in features)
    terms = F.array_compact(F.array(F.lit(""), *feature_terms))
    cells = cells.withColumn("_terms", terms)
    encoder = CountVectorizer(
        inputCol="_terms", outputCol="_vector", vocabSize=_MAX_CATEGORIES
    )
    encoder_model = encoder.fit(cells)
    model = estimator.setParams(
        featuresCol="_vector",
        labelCol="_label",
        weightCol="_weight",
        standardization=False,
        tol=_TOLERANCE,
        maxIter=fitting.MOST_STEPS,
    ).fit(encoder_model.transform(cells))
    if model.summary.totalIterations >= fitting.MOST_STEPS:
        raise fitting.ConvergenceError(
            f"the regression did not converge in {fitting.MOST_STEPS} steps"
        )

    # A fitted MLlib model references its SparkSession, which cannot always be serialized to tasks.
    coefs = fitting.constant_vector(model.coefficients.toArray())
    active_indices = F.unwrap_udt("_vector")["indices"]
    score = F.aggregate(
        active_indices, F.lit(model.intercept), lambda acc, i: acc + coefs[i]
    )

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        encoded = encoder_model.transform(df.withColumn("_terms", terms))
        return encoded.select(*df.columns, inverse_link(score).alias(output_col))

    return predict
