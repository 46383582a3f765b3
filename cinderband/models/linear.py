"""Linear models whose predictions are plain column expressions.

Coefficients are rounded so that nondeterministic floating-point summation order across tasks does
not affect the predictions.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

_COEFFICIENT_DECIMALS = 6


def fit_logistic_regression(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression on a boolean label and return the probability expression."""
    if (constant := _get_constant_label(train, label_col, default=0.5)) is not None:
        return lit(constant)
    estimator = LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight")
    return 1 / (1 + exp(-_fit(estimator, train, feature_cols, label_col, weight)))


def fit_linear_regression(
    train: DataFrame, feature_cols: Sequence[str], label_col: str, weight: Column
) -> Column:
    """Fit a weighted least squares regression and return the prediction expression."""
    if (constant := _get_constant_label(train, label_col, default=0.0)) is not None:
        return lit(constant)
    estimator = GeneralizedLinearRegression(regParam=1e-6, weightCol="weight")
    return _fit(estimator, train, feature_cols, label_col, weight)


def _get_constant_label(
    train: DataFrame, label_col: str, default: float
) -> float | None:
    """Return the label if it is constant, ``default`` if there are no labels, or None otherwise."""
    min_label, max_label = train.agg(F.min(label_col), F.max(label_col)).first()
    if min_label is None:
        return default
    return float(min_label) if min_label == max_label else None


def _fit(
    estimator: Estimator,
    train: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | float,
) -> Column:
    vector = array_to_vector(
        array(*(col(name).cast("double") for name in feature_cols))
    )
    examples = train.select(vector, col(label_col).cast("double"), lit(weight))
    model = estimator.fit(examples.toDF("features", "label", "weight"))
    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    terms = (
        col(name) * coef for name, coef in zip(feature_cols, coefficients, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
