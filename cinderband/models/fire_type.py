"""Classify fires as wildfires or prescribed burns, so fires of unknown type need not be dropped."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count_if,
    datediff,
    dayofyear,
    lit,
    log,
    log1p,
    sin,
    sqrt,
    try_divide,
    when,
)

from cinderband.config import PRESCRIBED_BURN, WILDFIRE
from cinderband.functions import st
from cinderband.models.linear import fit_logistic_regression
from cinderband.operators.fires import SEASON
from cinderband.storage.scratch import materialize

# Valid feature values are far below this magnitude; values that reach it are data errors.
_FEATURE_LIMIT = 100


def _feature_columns() -> dict[str, Column]:
    """Return size, shape, timing and intensity features.

    Prescribed burns tend to be regular in shape, low in intensity and lit in cooler months.
    """
    area = st.area("geom")
    duration_days = datediff("end_date", "start_date")
    angle = dayofyear(coalesce("start_date", "end_date")) * (2 * math.pi / 365.25)
    return {
        "size": log1p(area),
        "raggedness": log(try_divide(st.perimeter("geom"), sqrt(area))),
        "pieces": log1p(st.counts("geom")["polygons"]),
        "age": (col(SEASON) - 2000.0) / 25,
        "duration": log1p(when(duration_days >= 0, duration_days)),
        "strength": col("intensity"),
        "year_sine": sin(angle),
        "year_cosine": cos(angle),
        "half_year_sine": sin(2 * angle),
        "half_year_cosine": cos(2 * angle),
    }


def predict_fire_types(fires: DataFrame) -> DataFrame:
    """Predict each fire's wildfire probability. Every fifth ``fire_id`` is held out for testing."""
    valid_features = {
        name: when(F.abs(feature) < _FEATURE_LIMIT, feature)
        for name, feature in _feature_columns().items()
    }
    features = {
        name: coalesce(feature, lit(0.0)) for name, feature in valid_features.items()
    }
    for name in ("size", "age", "duration", "strength", "year_sine"):
        features[f"no_{name}"] = valid_features[name].isNull().cast("double")

    type_code = col("fire_type_code")
    is_wildfire = when(type_code.isin(WILDFIRE, PRESCRIBED_BURN), type_code == WILDFIRE)
    split = when(is_wildfire.isNull(), "unknown").when(col("fire_id") % 5 == 0, "test")
    examples = materialize(
        fires.select(
            "fire_id",
            split.otherwise("train").alias("split"),
            is_wildfire.alias("is_wildfire"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    probability = fit_logistic_regression(
        examples.filter("split = 'train'"), list(features), "is_wildfire"
    )
    scored = examples.select(
        "fire_id", "split", "is_wildfire", probability.alias("p_wildfire")
    )
    return scored.withColumn("predicted_wildfire", col("p_wildfire") >= 0.5)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Report test set accuracy alongside a majority-class baseline."""

    def rate_in_split(split: str, condition: Column) -> Column:
        return avg(when(col("split") == split, condition.cast("int")))

    is_wildfire = col("is_wildfire")
    wildfire_is_majority = rate_in_split("train", is_wildfire) >= 0.5
    baseline = when(wildfire_is_majority, rate_in_split("test", is_wildfire)).otherwise(
        rate_in_split("test", ~is_wildfire)
    )
    return predictions.agg(
        count_if(col("split") == "test").alias("test_fires"),
        rate_in_split("test", is_wildfire == col("predicted_wildfire")).alias(
            "accuracy"
        ),
        baseline.alias("baseline_accuracy"),
    )
