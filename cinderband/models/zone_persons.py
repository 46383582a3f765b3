"""Estimate population from address counts for zones missing from the census."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
)

from cinderband.functions.values import sum_if, sum_columns
from cinderband.models.linear import fit_linear_regression
from cinderband.operators.exposure import is_dwelling
from cinderband.operators.relational import with_exclusive_prefix_sum
from cinderband.storage.scratch import materialize

_COUNT_FEATURES = ("homes", "farm_addresses", "other_addresses")


def estimate_persons(block_counts: DataFrame, census_counts: DataFrame) -> DataFrame:
    """Return address counts and estimated population per zone.

    Every fifth zone with a census count is held out as the test set.
    """
    address_count = col("count")
    features = block_counts.groupBy("sa1_code").agg(
        sum_if(col("is_residential"), address_count).alias("homes"),
        sum_if(col("is_primary_production"), address_count).alias("farm_addresses"),
        (F.sum(address_count) - sum_if(is_dwelling(), address_count)).alias(
            "other_addresses"
        ),
    )
    population = census_counts.select("sa1_code_2021", "tot_p_p").toDF(
        "sa1_code", "persons"
    )
    zones = materialize(features.join(population, "sa1_code", "left"))
    indexed = with_exclusive_prefix_sum(
        zones, [col("sa1_code")], isnotnull("persons").cast("int"), "before"
    )
    split = when(isnull("persons"), "unknown").when(col("before") % 5 == 4, "test")
    dataset = materialize(
        indexed.withColumn("split", split.otherwise("train")).drop("before")
    )

    # Weight the fit by persons per address so one high-rise zone cannot dominate the coefficients.
    weight = F.pow(sum_columns(_COUNT_FEATURES) + 10.0, -2)
    prediction = fit_linear_regression(
        dataset.filter("split = 'train'"), _COUNT_FEATURES, "persons", weight
    )
    return dataset.withColumn("estimated_persons", greatest(prediction, lit(0.0)))


def error_report(estimates: DataFrame) -> DataFrame:
    """Return the test-set median absolute error of the model and of a training-median baseline."""
    train_median = (
        estimates.filter("split = 'train'")
        .agg(percentile_approx("persons", 0.5))
        .scalar()
    )
    errors = estimates.filter("split = 'test'").select(
        F.abs(col("persons") - col("estimated_persons")).alias("median_error"),
        F.abs(col("persons") - train_median).alias("baseline_median_error"),
    )
    medians = (percentile_approx(name, 0.5).alias(name) for name in errors.columns)
    return errors.agg(count("*").alias("test_zones"), *medians)
