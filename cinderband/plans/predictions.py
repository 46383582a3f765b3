"""Machine learning jobs. Each logs an evaluation report and writes it under ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, isnotnull

from cinderband.models import age_clusters, fire_type, home_risk, zone_persons
from cinderband.operators.addresses import filter_precise_points
from cinderband.operators.population import filter_by_band
from cinderband.plans.study import INTERFACE_BANDS, open_study
from cinderband.reporting import publish_report
from cinderband.sources.inputs import Folder
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize


def predict_fire_type(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Predict the probability that each fire is a wildfire, including fires of unknown type."""
    predictions = fire_type.predict_fire_types(open_study(spark, folder).fires)
    report = fire_type.accuracy_report(predictions)
    publish_report(TableStore(spark, output), "models/fire_type_accuracy", report)
    return predictions


def estimate_zone_population(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Estimate zone population from address counts, including zones without census data."""
    study = open_study(spark, folder)
    address_counts = study.block_counts(filter_precise_points(study.addresses))
    estimates = zone_persons.estimate_persons(
        address_counts, study.inputs.read("census_counts")
    )
    report = zone_persons.error_report(estimates)
    publish_report(TableStore(spark, output), "models/zone_population_error", report)
    return estimates


def zone_age_clusters(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Assign zones to four clusters by age distribution and add their population within 100 m."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    exposed_population = filter_by_band(study.zones).select(
        "sa1_code", col("persons_exposed").alias("persons_100m")
    )
    clustered_zones = age_clusters.cluster_zones(
        age_clusters.age_profiles(study.census)
    )
    zones = materialize(clustered_zones.join(exposed_population, "sa1_code", "left"))
    publish_report(
        TableStore(spark, output),
        "models/age_clusters",
        age_clusters.cluster_report(zones),
    )
    return zones.select("sa1_code", "cluster_id", "share_65_plus", "persons_100m")


def home_exposure_risk(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Predict the probability of wildfire within 100 m in the next ten seasons per home or farm."""
    study = open_study(spark, folder)
    points = study.dwelling_points("is_primary_production").filter(isnotnull("x"))
    scores = home_risk.score_homes(study.hits(points, keep_misses=True))
    publish_report(
        TableStore(spark, output), "models/home_risk", home_risk.backtest_report(scores)
    )
    latest_backtest = element_at("backtests", -1)
    backtest_cols = (
        latest_backtest[name].alias(f"backtest_{name}") for name in ("risk", "reached")
    )
    return scores.select("address_pid", "is_farm", "risk", *backtest_cols)
