"""Test that models beat baselines on held-out rows, are deterministic and handle small datasets."""

import json
import os

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cinderband.config import AGES
from cinderband.models import age_clusters, fire_type, home_risk, zone_persons
from cinderband.plans import predictions
from cinderband.plans.study import Study
from tests.tables import get_expected_rows


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_fire_type_model_beats_majority_class_without_label_leakage(study):
    predicted_df = fire_type.predict_fire_types(study.fires)
    report = fire_type.accuracy_report(predicted_df).first()
    assert report.test_fires >= 200 and report.accuracy > report.baseline_accuracy + 0.1

    label = col("fire_type_code")
    flipped = when((col("fire_id") % 5 == 0) & label.isin(1, 2), 3 - label).otherwise(
        label
    )
    rerun_df = fire_type.predict_fire_types(
        study.fires.withColumn("fire_type_code", flipped).repartition(3)
    )
    probabilities = [
        dict(x.select("fire_id", "p_wildfire").collect())
        for x in (predicted_df, rerun_df)
    ]
    assert probabilities[0] == probabilities[1]


def test_zone_estimates_beat_median_baseline(spark, study):
    estimates_df = predictions.estimate_zone_population(spark, study.inputs.source)
    report = zone_persons.error_report(estimates_df).first()
    assert (
        report.test_zones >= 20
        and report.median_error < report.baseline_median_error / 2
    )
    rows = estimates_df.sort("sa1_code").collect()
    splits = [row.split for row in rows if row.persons is not None]
    assert splits == ["test" if i % 5 == 4 else "train" for i in range(len(splits))]
    assert all(row.estimated_persons >= 0 for row in rows)


def within_cluster_sum_of_squares(profiles, labels):
    return sum(
        ((profiles[labels == x] - profiles[labels == x].mean(0)) ** 2).sum()
        for x in set(labels)
    )


def test_age_clusters_beat_quartile_baseline_and_are_independent_of_partitioning(study):
    profiles_df = age_clusters.age_profiles(study.census)
    rows = (
        age_clusters.cluster_zones(profiles_df)
        .sort("share_65_plus", "sa1_code")
        .collect()
    )
    shares = np.array([x.profile for x in rows])
    labels = np.array([x.cluster_id for x in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        shares, labels
    ) < within_cluster_sum_of_squares(shares, np.arange(len(rows)) * 4 // len(rows))
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert sorted(
        age_clusters.cluster_zones(profiles_df.repartition(5)).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_cluster_count_matches_distinct_profile_count(spark, distinct):
    profile_ids = [0] * 9 + list(range(distinct)) if distinct else []
    rows = [
        (f"{zone:02}", *[5] * 10, 5 + profile_id)
        for zone, profile_id in enumerate(profile_ids)
    ]
    census_df = spark.createDataFrame(
        rows, ", ".join(["sa1_code string", *(f"{x} long" for x in AGES)])
    )
    clustered_df = age_clusters.cluster_zones(age_clusters.age_profiles(census_df))
    assert len({row.cluster_id for row in clustered_df.collect()}) == distinct


def test_home_risk_learns_fire_recurrence(spark, rng):
    exposures = []
    for home in range(600):
        seasons = np.flatnonzero(rng.random(127) < (0.15 if home % 2 else 0.01)) + 1900
        exposures += [(home, False, season, 100, 50.0) for season in seasons.tolist()]
        exposures.append((home, False, None, None, None))
    base_schema = (
        "address_pid long, is_primary_production boolean, season_start_year int"
    )
    df = spark.createDataFrame(
        exposures, f"{base_schema}, band_m int, distance_m double"
    )
    scores_df = home_risk.score_homes(df)
    reports = home_risk.backtest_report(scores_df).collect()
    assert [report.year for report in reports] == [1996, 2006, 2016]
    for report in reports:
        assert (
            report.homes == 600
            and report.auc > 0.75
            and report.brier < report.base_brier
        )
        assert report.mean_risk == pytest.approx(report.share_reached, abs=0.1)

    cutoff_scores_df = home_risk.score_homes(
        df.filter("season_start_year <= 2016 or band_m is null")
    )
    backtests = [
        dict(x.select("address_pid", "backtests.risk").collect())
        for x in (scores_df, cutoff_scores_df)
    ]
    assert backtests[0] == backtests[1]


def test_home_risk_beats_base_rate_in_every_backtest_window(spark, study, tmp_path):
    predictions.home_exposure_risk(spark, study.inputs.source, str(tmp_path))
    windows = json.loads(
        (tmp_path / "reports" / "models" / "home_risk.json").read_text()
    )
    assert len(windows) == 3 and all(x["brier"] < x["base_brier"] for x in windows)
    model_error, baseline_error = (
        sum(abs(x[rate] - x["share_reached"]) for x in windows)
        for rate in ("mean_risk", "base_rate")
    )
    assert model_error < baseline_error


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (predictions.predict_fire_type, "p_wildfire"),
        (predictions.estimate_zone_population, "estimated_persons"),
        (predictions.zone_age_clusters, "cluster_id"),
        (predictions.home_exposure_risk, "risk"),
    ],
)
def test_edge_case_inputs_produce_predictions_and_report(
    spark, awkward_folder, tmp_path, job, answer
):
    rows = job(spark, awkward_folder, str(tmp_path)).collect()
    assert rows and all(0 <= row[answer] < np.inf for row in rows)
    [report] = [
        json.loads(file.read_text()) for file in tmp_path.glob("reports/models/*.json")
    ]
    assert report
    if job is predictions.zone_age_clusters:
        zones = get_expected_rows(awkward_folder, "build_zone_population")
        persons = {
            x["sa1_code"]: x["persons_exposed"] for x in zones if x["band_m"] == 100
        }
        assert [row.persons_100m for row in rows] == [
            persons.get(row.sa1_code) for row in rows
        ]
        for cluster in report:
            members = [
                x.persons_100m or 0
                for x in rows
                if x.cluster_id == cluster["cluster_id"]
            ]
            assert (cluster["zones"], cluster["persons_100m"] or 0) == (
                len(members),
                sum(members),
            )
