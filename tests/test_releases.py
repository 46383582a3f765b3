"""Tests for incremental releases: disk usage scales with changes and results match a rebuild."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from cinderband.operators.addresses import join_on_address
from cinderband.operators.changes import compare_versions
from cinderband.operators.geometry import project_points
from cinderband.plans.releases import VersionedStudy
from cinderband.plans.study import open_study
from cinderband.storage.scratch import materialize
from tests.plans import count_shuffles_by_key


@pytest.fixture(scope="module")
def study(spark, awkward_folder):
    return open_study(spark, awkward_folder)


@pytest.fixture(scope="module")
def release(study):
    return materialize(project_points(study.addresses))


def test_stored_addresses_are_not_reshuffled(spark, study, release, tmp_path):
    versioned = VersionedStudy(
        study, str(tmp_path / "the shire's study"), release.schema
    )
    versioned.apply(release)
    addresses = versioned.addresses.read()
    compared = compare_versions(addresses, release, "address_pid", ["x", "y"])
    assert count_shuffles_by_key(compared, "address_pid") == 1
    assert (
        count_shuffles_by_key(
            join_on_address(addresses, versioned.exposure.read()), "address_pid"
        )
        == 0
    )
    assert compared.filter("old <=> new").count() == release.count()
    assert not spark.sql("SHOW TABLES LIKE 'cinderband_*'").collect()


def test_tables_match_full_rebuild_after_inserts_updates_and_deletes(
    study, release, tmp_path
):
    change_type = pmod(F.hash("address_pid"), lit(5))
    previous_release = (
        release.filter(change_type != 0)
        .withColumn("x", when(change_type == 1, col("x") + 400).otherwise(col("x")))
        .withColumn("mb_2021_code", when(change_type != 2, col("mb_2021_code")))
        .union(
            release.withColumn("address_pid", concat(lit("retired "), "address_pid"))
        )
    )
    incremental, rebuilt = (
        VersionedStudy(study, str(tmp_path / x), release.schema) for x in "ab"
    )
    incremental.apply(previous_release)
    incremental.apply(release)
    rebuilt.apply(release)
    for name in ("addresses", "pairs", "exposure", "homes", "zones"):
        actual, expected = (
            Counter(getattr(x, name).read().collect()) for x in (incremental, rebuilt)
        )
        assert expected and actual == expected
