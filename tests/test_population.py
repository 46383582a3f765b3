"""Test the population apportionment rules and the address-to-block join."""

import pytest
from pyspark.sql.functions import col, lit

from cinderband.config import AGES
from cinderband.operators import cartography, exposure, population
from cinderband.session import using_settings


def compute_headline_at_100m(spark, addresses, persons_by_zone):
    """Return the 100 m headline row for (zone, land use, band) addresses and zone census counts."""
    df = spark.createDataFrame(
        addresses, "sa1_code string, mb_category string, min_band_m int"
    )
    census_df = spark.createDataFrame(
        list(persons_by_zone.items()), "sa1_code string, persons long"
    )
    dummy_cols = dict.fromkeys([*AGES, "median_age", "median_hh_income_weekly"], lit(1))
    shares_df = population.compute_zone_shares(exposure.classify_land_use(df), [100])
    return population.compute_headline_totals(
        population.apportion_census(shares_df, census_df.withColumns(dummy_cols))
    ).first()


def test_population_is_rounded_per_zone_before_summing(spark):
    homes = [(zone, "Residential", band) for zone in "ab" for band in (0, 500)]
    row = compute_headline_at_100m(spark, homes, {"a": 5, "b": 5})
    assert (row.homes, row.persons, row.sa1s_touched) == (2, 6, 2)


def test_exposed_population_excludes_farms_and_zones_without_census(spark):
    addresses = [
        ("a", "Primary Production", 0),
        ("a", None, 0),
        ("b", "Residential", 0),
    ]
    row = compute_headline_at_100m(spark, addresses, {"a": 40})
    assert (row.homes, row.farm_addresses, row.persons, row.sa1s_touched) == (
        0,
        1,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("shares", "classes"),
    [
        (
            [0.0, 0.6, 0.61, 1.0, None],
            ["0% – 20%", "40% – 60%", "60% – 80%", "80% – 100%"],
        ),
        ([0.125, 0.125], ["12% – 12%"] * 2),
    ],
)
def test_share_on_class_break_is_assigned_to_lower_class(spark, shares, classes):
    df = spark.createDataFrame([(share,) for share in shares], "share double")
    rows = cartography.equal_interval_classes(df, "share").sort("share").collect()
    assert [row.class_label for row in rows] == classes


def test_block_attribute_join_splits_skewed_partition(spark):
    addresses_df = spark.range(90_000, numPartitions=8).selectExpr(
        "sha1(string(id)) as address_pid",
        "string(if(id % 3 = 0, 0, id % 999)) as mb_2021_code",
    )
    columns = (
        "mb_2021_code",
        "mb_category",
        "sa1_code",
        "sa2_name",
        "sa4_name",
        "gccsa_name",
    )
    blocks_df = spark.range(999).withColumns(
        dict.fromkeys(columns, col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with using_settings(spark, skew_join_conf):
        homes_df = exposure.join_block_attributes(addresses_df, blocks_df)
        assert homes_df.toArrow().num_rows == 90_000
        assert "skew=true" in homes_df._jdf.queryExecution().executedPlan().toString()
