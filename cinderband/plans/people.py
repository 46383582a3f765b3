"""Wildfire exposure analysis for homes and population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cinderband.operators import clusters, exposure, overlay, population
from cinderband.operators.fires import SEASON, select_hazards
from cinderband.operators.geometry import repair_geometry
from cinderband.operators.spatial_join import find_band_hits
from cinderband.plans.study import INTERFACE_BANDS, open_study
from cinderband.sources.inputs import Folder
from cinderband.storage.scratch import materialize

# Zones are compared in tiles about 6 km wide. The rounding error from clipping an edge to a tile is
# well below the adjacency tolerance, which is about 0.0001 mm.
_TILE_SIZE_DEGREES = 1 / 16
_ADJACENCY_TOLERANCE_DEGREES = 1e-12


def address_homes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each precisely geocoded address with its land use, regions and exposure, if any."""
    return (
        open_study(spark, folder)
        .homes()
        .select(
            "address_pid",
            "mb_category",
            "sa1_code",
            "sa2_name",
            "sa4_name",
            "gccsa_name",
            "is_residential",
            "is_primary_production",
            "min_band_m",
            "fires_on_site",
            "last_burnt_season",
            "last_fire_nearby_season",
        )
    )


def age_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare the age distribution within 100 m of burnt land with the statewide distribution."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    return population.age_profile(study.zones, study.census)


def top_exposed_regions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the top 15 SA2 regions by population within 100 m of burnt land."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    return population.top_regions(study.zones, study.blocks)


def region_rollup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Roll up homes and population within 100 m of burnt land to every region level."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    return population.region_rollup(study.zones, study.blocks)


def exposure_by_income(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate exposure by income quintile of the population."""
    return population.exposure_by_income_quintile(
        open_study(spark, folder, INTERFACE_BANDS).zones
    )


def older_exposed_zones(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the top five zones per SA4 region by exposed population aged 65 and over."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    return population.top_zones_by_exposed_seniors(study.zones, study.blocks)


def recent_exposure_headline(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute headline totals from recent wildfires only.

    Land that burnt long ago may no longer be bushland.
    """
    study = open_study(spark, folder)
    cutoffs = exposure.RECENT_SEASONS.values()
    recent_fires = study.wildfires.filter(col(SEASON) >= min(cutoffs))
    min_band_structs = (
        struct(
            lit(cutoff).alias("since_season"),
            F.min(when(col(SEASON) >= cutoff, col("band_m"))).alias("min_band_m"),
        )
        for cutoff in cutoffs
    )
    addresses = (
        find_band_hits(study.points("mb_2021_code"), recent_fires, keep_misses=True)
        .groupBy("address_pid", "mb_2021_code")
        .agg(array(*min_band_structs).alias("bands"))
    )
    zones = study.zones_of(
        addresses.select("mb_2021_code", inline("bands")), "since_season"
    )
    return population.compute_headline_totals(zones, ["since_season"]).drop(
        "persons_65_plus", "persons_under_15"
    )


def fire_impact(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count current homes, farms and people in and around each wildfire.

    Counts are not additive across rows, as an address can be exposed to multiple fires.
    """
    study = open_study(spark, folder)
    dwellings = materialize(study.dwelling_points("sa1_code", "is_residential"))
    hits = materialize(study.hits(dwellings).drop("x", "y", "distance_m", SEASON))
    wildfires = select_hazards(study.fire_attributes)
    occupancy = population.persons_per_home(dwellings, study.census)
    return population.compute_fire_impact(wildfires, hits, occupancy)


def area_weighted_comparison(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare area- and home-weighted estimates of each zone's population inside footprints."""
    study = open_study(spark, folder, bands=[0])
    burnt_cover = overlay.build_burnt_cover(study.wildfires)
    zone_areas = overlay.compute_covered_areas(
        repair_geometry(study.boundaries), "sa1_code", burnt_cover, ["burnt"]
    )
    area_share = col("burnt_ha") / col("land_ha")
    return zone_areas.join(study.zones, "sa1_code").select(
        "sa1_code",
        col("land_ha").alias("zone_ha"),
        "burnt_ha",
        area_share.alias("area_share"),
        col("share_exposed").alias("home_share"),
        (col("persons") * area_share).alias("persons_by_area"),
        (col("persons") * col("share_exposed")).alias("persons_by_homes"),
    )


def exposed_settlements(
    spark: SparkSession, folder: Folder, link_m: float = 100
) -> DataFrame:
    """Cluster neighbouring exposed homes and farms into settlements for use as planning units."""
    exposed_homes = open_study(spark, folder, INTERFACE_BANDS).exposed_homes
    clustered_homes = clusters.cluster_points(
        exposed_homes.select("address_pid", "within_m", "x", "y"), link_m
    )
    return clusters.with_component_totals(
        clustered_homes.drop("x", "y"),
        F.min("address_pid").alias("settlement_id"),
        count("*").alias("settlement_addresses"),
        count_if(col("within_m") == 0).alias("settlement_in_footprint"),
    ).drop("within_m")


def exposed_zone_belts(
    spark: SparkSession, folder: Folder, least_share: float = 0.5
) -> DataFrame:
    """Cluster adjacent zones whose share of exposed homes is at least ``least_share``."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    exposed_zones = population.filter_by_band(study.zones).filter(
        col("share_exposed") >= least_share
    )
    zones = study.boundaries_in_degrees.filter(isnotnull("geom")).join(
        exposed_zones, "sa1_code"
    )
    shapes = repair_geometry(zones).select(
        "sa1_code", "homes_exposed", "persons_exposed", "geom"
    )
    return (
        clusters.cluster_shapes(
            shapes, "sa1_code", _ADJACENCY_TOLERANCE_DEGREES, _TILE_SIZE_DEGREES
        )
        .groupBy("component")
        .agg(
            F.min("sa1_code").alias("belt_id"),
            count("*").alias("zones"),
            F.sum("homes_exposed").alias("homes_100m"),
            F.sum("persons_exposed").alias("persons_100m"),
        )
        .drop("component")
    )
