"""Burnt area analysis: dissolves and overlays of fire and zone geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    col,
    count,
    get,
    isnotnull,
    transform,
)

from cinderband.config import LAST_YEAR, PERIOD_BUFFER_M
from cinderband.functions import st
from cinderband.functions.seasons import recency_class
from cinderband.functions.values import M2_PER_HECTARE
from cinderband.operators import clusters, dissolve, overlay
from cinderband.operators.fires import SEASON, select_wildfire_footprints
from cinderband.operators.geometry import has_geometry, repair_geometry
from cinderband.plans.study import open_study
from cinderband.sources.inputs import Folder
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize


def burnt_period_layer(spark: SparkSession, folder: Folder) -> DataFrame:
    """Buffer wildfires by 20 m and dissolve them into one geometry per five-year period."""
    period_fires = dissolve.assign_wildfire_periods(open_study(spark, folder).fires)
    return dissolve.dissolve_by_period(materialize(period_fires))


def burnt_period_polygons(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each period's buffered burnt area, one row per connected polygon for scalability."""
    period_fires = dissolve.assign_wildfire_periods(open_study(spark, folder).fires)
    area_ha = (st.area("geom") / M2_PER_HECTARE).alias("area_ha")
    return dissolve.build_period_polygons(period_fires).select(
        *dissolve.PERIOD_COLUMNS, area_ha, "geom"
    )


def dissolve_by_season(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute burnt area per fire type and season, with and without double-counting overlaps."""
    group_keys = ("fire_type", SEASON)
    footprints = materialize(
        open_study(spark, folder)
        .fires.filter(has_geometry())
        .select(*group_keys, "geom")
    )
    area_ha = st.area("geom") / M2_PER_HECTARE
    seasons = dissolve.dissolve(
        footprints,
        group_keys,
        count("*").alias("fires"),
        F.sum(area_ha).alias("summed_ha"),
    )
    dissolved_ha = (col("area_m2") / M2_PER_HECTARE).alias("dissolved_ha")
    return seasons.select(*group_keys, "fires", "summed_ha", dissolved_ha, "geom")


def dissolve_zone_boundaries(spark: SparkSession, folder: Folder) -> DataFrame:
    """Dissolve zone boundaries into one geometry per SA2 region."""
    group_keys = ("sa2_name", "sa4_name")
    zones = materialize(
        repair_geometry(open_study(spark, folder).boundaries).filter(isnotnull("geom"))
    )
    regions = dissolve.dissolve(zones, group_keys, count("*").alias("zones"))
    return regions.select(
        *group_keys,
        "zones",
        "polygons",
        "holes",
        (col("area_m2") / 1e6).alias("area_sqkm"),
        (col("perimeter_m") / 1e3).alias("perimeter_km"),
        "geom",
    )


def duplicate_fire_records(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find pairs of duplicate fire records, which would inflate counts and areas."""
    return overlay.find_duplicate_fires(open_study(spark, folder).fires)


def reburn_overlaps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find and measure overlaps between wildfires and earlier fires."""
    return overlay.find_reburn_overlaps(open_study(spark, folder).fires)


def time_since_fire_area(spark: SparkSession, folder: Folder) -> DataFrame:
    """Break down the total burnt area by most recent fire season."""
    areas = overlay.compute_last_burnt_areas(
        select_wildfire_footprints(open_study(spark, folder).fires, dated=True)
    )
    return areas.withColumn("recency", recency_class(col("season"), LAST_YEAR))


def fire_history_mosaic(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write a burnt area layer tagged with fire seasons and return the area per fire history."""
    mosaic = overlay.build_season_mosaic(
        select_wildfire_footprints(open_study(spark, folder).fires, dated=True)
    )
    intervals = transform("seasons", lambda season, i: season - get("seasons", i - 1))
    enriched_mosaic = mosaic.select(
        "seasons",
        array_size("seasons").alias("times_burnt"),
        array_min(intervals).alias("shortest_interval"),
        "geom",
    ).withColumn("seasons", array_join(col("seasons").cast("array<string>"), ","))
    layer = TableStore(spark, output).replace("fire_mosaic", enriched_mosaic)
    area_ha = (F.sum(st.area("geom")) / M2_PER_HECTARE).alias("area_ha")
    histories = layer.groupBy(*layer.drop("geom").columns).agg(area_ha)
    return histories.filter(col("area_ha") >= 1 / M2_PER_HECTARE)


def ever_burnt_share(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the share of each SA4 region burnt at least once and in multiple seasons."""
    study = open_study(spark, folder)
    cover_names = ("burnt", "reburnt")
    tiles = overlay.build_burnt_and_reburnt_cover(study.wildfires)
    regions = overlay.compute_covered_areas(
        repair_geometry(study.boundaries), "sa4_name", tiles, cover_names
    )
    shares = (
        F.round(col(f"{x}_ha") / col("land_ha"), 4).alias(f"{x}_share")
        for x in cover_names
    )
    return regions.select("sa4_name", "zones", "land_ha", *shares)


def fire_complexes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster same-season wildfires whose buffers intersect.

    A single fire event is often mapped as multiple records.
    """
    wildfires = select_wildfire_footprints(open_study(spark, folder).fires, dated=True)
    clustered_fires = clusters.cluster_shapes(
        wildfires, "fire_id", 2 * PERIOD_BUFFER_M, overlay.TILE_SIZE_M, [SEASON]
    )
    return clusters.with_component_totals(
        clustered_fires,
        F.min("fire_id").alias("complex_id"),
        count("*").alias("complex_fires"),
    )
