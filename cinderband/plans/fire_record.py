"""Jobs for the fire history dataset: data quality, geometry processing and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from cinderband.config import GDA94, MGA_ZONE_56
from cinderband.functions import crs, st
from cinderband.functions.values import M2_PER_HECTARE
from cinderband.operators import fires, geometry, quality
from cinderband.operators.fires import SEASON
from cinderband.operators.relational import union_parts, with_column_evaluated_once
from cinderband.operators.spatial_join import expand_bands
from cinderband.plans.study import open_study
from cinderband.sources.inputs import Folder, InputReader
from cinderband.sources.store import TableStore

DISPLAY_TOLERANCE_M = 60


def _read_raw_geometries(spark: SparkSession, folder: Folder) -> DataFrame:
    return open_study(spark, folder).raw_fires.select(
        col("objectid").alias("fire_id"), "geom"
    )


def profile_fire_history(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile raw fires by validity, geometry type, fire type, year format and missing dates."""
    return quality.profile_fires(InputReader(spark, folder).read("fire_history"))


def inspect_fire_geometry(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the type, size and validity of each raw geometry."""
    return geometry.inspect_geometry(_read_raw_geometries(spark, folder)).drop(
        "geom", "rings"
    )


def repair_fire_geometry(spark: SparkSession, folder: Folder) -> DataFrame:
    """Repair invalid geometries without losing area. Coordinates remain in degrees."""
    return geometry.repair_geometry(_read_raw_geometries(spark, folder)).select(
        "fire_id",
        "was_repaired",
        st.counts("geom")["polygons"].alias("polygons"),
        st.area("geom").alias("area_deg2"),
        "geom",
    )


def shift_fire_vertices(spark: SparkSession, folder: Folder) -> DataFrame:
    """Transform every raw vertex to the target datum and project it to metres."""
    vertices = geometry.explode_vertices(_read_raw_geometries(spark, folder))
    return geometry.project_points(vertices, GDA94).drop("lon", "lat")


def simplify_fires(spark: SparkSession, folder: Folder) -> DataFrame:
    """Simplify each footprint for display and report its area before and after."""
    footprints = open_study(spark, folder).fires.filter(geometry.has_geometry())
    with_area = footprints.select(
        "fire_id", st.area("geom").alias("area_before_m2"), "geom"
    )
    return geometry.simplify_geometry(with_area, DISPLAY_TOLERANCE_M).select(
        "fire_id",
        "area_before_m2",
        st.counts("geom")["vertices"].alias("vertices_after"),
        st.area("geom").alias("area_after_m2"),
        "geom",
    )


def fire_band_buffers(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Buffer every wildfire by each band and write the ``fire_buffers`` table to ``output``."""
    study = open_study(spark, folder)
    wildfires = fires.select_hazards(study.fires).select("fire_id", SEASON, "geom")
    buffers = geometry.measure_area(expand_bands(wildfires))
    table = buffers.select("fire_id", "band_m", SEASON, "area_m2", "geom")
    return TableStore(spark, output).replace("fire_buffers", table)


def geometry_gate(
    spark: SparkSession, folder: Folder, strict: bool = False
) -> DataFrame:
    """Audit stored and newly fetched geometries. With ``strict``, raise if an audit fails."""
    study = open_study(spark, folder)
    datasets = {"stored": study.raw_fires, "feed": study.feed_fires}
    audits = {
        name: quality.audit_geometry(fires.make_footprints(raw.select("geom")), strict)
        for name, raw in datasets.items()
    }
    return union_parts(
        audits[name].select(lit(name).alias("dataset"), "*") for name in audits
    )


def area_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare computed and published hectares to verify that geometry repair lost no area."""
    return quality.reconcile_areas(open_study(spark, folder).fires)


def season_coverage(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the fire history's season range and the number of seasons missing from it."""
    return quality.season_coverage(open_study(spark, folder).fire_attributes)


def burnt_area_by_decade(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the wildfire count and total burnt area per decade."""
    return fires.area_by_decade(open_study(spark, folder).fires)


def projection_distortion(spark: SparkSession, folder: Folder) -> DataFrame:
    """Measure area inflation from projecting the whole state into one zone, per native map zone."""
    geometries = geometry.with_bounds(_read_raw_geometries(spark, folder))
    geometries = with_column_evaluated_once(
        geometries, "invalid", ~st.is_valid("geom")
    ).withColumn("map_zone", crs.map_zone((col("min_x") + col("max_x")) / 2))
    meridians = {
        "zone56": crs.central_meridian(MGA_ZONE_56),
        "own_zone": crs.zone_meridian(col("map_zone")),
    }
    for name, meridian in meridians.items():
        geometries = with_column_evaluated_once(
            geometries, name, st.area(fires.footprint(meridian, True, col("invalid")))
        )
    hectares = (
        (F.sum(name) / M2_PER_HECTARE).alias(f"{name}_ha") for name in meridians
    )
    return (
        geometries.filter("zone56 > 0")
        .groupBy("map_zone")
        .agg(count("*").alias("fires"), *hectares)
        .withColumn("area_ratio", try_divide("zone56_ha", "own_zone_ha"))
    )
