"""Data quality jobs for the address files: geocodes, key integrity and mesh blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from cinderband.config import PRECISE_GEOCODE_LEVEL
from cinderband.operators import quality
from cinderband.operators.addresses import locate_geocodes
from cinderband.operators.geometry import repair_geometry
from cinderband.operators.relational import repartition_for_parallelism
from cinderband.operators.spatial_join import spatial_join
from cinderband.plans.study import open_study
from cinderband.sources.inputs import ADDRESS_INPUTS, Folder, InputReader


def project_geocodes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Project every geocode, including retired ones, to metres, or report why it has no point."""
    geocodes = InputReader(spark, folder).read("address_geocode")
    return locate_geocodes(geocodes).drop("address_pid").distinct()


def profile_addresses(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile geocode precision and count addresses with a missing block or coordinates."""
    return quality.profile_addresses(open_study(spark, folder).addresses)


def block_key_coverage(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count precisely geocoded addresses by land use to check that their block codes resolve."""
    study = open_study(spark, folder)
    return quality.check_key_coverage(study.addresses, study.blocks)


def address_key_integrity(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report broken and ambiguous join keys that would drop or duplicate addresses."""
    return quality.check_key_integrity(
        *InputReader(spark, folder).read_all(*ADDRESS_INPUTS)
    )


def address_zone_check(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return addresses outside the zone implied by their block code, with their actual zone."""
    study = open_study(spark, folder)
    boundaries = repartition_for_parallelism(
        study.inputs.read("zone_boundaries"), "sa1_code21"
    )
    zones = repair_geometry(boundaries).select(col("sa1_code21").alias("zone"), "geom")
    points = (
        study.tagged_points("lon", "lat")
        .select("address_pid", "sa1_code", "lon", "lat")
        .toDF("address_pid", "keyed_zone", "x", "y")
        .dropna(subset=["x", "y"])
    )
    return (
        spatial_join(points, zones, keep_misses=True)
        .groupBy("address_pid", "keyed_zone")
        .agg(
            F.min("zone").alias("found_zone"),
            count_if(col("zone") == col("keyed_zone")).alias("agreeing"),
        )
        .filter("agreeing = 0")
        .drop("agreeing")
    )


def centroid_stacks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the imprecise addresses excluded from the study per point, with its distance band."""
    study = open_study(spark, folder)
    imprecise = study.geocoded.filter(
        ~col("geocoded_level").eqNullSafe(PRECISE_GEOCODE_LEVEL)
    )
    counts_by_point = (
        imprecise.dropna(subset=["lon", "lat"])
        .groupBy("lon", "lat", "x", "y")
        .agg(
            count("*").alias("addresses"),
            count_distinct("locality_pid").alias("localities"),
        )
    )
    with_exposure = study.exposure(counts_by_point, keep_unexposed=True)
    return with_exposure.select("lon", "lat", "addresses", "localities", "min_band_m")
