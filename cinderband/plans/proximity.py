"""Proximity analysis between addresses and fires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from cinderband.config import DISTANCE_BANDS_M, GDA2020, INTERFACE_M
from cinderband.functions import crs
from cinderband.functions.seasons import year_bucket
from cinderband.operators import exposure
from cinderband.operators.fires import (
    SEASON,
    prepare_hazards,
    select_wildfire_footprints,
)
from cinderband.operators.nearest import nearest_join
from cinderband.operators.relational import sum_with_zero_fill, union_parts
from cinderband.operators.spatial_join import find_band_hits, expand_bands, spatial_join
from cinderband.plans.study import open_study
from cinderband.sources.inputs import Folder
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize

# Maps each address count column in the locality report to its distance band in metres.
_LOCALITY_BANDS = {
    "in_footprint": 0,
    "within_100m": 100,
    "within_500m": 500,
    "within_1km": 1000,
}

# A HyperLogLog sketch with 2 ** 14 registers has a 0.8% standard error and uses at most 16 kB.
_SKETCH_BITS = 14


def exposure_pairs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Match precisely geocoded addresses to wildfires by exact distance, one row per pair and band."""
    study = open_study(spark, folder)
    return exposure.find_pairs(study.geocoded, study.wildfires)


def buffered_exposure_pairs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find exposure pairs using buffer polygons instead of exact distances.

    The buffers approximate rounded corners with chords, so results match the bands on a map.
    """
    study = open_study(spark, folder)
    band_buffers = expand_bands(study.wildfires)
    return spatial_join(study.points(), band_buffers).select(*exposure.PAIR_COLUMNS)


def addresses_in_footprints(spark: SparkSession, folder: Folder) -> DataFrame:
    """Join each active address to all fires, of any type, whose footprints contain it."""
    study = open_study(spark, folder)
    matches = spatial_join(
        study.geocoded.select("address_pid", "geocoded_level", "x", "y"),
        study.fires.select("fire_id", "fire_type", SEASON, "geom"),
    )
    return matches.select(
        "address_pid", "fire_id", "geocoded_level", "fire_type", SEASON
    )


def nearest_wildfire(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find each precisely geocoded address's nearest wildfire and exact distance, at any range."""
    study = open_study(spark, folder)
    return nearest_join(study.points(), study.wildfires, "address_pid").drop("x", "y")


def band_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count addresses within each wildfire distance band: all time, since 2000 and since 2019."""
    study = open_study(spark, folder)
    return exposure.band_summary(study.hits(study.points(), keep_misses=True))


def repeat_burn_histogram(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count addresses by the number of times their location has burnt."""
    study = open_study(spark, folder, bands=[0])
    return exposure.repeat_histogram(study.exposure(study.points()))


def band_sensitivity(
    spark: SparkSession, folder: Folder, step: int = 50, widest: int = 2000
) -> DataFrame:
    """Count exposed homes and farms across a range of interface distance thresholds."""
    study = open_study(spark, folder)
    points = study.dwelling_points("is_residential")
    min_threshold = (ceil(F.min("distance_m") / step) * step).cast("int")
    cohorts = (
        spatial_join(points, study.wildfires, widest, keep_misses=True)
        .groupBy("address_pid", "is_residential")
        .agg(min_threshold.alias("least_m"))
        .groupBy("least_m", "is_residential")
        .count()
        .withColumn("within_m", explode(sequence(lit(0), lit(widest), lit(step))))
    )
    is_home = col("is_residential")
    is_exposed = col("least_m") <= col("within_m")
    conditions = {
        "homes": is_home & is_exposed,
        "farm_addresses": ~is_home & is_exposed,
        "added_homes": is_home & (col("least_m") == col("within_m")),
        "all_homes": is_home,
    }
    count_cols = (
        when(cond, col("count")).alias(name) for name, cond in conditions.items()
    )
    totals = sum_with_zero_fill(
        cohorts.select("within_m", *count_cols), "within_m", range(0, widest + 1, step)
    )
    return totals.withColumn("share_of_homes", try_divide("homes", "all_homes")).drop(
        "all_homes"
    )


def datum_shift_effect(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find addresses whose band would be wrong without the fires' datum shift to GDA2020."""
    study = open_study(spark, folder)
    unshifted = select_wildfire_footprints(
        prepare_hazards(crs.with_crs(study.raw_fires, GDA2020))
    )
    combined_footprints = union_parts(
        footprints.select(lit(is_shifted).alias("shifted"), "geom")
        for is_shifted, footprints in ((True, study.wildfires), (False, unshifted))
    )
    return (
        find_band_hits(study.points(), combined_footprints)
        .groupBy("address_pid")
        .agg(
            F.min(when(col("shifted"), col("band_m"))).alias("band_m"),
            F.min(when(~col("shifted"), col("band_m"))).alias("unshifted_band_m"),
        )
        .filter(~col("band_m").eqNullSafe(col("unshifted_band_m")))
    )


def locality_exposure(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate exposure by locality and postcode, the geographic units familiar to residents."""
    study = open_study(spark, folder)
    group_keys = ("locality_pid", "postcode")
    points = study.points(*group_keys, "street_locality_pid")
    in_interface = col("band_m") <= INTERFACE_M
    # Only fires within the interface distance need separate rows; the rest share one per address.
    hits = materialize(
        study.hits(points, keep_misses=True)
        .groupBy(*points.columns, when(in_interface, col("fire_id")).alias("fire_id"))
        .agg(F.min("band_m").alias("band_m"), F.max(SEASON).alias(SEASON))
        .drop("x", "y")
    )
    address_bands = hits.groupBy(*group_keys, "address_pid").agg(
        F.min("band_m").alias("band_m")
    )
    streets = (
        hits.filter(in_interface).select(*group_keys, "street_locality_pid").distinct()
    )
    fires = hits.filter(in_interface).select(*group_keys, "fire_id", SEASON).distinct()
    return (
        union_parts([address_bands, streets, fires])
        .groupBy(*group_keys)
        .agg(
            count("address_pid").alias("addresses"),
            *(
                count_if(col("band_m") <= band).alias(name)
                for name, band in _LOCALITY_BANDS.items()
            ),
            count("street_locality_pid").alias("streets_100m"),
            count("fire_id").alias("fires_100m"),
            F.max(SEASON).alias("last_season_100m"),
        )
    )


def approx_exposed_addresses(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Estimate distinct exposed addresses per band, by decade and overall, using HyperLogLog.

    The sketches are written under ``output``. They are mergeable, so any range of decades can be
    counted later without the exposure pairs.
    """
    decade = year_bucket(col(SEASON), 10).cast("string")
    sketch = hll_sketch_agg("address_pid", _SKETCH_BITS)
    summaries = (
        exposure_pairs(spark, folder)
        .groupBy("band_m", coalesce(decade, lit("undated")).alias("era"))
        .agg(count("*").alias("pairs"), sketch.alias("sketch"))
    )
    sketches = TableStore(spark, output).replace("address_sketches", summaries)
    return (
        sketches.withColumn("era", explode(array("era", lit("all"))))
        .groupBy("band_m", "era")
        .agg(
            F.sum("pairs").alias("pairs"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )


def approx_distance_quantiles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate p10, p50 and p90 distance to wildfire per SA4 region, for homes within 1 km."""
    study = open_study(spark, folder)
    percentiles = (10, 50, 90)
    estimates = percentile_approx("distance_m", [p / 100 for p in percentiles], 1000)
    return (
        spatial_join(
            study.home_points("sa4_name"), study.wildfires, max(DISTANCE_BANDS_M)
        )
        .groupBy("address_pid", "sa4_name")
        .agg(F.min("distance_m").alias("distance_m"))
        .groupBy("sa4_name")
        .agg(
            count("*").alias("homes"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select("sa4_name", "homes", explode("at").alias("percentile", "distance_m"))
        .select("sa4_name", "percentile", "homes", "distance_m")
    )
