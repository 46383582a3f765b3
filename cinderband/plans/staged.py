"""Jobs that run the pipeline up to a given stage and read its output table.

``output`` is the output directory. If omitted, tables are kept only until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cinderband.config import PRECISE_GEOCODE_LEVEL, WILDFIRE
from cinderband.operators import census, exposure, population, quality
from cinderband.operators.addresses import ADDRESS_COLUMNS
from cinderband.operators.geometry import measure_area, with_bounds
from cinderband.plans.stages import run_study
from cinderband.sources.inputs import Folder


def prepare_fires(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Return the cleaned fire table with the area and bounds of each footprint."""
    fires = run_study(spark, folder, output, ["fires"]).store.read("fires")
    return with_bounds(measure_area(fires)).drop("geom")


def ingest_addresses(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Return one row per active address, with projected coordinates in metres and a block code."""
    store = run_study(spark, folder, output, ["addresses"]).store
    return store.read("addresses").select(*ADDRESS_COLUMNS)


def ingest_blocks_and_census(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Return census data with block totals per zone. Loads addresses for the coverage report."""
    store = run_study(spark, folder, output, ["addresses", "census"]).store
    return census.with_block_totals(store.read("census"), store.read("blocks"))


def build_address_exposure(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Compute the minimum distance band, wildfire count and recency for each exposed address."""
    store = run_study(spark, folder, output, ["fires", "addresses", "exposure"]).store
    return store.read("exposure").select(
        *exposure.LOCATION_COLUMNS, *exposure.METRIC_COLUMNS
    )


def build_zone_population(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Compute exposed homes, farms and population by age group for each zone and band."""
    return run_study(spark, folder, output).store.read("zones")


def exposure_headline(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Compute headline totals of homes, farms and people within each distance of burnt land."""
    return population.compute_headline_totals(
        build_zone_population(spark, folder, output)
    ).sort("within_m")


def control_totals(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Compute row counts and population totals per stage to detect data loss between stages."""
    read_table = run_study(spark, folder, output).store.read
    row_count = count("*")
    wildfire_count = count_if(col("fire_type_code") == WILDFIRE)
    precise_count = count_if(col("geocoded_level") == PRECISE_GEOCODE_LEVEL)
    return quality.control_totals(
        (read_table("fires"), {"fires": row_count, "wildfires": wildfire_count}),
        (
            read_table("addresses"),
            {"addresses": row_count, "precise_addresses": precise_count},
        ),
        (read_table("pairs"), {"pairs": row_count}),
        (read_table("exposure"), {"exposed_addresses": row_count}),
        (read_table("blocks"), {"state_blocks": row_count}),
        (
            read_table("census"),
            {"census_zones": row_count, "census_persons": F.sum("persons")},
        ),
        (
            read_table("homes"),
            {"tagged_addresses": row_count, "homes": count_if("is_residential")},
        ),
        (
            population.filter_by_band(read_table("zones"), 0),
            {"homes_with_census": F.sum("homes")},
        ),
    )
