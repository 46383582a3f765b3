"""Build the region hierarchy and per-zone census statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cinderband.config import AGE_COLUMNS, STUDY_STATE


def region_hierarchy(mesh_blocks: DataFrame, state: str = STUDY_STATE) -> DataFrame:
    """Return a state's mesh blocks with their land use and parent regions."""
    year_suffixed_columns = (
        "mb_category",
        "sa1_code",
        "sa2_code",
        "sa2_name",
        "sa3_name",
        "sa4_code",
        "sa4_name",
        "gccsa_name",
    )
    return mesh_blocks.filter(col("state_name_2021") == state).select(
        col("mb_code_2021").alias("mb_2021_code"),
        *(col(f"{name}_2021").alias(name) for name in year_suffixed_columns),
        col("area_albers_sqkm").alias("area_sqkm"),
    )


def join_census(counts: DataFrame, medians: DataFrame) -> DataFrame:
    """Return population, age groups and medians for zones present in both census tables."""
    return counts.join(medians, "sa1_code_2021").select(
        col("sa1_code_2021").alias("sa1_code"),
        col("tot_p_p").alias("persons"),
        *(col(source).alias(age) for age, source in AGE_COLUMNS.items()),
        col("median_age_persons").alias("median_age"),
        col("median_tot_hhd_inc_weekly").alias("median_hh_income_weekly"),
        "median_rent_weekly",
    )


def with_block_totals(census: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each zone's mesh block count and total published area."""
    totals = blocks.groupBy("sa1_code").agg(
        count("*").alias("blocks"), F.sum("area_sqkm").alias("area_sqkm")
    )
    return census.join(totals, "sa1_code", "left").fillna({"blocks": 0})


def attach_hierarchy(
    zones: DataFrame, blocks: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add parent region names, with one row per zone and distinct set of names, not per block."""
    return zones.join(blocks.select("sa1_code", *levels).distinct(), "sa1_code")


def state_boundaries(boundaries: DataFrame, state: str = STUDY_STATE) -> DataFrame:
    """Return a state's zone boundaries, with columns renamed to match the other tables."""
    return boundaries.filter(col("ste_name21") == state).select(
        col("sa1_code21").alias("sa1_code"),
        col("sa2_name21").alias("sa2_name"),
        col("sa4_name21").alias("sa4_name"),
        "geom",
    )
