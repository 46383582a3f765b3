"""Transform raw fire records into valid projected footprints (metres) with decoded attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cinderband import config
from cinderband.functions import crs, st
from cinderband.functions.seasons import decode_season, from_epoch_ms, year_bucket
from cinderband.functions.values import (
    M2_PER_HECTARE,
    decode_codes,
    in_millions,
    null_if,
    trimmed_or_null,
)
from cinderband.operators.geometry import (
    has_geometry,
    measure_area,
    repair_geometry,
    unproject,
    with_geometry,
)
from cinderband.operators.relational import with_column_evaluated_once

SEASON = "season_start_year"


def decode_fires(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Clean and decode fire attributes, leaving ``geom`` and ``passthrough_columns`` unchanged."""
    type_code = col("firetype")
    return raw_df.select(
        col("objectid").alias("fire_id"),
        type_code.alias("fire_type_code"),
        decode_codes(type_code, config.FIRE_TYPES, config.UNKNOWN_FIRE_TYPE).alias(
            "fire_type"
        ),
        trimmed_or_null(col("firename")).alias("fire_name"),
        trimmed_or_null(col("fireno")).alias("fire_no"),
        col("fireyear").alias("fire_year_raw"),
        decode_season(col("fireyear")).alias(SEASON),
        null_if(col("intensity"), config.UNKNOWN_INTENSITY).alias("intensity"),
        col("areaha").alias("area_ha_published"),
        trimmed_or_null(col("npwsbranch")).alias("npws_branch"),
        trimmed_or_null(col("npwsarea")).alias("npws_area"),
        from_epoch_ms(col("startdate")).alias("start_date"),
        from_epoch_ms(col("enddate")).alias("end_date"),
        *passthrough_columns,
        "geom",
    )


def footprint(meridian: Column | int, datum_shift: bool, is_invalid: Column) -> Column:
    """Repair and project ``geom``, then repair again, as projection can make thin rings invalid.

    Out-of-range coordinates produce an empty footprint. Such geometries skip the first repair,
    which could mask the error by dropping the offending vertex.
    """
    is_projectable = ~st.is_empty(st.project("geom", meridian, datum_shift))
    repaired = when(is_invalid & is_projectable, st.repair("geom")).otherwise(
        col("geom")
    )
    return st.repair(st.project(repaired, meridian, datum_shift))


def make_footprints(df: DataFrame, target_crs: int = config.MGA_ZONE_56) -> DataFrame:
    """Convert ``geom`` to a valid footprint in metres. ``was_repaired`` flags invalid input."""
    if crs.get_crs(df) == target_crs:
        return repair_geometry(df)
    flagged = with_column_evaluated_once(df, "was_repaired", ~st.is_valid("geom"))
    if crs.get_crs(df) in crs.MAP_ZONES:
        flagged = unproject(flagged)
    datum_shift = crs.needs_datum_shift(crs.get_crs(flagged))
    geom = footprint(crs.central_meridian(target_crs), datum_shift, col("was_repaired"))
    return with_geometry(flagged, geom, target_crs)


def prepare_hazards(
    raw_df: DataFrame, target_crs: int = config.MGA_ZONE_56
) -> DataFrame:
    """Build the cleaned fire table, with one row per raw record and no shuffle."""
    return make_footprints(decode_fires(raw_df), target_crs)


def select_hazards(
    fires: DataFrame, type_code: int | None = config.WILDFIRE, dated: bool = False
) -> DataFrame:
    """Filter fires by type (``None`` for all). If ``dated`` is set, require a non-null season."""
    if type_code is not None:
        fires = fires.filter(col("fire_type_code") == type_code)
    return fires.filter(col(SEASON).isNotNull()) if dated else fires


def select_wildfire_footprints(fires: DataFrame, dated: bool = False) -> DataFrame:
    """Select wildfires with a footprint, keeping only the ID, season and geometry for joins."""
    return (
        select_hazards(fires, dated=dated)
        .filter(has_geometry())
        .select("fire_id", SEASON, "geom")
    )


def area_by_decade(fires: DataFrame) -> DataFrame:
    """Return wildfire count and total area per decade. Overlapping areas count once per fire."""
    return (
        measure_area(select_hazards(fires))
        .groupBy(year_bucket(col(SEASON), 10).alias("decade"))
        .agg(
            count("*").alias("fires"),
            (F.sum("area_m2") / M2_PER_HECTARE).alias("area_ha"),
        )
        .withColumn("million_ha", in_millions(col("area_ha")))
    )
