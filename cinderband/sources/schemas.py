"""Schema definitions for the ten raw inputs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cinderband.config import AGE_COLUMNS, GDA94, GDA2020
from cinderband.errors import MissingInputError
from cinderband.functions.crs import geometry_field


def require_columns(path: str, actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingInputError`` listing any missing required columns (case-insensitive)."""
    actual_lower = {name.lower() for name in actual}
    if missing := [name for name in required if name.lower() not in actual_lower]:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


SCHEMAS = {
    "fire_history": StructType(
        _fields(LongType(), "objectid")
        + _fields(IntegerType(), "firetype")
        + _string_fields("firename", "fireno")
        + _fields(LongType(), "fireyear")
        + _string_fields("firelabel")
        + _fields(DoubleType(), "startdate", "enddate", "intensity", "areaha")
        + _string_fields("npwsbranch", "npwsarea")
        + [geometry_field(GDA94)]
    ),
    "fire_pages": StructType(
        _fields(LongType(), "request_id", "crawl_id")
        + _fields(TimestampType(), "fetched_at")
        + _fields(LongType(), "after_oid")
        + _fields(IntegerType(), "page_size", "http_status")
        + _string_fields("response_body")
    ),
    "address_detail": StructType(
        _string_fields(
            "address_detail_pid", "date_created", "date_last_modified", "date_retired"
        )
        + _string_fields(
            "building_name", "flat_number", "number_first", "street_locality_pid"
        )
        + _string_fields("locality_pid", "postcode", "legal_parcel_id", "confidence")
        + _string_fields("level_geocoded_code", "primary_secondary")
    ),
    "address_geocode": StructType(
        _string_fields("address_default_geocode_pid", "date_created", "date_retired")
        + _string_fields(
            "address_detail_pid", "geocode_type_code", "longitude", "latitude"
        )
    ),
    "address_block_link": StructType(
        _string_fields("address_mesh_block_2021_pid", "date_created", "date_retired")
        + _string_fields("address_detail_pid", "mb_2021_pid")
    ),
    "block_register": StructType(
        _string_fields("mb_2021_pid", "date_created", "date_retired", "mb_2021_code")
    ),
    "mesh_blocks": StructType(
        _string_fields(
            "mb_code_2021", "mb_category_2021", "sa1_code_2021", "sa2_code_2021"
        )
        + _string_fields(
            "sa2_name_2021", "sa3_name_2021", "sa4_code_2021", "sa4_name_2021"
        )
        + _string_fields("gccsa_name_2021", "state_name_2021")
        + _fields(DoubleType(), "area_albers_sqkm")
    ),
    "census_counts": StructType(
        _string_fields("sa1_code_2021")
        + _fields(LongType(), "tot_p_p", *AGE_COLUMNS.values())
    ),
    "census_medians": StructType(
        _string_fields("sa1_code_2021")
        + _fields(LongType(), "median_age_persons", "median_tot_hhd_inc_weekly")
        + _fields(LongType(), "median_rent_weekly")
    ),
    "zone_boundaries": StructType(
        _string_fields("sa1_code21", "sa2_name21", "sa4_name21", "ste_name21")
        + [geometry_field(GDA2020)]
    ),
}
