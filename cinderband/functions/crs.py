"""Coordinate reference system (CRS) helpers. Geometry columns store their EPSG code as metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor
from pyspark.sql.types import BinaryType, StructField

from cinderband.config import GDA94, GDA2020, WGS84
from cinderband.errors import CoordinateSystemError

GEOGRAPHIC_EPSG_CODES = (GDA94, GDA2020, WGS84)

# GDA2020 map grid zones have the EPSG code 7800 + zone.
MAP_ZONES = {7800 + zone: zone for zone in range(46, 60)}

_METADATA_KEY = "epsg"


def alias_with_crs(geom: Column, epsg: int, name: str = "geom") -> Column:
    """Alias a geometry column and record its CRS in the column metadata."""
    return geom.alias(name, metadata={_METADATA_KEY: epsg})


def geometry_field(epsg: int) -> StructField:
    """Return a ``geom`` schema field with CRS metadata."""
    return StructField("geom", BinaryType(), metadata={_METADATA_KEY: epsg})


def with_crs(df: DataFrame, epsg: int, column: str = "geom") -> DataFrame:
    """Set the CRS of a geometry column without reprojecting it."""
    return df.withMetadata(column, {_METADATA_KEY: epsg})


def has_crs(df: DataFrame, column: str = "geom") -> bool:
    """Return whether the column exists and has CRS metadata."""
    return column in df.columns and _METADATA_KEY in df.schema[column].metadata


def get_crs(df: DataFrame, column: str = "geom") -> int:
    """Return the EPSG code of a geometry column."""
    if not has_crs(df, column):
        raise CoordinateSystemError(
            f"column {column} has no coordinate system; use with_crs"
        )
    return df.schema[column].metadata[_METADATA_KEY]


def require_metres(df: DataFrame, action: str) -> int:
    """Return the EPSG code of ``geom``. Raise unless it is a map grid zone, with metre units."""
    epsg = get_crs(df)
    if epsg not in MAP_ZONES:
        raise CoordinateSystemError(
            f"cannot {action} geometry in EPSG:{epsg}: project it from degrees to metres first"
        )
    return epsg


def zone_meridian[Zone: (int, Column)](zone: Zone) -> Zone:
    """Return the central meridian of a six-degree map zone."""
    return zone * 6 - 183


def map_zone(lon: Column) -> Column:
    """Return the six-degree map zone that contains a longitude."""
    return (floor((lon + 180) / 6) + 1).try_cast("int")


def central_meridian(epsg: int) -> int:
    """Return the central meridian of a map grid CRS."""
    if epsg not in MAP_ZONES:
        raise CoordinateSystemError(f"EPSG:{epsg} is not a GDA2020 map grid zone")
    return zone_meridian(MAP_ZONES[epsg])


def needs_datum_shift(epsg: int) -> bool:
    """Return whether a geographic CRS needs a shift to GDA2020. WGS84 is treated as GDA2020."""
    if epsg not in GEOGRAPHIC_EPSG_CODES:
        raise CoordinateSystemError(f"EPSG:{epsg} is not a supported system of degrees")
    return epsg == GDA94
