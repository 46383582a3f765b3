"""Shuffle-free transformations on the WKB column ``geom`` that maintain its CRS metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    posexplode,
    sqrt,
    upper,
    when,
)

from cinderband.config import GDA2020, MGA_ZONE_56, WGS84
from cinderband.functions import crs, st
from cinderband.functions.values import parse_decimal
from cinderband.operators.relational import with_column_evaluated_once, with_fields

BOUNDS = ("min_x", "min_y", "max_x", "max_y")
DEGREE_BOUNDS = dict(
    zip(BOUNDS, ("min_lon", "min_lat", "max_lon", "max_lat"), strict=True)
)


def with_geometry(df: DataFrame, geom: Column, epsg: int | None = None) -> DataFrame:
    """Replace ``geom``, preserving the current CRS unless ``epsg`` is given."""
    return crs.with_crs(
        with_column_evaluated_once(df, "geom", geom), epsg or crs.get_crs(df)
    )


def has_geometry() -> Column:
    """Return a predicate that is true when ``geom`` is neither null nor empty."""
    return col("geom").isNotNull() & ~st.is_empty("geom")


def make_points(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Parse two string columns into numeric ``lon`` and ``lat``; malformed values become null."""
    return df.withColumns(
        {"lon": parse_decimal(col(lon)), "lat": parse_decimal(col(lat))}
    )


def point_status() -> Column:
    """Classify ``lon`` and ``lat`` as 'missing', 'out_of_range' (e.g. swapped axes) or 'ok'."""
    return (
        when(isnull("lon") | isnull("lat"), "missing")
        .when((F.abs("lon") > 180) | (F.abs("lat") > 90), "out_of_range")
        .otherwise("ok")
    )


def project_points(
    df: DataFrame, src: int = GDA2020, dst: int = MGA_ZONE_56
) -> DataFrame:
    """Add ``x`` and ``y`` in metres from ``lon`` and ``lat``; null if missing or out of range."""
    point = st.project_point(
        "lon", "lat", crs.central_meridian(dst), crs.needs_datum_shift(src)
    )
    return with_fields(df, point)


def unproject_points(df: DataFrame, src: int = MGA_ZONE_56) -> DataFrame:
    """Add ``lon`` and ``lat`` from ``x`` and ``y``."""
    point = st.unproject_point("x", "y", crs.central_meridian(src))
    return with_fields(df, point.cast("struct<lon:double,lat:double>"))


def project(df: DataFrame, dst: int = MGA_ZONE_56) -> DataFrame:
    """Project ``geom`` from degrees to metres, applying a datum shift first for GDA94.

    Geometries with out-of-range coordinates (e.g. swapped axes) become empty.
    """
    datum_shift = crs.needs_datum_shift(crs.get_crs(df))
    return with_geometry(
        df, st.project("geom", crs.central_meridian(dst), datum_shift), dst
    )


def unproject(df: DataFrame) -> DataFrame:
    """Convert ``geom`` from metres to WGS84 degrees, treating WGS84 as equivalent to GDA2020."""
    return with_geometry(
        df, st.unproject("geom", crs.central_meridian(crs.get_crs(df))), WGS84
    )


def inspect_geometry(df: DataFrame) -> DataFrame:
    """Add geom_type, polygons, holes, rings, vertices, is_empty and is_valid for raw ``geom``."""
    return with_fields(df, st.counts("geom")).withColumns(
        {
            "geom_type": upper("geom_type"),
            "is_empty": col("vertices") == 0,
            "is_valid": st.is_valid("geom"),
        }
    )


def repair_geometry(df: DataFrame) -> DataFrame:
    """Repair invalid geometries without losing area and flag them in ``was_repaired``."""
    flagged = with_column_evaluated_once(df, "was_repaired", ~st.is_valid("geom"))
    geom = when(col("was_repaired"), st.repair("geom")).otherwise(col("geom"))
    return with_geometry(flagged, geom)


def buffer_geometry(df: DataFrame, distance_m: Column | float) -> DataFrame:
    """Buffer each geometry by ``distance_m``. Requires a CRS in metres."""
    return with_geometry(
        df, st.buffer("geom", distance_m), crs.require_metres(df, "buffer")
    )


def simplify_geometry(df: DataFrame, tolerance_m: Column | float) -> DataFrame:
    """Simplify ``geom``, dropping polygons smaller than the tolerance. Requires a CRS in metres."""
    return with_geometry(
        df, st.simplify("geom", tolerance_m), crs.require_metres(df, "simplify")
    )


def round_coordinates(df: DataFrame, digits: int) -> DataFrame:
    """Round all coordinates to ``digits`` decimal places."""
    return with_geometry(df, st.round_ordinates("geom", digits))


def measure_area(df: DataFrame) -> DataFrame:
    """Add ``area_m2``, the planar area excluding holes. Requires a CRS in metres."""
    crs.require_metres(df, "measure")
    return df.withColumn("area_m2", st.area("geom"))


def with_bounds(df: DataFrame) -> DataFrame:
    """Add the bounding box columns min_x, min_y, max_x and max_y."""
    return with_fields(df, st.bounds("geom"))


def explode_vertices(df: DataFrame) -> DataFrame:
    """Return one row per vertex with ``lon`` and ``lat``, indexed from 0 in stored order."""
    columns = [name for name in df.columns if name != "geom"]
    rows = df.select(*columns, st.coordinates("geom").alias("nested"))
    for index_col in ("polygon_no", "ring_no", "vertex_no"):
        rows = rows.select(*columns, posexplode("nested").alias(index_col, "nested"))
        columns.append(index_col)
    return rows.select(
        *columns, col("nested")[0].alias("lon"), col("nested")[1].alias("lat")
    )


def bbox_distance(prefix: str) -> Column:
    """Return the minimum distance between the unprefixed and prefixed bounding boxes."""
    dx, dy = (
        greatest(
            lit(0.0),
            col(f"min_{axis}") - col(f"{prefix}max_{axis}"),
            col(f"{prefix}min_{axis}") - col(f"max_{axis}"),
        )
        for axis in "xy"
    )
    return sqrt(dx * dx + dy * dy)


def point_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounding box of ``x`` and ``y``."""
    aggregates = (F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    return [expr.alias(name) for expr, name in zip(aggregates, BOUNDS, strict=True)]


def bbox_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions that merge bounding boxes into their overall extent."""
    return [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in BOUNDS
    ]
