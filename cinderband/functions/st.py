"""Geometry expressions over WKB columns. A null argument gives a null result.

These functions are not CRS-aware; ``cinderband.operators.geometry`` tracks the CRS.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, col, lit

from cinderband import jvm

type Geometry = Column | str
type Number = Column | str | float


def _call_jvm_function(name: str, *args: Column | str) -> Column:
    jvm.install(SparkSession.active())
    return call_function(jvm.FUNCTION_PREFIX + name, *args)


def _to_double(value: Number) -> Column:
    return (col(value) if isinstance(value, str) else lit(value)).cast("double")


def counts(geom: Geometry) -> Column:
    """Return a struct of geom_type, polygons, holes, rings and vertices (closing ones included)."""
    return _call_jvm_function("counts", geom)


def bounds(geom: Geometry) -> Column:
    """Return the bounding box as a struct of min_x, min_y, max_x and max_y; null if empty."""
    return _call_jvm_function("bounds", geom)


def is_empty(geom: Geometry) -> Column:
    """Return whether the geometry has no vertices."""
    return counts(geom)["vertices"] == 0


def is_valid(geom: Geometry) -> Column:
    """Check validity under the OGC Simple Features rules. An empty geometry is valid."""
    return _call_jvm_function("is_valid", geom)


def area(geom: Geometry) -> Column:
    """Return the planar area, excluding holes."""
    return _call_jvm_function("area", geom)


def perimeter(geom: Geometry) -> Column:
    """Return the total planar length of all rings."""
    return _call_jvm_function("perimeter", geom)


def normalize_byte_order(geom: Geometry) -> Column:
    """Re-encode WKB in a fixed byte order so that equal coordinates compare equal as bytes."""
    return _call_jvm_function("canonical", geom)


def point(x: Number, y: Number) -> Column:
    """Build a WKB point."""
    return _call_jvm_function("point", _to_double(x), _to_double(y))


def coordinates(geom: Geometry) -> Column:
    """Return coordinates nested by polygon, ring and vertex. A polygon has one outer element."""
    return _call_jvm_function("coordinates", geom)


def from_coordinates(coords: Column, is_multi: Column | bool) -> Column:
    """Build a geometry from the output of ``coordinates``; null if a vertex lacks an ordinate."""
    return _call_jvm_function("from_coordinates", coords, lit(is_multi))


def polygon_parts(geom: Geometry) -> Column:
    """Return an array of the geometry's non-empty polygons."""
    return _call_jvm_function("parts", geom)


def collect(geoms: Column) -> Column:
    """Collect an array of non-overlapping geometries into one, without dissolving them."""
    return _call_jvm_function("collect", geoms)


def project_point(
    lon: Number, lat: Number, meridian: Number, shift: bool = False
) -> Column:
    """Project lon/lat to a map grid (x, y) struct; null if invalid. Set ``shift`` for GDA94."""
    return _call_jvm_function(
        "project_point",
        _to_double(lon),
        _to_double(lat),
        _to_double(meridian),
        lit(shift),
    )


def unproject_point(x: Number, y: Number, meridian: Number) -> Column:
    """Convert a map grid point to a struct of longitude (x) and latitude (y)."""
    return _call_jvm_function(
        "unproject_point", _to_double(x), _to_double(y), _to_double(meridian)
    )


def project(geom: Geometry, meridian: Number, shift: bool = False) -> Column:
    """Apply ``project_point`` to every vertex; empty if any vertex has an invalid lon/lat."""
    return _call_jvm_function("project", geom, _to_double(meridian), lit(shift))


def unproject(geom: Geometry, meridian: Number) -> Column:
    """Apply ``unproject_point`` to every vertex."""
    return _call_jvm_function("unproject", geom, _to_double(meridian))


def to_tile_square(geom: Geometry) -> Column:
    """Project lon/lat to the unit square of web map tiles, with its origin in the north-west."""
    return _call_jvm_function("to_tile_square", geom)


def from_tile_square(geom: Geometry) -> Column:
    """Convert the output of ``to_tile_square`` back to lon/lat."""
    return _call_jvm_function("from_tile_square", geom)


def round_ordinates(geom: Geometry, digits: int) -> Column:
    """Round every ordinate to ``digits`` decimal places without dropping vertices."""
    return _call_jvm_function("snap", geom, _to_double(10.0**digits))


def repair(geom: Geometry) -> Column:
    """Make a geometry valid by applying the even-odd rule to each polygon's rings.

    Keeps both lobes of a bow-tie, merges overlaps and removes spikes. Valid input is unchanged.
    """
    return _call_jvm_function("repair", geom)


def buffer(geom: Geometry, distance: Number) -> Column:
    """Buffer a valid geometry by ``distance``. A distance of 0 is a no-op."""
    return _call_jvm_function("buffer", geom, _to_double(distance))


def simplify(geom: Geometry, tolerance: Number) -> Column:
    """Simplify to a valid geometry that differs only within ``tolerance`` of a boundary."""
    return _call_jvm_function("simplify", geom, _to_double(tolerance))


def intersection(a: Geometry, b: Geometry) -> Column:
    """Return the polygonal intersection of two valid geometries; empty if they only touch."""
    return _call_jvm_function("intersection", a, b)


def difference(a: Geometry, b: Geometry) -> Column:
    """Return the part of ``a`` not covered by ``b``. Both must be valid."""
    return _call_jvm_function("difference", a, b)


def within_distance(a: Geometry, b: Geometry, distance: Number) -> Column:
    """Return whether two valid, non-empty geometries are at most ``distance`` apart."""
    return _call_jvm_function("within_distance", a, b, _to_double(distance))


def distance(geom: Geometry, x: Number, y: Number) -> Column:
    """Return a point's distance to a geometry: 0 inside or on the boundary, positive in a hole."""
    return _call_jvm_function("distance", geom, _to_double(x), _to_double(y))


def split_by_grid(geom: Geometry, cell_size: Number) -> Column:
    """Split a valid geometry along a square grid into an array of (cell_x, cell_y, geom)."""
    return _call_jvm_function("tiles", geom, _to_double(cell_size))


def clip_to_nearby_cells(
    geom: Geometry, cell_size: Number, max_distance: Number
) -> Column:
    """Return an array of (cell_x, cell_y, geom) for cells within ``max_distance`` of a geometry.

    Each ``geom`` keeps only the part of the boundary relevant to its cell. ``distance`` from a
    point in that cell is exact up to ``max_distance``, and exceeds ``max_distance`` otherwise.
    """
    return _call_jvm_function(
        "views", geom, _to_double(cell_size), _to_double(max_distance)
    )


def union_agg(geom: Geometry) -> Column:
    """Aggregate valid geometries into their union, with map-side partial aggregation."""
    return _call_jvm_function("union_agg", geom)
