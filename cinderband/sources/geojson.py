"""Convert between GeoJSON geometries and WKB columns, and write GeoJSON output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from cinderband.functions import st
from cinderband.operators.geometry import round_coordinates, unproject
from cinderband.operators.relational import union_parts
from cinderband.sources.json_document import JsonArray, write_json_document
from cinderband.storage.files import safe_overwrite_writer

_POLYGON_SCHEMA = "array<array<array<double>>>"


def geometry_from_json(geometry: Column) -> Column:
    """Convert a parsed Polygon or MultiPolygon to WKB, coordinates unchanged; otherwise null."""
    geom_type = try_variant_get(geometry, "$.type", "string")
    polygon = array(try_variant_get(geometry, "$.coordinates", _POLYGON_SCHEMA))
    polygons = try_variant_get(geometry, "$.coordinates", f"array<{_POLYGON_SCHEMA}>")
    coordinates = when(geom_type == "Polygon", polygon).when(
        geom_type == "MultiPolygon", polygons
    )
    return st.from_coordinates(coordinates, geom_type == "MultiPolygon")


def to_web_coordinates(df: DataFrame, digits: int = 4) -> DataFrame:
    """Reproject ``geom`` from metres to degrees, rounding to about ten metres by default."""
    return round_coordinates(unproject(df), digits)


def feature_json(properties: Mapping[str, str]) -> Column:
    """Serialize ``geom`` as a compact GeoJSON Feature. ``properties`` maps names to columns."""
    geom_type = st.counts("geom")["geom_type"]
    polygons = st.coordinates("geom")
    coordinates = when(geom_type == "Polygon", to_json(polygons[0])).otherwise(
        to_json(polygons)
    )
    return _build_feature_json(properties, geom_type, coordinates)


def collect_features(
    groups: DataFrame, geometries: DataFrame, properties: Mapping[str, str]
) -> DataFrame:
    """Aggregate each group's geometries into one MultiPolygon ``feature``, empty if it has none.

    The columns in ``properties`` form the grouping key. Polygons are serialized before the shuffle,
    so the task that aggregates a group only has to concatenate strings.
    """
    keys = list(properties.values())
    polygon_json = _polygons_to_json(geometries, keys)
    coordinates = format_string(
        "[%s]", array_join(sort_array(collect_list("text")), ",")
    )
    feature = _build_feature_json(properties, lit("MultiPolygon"), coordinates).alias(
        "feature"
    )
    passthrough_columns = (
        F.max(name).alias(name) for name in groups.columns if name not in keys
    )
    return (
        union_parts([groups, polygon_json])
        .groupBy(*keys)
        .agg(*passthrough_columns, feature)
    )


def _polygons_to_json(geometries: DataFrame, keys: Sequence[str]) -> DataFrame:
    polygons = geometries.select(*keys, explode(st.coordinates("geom")).alias("rings"))
    return polygons.filter(size("rings") > 0).select(
        *keys, to_json("rings").alias("text")
    )


def _feature_json_prefix(properties: Mapping[str, str]) -> Column:
    members = struct(*(col(column).alias(name) for name, column in properties.items()))
    properties_json = to_json(members, {"ignoreNullFields": "false"})
    return format_string(
        '{"type":"Feature","properties":%s,"geometry":', properties_json
    )


def _build_feature_json(
    properties: Mapping[str, str], geom_type: Column, coordinates: Column
) -> Column:
    geometry = concat(
        lit('{"type":"'), geom_type, lit('","coordinates":'), coordinates, lit("}")
    )
    return concat(
        _feature_json_prefix(properties), coalesce(geometry, lit("null")), lit("}")
    )


def write_feature_lines(features: DataFrame, path: str) -> None:
    """Overwrite ``path`` with newline-delimited GeoJSON, one ``feature`` per line (no shuffle)."""
    safe_overwrite_writer(features.select("feature"), path).text(path)


def write_feature_collection(
    groups: DataFrame, geometries: DataFrame, properties: Mapping[str, str], path: str
) -> None:
    """Overwrite a JSON document with the same features as ``collect_features``, sorted by key.

    Polygons are streamed into shards, each a FeatureCollection, without aggregating any group in
    memory. A group that spans multiple shards has one feature in each.
    """
    keys = list(properties.values())
    polygon_json = _polygons_to_json(geometries, keys)
    empty_groups = (
        groups.select(*keys)
        .subtract(polygon_json.select(*keys))
        .withColumn("text", lit(""))
    )
    salted = polygon_json.union(empty_groups).withColumn("scatter", xxhash64("text"))
    opening = concat(
        _feature_json_prefix(properties), lit('{"type":"MultiPolygon","coordinates":[')
    )
    features = JsonArray(
        salted, [*keys, "scatter"], col("text"), opening, closing="]}}"
    )
    write_json_document(
        geometries.sparkSession,
        path,
        {"type": "FeatureCollection", "features": features},
    )
