"""Build legend classes, timeline frames and tiles for map rendering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    pi,
    radians,
    rint,
    sequence,
    shiftright,
    struct,
    tan,
    when,
)

from cinderband.config import FIRST_YEAR, INTERFACE_M, LAST_YEAR, WGS84
from cinderband.functions import crs, st
from cinderband.functions.seasons import era_class, recency_class
from cinderband.operators.dissolve import dissolve_tiles, union_by_keys
from cinderband.operators.exposure import filter_as_of_year
from cinderband.operators.geometry import has_geometry, unproject, with_geometry
from cinderband.operators.relational import union_parts
from cinderband.operators.spatial_join import CELL_KEY
from cinderband.storage.scratch import materialize

# Latitude limit of web map tiles, and tile width in screen pixels.
_MAX_TILE_LATITUDE = 85
_TILE_PIXELS = 512


def equal_interval_classes(
    df: DataFrame, share_column: str, num_classes: int = 5
) -> DataFrame:
    """Bin non-null shares into equal-width classes between their minimum and maximum.

    A value on a class break goes in the lower class. If all values are equal, they go in class 1.
    """
    shares = materialize(df.filter(isnotnull(share_column)))
    value_range = shares.agg(
        struct(F.min(share_column).alias("low"), F.max(share_column).alias("high"))
    ).scalar()
    low = col("range.low")
    high = col("range.high")

    def upper_bound(class_index: Column) -> Column:
        return when(class_index == num_classes, high).otherwise(
            low + (high - low) * class_index / num_classes
        )

    def to_percent(column: str) -> Column:
        return rint(100 * col(column)).cast("long")

    class_matches = (
        when(col(share_column) <= upper_bound(lit(k)) + 1e-9, k)
        for k in range(1, num_classes + 1)
    )
    class_index = col("share_class")
    return (
        shares.withColumn("range", value_range)
        .withColumn("share_class", coalesce(*class_matches))
        .withColumns(
            {
                "class_from": upper_bound(class_index - 1),
                "class_to": upper_bound(class_index),
            }
        )
        .withColumn(
            "class_label",
            format_string(
                "%d%% – %d%%", to_percent("class_from"), to_percent("class_to")
            ),
        )
        .drop("range")
    )


def period_frames(
    periods: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the periods started by each timeline year, with their recency and era classes."""
    year = col("as_of_year")
    start = col("period_from")
    frames = periods.withColumn(
        "as_of_year", explode(sequence(lit(first_year), lit(last_year)))
    )
    return filter_as_of_year(frames, "period_from", year).select(
        year,
        start,
        "fires",
        recency_class(start, year).alias("recency"),
        era_class(start).alias("era"),
    )


def home_tiles(homes: DataFrame, zooms: Sequence[int] = range(5, 17)) -> DataFrame:
    """Count total and exposed homes per web map tile, rolling up from the highest zoom level."""
    max_zoom = max(zooms)
    tiles_per_axis = 2.0**max_zoom
    northing = asinh(tan(radians("lat"))) / pi()
    count_conditions = {
        "homes": lit(True),
        "in_footprint": col("min_band_m") == 0,
        "within_100m": col("min_band_m") <= INTERFACE_M,
    }
    latest_season = F.max("last_burnt_season").alias("last_burnt_season")
    max_zoom_tiles = (
        homes.filter(
            col("is_residential")
            & isnotnull("lon")
            & (F.abs("lat") <= _MAX_TILE_LATITUDE)
        )
        .groupBy(
            floor(tiles_per_axis * (col("lon") + 180) / 360).alias("tile_x"),
            floor(tiles_per_axis * (1 - northing) / 2).alias("tile_y"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            latest_season,
        )
    )
    ancestor_keys = (
        call_function("shiftright", name, max_zoom - col("zoom"))
        .try_cast("int")
        .alias(name)
        for name in ("tile_x", "tile_y")
    )
    return (
        max_zoom_tiles.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("zoom", *ancestor_keys)
        .agg(*(F.sum(name).alias(name) for name in count_conditions), latest_season)
    )


def land_tiles(
    shapes: DataFrame, keys: Sequence[str], zooms: Sequence[int]
) -> DataFrame:
    """Dissolve each group into WGS84 web map tiles, simplified to half a pixel at each zoom level.

    Each level is built from the simplified tiles of the next higher zoom. This limits the input of
    each union to the resolution of its child tiles, regardless of the area covered.
    """
    zooms = sorted(zooms, reverse=True)
    tile_space_shapes = with_geometry(unproject(shapes), st.to_tile_square("geom"))
    tiles = dissolve_tiles(tile_space_shapes, keys, 0.5 ** zooms[0])
    levels = []
    for child_zoom, zoom in zip([zooms[0], *zooms], zooms, strict=False):
        if zoom < child_zoom:
            parent_coords = {
                name: shiftright(name, child_zoom - zoom) for name in CELL_KEY
            }
            tiles = union_by_keys(tiles.withColumns(parent_coords), [*keys, *CELL_KEY])
        half_pixel = 0.5**zoom / _TILE_PIXELS / 2
        tiles = materialize(
            with_geometry(tiles, st.simplify("geom", half_pixel)).filter(has_geometry())
        )
        levels.append(tiles.withColumn("zoom", lit(zoom)))
    return union_parts(levels).select(
        *keys,
        "zoom",
        col("cell_x").cast("int").alias("tile_x"),
        col("cell_y").cast("int").alias("tile_y"),
        st.counts("geom")["vertices"].alias("vertices"),
        crs.alias_with_crs(st.from_tile_square("geom"), WGS84),
    )
