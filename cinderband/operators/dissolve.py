"""Dissolve geometries by group, partitioning the work by map tile.

Fires fall into a few dozen groups and are heavily skewed towards one season, so no single task
should union a whole group. Shapes are split into tiles and unioned per tile. Fragments that touch
across a tile border are linked, and each connected component is unioned separately. The largest
union is therefore one output polygon, regardless of the map's extent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cinderband.config import PERIOD_BUFFER_M, PERIOD_YEARS
from cinderband.functions import crs, st
from cinderband.functions.seasons import year_bucket
from cinderband.functions.values import M2_PER_HECTARE
from cinderband.operators.components import with_component
from cinderband.operators.fires import SEASON, select_wildfire_footprints
from cinderband.operators.geometry import (
    buffer_geometry,
    simplify_geometry,
    with_bounds,
)
from cinderband.operators.relational import prefix_columns, union_parts
from cinderband.operators.spatial_join import CELL_KEY
from cinderband.storage.scratch import materialize

PERIOD_COLUMNS = ("period_from", "period_to")

_TILE_M = 16_384

# Distance, as a fraction of tile size, within which fragments touch a border or each other.
_TOUCH_TOLERANCE = 1e-9


def cut_into_tiles(df: DataFrame, size: float) -> DataFrame:
    """Clip each valid ``geom`` to a grid, returning one row per cell that it overlaps."""
    attribute_columns = [name for name in df.columns if name != "geom"]
    return crs.with_crs(
        df.select(*attribute_columns, inline(st.split_by_grid("geom", size))),
        crs.get_crs(df),
    )


def union_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``geom`` per group. Include a tile in ``keys`` to limit the size of each union."""
    return df.groupBy(*keys).agg(
        crs.alias_with_crs(st.union_agg("geom"), crs.get_crs(df))
    )


def dissolve_tiles(df: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Dissolve each group into one row per tile."""
    return union_by_keys(
        cut_into_tiles(df.select(*keys, "geom"), size), [*keys, *CELL_KEY]
    )


def dissolve_polygons(
    df: DataFrame, keys: Sequence[str], tile_size: float = _TILE_M
) -> DataFrame:
    """Dissolve each group into one row per connected polygon. Tiling only affects performance."""
    parts = dissolve_tiles(df, keys, tile_size).withColumn(
        "geom", explode(st.polygon_parts("geom"))
    )
    indexed = with_bounds(parts).withColumn("node", monotonically_increasing_id())
    borders = _touched_borders(tile_size).alias("borders")
    fragments = materialize(indexed.select(*keys, "node", borders, "geom"), dense=True)
    interior_polygons = fragments.filter("size(borders) = 0")
    border_fragments = fragments.filter("size(borders) > 0")
    labelled = with_component(
        border_fragments,
        col("node"),
        _find_border_edges(border_fragments, keys, tile_size),
    )
    merged = labelled.groupBy(*keys, "component").agg(
        st.union_agg("geom").alias("geom")
    )
    polygons = merged.select(*keys, explode(st.polygon_parts("geom")).alias("geom"))
    return crs.with_crs(
        interior_polygons.select(*keys, "geom").union(polygons), crs.get_crs(df)
    )


def _touched_borders(size: float) -> Column:
    """Return the ID, side and coordinate range for each tile border that a fragment touches."""
    borders = []
    for normal_axis, parallel_axis in ("xy", "yx"):
        for side, bound in enumerate(("min", "max")):
            grid_line = col(f"cell_{normal_axis}") + side
            border = struct(
                xxhash64(lit(normal_axis), grid_line, f"cell_{parallel_axis}").alias(
                    "border"
                ),
                lit(side).alias("side"),
                col(f"min_{parallel_axis}").alias("start"),
                (col(f"max_{parallel_axis}") + size * _TOUCH_TOLERANCE).alias("end"),
            )
            gap = F.abs(col(f"{bound}_{normal_axis}") - grid_line * size)
            borders.append(when(gap <= size * _TOUCH_TOLERANCE, border))
    return array_compact(array(*borders))


def _find_border_edges(
    fragments: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Return edges between fragments of the same group that touch across a tile border."""
    segments = fragments.select(*keys, "node", "geom", inline("borders"))
    segments = segments.withColumn("border", struct(*keys, "border")).drop(*keys)
    other_segments = prefix_columns(
        segments.filter("side = 1"), "other_", ["node", "geom", "start", "end"]
    )
    ranges_overlap = (col("start") <= col("other_end")) & (
        col("other_start") <= col("end")
    )
    touches = when(
        ranges_overlap,
        st.within_distance("geom", "other_geom", size * _TOUCH_TOLERANCE),
    )
    pairs = (
        segments.filter("side = 0")
        .drop("side")
        .join(other_segments, "border")
        .filter(touches)
    )
    return pairs.selectExpr("node AS a", "other_node AS b")


def collect_polygons(
    groups: DataFrame, polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each group's dissolved polygons into one ``geom``, which is empty if there are none.

    ``polygons``, ``holes``, ``area_m2`` and ``perimeter_m`` are summed over individual polygons, so
    they scale to any group size. Only ``geom`` must fit in a single value, and it is not collected
    unless selected.
    """
    metrics = {
        "polygons": lit(1),
        "holes": st.counts("geom")["holes"],
        "area_m2": st.area("geom"),
        "perimeter_m": st.perimeter("geom"),
    }
    polygon_metrics = polygons.withColumns(metrics)
    totals = (
        zeroifnull(F.sum(x)).cast(polygon_metrics.schema[x].dataType).alias(x)
        for x in metrics
    )
    passthrough = (
        F.max(name).alias(name) for name in groups.columns if name not in keys
    )
    collected_geom = crs.alias_with_crs(
        st.collect(sort_array(collect_list("geom"))), crs.get_crs(polygons)
    )
    return (
        union_parts([groups, polygon_metrics])
        .groupBy(*keys)
        .agg(*passthrough, *totals, collected_geom)
    )


def dissolve(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return one row per group with its aggregates, dissolved geometry and geometry metrics."""
    return collect_polygons(
        df.groupBy(*keys).agg(*aggregates), dissolve_polygons(df, keys), keys
    )


def assign_wildfire_periods(
    fires: DataFrame, period_years: int = PERIOD_YEARS
) -> DataFrame:
    """Return each dated wildfire's footprint with the first and last year of its period."""
    start = year_bucket(col(SEASON), period_years)
    return select_wildfire_footprints(fires, dated=True).select(
        start.alias("period_from"),
        (start + (period_years - 1)).alias("period_to"),
        "geom",
    )


def count_fires_per_period(period_fires: DataFrame) -> DataFrame:
    """Count the fires in each period."""
    return period_fires.groupBy(*PERIOD_COLUMNS).agg(count("*").alias("fires"))


def build_period_polygons(
    period_fires: DataFrame, buffer_m: float = PERIOD_BUFFER_M
) -> DataFrame:
    """Buffer and dissolve each period's footprints into one row per connected polygon."""
    return dissolve_polygons(buffer_geometry(period_fires, buffer_m), PERIOD_COLUMNS)


def dissolve_by_period(
    period_fires: DataFrame, buffer_m: float = PERIOD_BUFFER_M
) -> DataFrame:
    """Return each period's burnt extent. Its area includes the buffer and counts overlaps once."""
    extents = collect_polygons(
        count_fires_per_period(period_fires),
        build_period_polygons(period_fires, buffer_m),
        PERIOD_COLUMNS,
    )
    area = (col("area_m2") / M2_PER_HECTARE).alias("area_ha")
    return extents.select(*PERIOD_COLUMNS, "fires", area, "geom")


def build_display_polygons(
    period_fires: DataFrame,
    buffer_m: float = PERIOD_BUFFER_M,
    before: float = 60,
    after: float = 100,
) -> DataFrame:
    """Buffer, simplify and dissolve each period's footprints for rendering.

    ``before`` and ``after`` are the simplification tolerances applied before and after dissolving.
    """
    simplified = simplify_geometry(buffer_geometry(period_fires, buffer_m), before)
    return simplify_geometry(dissolve_polygons(simplified, PERIOD_COLUMNS), after)
