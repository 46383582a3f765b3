"""Polygon overlay operations, computed per tile.

Area is additive across tiles, so large geometries are tiled first and pieces are compared only if
they are in the same tile and their bounding boxes intersect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cinderband.config import WILDFIRE
from cinderband.functions import crs, st
from cinderband.functions.values import M2_PER_HECTARE
from cinderband.operators.dissolve import cut_into_tiles, dissolve_tiles, union_by_keys
from cinderband.operators.fires import SEASON, select_hazards
from cinderband.operators.geometry import (
    BOUNDS,
    bbox_distance,
    measure_area,
    with_bounds,
)
from cinderband.operators.lookup import LookupTable
from cinderband.operators.relational import (
    prefix_columns,
    union_parts,
    with_column_evaluated_once,
)
from cinderband.operators.spatial_join import CELL_KEY
from cinderband.storage.scratch import materialize

TILE_SIZE_M = 4096

# Polygons smaller than this are slivers caused by rounding along coincident boundaries.
_SLIVER_M2 = 1e-5


def compute_overlap_areas(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Compute ``overlap_m2`` for pairs that match the join conditions and whose bounds intersect.

    Both inputs must use the same tile grid. Columns other than ``geom`` and the cell key identify
    a feature.
    """
    right_pieces = prefix_columns(with_bounds(right), "other_", ["geom", *BOUNDS])
    bbox_intersects = bbox_distance("other_") == 0
    pairs = LookupTable.build(right_pieces, [*on, *CELL_KEY]).join(
        with_bounds(left),
        where=bbox_intersects if where is None else where & bbox_intersects,
    )
    keys = [
        x
        for x in dict.fromkeys(left.columns + right.columns)
        if x not in ("geom", *CELL_KEY)
    ]
    intersection_area = st.area(st.intersection("geom", "other_geom"))
    return pairs.groupBy(*keys).agg(F.sum(intersection_area).alias("overlap_m2"))


def _tile_dated_fires(fires: DataFrame) -> DataFrame:
    """Tile each dated fire, keeping the whole fire's area and bounding ``box`` on every piece."""
    dated = measure_area(select_hazards(fires, type_code=None, dated=True))
    columns = ("fire_id", "fire_type_code", "fire_type", SEASON, "area_m2", "geom")
    footprints = dated.select(*columns, st.bounds("geom").alias("box"))
    return materialize(cut_into_tiles(footprints, TILE_SIZE_M))


def find_reburn_overlaps(fires: DataFrame, min_area_m2: float = 1) -> DataFrame:
    """Pair each wildfire with the earlier-season fires it overlaps by at least ``min_area_m2``."""
    tiles = _tile_dated_fires(fires)
    later = tiles.filter(col("fire_type_code") == WILDFIRE).select(
        col("fire_id").alias("later_id"), SEASON, "area_m2", *CELL_KEY, "geom"
    )
    earlier = tiles.select(
        col("fire_id").alias("earlier_id"),
        col("fire_type").alias("earlier_type"),
        col(SEASON).alias("earlier_season"),
        *CELL_KEY,
        "geom",
    )
    # Add each tile's earlier seasons as an equi-join key to avoid generating same-season pairs.
    seasons = LookupTable.build(
        earlier.select(*CELL_KEY, "earlier_season").distinct(), CELL_KEY
    )
    later_expanded = seasons.join(later, where=col("earlier_season") < col(SEASON))
    overlaps = compute_overlap_areas(later_expanded, earlier, ["earlier_season"])
    return overlaps.filter(col("overlap_m2") >= min_area_m2).select(
        "later_id",
        "earlier_id",
        "earlier_type",
        (col(SEASON) - col("earlier_season")).alias("years_between"),
        (col("overlap_m2") / M2_PER_HECTARE).alias("overlap_ha"),
        (col("overlap_m2") / col("area_m2")).alias("share_of_later"),
    )


def find_duplicate_fires(fires: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find same-season fire pairs whose intersection over union (IoU) is at least ``threshold``."""
    tiles = _tile_dated_fires(fires)

    def alias_tiles(side: str) -> DataFrame:
        aliases = {
            "fire_id": f"fire_{side}",
            "area_m2": f"area_{side}",
            "box": f"box_{side}",
        }
        return tiles.select(*aliases, SEASON, *CELL_KEY, "geom").withColumnsRenamed(
            aliases
        )

    # Overlap cannot exceed the smaller fire or the bounding box intersection; this prunes most pairs.
    width, height = (
        least(f"box_a.max_{axis}", f"box_b.max_{axis}")
        - greatest(f"box_a.min_{axis}", f"box_b.min_{axis}")
        for axis in "xy"
    )
    max_overlap = least("area_a", "area_b", width * height)
    can_match = max_overlap >= (threshold - 1e-9) * greatest("area_a", "area_b")
    ordered = col("fire_a") < col("fire_b")
    pairs = compute_overlap_areas(
        alias_tiles("a"), alias_tiles("b"), [SEASON], ordered & can_match
    )
    union_area = col("area_a") + col("area_b") - col("overlap_m2")
    similarity = least(col("overlap_m2") / union_area, lit(1.0)).alias("similarity")
    scored = pairs.select("fire_a", "fire_b", SEASON, similarity)
    return scored.filter(col("similarity") >= threshold)


def build_season_layers(wildfires: DataFrame) -> DataFrame:
    """Dissolve ``geom`` per tile and season, adding ``burnt_again``: the part that reburnt later.

    A tile has at most one row per season, which bounds the window partition size.
    """
    later_seasons = (
        Window.partitionBy(*CELL_KEY)
        .orderBy(desc_nulls_last(SEASON))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    layers = dissolve_tiles(wildfires, [SEASON], TILE_SIZE_M)
    layers = layers.withColumn("later", st.union_agg("geom").over(later_seasons))
    reburnt_geom = when(col(SEASON).isNotNull(), st.intersection("geom", "later"))
    return with_column_evaluated_once(layers, "burnt_again", reburnt_geom).drop("later")


def compute_last_burnt_areas(wildfires: DataFrame, min_area_m2: float = 1) -> DataFrame:
    """Compute the area, in hectares, that last burnt in each season."""
    last_burnt_area = st.area("geom") - coalesce(st.area("burnt_again"), lit(0.0))
    return (
        build_season_layers(wildfires)
        .groupBy(col(SEASON).alias("season"))
        .agg((F.sum(last_burnt_area) / M2_PER_HECTARE).alias("last_burnt_ha"))
        .filter(col("last_burnt_ha") >= min_area_m2 / M2_PER_HECTARE)
    )


def build_season_mosaic(
    wildfires: DataFrame, tile_size: float = TILE_SIZE_M
) -> DataFrame:
    """Split burnt land into non-overlapping polygons, each with a sorted ``seasons`` array.

    Fires are dissolved into one layer per tile and season. Earlier layers are subtracted from each
    layer, then every later layer splits the remaining faces by intersection and difference. Layers
    are thus processed independently, each against only those whose bounding boxes it intersects.
    """
    layers = dissolve_tiles(wildfires, [SEASON], tile_size)
    layers = materialize(
        with_bounds(layers.withColumn("geom", explode(st.polygon_parts("geom"))))
    )
    lookup = LookupTable.build(
        prefix_columns(layers, "other_", [SEASON, "geom", *BOUNDS]), CELL_KEY
    )
    join_condition = (bbox_distance("other_") == 0) & (
        col(SEASON) != col(f"other_{SEASON}")
    )
    other = struct(
        col(f"other_{SEASON}").alias("season"), col("other_geom").alias("geom")
    )
    grouped = (
        lookup.join(layers, "left", join_condition)
        .groupBy(SEASON, "geom")
        .agg(
            sort_array(collect_list(when(isnotnull("other_geom"), other))).alias(
                "others"
            )
        )
    )

    def make_face(seasons: Column, geom: Column) -> Column:
        return struct(seasons.alias("seasons"), geom.alias("geom"))

    def split_faces(faces: Column, layer: Column) -> Column:
        def intersect_face(source_face: Column) -> Column:
            seasons = array_append(source_face["seasons"], layer["season"])
            return make_face(
                seasons, st.intersection(source_face["geom"], layer["geom"])
            )

        diffs = transform(
            faces,
            lambda x: make_face(x["seasons"], st.difference(x["geom"], layer["geom"])),
        )
        is_later = layer["season"] > col(SEASON)
        parts = when(
            is_later, concat(diffs, transform(faces, intersect_face))
        ).otherwise(diffs)
        return F.filter(parts, lambda part: st.area(part["geom"]) > _SLIVER_M2)

    initial_faces = array(make_face(array(SEASON), col("geom")))
    faces = aggregate(
        "others",
        initial_faces.cast("array<struct<seasons: array<int>, geom: binary>>"),
        split_faces,
    )
    polygons = grouped.select(inline(faces)).withColumn(
        "geom", explode(st.polygon_parts("geom"))
    )
    return crs.with_crs(polygons, crs.get_crs(wildfires))


def build_burnt_cover(wildfires: DataFrame) -> DataFrame:
    """Dissolve all burnt land per tile, with ``cover`` set to 'burnt'."""
    return dissolve_tiles(
        wildfires.withColumn("cover", lit("burnt")), ["cover"], TILE_SIZE_M
    )


def build_burnt_and_reburnt_cover(wildfires: DataFrame) -> DataFrame:
    """Build ``cover`` tiles for 'burnt' (at least once) and 'reburnt' (in two or more seasons)."""
    covers = create_map(lit("burnt"), "geom", lit("reburnt"), "burnt_again")
    rows = build_season_layers(wildfires).select(
        *CELL_KEY, explode(covers).alias("cover", "geom")
    )
    return union_by_keys(
        crs.with_crs(rows, crs.get_crs(wildfires)), ["cover", *CELL_KEY]
    )


def compute_covered_areas(
    zones: DataFrame, key: str, cover_tiles: DataFrame, cover_types: Sequence[str]
) -> DataFrame:
    """Aggregate the zone count, ``land_ha`` and hectares per cover type (0 if none) by ``key``."""
    zone_areas = measure_area(zones).select(key, "area_m2").filter("area_m2 > 0")
    overlaps = compute_overlap_areas(
        cut_into_tiles(zones.select(key, "geom"), TILE_SIZE_M), cover_tiles
    )

    def sum_covered_hectares(cover: str) -> Column:
        covered_m2 = when(col("cover") == cover, col("overlap_m2")).otherwise(0.0)
        return (least(F.sum(covered_m2), F.sum("area_m2")) / M2_PER_HECTARE).alias(
            f"{cover}_ha"
        )

    return (
        union_parts([zone_areas, overlaps])
        .groupBy(key)
        .agg(
            count("area_m2").alias("zones"),
            (F.sum("area_m2") / M2_PER_HECTARE).alias("land_ha"),
            *map(sum_covered_hectares, cover_types),
        )
        .filter("zones > 0")
    )
