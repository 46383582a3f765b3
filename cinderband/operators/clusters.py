"""Exact single-linkage clustering of shapes and points, without comparing all neighbouring pairs.

A high-rise can have thousands of co-located addresses, and a valley hundreds of overlapping fires.
Enumerating nearby pairs would be quadratic, so members are linked through a shared grid cell or
dissolved polygon (patch) instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    floor,
    hypot,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from cinderband.functions import st
from cinderband.operators.components import with_component
from cinderband.operators.dissolve import cut_into_tiles, union_by_keys
from cinderband.operators.geometry import (
    BOUNDS,
    point_bounds_aggregates,
    bbox_distance,
    with_bounds,
)
from cinderband.operators.lookup import LookupTable
from cinderband.operators.relational import (
    prefix_columns,
    union_parts,
    with_column_evaluated_once,
)
from cinderband.operators.spatial_join import CELL_KEY, with_cell
from cinderband.storage.scratch import materialize, materialize_with_metric

# Points sampled per cell for direct comparison, and bits per axis used to subdivide denser cells.
_PROBES_PER_CELL = 24
_SPLIT_BITS = 2

# Must be above sqrt(2), so a cell's diagonal is within the link distance, and below 2, so that
# distance stays within the 5 x 5 neighbourhood. Only one of each pair of opposite offsets is listed.
_CELLS_PER_DISTANCE = 1.5
_NEIGHBOUR_OFFSETS = [
    (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]

_OTHER_CELL = [f"other_{name}" for name in CELL_KEY]


def cluster_shapes(
    shapes: DataFrame,
    key: str,
    distance: float,
    tile_size: float,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Cluster shapes transitively within ``distance``, replacing ``geom`` with a ``component`` ID.

    Only shapes with equal ``group_keys`` are linked. Each tile's shapes are dissolved into disjoint
    patches, and each shape is linked to nearby patches rather than to every shape in them.
    """
    shapes = materialize(shapes)
    node = concat(lit("shape "), col(key).cast("string"))
    fragments = cut_into_tiles(
        shapes.select(node.alias("a"), *group_keys, "geom"), tile_size
    )
    patches = union_by_keys(fragments, [*group_keys, *CELL_KEY]).select(
        *group_keys,
        *CELL_KEY,
        posexplode(st.polygon_parts("geom")).alias("part", "geom"),
    )
    patches = with_bounds(
        patches.withColumn("b", to_json(struct(*group_keys, *CELL_KEY, "part")))
    )
    for axis in "xy":
        min_cell = floor((col(f"min_{axis}") - distance) / tile_size)
        max_cell = floor((col(f"max_{axis}") + distance) / tile_size)
        patches = patches.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )
    lookup = LookupTable.build(
        prefix_columns(patches, "patch_", ["geom", *BOUNDS]), [*group_keys, *CELL_KEY]
    )
    is_near = when(
        bbox_distance("patch_") <= distance,
        st.within_distance("geom", "patch_geom", distance),
    )
    edges = lookup.join(with_bounds(fragments), where=is_near).select("a", "b")
    return with_component(shapes.drop("geom"), node, edges)


def cluster_points(
    points: DataFrame, distance: float, sample_size: int = _PROBES_PER_CELL
) -> DataFrame:
    """Cluster points transitively within ``distance`` and add a ``component`` ID.

    Cells are small enough that all points in a cell are linked, so only nearby cell pairs need
    checking. Usually a few sampled points confirm a link or the bounding boxes rule it out. The
    remaining pairs are subdivided until resolved.
    """
    points = materialize(points)
    cell_size = distance / _CELLS_PER_DISTANCE
    edges = _link_cells(
        points.select("x", "y").distinct(), distance, cell_size, sample_size
    )
    return with_component(with_cell(points, cell_size), _cell_key(), edges).drop(
        *CELL_KEY
    )


def _cell_key() -> Column:
    return concat_ws(" ", *CELL_KEY)


def _link_cells(
    points: DataFrame, distance: float, cell_size: float, sample_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between cells with a pair of points within ``distance``."""
    pairs = _pair_neighbouring_cells(
        materialize(_summarise_cells(with_cell(points, cell_size), sample_size))
    )
    edge_batches, is_unresolved = [], ~col("linked")
    while True:
        classified, unresolved_count = materialize_with_metric(
            _judge(pairs, distance), count_if(is_unresolved)
        )
        edge_batches.append(classified.filter("linked").select("a", "b"))
        if not unresolved_count:
            return union_parts(edge_batches)
        cell_size /= 2**_SPLIT_BITS
        unresolved_pairs = classified.filter(is_unresolved).join(
            edge_batches[-1], ["a", "b"], "left_anti"
        )
        pairs = _subdivide(
            materialize(unresolved_pairs), with_cell(points, cell_size), sample_size
        )


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Self-join occupied cells to their neighbours (prefixed ``other_``), once per pair."""
    offset = explode(array(*(lit(list(delta)) for delta in _NEIGHBOUR_OFFSETS)))
    left = cells.select(
        "*", _cell_key().alias("a"), offset.alias("offset")
    ).withColumns(
        {
            f"other_{name}": col(name) + col("offset")[i]
            for i, name in enumerate(CELL_KEY)
        }
    )
    right = prefix_columns(cells.withColumn("b", _cell_key()), "other_", cells.columns)
    return left.join(right, _OTHER_CELL)


def _summarise_cells(points: DataFrame, sample_size: int) -> DataFrame:
    """Return each cell's bounds, point sample (``probes``) and complete-sample flag (``all``)."""
    sample_window = Window.partitionBy(*CELL_KEY).orderBy(xxhash64("x", "y"), "x", "y")
    sampled = points.withColumn("rank", row_number().over(sample_window)).filter(
        col("rank") <= sample_size
    )
    cell_samples = sampled.groupBy(*CELL_KEY).agg(
        collect_list(struct("x", "y")).alias("probes")
    )
    cell_bounds = points.groupBy(*CELL_KEY).agg(
        *point_bounds_aggregates(), (count("*") <= sample_size).alias("all")
    )
    return cell_bounds.join(cell_samples, list(CELL_KEY))


def _judge(pairs: DataFrame, distance: float) -> DataFrame:
    """Mark cell pairs as ``linked`` (true) or unresolved (false), dropping those ruled out."""

    def has_neighbour(p: Column) -> Column:
        return exists("other_probes", lambda q: hypot(p.x - q.x, p.y - q.y) <= distance)

    is_linked = exists("probes", has_neighbour)
    link_status = when(is_linked, True).when(~(col("all") & col("other_all")), False)
    candidates = pairs.filter(bbox_distance("other_") <= distance * (1 + 1e-12))
    classified = with_column_evaluated_once(candidates, "linked", link_status).select(
        "a", "b", *CELL_KEY, *_OTHER_CELL, "linked"
    )
    return classified.filter(col("linked").isNotNull())


def _subdivide(
    pairs: DataFrame, subcell_points: DataFrame, sample_size: int
) -> DataFrame:
    """Expand each cell pair into pairs of occupied subcells."""
    parent_key = [f"parent_{name}" for name in CELL_KEY]
    other_parent_key = [f"other_{name}" for name in parent_key]
    pairs = pairs.select("a", "b", *CELL_KEY, *_OTHER_CELL).toDF(
        "a", "b", *parent_key, *other_parent_key
    )
    parent_coords = {
        f"parent_{name}": shiftright(name, _SPLIT_BITS) for name in CELL_KEY
    }
    parent_cells = pairs.select(*parent_key).union(pairs.select(*other_parent_key))
    points = subcell_points.withColumns(parent_coords).join(
        parent_cells, parent_key, "left_semi"
    )
    subcells = materialize(_summarise_cells(points, sample_size)).withColumns(
        parent_coords
    )
    return pairs.join(subcells, parent_key).join(
        prefix_columns(subcells, "other_"), other_parent_key
    )


def with_component_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-component aggregates to each member, tolerating heavily skewed component sizes."""
    members = materialize(members)
    totals = LookupTable.build(
        members.groupBy("component").agg(*aggregates), ["component"]
    )
    return totals.join(members).drop("component")
