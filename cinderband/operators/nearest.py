"""Exact nearest-neighbour join from points to polygons, with no distance limit.

Most points have a polygon nearby and are resolved by a regular distance join. Widening the search
radius for the rest would grow the candidate set quadratically, so they use a coarse-to-fine
branch-and-bound search over pairs of point cells and polygon cells. At each level, a pair is pruned
if its minimum distance exceeds the maximum distance of another pair for the same point cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_element_at,
    when,
)

from cinderband.functions import crs, st
from cinderband.operators.dissolve import cut_into_tiles
from cinderband.operators.geometry import (
    BOUNDS,
    bbox_bounds_aggregates,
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
from cinderband.operators.spatial_join import (
    CELL_KEY,
    SALTED_CELL_KEY,
    spatial_join,
    with_cell,
)
from cinderband.storage.scratch import materialize, materialize_with_metric

# Distances that differ by no more than this are treated as ties.
TIE_TOLERANCE_M = 1e-6

_LEAF_CELL_SIZE_M = 2048

# Cell width grows by a factor of 2 ** _LEVEL_BITS at each coarser level.
_LEVEL_BITS = 2

# Polygon pieces are replicated per parent cell (2 ** _PARENT_CELL_BITS leaves wide), not per leaf.
_PARENT_CELL_BITS = 3


def nearest_join(
    points: DataFrame, polygons: DataFrame, point_key: str, initial_radius: float = 1000
) -> DataFrame:
    """Join each point to its nearest polygon's attributes and ``distance_m``; null if unmatched.

    Ties go to the polygon with the smallest value in its first attribute column.
    """
    crs.require_metres(polygons, "measure distances to")
    polygons = materialize(polygons, dense=True)
    attributes = [name for name in polygons.columns if name != "geom"]

    def select_nearest(candidates: DataFrame) -> DataFrame:
        # These windows share one sort and run in the task that computed the candidate distances.
        point_window = Window.partitionBy(*SALTED_CELL_KEY, *points.columns)
        distance_window = point_window.orderBy(asc_nulls_last("distance_m"))
        frame = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranks = {
            "_rank": row_number().over(frame),
            "least": F.min("distance_m").over(frame),
        }
        tied = when(
            col("distance_m") <= col("least") + TIE_TOLERANCE_M, struct(*attributes)
        )
        return (
            candidates.withColumns(ranks)
            .withColumn("winner", F.min(tied).over(point_window))
            .filter("_rank = 1")
            .select(*points.columns, "winner.*", "distance_m")
        )

    # A polygon just outside the search radius could still tie with one just inside it.
    too_far = isnull("distance_m") | (
        col("distance_m") > initial_radius - TIE_TOLERANCE_M
    )
    unresolved = isnotnull("x") & isnotnull("y") & too_far
    joined = spatial_join(
        points, polygons, initial_radius, keep_misses=True, keep_portion=True
    )
    nearby, n_unresolved = materialize_with_metric(
        select_nearest(joined), count_if(unresolved), dense=True
    )
    if not n_unresolved:
        return nearby
    distant_points = nearby.filter(unresolved).select(*points.columns)
    distant = select_nearest(
        _find_distant_candidates(distant_points, polygons, point_key)
    )
    return nearby.filter(~unresolved).unionByName(distant)


def _find_distant_candidates(
    points: DataFrame, polygons: DataFrame, point_key: str
) -> DataFrame:
    """Return candidate polygon pieces and ``distance_m`` per point, always including the nearest.

    By the triangle inequality, a point's nearest distance is at most that of its cell's centre plus
    its own distance to that centre. Candidates are selected per cell by piece ID, and geometry is
    joined back only for the selected pieces.
    """
    points = with_cell(points, _LEAF_CELL_SIZE_M)
    pieces = with_bounds(cut_into_tiles(polygons, _LEAF_CELL_SIZE_M))
    pieces = materialize(
        pieces.withColumn("piece_no", monotonically_increasing_id()), dense=True
    )
    cell_pairs = _find_candidate_cell_pairs(
        points.groupBy(*CELL_KEY).agg(*point_bounds_aggregates()), pieces
    )
    prefixed_pieces = prefix_columns(pieces, "other_", [*CELL_KEY, *BOUNDS])
    centre = {
        f"mid_{axis}": (col(f"min_{axis}") + col(f"max_{axis}")) / 2 for axis in "xy"
    }
    distances = {
        "box_gap": bbox_distance("other_"),
        "to_piece": st.distance("geom", *centre),
    }

    def compute_upper_bound(x: str, y: str) -> Column:
        distance_to_centre = hypot(col(x) - col("mid_x"), col(y) - col("mid_y"))
        return col("from_middle") + distance_to_centre + 2 * TIE_TOLERANCE_M

    selected_pieces = (
        cell_pairs.join(prefixed_pieces, [f"other_{name}" for name in CELL_KEY])
        .withColumns(centre)
        .withColumns(distances)
        .withColumn(
            "from_middle", F.min("to_piece").over(Window.partitionBy(*CELL_KEY))
        )
        .filter(col("box_gap") <= compute_upper_bound("min_x", "min_y"))
    )
    leaves = map_from_entries(
        collect_list(struct("leaf", struct(*centre, "from_middle")))
    )
    candidates = (
        _to_parent_cells(selected_pieces)
        .repartition("piece_no")
        .groupBy("piece_no", *CELL_KEY)
        .agg(leaves.alias("leaves"))
        .join(pieces.select("piece_no", *polygons.columns), "piece_no")
        .select(*CELL_KEY, "leaves", *polygons.columns)
        .withColumnRenamed("geom", "piece")
    )
    lookup = LookupTable.build(candidates, CELL_KEY)
    leaf_entry = try_element_at("leaves", "leaf")
    if lookup.is_broadcast:
        points = points.repartition(point_key)
    joined = lookup.join(
        _to_parent_cells(points), "left", leaf_entry.isNotNull(), keep_salt=True
    )
    joined = joined.withColumns(
        {name: leaf_entry[name] for name in (*centre, "from_middle")}
    )
    pairs = with_column_evaluated_once(
        joined, "distance_m", st.distance("piece", "x", "y")
    )
    return pairs.filter(
        isnull("piece") | (col("distance_m") <= compute_upper_bound("x", "y"))
    )


def _to_parent_cells(df: DataFrame) -> DataFrame:
    """Replace each cell key with its parent's and add ``leaf``, the index within that parent."""
    width = 1 << _PARENT_CELL_BITS
    column, row = (pmod(name, lit(width)) for name in CELL_KEY)
    parent_key = {name: shiftright(name, _PARENT_CELL_BITS) for name in CELL_KEY}
    return df.withColumn("leaf", column * width + row).withColumns(parent_key)


def _find_candidate_cell_pairs(point_cells: DataFrame, pieces: DataFrame) -> DataFrame:
    """Pair each point cell and its bounds with ``other_`` cells that may hold a nearest piece."""
    leaves = materialize(
        union_parts(
            df.select(lit(df is pieces).alias("is_other"), *CELL_KEY, *BOUNDS)
            for df in (point_cells, pieces)
        )
    )
    west, south, east, north = leaves.agg(
        *map(F.min, CELL_KEY), *map(F.max, CELL_KEY)
    ).first()
    depth = -(-max(east - west, north - south).bit_length() // _LEVEL_BITS)

    def encode_node(level: Column) -> Column:
        column, row = (
            call_function("shiftright", col(name) - origin, level * _LEVEL_BITS)
            for name, origin in zip(CELL_KEY, (west, south), strict=True)
        )
        return shiftleft(column, 32) + row

    # Cells are indexed from the south-west corner, so the top level has a single root with ID 0.
    tree = materialize(
        leaves.withColumn("level", explode(sequence(lit(0), lit(depth))))
        .withColumns(
            {"node": encode_node(col("level")), "parent": encode_node(col("level") + 1)}
        )
        .groupBy("is_other", "level", "node", "parent")
        .agg(*bbox_bounds_aggregates(), *(F.min(name).alias(name) for name in CELL_KEY))
    )

    def get_nodes(level: int, other: bool) -> DataFrame:
        level_nodes = tree.filter((col("level") == level) & (col("is_other") == other))
        return prefix_columns(
            level_nodes.drop("level", "is_other"), "other_" if other else ""
        )

    same_node = col("node") == col("other_node")
    pairs = get_nodes(depth, other=False).join(get_nodes(depth, other=True), same_node)
    for level in reversed(range(depth)):
        parents = pairs.select("node", "other_node").toDF("parent", "other_parent")
        candidates = parents.join(get_nodes(level, other=True), "other_parent")
        # The join fans out only after the shuffle by parent, and pairs are pruned in the same task.
        pairs = _prune_dominated_pairs(
            get_nodes(level, other=False).join(candidates.hint("merge"), "parent")
        )
    return pairs.select(*CELL_KEY, *BOUNDS, *(f"other_{name}" for name in CELL_KEY))


def _prune_dominated_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose minimum distance exceeds the smallest maximum distance for the same node."""
    dx, dy = (
        greatest(
            col(f"max_{axis}") - col(f"other_min_{axis}"),
            col(f"other_max_{axis}") - col(f"min_{axis}"),
        )
        for axis in "xy"
    )
    upper_bound = F.min(sqrt(dx * dx + dy * dy)).over(
        Window.partitionBy("parent", "node")
    )
    bounded = pairs.withColumn("ceiling", upper_bound)
    return bounded.filter(
        bbox_distance("other_") <= col("ceiling") + 2 * TIE_TOLERANCE_M
    ).drop("ceiling")
