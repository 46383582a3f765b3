"""Shape builders and brute-force NumPy reference geometry, independent of the library.

A shape is a list of polygons, a polygon a list of closed rings, and a ring an array of positions.
"""

import struct

import numpy as np

from cinderband.config import MGA_ZONE_56
from cinderband.functions import crs


def ring(*positions):
    return np.array([*positions, positions[0]], dtype=float)


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def random_star_ring(rng, x, y, radius, num_vertices=12):
    """Generate a random, valid star-shaped ring around a point."""
    angles = (
        (np.arange(num_vertices) + rng.uniform(0, 0.8, num_vertices))
        * 2
        * np.pi
        / num_vertices
    )
    radii = radius * rng.uniform(1 - min(0.5, 20 / num_vertices), 1, num_vertices)
    return ring(
        *zip(x + radii * np.cos(angles), y + radii * np.sin(angles), strict=True)
    )


def random_shapes(rng, count, extent, radius):
    """Generate valid shapes around the origin, some with a hole or a second, disjoint polygon."""
    shapes = []
    for i in range(count):
        x, y = rng.uniform(-extent, extent, 2)
        size = radius * rng.uniform(0.1, 1)
        shape = [[random_star_ring(rng, x, y, size)]]
        if i % 3 == 0:
            shape[0].append(random_star_ring(rng, x, y, size / 4))
        if i % 4 == 0:
            shape.append([random_star_ring(rng, x + 2 * size, y, size / 2)[::-1]])
        shapes.append(shape)
    return shapes


def to_wkb(shape, multi=False, order="<"):
    if shape is None:
        return None
    little_endian = order == "<"
    polygons = [
        struct.pack(f"{order}BII", little_endian, 3, len(rings))
        + b"".join(
            struct.pack(f"{order}I", len(x)) + np.asarray(x, f"{order}f8").tobytes()
            for x in rings
        )
        for rings in shape
    ]
    if len(polygons) == 1 and not multi:
        return polygons[0]
    return struct.pack(f"{order}BII", little_endian, 6, len(polygons)) + b"".join(
        polygons
    )


def from_wkb(wkb):
    order = "<" if wkb[0] else ">"
    geom_type, count = struct.unpack_from(f"{order}II", wkb, 1)
    offset, shape = 0 if geom_type == 3 else 9, []
    for _ in range(1 if geom_type == 3 else count):
        (num_rings,) = struct.unpack_from(f"{order}I", wkb, offset + 5)
        offset += 9
        shape.append([])
        for _ in range(num_rings):
            (size,) = struct.unpack_from(f"{order}I", wkb, offset)
            shape[-1].append(
                np.frombuffer(wkb, f"{order}f8", 2 * size, offset + 4).reshape(-1, 2)
            )
            offset += 4 + 16 * size
    return [polygon for polygon in shape if polygon]


def from_geojson(geometry):
    polygons = geometry["coordinates"]
    polygons = [polygons] if geometry["type"] == "Polygon" else polygons
    return [
        [np.array(positions) for positions in polygon]
        for polygon in polygons
        if polygon
    ]


def make_shapes_df(spark, shapes, epsg=MGA_ZONE_56):
    """Build a DataFrame with columns ``id`` (the list index) and ``geom``."""
    rows = [(i, to_wkb(shape)) for i, shape in enumerate(shapes)]
    return crs.with_crs(spark.createDataFrame(rows, "id long, geom binary"), epsg)


def make_points_df(spark, points):
    """Build a DataFrame with columns ``point`` (the list index), ``x`` and ``y``."""
    rows = [(i, *position) for i, position in enumerate(np.asarray(points).tolist())]
    return spark.createDataFrame(rows, "point long, x double, y double")


def vertices(shape):
    return np.concatenate([positions for polygon in shape for positions in polygon])


def _edges(*polygons):
    """Return the edges as rows of (x1, y1, x2, y2), excluding zero-length edges."""
    edges = np.concatenate(
        [np.hstack([x[:-1], x[1:]]) for polygon in polygons for x in polygon]
    )
    return edges[(edges[:, :2] != edges[:, 2:]).any(axis=1)]


def contains(shape, points):
    x, y = points[:, :1], points[:, 1:]
    inside = np.zeros(len(points), bool)
    for polygon in shape:
        x1, y1, x2, y2 = _edges(polygon).T
        with np.errstate(all="ignore"):
            crossings = ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
        inside |= crossings.sum(axis=1) % 2 == 1
    return inside


def boundary_distance(shape, points):
    x1, y1, x2, y2 = _edges(*shape).T
    dx, dy, squared_distances = x2 - x1, y2 - y1, []
    for x, y in points:
        t = (((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)).clip(0, 1)
        squared_distances.append(
            ((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2).min()
        )
    return np.sqrt(squared_distances)


def distance(shape, points):
    return np.where(contains(shape, points), 0, boundary_distance(shape, points))


def _edge_intersection_xs(first, second):
    """Return the x coordinate of every crossing between two sets of edges."""
    (ax, ay), (bx, by) = (first[:, 2:] - first[:, :2]).T, (
        second[:, 2:] - second[:, :2]
    ).T
    dx = second[:, 0] - first[:, :1]
    dy = second[:, 1] - first[:, 1:2]
    with np.errstate(all="ignore"):
        det = np.outer(ax, by) - np.outer(ay, bx)
        s = (dx * by - dy * bx) / det
        t = (dx * ay[:, None] - dy * ax[:, None]) / det
        return (first[:, :1] + s * ax[:, None])[(s > 0) & (s < 1) & (t > 0) & (t < 1)]


def gap(first, second):
    """Return the minimum distance between two shapes."""
    if _edge_intersection_xs(_edges(*first), _edges(*second)).size:
        return 0.0
    return min(
        distance(first, vertices(second)).min(), distance(second, vertices(first)).min()
    )


def area(shape):
    """Compute the area of a valid shape using the trapezoid formula."""
    areas = [
        [abs(np.trapezoid(x[:, 1] - x[0, 1], x[:, 0])) for x in polygon]
        for polygon in shape
    ]
    return sum(shell - sum(holes) for shell, *holes in areas)


def area_where(shapes, predicate=lambda inside: inside.any(axis=1)):
    """Compute the exact area of the region whose shape membership satisfies ``predicate``.

    Uses slab decomposition: each vertical slab between consecutive vertices or edge
    intersections splits into trapezoids.
    """
    polygons = [
        (shape_id, polygon)
        for shape_id, shape in enumerate(shapes)
        for polygon in shape
    ]
    if not polygons:
        return 0.0
    edge_sets = [_edges(polygon) for _, polygon in polygons]
    edges = np.concatenate(edge_sets)
    edges = edges - np.tile(edges[0, :2], 2)
    edge_to_polygon = np.repeat(
        np.eye(len(polygons), dtype=int), list(map(len, edge_sets)), axis=0
    )
    polygon_to_shape = np.eye(len(shapes), dtype=int)[
        [shape_id for shape_id, _ in polygons]
    ]
    x1, y1, x2, y2 = edges.T
    breaks = [x1]
    for batch in np.array_split(edges, 1 + len(edges) // 50):
        west = batch[:, ::2].min()
        east = batch[:, ::2].max()
        overlaps_x = (np.maximum(x1, x2) >= west) & (np.minimum(x1, x2) <= east)
        breaks.append(_edge_intersection_xs(batch, edges[overlaps_x]))
    breaks = np.unique(np.concatenate(breaks))
    total = 0.0
    for mid_x, width in zip(
        (breaks[:-1] + breaks[1:]) / 2, np.diff(breaks), strict=True
    ):
        active = np.flatnonzero((x1 > mid_x) != (x2 > mid_x))
        heights = (
            y1[active] + (mid_x - x1[active]) * (y2 - y1)[active] / (x2 - x1)[active]
        )
        y_order = heights.argsort()
        inside = (
            edge_to_polygon[active[y_order]].cumsum(axis=0) % 2
        ) @ polygon_to_shape > 0
        total += width * np.diff(heights[y_order])[predicate(inside[:-1])].sum()
    return total


def components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def canonicalize_labels(labels):
    """Replace each label with the index of its first occurrence."""
    first_index = {}
    return [first_index.setdefault(label, i) for i, label in enumerate(labels)]
