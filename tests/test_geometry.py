"""Tests for geometry projection, validation, repair, buffering and simplification."""

import zipfile

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pytest import approx

from cinderband import jvm
from cinderband.config import GDA94, GDA2020, MGA_ZONE_56
from cinderband.errors import CoordinateSystemError
from cinderband.functions import crs, st
from cinderband.jvm import build
from cinderband.operators import geometry
from cinderband.operators.fires import make_footprints
from tests import shapes
from tests.shapes import box, from_wkb, ring, make_shapes_df, to_wkb

# Each case is (invalid shape, expected polygon count after repair, expected area after repair).
INVALID_SHAPE_CASES = {
    "bow-tie": ([[ring((0, 0), (10, 10), (10, 0), (0, 10))]], 2, 50),
    "spike": ([[ring((0, 0), (10, 0), (10, 10), (30, 30), (10, 10), (0, 10))]], 1, 100),
    "overlapping polygons": ([[box(0, 0, 10, 10)], [box(5, 5, 15, 15)]], 1, 175),
    "hole outside": ([[box(0, 0, 10, 10), box(20, 0, 22, 2)]], 2, 104),
    "hole across the shell": ([[box(0, 0, 10, 10), box(8, 2, 12, 4)]], 2, 100),
    "self-touch": (
        [[ring((0, 0), (5, 0), (3, 4), (7, 4), (5, 0), (9, 0), (9, 9), (0, 9))]],
        1,
        73,
    ),
    "open ring": ([[box(0, 0, 10, 10)[:-1]]], 1, 100),
    "line": ([[ring((0, 0), (5, 5), (9, 9))]], 0, 0),
    "two positions": ([[ring((1, 1))]], 0, 0),
}


def test_jar_digest_matches_current_sources():
    with zipfile.ZipFile(jvm.JAR) as jar:
        assert jar.read(build.DIGEST_ENTRY).decode() == build.source_digest()


@pytest.mark.parametrize(
    ("degrees", "src", "dst", "metres"),
    [
        ((151.2, -33.85), GDA2020, 7856, (333471.815, 6253018.169)),
        ((151.2, -33.85), GDA94, 7856, (333472.293, 6253019.585)),
        ((144.4248678889, -37.9510334167), GDA2020, 7855, (273741.297, 5796489.777)),
        ((-33.85, 151.2), GDA2020, 7856, (None, None)),
        ((None, -33.85), GDA2020, 7856, (None, None)),
    ],
)
def test_projection_matches_control_points(spark, degrees, src, dst, metres):
    point_df = spark.createDataFrame([degrees], "lon double, lat double")
    assert geometry.project_points(point_df, src, dst).first()[2:] == approx(
        metres, abs=1e-3
    )


def test_projection_round_trips_across_state_extent(spark, rng):
    degrees = rng.uniform((140, -44), (166, -12), (500, 2))
    points_df = spark.createDataFrame(degrees.tolist(), "lon double, lat double")
    result_df = geometry.unproject_points(
        geometry.project_points(points_df).select("x", "y")
    )
    assert np.array(result_df.select("lon", "lat").collect()) == approx(
        degrees, abs=1e-11, rel=0
    )


def test_repair_preserves_area_for_each_defect_type(spark):
    df = make_shapes_df(spark, [shape for shape, _, _ in INVALID_SHAPE_CASES.values()])
    repaired_df = geometry.measure_area(
        geometry.inspect_geometry(geometry.repair_geometry(df))
    )
    actual = [
        (x.was_repaired, x.is_valid, x.polygons, x.area_m2)
        for x in repaired_df.collect()
    ]
    assert actual == [
        (True, True, polygons, area)
        for _, polygons, area in INVALID_SHAPE_CASES.values()
    ]


_vertex_strategy = strategies.tuples(
    strategies.integers(0, 6), strategies.integers(0, 6)
)
_ring_strategy = strategies.lists(
    _vertex_strategy, min_size=3, max_size=9, unique=True
).map(lambda x: ring(*x))
_shape_strategy = strategies.lists(
    strategies.lists(_ring_strategy, min_size=1, max_size=2), max_size=2
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(strategies.lists(_shape_strategy, min_size=20, max_size=20))
def test_repair_of_arbitrary_shapes_is_valid_area_preserving_and_idempotent(
    spark, input_shapes
):
    repaired_df = geometry.repair_geometry(make_shapes_df(spark, input_shapes))
    result_df = repaired_df.select(
        st.area("geom"), st.is_valid("geom"), st.repair("geom") == repaired_df.geom
    )
    expected = [
        (approx(shapes.area_where([shape])), True, True) for shape in input_shapes
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_repair_leaves_valid_empty_and_null_geometry_unchanged(spark):
    duplicate_vertex_ring = np.insert(box(0, 0, 4, 4), 1, (0, 0), axis=0)
    input_shapes = [
        [[duplicate_vertex_ring]],
        [[box(0, 0, 4, 4)[::-1]]],
        [[]],
        [],
        None,
    ]
    rows = geometry.repair_geometry(make_shapes_df(spark, input_shapes)).collect()
    assert [row.geom for row in rows] == [to_wkb(shape) for shape in input_shapes]
    assert [row.was_repaired for row in rows] == [False, False, False, False, None]


def test_inspection_describes_geometry_as_stored(spark):
    with_hole = [[box(0, 0, 9, 9), box(1, 1, 2, 2)]]
    wkbs = [
        to_wkb(with_hole, multi=True, order=">"),
        to_wkb([[], *with_hole]),
        to_wkb([[]]),
        None,
    ]
    df = spark.createDataFrame([(wkb,) for wkb in wkbs], "geom binary")
    assert [row[1:] for row in geometry.inspect_geometry(df).collect()] == [
        ("MULTIPOLYGON", 1, 1, 2, 10, False, True),
        ("MULTIPOLYGON", 1, 1, 2, 10, False, True),
        ("POLYGON", 0, 0, 0, 0, True, True),
        (None,) * 7,
    ]


def test_geometry_round_trips_through_coordinate_arrays(spark, rng):
    input_shapes = shapes.random_shapes(rng, 12, 1000, 100)
    round_trip_col = st.from_coordinates(st.coordinates("geom"), True)
    rows = make_shapes_df(spark, input_shapes).select(round_trip_col).collect()
    assert [row[0] for row in rows] == [
        to_wkb(shape, multi=True) for shape in input_shapes
    ]


def test_out_of_range_coordinates_give_empty_footprint_even_on_a_spike(spark):
    spike_ring = ring(
        (151, -34), (151.1, -34), (151.1, -95), (151.1, -34), (151.1, -33.9)
    )
    input_shapes = [
        [[box(151, -34, 151.1, -33.9)]],
        [[box(-34, 151, -33.9, 151.1)]],
        [[spike_ring]],
    ]
    footprints_df = make_footprints(make_shapes_df(spark, input_shapes, GDA94))
    assert crs.get_crs(footprints_df) == MGA_ZONE_56
    assert [x[0] for x in footprints_df.select(st.is_empty("geom")).collect()] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("metres", [20, 1000])
def test_buffer_distance_is_accurate_within_two_percent(spark, rng, metres):
    jagged_shapes = [
        [[shapes.random_star_ring(rng, 0, 0, num_vertices / 2, num_vertices)]]
        for num_vertices in (1500, 11_000)
    ]
    input_shapes = [*shapes.random_shapes(rng, 8, 0, 600), *jagged_shapes]
    rows = geometry.buffer_geometry(
        make_shapes_df(spark, input_shapes), metres
    ).collect()
    for shape, row in zip(input_shapes, rows, strict=True):
        buffered = from_wkb(row.geom)
        edge_midpoints = np.concatenate(
            [(x[1:] + x[:-1]) / 2 for rings in buffered for x in rings]
        )
        assert shapes.distance(shape, edge_midpoints) == approx(metres, rel=0.02)
        for batch in np.array_split(shapes.vertices(shape), 40):
            assert shapes.contains(buffered, batch).all()


def test_simplify_changes_coverage_only_near_boundary(spark, rng):
    input_shapes = [
        *shapes.random_shapes(rng, 20, 0, 700),
        [[shapes.random_star_ring(rng, 0, 0, 900, 900)]],
    ]
    simplified_df = geometry.simplify_geometry(make_shapes_df(spark, input_shapes), 60)
    rows = geometry.inspect_geometry(simplified_df).collect()
    points = rng.uniform(-1500, 1500, (2000, 2))
    for shape, row in zip(input_shapes, rows, strict=True):
        changed = shapes.contains(shape, points) != shapes.contains(
            from_wkb(row.geom), points
        )
        assert (
            row.is_valid
            and (shapes.boundary_distance(shape, points[changed]) <= 60).all()
        )
    assert rows[-1].vertices < 50


def test_simplify_preserves_clipped_tile_edge(spark):
    west_clipped_shape = [[ring((900, 500), (30, 1040), (0, 1000), (0, 0), (30, -40))]]
    row = geometry.simplify_geometry(
        make_shapes_df(spark, [west_clipped_shape]), 60
    ).first()
    assert shapes.contains(
        from_wkb(row.geom), np.array([(1, 10), (1, 500), (1, 990)])
    ).all()


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: geometry.buffer_geometry(df, 100),
        lambda df: geometry.simplify_geometry(df, 60),
        geometry.measure_area,
        geometry.unproject,
    ],
)
def test_metric_operators_reject_geographic_crs(spark, operator):
    with pytest.raises(CoordinateSystemError):
        operator(make_shapes_df(spark, [[[box(151, -34, 152, -33)]]], GDA94))
