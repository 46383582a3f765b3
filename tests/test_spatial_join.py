"""Tests for distance joins, checked against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id
from pytest import approx

from cinderband.functions import st
from cinderband.operators.lookup import LookupTable
from cinderband.operators.nearest import nearest_join
from cinderband.operators.spatial_join import (
    PartitionedPoints,
    PolygonIndex,
    band_join,
    spatial_join,
)
from cinderband.session import using_settings
from tests import shapes
from tests.shapes import box, make_points_df, ring, make_shapes_df


@pytest.mark.parametrize(
    ("reach", "cell_size"), [(0, 150), (100, 700), (1000, 400), (1000, None)]
)
def test_join_matches_brute_force_at_any_cell_size(
    spark, rng, join_strategy, reach, cell_size
):
    large_polygon = [
        [
            shapes.random_star_ring(rng, 0, 0, 4500, 700),
            shapes.random_star_ring(rng, 0, 0, 2500, 200),
        ]
    ]
    polygons = [large_polygon, *shapes.random_shapes(rng, 40, 5000, 900)]
    points = np.vstack(
        [rng.uniform(-6000, 6000, (800, 2)), rng.normal(3000, 5, (400, 2))]
    )
    expected = {
        (point_id, polygon_id): distance
        for polygon_id, shape in enumerate(polygons)
        for point_id, distance in enumerate(shapes.distance(shape, points))
        if distance <= reach
    }
    index = PolygonIndex.build(
        make_shapes_df(spark, [*polygons, None, []]), reach, cell_size
    )
    rows = index.join(make_points_df(spark, points)).collect()
    assert len(rows) == len(expected)
    assert {(row.point, row.id): row.distance_m for row in rows} == approx(expected)


def test_points_on_edges_and_vertices_are_inside(spark):
    triangle = [[ring((0, 0), (4096, 0), (0, 4096))]]
    offsets = np.arange(0.0, 4097, 16)
    points = [
        (x, y)
        for offset in offsets
        for x, y in ((offset, 4096 - offset), (offset, 0), (0, offset))
    ]
    inside = spatial_join(
        make_points_df(spark, points), make_shapes_df(spark, [triangle])
    )
    assert inside.count() == len(points)


def test_bands_are_cumulative_with_inclusive_upper_bounds(spark):
    polygon_with_hole = [[box(0, 0, 4000, 4000), box(1000, 1000, 3000, 3000)]]
    points = [
        (500.0, 500.0),
        (-50.0, 500.0),
        (-500.0, 500.0),
        (2000.0, 2000.0),
        (-1001.0, 0.0),
    ]
    pairs = band_join(
        make_points_df(spark, points), make_shapes_df(spark, [polygon_with_hole])
    )
    bands = pairs.groupBy("point").agg(sort_array(collect_list("band_m")))
    expected = {0: [0, 100, 500, 1000], 1: [100, 500, 1000], 2: [500, 1000], 3: [1000]}
    assert dict(bands.collect()) == expected


def test_keep_misses_retains_unmatched_and_null_points(spark, join_strategy):
    triangle = [[ring((0, 0), (100, 0), (0, 100))]]
    points = make_points_df(
        spark, [(10.0, 10.0), (90.0, 90.0), (9e4, 9e4), (None, None)]
    )
    rows = spatial_join(
        points, make_shapes_df(spark, [triangle]), keep_misses=True
    ).collect()
    assert sorted((x.point, x.id) for x in rows) == [
        (0, 0),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_joins_preserve_point_geometry_column(spark):
    points = make_points_df(spark, [(5.0, 5.0), (9000.0, 5.0)]).withColumn(
        "geom", st.point("x", "y")
    )
    square = make_shapes_df(spark, [[[box(0, 0, 10, 10)]]])
    inside, outside = points.collect()
    assert spatial_join(points, square).collect() == [(*inside, 0, 0)]
    nearest = nearest_join(points, square, "point").sort("point").collect()
    assert nearest == [(*inside, 0, 0), (*outside, 0, 8990)]


def test_index_cells_store_only_local_vertices_of_large_polygon(spark, rng):
    large_polygon = [[shapes.random_star_ring(rng, 0, 0, 30_000, 20_000)]]
    cells = PolygonIndex.build(
        make_shapes_df(spark, [large_polygon]), reach=100
    ).cells.table
    assert cells.agg(F.max(st.counts("view_geom")["vertices"])).first()[0] < 500


def test_band_join_plan_is_jvm_only_equi_join(spark, rng, join_strategy):
    polygons = make_shapes_df(spark, shapes.random_shapes(rng, 3, 100, 100))
    points = spark.range(9).selectExpr(
        "id as point", "double(id) as x", "double(id) as y"
    )
    plan = band_join(points, polygons)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )
    assert ("_salt" in plan) == (join_strategy == "salted")


@pytest.mark.parametrize("join_strategy", ["salted"], indirect=True)
@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salting_spreads_skewed_key_across_partitions(spark, join_strategy, hot_key):
    skewed_df = spark.range(20_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 1000) as key"
    )
    lookup_df = spark.range(1000).selectExpr("id as key", "id as value")
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable.build(lookup_df, ["key"]).join(skewed_df, "left")
        actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual["id"]) == list(range(20_000))
    assert actual["key"].equals(actual["value"])
    assert actual["task"].value_counts().max() < 5000


def test_nearest_join_finds_polygon_at_any_distance(spark, rng, join_strategy):
    polygons = shapes.random_shapes(rng, 60, 30_000, 2500)
    polygons += [polygons[5], [[shapes.random_star_ring(rng, 150_000, 0, 20_000, 300)]]]
    spans = np.repeat([30_000, 300_000, 3_000_000], 200)[:, None]
    points = rng.uniform(-1, 1, (600, 2)) * spans
    distances = np.array([shapes.distance(shape, points) for shape in polygons])
    nearest = nearest_join(
        make_points_df(spark, points), make_shapes_df(spark, polygons), "point"
    )
    rows = nearest.sort("point").collect()
    assert [row.id for row in rows] == distances.argmin(axis=0).tolist()
    assert [row.distance_m for row in rows] == approx(distances.min(axis=0))


def test_near_tie_across_initial_search_radius_resolves_to_lower_key(spark):
    polygons = [[[box(1000.0000004, -5, 1100, 5)]], [[box(-1100, -5, -999.9999999, 5)]]]
    points = make_points_df(spark, [(0.0, 0.0)])
    row = nearest_join(points, make_shapes_df(spark, polygons), "point").first()
    assert (row.id, row.distance_m) == (0, approx(999.9999999, abs=1e-9))


def test_nearest_join_returns_null_for_missing_polygon_or_coordinates(spark):
    points = make_points_df(spark, [(0.0, 0.0), (None, None)])
    rows = (
        nearest_join(points, make_shapes_df(spark, [None]), "point")
        .sort("point")
        .collect()
    )
    assert [(x.point, x.id, x.distance_m) for x in rows] == [
        (0, None, None),
        (1, None, None),
    ]


def test_point_partitions_far_from_polygons_are_pruned(spark):
    points = [
        (x + 500.0, y + 500.0)
        for x in range(-2000, 3000, 1000)
        for y in (0, 1000, 2000)
    ]
    partitioned = PartitionedPoints.build(
        make_points_df(spark, np.array(points)), size=1000
    )
    nearby = partitioned.near(
        make_shapes_df(spark, [[[box(50, 1400, 300, 1600)]]]), reach=100
    )
    assert sorted(nearby.select("x", "y").collect()) == [(-500, 1500), (500, 1500)]
    assert (
        "PartitionFilters: [sheet"
        in nearby._jdf.queryExecution().executedPlan().toString()
    )
