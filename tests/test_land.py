"""Test the dissolve and overlay operators against exact brute-force areas."""

from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit
from pytest import approx

from cinderband.functions import st
from cinderband.operators import dissolve, overlay
from cinderband.operators.fires import SEASON
from cinderband.operators.geometry import inspect_geometry, measure_area
from tests import shapes
from tests.shapes import area_where, box, make_shapes_df


def shapes_to_wildfires(df, seasons):
    """Add wildfire columns to a shapes DataFrame, assigning seasons round-robin."""
    season = array(*(lit(x).cast("int") for x in seasons))[col("id") % len(seasons)]
    type_cols = {"fire_type_code": lit(1), "fire_type": lit("Wildfire")}
    return df.withColumns({"fire_id": col("id"), SEASON: season} | type_cols)


@pytest.mark.parametrize("tile_size", [100, 1024, 16_384])
def test_union_is_independent_of_tile_size(spark, rng, tile_size):
    polygons = shapes.random_shapes(rng, 36, 2500, 900)
    df = make_shapes_df(spark, polygons + polygons[:6]).withColumn(
        "group", col("id") % 2
    )
    parts_df = dissolve.dissolve_polygons(df.repartition(5), ["group"], tile_size)
    tiled_df = dissolve.collect_polygons(
        df.select("group").distinct(), parts_df, ["group"]
    )
    untiled = (
        inspect_geometry(dissolve.union_by_keys(df, ["group"])).sort("group").collect()
    )
    for row in measure_area(inspect_geometry(tiled_df)).collect():
        assert row.is_valid
        assert row.area_m2 == approx(area_where(polygons[row.group :: 2]), rel=1e-9)
        assert (row.polygons, row.holes) == (
            untiled[row.group].polygons,
            untiled[row.group].holes,
        )


@pytest.mark.parametrize("side", [10, 60])
def test_max_component_size_is_independent_of_map_extent(spark, monkeypatch, side):
    corners = [(1000 * i, 1000 * j) for i in range(side) for j in range(side)]
    df = make_shapes_df(
        spark, [[[box(x - 10, y - 10, x + 10, y + 10)]] for x, y in corners]
    )
    captured = []
    original_fn = dissolve.with_component
    monkeypatch.setattr(
        dissolve,
        "with_component",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    polygons_df = measure_area(dissolve.dissolve_polygons(df, [], tile_size=1000))
    assert [row.area_m2 for row in polygons_df.collect()] == [400] * side**2
    assert captured[0].groupBy("component").count().agg(F.max("count")).first()[0] == 4


def test_mosaic_labels_each_polygon_with_its_burn_seasons(spark, rng):
    polygons = shapes.random_shapes(rng, 18, 1500, 900)
    seasons = [1990, 2005, 2019]
    mosaic_df = overlay.build_season_mosaic(
        shapes_to_wildfires(make_shapes_df(spark, polygons * 2), seasons), 1024
    )
    rows = measure_area(inspect_geometry(mosaic_df)).collect()
    assert all(row.is_valid and row.seasons == sorted(set(row.seasons)) for row in rows)
    for subset in (x for size in (1, 2, 3) for x in combinations(range(3), size)):
        area = sum(
            row.area_m2
            for row in rows
            if {seasons[i] for i in subset} & set(row.seasons)
        )
        assert area == approx(
            area_where([x for i in subset for x in polygons[i::3]]), rel=1e-8
        )


def test_dissolve_removes_shared_borders_without_slivers_and_preserves_holes(
    spark, rng
):
    corners = np.stack(np.meshgrid(*[np.arange(9) * 9000.0] * 2), axis=2) + (
        250_000,
        6_250_000,
    )
    corners += rng.uniform(-2500, 2500, corners.shape)
    zones = [
        [
            [
                shapes.ring(*corners[[i, i, i + 1, i + 1], [j, j + 1, j + 1, j]])[
                    :: (-1) ** j
                ]
            ]
        ]
        for i in range(8)
        for j in range(8)
        if (i, j) != (3, 4)
    ]
    df = make_shapes_df(spark, zones).withColumn("name", lit(None).cast("string"))
    row = inspect_geometry(
        dissolve.dissolve(df, ["name"], count("*").alias("zones"))
    ).first()
    assert (row.zones, row.polygons, row.holes, row.is_valid) == (63, 1, 1, True)
    edges = [corners[0], corners[-1], corners[:, 0], corners[:, -1]]
    edges.append(corners[[3, 3, 4, 4, 3], [4, 5, 5, 4, 4]])
    assert row.perimeter_m == approx(
        sum(np.hypot(*np.diff(x, axis=0).T).sum() for x in edges)
    )


def test_duplicate_shapes_dissolve_to_single_shape(spark, rng):
    shape = [[shapes.random_star_ring(rng, 500, 500, 300, 60)]]
    duplicates_df = make_shapes_df(spark, [shape] * 3000).withColumn("group", lit(1))
    row = measure_area(
        dissolve.dissolve(duplicates_df, ["group"], count("*").alias("n"))
    ).first()
    assert (row.n, row.area_m2) == (3000, approx(area_where([shape])))


def test_reburn_overlaps_match_cross_season_intersection_areas(spark, rng):
    polygons = [
        *shapes.random_shapes(rng, 18, 4000, 3500),
        [[box(0, 0, 9, 9)]],
        [[box(9, 0, 18, 9)]],
    ]
    seasons = [1990, 2000, 2010, None, 2000]
    expected = {}
    for later, earlier in permutations(range(len(polygons)), 2):
        years = seasons[later % 5], seasons[earlier % 5]
        if None not in years and years[0] > years[1]:
            overlap = area_where(
                [polygons[later], polygons[earlier]], lambda x: x.all(axis=1)
            )
            expected |= {(later, earlier): overlap / 1e4} if overlap >= 1 else {}
    rows = overlay.find_reburn_overlaps(
        shapes_to_wildfires(make_shapes_df(spark, polygons), seasons)
    ).collect()
    assert {(row.later_id, row.earlier_id): row.overlap_ha for row in rows} == approx(
        expected
    )


def test_duplicate_detection_ignores_ring_orientation_and_start_vertex(
    spark, join_strategy
):
    square = box(0, 0, 10_000, 10_000)
    rolled = shapes.ring(*np.roll(square[:-1], 2, axis=0))
    rings = [square, square[::-1], rolled + (500, 0), square + (2000, 0), square]
    df = make_shapes_df(spark, [[[ring]] for ring in rings])
    rows = overlay.find_duplicate_fires(
        shapes_to_wildfires(df, [2019] * 4 + [2020])
    ).collect()
    expected = {(0, 1): 1, (0, 2): 95 / 105, (1, 2): 95 / 105}
    assert {(row.fire_a, row.fire_b): row.similarity for row in rows} == approx(
        expected
    )


def test_area_is_attributed_to_latest_burn_season(spark, rng):
    polygons = shapes.random_shapes(rng, 24, 4000, 3000)
    seasons = np.tile([1990, 2000, 2010], 8)
    expected = {
        season: area_where(
            polygons, lambda x, year=season: (x * seasons).max(axis=1) == year
        )
        / 1e4
        for season in (1990, 2000, 2010)
    }
    areas_df = overlay.compute_last_burnt_areas(
        shapes_to_wildfires(make_shapes_df(spark, polygons), [1990, 2000, 2010])
    )
    assert dict(areas_df.collect()) == approx(expected)


def test_cover_counts_undated_fires_as_burnt_but_not_as_reburnt(spark, rng):
    polygons = shapes.random_shapes(rng, 24, 4000, 3000)
    zone = [[shapes.random_star_ring(rng, 0, 0, 5000)]]
    unburnt_zone = [[box(9e4, 9e4, 9e4 + 100, 9e4 + 100)]]
    fires_df = shapes_to_wildfires(make_shapes_df(spark, polygons), [1990, 2000, None])
    zones_df = make_shapes_df(spark, [zone, unburnt_zone, None])
    cover_df = overlay.build_burnt_and_reburnt_cover(fires_df)
    rows = (
        overlay.compute_covered_areas(zones_df, "id", cover_df, ["burnt", "reburnt"])
        .sort("id")
        .collect()
    )

    def compute_ha_in_zone(predicate):
        return (
            area_where([*polygons, zone], lambda x: x[:, -1] & predicate(x[:, :-1]))
            / 1e4
        )

    burnt_ha = compute_ha_in_zone(lambda x: x.any(axis=1))
    reburnt_ha = compute_ha_in_zone(
        lambda x: x[:, 0::3].any(axis=1) & x[:, 1::3].any(axis=1)
    )
    assert [row[2:] for row in rows] == [
        approx((area_where([zone]) / 1e4, burnt_ha, reburnt_ha)),
        (1, 0, 0),
    ]


def test_union_of_null_geometries_is_null(spark):
    assert make_shapes_df(spark, [None]).agg(st.union_agg("geom")).first()[0] is None
