"""Test jobs with no SQL equivalent against brute-force results on complete input folders."""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from cinderband.functions import st
from cinderband.operators import geometry
from cinderband.plans import (
    address_quality,
    exports,
    fire_record,
    land,
    maps,
    people,
    proximity,
)
from cinderband.plans.study import Study
from tests import shapes
from tests.shapes import area_where, from_wkb
from tests.tables import get_expected_rows


@dataclass
class Fire:
    key: int
    kind: str
    season: int | None
    shape: list
    area: float


@pytest.fixture(scope="module", params=["awkward_folder", "tiny_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fires(spark, folder):
    rows = (
        Study(spark, folder).fires.filter("geom is not null").sort("fire_id").collect()
    )
    records = [
        (x.fire_id, x.fire_type, x.season_start_year, from_wkb(x.geom)) for x in rows
    ]
    return [Fire(*fire, shapes.area(fire[-1])) for fire in records]


@pytest.fixture(scope="module")
def wildfires(fires):
    return [fire for fire in fires if fire.kind == "Wildfire"]


@pytest.fixture(scope="module")
def periods(wildfires):
    dated_fires = [fire for fire in wildfires if fire.season]
    return group_by_key(dated_fires, lambda fire: fire.season // 5 * 5)


@pytest.fixture(scope="module")
def zones(spark, folder):
    return Study(spark, folder).boundaries.filter("geom is not null").collect()


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def read_shapes(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    pairs = zip(table[0].to_pylist(), table["geom"].to_pylist(), strict=True)
    return {key: from_wkb(wkb) for key, wkb in pairs if wkb}


def bounding_boxes_intersect(shape_a, shape_b, tolerance=0):
    a = shapes.vertices(shape_a)
    b = shapes.vertices(shape_b)
    return (
        np.maximum(a.min(0), b.min(0)) <= np.minimum(a.max(0), b.max(0)) + tolerance
    ).all()


def sample_points_near_vertices(rng, fires, max_offset):
    vertices = np.concatenate(
        [rng.choice(shapes.vertices(fire.shape), 150) for fire in fires]
    )
    return vertices + rng.uniform(-max_offset, max_offset, vertices.shape)


def max_signed_distance(fires, points):
    """Return each point's maximum signed distance to a fire boundary (negative outside all)."""
    signs = [np.where(shapes.contains(fire.shape, points), 1, -1) for fire in fires]
    distances = [shapes.boundary_distance(fire.shape, points) for fire in fires]
    return np.multiply(signs, distances).max(axis=0)


def to_lon_lat(spark, points):
    df = geometry.unproject_points(shapes.make_points_df(spark, points))
    return np.array(df.select("lon", "lat").collect())


def test_repair_inspection_and_profile_match_source_geometry(spark, folder):
    source_shapes = read_shapes(folder, "fire_history")
    inspections = {
        x.fire_id: x for x in fire_record.inspect_fire_geometry(spark, folder).collect()
    }
    for row in (
        fire_record.repair_fire_geometry(spark, folder)
        .filter("geom is not null")
        .collect()
    ):
        shape = source_shapes[row.fire_id]
        stats = inspections[row.fire_id]
        assert row.area_deg2 == approx(area_where([shape]), rel=1e-7, abs=0)
        assert (stats.polygons, stats.vertices) == (
            len(shape),
            len(shapes.vertices(shape)),
        )
        assert stats.is_valid != row.was_repaired
    profile = group_by_key(
        fire_record.profile_fire_history(spark, folder).collect(), lambda x: x.section
    )
    labels = {True: "valid", False: "invalid", None: "null"}
    validity_counts = Counter(labels[row.is_valid] for row in inspections.values())
    assert {row.item: row.n for row in profile["validity"]} == validity_counts
    assert {row.item for row in profile.pop("dates")} == {
        "null_start",
        "null_end",
        "total",
    }
    assert [sum(row.n for row in rows) for rows in profile.values()] == [
        len(inspections)
    ] * 4


def test_area_reports_match_summed_footprint_areas(spark, folder, fires, wildfires):
    decades = group_by_key(
        wildfires, lambda fire: fire.season and fire.season // 10 * 10
    )
    report_df = fire_record.burnt_area_by_decade(spark, folder).filter(
        "area_ha is not null"
    )
    expected_ha = {
        decade: sum(x.area for x in group) / 1e4 for decade, group in decades.items()
    }
    assert {row.decade: row.area_ha for row in report_df.collect()} == approx(
        expected_ha
    )
    total_ha = sum(fire.area for fire in fires) / 1e4
    reconciled = fire_record.area_reconciliation(spark, folder).collect()
    assert sum(row.computed_ha or 0 for row in reconciled) == approx(total_ha, abs=0.1)
    by_zone = fire_record.projection_distortion(spark, folder).collect()
    assert sum(row.zone56_ha for row in by_zone) == approx(total_ha)
    assert all(
        x.area_ratio == 1 if x.map_zone == 56 else x.area_ratio > 1 for x in by_zone
    )


def test_simplified_fires_are_valid_and_complete(spark, folder, fires):
    rows = (
        fire_record.simplify_fires(spark, folder)
        .select("*", st.is_valid("geom"))
        .collect()
    )
    assert {x.fire_id: x.area_before_m2 for x in rows} == approx(
        {x.key: x.area for x in fires}
    )
    assert all(row[-1] for row in rows)


def test_buffer_vertices_are_at_band_distance_from_fire(spark, folder, wildfires):
    rows = group_by_key(
        fire_record.fire_band_buffers(spark, folder).collect(), lambda x: x.fire_id
    )
    assert all(
        sorted(x.band_m for x in bands) == [0, 100, 500, 1000]
        for bands in rows.values()
    )
    for fire in wildfires:
        for row in rows.pop(fire.key):
            vertices = shapes.vertices(from_wkb(row.geom))[::7]
            assert shapes.distance(fire.shape, vertices) == approx(
                row.band_m, rel=0.02, abs=1e-6
            )
    assert all(row.geom is None for bands in rows.values() for row in bands)


def test_buffered_pairs_match_exact_pairs_except_at_band_edges(spark, folder):
    distances = {
        (x["address_pid"], x["fire_id"]): x["distance_m"]
        for x in get_expected_rows(folder, "wildfire_distances")
    }
    actual = {
        row[:3] for row in proximity.buffered_exposure_pairs(spark, folder).collect()
    }
    required = {
        (*x, band)
        for x in distances
        for band in (0, 100, 500, 1000)
        if distances[x] <= 0.98 * band
    }
    assert required <= actual
    assert all(distances.get(row[:2], 1000) <= 1.02 * row[2] for row in actual)


def test_dissolve_by_season_matches_exact_union(spark, folder, fires):
    groups = group_by_key(fires, lambda fire: (fire.kind, fire.season))
    expected = {
        key: approx(
            (
                len(x),
                sum(f.area for f in x) / 1e4,
                area_where([f.shape for f in x]) / 1e4,
            )
        )
        for key, x in groups.items()
    }
    assert {
        row[:2]: row[2:5] for row in land.dissolve_by_season(spark, folder).collect()
    } == expected


def test_period_extents_contain_only_points_within_buffer(spark, folder, periods, rng):
    rows = land.burnt_period_layer(spark, folder).collect()
    assert {x.period_from: x.fires for x in rows} == {
        x: len(group) for x, group in periods.items()
    }
    for row in rows:
        points = sample_points_near_vertices(rng, periods[row.period_from], 40)
        distances = -max_signed_distance(periods[row.period_from], points)
        contained = shapes.contains(from_wkb(row.geom), points)
        assert (
            contained[distances < 19.5].all() and not contained[distances > 20.5].any()
        )


def test_period_polygons_match_period_extent_parts(spark, folder):
    parts = (
        land.burnt_period_layer(spark, folder)
        .select("period_from", st.polygon_parts("geom"))
        .collect()
    )
    polygons = group_by_key(
        land.burnt_period_polygons(spark, folder).collect(), lambda x: x.period_from
    )
    assert {
        period: sorted(x.area_ha for x in rows) for period, rows in polygons.items()
    } == {
        period: approx(sorted(shapes.area(from_wkb(x)) / 1e4 for x in wkbs))
        for period, wkbs in parts
    }


def test_web_periods_cover_fire_interiors_and_exclude_distant_points(
    spark, folder, periods, rng
):
    rows = exports.web_fire_periods(spark, folder).collect()
    assert {row.period_from for row in rows} == set(periods)
    for row in rows:
        feature = json.loads(row.feature)
        points = sample_points_near_vertices(rng, periods[row.period_from], 500)
        contained = shapes.contains(
            shapes.from_geojson(feature["geometry"]), to_lon_lat(spark, points)
        )
        signed_dist = max_signed_distance(periods[row.period_from], points)
        assert (
            contained[signed_dist > 160].all()
            and not contained[signed_dist < -200].any()
        )
        assert feature["properties"] == {
            "from": row.period_from,
            "to": row.period_from + 4,
        }


def test_map_tiles_stay_within_bounds_and_cover_burnt_land(spark, folder, periods, rng):
    tiles = maps.burnt_land_map_tiles(spark, folder, zooms=(10, 14)).collect()
    assert len({tile[:5] for tile in tiles}) == len(tiles)
    for tile in tiles:
        lon, lat = shapes.vertices(from_wkb(tile.geom)).T
        dx = 2**tile.zoom * (lon + 180) / 360 - tile.tile_x
        dy = (
            2**tile.zoom * (1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi) / 2
            - tile.tile_y
        )
        assert np.abs(np.array([dx, dy]) - 0.5).max() <= 0.5 + 1e-6
    for (period, zoom), group in group_by_key(
        tiles, lambda x: (x.period_from, x.zoom)
    ).items():
        points = sample_points_near_vertices(rng, periods[period], 200)
        pixel_m = 66_000 / 2**zoom
        polygons = [polygon for tile in group for polygon in from_wkb(tile.geom)]
        contained = shapes.contains(polygons, to_lon_lat(spark, points))
        signed_dist = max_signed_distance(periods[period], points)
        assert (
            contained[signed_dist > pixel_m - 20].all()
            and not contained[signed_dist < -pixel_m - 20].any()
        )


def test_geojson_preserves_all_vertices_at_four_decimals(spark, folder, wildfires):
    rows = {row.fire_id: row for row in maps.fires_to_geojson(spark, folder).collect()}
    dated_fires = [fire for fire in wildfires if fire.season]
    actual = [
        shapes.from_geojson(json.loads(rows.pop(x.key).feature)["geometry"])
        for x in dated_fires
    ]
    expected = to_lon_lat(
        spark, np.concatenate([shapes.vertices(fire.shape) for fire in dated_fires])
    )
    assert (
        np.concatenate([shapes.vertices(shape) for shape in actual])
        == expected.round(4)
    ).all()
    assert not rows


def test_overlapping_and_duplicate_fires(spark, folder, fires):
    reburns, duplicates = {}, {}
    for a, b in combinations([fire for fire in fires if fire.season], 2):
        if bounding_boxes_intersect(a.shape, b.shape):
            overlap = area_where([a.shape, b.shape], lambda inside: inside.all(axis=1))
            earlier, later = sorted((a, b), key=lambda fire: fire.season)
            if a.season != b.season and later.kind == "Wildfire" and overlap >= 1:
                reburns[later.key, earlier.key] = overlap / later.area
            if a.season == b.season and overlap >= 0.9 * (a.area + b.area - overlap):
                duplicates[a.key, b.key] = overlap / (a.area + b.area - overlap)
    assert {
        x[:2]: x[-1] for x in land.reburn_overlaps(spark, folder).collect()
    } == approx(reburns)
    actual = land.duplicate_fire_records(spark, folder).collect()
    assert {row[:2]: row.similarity for row in actual} == approx(duplicates)


def test_time_since_fire_areas_sum_to_union_area(spark, folder, wildfires):
    union_ha = area_where([fire.shape for fire in wildfires if fire.season]) / 1e4
    rows = land.time_since_fire_area(spark, folder).collect()
    assert sum(row.last_burnt_ha for row in rows) == approx(union_ha)


def test_complexes_are_connected_components_of_nearby_same_season_fires(
    spark, folder, wildfires
):
    def are_adjacent(a, b):
        is_candidate = (
            a.season == b.season
            and a is not b
            and bounding_boxes_intersect(a.shape, b.shape, 40)
        )
        return is_candidate and shapes.gap(a.shape, b.shape) <= 40

    dated_fires = [fire for fire in wildfires if fire.season]
    labels = shapes.components(
        np.array([[are_adjacent(a, b) for b in dated_fires] for a in dated_fires])
    )
    expected = {
        x.key: (dated_fires[i].key, (labels == i).sum())
        for x, i in zip(dated_fires, labels, strict=True)
    }
    assert {
        row.fire_id: row[2:] for row in land.fire_complexes(spark, folder).collect()
    } == expected


def test_mosaic_areas_sum_to_dissolved_area_per_season(spark, folder):
    ha_by_season = Counter()
    for row in land.fire_history_mosaic(spark, folder).collect():
        seasons = list(map(int, row.seasons.split(",")))
        assert row[1:3] == (len(seasons), min(np.diff(seasons), default=None))
        ha_by_season.update(dict.fromkeys(seasons, row.area_ha))
    dissolved_df = (
        land.dissolve_by_season(spark, folder).filter("fire_type = 'Wildfire'").dropna()
    )
    expected = dict(dissolved_df.select("season_start_year", "dissolved_ha").collect())
    assert ha_by_season == approx(expected, abs=1e-3)


def test_dissolved_regions_match_zone_union_area(spark, folder, zones):
    expected = {
        names: approx(
            (len(group), area_where([from_wkb(zone.geom) for zone in group]) / 1e6)
        )
        for names, group in group_by_key(
            zones, lambda zone: (zone.sa2_name, zone.sa4_name)
        ).items()
    }
    rows = land.dissolve_zone_boundaries(spark, folder).collect()
    assert {row[:2]: (row.zones, row.area_sqkm) for row in rows} == expected
    for row in rows:
        segments = [
            np.diff(ring, axis=0) for polygon in from_wkb(row.geom) for ring in polygon
        ]
        assert row.perimeter_km == approx(np.hypot(*np.vstack(segments).T).sum() / 1000)


def test_burnt_shares_of_zones_and_regions(spark, folder, zones, wildfires):
    burnt_m2 = {}
    for zone in zones:
        boundary = from_wkb(zone.geom)
        candidates = [
            fire.shape
            for fire in wildfires
            if bounding_boxes_intersect(fire.shape, boundary)
        ]
        burnt_m2[zone.sa1_code] = area_where(
            [boundary, *candidates], lambda x: x[:, 0] & x[:, 1:].any(axis=1)
        )
    layer = {
        x["sa1_code"]: x for x in get_expected_rows(folder, "zone_exposure_attributes")
    }
    rows = people.area_weighted_comparison(spark, folder).collect()
    assert {row.sa1_code for row in rows} == {
        x for x in burnt_m2 if layer[x]["homes"] is not None
    }
    for row in rows:
        zone = layer[row.sa1_code]
        assert row.area_share == approx(burnt_m2[row.sa1_code] / zone["area_m2"])
        assert row.home_share == zone["homes_in_footprint"] / (zone["homes"] or 1)
        expected_persons = (
            zone["persons"]
            and zone["persons"] * burnt_m2[row.sa1_code] / zone["area_m2"]
        )
        assert row.persons_by_area == approx(expected_persons)
    regions = group_by_key(zones, lambda zone: zone.sa4_name)
    for row in land.ever_burnt_share(spark, folder).collect():
        burnt_ha = (
            sum(burnt_m2[zone.sa1_code] for zone in regions.pop(row.sa4_name)) / 1e4
        )
        assert (
            row.reburnt_share
            <= row.burnt_share
            == approx(burnt_ha / row.land_ha, abs=1e-4)
        )
    assert not regions


def test_zone_check_finds_addresses_outside_assigned_zone(spark, folder):
    boundaries = read_shapes(folder, "zone_boundaries")
    assigned_zones = {
        row["address_pid"]: row["sa1_code"]
        for row in get_expected_rows(folder, "address_homes")
    }
    geocoded = [
        x
        for x in get_expected_rows(folder, "ingest_addresses")
        if x["address_pid"] in assigned_zones and x["x"]
    ]
    points = np.array([(row["lon"], row["lat"]) for row in geocoded])
    inside = {
        code: shapes.distance(boundary, points) == 0
        for code, boundary in boundaries.items()
    }
    expected = set()
    for i, pid in enumerate(row["address_pid"] for row in geocoded):
        containing_zones = [code for code in inside if inside[code][i]]
        if assigned_zones[pid] not in containing_zones:
            expected.add(
                (pid, assigned_zones[pid], min(containing_zones, default=None))
            )
    assert (
        set(map(tuple, address_quality.address_zone_check(spark, folder).collect()))
        == expected
    )


def test_settlements_are_connected_components_of_nearby_homes(spark, folder):
    homes = sorted(
        get_expected_rows(folder, "exposed_homes_layer"),
        key=lambda row: row["address_pid"],
    )
    points = np.array([(home["x"], home["y"]) for home in homes])
    labels = shapes.components(np.linalg.norm(points[:, None] - points, axis=2) <= 100)
    in_footprint = np.array([home["within_m"] == 0 for home in homes])
    expected = [
        (homes[i]["address_pid"], (labels == i).sum(), in_footprint[labels == i].sum())
        for i in labels
    ]
    rows = people.exposed_settlements(spark, folder).sort("address_pid").collect()
    assert [row[1:] for row in rows] == expected


@pytest.mark.parametrize("least_share", [0.1, 0.5])
def test_belts_are_connected_components_of_adjacent_zones(spark, folder, least_share):
    boundaries = read_shapes(folder, "zone_boundaries")
    layer = {
        row["sa1_code"]: row
        for row in get_expected_rows(folder, "zone_exposure_attributes")
    }
    codes = sorted(
        x
        for x in layer
        if x in boundaries and (layer[x]["share_100m"] or 0) >= least_share
    )
    count_cols = ("homes_100m", "persons_100m")
    adjacency = [
        [shapes.gap(boundaries[a], boundaries[b]) == 0 for b in codes] for a in codes
    ]
    labels = (
        dict(zip(codes, shapes.components(np.array(adjacency)), strict=True))
        if codes
        else {}
    )
    expected = {
        codes[label]: (
            len(belt),
            *(sum(layer[x][name] for x in belt) for name in count_cols),
        )
        for label, belt in group_by_key(codes, labels.get).items()
    }
    rows = people.exposed_zone_belts(spark, folder, least_share).collect()
    assert {row.belt_id: row[1:] for row in rows} == expected


def test_approx_distinct_address_counts_are_within_tolerance(spark, folder):
    expected = defaultdict(list)
    for pair in get_expected_rows(folder, "exposure_pairs"):
        season = pair["season_start_year"]
        for era in ("all", str(season // 10 * 10) if season else "undated"):
            expected[pair["band_m"], era].append(pair["address_pid"])
    actual = {
        row[:2]: row[2:]
        for row in proximity.approx_exposed_addresses(spark, folder).collect()
    }
    assert actual == {
        key: (len(x), approx(len(set(x)), rel=0.05, abs=2))
        for key, x in expected.items()
    }


def test_distance_quantile_rank_error_is_within_one_percent(spark, folder):
    nearest = {
        row["address_pid"]: row["distance_m"]
        for row in get_expected_rows(folder, "nearest_wildfire")
    }
    homes = [
        x
        for x in get_expected_rows(folder, "address_homes")
        if x["min_band_m"] is not None
    ]
    regions = group_by_key(
        [x for x in homes if x["is_residential"]], lambda home: home["sa4_name"]
    )
    rows = proximity.approx_distance_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(regions)
    for row in rows:
        distances = [nearest[home["address_pid"]] for home in regions[row.sa4_name]]
        low = np.percentile(distances, row.percentile - 1, method="lower")
        high = np.percentile(distances, row.percentile + 1, method="higher")
        assert (
            row.homes == len(distances) and low - 1e-3 <= row.distance_m <= high + 1e-3
        )
