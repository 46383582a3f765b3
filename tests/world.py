"""Synthetic input tables covering edge cases. All names, locations and defects are fictional."""

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cinderband.config import AGE_COLUMNS, STUDY_STATE
from cinderband.sources.schemas import SCHEMAS
from tests.shapes import box, ring, to_wkb

START_TIME = datetime(2026, 1, 1, 23, 50, tzinfo=UTC)


def metres_to_lon_lat(metres):
    """Convert metres east and north of a fixed origin to approximate longitude and latitude."""
    return (np.array([151.0, -34.0]) + np.asarray(metres) / (92_000, 111_000)).round(7)


def polygons_to_lon_lat(*polygons):
    return [[metres_to_lon_lat(coords) for coords in polygon] for polygon in polygons]


def write_tables(input_dir, **tables):
    """Write all ten input tables as Parquet. Omitted tables are empty; omitted columns are null."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def make_fire_row(object_id, polygons, fire_year=201920, kind=1, **overrides):
    return {
        "objectid": object_id,
        "firetype": kind,
        "fireyear": fire_year,
        "geom": to_wkb(polygons),
    } | overrides


def feature(object_id, polygons=None, **properties):
    geometry = polygons and {
        "coordinates": [x.tolist() for x in polygons[0]],
        "type": "Polygon",
    }
    return {
        "geometry": geometry,
        "type": "Feature",
        "properties": {"OBJECTID": object_id} | properties,
    }


def make_response_row(request_id, body, minutes=None, status=200, crawl=1):
    if isinstance(body, list):
        body = {"type": "FeatureCollection", "features": body}
    return {
        "request_id": request_id,
        "crawl_id": crawl,
        "fetched_at": START_TIME
        + timedelta(minutes=request_id if minutes is None else minutes),
        "page_size": 1000 // request_id,
        "http_status": status,
        "response_body": json.dumps(body) if isinstance(body, dict) else body,
    }


def _make_fire_rows():
    square = polygons_to_lon_lat([box(0, 0, 600, 600)])
    return [
        make_fire_row(
            1,
            square,
            firename="\N{NO-BREAK SPACE} Ridge\t ",
            intensity=9999.0,
            areaha=36.0,
        ),
        make_fire_row(
            2,
            [[square[0][0][::-1]]],
            startdate=-2.1e12,
            enddate=float("nan"),
            fireno=" ",
        ),
        make_fire_row(
            3,
            polygons_to_lon_lat([box(300, 300, 1900, 1900), box(700, 700, 1500, 1500)]),
            199900,
        ),
        make_fire_row(
            4,
            polygons_to_lon_lat([ring((2100, 0), (2900, 800), (2900, 0), (2100, 800))]),
            2004,
        ),
        make_fire_row(
            5,
            polygons_to_lon_lat(
                [box(2000, 2000, 2600, 2600)], [box(2300, 2300, 2900, 2900)]
            ),
            None,
        ),
        make_fire_row(6, None, 190203),
        make_fire_row(7, polygons_to_lon_lat([box(-200, -200, 450, 450)]), 189899),
        make_fire_row(
            8, polygons_to_lon_lat([box(100, 900, 300, 1100)]), 201011, kind=2
        ),
        make_fire_row(
            9, polygons_to_lon_lat([box(500, 900, 650, 1100)]), 201011, kind=2
        ),
        make_fire_row(
            10, polygons_to_lon_lat([box(0, 2100, 400, 2500)]), 202627, kind=None
        ),
        make_fire_row(
            20,
            None,
            201617,
            geom=to_wkb(polygons_to_lon_lat([box(100, 100, 500, 500)]), order=">"),
        ),
    ]


def _make_page_rows():
    near_geom = polygons_to_lon_lat([box(1200, 2200, 1700, 2700)])
    far_geom = polygons_to_lon_lat([box(9000, 9000, 9100, 9100)])
    swapped_axes_geom = [[near_geom[0][0][:, ::-1]]]
    initial_features = [
        feature(
            30,
            near_geom,
            FireType=1,
            FireYear=202627,
            Intensity=3,
            AreaHa=2.5,
            Extra=[1],
        ),
        feature(31, far_geom, FireType=1, FireName="first in its page"),
        feature(
            31, far_geom, FireType=2, FireName=" last ", Intensity=3.0, AreaHa="12"
        ),
        feature(None, near_geom, FireType=1),
        feature(32, swapped_axes_geom, FireType=1),
        feature(33, [[]], FireType=1),
        feature(34, FireType=1),
    ]
    revised_features = [
        feature(
            20,
            polygons_to_lon_lat([box(100, 100, 500, 500)]),
            FireType=1,
            FireYear=201617,
        ),
        feature(4, far_geom, FireType=2, FireYear=200405),
        feature(15, near_geom, FireType=1),
        feature(30, far_geom, FireType=1, FireYear=202526),
    ]
    valid_body = json.dumps({"features": [feature(99, near_geom, FireType=1)]})
    # The responses to requests 6 through 12 are intentionally invalid.
    return [
        make_response_row(1, {"count": 3}),
        make_response_row(2, initial_features),
        make_response_row(2, initial_features),
        make_response_row(3, {"count": 5}),
        make_response_row(4, []),
        make_response_row(5, revised_features, minutes=90, crawl=2),
        make_response_row(6, valid_body[:-20], crawl=2),
        make_response_row(7, valid_body + " trailing", crawl=2),
        make_response_row(8, {"error": None, "features": [feature(98)]}, crawl=2),
        make_response_row(9, valid_body, status=500, crawl=2),
        make_response_row(10, valid_body, status=None, crawl=2),
        make_response_row(11, None, crawl=2),
        make_response_row(12, "[1]", crawl=2),
        make_response_row(
            13,
            [feature(30, near_geom, FireType=1, FireName="late but old")],
            minutes=-500,
            crawl=3,
        ),
        make_response_row(14, {"count": "7"}, crawl=3),
    ]


def _make_region_tables():
    land_uses = [
        "Residential",
        "Residential",
        "Primary Production",
        "Residential",
        None,
        "Parkland",
    ]
    sa2_names = ["Éden", "alpha", "Zeta", None]
    tables = {name: [] for name in ("mesh_blocks", "block_register", "zone_boundaries")}
    tables |= {"census_counts": [], "census_medians": []}
    for zone in range(9):
        sa1_code = f"00{zone}"
        state = "Elsewhere" if zone == 8 else STUDY_STATE
        sa2 = sa2_names[zone % 4]
        sa4 = None if zone == 5 else f"Coast {zone % 2}"
        west = 1000 * (zone % 3)
        south = 1000 * (zone // 3)
        boundary = (
            None
            if zone == 7
            else polygons_to_lon_lat([box(west, south, west + 1000, south + 1000)])
        )
        values = (sa1_code, sa2, sa4, state, to_wkb(boundary))
        tables["zone_boundaries"].append(
            dict(zip(SCHEMAS["zone_boundaries"].names, values))
        )
        for block_index in range(2):
            block_code = f"0{zone}{block_index}"
            land_use = land_uses[(2 * zone + block_index + zone // 3) % 6]
            values = (
                block_code,
                land_use,
                sa1_code,
                "01",
                sa2,
                "Hills",
                "02",
                sa4,
                sa4,
                state,
                0.5,
            )
            tables["mesh_blocks"].append(
                dict(zip(SCHEMAS["mesh_blocks"].names, values))
            )
            tables["block_register"].append(
                {"mb_2021_pid": f"B{block_code}", "mb_2021_code": block_code}
            )
        age_counts = {
            name: (zone + 3) * (i + 2) % 17
            for i, name in enumerate(AGE_COLUMNS.values())
        }
        age_counts |= {"age_85ov_p": None} if zone == 1 else {}
        tables["census_counts"].append(
            {"sa1_code_2021": sa1_code, "tot_p_p": 85 + zone} | age_counts
        )
        if zone != 6:
            income = {"median_tot_hhd_inc_weekly": 500 * (zone % 4)}
            tables["census_medians"].append({"sa1_code_2021": sa1_code} | income)
    tables["block_register"].append(
        {"mb_2021_pid": "GONE", "date_retired": "2022-01-01"}
    )
    return tables


def _make_address_tables():
    rng = np.random.default_rng(7)
    details, geocodes, links = [], [], []

    def add_geocode(
        address_pid, lon, lat, date_created="2010-01-01", date_retired=None
    ):
        values = (
            f"G{len(geocodes):04}",
            date_created,
            date_retired,
            address_pid,
            rng.choice(["PC", "", "é"]),
            lon,
            lat,
        )
        geocodes.append(dict(zip(SCHEMAS["address_geocode"].names, values)))

    def add_block_link(
        address_pid, block_pid, date_created="2010-01-01", date_retired=None
    ):
        values = (
            f"L{len(links):04}",
            date_created,
            date_retired,
            address_pid,
            block_pid,
        )
        links.append(dict(zip(SCHEMAS["address_block_link"].names, values)))

    creation_dates = [
        "2005-06-30",
        "2019-07-01",
        "2020-07-01",
        "2023-02-30",
        "2011-1-1",
        "2024-03-01",
    ]
    points = [*rng.uniform(0, 3000, (220, 2)), *[(250, 250)] * 60, (60_000, -45_000)]
    for n, (x, y) in enumerate(points):
        address_pid, (lon, lat) = f"A{n:03}", map(str, metres_to_lon_lat((x, y)))
        details.append(
            {
                "address_detail_pid": address_pid,
                "date_created": creation_dates[n % 6],
                "date_retired": {1: "", 2: "2023-01-01"}.get(n % 19),
                "flat_number": ["", "01 ", None][n % 3],
                "street_locality_pid": [f"S{n // 9}", None][n % 5 == 0],
                "locality_pid": f"loc{int(x) // 1500}",
                "postcode": ["0800", "800", None, ""][n % 4],
                "confidence": ["-1", "high", None][n % 3],
                "level_geocoded_code": {1: " 7 ", 2: "6", 3: None}.get(n % 13, "7"),
            }
        )
        if n % 29 != 3:
            add_geocode(
                address_pid,
                {4: "n/a", 5: f" {lon} ", 6: "", 7: "NaN"}.get(n % 31, lon),
                lat,
            )
        if n % 11 == 0:
            add_geocode(address_pid, lat, lon, "2015-01-01", "2022-01-01")
        if n % 17 == 0:
            add_geocode(
                address_pid,
                *map(str, metres_to_lon_lat((y, x))),
                ["2010-01-01", "2025-01-01"][n % 2],
            )
            geocodes.append(geocodes[-1])
        zone = min(8, int(x) // 1000 + 3 * (int(y) // 1000)) if y >= 0 else 0
        add_block_link(
            address_pid,
            {1: None, 2: "UNKNOWN"}.get(n % 37, f"B0{zone}{n % 2}"),
            date_retired=[None, ""][n % 2],
        )
        if n % 7 == 0:
            add_block_link(address_pid, ["GONE", "B010"][n % 2], "2020-01-01")
            links.append(links[-1])
    add_geocode("NOBODY", "151", "-34")
    add_block_link("NOBODY", "B000")
    return {
        "address_detail": details,
        "address_geocode": geocodes,
        "address_block_link": links,
    }


def make_edge_case_tables():
    """Build all ten input tables with nulls, duplicates, ties, orphaned keys and invalid geometries."""
    return (
        {"fire_history": _make_fire_rows(), "fire_pages": _make_page_rows()}
        | _make_region_tables()
        | _make_address_tables()
    )
