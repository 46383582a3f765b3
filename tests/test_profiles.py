"""Test every column of the fire profiles and area reconciliation against hand-computed values."""

from cinderband.config import MGA_ZONE_56
from cinderband.functions.crs import with_crs
from cinderband.operators import quality
from cinderband.plans import fire_record
from tests.shapes import box, ring, to_wkb
from tests.world import make_fire_row, write_tables

SQUARE = [[box(0, 0, 1, 1)]]
BOW_TIE = [[ring((0, 0), (1, 1), (1, 0), (0, 1))]]


def test_all_profile_sections_match_expected_values(spark, tmp_path):
    fires = [
        make_fire_row(
            1, SQUARE, 190203, 1, areaha=1_200_000.0, startdate=0.0, enddate=0.0
        ),
        make_fire_row(2, SQUARE, 201920, 1, areaha=35_000.0, startdate=0.0),
        make_fire_row(
            3, [*SQUARE, [box(2, 2, 3, 3)]], 1999, 2, areaha=10.0, startdate=0.0
        ),
        make_fire_row(4, SQUARE, 2004, 2, startdate=0.0),
        make_fire_row(5, BOW_TIE, 10_000, 3),
        make_fire_row(6, None, None, None, areaha=5.0),
    ]
    profile_df = fire_record.profile_fire_history(
        spark, write_tables(tmp_path, fire_history=fires)
    )
    assert profile_df.columns[2:] == [
        "n",
        "pct",
        "published_ha",
        "million_ha",
        "min_year",
        "max_year",
    ]
    assert {row[:2]: row[2:] for row in profile_df.collect()} == {
        ("validity", "valid"): (4, 66.67, None, None, None, None),
        ("validity", "invalid"): (1, 16.67, None, None, None, None),
        ("validity", "null"): (1, 16.67, None, None, None, None),
        ("geometry_type", "POLYGON"): (4, None, None, None, None, None),
        ("geometry_type", "MULTIPOLYGON"): (1, None, None, None, None, None),
        ("geometry_type", "null"): (1, None, None, None, None, None),
        ("fire_type", "1"): (2, None, 1_235_000, 1.24, None, None),
        ("fire_type", "2"): (2, None, 10, 0, None, None),
        ("fire_type", "3"): (1, None, None, None, None, None),
        ("fire_type", "null"): (1, None, 5, 0, None, None),
        ("year_format", "6-digit financial year"): (
            3,
            None,
            None,
            None,
            10_000,
            201_920,
        ),
        ("year_format", "4-digit (malformed)"): (2, None, None, None, 1999, 2004),
        ("year_format", "null"): (1, None, None, None, None, None),
        ("dates", "null_start"): (2, None, None, None, None, None),
        ("dates", "null_end"): (5, None, None, None, None, None),
        ("dates", "total"): (6, None, None, None, None, None),
    }


def test_empty_fire_history_reports_zero_date_counts(spark, tmp_path):
    profile_df = fire_record.profile_fire_history(spark, write_tables(tmp_path))
    assert dict(profile_df.select("item", "n").collect()) == {
        "null_start": 0,
        "null_end": 0,
        "total": 0,
    }


def test_reconciles_computed_and_published_areas(spark):
    square_1ha, square_4ha = (to_wkb([[box(0, 0, side, side)]]) for side in (100, 200))
    rows = [
        (False, 1.5, square_1ha),
        (False, 4.5, square_4ha),
        (True, 3.0, square_4ha),
        (None, None, None),
    ]
    fires_df = spark.createDataFrame(
        rows, "was_repaired boolean, area_ha_published double, geom binary"
    )
    reconciled_df = quality.reconcile_areas(with_crs(fires_df, MGA_ZONE_56))
    assert reconciled_df.columns == [
        "was_repaired",
        "n",
        "computed_ha",
        "published_ha",
        "pct_diff",
    ]
    assert set(map(tuple, reconciled_df.collect())) == {
        (False, 2, 5.0, 6.0, -16.667),
        (True, 1, 4.0, 3.0, 33.333),
        (None, 1, None, None, None),
    }
