"""Tests for reading inputs with custom file names, formats and coordinate reference systems."""

import pyarrow as pa
import pyarrow.csv
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from cinderband.config import GDA94, GDA2020, MGA_ZONE_56
from cinderband.errors import CoordinateSystemError, MissingInputError, SettingError
from cinderband.functions.crs import with_crs
from cinderband.operators.fires import make_footprints
from cinderband.plans import published_files
from cinderband.plans.study import Study
from cinderband.sources.feed import PROPERTIES
from cinderband.sources.geoparquet import write_geoparquet
from cinderband.sources.inputs import Source
from cinderband.sources.schemas import SCHEMAS
from tests.tables import get_expected_rows


def test_input_path_accepts_custom_glob(spark, awkward_folder, tmp_path):
    columns = [name.title() for name in SCHEMAS["census_medians"].names]
    for i, zone in enumerate(["006", "099"]):
        table = pa.table([[zone], [40 + i], [900], [None], ["x"]], [*columns, "Unused"])
        pyarrow.csv.write_csv(table, tmp_path / f"G02_{i}.csv")
    source = Source(awkward_folder, {"census_medians": f"{tmp_path}/G02_*.csv"})
    zones = published_files.census_files(spark, source)
    actual = {
        x.sa1_code: (*x[1:3], x.tot_p_p, x.median_age_persons) for x in zones.collect()
    }
    counts_only = {f"00{zone}": (True, False, 85 + zone, None) for zone in range(9)}
    assert actual == counts_only | {
        "006": (True, True, 91, 40),
        "099": (False, True, None, 41),
    }


def test_zone_shapes_are_filtered_to_study_state(spark, awkward_folder):
    rows = published_files.zone_shapes(spark, awkward_folder).collect()
    expected_areas = {
        x["sa1_code"]: x["area_m2"]
        for x in get_expected_rows(awkward_folder, "zone_exposure_attributes")
    }
    assert {row.sa1_code: row.area_m2 for row in rows} == approx(expected_areas)
    assert {(x.polygons, x.holes, x.vertices) for x in rows} == {
        (1, 0, 5),
        (None, None, None),
    }


def test_errors_list_missing_downloads_and_unknown_inputs(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match=r"fire_history \(.*zone_boundaries \(.*shp\)"
    ):
        published_files.study_from_downloads(spark, str(tmp_path))
    with pytest.raises(SettingError, match="fires"):
        Source(paths={"fires": "anywhere"})


def test_fire_geometry_column_and_crs_are_read_from_metadata(
    spark, awkward_folder, tmp_path
):
    study = Study(spark, awkward_folder)
    fires_by_epsg = {
        GDA94: study.raw_fires,
        GDA2020: with_crs(study.raw_fires, GDA2020),
    }
    fires_by_epsg |= {
        zone: make_footprints(study.raw_fires, zone) for zone in (7855, MGA_ZONE_56)
    }
    for epsg, fires in fires_by_epsg.items():
        renamed = fires.withColumnsRenamed(PROPERTIES | {"geom": "outline"})
        write_geoparquet(renamed, f"{tmp_path}/{epsg}", "outline")
    paths = {str(epsg): f"{tmp_path}/{epsg}" for epsg in fires_by_epsg}
    rows = (
        published_files.compare_fire_records(study.geocoded, paths)
        .sort("fire_id")
        .collect()
    )
    rows_by_epsg = {
        x: [row for row in rows if (row.dataset, row.source_epsg) == (str(x), x)]
        for x in fires_by_epsg
    }
    pairs = [
        (x["fire_id"], x["band_m"])
        for x in get_expected_rows(awkward_folder, "exposure_pairs")
    ]
    for shifted, unshifted, *projected in zip(*rows_by_epsg.values(), strict=True):
        assert shifted[-2:] == tuple(
            pairs.count((shifted.fire_id, band)) for band in (0, 100)
        )
        assert all(other[3:] == approx(shifted[3:], abs=0.01) for other in projected)
        assert shifted.min_y is None or shifted.min_y - unshifted.min_y == approx(
            1.4, abs=0.1
        )


def test_make_footprints_rejects_unsupported_crs(spark):
    fires = with_crs(spark.range(1).withColumn("geom", lit(b"")), 3857)
    with pytest.raises(CoordinateSystemError, match="3857"):
        make_footprints(fires)
