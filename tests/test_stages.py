"""Tests for persisted stages: output tables, validation, restarts, exports and the CLI."""

import json
import logging
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from cinderband import cli
from cinderband.config import STUDY_STATE
from cinderband.errors import GeometryGateError, MissingInputError, SettingError
from cinderband.plans import exports, fire_record, history, maps, people, staged, stored
from cinderband.plans.stages import STAGES, load_finished_run, run_study
from cinderband.reporting import read_report
from cinderband.sources.inputs import Source
from tests.shapes import box
from tests.tables import assert_matches_sql, get_expected_rows
from tests.world import make_edge_case_tables, make_fire_row, write_tables


@pytest.fixture(scope="module")
def study(spark, awkward_folder, tmp_path_factory):
    return run_study(spark, awkward_folder, str(tmp_path_factory.mktemp("study")))


def list_part_files(folder):
    return set(Path(folder).glob("*/part-*.parquet"))


def read_json(path):
    return json.loads(Path(path).read_text())


def sort_rows(rows):
    return sorted(map(dict, rows), key=repr)


def test_fires_are_cleaned_and_decoded(spark, awkward_folder):
    fires = {
        row.fire_id: row
        for row in staged.prepare_fires(spark, awkward_folder).collect()
    }
    assert (fires[1].fire_name, fires[1].intensity) == ("Ridge\t", None)
    assert fires[1].was_repaired is False
    assert fires[1].area_m2 == pytest.approx(600 * 600, rel=0.01)
    assert (fires[2].fire_no, fires[2].start_date) == (
        None,
        datetime(1903, 6, 16, 10, 40),
    )
    assert [fires[key].season_start_year for key in (3, 4, 5)] == [1999, 2004, None]
    assert [fires[key].fire_type for key in (1, 8, 10)] == [
        "Wildfire",
        "Prescribed Burn",
        "Unknown",
    ]
    assert (fires[4].was_repaired, fires[6].was_repaired, fires[6].min_x) == (
        True,
        None,
        None,
    )


def test_validation_counts_missing_geometry_and_raises_only_when_strict(
    spark, awkward_folder
):
    rows = fire_record.geometry_gate(spark, awkward_folder).collect()
    assert set(map(tuple, rows)) == {
        ("stored", 11, 1, 2, 0, 0, True),
        ("feed", 8, 1, 0, 2, 0, False),
    }
    with pytest.raises(GeometryGateError, match="axis order"):
        fire_record.geometry_gate(spark, awkward_folder, strict=True)


def test_all_missing_inputs_are_reported_before_any_stage_runs(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="fire_history, address_detail.*census_medians"
    ):
        run_study(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("stage", ["fires", "addresses"])
def test_swapped_axes_fail_validation_before_spatial_join(spark, tmp_path, stage):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    if stage == "fires":
        tables["fire_history"].append(
            make_fire_row(99, [[box(-34, 151, -33.9, 151.1)]])
        )
    else:
        tables["address_geocode"] = [
            row | {"longitude": "-34", "latitude": "151"}
            for row in tables["address_geocode"]
        ]
    input_dir = write_tables(tmp_path / "in", **tables)
    with pytest.raises(GeometryGateError, match="axis order"):
        run_study(spark, input_dir, output_dir)
    with pytest.raises(MissingInputError, match=stage):
        run_study(spark, input_dir, output_dir, ["exposure"])
    assert not (tmp_path / "out" / "pairs").exists()


def test_resume_reruns_only_incomplete_or_stale_stages(spark, awkward_folder, tmp_path):
    def run_and_list_rebuilt(**kwargs):
        files_before = list_part_files(tmp_path)
        run_study(spark, awkward_folder, str(tmp_path), **kwargs)
        return {file.parent.name for file in list_part_files(tmp_path) - files_before}

    downstream = {"pairs", "exposure", "homes", "zones"}
    assert run_and_list_rebuilt(stages=["fires", "addresses"]) == {"fires", "addresses"}
    assert run_and_list_rebuilt(resume=True) == {"blocks", "census"} | downstream
    assert run_and_list_rebuilt(resume=True) == set()
    assert run_and_list_rebuilt(stages=["fires"]) == {"fires"}
    with pytest.raises(MissingInputError, match="exposure, population"):
        load_finished_run(spark, awkward_folder, str(tmp_path))
    assert run_and_list_rebuilt(resume=True) == downstream
    assert run_and_list_rebuilt(resume=True, bands=[0, 250]) == downstream
    run = load_finished_run(spark, awkward_folder, str(tmp_path))
    assert {row.band_m for row in run.store.read("zones").collect()} == {0, 250}
    with pytest.raises(SettingError, match="bands"):
        exports.export_web(run)


def test_changed_inputs_rerun_only_dependent_stages(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(tmp_path / "in", **tables)
    run_study(spark, input_dir, output_dir)
    files_before = list_part_files(output_dir)
    fire_history_path = f"{input_dir}/fire_history.parquet"
    pq.write_table(pq.read_table(fire_history_path)[2:5], fire_history_path)
    zones = run_study(spark, input_dir, output_dir, resume=True).store.read("zones")
    assert_matches_sql(zones, input_dir, "build_zone_population")
    assert {
        file.parent.name for file in list_part_files(output_dir) & files_before
    } == {"addresses", "blocks", "census"}


def test_stages_persist_reports_regardless_of_log_level(study, awkward_folder):
    queries = {
        "fires/season_coverage": "season_coverage",
        "addresses/profile": "profile_addresses",
        "census/block_codes": "block_key_coverage",
        "exposure/band_summary": "band_summary",
        "exposure/repeat_burns": "repeat_burn_histogram",
        "population/headline": "exposure_headline",
        "population/age_profile": "age_profile",
        "population/top_regions": "top_exposed_regions",
    }
    get_report = partial(read_report, study.store)
    for name, query in queries.items():
        assert sort_rows(get_report(name)) == sort_rows(
            get_expected_rows(awkward_folder, query)
        )
    totals = {
        row["measure"]: row["total"]
        for row in get_expected_rows(awkward_folder, "control_totals")
    }
    expected_totals = [
        totals[name] for name in ("state_blocks", "census_zones", "census_persons")
    ]
    assert [row["total"] for row in get_report("census/loaded")] == expected_totals
    assert get_report("exposure/pairs") == [{"pairs": totals["pairs"]}]
    assert [tuple(row.values()) for row in get_report("fires/audit")] == [
        (11, 1, 2, 0, 0, True)
    ]
    assert [row["n"] for row in get_report("fires/area_check")] == [1, 8, 2]
    assert [row["fires"] for row in get_report("fires/area_by_decade")] == [
        1,
        1,
        1,
        1,
        1,
        3,
    ]
    assert all(get_report("addresses/unreadable_numbers")[0].values())
    persons = sum(row["persons"] for row in get_report("population/gccsa_totals"))
    assert persons == get_report("population/headline")[1]["persons"]


@pytest.mark.parametrize(
    "job",
    [
        staged.exposure_headline,
        people.address_homes,
        people.top_exposed_regions,
        people.fire_impact,
        history.cumulative_exposure,
        maps.exposure_tile_pyramid,
    ],
)
def test_stored_study_can_be_queried_without_raw_inputs(
    spark, study, awkward_folder, job
):
    table_files = list_part_files(study.store.folder)
    assert_matches_sql(
        job(spark, Source(stored=study.store.folder)), awkward_folder, job.__name__
    )
    assert list_part_files(study.store.folder) == table_files


def test_study_can_be_stored_and_queried_for_another_state(
    spark, awkward_folder, tmp_path
):
    actual = stored.ask_stored_study(
        spark, awkward_folder, str(tmp_path), ["Elsewhere"]
    ).collect()
    tables = make_edge_case_tables()
    other_state_blocks = [
        row for row in tables["mesh_blocks"] if row["state_name_2021"] == "Elsewhere"
    ]
    tables["mesh_blocks"] = [
        row | {"state_name_2021": STUDY_STATE} for row in other_state_blocks
    ]
    renamed_dir = write_tables(tmp_path / "renamed", **tables)
    queries = {
        "headline": ("exposure_headline", "within_m", "homes"),
        "sa4": ("region_rollup", "region_name", "homes"),
        "first_exposed": ("first_exposed_by_decade", "decade", "homes"),
        "land_use": ("block_key_coverage", "mb_category", "addresses"),
    }
    expected = [
        ("Elsewhere", label, str(row[key_col]), row[count_col], row.get("persons"))
        for label, (query, key_col, count_col) in queries.items()
        for row in get_expected_rows(renamed_dir, query)
        if row.get("region_level", "sa4") == "sa4"
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_query_error_names_missing_stored_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table zones"):
        people.age_profile(spark, Source(stored=str(tmp_path)))


def test_web_export_is_overwritten_without_modifying_study_tables(
    spark, study, awkward_folder, tmp_path
):
    table_files = list_part_files(study.store.folder)
    exports.export_web(study)
    points = exports.export_web_map(spark, awkward_folder, study.store.folder).collect()
    exports.web_summary_document(spark, awkward_folder, study.store.folder)
    assert list_part_files(study.store.folder) == table_files
    exports.write_single_files(study.store, str(tmp_path))

    homes = read_json(tmp_path / "homes.json")
    sa2_names = {
        row["sa2"]: row["sa2_name"]
        for row in get_expected_rows(awkward_folder, "export_web_map")
    }
    assert dict(enumerate(homes["sa2"])) == sa2_names and None in homes["sa2"]
    assert sorted(homes["pts"]) == sorted(
        [row[name] for name in homes["cols"]] for row in points
    )
    periods = read_json(tmp_path / "fires.geojson")
    start_years = [feature["properties"]["from"] for feature in periods["features"]]
    assert start_years == [1895, 1995, 2000, 2015]

    summary = read_json(tmp_path / "summary.json")
    queries = {
        "bands": ("exposure_headline", slice(6)),
        "first_exposed_by_decade": ("first_exposed_by_decade", slice(2)),
        "top_sa2": ("top_exposed_regions", slice(1, 6)),
    }
    for key, (query, columns) in queries.items():
        rows = sorted(
            list(row.values()) for row in get_expected_rows(awkward_folder, query)
        )
        assert [list(entry.values()) for entry in summary[key]] == [
            row[columns] for row in rows
        ]
    decades = [entry["decade"] for entry in summary["burnt_by_decade"]]
    assert decades == [1890, 1900, 1990, 2000, 2010]
    persons = [entry["persons"] for entry in summary["gccsa"]]
    assert persons == sorted(persons, reverse=True)
    assert sum(persons) == summary["bands"][1]["persons"]
    addresses = get_expected_rows(awkward_folder, "address_homes")
    assert summary["nsw_homes"] == sum(
        row["is_residential"] is True for row in addresses
    )


def test_gis_export_is_replaced_atomically_and_includes_metadata(
    spark, study, awkward_folder
):
    table_files = list_part_files(study.store.folder)
    gis_dir = Path(study.store.path("gis"))
    fires = study.store.read("fires")
    exports.write_layers({"fires": fires, "obsolete": fires}, study.store, "gis")
    previous_files = list_part_files(gis_dir)
    failing_df = fires.withColumn("fire_name", raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        exports.write_layers(
            {"fires": fires, "obsolete": failing_df}, study.store, "gis"
        )
    assert previous_files and list_part_files(gis_dir) == previous_files

    exported = exports.export_gis_layers(spark, awkward_folder, study.store.folder)
    manifest = {row.layer: row for row in exported.collect()}
    assert {path.name for path in gis_dir.iterdir() if path.is_dir()} == set(manifest)
    assert list_part_files(study.store.folder) == table_files
    homes = get_expected_rows(awkward_folder, "exposed_homes_layer")
    assert {name: row[1:4] for name, row in manifest.items()} == {
        "fires": (7856, 7, 1),
        "burnt_5yr": (7856, 4, 0),
        "homes_100m": (7856, len(homes), 0),
        "sa1_exposure": (7856, 8, 1),
    }
    assert manifest["homes_100m"].min_x == pytest.approx(
        min(home["x"] for home in homes), abs=1e-5
    )
    for file in list_part_files(study.store.path("gis")):
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
        assert (
            file not in previous_files
            and geo_metadata["columns"]["geom"]["crs"]["id"]["code"] == 7856
        )


def test_cli_run_export_ask_and_jobs_commands(
    spark, tiny_folder, tmp_path, caplog, capsys
):
    with caplog.at_level(logging.INFO, "cinderband"):
        cli.main(["run", tiny_folder, str(tmp_path)])
        cli.main(["export", "gis", tiny_folder, str(tmp_path)])
        cli.main(["ask", "season_coverage", tiny_folder])
        cli.main(["ask", "age_profile", "--stored", str(tmp_path)])
        cli.main(["jobs"])
        with pytest.raises(SystemExit, match="missing input"):
            cli.main(["ask", "season_coverage", str(tmp_path)])
    assert {message.split("/")[0] for message in caplog.messages} == set(STAGES)
    assert (tmp_path / "gis" / "homes_100m" / "_SUCCESS").exists()
    stdout = capsys.readouterr().out
    assert "missing_seasons" in stdout and "nearest_wildfire" in stdout
    assert "pct_exposed" in stdout
