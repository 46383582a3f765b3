"""Test that every job with a SQL equivalent returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinderband.expected import expected_sql
from cinderband.plans import (
    address_quality,
    exports,
    fire_record,
    history,
    maps,
    people,
    proximity,
    published_files,
    staged,
    updates,
)
from cinderband.streaming import replays
from tests.tables import assert_matches_sql, assert_tables_equal, run_sql

JOBS = [
    address_quality.project_geocodes,
    address_quality.profile_addresses,
    address_quality.block_key_coverage,
    address_quality.address_key_integrity,
    address_quality.centroid_stacks,
    exports.export_web_map,
    fire_record.shift_fire_vertices,
    fire_record.season_coverage,
    history.first_exposed_by_decade,
    history.cumulative_exposure,
    history.homes_as_of_year,
    history.season_exposure_series,
    history.fire_return_intervals,
    history.prescribed_burn_cover,
    history.homes_built_on_burnt_land,
    maps.exposed_homes_layer,
    maps.zone_share_classes,
    maps.map_period_frames,
    maps.exposure_tile_pyramid,
    people.address_homes,
    people.age_profile,
    people.top_exposed_regions,
    people.region_rollup,
    people.exposure_by_income,
    people.older_exposed_zones,
    people.recent_exposure_headline,
    people.fire_impact,
    proximity.exposure_pairs,
    proximity.addresses_in_footprints,
    proximity.nearest_wildfire,
    proximity.band_summary,
    proximity.repeat_burn_histogram,
    proximity.band_sensitivity,
    proximity.datum_shift_effect,
    proximity.locality_exposure,
    published_files.geoparquet_round_trip,
    staged.ingest_addresses,
    staged.ingest_blocks_and_census,
    staged.build_address_exposure,
    staged.build_zone_population,
    staged.exposure_headline,
    staged.control_totals,
    updates.ingest_fire_feed,
    updates.feed_completeness,
    updates.resume_fire_ingest,
    updates.upsert_fire_revisions,
    updates.refresh_address_exposure,
    updates.merge_address_release,
    replays.stream_feed_health,
    replays.stream_fire_features,
    replays.stream_season_totals,
    replays.stream_fire_alerts,
    replays.stream_geocode_exposure,
]


@pytest.fixture(scope="module", params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, folder, request):
    """Return a future per selected job, run concurrently as each uses one core on small tables."""
    cases = [x for x in request.session.items if "outcomes" in x.fixturenames]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in dict.fromkeys(case.callspec.params["job"] for case in cases)
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, folder, job):
    assert_tables_equal(
        outcomes[job].result(), run_sql(folder, expected_sql(job.__name__))
    )


def test_zone_layer_attributes_match_reference_sql(spark, folder):
    layer_df = maps.zone_exposure_layer(spark, folder)
    assert_matches_sql(layer_df.drop("geom"), folder, "zone_exposure_attributes")


def test_headline_is_independent_of_join_strategy(spark, tiny_folder, join_strategy):
    headline_df = staged.exposure_headline(spark, tiny_folder)
    assert_matches_sql(headline_df, tiny_folder, "exposure_headline")
