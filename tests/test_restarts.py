"""Tests for failure recovery and idempotency of incremental and streaming jobs."""

import shutil
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cinderband.errors import MissingInputError
from cinderband.plans import releases, updates
from cinderband.session import using_settings
from cinderband.sources.inputs import ADDRESS_INPUTS
from cinderband.sources.keyed_table import KeyedTable
from cinderband.sources.schemas import SCHEMAS
from cinderband.streaming import fire_feed, replays
from tests.tables import assert_matches_sql, get_expected_rows
from tests.world import make_edge_case_tables, make_response_row, write_tables

STREAMS = {
    replays.stream_feed_health: "fire_pages",
    replays.stream_fire_features: "fire_pages",
    replays.stream_season_totals: "fire_pages",
    replays.stream_fire_alerts: "fire_pages",
    replays.stream_geocode_exposure: "address_geocode",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@contextmanager
def stopped_after_merge(number):
    """Inject a failure right after the nth merge or append commits, the worst case for recovery."""
    write_counter = count(1)

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            if next(write_counter) == number:
                raise RuntimeError("stopped on purpose")

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        for name in ("merge", "append"):
            patch.setattr(KeyedTable, name, inject_failure(getattr(KeyedTable, name)))
        yield


def get_part_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


@pytest.mark.parametrize(
    ("job", "merges"),
    [
        (replays.stream_feed_health, 2),
        (replays.stream_fire_features, 2),
        (replays.stream_season_totals, 2),
        (replays.stream_fire_alerts, 2),
        (replays.stream_geocode_exposure, 2),
        (updates.ingest_fire_feed, 1),
        (updates.refresh_address_exposure, 2),
    ],
)
def test_restart_after_failure_produces_same_result(
    spark, awkward_folder, tmp_path, job, merges
):
    with stopped_after_merge(merges):
        job(spark, awkward_folder, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_folder, str(tmp_path)), awkward_folder, job.__name__
    )


@pytest.mark.parametrize(
    "job",
    [
        updates.resume_fire_ingest,
        updates.upsert_fire_revisions,
        updates.refresh_address_exposure,
        updates.merge_address_release,
    ],
)
def test_rerun_leaves_part_files_unchanged(spark, awkward_folder, tmp_path, job):
    job(spark, awkward_folder, str(tmp_path))
    mtimes_before = get_part_file_mtimes(tmp_path)
    job(spark, awkward_folder, str(tmp_path))
    assert mtimes_before and get_part_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(("job", "name"), STREAMS.items())
def test_stream_processes_each_new_file(spark, awkward_folder, tmp_path, job, name):
    input_dir = tmp_path / "in"
    landing_dir = tmp_path / "in" / f"{name}.parquet"
    shutil.copytree(
        awkward_folder, input_dir, ignore=shutil.ignore_patterns(landing_dir.name)
    )
    landing_dir.mkdir()
    rows = pq.read_table(f"{awkward_folder}/{name}.parquet")
    for i in range(4):
        pq.write_table(
            rows.take(list(range(i, len(rows), 4))), landing_dir / f"{i}.parquet"
        )
        assert_matches_sql(
            job(spark, str(input_dir), str(tmp_path / "job")), input_dir, job.__name__
        )


def test_page_with_duplicate_json_keys_is_ingested(spark, tmp_path):
    # The duplicate keys are synthetic.
    body = (
        '{"features":[{"properties":{"OBJECTID":1,"x":1,"x":2,"AreaHa":1,"AreaHa":2}}]}'
    )
    folder = write_tables(tmp_path, fire_pages=[make_response_row(1, body)])
    for job in (updates.ingest_fire_feed, replays.stream_fire_features):
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
        assert job(spark, folder).select("objectid", "areaha").collect() == [(1, 2.0)]


def test_incremental_release_matches_full_rebuild_after_failure(spark, tmp_path):
    def write_snapshot(as_of):
        tables = make_edge_case_tables()
        for name in ADDRESS_INPUTS:
            created = [
                row for row in tables[name] if row.get("date_created", "") <= as_of
            ]
            active = [
                row for row in created if (row.get("date_retired") or "9999") > as_of
            ]
            tables[name] = [row | {"date_retired": None} for row in active]
        return write_tables(tmp_path / as_of, **tables)

    def get_exposed_homes(folder):
        homes = get_expected_rows(folder, "address_homes")
        exposed = [
            x for x in homes if x["is_residential"] and x["min_band_m"] in (0, 100)
        ]
        return {(home["sa1_code"], home["address_pid"]) for home in exposed}

    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    tables["block_register"] = [
        x | {"date_created": "2004-01-01"} for x in tables["block_register"]
    ]
    input_dir = write_tables(tmp_path / "in", **tables)
    with stopped_after_merge(8):
        releases.carry_release_through_study(spark, input_dir, output_dir)
    rows = releases.carry_release_through_study(spark, input_dir, output_dir).collect()
    snapshots = {
        "before": write_snapshot("2021-08-31"),
        "after": write_snapshot("2026-08-31"),
    }
    for suffix, folder in snapshots.items():
        zones = [
            x
            for x in get_expected_rows(folder, "build_zone_population")
            if x["band_m"] == 100
        ]
        expected = {
            x["sa1_code"]: [x["homes"], x["homes_exposed"], x["persons_exposed"]]
            for x in zones
        }
        actual = {
            x.sa1_code: [
                x[f"{metric}_{suffix}"] for metric in ("homes", "exposed", "persons")
            ]
            for x in rows
        }
        assert actual == expected
    before, after = map(get_exposed_homes, snapshots.values())
    for column, changed_homes in {
        "entered": after - before,
        "departed": before - after,
    }.items():
        assert changed_homes and Counter(
            {x.sa1_code: x[column] for x in rows}
        ) == Counter(x for x, _ in changed_homes)
    mtimes_before = get_part_file_mtimes(output_dir)
    rerun_rows = releases.carry_release_through_study(
        spark, input_dir, output_dir
    ).collect()
    assert sorted(rerun_rows) == sorted(rows)
    assert get_part_file_mtimes(output_dir) == mtimes_before


def test_late_arriving_versions_do_not_overwrite_newer_records(
    spark, awkward_folder, tmp_path
):
    pages = pq.read_table(f"{awkward_folder}/fire_pages.parquet").sort_by("fetched_at")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = spark.readStream.schema(SCHEMAS["fire_pages"]).parquet(str(landing_dir))
    for i, batch in enumerate([pages[5:], pages[:3], pages[:7]]):
        pq.write_table(batch, landing_dir / f"{i}.parquet")
        fires = fire_feed.follow_fire_features(stream, str(tmp_path / "job"))
    assert_matches_sql(fires, awkward_folder, "stream_fire_features")


def test_incomplete_crawl_warns_and_empty_feed_raises(spark, tmp_path, caplog):
    folder = write_tables(
        tmp_path,
        fire_pages=[make_response_row(1, {"count": 2}), make_response_row(2, [])],
    )
    assert updates.feed_completeness(spark, folder).first().count_matches is False
    assert "advertised" in caplog.text
    with pytest.raises(MissingInputError, match="nothing to merge"):
        updates.ingest_fire_feed(spark, folder)
