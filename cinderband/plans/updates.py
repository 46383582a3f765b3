"""Jobs that ingest the fire feed and update stored tables incrementally.

Each job is safe to interrupt at any point and rerun. ``output`` is the folder for its tables;
if omitted, the tables are temporary and last until the application ends.
"""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when
from pyspark.sql.types import StructType

from cinderband.errors import MissingInputError
from cinderband.functions import st
from cinderband.operators import exposure
from cinderband.operators.addresses import address_release
from cinderband.operators.changes import (
    classify_revisions,
    compare_versions,
    with_change_type,
)
from cinderband.operators.fires import prepare_hazards, select_wildfire_footprints
from cinderband.operators.relational import with_fields
from cinderband.plans.study import Study, open_study
from cinderband.sources import feed
from cinderband.sources.feature_service import get_resume_point
from cinderband.sources.geoparquet import read_geoparquet, write_geoparquet
from cinderband.sources.inputs import Folder, InputReader
from cinderband.sources.keyed_table import KeyedTable
from cinderband.sources.schemas import SCHEMAS
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)

_RAW_SUMMARY_COLUMNS = ("firetype", "firename", "fireyear", "intensity", "areaha")
_PAIR_KEY = list(exposure.PAIR_KEY)


def open_fire_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the stored copy of the raw fire history, which supports appends and upserts."""
    return KeyedTable(spark, folder, SCHEMAS["fire_history"], ["objectid"])


def _seed_fire_store(study: Study, output: str | None) -> KeyedTable:
    spark = study.inputs.spark
    store = open_fire_store(spark, TableStore(spark, output).path("fire_record"))
    if store.version() < 0:
        store.replace(study.inputs.read("fire_history"))
    return store


def check_crawls(deliveries: DataFrame) -> DataFrame:
    """Return the completeness of each crawl. A count mismatch logs a warning but does not raise."""
    crawls, mismatch_count = materialize_with_metric(
        feed.check_crawl_completeness(deliveries), count_if(~col("count_matches"))
    )
    if mismatch_count:
        log.warning(
            "%d crawls fetched a different number of fires than was advertised",
            mismatch_count,
        )
    return crawls


def load_feed(pages: DataFrame, folder: str) -> DataFrame:
    """Append new pages as part files, then merge all parts into one GeoParquet dataset."""
    spark = pages.sparkSession
    schema = feed.parse_deliveries(pages).schema
    parts = KeyedTable(spark, f"{folder}/parts", schema, ["request_id", "position"])
    new_pages = pages.dropDuplicates(["request_id"]).join(
        parts.read(), "request_id", "left_anti"
    )
    parts.append(feed.parse_deliveries(new_pages))
    deliveries = parts.read()
    versions = deliveries.filter(isnotnull("objectid")).drop(
        "crawl_id", "outcome", "count"
    )
    if versions.isEmpty():
        raise MissingInputError(
            f"nothing to merge in {folder}: no good page holds a keyed feature"
        )
    write_geoparquet(
        feed.get_latest_features(versions).drop("position"), f"{folder}/fires"
    )
    check_crawls(deliveries)
    return read_geoparquet(spark, f"{folder}/fires")


def append_new_fires(store: KeyedTable, features: DataFrame) -> int:
    """Append features above the store's maximum key, and return that previous maximum."""
    max_key, stored_count = get_resume_point(store)
    log.info("resuming after key %d, with %d fires stored", max_key, stored_count)
    new_features, new_count = materialize_with_metric(
        features.filter(col("objectid") > max_key)
    )
    if new_count:
        store.append(new_features)
    return max_key


def find_revisions(store: KeyedTable, features: DataFrame) -> tuple[DataFrame, int]:
    """Compare features to the store. Return them with their change type, and the change count."""
    revisions = classify_revisions(store.read(), features)
    return materialize_with_metric(revisions, count_if(col("outcome") != "unchanged"))


def upsert_fires(store: KeyedTable, features: DataFrame) -> DataFrame:
    """Upsert fires, replacing entire rows. Return all stored fires with their change type."""
    revisions, change_count = find_revisions(store, features)
    if change_count:
        store.merge(revisions.filter("outcome <> 'unchanged'"))
    outcomes = revisions.select("objectid", "outcome")
    return store.read().join(outcomes, "objectid", "left").fillna({"outcome": "kept"})


@dataclass(frozen=True)
class ExposureTables:
    """The raw fire, address-fire pair and address exposure tables, kept in sync.

    The tables share version numbers and the fires table commits last. Its version therefore
    identifies the last complete refresh, and an interrupted refresh can simply be rerun.
    """

    fires: KeyedTable
    pairs: KeyedTable
    exposure: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the tables in a folder, which may be empty."""
        pair_schema = StructType.fromDDL(exposure.PAIR_SCHEMA)
        exposure_ddl = (
            "address_pid string, min_band_m int, fires_on_site bigint, "
            "fires_within_max_band bigint, last_burnt_season int, last_fire_nearby_season int"
        )
        return cls(
            open_fire_store(spark, f"{folder}/fires"),
            KeyedTable(spark, f"{folder}/pairs", pair_schema, _PAIR_KEY),
            KeyedTable(
                spark,
                f"{folder}/exposure",
                StructType.fromDDL(exposure_ddl),
                ["address_pid"],
            ),
        )

    def build(self, addresses: DataFrame, raw_fires: DataFrame) -> None:
        """Run the initial load unless it has already completed."""
        if self.fires.version() < 0:
            self.pairs.replace(_compute_exposure_pairs(addresses, raw_fires), 0)
            self.exposure.replace(exposure.summarise_pairs(self.pairs.read(0)), 0)
            self.fires.replace(raw_fires, 0)

    def refresh(self, addresses: DataFrame, features: DataFrame) -> None:
        """Join only the changed fires, and recompute exposure only for the affected addresses."""
        revisions, change_count = find_revisions(self.fires, features)
        if not change_count:
            return
        version = self.fires.version() + 1
        changed_fires = revisions.filter("outcome <> 'unchanged'")
        changed_ids = changed_fires.select(col("objectid").alias("fire_id"))
        pairs = self.pairs.read(version - 1)
        stale_pairs = materialize(pairs.join(changed_ids, "fire_id", "left_semi"))
        new_pairs = materialize(_compute_exposure_pairs(addresses, changed_fires))
        self.pairs.merge(
            new_pairs, stale_pairs.join(new_pairs, _PAIR_KEY, "left_anti"), version
        )

        affected_pids = materialize(
            stale_pairs.unionByName(new_pairs).select("address_pid").distinct()
        )
        unchanged_pairs = pairs.join(changed_ids, "fire_id", "left_anti")
        affected_pairs = unchanged_pairs.join(
            affected_pids, "address_pid", "left_semi"
        ).unionByName(new_pairs)
        metrics = materialize(exposure.summarise_pairs(affected_pairs))
        self.exposure.merge(
            metrics, affected_pids.join(metrics, "address_pid", "left_anti"), version
        )
        self.fires.merge(changed_fires, version=version)


def _compute_exposure_pairs(addresses: DataFrame, raw_fires: DataFrame) -> DataFrame:
    return exposure.find_pairs(
        addresses, select_wildfire_footprints(prepare_hazards(raw_fires))
    )


def merge_release(store: KeyedTable, release: DataFrame) -> DataFrame:
    """Sync the stored address table to a release, and return the changed addresses."""
    compared = compare_versions(store.read(), release, "address_pid", ["lon", "lat"])
    classified = with_change_type(compared, "inserted", "deleted", "moved", "same")
    changes, change_count = materialize_with_metric(
        classified.filter("outcome <> 'same'")
    )
    if change_count:
        upserts = changes.filter(isnotnull("new")).select("address_pid", "new.*")
        store.merge(upserts, changes.filter(isnull("new")))
    coords = (
        col(f"{side}.{axis}").alias(f"{side}_{axis}")
        for side in ("old", "new")
        for axis in ("lon", "lat")
    )
    return changes.select("address_pid", "outcome", *coords)


def ingest_fire_feed(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Load the logged pages into one typed GeoParquet dataset with each fire's latest version."""
    fires = load_feed(
        open_study(spark, folder).pages, TableStore(spark, output).path("feed")
    )
    key, *properties = feed.PROPERTIES
    with_geom_stats = with_fields(fires, st.counts("geom"))
    return with_geom_stats.select(
        key, "request_id", *properties, "geom_type", "vertices"
    )


def feed_completeness(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report whether each feature service crawl finished and fetched the advertised count."""
    pages = open_study(spark, folder).pages.dropDuplicates(["request_id"])
    return check_crawls(feed.parse_deliveries(pages))


def resume_fire_ingest(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Append the feed's fires above the maximum stored key, and return the updated fire history."""
    study = open_study(spark, folder)
    store = _seed_fire_store(study, output)
    previous_max_key = append_new_fires(store, study.feed_fires)
    return store.read().select(
        "objectid",
        when(col("objectid") > previous_max_key, "appended")
        .otherwise("stored")
        .alias("origin"),
        *_RAW_SUMMARY_COLUMNS,
        st.counts("geom")["vertices"].alias("vertices"),
    )


def upsert_fire_revisions(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new and revised fires, and return the updated fire history."""
    study = open_study(spark, folder)
    merged = upsert_fires(_seed_fire_store(study, output), study.feed_fires)
    min_lon = st.bounds("geom")["min_x"].alias("min_lon")
    return merged.select("objectid", "outcome", *_RAW_SUMMARY_COLUMNS, min_lon)


def refresh_address_exposure(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Apply feed revisions and return each address's exposure and change since the initial load."""
    study = open_study(spark, folder)
    tables = ExposureTables.at(
        spark, TableStore(spark, output).path("current_exposure")
    )
    addresses = materialize(study.points("geocoded_level"))
    tables.build(addresses, study.raw_fires)
    tables.refresh(addresses, study.feed_fires)
    refreshed = tables.exposure.read(tables.fires.version())
    compared = compare_versions(
        tables.exposure.read(0), refreshed, "address_pid", exposure.METRIC_COLUMNS
    )
    classified = with_change_type(compared, "added", "removed", "changed", "same")
    return classified.select("address_pid", "outcome", "new.*")


def merge_address_release(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    old_day: str = "2021-08-31",
    new_day: str = "2026-08-31",
) -> DataFrame:
    """Update the stored address table from one release date to another, and return the changes."""
    history = InputReader(spark, folder).read_all("address_detail", "address_geocode")
    old_release = address_release(*history, old_day)
    path = TableStore(spark, output).path("address_release")
    store = KeyedTable(spark, path, old_release.schema, ["address_pid"])
    if store.version() < 0:
        store.replace(old_release)
    return merge_release(store, address_release(*history, new_day))
