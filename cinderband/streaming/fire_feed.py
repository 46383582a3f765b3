"""Streaming jobs for the fire feed. Each processes all available input and returns its table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    reverse,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
)
from pyspark.sql.types import StructType

from cinderband.config import FIRE_TYPES, INTERFACE_M, UNKNOWN_FIRE_TYPE
from cinderband.functions.seasons import decode_season
from cinderband.functions.values import decode_codes
from cinderband.operators.fires import (
    SEASON,
    decode_fires,
    make_footprints,
    select_hazards,
)
from cinderband.operators.relational import with_column_evaluated_once
from cinderband.operators.spatial_join import PartitionedPoints, find_band_hits
from cinderband.sources import feed
from cinderband.sources.keyed_table import KeyedTable
from cinderband.storage.scratch import materialize
from cinderband.streaming.runner import process_available_batches

_ALERT_SCHEMA = "fire_id bigint, address_pid string, sa1_code string, within_m int, first_reported timestamp"
_TRACKED_COLUMNS = ("firetype", "firename", "fireyear", "areaha")

# Maps each failure count column in the health table to the request outcome it counts.
_FAILURE_OUTCOMES = {
    "no_response": "no_response",
    "http_errors": "http_error",
    "broken_bodies": "broken_body",
    "error_bodies": "error_body",
}


def _deduplicate_and_classify(pages: DataFrame) -> DataFrame:
    return feed.classify_responses(pages.dropDuplicates(["request_id"]))


def aggregate_hourly_health(pages: DataFrame) -> DataFrame:
    """Aggregate requests, failures by type, feature counts and minimum page size per UTC hour."""
    hour = timestamp_seconds(floor(unix_seconds("fetched_at") / 3600) * 3600)
    return (
        _deduplicate_and_classify(pages)
        .groupBy(hour.alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            *(
                count_if(col("outcome") == outcome).alias(name)
                for name, outcome in _FAILURE_OUTCOMES.items()
            ),
            F.sum(coalesce(array_size("features"), lit(0))).alias("features"),
            F.min("page_size").alias("min_page_size"),
        )
    )


def aggregate_current_fires(pages: DataFrame) -> DataFrame:
    """Aggregate each fire's delivery history and latest properties, regardless of arrival order."""

    def is_last_occurrence(feature: Column, index: Column) -> Column:
        position_from_end = array_position("keys_from_end", feed.feature_key(feature))
        return position_from_end == array_size("keys_from_end") - index

    reversed_keys = reverse(transform("features", feed.feature_key))
    responses = with_column_evaluated_once(
        _deduplicate_and_classify(pages), "keys_from_end", reversed_keys
    )
    deduplicated = with_column_evaluated_once(
        responses, "features", F.filter("features", is_last_occurrence)
    )
    return (
        feed.features_to_rows(deduplicated, "fetched_at", "request_id")
        .groupBy("objectid")
        .agg(
            count("*").alias("deliveries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            max_by(struct(*_TRACKED_COLUMNS), struct(*feed.VERSION_ORDER)).alias(
                "latest"
            ),
        )
        .select("objectid", "deliveries", "first_seen", "last_seen", "latest.*")
    )


def _stream_to_table(updates: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    table = KeyedTable(updates.sparkSession, f"{folder}/{name}", updates.schema, [key])
    process_available_batches(
        updates,
        folder,
        lambda batch_df, batch_id: table.merge(batch_df, version=batch_id),
    )
    return table.read()


def follow_feed_health(pages: DataFrame, folder: str) -> DataFrame:
    """Upsert the service's hourly health metrics into a table."""
    return _stream_to_table(
        aggregate_hourly_health(pages), folder, "health", "hour_start"
    )


def follow_fire_features(pages: DataFrame, folder: str) -> DataFrame:
    """Upsert each fire's current version and delivery history into a table."""
    return _stream_to_table(aggregate_current_fires(pages), folder, "fires", "objectid")


def season_totals(fires: DataFrame) -> DataFrame:
    """Count fires and sum published hectares by season and fire type."""
    fire_type = decode_codes(col("firetype"), FIRE_TYPES, UNKNOWN_FIRE_TYPE).alias(
        "fire_type"
    )
    return fires.groupBy(SEASON, fire_type).agg(
        count("*").alias("fires"), F.sum("areaha").alias("published_ha")
    )


def _select_with_season(raw_fires: DataFrame) -> DataFrame:
    season = decode_season(col("fireyear")).alias(SEASON)
    return raw_fires.select("objectid", season, "firetype", "areaha")


def _affected_seasons_filter(updates: DataFrame, existing: DataFrame) -> Column:
    """Build a predicate matching the current and previous seasons of the updated fires."""
    previous = existing.join(updates, "objectid", "left_semi")
    seasons = [
        row[0] for row in updates.union(previous).select(SEASON).distinct().collect()
    ]
    in_seasons = col(SEASON).isin([season for season in seasons if season is not None])
    return (
        in_seasons | isnull(SEASON)
        if None in seasons
        else in_seasons & isnotnull(SEASON)
    )


def maintain_season_totals(
    pages: DataFrame, history: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update season totals as the feed inserts and updates fires in the history.

    Each batch recomputes only the affected seasons, in full, so rounding errors cannot accumulate.
    The narrow table of current fires is sorted by season so the scan can skip unaffected seasons.
    """
    spark = pages.sparkSession
    seed = _select_with_season(history)
    fires = KeyedTable(spark, f"{folder}/fires", seed.schema, ["objectid"])
    totals = KeyedTable(
        spark, f"{folder}/totals", season_totals(seed).schema, [SEASON, "fire_type"]
    )
    if totals.version() < 0:
        fires.replace(seed.sort(SEASON, "objectid"), 0)
        totals.replace(season_totals(seed), 0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(_select_with_season(batch_df))
        is_affected = _affected_seasons_filter(updates, fires.read(batch_id))
        fires.merge(updates, version=batch_id + 1)
        recomputed = season_totals(fires.read(batch_id + 1).filter(is_affected))
        totals.replace(
            totals.read(batch_id).filter(~is_affected).union(recomputed), batch_id + 1
        )

    process_available_batches(aggregate_current_fires(pages), folder, write_batch)
    return totals.read()


def maintain_fire_alerts(
    pages: DataFrame, dwellings: DataFrame, folder: str
) -> DataFrame:
    """Maintain one alert per wildfire and dwelling within 100 m of any version of that fire.

    ``dwellings`` has address_pid, sa1_code, x and y. It is partitioned by map tile, so each batch
    reads only the dwellings near its fires. A later version never retracts an alert.
    """
    key = ["fire_id", "address_pid"]
    alerts = KeyedTable(
        pages.sparkSession, f"{folder}/alerts", StructType.fromDDL(_ALERT_SCHEMA), key
    )
    dwelling_index = PartitionedPoints.build(dwellings)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = materialize(batch_df)
        hits = find_band_hits(
            dwelling_index.near(versions, INTERFACE_M), versions, (0, INTERFACE_M)
        )
        new_alerts = hits.withColumnRenamed("band_m", "within_m")
        existing_alerts = alerts.read(batch_id - 1).join(
            versions, "fire_id", "left_semi"
        )
        merged = (
            new_alerts.select(*existing_alerts.columns)
            .union(existing_alerts)
            .groupBy(*key, "sa1_code")
            .agg(*(F.min(name).alias(name) for name in ("within_m", "first_reported")))
        )
        alerts.merge(merged, version=batch_id)

    wildfires = select_hazards(
        decode_fires(feed.extract_feature_versions(pages), "fetched_at")
    )
    fire_reports = wildfires.select(
        "fire_id", col("fetched_at").alias("first_reported"), "geom"
    )
    process_available_batches(
        make_footprints(fire_reports).drop("was_repaired"), folder, write_batch
    )
    return alerts.read()
