"""Run the streaming jobs over stored input, e.g. for a backfill.

``output`` holds a job's checkpoint and tables. Rerunning with the same ``output`` resumes from the
checkpoint and processes only new input files. ``batch_bytes`` limits the input size of each batch.
"""

from pyspark.sql import DataFrame, SparkSession

from cinderband.plans.study import open_study
from cinderband.sources.inputs import Folder, InputReader
from cinderband.storage.scratch import scratch_path
from cinderband.streaming import fire_feed
from cinderband.streaming.geocodes import maintain_geocode_exposure
from cinderband.streaming.runner import BATCH_BYTES, replay


def _replay_input(
    spark: SparkSession, folder: Folder, name: str, output: str | None, batch_bytes: int
) -> tuple[DataFrame, str]:
    output = output or scratch_path(spark, "stream")
    return replay(InputReader(spark, folder), name, output, batch_bytes), output


def stream_feed_health(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute hourly fire service metrics: requests, failures, features and minimum page size."""
    pages, output = _replay_input(spark, folder, "fire_pages", output, batch_bytes)
    return fire_feed.follow_feed_health(pages, output)


def stream_fire_features(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each fire's current version and delivery history."""
    pages, output = _replay_input(spark, folder, "fire_pages", output, batch_bytes)
    return fire_feed.follow_fire_features(pages, output)


def stream_season_totals(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute fire counts and published hectares by season and type, with feed updates applied."""
    pages, output = _replay_input(spark, folder, "fire_pages", output, batch_bytes)
    return fire_feed.maintain_season_totals(
        pages, InputReader(spark, folder).read("fire_history"), output
    )


def stream_fire_alerts(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Generate one alert per newly mapped wildfire and home or farm within 100 m of it."""
    pages, output = _replay_input(spark, folder, "fire_pages", output, batch_bytes)
    dwellings = open_study(spark, folder).dwelling_points("sa1_code")
    return fire_feed.maintain_fire_alerts(pages, dwellings, output)


def stream_geocode_exposure(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score every active geocode against the stored wildfires."""
    geocodes, output = _replay_input(
        spark, folder, "address_geocode", output, batch_bytes
    )
    return maintain_geocode_exposure(
        geocodes, open_study(spark, folder).wildfires, output
    )
