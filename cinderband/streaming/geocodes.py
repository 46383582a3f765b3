"""Streaming job that scores incoming address points against stored wildfires."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.types import StructType

from cinderband.config import DISTANCE_BANDS_M
from cinderband.operators.addresses import filter_active_rows, locate_geocodes
from cinderband.operators.exposure import summarise_hits
from cinderband.operators.spatial_join import PolygonIndex, smallest_band
from cinderband.sources.keyed_table import KeyedTable
from cinderband.streaming.runner import process_available_batches

_SCORES_SCHEMA = (
    "geocode_pid string, address_pid string, status string, "
    "min_band_m int, fires_on_site bigint, last_fire_nearby_season int"
)


def maintain_geocode_exposure(
    geocodes: DataFrame, wildfires: DataFrame, folder: str
) -> DataFrame:
    """Write one exposure row per active geocode, reusing a single wildfire index across batches."""
    scores = KeyedTable(
        geocodes.sparkSession,
        f"{folder}/scores",
        StructType.fromDDL(_SCORES_SCHEMA),
        ["geocode_pid"],
    )
    index = PolygonIndex.build(wildfires, max(DISTANCE_BANDS_M))

    def write_batch(points: DataFrame, batch_id: int) -> None:
        hits = index.join(points, keep_misses=True).withColumn(
            "band_m", smallest_band(DISTANCE_BANDS_M)
        )
        fires_on_site = when(col("status") == "ok", zeroifnull("fires_on_site"))
        scored_df = summarise_hits(hits, points.columns).withColumn(
            "fires_on_site", fires_on_site
        )
        scores.append(scored_df, version=batch_id)

    process_available_batches(
        locate_geocodes(filter_active_rows(geocodes)).dropDuplicates(["geocode_pid"]),
        folder,
        write_batch,
    )
    return scores.read()
