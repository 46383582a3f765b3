"""Map layers, legends and tiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinderband.config import PERIOD_BUFFER_M
from cinderband.operators import cartography, dissolve, geometry, population
from cinderband.operators.fires import SEASON, select_wildfire_footprints
from cinderband.plans.study import INTERFACE_BANDS, open_study
from cinderband.sources.geojson import (
    feature_json,
    to_web_coordinates,
    write_feature_lines,
)
from cinderband.sources.inputs import Folder
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize


def exposed_homes_layer(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return homes and farms within 100 m of burnt land, with that land's first fire season."""
    return open_study(spark, folder, INTERFACE_BANDS).exposed_homes


def zone_exposure_layer(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a choropleth layer of zone boundaries with one exposure column per band."""
    study = open_study(spark, folder)
    layer = population.build_boundary_layer(study.boundaries, study.zones)
    return geometry.measure_area(layer).select(*layer.columns[:-1], "area_m2", "geom")


def zone_share_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Bin mapped zones into five equal-interval classes by share of homes within 100 m."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    layer = population.build_boundary_layer(study.boundaries_in_degrees, study.zones)
    return cartography.equal_interval_classes(
        layer.select("sa1_code", "share_100m"), "share_100m"
    )


def map_period_frames(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fire periods visible in each year of the map timeline."""
    period_fires = dissolve.assign_wildfire_periods(open_study(spark, folder).fires)
    return cartography.period_frames(dissolve.count_fires_per_period(period_fires))


def exposure_tile_pyramid(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count total and exposed homes per web map tile, for zooms with too many points to render."""
    return cartography.home_tiles(
        open_study(spark, folder, INTERFACE_BANDS).homes("lon", "lat")
    )


def burnt_land_map_tiles(
    spark: SparkSession, folder: Folder, zooms: Sequence[int] = (6, 8, 10, 12)
) -> DataFrame:
    """Tile and simplify each period's buffered burnt area, for layers too large for one file."""
    period_fires = dissolve.assign_wildfire_periods(open_study(spark, folder).fires)
    buffered_fires = geometry.buffer_geometry(period_fires, PERIOD_BUFFER_M)
    return cartography.land_tiles(buffered_fires, dissolve.PERIOD_COLUMNS, zooms)


def fires_to_geojson(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write dated wildfires as GeoJSON features under ``output`` and return them with bounds."""
    wildfires = select_wildfire_footprints(open_study(spark, folder).fires, dated=True)
    feature_col = feature_json({"fire_id": "fire_id", SEASON: SEASON})
    fires_with_bounds = geometry.with_bounds(to_web_coordinates(wildfires)).withColumn(
        "feature", feature_col
    )
    features = materialize(
        fires_with_bounds.drop("geom").withColumnsRenamed(geometry.DEGREE_BOUNDS)
    )
    write_feature_lines(features, TableStore(spark, output).path("fires.geojsonl"))
    return features
