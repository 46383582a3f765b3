"""Jobs that process GeoParquet layers and source files in their published formats."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, zeroifnull

from cinderband.config import INTERFACE_M
from cinderband.functions import crs, st
from cinderband.operators import census, geometry
from cinderband.operators.exposure import find_pairs
from cinderband.operators.fires import SEASON, select_wildfire_footprints
from cinderband.operators.relational import union_parts, with_fields
from cinderband.plans import exports
from cinderband.plans.stages import run_study
from cinderband.sources.geoparquet import read_geoparquet, write_geoparquet
from cinderband.sources.inputs import Folder, InputReader, Source
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize

# Input name and key column for each polygon layer.
_POLYGON_LAYERS = {
    "fires": ("fire_history", "objectid"),
    "zones": ("zone_boundaries", "sa1_code21"),
}

_COUNTED_BANDS = {"addresses_inside": 0, "addresses_100m": INTERFACE_M}

# Glob patterns for the downloaded inputs. Each may match several numbered files or a directory.
DOWNLOAD_NAMES = {
    "fire_history": "*fire_history*.parquet",
    "address_detail": "*_ADDRESS_DETAIL_psv*.psv",
    "address_geocode": "*_ADDRESS_DEFAULT_GEOCODE_psv*.psv",
    "address_block_link": "*_ADDRESS_MESH_BLOCK_2021_psv*.psv",
    "block_register": "*_MB_2021_psv*.psv",
    "mesh_blocks": "MB_2021_AUST*.xlsx",
    "census_counts": "2021Census_G01_*_SA1*.csv",
    "census_medians": "2021Census_G02_*_SA1*.csv",
    "zone_boundaries": "SA1_2021_AUST_GDA2020*.shp",
}


def study_from_downloads(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Run the study and both exports on files with their published names; return the zone layer."""
    source = Source.of(folder)
    paths = {
        name: f"{source.folder}/{pattern}" for name, pattern in DOWNLOAD_NAMES.items()
    }
    source = replace(source, paths=paths | source.paths)
    InputReader(spark, source).require(*DOWNLOAD_NAMES)
    run = run_study(spark, source, output, resume=True)
    exports.export_web(run)
    exports.export_gis(run)
    zones = read_geoparquet(spark, run.store.path("gis/sa1_exposure"))
    return geometry.measure_area(zones).drop("geom")


def compare_fire_records(
    addresses: DataFrame, dataset_paths: Mapping[str, str], output: str | None = None
) -> DataFrame:
    """Count addresses inside and within 100 m of each fire across named GeoParquet datasets.

    Each dataset's geometry column and CRS are read from its metadata. Its fire and exposure pair
    tables are written under the dataset name.
    """
    spark, summaries = addresses.sparkSession, []
    points = materialize(addresses.select("address_pid", "geocoded_level", "x", "y"))
    for name, path in dataset_paths.items():
        source = Source(paths={"fire_history": path})
        run = run_study(spark, source, TableStore(spark, output).path(name), ["fires"])
        fires = run.store.read("fires")
        pairs = run.store.replace(
            "pairs", find_pairs(points, select_wildfire_footprints(fires))
        )
        address_counts = pairs.groupBy("fire_id").agg(
            *(
                count_if(col("band_m") == band).alias(x)
                for x, band in _COUNTED_BANDS.items()
            )
        )
        fire_metrics = geometry.with_bounds(geometry.measure_area(fires)).drop("geom")
        summaries.append(
            fire_metrics.join(address_counts, "fire_id", "left").select(
                lit(name).alias("dataset"),
                "fire_id",
                lit(crs.get_crs(run.inputs.read("fire_history"))).alias("source_epsg"),
                SEASON,
                "area_m2",
                "min_x",
                "min_y",
                *(zeroifnull(x).alias(x) for x in _COUNTED_BANDS),
            )
        )
    return union_parts(summaries)


def census_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Full outer join census counts and medians, flagging which files contain each zone."""
    counts, medians = InputReader(spark, folder).read_all(
        "census_counts", "census_medians"
    )
    tables_by_flag = {"in_counts": counts, "in_medians": medians}
    left, right = (
        table.withColumn(flag, lit(True)) for flag, table in tables_by_flag.items()
    )
    return left.join(right, "sa1_code_2021", "full").select(
        col("sa1_code_2021").alias("sa1_code"),
        *(isnotnull(flag).alias(flag) for flag in tables_by_flag),
        *counts.columns[1:],
        *medians.columns[1:],
    )


def zone_shapes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return geometry statistics and area in square metres for each zone in the study state."""
    zones = census.state_boundaries(InputReader(spark, folder).read("zone_boundaries"))
    zone_metrics = geometry.measure_area(
        geometry.project(with_fields(zones, st.counts("geom")))
    )
    return zone_metrics.drop("geom", "geom_type", "rings")


def geoparquet_round_trip(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write both polygon inputs as GeoParquet, read them back and summarise each feature."""
    inputs = InputReader(spark, folder)
    output = TableStore(spark, output).path("layers")
    summaries = []
    for layer, (input_name, key_col) in _POLYGON_LAYERS.items():
        write_geoparquet(inputs.read(input_name), f"{output}/{layer}")
        features = read_geoparquet(spark, f"{output}/{layer}")
        summaries.append(
            geometry.with_bounds(geometry.inspect_geometry(features)).select(
                lit(layer).alias("layer"),
                col(key_col).cast("string").alias("feature_id"),
                lit(crs.get_crs(features)).alias("epsg"),
                "geom_type",
                "rings",
                "vertices",
                *geometry.BOUNDS,
            )
        )
    return union_parts(summaries).withColumnsRenamed(geometry.DEGREE_BOUNDS)
