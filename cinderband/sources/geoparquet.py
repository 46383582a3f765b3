"""Read and write GeoParquet: Parquet with a WKB column described in each file's footer metadata."""

import json

from pyspark.sql import DataFrame, SparkSession

from cinderband import jvm
from cinderband.config import WGS84
from cinderband.errors import CoordinateSystemError, MissingInputError
from cinderband.functions import crs
from cinderband.sources.projjson import describe_crs
from cinderband.storage import files
from cinderband.storage.buckets import write_buckets

FOOTER_KEY = "geo"


def geoparquet_options(df: DataFrame, column: str = "geom") -> dict[str, str]:
    """Return ``DataFrameWriter.save`` arguments for zstd GeoParquet, one file per task."""
    output_format = jvm.geoparquet_format(df.sparkSession)
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [],
        "crs": describe_crs(crs.get_crs(df, column)),
    }
    footer = {
        "version": "1.1.0",
        "primary_column": column,
        "columns": {column: column_metadata},
    }
    return {
        "format": output_format,
        "compression": "zstd",
        FOOTER_KEY: json.dumps(footer),
    }


def write_geoparquet(df: DataFrame, path: str, column: str = "geom") -> None:
    """Write or overwrite a GeoParquet dataset using the CRS of its geometry column."""
    files.safe_overwrite_writer(df, path).save(path, **geoparquet_options(df, column))


def write_table(
    df: DataFrame,
    path: str,
    bucket_key: str | None = None,
    high_compression: bool = False,
) -> None:
    """Write or overwrite a table as GeoParquet if it has a geometry, otherwise as plain Parquet.

    ``bucket_key`` and ``high_compression`` apply only to plain Parquet. Bucketed tables always use
    high compression.
    """
    if crs.has_crs(df):
        write_geoparquet(df, path)
    elif bucket_key:
        write_buckets(df, path, bucket_key)
    else:
        options = files.high_compression_options(df) if high_compression else {}
        files.safe_overwrite_writer(df, path).options(**options).parquet(path)


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoParquet lazily, resolving the ``geom`` column and its CRS from one file's footer."""
    jvm.install(spark)
    sample_file = files.find_first_file(spark, path, ".parquet")
    if sample_file is None:
        raise MissingInputError(f"no GeoParquet dataset at {path}")
    footer = files.read_parquet_footer_value(spark, sample_file, FOOTER_KEY)
    if footer is None:
        raise CoordinateSystemError(
            f"{path} is plain Parquet without geometry metadata"
        )
    return declare_geometry(spark.read.parquet(path), *parse_geometry_metadata(footer))


def parse_geometry_metadata(footer: str | bytes) -> tuple[str, int]:
    """Return the primary geometry column's name and EPSG code. An omitted CRS defaults to WGS84."""
    metadata = json.loads(footer)
    name = metadata["primary_column"]
    column_metadata = metadata["columns"][name]
    if "crs" not in column_metadata:
        return name, WGS84
    crs_id = (column_metadata["crs"] or {}).get("id", {})
    if crs_id.get("code") == "CRS84":
        return name, WGS84
    if crs_id.get("authority") != "EPSG":
        raise CoordinateSystemError(
            f"the coordinate system of column {name} has no EPSG code"
        )
    return name, int(crs_id["code"])


def declare_geometry(df: DataFrame, column: str, epsg: int) -> DataFrame:
    """Rename a WKB column to ``geom`` and set its CRS."""
    return crs.with_crs(df.withColumnRenamed(column, "geom"), epsg)
