"""Read and merge Parquet part files with schema drift caused by per-file type inference."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list

from cinderband.errors import CoordinateSystemError
from cinderband.operators.relational import union_parts
from cinderband.sources.geoparquet import (
    FOOTER_KEY,
    declare_geometry,
    parse_geometry_metadata,
    write_table,
)
from cinderband.sources.listing import read_binary_files, open_in_task

_FOOTER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "layout": pa.string(),
        "column": pa.string(),
        "epsg": pa.int32(),
    }
)


def read_drifting_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all part files in a folder, widening each column to a common type.

    Spark's schema merging cannot combine integers and doubles. Instead, this reads the footers on
    the executors, scans files with the same schema together, and unions the results.
    """
    paths = read_binary_files(spark, folder, ".parquet", "part files to merge").select(
        "path"
    )
    footers = paths.mapInArrow(
        _read_footers, "path string, layout string, column string, epsg int"
    )
    # This only collects file paths per schema, which the driver needs to plan any scan anyway.
    schema_groups = footers.groupBy("layout", "column", "epsg").agg(
        collect_list("path").alias("paths")
    )
    schema_groups = sorted(schema_groups.collect(), key=lambda group: group.layout)
    merged = union_parts(spark.read.parquet(*group.paths) for group in schema_groups)
    geometry_columns = {
        (group.column, group.epsg) for group in schema_groups if group.column
    }
    if len(geometry_columns) > 1:
        raise CoordinateSystemError(
            f"the parts in {folder} disagree on geometry: {geometry_columns}"
        )
    return (
        declare_geometry(merged, *geometry_columns.pop())
        if geometry_columns
        else merged
    )


def merge_parts(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Merge part files into ``output_path``, preserving geometry metadata, and read it back."""
    merged = read_drifting_parts(spark, folder)
    write_table(merged, output_path)
    return spark.read.schema(merged.schema).parquet(output_path)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_read_part_metadata(path) for path in batch["path"].to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _FOOTER_SCHEMA)


def _read_part_metadata(path: str) -> dict:
    with open_in_task(path) as file:
        footer = pq.read_metadata(file)
    geo_metadata = (footer.metadata or {}).get(FOOTER_KEY.encode())
    column, epsg = (
        parse_geometry_metadata(geo_metadata) if geo_metadata else (None, None)
    )
    schema_string = ", ".join(
        f"{field.name} {field.type}" for field in footer.schema.to_arrow_schema()
    )
    return {"path": path, "layout": schema_string, "column": column, "epsg": epsg}
