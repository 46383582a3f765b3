"""Parquet tables bucketed by a single key, so that joins on that key avoid a shuffle.

Spark only supports bucketing through its catalog, so the folder is temporarily registered as an
external table. Other readers see ordinary Parquet.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinderband.storage import files

_LAYOUT_FILE = "_buckets.json"


def write_buckets(df: DataFrame, path: str, key: str, shuffle: bool = True) -> None:
    """Write or overwrite a bucketed table. Data just joined on the key is not shuffled again.

    With ``shuffle=False``, each task writes its own file per bucket, which suits large tasks.
    """
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    output_df = df.repartition(num_buckets, key) if shuffle else df
    writer = (
        files.safe_overwrite_writer(output_df, path)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(spark) as name:
        location = files.qualify_path(spark, path)
        writer.saveAsTable(
            name, "parquet", path=location, **files.high_compression_options(df)
        )
    if files.find_first_file(spark, path, ".parquet"):
        files.write_text(
            spark,
            f"{path}/{_LAYOUT_FILE}",
            json.dumps({"key": key, "count": num_buckets}),
        )
    else:
        # Empty buckets produce no files, but readers need one to infer the schema.
        files.safe_overwrite_writer(
            spark.read.schema(df.schema).parquet(), path
        ).parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a bucketed table, falling back to a plain Parquet scan if it has no bucket spec."""
    if not (spec := _read_bucket_spec(spark, path)):
        return spark.read.schema(schema).parquet(path)
    columns_ddl = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in schema)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY (`{spec['key']}`) INTO {spec['count']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def _read_bucket_spec(spark: SparkSession, path: str) -> dict:
    """Return the bucket key and count, or an empty dict if the spec is missing or incomplete."""
    spec_path = f"{path}/{_LAYOUT_FILE}"
    try:
        return (
            json.loads(files.read_text(spark, spec_path))
            if files.exists(spark, spec_path)
            else {}
        )
    except json.JSONDecodeError:
        return {}


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"cinderband_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
