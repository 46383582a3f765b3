"""Storage for a study's output: named tables and metadata for each completed stage."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinderband import jvm
from cinderband.errors import MissingInputError
from cinderband.sources.geoparquet import write_table
from cinderband.storage import files
from cinderband.storage.buckets import read_buckets
from cinderband.storage.scratch import scratch_path


class TableStore:
    """Named tables under one folder. A table exists only once its write has committed.

    If no folder is given, tables are written to scratch space and kept until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        jvm.install(spark)
        self.spark = spark
        self.folder = folder or scratch_path(spark, "store")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table or export."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def replace(
        self,
        name: str,
        df: DataFrame,
        bucket_key: str | None = None,
        dense: bool = False,
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        write_table(df, self.path(name), bucket_key, dense)
        self._schemas[name] = df.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``MissingInputError`` if no stage has written it yet."""
        if not self.has(name):
            raise MissingInputError(
                f"no table {name} in {self.folder}: run its stage first"
            )
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def read_buckets(self, name: str) -> DataFrame:
        """Read a table with its bucketing, if any, so joins on ``bucket_key`` avoid a shuffle."""
        return read_buckets(self.spark, self.path(name), self.read(name).schema)

    def write_note(self, stage: str, metadata: dict) -> None:
        """Write a stage's metadata as JSON."""
        files.write_text(
            self.spark, self.path(f"_stages/{stage}.json"), json.dumps(metadata)
        )

    def read_note(self, stage: str) -> dict:
        """Return a stage's latest metadata, or an empty dict if missing or partially written."""
        path = self.path(f"_stages/{stage}.json")
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}
