"""List files as DataFrame rows, for formats that are opened directly in Spark tasks."""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from cinderband.errors import MissingInputError
from cinderband.storage import files


def read_binary_files(
    spark: SparkSession, path: str, extension: str, description: str
) -> DataFrame:
    """Return one row per file with the given extension, searching ``path`` recursively.

    Raises ``MissingInputError`` if no files match. The ``content`` column is only read if selected.
    """
    if files.find_first_file(spark, path, extension) is None:
        raise MissingInputError(f"no {description} (*{extension}) at {path}")
    options = {"pathGlobFilter": f"*{extension}", "recursiveFileLookup": True}
    return spark.read.format("binaryFile").options(**options).load(path)


def open_in_task(path: str) -> pa.NativeFile:
    """Open a listed file for random access using the Arrow file system for its URI scheme."""
    uri = quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(file_path)
