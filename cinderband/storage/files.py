"""File utilities built on the session's Hadoop FileSystem API."""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType

from cinderband.errors import MissingInputError, SettingError

_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def require(spark: SparkSession, paths: Iterable[str]) -> None:
    """Check that all paths exist, raising a ``MissingInputError`` that lists any missing ones."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def as_glob(path: str) -> str:
    """Convert a path to an equivalent glob. File streams only accept a single file in this form."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent or '.'}/{{{name}}}"


def find_first_file(spark: SparkSession, pattern: str, suffix: str) -> str | None:
    """Find the first file with the suffix at or below a path or glob, without a full listing."""
    paths = _iter_files(spark, pattern)
    return next(
        (x for x in paths if x.endswith(suffix) and "/_temporary/" not in x), None
    )


def _iter_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    for status in file_system.globStatus(path) or ():
        if status.isFile():
            yield status.getPath().toString()
            continue
        listing = file_system.listFiles(status.getPath(), True)
        while listing.hasNext():
            yield listing.next().getPath().toString()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def high_compression_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet options for large tables: zstd, with no dictionary encoding for doubles.

    Doubles rarely repeat, so a dictionary does not help. Avoid these options for lookup tables,
    because Spark decides what to broadcast based on file size.
    """
    doubles = (x.name for x in df.schema if isinstance(x.dataType, DoubleType))
    return {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{x}": "false" for x in doubles
    }


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` has files but is not Spark output."""
    spark = df.sparkSession
    if find_first_file(spark, path, "") and not exists(
        spark, f"{path}/{{_SUCCESS,_temporary}}"
    ):
        raise SettingError(
            f"refusing to replace {path}: it is not the output of an earlier write"
        )
    # Always write the _SUCCESS marker, because our readers rely on it to detect complete tables.
    return df.write.mode("overwrite").option(_SUCCESS_SETTING, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_text_chunks(spark, path, [text])


def write_text_chunks(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Write a UTF-8 file in chunks."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within one file system. The target must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise SettingError(f"cannot move {path} to {target}")


def _read_parquet_footer(spark: SparkSession, path: str) -> JavaObject:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(input_file_cls.fromPath(hadoop_path, file_system.getConf()))
    ) as reader:
        return reader.getFileMetaData()


def read_parquet_footer_value(spark: SparkSession, path: str, key: str) -> str | None:
    """Read one value from a Parquet file's key-value metadata."""
    return _read_parquet_footer(spark, path).getKeyValueMetaData().get(key)


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read the top-level column names of a Parquet file without running a Spark job."""
    schema_text = _read_parquet_footer(spark, path).getSchema().toString()
    return re.findall(r"^  \w+ \S+ ([^ ;]+)", schema_text, re.MULTILINE)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application ends."""
    folder = f"{parent.rstrip('/')}/cinderband-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under ``parent`` that is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent)
    file_system, path = _resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
