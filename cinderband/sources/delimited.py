"""Readers for delimited files with numeric-looking keys that must be kept as strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cinderband.sources.schemas import require_columns
from cinderband.storage import files

# Disable enforceSchema so that a header mismatch raises an error instead of misreading columns.
_HEADER_OPTIONS = {"header": True, "enforceSchema": False, "encoding": "UTF-8"}
PSV_OPTIONS = _HEADER_OPTIONS | {"sep": "|", "quote": ""}
_CSV_OPTIONS = _HEADER_OPTIONS | {"escape": '"'}


def read_psv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from unquoted pipe-separated files as strings.

    Empty fields become null. Leading zeros, surrounding spaces, stray quotes and backslashes are
    preserved. The header is case-insensitive and may contain extra columns.
    """
    reader = spark.read.options(**PSV_OPTIONS).schema(
        read_psv_schema(spark, path, columns)
    )
    return reader.csv(path).select(*columns)


def read_psv_schema(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> StructType:
    """Build an all-string schema from the PSV header. Raise if any of ``columns`` is missing."""
    files.require(spark, [path])
    header = spark.read.text(path).first()
    names = (
        header.value.lstrip("\N{BYTE ORDER MARK}").lower().split("|")
        if header
        else columns
    )
    require_columns(path, names, columns)
    return StructType([StructField(name, StringType()) for name in names])


def read_csv_typed(
    spark: SparkSession, path: str, overrides: Mapping[str, DataType]
) -> DataFrame:
    """Read CSV files, lower-casing column names and inferring any types not in ``overrides``.

    Overrides are applied at read time because a later cast cannot restore leading zeros.
    """
    files.require(spark, [path])
    inferred_schema = (
        spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path).schema
    )
    inferred_types = {field.name.lower(): field.dataType for field in inferred_schema}
    override_types = {name.lower(): data_type for name, data_type in overrides.items()}
    require_columns(path, inferred_types, override_types)
    schema = StructType(
        [StructField(*column) for column in (inferred_types | override_types).items()]
    )
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)
