"""Locate and read raw inputs, stored either as Parquet or in their published format."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StringType, StructType

from cinderband import jvm
from cinderband.config import STUDY_STATE
from cinderband.errors import MissingInputError, SettingError
from cinderband.sources.delimited import (
    PSV_OPTIONS,
    read_psv_schema,
    read_csv_typed,
    read_psv,
)
from cinderband.sources.feed import PROPERTIES
from cinderband.sources.geoparquet import FOOTER_KEY, read_geoparquet
from cinderband.sources.schemas import SCHEMAS, require_columns
from cinderband.sources.shapefiles import read_shapefiles
from cinderband.sources.workbooks import read_workbooks
from cinderband.storage import files

ADDRESS_INPUTS = (
    "address_detail",
    "address_geocode",
    "address_block_link",
    "block_register",
)
CENSUS_INPUTS = ("mesh_blocks", "census_counts", "census_medians")

# Fallback file extension for each input when no Parquet table exists.
PUBLISHED_FORMATS = {
    **dict.fromkeys(ADDRESS_INPUTS, "psv"),
    "mesh_blocks": "xlsx",
    "census_counts": "csv",
    "census_medians": "csv",
    "zone_boundaries": "shp",
}

# Fire history downloaded with other tools uses the service's property names as column names.
_PROPERTY_TO_COLUMN = {
    property_name: column for column, property_name in PROPERTIES.items()
}


@dataclass(frozen=True)
class Source:
    """Input configuration, accepted by every job in place of an input folder.

    Each input is read from its entry in ``paths`` (a file, folder or glob), defaulting to
    ``<folder>/<name>.<extension>``. If ``stored`` points to the folder of a completed study,
    queries use that study's tables and state.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    state: str = STUDY_STATE
    stored: str | None = None

    def __post_init__(self):
        if unknown := sorted(set(self.paths) - set(SCHEMAS)):
            raise SettingError(
                f"unknown inputs {unknown}; the inputs are {list(SCHEMAS)}"
            )

    @classmethod
    def of(cls, source: "Folder") -> Self:
        """Wrap an input folder in a ``Source``, or return an existing ``Source`` unchanged."""
        return source if isinstance(source, cls) else cls(source)


type Folder = str | Source


class _Location(NamedTuple):
    path: str
    format: str


class InputReader:
    """Locates and reads the inputs of a ``Source``."""

    def __init__(self, spark: SparkSession, source: Folder):
        jvm.install(spark)
        self.spark = spark
        self.source = Source.of(source)
        self._locations: dict[str, _Location | None] = {}

    def require(self, *names: str) -> None:
        """Raise ``MissingInputError`` listing any of the given inputs that are missing."""
        paths = self.source.paths
        missing = [x for x in names if self._locate(x) is None]
        if missing:
            folder_hint = f" in {self.source.folder}" if self.source.folder else ""
            labels = (
                f"{name} ({paths[name]})" if name in paths else name for name in missing
            )
            raise MissingInputError(f"missing input{folder_hint}: {', '.join(labels)}")

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema."""
        self.require(name)
        (path, file_format), schema = self._locate(name), SCHEMAS[name]
        match file_format:
            case "psv":
                return read_psv(self.spark, path, schema.names)
            case "xlsx":
                return read_workbooks(self.spark, path, schema)
            case "shp":
                return read_shapefiles(
                    self.spark, path, [x for x in schema.names if x != "geom"]
                )
            case "csv":
                inferred = read_csv_typed(
                    self.spark, path, {"sa1_code_2021": StringType()}
                )
                return _conform_to_schema(inferred, path, schema)
            case _:
                return self._read_parquet(path, schema)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple inputs after checking that they all exist."""
        self.require(*names)
        return [self.read(name) for name in names]

    def stream(self, name: str, max_bytes_per_trigger: int) -> DataFrame:
        """Stream a Parquet or pipe-separated input, reading each file once without copying it."""
        schema = self.read(name).schema
        path, file_format = self._locate(name)
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # By default, Spark skips files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if file_format == "psv":
            header_schema = read_psv_schema(self.spark, path, schema.names)
            reader = reader.options(**PSV_OPTIONS).schema(header_schema)
            return reader.csv(files.as_glob(path)).select(*schema.names)
        return reader.schema(schema).parquet(files.as_glob(path)).select(*schema.names)

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a digest of the path, size and modification time of each file in these inputs."""
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        count, size, digest = (
            self._files(names).agg(F.count("*"), F.sum("length"), digest).first()
        )
        return f"{count} files, {size} bytes, {digest}"

    def text_bytes(self, name: str) -> int:
        """Return the total size in bytes of a pipe-separated input, or 0 for other formats."""
        self.require(name)
        if self._locate(name).format != "psv":
            return 0
        return self._files([name]).agg(F.sum("length")).first()[0] or 0

    def _files(self, names: Sequence[str]) -> DataFrame:
        self.require(*names)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self._locate(name).path for name in names])

    def _read_parquet(self, path: str, schema: StructType) -> DataFrame:
        """Read Parquet, taking the geometry column and CRS from GeoParquet metadata if present."""
        if sample_file := files.find_first_file(self.spark, path, ".parquet"):
            is_spatial = "geom" in schema.names
            if is_spatial and files.read_parquet_footer_value(
                self.spark, sample_file, FOOTER_KEY
            ):
                features = read_geoparquet(self.spark, path).withColumnsRenamed(
                    _PROPERTY_TO_COLUMN
                )
                return _conform_to_schema(features, path, schema)
            # Validate first: a declared column missing from the files would silently read as null.
            actual_columns = [
                *files.read_parquet_column_names(self.spark, sample_file),
                *re.findall(r"/(\w+)=", sample_file),
            ]
            require_columns(
                path, [name.lower() for name in actual_columns], schema.names
            )
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _locate(self, name: str) -> _Location | None:
        if name not in self._locations:
            candidates = (
                x for x in self._options(name) if files.exists(self.spark, x.path)
            )
            self._locations[name] = next(candidates, None)
        return self._locations[name]

    def _options(self, name: str) -> list[_Location]:
        folder = self.source.folder
        published_format = PUBLISHED_FORMATS.get(name, "parquet")
        if path := self.source.paths.get(name):
            is_parquet = files.find_first_file(self.spark, path, ".parquet")
            return [_Location(path, "parquet" if is_parquet else published_format)]
        return [
            _Location(f"{folder}/{name}.{x}", x)
            for x in ("parquet", published_format)
            if folder
        ]


def _conform_to_schema(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Select and cast the declared columns, ignoring case. The geometry column keeps its CRS."""
    require_columns(path, [name.lower() for name in df.columns], schema.names)
    typed_columns = (
        col(x.name).cast(x.dataType).alias(x.name) for x in schema if x.name != "geom"
    )
    return df.select(*typed_columns, *({"geom"} & set(schema.names)))
