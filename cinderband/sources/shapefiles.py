"""Read polygon shapefiles into a DataFrame, splitting large files by their .shx record index."""

import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract, sequence
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cinderband.config import GDA94, GDA2020, WGS84
from cinderband.errors import CoordinateSystemError
from cinderband.functions import crs
from cinderband.sources.listing import read_binary_files, open_in_task
from cinderband.sources.schemas import require_columns
from cinderband.storage import files

_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8

# Shape type codes: Null, then Polygon, PolygonZ and PolygonM.
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)

# EPSG codes keyed by the leading CRS name in a .prj file, normalized to lowercase alphanumerics.
_CRS_NAMES = {
    "gda1994": GDA94,
    "gda94": GDA94,
    "gda2020": GDA2020,
    "wgs1984": WGS84,
    "wgs84": WGS84,
    **{f"gda2020mgazone{zone}": epsg for epsg, zone in crs.MAP_ZONES.items()},
}


def read_shapefiles(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    records_per_split: int = 2_000,
) -> DataFrame:
    """Read string attributes and WKB ``geom`` from a ``.shp`` file, or recursively from a folder.

    Attributes are trimmed, and blank values become null. A null shape produces a null ``geom``.
    """
    is_file = path.endswith(".shp") and files.exists(spark, _sidecar_path(path, "shx"))
    index_files = read_binary_files(
        spark, _sidecar_path(path, "shx") if is_file else path, ".shx", "shapefile"
    )
    record_count = ((col("length") - _HEADER_BYTES) / _INDEX_ENTRY_BYTES).cast("long")
    first_record = explode(sequence(lit(0), record_count - 1, lit(records_per_split)))
    splits = index_files.filter(record_count > 0).select(
        "path", first_record.alias("first")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield _read_split(
                    split["path"], split["first"], records_per_split, columns
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = [StructField(name, StringType()) for name in columns]
    shapes = splits.repartition(num_partitions).mapInArrow(
        read_partition, StructType(fields).add("geom", BinaryType())
    )
    return crs.with_crs(
        shapes, _read_crs(spark, _sidecar_path(path, "prj") if is_file else path)
    )


def _sidecar_path(path: str, extension: str) -> str:
    return f"{path.rpartition('.')[0]}.{extension}"


def _read_crs(spark: SparkSession, path: str) -> int:
    wkt = col("content").cast("string")
    prj_files = read_binary_files(spark, path, ".prj", "coordinate system file")
    crs_rows = (
        prj_files.select(regexp_extract(wkt, '"(?:GCS_)?([^"]*)"', 1))
        .distinct()
        .collect()
    )
    codes = {
        _CRS_NAMES.get(re.sub("[^a-z0-9]", "", name.lower())) for (name,) in crs_rows
    }
    if len(codes) != 1 or None in codes:
        names = ", ".join(sorted(name for (name,) in crs_rows))
        raise CoordinateSystemError(
            f"{path} needs one supported coordinate system, not {names}"
        )
    return codes.pop()


def _read_split(
    index_path: str, first_record: int, limit: int, columns: Sequence[str]
) -> pa.RecordBatch:
    with open_in_task(index_path) as shx_file:
        entries = shx_file.read_at(
            _INDEX_ENTRY_BYTES * limit,
            _HEADER_BYTES + _INDEX_ENTRY_BYTES * first_record,
        )
    # Index offsets and lengths are in 16-bit words. Record content follows an 8-byte header.
    offsets, lengths = (
        2 * np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2).T
    )
    start = int(offsets.min()) + 8
    with open_in_task(_sidecar_path(index_path, "shp")) as shp_file:
        block = memoryview(
            shp_file.read_at(int((offsets + lengths).max()) + 8 - start, start)
        )
    geoms = [_to_wkb(block[offset + 8 - start :]) for offset in offsets]
    attributes, active_mask = _read_attributes(
        index_path, first_record, len(geoms), columns
    )
    arrays = [pa.array(values, pa.string()) for values in attributes]
    batch = pa.record_batch([*arrays, pa.array(geoms, pa.binary())], [*columns, "geom"])
    return batch.filter(active_mask)


def _read_attributes(
    index_path: str, first_record: int, count: int, columns: Sequence[str]
) -> tuple[list[list[str | None]], list[bool]]:
    """Return column values for a range of dBASE records, and a mask of the non-deleted records."""
    with open_in_task(_sidecar_path(index_path, "dbf")) as dbf_file:
        header_size, record_size = struct.unpack("<HH", dbf_file.read_at(4, 8))
        descriptors = dbf_file.read_at((header_size - 33) // 32 * 32, 32)
        block = dbf_file.read_at(
            count * record_size, header_size + first_record * record_size
        )
    spans, offset = {}, 1
    for name, width in struct.iter_unpack("<11s5xB15x", descriptors):
        spans[name.split(b"\0")[0].decode("latin-1").lower()] = slice(
            offset, offset + width
        )
        offset += width
    require_columns(_sidecar_path(index_path, "dbf"), spans, columns)
    records = [
        block[pos : pos + record_size]
        for pos in range(0, count * record_size, record_size)
    ]
    encoding = _read_encoding(index_path)
    values = [
        [
            record[spans[name.lower()]].strip(b" \0").decode(encoding) or None
            for record in records
        ]
        for name in columns
    ]
    return values, [not record.startswith(b"*") for record in records]


def _read_encoding(index_path: str) -> str:
    try:
        with open_in_task(_sidecar_path(index_path, "cpg")) as cpg_file:
            return cpg_file.read().decode().strip()
    except FileNotFoundError:
        return "utf-8"


def _to_wkb(shape: memoryview) -> bytes | None:
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"expected polygon shapes, found shape type {shape_type}")
    ring_count, point_count = struct.unpack_from("<ii", shape, 36)
    starts = np.frombuffer(shape, "<i4", ring_count, 44)
    points = np.frombuffer(shape, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    polygons = [
        struct.pack("<BII", 1, 3, len(rings))
        + b"".join(struct.pack("<I", len(ring)) + ring.tobytes() for ring in rings)
        for rings in _group_rings(
            [ring for ring in np.split(points, starts[1:]) if len(ring)]
        )
    ]
    if len(polygons) == 1:
        return polygons[0]
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def _group_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons, assigning each hole to its smallest enclosing shell.

    Clockwise rings are shells and the rest are holes. A hole with no enclosing shell is assigned
    to the preceding shell, so that profiling and repair still detect the invalid geometry.
    """
    areas = [_signed_area(ring) for ring in rings]
    polygons = {i: [ring] for i, ring in enumerate(rings) if areas[i] <= 0}
    shells_by_area = sorted(polygons, key=lambda i: -areas[i])
    for i, ring in enumerate(rings):
        if areas[i] > 0:
            candidates = (
                shell for shell in shells_by_area if -areas[shell] >= areas[i]
            )
            previous = max((shell for shell in shells_by_area if shell < i), default=i)
            parent = next(
                (shell for shell in candidates if _encloses(rings[shell], ring)),
                previous,
            )
            polygons.setdefault(parent, []).append(ring)
    return list(polygons.values())


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _encloses(shell: np.ndarray, hole: np.ndarray) -> bool:
    # A hole may touch its shell at a vertex, so ray-cast from the midpoint of its longest edge.
    longest_edge = np.abs(np.diff(hole, axis=0)).sum(axis=1).argmax()
    x, y = (shell - hole[longest_edge : longest_edge + 2].mean(axis=0)).T
    crosses_x_axis = (y[:-1] > 0) != (y[1:] > 0)
    is_east = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return bool(np.count_nonzero(crosses_x_axis & is_east) % 2)
