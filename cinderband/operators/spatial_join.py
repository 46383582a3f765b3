"""Point-to-polygon joins by exact distance, implemented as equi-joins on grid cells.

Each point belongs to one cell. Each polygon has one row per cell within the search distance
(``reach``), clipped to the part relevant to that cell. Every point-polygon pair therefore occurs at
most once, so no deduplication is needed. The cost per point depends only on the nearest few
kilometres of boundary, even for a fire with 100,000 vertices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    when,
)

from cinderband.config import DISTANCE_BANDS_M
from cinderband.functions import crs, st
from cinderband.operators.geometry import BOUNDS, buffer_geometry, with_bounds
from cinderband.operators.lookup import SALT_COLUMN, LookupTable
from cinderband.operators.relational import prefix_columns, with_column_evaluated_once
from cinderband.storage.scratch import scratch_path

CELL_KEY = ("cell_x", "cell_y")

# Salted join key: identifies the subset of a cell's points that one task joins.
SALTED_CELL_KEY = (*CELL_KEY, SALT_COLUMN)

# Cell widths at which a typical polygon spans few cells and a typical cell holds few polygons.
_CELL_SIZE_M = 2048
_CELL_SIZE_DEGREES = 1 / 64

_PARTITION_SIZE_M = 32_768


def with_cell(points: DataFrame, size: float) -> DataFrame:
    """Add the grid cell of each point's ``x`` and ``y``."""
    return points.withColumns(
        {"cell_x": floor(col("x") / size), "cell_y": floor(col("y") / size)}
    )


@dataclass(frozen=True)
class PolygonIndex:
    """A grid index of valid polygons, reusable across joins with multiple point tables."""

    cells: LookupTable
    attributes: Sequence[str]
    reach: float
    cell_size: float

    @classmethod
    def build(
        cls, polygons: DataFrame, reach: float = 0, cell_size: float | None = None
    ) -> Self:
        """Index ``geom`` for distances up to ``reach``. The cell size only affects performance."""
        if cell_size is None:
            default_size = (
                _CELL_SIZE_DEGREES
                if crs.get_crs(polygons) in crs.GEOGRAPHIC_EPSG_CODES
                else _CELL_SIZE_M
            )
            cell_size = max(default_size, 3 * reach)
        attributes = [name for name in polygons.columns if name != "geom"]
        clipped = polygons.select(
            *attributes, inline(st.clip_to_nearby_cells("geom", cell_size, reach))
        )
        cells = prefix_columns(with_bounds(clipped), "view_", ["geom", *BOUNDS])
        return cls(LookupTable.build(cells, CELL_KEY), attributes, reach, cell_size)

    def join(
        self, points: DataFrame, keep_misses: bool = False, keep_portion: bool = False
    ) -> DataFrame:
        """Join points to polygons within ``reach``, returning their columns and ``distance_m``.

        With ``keep_misses``, every point has at least one row. A point may have several unmatched
        rows; their polygon attributes and distance are null, so aggregates ignore them.
        ``keep_portion`` adds the ``SALTED_CELL_KEY`` columns; grouping by them and the point reuses
        the join's shuffle.
        """
        west, south, east, north = (col(f"view_{name}") for name in BOUNDS)
        in_bbox = col("x").between(west - self.reach, east + self.reach)
        in_bbox &= col("y").between(south - self.reach, north + self.reach)
        join_type = "left" if keep_misses else "inner"
        candidates = self.cells.join(
            with_cell(points, self.cell_size), join_type, in_bbox, keep_portion
        )
        point_columns = (
            [*points.columns, *SALTED_CELL_KEY] if keep_portion else points.columns
        )
        with_distance = with_column_evaluated_once(
            candidates, "distance_m", st.distance("view_geom", "x", "y")
        )
        match_columns = [*self.attributes, "distance_m"]
        within_distance = col("distance_m") <= self.reach
        if keep_misses:
            masked_columns = (
                when(within_distance, col(name)).alias(name) for name in match_columns
            )
            return with_distance.select(*point_columns, *masked_columns)
        return with_distance.filter(within_distance).select(
            *point_columns, *match_columns
        )


@dataclass(frozen=True)
class PartitionedPoints:
    """Points partitioned on disk by grid tile, for repeated joins with small sets of polygons."""

    points: DataFrame
    size: float

    @classmethod
    def build(cls, points: DataFrame, size: float = _PARTITION_SIZE_M) -> Self:
        """Write the points that have coordinates, rebalancing skewed tiles across tasks."""
        spark = points.sparkSession
        path = scratch_path(points.sparkSession, "sheets")
        tiled_points = with_cell(points, size).select(
            *points.columns, _partition_column()
        )
        valid_points = tiled_points.filter(isnotnull("sheet"))
        valid_points.hint("rebalance", "sheet").write.partitionBy("sheet").parquet(path)
        return cls(spark.read.schema(valid_points.schema).parquet(path), size)

    def near(self, polygons: DataFrame, reach: float) -> DataFrame:
        """Return the points in tiles within ``reach`` of any polygon, using partition pruning.

        The map extent bounds the number of tile IDs collected to the driver.
        """
        nearby_tiles = polygons.select(
            inline(st.clip_to_nearby_cells("geom", self.size, reach))
        )
        tile_ids = [
            row.sheet
            for row in nearby_tiles.select(_partition_column()).distinct().collect()
        ]
        return self.points.filter(col("sheet").isin(tile_ids)).drop("sheet")


def _partition_column() -> Column:
    return concat("cell_x", lit("_"), "cell_y").alias("sheet")


def spatial_join(
    points: DataFrame,
    polygons: DataFrame,
    reach: float = 0,
    keep_misses: bool = False,
    keep_portion: bool = False,
) -> DataFrame:
    """Join points to the polygons within ``reach``; by default, a point-in-polygon join.

    Points on a boundary match, points inside a hole do not, and overlapping polygons each match.
    """
    return PolygonIndex.build(polygons, reach).join(points, keep_misses, keep_portion)


def smallest_band(bands: Sequence[int]) -> Column:
    """Return the smallest band containing ``distance_m``, or null if it exceeds every band."""
    return coalesce(*(when(col("distance_m") <= band, band) for band in sorted(bands)))


def find_band_hits(
    points: DataFrame,
    hazards: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    keep_misses: bool = False,
) -> DataFrame:
    """Join points to hazards within the widest band; ``band_m`` is the smallest matching band."""
    crs.require_metres(hazards, "measure distances to")
    joined = spatial_join(points, hazards, max(bands), keep_misses)
    return joined.withColumn("band_m", smallest_band(bands))


def band_join(
    points: DataFrame, hazards: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_M
) -> DataFrame:
    """Return one row per point, hazard and matching band, using a single join for all bands."""
    hits = _explode_bands(find_band_hits(points, hazards, bands), bands)
    return hits.filter(col("distance_m") <= col("band_m"))


def expand_bands(
    hazards: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_M
) -> DataFrame:
    """Return one row per hazard and band, buffering ``geom`` by the band (a no-op for band 0)."""
    return buffer_geometry(_explode_bands(hazards, bands), col("band_m"))


def _explode_bands(df: DataFrame, bands: Sequence[int]) -> DataFrame:
    return df.withColumn("band_m", explode(lit(sorted(set(bands)))))
