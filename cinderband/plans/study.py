"""Study tables for a single query, either derived from the raw inputs or read from storage."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cinderband.config import DISTANCE_BANDS_M, INTERFACE_M
from cinderband.errors import SettingError
from cinderband.operators import (
    addresses,
    census,
    exposure,
    fires,
    geometry,
    population,
)
from cinderband.operators.relational import repartition_for_parallelism
from cinderband.operators.spatial_join import find_band_hits
from cinderband.plans.stages import read_finished_table, load_run
from cinderband.sources import feed
from cinderband.sources.inputs import ADDRESS_INPUTS, Folder, InputReader, Source

# Queries on the 100 m interface do not need a larger search radius.
INTERFACE_BANDS = (0, INTERFACE_M)


class Study:
    """Lazy DataFrames for the study's tables. The widest band sets the spatial join radius."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        bands: Sequence[int] = DISTANCE_BANDS_M,
    ):
        self.inputs = InputReader(spark, folder)
        self.state = self.inputs.source.state
        self.bands = bands

    @cached_property
    def raw_fires(self) -> DataFrame:
        """The raw fire history, repartitioned for geometry processing."""
        return repartition_for_parallelism(self.inputs.read("fire_history"), "objectid")

    @cached_property
    def pages(self) -> DataFrame:
        """The logged feature service responses, repartitioned for parsing."""
        return repartition_for_parallelism(self.inputs.read("fire_pages"), "request_id")

    @cached_property
    def feed_fires(self) -> DataFrame:
        """The latest version of each fire in the logged responses, in raw fire history format."""
        return feed.get_latest_features(feed.extract_feature_versions(self.pages))

    @cached_property
    def fires(self) -> DataFrame:
        """All fires, with decoded attributes and footprints."""
        return fires.prepare_hazards(self.raw_fires)

    @cached_property
    def fire_attributes(self) -> DataFrame:
        """The decoded attributes of all fires, without geometry."""
        return fires.decode_fires(self.inputs.read("fire_history")).drop("geom")

    @cached_property
    def wildfires(self) -> DataFrame:
        """The key, season and footprint of each wildfire."""
        return fires.select_wildfire_footprints(self.fires)

    @cached_property
    def geocoded(self) -> DataFrame:
        """Active addresses with projected coordinates, for queries that need no mesh block."""
        detail, geocodes = self.inputs.read_all("address_detail", "address_geocode")
        return geometry.project_points(addresses.geocode_addresses(detail, geocodes))

    @cached_property
    def addresses(self) -> DataFrame:
        """Active addresses with mesh block codes and coordinates in degrees."""
        return addresses.assemble_addresses(*self.inputs.read_all(*ADDRESS_INPUTS))

    @cached_property
    def blocks(self) -> DataFrame:
        """The study state's mesh blocks."""
        return census.region_hierarchy(self.inputs.read("mesh_blocks"), self.state)

    @cached_property
    def census(self) -> DataFrame:
        """Census counts and medians per zone."""
        return census.join_census(
            *self.inputs.read_all("census_counts", "census_medians")
        )

    @cached_property
    def boundaries_in_degrees(self) -> DataFrame:
        """The study state's unprojected zone boundaries."""
        all_boundaries = repartition_for_parallelism(
            self.inputs.read("zone_boundaries"), "sa1_code21"
        )
        return census.state_boundaries(all_boundaries, self.state)

    @cached_property
    def boundaries(self) -> DataFrame:
        """The study state's zone boundaries, projected to metres without geometry repair."""
        return geometry.project(self.boundaries_in_degrees)

    def points(self, *columns: str) -> DataFrame:
        """Return the key, coordinates and given columns of precisely geocoded addresses."""
        needs_blocks = "mb_2021_code" in columns
        source = (
            geometry.project_points(self.addresses) if needs_blocks else self.geocoded
        )
        return addresses.filter_precise_points(source).select(
            "address_pid", "x", "y", *columns
        )

    def tagged_points(self, *columns: str) -> DataFrame:
        """Return precisely geocoded addresses in the state's blocks, with land use and regions."""
        return exposure.join_block_attributes(
            self.points("mb_2021_code", *columns), self.blocks
        )

    def dwelling_points(self, *block_columns: str) -> DataFrame:
        """Return the key, coordinates and given mesh block attributes of homes and farms."""
        dwellings = self.tagged_points().filter(exposure.is_dwelling())
        return dwellings.select("address_pid", "x", "y", *block_columns)

    def home_points(self, *block_columns: str) -> DataFrame:
        """Return the key, coordinates and given mesh block attributes of homes."""
        return (
            self.tagged_points()
            .filter("is_residential")
            .select("address_pid", "x", "y", *block_columns)
        )

    def hits(self, points: DataFrame, keep_misses: bool = False) -> DataFrame:
        """Return one row per point-wildfire pair within the widest band."""
        return find_band_hits(points, self.wildfires, self.bands, keep_misses)

    def exposure(self, points: DataFrame, keep_unexposed: bool = False) -> DataFrame:
        """Return the points with their exposure metrics."""
        return exposure.compute_point_exposure(
            points, self.wildfires, self.bands, keep_unexposed
        )

    def homes(self, *columns: str, keep_unexposed: bool = True) -> DataFrame:
        """Return the state's precisely geocoded addresses with land use, regions and exposure."""
        exposure_df = self.exposure(
            self.points("mb_2021_code", *columns), keep_unexposed
        )
        return exposure.join_block_attributes(exposure_df, self.blocks)

    @cached_property
    def exposed_homes(self) -> DataFrame:
        """The homes and farms within 100 m of burnt land."""
        return exposure.select_exposed_points(self.homes(keep_unexposed=False))

    def block_counts(self, points: DataFrame, *group_by: str) -> DataFrame:
        """Count points per block, then join block attributes. Aggregating first avoids join skew."""
        return exposure.join_block_attributes(
            points.groupBy("mb_2021_code", *group_by).count(), self.blocks
        )

    def zones_of(self, points: DataFrame, *group_by: str) -> DataFrame:
        """Compute homes and people per zone and band, given all points with ``min_band_m``."""
        counts = self.block_counts(points, "min_band_m", *group_by)
        shares = population.compute_zone_shares(
            counts, self.bands, group_by, weight=col("count")
        )
        return population.apportion_census(shares, self.census)

    @cached_property
    def zones(self) -> DataFrame:
        """Exposed homes and people per zone and band."""
        return self.zones_of(
            self.exposure(self.points("mb_2021_code"), keep_unexposed=True)
        )


class StoredStudy(Study):
    """A read-only study backed by the tables in its output folder.

    Only queries on the raw files or zone boundaries still require the inputs.
    Queries that need exact distances join the stored points to the stored footprints.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        bands: Sequence[int] = DISTANCE_BANDS_M,
    ):
        super().__init__(spark, source, bands)
        self._run = load_run(spark, source, source.stored)
        self.state = self._run.state

    @cached_property
    def fires(self) -> DataFrame:
        return read_finished_table(self._run, "fires")

    @cached_property
    def fire_attributes(self) -> DataFrame:
        return self.fires.drop("geom", "was_repaired")

    @cached_property
    def geocoded(self) -> DataFrame:
        return read_finished_table(self._run, "addresses")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.geocoded.drop("x", "y")

    @cached_property
    def blocks(self) -> DataFrame:
        return read_finished_table(self._run, "blocks")

    @cached_property
    def census(self) -> DataFrame:
        return read_finished_table(self._run, "census")

    def points(self, *columns: str) -> DataFrame:
        return addresses.filter_precise_points(self.geocoded).select(
            "address_pid", "x", "y", *columns
        )

    def homes(self, *columns: str, keep_unexposed: bool = True) -> DataFrame:
        homes = self._banded("homes")
        within_max_band = col("min_band_m") <= max(self.bands)
        if max(self.bands) < max(self._run.bands):
            homes = homes.drop(
                "fires_within_max_band", "last_fire_nearby_season"
            ).withColumns(
                {
                    name: when(within_max_band, col(name))
                    for name in ("min_band_m", "fires_on_site")
                }
            )
        if columns:
            homes = addresses.join_on_address(
                homes, self.geocoded.select("address_pid", *columns)
            )
        return homes if keep_unexposed else homes.filter(within_max_band)

    @cached_property
    def zones(self) -> DataFrame:
        return self._banded("zones").filter(col("band_m").isin(list(self.bands)))

    def _banded(self, table: str) -> DataFrame:
        if not set(self.bands) <= set(self._run.bands):
            raise SettingError(
                f"this needs the bands {self.bands}; the study has {self._run.bands}"
            )
        return read_finished_table(self._run, table)


def open_study(
    spark: SparkSession, folder: Folder, bands: Sequence[int] = DISTANCE_BANDS_M
) -> Study:
    """Return the ``Study`` or ``StoredStudy`` for a job's input folder or ``Source``."""
    source = Source.of(folder)
    return (StoredStudy if source.stored else Study)(spark, source, bands)
