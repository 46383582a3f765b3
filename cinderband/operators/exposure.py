"""Compute fire exposure metrics per address and classify addresses by land use.

Tables here have one of two grains. *Hits* have one row per address and fire, with the smallest
matching ``band_m``. *Pairs* have one row per matching band, so summing across bands double-counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cinderband import config
from cinderband.config import DISTANCE_BANDS_M, INTERFACE_M
from cinderband.functions.seasons import year_bucket
from cinderband.functions.values import percent
from cinderband.operators.addresses import join_on_address, filter_precise_points
from cinderband.operators.fires import SEASON
from cinderband.operators.relational import sum_with_zero_fill
from cinderband.operators.spatial_join import find_band_hits, band_join

PAIR_KEY = ("address_pid", "fire_id", "band_m")
PAIR_COLUMNS = (*PAIR_KEY, SEASON)
PAIR_SCHEMA = f"address_pid string, fire_id bigint, band_m int, {SEASON} int"
LOCATION_COLUMNS = ("address_pid", "mb_2021_code", "locality_pid", "postcode")
METRIC_COLUMNS = (
    "min_band_m",
    "fires_on_site",
    "fires_within_max_band",
    "last_burnt_season",
    "last_fire_nearby_season",
)

# Maps each recent-exposure column of the band summary to the first season it counts.
RECENT_SEASONS = {"since_2000": 2000, "since_black_summer": 2019}


def first_exposure(within_m: int = INTERFACE_M) -> Column:
    """Aggregate hits or pairs to the earliest season with a fire within ``within_m`` metres."""
    return F.min(when(col("band_m") <= within_m, col(SEASON)))


def last_exposure(within_m: int = INTERFACE_M) -> Column:
    """Aggregate hits or pairs to the latest season with a fire within ``within_m`` metres."""
    return F.max(when(col("band_m") <= within_m, col(SEASON)))


def last_exposures(bands: Sequence[int]) -> list[Column]:
    """Return a ``last_exposure`` aggregate for each band, aliased as ``last_within_<band>``."""
    return [last_exposure(band).alias(f"last_within_{band}") for band in bands]


def _exposure_aggregates(once_per_fire: Column) -> list[Column]:
    # Use sum rather than count so that addresses with no fires get null.
    return [
        F.min("band_m").alias("min_band_m"),
        F.sum((col("band_m") == 0).cast("int")).alias("fires_on_site"),
        F.sum(when(once_per_fire, 1)).alias("fires_within_max_band"),
        last_exposure(0).alias("last_burnt_season"),
        F.max(SEASON).alias("last_fire_nearby_season"),
        first_exposure().alias("first_exposed"),
    ]


def summarise_hits(hits: DataFrame, point_columns: Sequence[str]) -> DataFrame:
    """Aggregate fire proximity, count and recency per point. Points with no fires get nulls."""
    return hits.groupBy(*point_columns).agg(
        *_exposure_aggregates(col("band_m").isNotNull())
    )


def compute_point_exposure(
    points: DataFrame,
    wildfires: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    keep_unexposed: bool = False,
) -> DataFrame:
    """Add exposure metrics to distinct points in a single pass, without generating pairs."""
    return summarise_hits(
        find_band_hits(points, wildfires, bands, keep_unexposed), points.columns
    )


def find_pairs(
    addresses: DataFrame, wildfires: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_M
) -> DataFrame:
    """Return one row per precisely geocoded address, wildfire and matching distance band."""
    points = filter_precise_points(addresses).select("address_pid", "x", "y")
    return band_join(points, wildfires, bands).select(*PAIR_COLUMNS)


def summarise_pairs(
    pairs: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute exposure metrics and any extra aggregates for each address in ``pairs``."""
    return pairs.groupBy("address_pid").agg(
        *_exposure_aggregates(col("band_m") == max(bands)), *extra_aggregates
    )


def classify_land_use(df: DataFrame) -> DataFrame:
    """Flag homes and farms by ``mb_category``. Both flags are null if the category is null."""
    return df.withColumns(
        {
            "is_residential": col("mb_category") == config.HOME_CATEGORY,
            "is_primary_production": col("mb_category") == config.FARM_CATEGORY,
        }
    )


def is_dwelling() -> Column:
    """Return whether an address is a home or a farm."""
    return col("is_residential") | col("is_primary_production")


def join_block_attributes(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add land use and region columns, dropping addresses with no matching mesh block.

    If ``blocks`` is too large to broadcast, adaptive query execution handles skewed block keys.
    """
    region_columns = ("sa1_code", "sa2_name", "sa4_name", "gccsa_name")
    block_attributes = classify_land_use(
        blocks.select("mb_2021_code", "mb_category", *region_columns)
    )
    return addresses.join(block_attributes, "mb_2021_code")


def enrich_homes(
    addresses: DataFrame, blocks: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Add block attributes and any stored exposure to precisely geocoded addresses in known blocks."""
    points = filter_precise_points(addresses).select(
        "address_pid", "mb_2021_code", "x", "y"
    )
    metrics = exposure.select("address_pid", *METRIC_COLUMNS, "first_exposed")
    return join_block_attributes(join_on_address(points, metrics, "left"), blocks)


def select_exposed_points(homes: DataFrame, within_m: int = INTERFACE_M) -> DataFrame:
    """Select homes and farms within ``within_m`` metres of burnt land for map display."""
    return homes.filter(is_dwelling() & (col("min_band_m") <= within_m)).select(
        "address_pid",
        "sa2_name",
        "sa4_name",
        "mb_category",
        col("min_band_m").alias("within_m"),
        "fires_on_site",
        "last_burnt_season",
        "first_exposed",
        "x",
        "y",
    )


def filter_as_of_year(df: DataFrame, year_column: str, year: Column | int) -> DataFrame:
    """Keep rows whose ``year_column`` is at most ``year``. Rows with a null year are always kept."""
    return df.filter(col(year_column).isNull() | (col(year_column) <= year))


def band_summary(
    hits: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    season_cutoffs: Mapping[str, int] = RECENT_SEASONS,
) -> DataFrame:
    """Count distinct addresses per band: all-time, as a percentage of all, and since each cutoff.

    The input (hits or pairs) must include a row of nulls for every unexposed address.
    """
    per_address = hits.groupBy("address_pid").agg(
        F.min("band_m").alias("min_band_m"), *last_exposures(bands)
    )
    return summarise_bands(per_address, count("*"), bands, season_cutoffs)


def summarise_bands(
    per_address: DataFrame,
    total_addresses: Column,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    season_cutoffs: Mapping[str, int] = RECENT_SEASONS,
) -> DataFrame:
    """Build the band summary in one scan of each address's ``min_band_m`` and ``last_exposures``.

    ``total_addresses`` counts both exposed and unexposed addresses.
    """

    def build_band_row(band: int) -> Column:
        address_count = count_if(col("min_band_m") <= band)
        last_season = col(f"last_within_{band}")
        return struct(
            lit(band).alias("within_m"),
            address_count.alias("addresses"),
            percent(address_count, total_addresses, 2).alias("pct_of_nsw"),
            *(
                count_if(last_season >= season).alias(name)
                for name, season in season_cutoffs.items()
            ),
        )

    summary = per_address.agg(array(*map(build_band_row, sorted(bands))).alias("rows"))
    return summary.select(inline("rows")).filter("addresses > 0")


def repeat_histogram(exposure: DataFrame, limit: int = 8) -> DataFrame:
    """Count burnt addresses by ``fires_on_site``, keeping the lowest ``limit`` observed values."""
    grouped = exposure.filter("fires_on_site > 0").groupBy("fires_on_site")
    return (
        grouped.agg(count("*").alias("addresses")).orderBy("fires_on_site").limit(limit)
    )


def first_exposed_by_decade(homes: DataFrame) -> DataFrame:
    """Count homes by decade of first exposure."""
    return (
        homes.filter(col("is_residential") & col("first_exposed").isNotNull())
        .groupBy(year_bucket(col("first_exposed"), 10).alias("decade"))
        .agg(count("*").alias("homes"))
    )


def cumulative_exposure(
    homes: DataFrame,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """Count exposed homes cumulatively by year. Undated exposure counts from ``first_year``."""
    cohort_year = when(
        col("min_band_m") <= INTERFACE_M, coalesce("first_exposed", lit(first_year))
    )
    cohorts = homes.filter("is_residential").groupBy(cohort_year.alias("since")).count()
    yearly_cohorts = cohorts.withColumn(
        "as_of_year", explode(sequence(lit(first_year), lit(last_year)))
    )
    yearly_counts = yearly_cohorts.select(
        "as_of_year",
        when(col("since") <= col("as_of_year"), col("count")).alias("homes"),
        when(col("since").isNotNull(), col("count")).alias("exposed"),
        "count",
    )
    return sum_with_zero_fill(
        yearly_counts, "as_of_year", range(first_year, last_year + 1)
    ).select(
        "as_of_year",
        "homes",
        percent(col("homes"), col("count"), 1).alias("pct_of_all_homes"),
        percent(col("homes"), col("exposed"), 0).alias("pct_of_exposed"),
    )
