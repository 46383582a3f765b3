"""Estimate the exposed population from counts of exposed homes.

Population is assumed to be distributed evenly across a zone's homes rather than its area. Exposure
in a mostly bushland zone with all its houses along one road therefore depends on where they are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cinderband.config import (
    AGES,
    AGES_65_PLUS,
    AGES_UNDER_15,
    DISTANCE_BANDS_M,
    INTERFACE_M,
)
from cinderband.functions.values import percent, sum_if, sum_columns
from cinderband.operators.census import attach_hierarchy
from cinderband.operators.fires import SEASON
from cinderband.operators.relational import (
    top_rows,
    with_exclusive_prefix_sum,
    union_parts,
)
from cinderband.storage.scratch import materialize

REGION_LEVELS = ("sa2", "sa3", "sa4", "gccsa")

# Maps each distance band to its exposed-homes column in the zone layer.
BAND_COLUMNS = {
    0: "homes_in_footprint",
    100: "homes_100m",
    500: "homes_500m",
    1000: "homes_1km",
}


def exposed_persons(age_groups: Sequence[str]) -> Column:
    """Sum a zone's exposed persons across ``age_groups``; null if any group's count is null."""
    return sum_columns(f"{age}_exposed" for age in age_groups)


def filter_by_band(zones: DataFrame, band: int = INTERFACE_M) -> DataFrame:
    """Filter to a single distance band, leaving one row per zone."""
    return zones.filter(col("band_m") == band)


def compute_zone_shares(
    homes: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Count total and exposed homes and farms per zone and band. ``share_exposed`` ignores farms.

    ``weight`` is the number of addresses each row represents. Addresses are aggregated before the
    bands are exploded into rows, so only zone totals are shuffled.
    """
    is_home = col("is_residential")
    is_farm = col("is_primary_production")

    def aggregate_band(band: int) -> Column:
        within_band = col("min_band_m") <= band
        return struct(
            lit(band).alias("band_m"),
            sum_if(is_home, weight).alias("homes"),
            sum_if(is_home & within_band, weight).alias("homes_exposed"),
            sum_if(is_farm, weight).alias("farm_addresses"),
            sum_if(is_farm & within_band, weight).alias("farm_addresses_exposed"),
        )

    zones = homes.groupBy(*by, "sa1_code").agg(
        array(*map(aggregate_band, bands)).alias("rows")
    )
    share = coalesce(try_divide("homes_exposed", "homes"), lit(0.0))
    return zones.select(*by, "sa1_code", inline("rows")).withColumn(
        "share_exposed", share
    )


def apportion_census(shares: DataFrame, census: DataFrame) -> DataFrame:
    """Scale census counts by ``share_exposed``, rounding per zone. Drop zones with no census row."""
    exposed_counts = (
        F.round(col(name) * col("share_exposed")).cast("long").alias(f"{name}_exposed")
        for name in ("persons", *AGES)
    )
    return shares.join(census, "sa1_code").select(
        *shares.columns,
        "persons",
        *exposed_counts,
        "median_age",
        "median_hh_income_weekly",
    )


def compute_headline_totals(zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum exposed homes, farms and people per distance band."""
    return zones.groupBy(*by, col("band_m").alias("within_m")).agg(
        F.sum("homes_exposed").alias("homes"),
        F.sum("farm_addresses_exposed").alias("farm_addresses"),
        F.sum("persons_exposed").alias("persons"),
        F.sum(exposed_persons(AGES_65_PLUS)).alias("persons_65_plus"),
        F.sum(exposed_persons(AGES_UNDER_15)).alias("persons_under_15"),
        count_if(col("homes_exposed") > 0).alias("sa1s_touched"),
    )


def age_profile(
    zones: DataFrame, census: DataFrame, band: int = INTERFACE_M
) -> DataFrame:
    """Compute each age group's percentage of the exposed population and the total population."""
    count_cols = ("persons", *AGES)
    exposed = filter_by_band(zones, band).select(
        *(f"{name}_exposed" for name in count_cols)
    )
    combined = union_parts([exposed, census.select(*count_cols)])
    age_structs = (
        struct(
            lit(age).alias("band"),
            F.sum(f"{age}_exposed").alias("exposed"),
            F.sum(age).alias("everyone"),
        )
        for age in AGES
    )
    totals = combined.agg(
        array(*age_structs).alias("rows"),
        F.sum("persons_exposed").alias("all_exposed"),
        F.sum("persons").alias("all_persons"),
    )
    return totals.select("all_exposed", "all_persons", inline("rows")).select(
        "band",
        percent(col("exposed"), col("all_exposed"), 1).alias("pct_exposed"),
        percent(col("everyone"), col("all_persons"), 1).alias("pct_nsw"),
    )


def region_rollup(
    zones: DataFrame,
    blocks: DataFrame,
    levels: Sequence[str] = REGION_LEVELS,
    band: int = INTERFACE_M,
) -> DataFrame:
    """Aggregate zone counts, exposed homes and exposed people by region level and name."""
    names = create_map(
        *(x for level in levels for x in (lit(level), col(f"{level}_name")))
    )
    region_cols = ("region_level", "region_name")
    zone_regions = blocks.select("sa1_code", explode(names).alias(*region_cols))
    return (
        attach_hierarchy(filter_by_band(zones, band), zone_regions, region_cols)
        .groupBy(*region_cols)
        .agg(
            count("*").alias("zones"),
            F.sum("homes_exposed").alias("homes"),
            F.sum("persons_exposed").alias("persons"),
        )
    )


def top_regions(
    zones: DataFrame, blocks: DataFrame, k: int = 15, band: int = INTERFACE_M
) -> DataFrame:
    """Return the top ``k`` SA2 regions by exposed population, breaking ties by name."""
    name_cols = ("sa2_name", "sa4_name")
    regions = (
        attach_hierarchy(filter_by_band(zones, band), blocks, name_cols)
        .groupBy(*name_cols)
        .agg(
            F.sum("homes_exposed").alias("homes"),
            F.sum("persons_exposed").alias("persons"),
            percent(F.sum("homes_exposed"), F.sum("homes"), 1).alias("pct_of_homes"),
        )
    )
    return top_rows(
        regions, [desc_nulls_last("persons"), *map(asc_nulls_last, name_cols)], k
    )


def pivot_bands(zones: DataFrame) -> DataFrame:
    """Pivot to one row per zone, with exposed homes per band and the share and people at 100 m."""

    def pivot(band: int, value: Column) -> Column:
        return F.max(when(col("band_m") == band, value))

    zone_cols = ("homes", "persons", "median_age", "median_hh_income_weekly")
    return zones.groupBy("sa1_code", *zone_cols).agg(
        *(
            pivot(band, col("homes_exposed")).alias(name)
            for band, name in BAND_COLUMNS.items()
        ),
        pivot(INTERFACE_M, col("share_exposed")).alias("share_100m"),
        pivot(INTERFACE_M, col("persons_exposed")).alias("persons_100m"),
        pivot(INTERFACE_M, exposed_persons(AGES_65_PLUS)).alias("persons_65plus_100m"),
    )


def build_boundary_layer(boundaries: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join exposure metrics onto zone boundaries; unmatched zones get nulls."""
    layer = boundaries.join(pivot_bands(zones), "sa1_code", "left")
    return layer.select(*(name for name in layer.columns if name != "geom"), "geom")


def exposure_by_income_quintile(zones: DataFrame, band: int = INTERFACE_M) -> DataFrame:
    """Aggregate exposure by population-weighted zone income quintile. Ties share a quintile."""
    income_col = "median_hh_income_weekly"
    sums = [
        F.sum(x).alias(x)
        for x in ("homes", "homes_exposed", "persons", "persons_exposed")
    ]
    inhabited = filter_by_band(zones, band).filter(
        (col("persons") > 0) & (col(income_col) > 0)
    )
    incomes = materialize(
        inhabited.groupBy(income_col).agg(count("*").alias("zones"), *sums)
    )
    ranked = with_exclusive_prefix_sum(
        incomes, [col(income_col)], col("persons"), "poorer"
    )
    total_persons = incomes.agg(F.sum("persons")).scalar()
    quintile = 1 + call_function("div", 5 * col("poorer"), total_persons).cast("int")
    return (
        ranked.withColumn("quintile", quintile)
        .groupBy("quintile")
        .agg(
            F.sum("zones").alias("zones"),
            F.min(income_col).alias("min_income"),
            F.max(income_col).alias("max_income"),
            *sums,
        )
        .withColumn("share_of_persons", col("persons_exposed") / col("persons"))
    )


def top_zones_by_exposed_seniors(
    zones: DataFrame, blocks: DataFrame, k: int = 5, band: int = INTERFACE_M
) -> DataFrame:
    """Return the top ``k`` zones in each SA4 region by exposed population aged 65 and over."""
    seniors = filter_by_band(zones, band).withColumn(
        "persons_65_plus", exposed_persons(AGES_65_PLUS)
    )
    rank_window = Window.partitionBy("sa4_name").orderBy(
        desc("persons_65_plus"), "sa1_code"
    )
    return (
        attach_hierarchy(seniors.filter("persons_65_plus > 0"), blocks, ["sa4_name"])
        .select(
            "sa4_name",
            row_number().over(rank_window).alias("position"),
            "sa1_code",
            "persons_65_plus",
            "homes_exposed",
            "persons_exposed",
            "median_age",
        )
        .filter(col("position") <= k)
    )


def persons_per_home(homes: DataFrame, census: DataFrame) -> DataFrame:
    """Divide each zone's census population by its home count, without rounding."""
    counts = (
        homes.filter("is_residential")
        .groupBy("sa1_code")
        .count()
        .join(census, "sa1_code")
    )
    return counts.select(
        "sa1_code", (col("persons") / col("count")).alias("persons_per_home")
    )


def compute_fire_impact(
    fires: DataFrame, exposures: DataFrame, occupancy: DataFrame
) -> DataFrame:
    """Compute the homes, farms and people exposed to each fire; zero for fires with no exposure."""
    is_home = col("is_residential")
    in_interface = col("band_m") <= INTERFACE_M
    conditions = {
        "homes_inside": is_home & (col("band_m") == 0),
        "homes_100m": is_home & in_interface,
        "homes_1km": is_home & (col("band_m") <= 1000),
        "farms_100m": ~is_home & in_interface,
    }
    per_zone = (
        exposures.groupBy("fire_id", "sa1_code")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .join(occupancy, "sa1_code", "left")
        .withColumn("persons_100m", col("homes_100m") * col("persons_per_home"))
    )
    single_fire_homes = (
        exposures.filter(is_home & in_interface)
        .groupBy("address_pid")
        .agg(F.min("fire_id").alias("fire_id"), count("*").alias("sole_homes_100m"))
        .filter("sole_homes_100m = 1")
    )
    sums = (
        zeroifnull(F.sum(x)).alias(x)
        for x in (*conditions, "sole_homes_100m", "persons_100m")
    )
    combined = union_parts(
        [fires.select("fire_id", SEASON), per_zone, single_fire_homes]
    )
    return combined.groupBy("fire_id").agg(F.max(SEASON).alias(SEASON), *sums)
