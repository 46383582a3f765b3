"""Jobs that analyse the historical fire exposure of current homes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from cinderband import config
from cinderband.config import FIRST_YEAR, INTERFACE_M, LAST_YEAR
from cinderband.functions.seasons import season_label, season_of_date
from cinderband.operators import exposure
from cinderband.operators.fires import SEASON, select_hazards
from cinderband.operators.relational import sum_with_zero_fill
from cinderband.operators.spatial_join import spatial_join
from cinderband.plans.study import INTERFACE_BANDS, open_study
from cinderband.sources.inputs import Folder


def _seasons_with_gaps(hits: DataFrame) -> DataFrame:
    """Return each address's distinct seasons, with the ``gap`` in years since the previous one."""
    seasons = hits.filter(isnotnull(SEASON)).select("address_pid", SEASON).distinct()
    previous_season = lag(SEASON).over(
        Window.partitionBy("address_pid").orderBy(SEASON)
    )
    return seasons.withColumn("gap", col(SEASON) - previous_season)


def first_exposed_by_decade(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count current homes by the decade in which land within 100 m of them first burnt."""
    homes = open_study(spark, folder, INTERFACE_BANDS).homes(keep_unexposed=False)
    return exposure.first_exposed_by_decade(homes)


def cumulative_exposure(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the cumulative count of current homes within 100 m of burnt land, by year."""
    return exposure.cumulative_exposure(
        open_study(spark, folder, INTERFACE_BANDS).homes()
    )


def homes_as_of_year(
    spark: SparkSession, folder: Folder, year: int = 2009
) -> DataFrame:
    """Return the homes and farms exposed as of ``year``, with readable season labels."""
    exposed = open_study(spark, folder, INTERFACE_BANDS).exposed_homes
    is_farm = col("mb_category") == config.FARM_CATEGORY
    return exposure.filter_as_of_year(exposed, "first_exposed", year).select(
        "address_pid",
        when(is_farm, "farm address").otherwise("home").alias("kind"),
        "within_m",
        "fires_on_site",
        season_label(col("first_exposed")).alias("first_label"),
        season_label(col("last_burnt_season")).alias("last_label"),
    )


def season_exposure_series(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count homes exposed to wildfire per season: total, first-time and rolling five-season."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    window_size = 5
    cohorts = (
        _seasons_with_gaps(study.hits(study.home_points()))
        .groupBy(SEASON, "gap")
        .count()
    )
    exploded_cohorts = cohorts.withColumn(
        "age", explode(sequence(lit(0), lit(window_size - 1)))
    )
    is_current_season = col("age") == 0
    is_first_exposure = isnull("gap")
    # To avoid double counting, count a home only for its earliest exposure within each window.
    is_earliest_in_window = is_first_exposure | (col("age") + col("gap") >= window_size)
    conditions = {
        "homes": is_current_season,
        "new_homes": is_current_season & is_first_exposure,
        "homes_last_5": is_earliest_in_window,
    }
    counts = exploded_cohorts.select(
        (col(SEASON) + col("age")).alias("season"),
        *(
            when(condition, col("count")).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return sum_with_zero_fill(counts, "season", range(FIRST_YEAR, LAST_YEAR + 1))


def fire_return_intervals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute wildfire return intervals for addresses burnt in more than one season."""
    study = open_study(spark, folder, bands=[0])
    return (
        _seasons_with_gaps(study.hits(study.points()))
        .groupBy("address_pid")
        .agg(
            count("*").cast("int").alias("burn_seasons"),
            F.min(SEASON).alias("first_season"),
            F.max(SEASON).alias("last_season"),
            F.min("gap").alias("shortest_interval"),
            F.max("gap").alias("longest_interval"),
            avg("gap").alias("mean_interval"),
        )
        .filter("burn_seasons > 1")
    )


def prescribed_burn_cover(
    spark: SparkSession, folder: Folder, reach: int = 1000
) -> DataFrame:
    """Summarise the nearby prescribed burns that preceded each exposed home's latest wildfire."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    exposed_homes = (
        study.hits(study.home_points())
        .filter(isnotnull(SEASON))
        .groupBy("address_pid", "x", "y")
        .agg(F.max(SEASON).alias("wildfire_season"))
    )
    burns = select_hazards(study.fires, config.PRESCRIBED_BURN, dated=True)
    years_before = col("wildfire_season") - col(SEASON)
    burn = struct(years_before.alias("years_before"), "fire_id", SEASON)
    return (
        spatial_join(
            exposed_homes,
            burns.select("fire_id", SEASON, "geom"),
            reach,
            keep_misses=True,
        )
        .groupBy("address_pid", "wildfire_season")
        .agg(
            count_if(years_before > 0).alias("earlier_burns"),
            F.min(when(years_before > 0, burn)).alias("last"),
        )
        .select(
            "address_pid",
            "wildfire_season",
            "earlier_burns",
            col("last.fire_id").alias("burn_id"),
            col(f"last.{SEASON}").alias("burn_season"),
            "last.years_before",
        )
    )


def homes_built_on_burnt_land(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count homes added on or near previously burnt land, by address creation season."""
    study = open_study(spark, folder, INTERFACE_BANDS)
    created_season = col("created_season")
    homes = (
        study.tagged_points("date_created")
        .filter("is_residential")
        .withColumn("created_season", season_of_date(col("date_created")))
        .select("address_pid", "x", "y", "created_season")
    )
    exposure_flags = {
        "on_burnt_land": exposure.first_exposure(0) < created_season,
        "beside_burnt_land": exposure.first_exposure(INTERFACE_M) < created_season,
        "reached_later": exposure.last_exposure(INTERFACE_M) > created_season,
    }
    return (
        study.hits(homes, keep_misses=True)
        .groupBy("address_pid", "created_season")
        .agg(*(flag.alias(name) for name, flag in exposure_flags.items()))
        .groupBy("created_season")
        .agg(
            count("*").alias("homes"),
            *(count_if(name).alias(name) for name in exposure_flags),
        )
    )
