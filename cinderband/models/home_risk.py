"""Forecast the probability of a wildfire within 100 m of each home from its fire history.

Point-in-time features are computed at several cutoffs one horizon apart, using only the seasons
leading up to each cutoff. Each recent window is backtested with a model trained on all earlier
windows, and the forecast model is trained on all of them. The cutoff year is also a feature, so
historical trends are extrapolated. Error in a single window can still be large, because one severe
season affects many homes at once; the backtest report quantifies this.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from cinderband.config import DISTANCE_BANDS_M, INTERFACE_M, LAST_YEAR
from cinderband.models.linear import fit_logistic_regression
from cinderband.operators.fires import SEASON
from cinderband.storage.scratch import materialize

_FEATURES = (
    "fires_100m",
    "fires_1km",
    "recent_fires_1km",
    "closeness",
    "farm",
    "decades",
)

# A fixed lookback window keeps features comparable across cutoffs.
_LOOKBACK_YEARS = 40

_NUM_WINDOWS = 7
_NUM_BACKTEST_WINDOWS = 3


def _features_and_outcome_as_of(year: int, horizon: int) -> Column:
    """Aggregate a home's hits into features as of a season's end and the next window's label."""
    season = col(SEASON)
    is_near = col("band_m") <= INTERFACE_M
    in_lookback = season.between(year - _LOOKBACK_YEARS + 1, year)
    closeness = F.round(
        1 - F.min(when(in_lookback, col("distance_m"))) / max(DISTANCE_BANDS_M), 1
    )
    return struct(
        lit(year).alias("year"),
        lit((year - LAST_YEAR) / 10).alias("decades"),
        log1p(count_if(in_lookback & is_near)).alias("fires_100m"),
        log1p(count_if(in_lookback)).alias("fires_1km"),
        log1p(count_if(in_lookback & (season > year - horizon))).alias(
            "recent_fires_1km"
        ),
        coalesce(closeness, lit(0.0)).alias("closeness"),
        col("is_primary_production").cast("double").alias("farm"),
        (count_if(is_near & season.between(year + 1, year + horizon)) > 0).alias(
            "reached"
        ),
    )


def score_homes(
    hits: DataFrame, horizon: int = 10, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return the forecast ``risk`` and recent ``backtests`` (oldest first) for each home or farm.

    Each backtest holds the cutoff ``year``, the ``risk`` and ``base_rate`` as of that year, and the
    observed outcome ``reached``. ``hits`` must have ``address_pid`` and ``is_primary_production``
    columns and must include homes with no matching fire.
    """
    years = range(as_of_year - _NUM_WINDOWS * horizon, as_of_year + 1, horizon)
    homes = materialize(
        hits.groupBy("address_pid", "is_primary_production").agg(
            *(
                _features_and_outcome_as_of(year, horizon).alias(f"at_{year}")
                for year in years
            )
        )
    )
    # Nearby homes share a fire history, so train on the few distinct examples, weighted by count.
    examples = homes.select(
        explode(array(*(f"at_{year}" for year in years[:-1]))).alias("case")
    )
    weighted_examples = materialize(examples.groupBy("case").count())
    *backtests, forecast = (
        _predict_next_window(weighted_examples, year)
        for year in years[-_NUM_BACKTEST_WINDOWS - 1 :]
    )
    return homes.select(
        "address_pid",
        col("is_primary_production").alias("is_farm"),
        forecast["risk"].alias("risk"),
        array(*backtests).alias("backtests"),
    )


def _predict_next_window(examples: DataFrame, year: int) -> Column:
    """Train on the windows completed by ``year`` and predict the following window."""
    snapshot_col = f"at_{year}"
    weight = col("count")
    train = examples.filter(col("case.year") < year).withColumnRenamed(
        "case", snapshot_col
    )
    risk = fit_logistic_regression(
        train,
        [f"{snapshot_col}.{x}" for x in _FEATURES],
        f"{snapshot_col}.reached",
        weight,
    )
    label = col(f"{snapshot_col}.reached")
    base_rate = train.agg(F.sum(label.cast("int") * weight) / F.sum(weight)).first()[0]
    return struct(
        lit(year).alias("year"),
        risk.alias("risk"),
        lit(base_rate).cast("double").alias("base_rate"),
        label.alias("reached"),
    )


def backtest_report(scores: DataFrame) -> DataFrame:
    """Report calibration and Brier score against the base rate, plus AUC, per backtest window.

    Random guessing gives an AUC of 0.5. Homes are pre-aggregated by risk rounded to four decimals,
    which bounds the partition size of the ranking window function.
    """
    backtests = scores.select(inline("backtests")).withColumn(
        "risk", F.round("risk", 4)
    )
    risk_buckets = backtests.groupBy("year", "base_rate", "risk").agg(
        count_if("reached").alias("hit"), count_if(~col("reached")).alias("spared")
    )
    positives = col("hit").cast("double")
    negatives = col("spared")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("year").orderBy("risk"))
        - negatives / 2
    )
    home_count = F.sum(col("hit") + negatives)

    def brier_score(probability_col: str) -> Column:
        return (
            F.sum(
                positives * F.pow(1 - col(probability_col), 2)
                + negatives * F.pow(probability_col, 2)
            )
            / home_count
        )

    return (
        risk_buckets.withColumn("outranked", negatives_below)
        .groupBy("year", "base_rate")
        .agg(
            home_count.alias("homes"),
            (F.sum(positives) / home_count).alias("share_reached"),
            (F.sum((positives + negatives) * col("risk")) / home_count).alias(
                "mean_risk"
            ),
            brier_score("risk").alias("brier"),
            brier_score("base_rate").alias("base_brier"),
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
        )
        .sort("year")
    )
