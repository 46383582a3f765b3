"""Store a study once, then query it without the raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinderband.config import STUDY_STATE
from cinderband.operators.relational import union_parts
from cinderband.plans import address_quality, history, people, staged
from cinderband.plans.stages import run_study
from cinderband.sources.inputs import Folder, Source
from cinderband.sources.store import TableStore


def standard_answers(spark: SparkSession, study_folder: str) -> DataFrame:
    """Return a stored study's headline, SA4, first exposure and land use totals in long format."""
    source = Source(stored=study_folder)
    regions = people.region_rollup(spark, source).filter(col("region_level") == "sa4")
    results = {
        "headline": staged.exposure_headline(spark, source).select(
            "within_m", "homes", "persons"
        ),
        "sa4": regions.select("region_name", "homes", "persons"),
        "first_exposed": history.first_exposed_by_decade(spark, source).select(
            "decade", "homes"
        ),
        "land_use": address_quality.block_key_coverage(spark, source).drop("pct"),
    }
    return union_parts(
        df.toDF(*("item", "addresses", "persons")[: len(df.columns)])
        .withColumn("item", col("item").cast("string"))
        .select(lit(query_name).alias("question"), "*")
        for query_name, df in results.items()
    )


def ask_stored_study(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    states: Sequence[str] = (STUDY_STATE, "Outer Territory"),
) -> DataFrame:
    """Build or reuse a stored study for each state and return its standard query results.

    Each study stores a full set of tables, but state-independent tables are computed only once.
    """
    source = Source.of(folder)
    root_store = TableStore(spark, output)
    results = []
    run = None
    for state in states:
        study_folder = root_store.path("_".join(state.lower().split()))
        inputs = Source(source.folder, source.paths, state)
        run = run_study(spark, inputs, study_folder, resume=True, sibling=run)
        state_results = standard_answers(spark, study_folder)
        results.append(state_results.select(lit(state).alias("state_name"), "*"))
    return union_parts(results)
