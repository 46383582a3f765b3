"""Test that results do not depend on data stored only on an executor."""

import pytest

from cinderband.plans import land, people, proximity
from tests.tables import assert_tables_equal


def simulate_executor_loss(spark):
    """Simulate executor loss by unregistering all shuffle output and dropping all cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("join_strategy", ["salted"], indirect=True)
@pytest.mark.parametrize(
    "job", [proximity.nearest_wildfire, people.exposed_settlements, land.fire_complexes]
)
def test_result_can_be_recomputed_after_executor_loss(
    spark, awkward_folder, join_strategy, job
):
    result_df = job(spark, awkward_folder)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_tables_equal(result_df.toArrow(), expected)
