"""Fixtures for the corpus tests."""

import pytest

from cinderband.session import using_settings


@pytest.fixture
def shuffled_joins(spark):
    """Simulate large-table shuffle joins by disabling auto-broadcast and partition coalescing."""
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, shuffle_settings):
        yield
