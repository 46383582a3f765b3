"""Shared test fixtures: a local SparkSession and sample data folders."""

import os

import numpy as np
import pytest

from cinderband.operators.lookup import BROADCAST_SETTING
from cinderband.session import build_session, using_settings
from tests.world import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def rng():
    return np.random.default_rng(2026)


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, spark):
    """Run a test once with broadcast joins and once with the salted joins used for large tables."""
    no_broadcast = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, no_broadcast if request.param == "salted" else {}):
        yield request.param
