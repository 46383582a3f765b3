"""Test that AQE splits skewed joins, as at full scale, when one key has a third of the rows."""

import pytest
from pyspark.sql.functions import col, lit

from cinderband.operators import addresses, quality
from cinderband.operators.components import with_component
from cinderband.operators.relational import dictionary_encode
from cinderband.session import using_settings
from cinderband.sources.inputs import ADDRESS_INPUTS
from cinderband.sources.schemas import SCHEMAS

ROW_COUNT = 90_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with using_settings(spark, skew_join_conf):
        yield


@pytest.fixture
def skewed(spark):
    df = spark.range(ROW_COUNT, numPartitions=8)
    return df.selectExpr(
        "sha1(string(id)) AS name", "string(if(id % 3 = 0, 0, id % 999)) AS key"
    )


@pytest.fixture
def address_files(spark, skewed):
    def make_table(name, df):
        mapping = {
            x: "key" if x.startswith("mb_2021") else "name" for x in SCHEMAS[name].names
        }
        projected_df = df.select(
            *(col(source).alias(target) for target, source in mapping.items())
        )
        return projected_df.withColumn("date_retired", lit(""))

    blocks_df = spark.range(999).selectExpr("string(id) AS name", "string(id) AS key")
    return [
        make_table(name, blocks_df if name == "block_register" else skewed)
        for name in ADDRESS_INPUTS
    ]


def assert_skew_join_applied(df, expected_count):
    assert df.toArrow().num_rows == expected_count
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_assemble_addresses_uses_skew_join(address_files):
    assert_skew_join_applied(addresses.assemble_addresses(*address_files), ROW_COUNT)


def test_key_integrity_check_uses_skew_join(address_files):
    assert_skew_join_applied(quality.check_key_integrity(*address_files), 0)


def test_dictionary_encode_uses_skew_join(skewed):
    assert_skew_join_applied(dictionary_encode(skewed, "key", "code")[0], ROW_COUNT)


def test_component_labelling_uses_skew_join(spark, skewed):
    edges_df = spark.range(1, 999).selectExpr("'0' AS a", "string(id) AS b")
    assert_skew_join_applied(with_component(skewed, col("key"), edges_df), ROW_COUNT)
