"""Test that the key integrity check keeps data per task bounded as the address inputs grow."""

import re

from pyspark.sql.functions import col, lit

from cinderband.operators.quality import check_key_integrity
from cinderband.sources.inputs import ADDRESS_INPUTS
from cinderband.sources.schemas import SCHEMAS
from tests.plans import get_executed_plan


def make_valid_tables(spark, num_splits):
    df = spark.range(100 * num_splits, numPartitions=num_splits)
    key = col("id").cast("string")
    tables = (
        df.select(*map(key.alias, SCHEMAS[name].names)) for name in ADDRESS_INPUTS
    )
    return [table.withColumn("date_retired", lit("")) for table in tables]


def test_shuffle_partition_count_scales_with_input_size(spark):
    partition_counts = []
    for num_splits in (1, 4):
        violations_df = check_key_integrity(*make_valid_tables(spark, num_splits))
        pre_aggregate_plan = get_executed_plan(violations_df).rpartition("Aggregate")[2]
        partition_counts += map(
            int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", pre_aggregate_plan)
        )
        assert pre_aggregate_plan.count("Range (") == len(ADDRESS_INPUTS)
        assert not violations_df.collect()
    assert partition_counts == [partition_counts[0], 4 * partition_counts[0]]
