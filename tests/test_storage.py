"""Tests for keyed tables, scratch storage and global ordering without a single-partition sort."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from cinderband.errors import SettingError
from cinderband.operators.relational import dictionary_encode, with_exclusive_prefix_sum
from cinderband.session import using_settings
from cinderband.sources.geoparquet import write_table
from cinderband.sources.keyed_table import KeyedTable
from cinderband.storage import files, scratch


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("key long, value string"), ["key"]
    )


def rows(table, values):
    return table.spark.createDataFrame(list(values.items()), table.schema)


def test_merges_apply_in_order_across_snapshots(table, rng):
    assert (table.version(), table.read().count()) == (-1, 0)
    history = [{}]
    for step in range(7):
        keys = rng.permutation(8).tolist()
        upserts, deletes = (
            dict.fromkeys(keys[:3], str(step) if step % 3 else None),
            keys[3:5],
        )
        table.merge(rows(table, upserts), rows(table, dict.fromkeys(deletes)))
        history.append(
            {k: v for k, v in (history[-1] | upserts).items() if k not in deletes}
        )
        if step % 3 == 2:
            table.compact()
    actual = [sorted(map(tuple, table.read(version).collect())) for version in range(7)]
    assert actual == [sorted(state.items()) for state in history[1:]]
    assert len(list(Path(table.folder).glob("*snapshot"))) == 2


def test_repeated_appends_write_each_row_once_and_read_without_shuffle(table):
    for key in range(40):
        table.append(
            table.spark.range(key, key + 1, 1, 1).selectExpr(
                "id AS key", "'v' AS value"
            )
        )
    part_files = Path(table.folder).glob("*/part-*")
    assert sum(pq.read_metadata(file).num_rows for file in part_files) == 40
    df = table.read()
    assert sorted(row.key for row in df.collect()) == list(range(40))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_deleted_key_can_be_reinserted(table):
    table.append(rows(table, {1: "first", 2: "first"}))
    table.merge(rows(table, {}), rows(table, {1: None}))
    table.append(rows(table, {1: "again"}))
    assert sorted(map(tuple, table.read().collect())) == [(1, "again"), (2, "first")]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_files = scratch.materialize(outer_df).inputFiles()
    assert (
        outer_df.count() == 3
        and inner_files
        and not any(files.exists(spark, file) for file in inner_files)
    )


def test_failed_merge_leaves_table_unchanged_and_retry_overwrites_version(table):
    table.replace(rows(table, {1: "old", 2: "old"}))
    failing_expr = when(col("key") == 2, raise_error("stopped")).otherwise("new")
    with pytest.raises(Exception, match="stopped"):
        table.merge(table.read().withColumn("value", failing_expr))
    assert dict(table.read().collect()) == {1: "old", 2: "old"}
    table.merge(rows(table, {3: "first attempt"}), version=1)
    table.merge(rows(table, {2: "new"}), version=1)
    assert dict(table.read().collect()) == {1: "old", 2: "new"}


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    df, count = scratch.materialize_with_metric(spark.range(5))
    assert count == 5 and all(
        scratch.shared_folder(spark) in file for file in df.inputFiles()
    )
    assert scratch.materialize_with_metric(spark.range(5).filter("false"))[1] == 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_prefix_sum_accumulates_across_range_partitions(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_exclusive_prefix_sum(
            spark.range(500).repartition(3), [col("id")], col("id"), "sum"
        )
        assert dict(totals.collect()) == {n: n * (n - 1) // 2 for n in range(500)}


def test_dictionary_encode_orders_by_code_point_with_nulls_last(spark):
    names = spark.createDataFrame(
        [("é",), (None,), ("a",), ("Z",), ("a",)], "name string"
    )
    encoded, dictionary = dictionary_encode(names, "name", "code")
    assert (
        dict(dictionary.collect())
        == dict(encoded.collect())
        == {"Z": 0, "a": 1, "é": 2, None: 3}
    )
    assert encoded.count() == 5


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(SettingError, match="refusing"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
