"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer
accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from cinderband.errors import SettingError
from cinderband.session import using_settings
from cinderband.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(files.make_temporary_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


@cache
def _run_folder(parent: str) -> str:
    return files.make_temporary_folder(SparkSession.active(), parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with its ``scratch_scope`` or else on application exit."""
    folder = _scope_folder.get() or _run_folder(shared_folder(spark))
    return f"{folder}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the context."""
    with files.temporary_folder(spark, _run_folder(shared_folder(spark))) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as soon as each query finishes."""
    return using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(
    df: DataFrame, path: str | None = None, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to a new path (a scratch path by default) and read it back.

    ``dense`` enables high compression, which saves disk space but takes slightly longer.
    """
    path = path or scratch_path(df.sparkSession, "table")
    df.write.options(**(files.high_compression_options(df) if dense else {})).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only projects and filters a file scan, so needs no materializing."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None, dense: bool = False
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an aggregate (row count by default) in the same pass."""
    observation = Observation()
    metric = count(lit(1)) if metric is None else metric
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), dense=dense
    )
    return materialized_df, observation.get["measure"] or 0
