"""Skew-aware joins between rows and their per-group statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from cinderband.storage.scratch import materialize_with_metric

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 1 / 8


@dataclass(frozen=True)
class GroupStats:
    """A materialized table with one row per group and the group's row count in ``members``."""

    table: DataFrame
    keys: list[str]
    members: int

    @classmethod
    def store(cls, stats_df: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize the statistics and sum ``members`` in the same pass."""
        table, total_members = materialize_with_metric(stats_df, F.sum("members"))
        return cls(table, list(keys), total_members)

    def attach(self, df: DataFrame, scatter_by: Sequence[str] = ()) -> DataFrame:
        """Left join the group statistics onto ``df``. Unmatched rows get nulls.

        Statistics for hot keys are broadcast, since there are fewer than
        ``partitions / _HOT_KEY_FRACTION`` of them. In the join for the remaining keys, hot-key rows
        are salted with a hash of the ``scatter_by`` columns (all columns by default).
        """
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = col("members") > _HOT_KEY_FRACTION * self.members / partitions
        stat_cols = [name for name in self.table.columns if name not in self.keys]
        hot_df = self.table.filter(is_hot).select(
            *self.keys, struct(*stat_cols).alias("_hot")
        )
        cold_df = self.table.filter(~is_hot).select(
            *self.keys, struct(*stat_cols).alias("_cold")
        )
        key_hash = F.hash(*self.keys)
        salt = when(isnull("_hot"), key_hash).otherwise(
            F.hash(*(scatter_by or df.columns))
        )
        return (
            df.join(broadcast(hot_df), self.keys, "left")
            .withColumn("_salt", salt)
            .join(cold_df.withColumn("_salt", key_hash), [*self.keys, "_salt"], "left")
            .select(
                *df.columns, *(coalesce("_hot", "_cold")[x].alias(x) for x in stat_cols)
            )
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Join the group statistics onto ``df`` and drop unmatched rows."""
        return self.attach(df).filter(isnotnull("members"))
