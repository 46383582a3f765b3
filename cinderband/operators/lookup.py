"""An equi-join that handles key skew by broadcasting the lookup table or salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from cinderband.storage.scratch import (
    is_plain_scan,
    materialize,
    materialize_with_metric,
)

BROADCAST_SETTING = "spark.cinderband.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

SALT_COLUMN = "_salt"

_HASH_ENTRY_BYTES = 48

# Target size of a salt bucket, as a fraction of an average shuffle partition. Buckets are
# hash-partitioned, so they must be small to distribute evenly.
_HOT_KEY_FRACTION = 1 / 16


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with a size estimate, reusable across joins to larger tables.

    The table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled,
    and hot keys are salted in proportion to the number of row pairs they produce.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize ``df`` and estimate its in-memory size in the same pass."""
        field_sizes = (
            _estimate_value_bytes(col(x.name), x.dataType) for x in df.schema
        )
        total_size = F.sum(sum(field_sizes, lit(_HASH_ENTRY_BYTES)))
        table, size_bytes = materialize_with_metric(df, total_size, dense=True)
        return cls(table, keys, size_bytes)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast, avoiding a shuffle of the probe side."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(limit)

    def join(
        self,
        probe: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        keep_salt: bool = False,
    ) -> DataFrame:
        """Inner- or left-join ``probe`` to this table on the join keys and optional ``where``.

        ``keep_salt`` includes ``SALT_COLUMN`` in the output. After a shuffle join, rows are already
        partitioned by the join keys and salt, so groupings that include them need no extra shuffle.
        """
        if self.is_broadcast:
            joined = _join(probe, broadcast(self.table), self.keys, how, where)
            return joined.withColumn(SALT_COLUMN, lit(0)) if keep_salt else joined
        joined = _join(*self._salted(probe), [*self.keys, SALT_COLUMN], how, where)
        return joined if keep_salt else joined.drop(SALT_COLUMN)

    def _hot_keys(self, probe: DataFrame) -> DataFrame:
        """Return the skewed keys and the number of salt buckets (``_salts``) each one needs.

        There are fewer than partitions / _HOT_KEY_FRACTION hot keys, so they are safe to broadcast.
        """
        tagged = probe.select(*self.keys, lit(True).alias("_probe")).union(
            self.table.select(*self.keys, lit(False))
        )
        n_probe = count_if("_probe")
        n_lookup = count_if(~col("_probe"))
        per_key = tagged.groupBy(*self.keys).agg(
            (n_probe * (n_lookup + 1.0)).alias("_work")
        )
        per_key, total = materialize_with_metric(
            per_key.filter(col("_work") > 0), F.sum("_work")
        )
        n_partitions = int(probe.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = ceil(
            col("_work") / max(1.0, _HOT_KEY_FRACTION * total / n_partitions)
        )
        return per_key.select(*self.keys, n_salts.alias("_salts")).filter("_salts > 1")

    def _salted(self, probe: DataFrame) -> tuple[DataFrame, DataFrame]:
        probe = probe if is_plain_scan(probe) else materialize(probe, dense=True)
        hot_keys = self._hot_keys(probe)
        n_salts = coalesce("_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(broadcast(hot_keys), list(self.keys), "left")
            return joined.select(*df.columns, salt.alias(SALT_COLUMN))

        # Null keys never match, so salt them with the full row hash to spread them over all tasks.
        row_hash = xxhash64(*probe.columns)
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)
        return (
            add_salt(
                probe, when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
            ),
            add_salt(self.table, explode(sequence(lit(0), n_salts - 1))),
        )


def _join(
    probe: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return probe.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte word plus any variable-length data."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_value_bytes(value[x.name], x.dataType) for x in data_type),
            lit(16),
        )
    if isinstance(data_type, BinaryType | StringType):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(data_type, AtomicType):
        return lit(8)
    # An element of an array or map takes at least two characters of JSON.
    return 8 + 8 * zeroifnull(octet_length(to_json(value)))
