"""Hierarchical best-fit bin packing of pieces into training sequences.

Pieces are hash-partitioned into groups of bounded size, each packed by best-fit decreasing. Nearly
full bins are finalized. Underfull bins become the items of the next level, which merges several
groups, until one group remains. See Ding et al., "Fewer truncations improve language modeling"
(2024), for why documents are packed whole.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cinderband.errors import SettingError
from cinderband.llm.joins import GroupStats
from cinderband.llm.token_pieces import token_pieces
from cinderband.storage.scratch import materialize, materialize_with_metric

_PLACEMENT_SCHEMA = "bin long, offset long, load long, reopened boolean"

# Bit offsets of the level and group in a bin id. The low bits hold the bin's index in its group.
_LEVEL_BIT, _GROUP_BIT = 56, 24


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``group_items`` is the mean number of items a task packs at a time, ``fan_in`` the number of
    groups merged at the next level, and ``full_share`` the fill ratio at which a bin is finalized.
    """

    capacity: int = 4096
    group_items: int = 32_768
    fan_in: int = 8
    full_share: float = 0.995

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.group_items <= 1 << (_GROUP_BIT - 2):
            raise SettingError("packing needs 2 <= fan_in <= group_items <= 4,194,304")


def pack(pieces_df: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack rows contiguously by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Every row is placed, including duplicates. A null length counts as 0, and a row longer than the
    capacity gets its own sequence. Ties are broken by row hash, so task retries are deterministic.
    The other columns are shuffled with each row and should be narrow.

    Existing columns with the added names are overwritten, and empty input produces empty output.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    length = zeroifnull("length").cast("long").alias("length")
    rows_df = pieces_df.select(struct("*").alias("item"), length)
    items_df, count = materialize_with_metric(
        rows_df.withColumn("row", monotonically_increasing_id())
    )
    num_groups = max(1, math.ceil(count / config.group_items))
    levels = [
        _pack_level(_salted(_with_item_hash(items_df), config), num_groups, 0, config)
    ]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / config.fan_in)
        underfull_df = (
            levels[-1].filter("reopened").selectExpr("bin AS item", "load AS length")
        )
        levels.append(
            _pack_level(_with_item_hash(underfull_df), num_groups, len(levels), config)
        )
    placements_df = levels.pop()
    for level_df in reversed(levels):
        placements_df = _apply_parent_placements(level_df, placements_df)
    return placements_df.select("item.*", col("bin").alias("sequence_id"), "offset")


def packing_plan(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the placement of each ``token_pieces`` row, with a CRC-32 instead of its token ids."""
    pieces_df = token_pieces(docs, config.capacity, tokenizer)
    return pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), config)


def packed_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``token_pieces`` rows into sequences with ``sequence_id``, ``ids``, and the pieces'
    ``doc_ids`` and ``offsets``. Token ids bypass the packing and are joined back afterwards.
    """
    keyed_df = materialize(
        pieces_df.withColumn("key", struct("doc_id", "piece", md5("ids")))
    )
    placements_df = pack(keyed_df.select("key", "length"), config)
    parts = array_sort(collect_list(struct("offset", "key.doc_id", "ids")))
    return (
        placements_df.join(keyed_df.select("key", "ids").dropDuplicates(["key"]), "key")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item to the fullest bin it fits in. Return bin indices, offsets and bin loads."""
    bins, offsets, loads = [], [], []
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    for length in lengths:
        fit_index = bisect_left(free_sizes, length)
        if fit_index == len(free_sizes):
            bin_index = len(loads)
            loads.append(0)
        else:
            bin_index = bins_by_free_size[free_sizes[fit_index]].pop()
            if not bins_by_free_size[free_sizes[fit_index]]:
                del free_sizes[fit_index]
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += length
        free_size = capacity - loads[bin_index]
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_index)
    return bins, offsets, loads


def _with_item_hash(items_df: DataFrame) -> DataFrame:
    return items_df.withColumn("hash", xxhash64(col("item").cast("string")))


def _salted(items_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Salt the hash of rows that are duplicated often enough to skew their group."""
    counts_df = items_df.groupBy("hash").agg(F.count("*").alias("members"))
    is_hot = col("members") > config.group_items // config.fan_in
    hot_keys = GroupStats.store(counts_df.filter(is_hot), ["hash"])
    if not hot_keys.members:
        return items_df
    salted_hash = when(isnull("members"), col("hash")).otherwise(xxhash64("row"))
    return hot_keys.attach(items_df, scatter_by=["row"]).withColumn("hash", salted_hash)


def _pack_level(
    items_df: DataFrame, num_groups: int, level: int, config: PackingConfig
) -> DataFrame:
    """Pack one level. ``reopened`` flags one item in each bin to be repacked at the next level."""

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.take(
            np.lexsort((table["hash"].to_numpy(), -table["length"].to_numpy()))
        )
        bins, offsets, loads = map(
            np.array, best_fit(table["length"].to_pylist(), config.capacity)
        )
        # Best fit leaves at most one bin per group half empty, and two fuller bins cannot merge.
        # So only the emptiest bins are worth repacking, which also bounds the next level's groups.
        emptiest = np.argsort(loads, kind="stable")[
            : config.group_items // config.fan_in
        ]
        underfull = emptiest[loads[emptiest] < config.full_share * config.capacity]
        reopened = np.zeros(len(bins), bool)
        reopened[np.unique(bins, return_index=True)[1][underfull]] = True
        base_bin_id = level << _LEVEL_BIT | table["group"][0].as_py() << _GROUP_BIT
        placement = {"bin": base_bin_id + bins, "offset": offsets, "load": loads[bins]}
        return pa.table({"item": table["item"], **placement, "reopened": reopened})

    keyed_df = items_df.select(
        "item", "length", "hash", pmod("hash", num_groups).alias("group")
    )
    schema = StructType(
        [items_df.schema["item"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    # An explicit partition count prevents AQE from coalescing the groups into one task.
    partitioned_df = keyed_df.repartition(num_groups, "group")
    return materialize(partitioned_df.groupBy("group").applyInArrow(pack_group, schema))


def _apply_parent_placements(level_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Remap each item's bin and offset using its bin's placement in the parent level."""
    mapping_df = parent_df.selectExpr(
        "item AS bin", "bin AS new_bin", "offset AS shift"
    )
    return level_df.join(mapping_df, "bin", "left").select(
        "item",
        coalesce("new_bin", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )
