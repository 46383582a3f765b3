"""Near-duplicate clustering by MinHash LSH, sequential Bayesian pruning and exact verification.

1. All documents with the same shingle set are collapsed into one node.
2. Nodes that share a band are candidates. Buckets with the same minimum node hash are merged into
   one candidate group, so that a cluster of near duplicates is not compared again in every band.
3. In each candidate group, signatures are compared batch by batch, and a pair is pruned as soon as
   its posterior probability of meeting the threshold is negligible. The remaining candidates are
   verified on their full shingle sets. Pairs exist only inside a task, which returns a spanning
   forest of the edges.
4. A candidate group too large for one task is split into random chunks, which connects a true
   cluster of near duplicates at linear cost. Nodes outside its largest component are then compared
   with every chunk, unless they have too many unique shingles to match. No candidate is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cinderband.llm.arrays import list_array, find_runs
from cinderband.llm.joins import GroupStats
from cinderband.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashConfig,
    MinHashSketcher,
    label_components,
    find_verified_pairs,
    find_candidate_pairs,
)
from cinderband.llm.text import read_text, sanitized_text
from cinderband.operators.components import connected_components
from cinderband.operators.relational import with_fields
from cinderband.storage.scratch import (
    eager_shuffle_cleanup,
    materialize,
    materialize_with_metric,
)

# When sizing chunks, this many shingles count as one additional document.
_SHINGLES_PER_LOAD_UNIT = 2048


def near_duplicate_classes(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), chunk_documents: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is
    marked ``kept``. Texts are split on ASCII whitespace, and only A to Z are lowercased. A text
    shorter than the shingle size has one shingle; a null or blank text has no shingles or edges.

    Duplicate rows get the same result, and rows with the same id but different texts are evaluated
    separately. A row with a null id has no edges or component, and is kept. ``chunk_documents``
    bounds the work per task and does not affect the result.

    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    classes_df = _classes(docs, config, chunk_documents)
    return classes_df.select("node.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), chunk_documents: int = 512
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_classes``, deduplicated by id and text."""
    dropped_df = materialize(
        _classes(docs, config, chunk_documents).filter("NOT kept").select("node")
    )
    deduped_df = docs.select(_node_key(), struct("*").alias("row")).dropDuplicates(
        ["node"]
    )
    return deduped_df.join(dropped_df, "node", "left_anti").select("row.*")


def _node_key() -> Column:
    return struct("doc_id", F.hash("text").alias("hash")).alias("node")


def _classes(docs: DataFrame, config: MinHashConfig, chunk_documents: int) -> DataFrame:
    with eager_shuffle_cleanup(docs.sparkSession):
        sketch = read_text(lambda: MinHashSketcher(config), SKETCH_SCHEMA)
        sketch_df = materialize(
            with_fields(docs.select(_node_key(), "text"), sketch).drop("text")
        )
        nodes_df = materialize(
            sketch_df.filter("n_shingles > 0 AND node.doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "bands", "signature")
            .agg(F.min("node").alias("node"), count("*").alias("members"))
        )
        texts_df = docs.select(_node_key(), sanitized_text().alias("text"))
        labels_df = _LinkSearch.among(
            nodes_df, texts_df, config, chunk_documents
        ).components()
        min_ids = _min_ids_by_component(nodes_df, labels_df)
    component = when(isnotnull("node.doc_id"), coalesce("least_id", "node.doc_id"))
    return min_ids.attach(sketch_df.select("node", "n_shingles", "digest")).withColumns(
        {"component_id": component, "kept": component.eqNullSafe(col("node.doc_id"))}
    )


def _min_ids_by_component(nodes_df: DataFrame, labels_df: DataFrame) -> GroupStats:
    """Map each shingle set to its component's minimum id, excluding single-document components."""
    aggs = F.min("node.doc_id").alias("least_id"), count("*").alias("members")
    stats = GroupStats.store(labels_df.groupBy("component").agg(*aggs), ["component"])
    joined_df = nodes_df.join(
        stats.attach(labels_df).select("node", "least_id"), "node", "left"
    )
    min_id = coalesce("least_id", "node.doc_id").alias("least_id")
    duplicates_df = joined_df.filter("members > 1 OR least_id IS NOT NULL")
    return GroupStats.store(
        duplicates_df.select("digest", "members", min_id), ["digest"]
    )


@dataclass(frozen=True)
class _LinkSearch:
    """Finds near-duplicate edges among nodes that share an LSH band.

    ``neighbours`` holds the candidate group key ``pivot``, the ``node``, and its ``load`` as a
    fraction of a chunk. ``details`` holds each node's ``n_shingles``, ``signature`` and ``text``.
    """

    neighbours: DataFrame
    details: DataFrame
    rule: MinHashConfig

    @classmethod
    def among(
        cls,
        nodes_df: DataFrame,
        texts_df: DataFrame,
        config: MinHashConfig,
        chunk_documents: int,
    ) -> Self:
        bands_df = nodes_df.select(
            "node", "n_shingles", explode("bands").alias("bucket")
        )
        aggs = F.min(xxhash64("node")).alias("pivot"), count("*").alias("members")
        buckets_df = bands_df.groupBy("bucket").agg(*aggs).filter("members > 1")
        candidates_df = GroupStats.store(buckets_df, ["bucket"]).matching(bands_df)
        load = (1 + col("n_shingles") / _SHINGLES_PER_LOAD_UNIT) / chunk_documents
        load = least(load, lit(1.0)).alias("load")
        neighbours_df = materialize(
            candidates_df.select("pivot", "node", load).distinct()
        )
        sketch_df = nodes_df.select("node", "n_shingles", "signature").join(
            neighbours_df, "node", "semi"
        )
        details_df = texts_df.join(
            sketch_df.hint("shuffle_hash"), "node"
        ).dropDuplicates(["node"])
        return cls(neighbours_df, materialize(details_df), config)

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every node with at least one edge."""
        aggs = ceil(F.sum("load")).alias("chunks"), count("*").alias("members")
        sizes_df = self.neighbours.groupBy("pivot").agg(*aggs)
        oversized = GroupStats.store(sizes_df.filter("chunks > 1"), ["pivot"])
        chunk = _chunk_id(coalesce("chunks", lit(1)))
        labels_df = connected_components(
            self._links(oversized.attach(self.neighbours), chunk)
        )
        if not oversized.members:
            return labels_df
        oversized_df = materialize(
            oversized.matching(self.neighbours).select(self.neighbours.columns)
        )
        tiles_df = _assign_comparison_tiles(
            self._without_loners(oversized_df), labels_df
        )
        extra_edges_df, edge_count = materialize_with_metric(
            self._links(tiles_df, col("tile"))
        )
        return (
            connected_components(extra_edges_df.union(labels_df))
            if edge_count
            else labels_df
        )

    def _without_loners(self, oversized_df: DataFrame) -> DataFrame:
        """Filter out nodes with too many unique shingles to meet the similarity threshold.

        This avoids pairwise comparison of documents that only quote the same passage.
        """
        config = self.rule
        shingles = explode(
            read_text(lambda: MinHashSketcher(config).shingles, "array<long>")
        )
        node_aggs = (
            F.min(name).alias(name) for name in ("doc_id", "hash", "n_shingles")
        )
        isolated_df = (
            self.details.join(oversized_df, "node", "semi")
            .select("node.*", "n_shingles", shingles.alias("shingle"))
            .groupBy("shingle")
            .agg(*node_aggs, count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy(struct("doc_id", "hash").alias("node"), "n_shingles")
            .count()
            .filter(100 * col("count") > (100 - config.percent) * col("n_shingles"))
        )
        return oversized_df.join(isolated_df, "node", "left_anti")

    def _links(self, neighbours_df: DataFrame, subgroup: Column) -> DataFrame:
        """Return spanning forest edges ``a``-``b`` for each subgroup of a candidate group."""
        node_type = neighbours_df.schema["node"].dataType.simpleString()
        groups_df = neighbours_df.select(
            xxhash64("pivot", subgroup).alias("group"), "node"
        )
        pruned_df = (
            groups_df.join(self.details.select("node", "signature"), "node")
            .groupBy("group")
            .applyInArrow(_make_pruner(self.rule), f"nodes array<{node_type}>")
            .select(sort_array("nodes").alias("nodes"))
            .distinct()
        )
        return (
            pruned_df.select(
                xxhash64("nodes").alias("group"), explode("nodes").alias("node")
            )
            .join(self.details.select("node", col("text").cast("binary")), "node")
            .groupBy("group")
            .applyInArrow(_make_verifier(self.rule), f"a {node_type}, b {node_type}")
        )


def _chunk_id(num_chunks: Column | str) -> Column:
    return pmod(xxhash64("pivot", "node"), num_chunks)


def _assign_comparison_tiles(
    oversized_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Assign nodes to tiles (pairs of chunks) for comparison.

    Each node outside its group's largest component shares a tile with every other node in the
    group.
    """
    nodes_df = oversized_df.join(labels_df, "node", "left")
    nodes_df = materialize(
        nodes_df.withColumn("component", coalesce("component", "node"))
    )
    components_df = nodes_df.groupBy("pivot", "component").agg(
        F.sum("load").alias("load"), count("*").alias("members")
    )
    plans_df = components_df.groupBy("pivot").agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("stray_chunks"),
        ceil(F.max("load")).alias("main_chunks"),
        F.sum("members").alias("members"),
    )
    pending_df = GroupStats.store(
        plans_df.filter("stray_chunks > 0"), ["pivot"]
    ).matching(nodes_df)
    is_residual = col("component") != col("main")
    residual_chunks = col("stray_chunks")
    chunk = when(is_residual, _chunk_id(residual_chunks)).otherwise(
        residual_chunks + _chunk_id("main_chunks")
    )
    num_tiles = when(is_residual, residual_chunks + col("main_chunks")).otherwise(
        residual_chunks
    )
    other_chunks = sequence(lit(0), num_tiles - 1)
    pairs_df = pending_df.select(
        "pivot", "node", chunk.alias("own"), explode(other_chunks).alias("other")
    )
    return pairs_df.withColumn(
        "tile", struct(least("own", "other"), greatest("own", "other"))
    )


def _make_pruner(config: MinHashConfig) -> Callable[[pa.Table], pa.Table]:
    min_matches = config.fewest_matches()

    def prune(group: pa.Table) -> pa.Table:
        """Return the connected components of the pairs that remain after pruning."""
        pairs = find_candidate_pairs(group["signature"].to_pylist(), min_matches)
        roots = label_components(len(group), pairs)
        order = np.argsort(roots)
        _, sizes = find_runs(roots[order])
        clusters = list_array(sizes, group["node"].combine_chunks().take(order))
        return pa.table({"nodes": clusters.filter(sizes > 1)})

    return prune


def _make_verifier(config: MinHashConfig) -> Callable[[pa.Table], pa.Table]:
    def verify(group: pa.Table) -> pa.Table:
        """Return edges from each verified component's minimum node to its other nodes."""
        group = group.sort_by("node")
        roots = label_components(
            len(group), find_verified_pairs(group["text"].to_pylist(), config)
        )
        linked = np.flatnonzero(roots != np.arange(len(group)))
        return pa.table(
            {"a": group["node"].take(roots[linked]), "b": group["node"].take(linked)}
        )

    return verify
