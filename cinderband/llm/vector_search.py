"""Exact top-k inner-product search using norm ordering and Cauchy-Schwarz bounds in the SVD basis.

Items are scanned in descending norm order, and a query terminates early once no remaining item can
reach its k-th score. Vectors are rotated so that the leading components carry most of the energy.
The partial inner product over those components, plus the product of the residual norms, is an upper
bound on each score. Only pairs whose bound meets the threshold are scored, using the original
components. See Li et al., "FEXIPRO" (2017).

The largest-norm items provide an initial score threshold for each query. Queries and items are then
hash-partitioned into blocks by id, so duplicate vectors cannot cause skew, and each pair of blocks
is a bounded unit of work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from cinderband.llm.arrays import lists_to_matrix, concat_ranges, find_runs
from cinderband.llm.moments import gram_matrix
from cinderband.storage.scratch import materialize_with_metric

_SEED_ITEMS = 2048
_LEADING_ENERGY_RATIO = 0.9
_TILE_QUERIES = 256
_TILE_ITEMS = 512
_TILE_COMPONENTS = 1 << 20

# Bounds are widened by this fraction of the norms, well above their rounding error.
_BOUND_TOLERANCE = 1e-5


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_components: int = 1 << 20
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top items per query.

    Both inputs need an integer ``vec_id`` and a ``vector``. A query never matches the item with the
    same id, and ties go to the smaller id. If all components are integers, scores are integers too
    and must fit in 64 bits. Each block holds about ``block_components`` values.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically greatest vector. Shorter vectors are zero-padded.

    Other columns are ignored. The result is empty if either input is empty.
    """
    input_types = [df.schema["vector"].dataType.elementType for df in (queries, items)]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, (query_count, query_dim) = _prepare_vectors(queries, element_type)
    items, (item_count, item_dim) = _prepare_vectors(items, element_type)
    dim = max(1, query_dim, item_dim)
    basis = items.sparkSession.sparkContext.broadcast(_leading_basis(items, dim))

    def search_blocks(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        vectors = _BoundedVectors.of(query_block, basis.value), _BoundedVectors.of(
            item_block, basis.value
        )
        return _search_top_k(*vectors, query_block["floor"].to_numpy().copy(), k)

    block_counts = [
        math.ceil((1 + n) * dim / block_components) for n in (query_count, item_count)
    ]
    query_blocks = _replicate_across_blocks(
        _with_score_thresholds(queries, items, basis, k),
        *block_counts,
        "query_block",
        "item_block",
    )
    item_blocks = _replicate_across_blocks(
        items, *reversed(block_counts), "item_block", "query_block"
    )
    keys = "query_block", "item_block"
    block_pairs = query_blocks.groupBy(*keys).cogroup(item_blocks.groupBy(*keys))
    candidates = block_pairs.applyInArrow(
        search_blocks, f"query_id long, vec_id long, score {element_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(
    vectors: DataFrame, element_type: str
) -> tuple[DataFrame, list[int]]:
    """Materialize valid, deduplicated vectors and return them with their count and max dimension."""
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    deduplicated = (
        vectors.filter(isnotnull("vec_id") & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast(f"array<{element_type}>")).alias("vector"))
    )
    max_dim = zeroifnull(F.max(array_size("vector")))
    return materialize_with_metric(deduplicated, array(count("*"), max_dim))


def _leading_basis(items: DataFrame, dim: int) -> np.ndarray:
    """Return the right singular vectors that capture most of the items' energy, as columns."""
    singular_vectors, energies, _ = np.linalg.svd(
        gram_matrix(items, col("vector"), dim)
    )
    num_leading = 1 + np.searchsorted(
        np.cumsum(energies), _LEADING_ENERGY_RATIO * energies.sum()
    )
    return singular_vectors[:, :num_leading]


def _replicate_across_blocks(
    rows: DataFrame,
    num_blocks: int,
    num_other_blocks: int,
    block_col: str,
    other_block_col: str,
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other side."""
    return rows.select(
        "*",
        pmod(F.hash("vec_id"), num_blocks).alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


def _with_score_thresholds(
    queries: DataFrame, items: DataFrame, basis: Broadcast, k: int
) -> DataFrame:
    """Add a ``floor`` threshold column: each query's k-th score among the largest-norm items."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    seed_items = (
        items.orderBy(squared_norm.desc(), "vec_id").limit(_SEED_ITEMS).toArrow()
    )
    seeds_broadcast = items.sparkSession.sparkContext.broadcast(seed_items)

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_vectors = _BoundedVectors.of(seeds_broadcast.value, basis.value)
        for batch in batches:
            thresholds = np.full(len(batch), -np.inf)
            _search_top_k(
                _BoundedVectors.of(batch, basis.value), seed_vectors, thresholds, k
            )
            yield batch.append_column("floor", pa.array(thresholds))

    return queries.mapInArrow(add_thresholds, f"{queries.schema.toDDL()}, floor double")


@dataclass(frozen=True)
class _BoundedVectors:
    """Vectors with ``bounds``: the leading rotated components, the residual norm and a tolerance.

    The inner product of two ``bounds`` rows is an upper bound on that of the original vectors.
    """

    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, basis: np.ndarray) -> Self:
        components = lists_to_matrix(table["vector"], len(basis))
        leading = components @ basis
        residual_norms = np.linalg.norm(components - leading @ basis.T, axis=1)
        norms = np.linalg.norm(components, axis=1)
        bounds = np.column_stack([leading, residual_norms, norms * _BOUND_TOLERANCE])
        return cls(
            table["vec_id"].to_numpy(),
            components,
            norms * (1 + _BOUND_TOLERANCE),
            bounds,
        )


def _search_top_k(
    queries: _BoundedVectors, items: _BoundedVectors, thresholds: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top k items that meet its threshold. Updates ``thresholds`` in place."""
    norm_order = np.lexsort((items.ids, -items.lengths))
    results = [
        np.empty(0, [("query", int), ("item", int), ("score", items.components.dtype)])
    ]
    for query_start in range(0, len(queries.ids), _TILE_QUERIES):
        active = np.arange(len(queries.ids))[query_start : query_start + _TILE_QUERIES]
        top_k = results[0]
        for item_start in range(0, len(norm_order), _TILE_ITEMS):
            tile = norm_order[item_start : item_start + _TILE_ITEMS]
            active = active[
                queries.lengths[active] * items.lengths[tile[0]] >= thresholds[active]
            ]
            if not len(active):
                break
            bounds = queries.bounds[active] @ items.bounds[tile].T
            rows, columns = np.nonzero(bounds >= thresholds[active, None])
            pairs = _scored(queries, items, active[rows], tile[columns], top_k.dtype)
            pairs = pairs[pairs["score"] >= thresholds[pairs["query"]]]
            top_k = _keep_top_k(np.concatenate([top_k, pairs]), thresholds, k)
        results.append(top_k)
    results = np.concatenate(results)
    query_ids = queries.ids[results["query"]]
    return pa.table(
        {"query_id": query_ids, "vec_id": results["item"], "score": results["score"]}
    )


def _scored(
    queries: _BoundedVectors,
    items: _BoundedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
    layout: np.dtype,
) -> np.ndarray:
    pairs = np.empty(len(rows), layout)
    pairs["query"], pairs["item"] = rows, items.ids[columns]
    chunk_size = max(1, _TILE_COMPONENTS // items.components.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        operands = queries.components[rows[chunk]], items.components[columns[chunk]]
        pairs["score"][chunk] = np.einsum("ij,ij->i", *operands)
    return pairs[pairs["item"] != queries.ids[rows]]


def _keep_top_k(pairs: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    pairs = pairs[np.lexsort((pairs["item"], -pairs["score"], pairs["query"]))]
    ranks = concat_ranges(1, find_runs(pairs["query"])[1])
    thresholds[pairs["query"][ranks == k]] = pairs["score"][ranks == k]
    return pairs[ranks <= k]
