"""Compute the connected components of a graph using randomised contraction.

Each pass merges every node into its minimum-hash neighbour. This removes a constant fraction of the
nodes regardless of topology, so even a long chain converges in a logarithmic number of passes.
See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cinderband.storage.scratch import materialize, materialize_with_metric

# Reuse the hash seed across passes: once a hub has the minimum hash in its star, the next pass
# contracts the whole star. Reseeding on every pass would only halve the star each time.
_PASSES_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a ``component``, labelled by a member's ID."""
    edges, edge_count = materialize_with_metric(_simplify_edges(edges))
    contractions = []
    while edge_count:
        seed = len(contractions) // _PASSES_PER_ORDER
        contractions.append(materialize(_merge_into_neighbours(edges, seed)))
        edges, edge_count = materialize_with_metric(
            _simplify_edges(_relabel(edges, contractions[-1], "a", "b"))
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, labels, "component")
    return materialize(labels)


def with_component(members: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each member's node. An isolated node is its own component."""
    return _relabel(
        members.withColumn("component", node), connected_components(edges), "component"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(*endpoints).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(x, lit(seed)).alias("rank"), col(x).alias("id"))
            for x in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs with their labels. Adaptive query execution handles skewed join keys."""
    for column in columns:
        renamed = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        df = df.join(renamed, column, "left")
        df = df.withColumn(column, coalesce("_label", column)).drop("_label")
    return df
