"""Tests for connected components and single-linkage clustering against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, least, lit

from cinderband.operators import clusters
from cinderband.operators.components import connected_components
from tests import shapes
from tests.shapes import box, canonicalize_labels, make_points_df, make_shapes_df


def collect_component_labels(df, key):
    return canonicalize_labels([row.component for row in df.sort(key).collect()])


def test_connected_components_match_brute_force(spark, rng):
    chain = rng.permutation(300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(301, 500)),
    ]
    edges = np.array(
        [*edges, *((500 + i, 500 + (i + 1 + i % 3 * 6) % 100) for i in range(100))]
    )
    adjacency = np.zeros((600, 600), bool)
    adjacency[tuple(edges.T)] = True
    df = spark.createDataFrame(
        [*edges.tolist(), (7, 7), *edges[:9].tolist()], "a long, b long"
    )
    result_df = connected_components(df)
    assert (
        collect_component_labels(result_df, "node")
        == shapes.components(adjacency | adjacency.T).tolist()
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize("probes", [1, 24])
def test_point_clusters_match_brute_force(spark, rng, probes):
    dense_groups = [rng.uniform(0, 40, (150, 2)) + (x, 3000) for x in (0, 139, 281)]
    duplicates = np.tile((-900.0, -900.0), (40, 1))
    borderline = [(5000, 0), (5060, 80), (5160.001, 80)]
    points = np.vstack(
        [rng.uniform(-800, 800, (250, 2)), *dense_groups, duplicates, borderline]
    )
    adjacency = np.linalg.norm(points[:, None] - points, axis=2) <= 100
    result_df = clusters.cluster_points(make_points_df(spark, points), 100, probes)
    assert (
        collect_component_labels(result_df, "point")
        == shapes.components(adjacency).tolist()
    )


def test_shape_clusters_match_brute_force(spark, rng, join_strategy):
    polygons = shapes.random_shapes(rng, 90, 1800, 350)
    polygons += [
        [[box(5000, 0, 9000, 4000)]],
        [[box(0, 9000, 1, 9001)]],
        [[box(6500, 1500, 6510, 1510)]],
    ]
    adjacency = np.array(
        [
            [i % 2 == j % 2 and shapes.gap(a, b) <= 40 for j, b in enumerate(polygons)]
            for i, a in enumerate(polygons)
        ]
    )
    df = make_shapes_df(spark, polygons).withColumn("season", col("id") % 2)
    result_df = clusters.cluster_shapes(df, "id", 40, 512, ["season"])
    assert (
        collect_component_labels(result_df, "id")
        == shapes.components(adjacency).tolist()
    )


def test_shapes_sharing_only_a_corner_on_tile_boundary_are_clustered(spark):
    squares = [box(0, 0, 512, 512), box(512, 512, 600, 600), box(601, 512, 700, 600)]
    df = make_shapes_df(spark, [[[square]] for square in squares])
    assert collect_component_labels(
        clusters.cluster_shapes(df, "id", 0, 512), "id"
    ) == [0, 0, 2]


def test_component_totals_are_added_to_every_row(spark, join_strategy):
    df = spark.range(100).withColumn("component", least("id", lit(2)))
    rows = (
        clusters.with_component_totals(df, count("*").alias("size"))
        .sort("id")
        .collect()
    )
    assert [row.size for row in rows] == [1, 1] + [98] * 98
