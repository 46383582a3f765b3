"""Test that the nearest join neither replicates a geometry per cell nor shuffles its candidates."""

import numpy as np
import pytest
from pytest import approx

from cinderband.operators.lookup import LookupTable
from cinderband.operators.nearest import nearest_join
from tests import shapes
from tests.plans import count_shuffles_by_key
from tests.shapes import box, make_points_df, make_shapes_df

SQUARE = [[box(0, 0, 10, 10)]]


@pytest.mark.parametrize("join_strategy", ["salted"], indirect=True)
def test_geometry_is_not_replicated_for_distant_cells(
    spark, join_strategy, monkeypatch
):
    lookups, original_build = [], LookupTable.build

    def spy_build(df, keys):
        lookups.append(original_build(df, keys))
        return lookups[-1]

    monkeypatch.setattr(LookupTable, "build", spy_build)
    coords = np.arange(8) * 2048.0 + 17_000
    points = np.array([(-x, y) for x in coords for y in coords])
    nearest_df = nearest_join(
        make_points_df(spark, points), make_shapes_df(spark, [SQUARE]), "point"
    )
    assert lookups[-1].table.count() == 1
    assert count_shuffles_by_key(nearest_df, "point") == 0
    actual = [row.distance_m for row in nearest_df.sort("point").collect()]
    assert actual == approx(shapes.distance(SQUARE, points))
