"""Tests that neighbour indexing shuffles few points and search prunes boxes that cannot hold closer ones."""

import numpy as np
import pandas as pd

from barlytics.operators import neighbours
from barlytics.operators.neighbours import NeighbourIndex
from tests import brute_force
from tests.support import count_bytes_shuffled, to_pandas, to_spark

FEATURE_COLUMNS = list("abcdefgh")


def table(coordinates):
    return pd.DataFrame(coordinates, columns=FEATURE_COLUMNS).assign(
        id=range(len(coordinates))
    )


def test_search_prunes_boxes_for_queries_far_from_collinear_points(spark, monkeypatch):
    rng = np.random.default_rng(0)
    materialized = {}
    original_materialize = neighbours.materialize
    points = table(rng.random((5_000, 1)).repeat(len(FEATURE_COLUMNS), axis=1))
    queries = table(rng.random((50, len(FEATURE_COLUMNS))))

    def materialize_spy(df, purpose):
        materialized[purpose] = original_materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    index = NeighbourIndex.build(
        to_spark(spark, points), FEATURE_COLUMNS, 5, ["id"], max_box_points=200
    )
    actual = to_pandas(index.search(to_spark(spark, queries)), "id").neighbours
    expected = brute_force.nearest(points[FEATURE_COLUMNS], queries[FEATURE_COLUMNS])[0]
    assert [
        [neighbour["id"] for neighbour in query_neighbours]
        for query_neighbours in actual
    ] == expected.tolist()
    assert materialized["box-visits"].count() < 30 * len(queries)


def test_indexing_shuffles_only_points_with_heavily_duplicated_coordinates(spark):
    coordinates = np.random.default_rng(0).random((60_000, len(FEATURE_COLUMNS)))
    coordinates[:100] = 0.5
    points = to_spark(spark, table(coordinates))
    indexes = []
    assert (
        count_bytes_shuffled(
            spark,
            lambda: indexes.append(
                NeighbourIndex.build(points, FEATURE_COLUMNS, 5, ["id"])
            ),
        )
        < 50 * 60_000
    )
    assert sorted(indexes[0].points.select("point.id").toPandas().id) == [
        *range(5),
        *range(100, 60_000),
    ]
