"""Tests that the nearest-neighbour join matches a brute-force search."""

import numpy as np
import pandas as pd
import pytest
from barlytics.operators.neighbours import NeighbourIndex, find_nearest_neighbours
from tests import brute_force
from tests.support import count_rows_read, to_pandas, to_spark

FEATURE_COLUMNS = ["x", "y", "z"]


def make_point_cloud(shape, size, seed):
    rng = np.random.default_rng(seed)
    coordinates = {
        "ball": lambda: rng.normal(size=(size, 3)),
        "lattice": lambda: rng.integers(0, 7, (size, 3)),
        "one_wide_axis": lambda: rng.random((size, 3))
        * [1e9, 1, 1]
        * (rng.random((size, 1)) < [0.6, 1, 1]),
        "a_third_on_one_spot": lambda: rng.lognormal(0, 3, (size, 3))
        * (rng.random((size, 1)) < 2 / 3),
    }[shape]()
    return pd.DataFrame(coordinates.astype(float), columns=FEATURE_COLUMNS).assign(
        id=range(size), side=np.arange(size) % 2
    )


def search(spark, queries, points, **options):
    result_df = find_nearest_neighbours(
        to_spark(spark, queries),
        to_spark(spark, points),
        FEATURE_COLUMNS,
        5,
        ["id"],
        **options,
    )
    return list(to_pandas(result_df, "id").neighbours)


def field(neighbour_lists, name):
    return [
        [neighbour[name] for neighbour in neighbours] for neighbours in neighbour_lists
    ]


@pytest.mark.parametrize(
    "shape", ["ball", "lattice", "one_wide_axis", "a_third_on_one_spot"]
)
def test_search_across_boxes_is_exact_including_ties(spark, shape):
    points = make_point_cloud(shape, 2500, seed=1)
    queries = make_point_cloud(shape, 600, seed=2)
    queries.loc[0, FEATURE_COLUMNS] = -1e12
    actual = search(spark, queries, points, max_box_points=100)
    assert (
        field(actual, "id")
        == brute_force.nearest(points[FEATURE_COLUMNS], queries[FEATURE_COLUMNS])[
            0
        ].tolist()
    )


def test_search_is_exact_after_multiple_partitioning_passes(spark):
    points = make_point_cloud("ball", 20_000, seed=1)
    queries = make_point_cloud("ball", 300, seed=2)
    actual = search(spark, queries, points, max_box_points=50)
    assert (
        field(actual, "id")
        == brute_force.nearest(points[FEATURE_COLUMNS], queries[FEATURE_COLUMNS])[
            0
        ].tolist()
    )


def test_search_stays_within_groups_spanning_multiple_boxes(spark):
    points = make_point_cloud("ball", 1000, seed=1)
    queries = make_point_cloud("ball", 100, seed=2)
    points.loc[:2, "side"], queries.loc[0, "side"], queries.loc[1, "side"] = 2, 2, 3
    expected = []
    for _, query in queries.iterrows():
        group_points = points[points.side == query.side]
        expected.append(
            group_points.id.to_numpy()[
                brute_force.nearest(
                    group_points[FEATURE_COLUMNS], [query[FEATURE_COLUMNS]]
                )[0][0]
            ].tolist()
        )
    assert [len(ids) for ids in expected[:3]] == [3, 0, 5]
    assert (
        field(search(spark, queries, points, within="side", max_box_points=100), "id")
        == expected
    )


def test_slack_bounds_farthest_neighbour_distance(spark):
    points = make_point_cloud("ball", 2500, seed=1)
    queries = make_point_cloud("ball", 500, seed=2)
    actual = search(spark, queries, points, slack=1.5, max_box_points=100)
    distance_ratios = (
        np.sqrt(field(actual, "squared_distance"))
        / brute_force.nearest(points[FEATURE_COLUMNS], queries[FEATURE_COLUMNS])[1]
    )
    assert 1 < distance_ratios[:, -1].max() <= 1.5


def test_loaded_index_is_exact_and_reads_only_candidate_boxes(spark, tmp_path):
    points = make_point_cloud("ball", 40_000, seed=1)
    queries = make_point_cloud("ball", 400, seed=2)
    NeighbourIndex.build(
        to_spark(spark, points), FEATURE_COLUMNS, 5, ["id"], max_box_points=500
    ).save(str(tmp_path))
    loaded_index = NeighbourIndex.load(spark, str(tmp_path))
    expected = brute_force.nearest(points[FEATURE_COLUMNS], queries[FEATURE_COLUMNS])[0]

    def assert_exact(n_queries):
        actual = to_pandas(
            loaded_index.search(to_spark(spark, queries[:n_queries])), "id"
        ).neighbours
        assert field(actual, "id") == expected[:n_queries].tolist()

    assert 0 < count_rows_read(spark, lambda: assert_exact(3)) < 0.06 * len(points)
    assert_exact(len(queries))
    assert_exact(0)
