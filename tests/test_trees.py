"""Tests that tree training matches exhaustive search on the raw rows and is independent of partitioning."""

import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.models.base import FitError
from barlytics.models.trees import boosting, deep, gang, routing, tallies
from barlytics.models.trees.binning import Grid
from barlytics.models.trees.growth import grow_trees
from barlytics.models.trees.pooled import PooledTreeTrainer
from barlytics.models.trees.recipe import CRITERIA, TreeChain, FitSpec, TreeParams
from barlytics.models.trees.sampling import training_weights
from barlytics.models.trees.splits import stable_sort
from barlytics.session import create_local_dataframe
from tests import brute_force
from tests.support import count_jobs, to_pandas, to_spark

FEATURE_COLUMNS = ["a", "b", "c"]
BOOSTED = TreeParams(n_trees=6, max_depth=2, learning_rate=0.3)
FOREST = TreeParams(n_trees=5, max_depth=4, bootstrap=True)


def fit_in_one_task(x, y, params):
    grid = Grid.between_all_values(FEATURE_COLUMNS, x)
    depths = np.array([params.depth_limit])
    return grid.unbinned(
        grow_trees(
            np.zeros(len(y), int), grid.bins(x), y, np.ones(len(y)), depths, params
        )
    )


def predictions(spark, model, pdf):
    indexed_df = to_spark(spark, pdf.assign(order=range(len(pdf))))
    return to_pandas(model.transform(indexed_df), "order").predicted.to_numpy()


def get_sample_weights(params, tree_index, n_rows):
    """Return one tree's sample weights, assuming rows are sorted by ascending label so their tags equal their indices."""
    return training_weights(
        [TreeChain(FitSpec(params), tree_index)],
        tree_index,
        np.arange(n_rows),
        np.zeros(n_rows, int),
    )[0]


@pytest.fixture(scope="module")
def table():
    """Return 6,000 rows with distinct labels and low-cardinality features.

    Every threshold is therefore a split candidate, and feature vectors repeat across rows.
    """
    rng = np.random.default_rng(5)
    x = rng.integers(0, [12, 5, 3], (6_000, 3)).astype(float)
    label = np.exp(x[:, 0] / 5) + x[:, 1] * x[:, 2] + rng.exponential(2, len(x))
    pdf = pd.DataFrame(x, columns=FEATURE_COLUMNS).assign(
        label=label, fold=np.arange(len(x), dtype=np.int32) % 3
    )
    return pdf.sort_values("label", ignore_index=True)


@pytest.fixture(scope="module")
def trees(spark, table):
    return PooledTreeTrainer(to_spark(spark, table), FEATURE_COLUMNS, block_rows=3_000)


@pytest.fixture(scope="module")
def scattered(spark, table):
    """Return a trainer over the same rows, shuffled and split into more blocks than there are tasks."""
    return PooledTreeTrainer(
        to_spark(spark, table.sample(frac=1, random_state=1)).repartition(5),
        FEATURE_COLUMNS,
        block_rows=350,
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size limits so a small table exercises multiple tiers, multi-step merges and salted bundles."""
    monkeypatch.setattr(deep, "MAX_CROWN_ROWS", 400)
    monkeypatch.setattr(deep, "TIER_RATIO", 3)
    monkeypatch.setattr(deep, "STUBS_PER_SHELF", 7)
    monkeypatch.setattr(tallies, "PARTS_PER_MERGE", 4)
    monkeypatch.setattr(routing, "QUESTIONS_PER_PARCEL", 100)


@pytest.mark.parametrize("criterion", CRITERIA)
@settings(max_examples=120, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.integers(0, 5)] * 3, st.integers(0, 9)), min_size=1, max_size=25
    )
)
def test_single_split_minimizes_loss(criterion, rows):
    values = np.array([*rows, (0, 0, 0, 1)], float)
    x, y = values[:, :-1], values[:, -1]
    leaf_ids = fit_in_one_task(x, y, TreeParams(criterion, max_depth=1)).leaves(x)[0]
    actual_loss = sum(
        brute_force.loss(y[leaf_ids == leaf_id], criterion) for leaf_id in set(leaf_ids)
    )
    assert actual_loss == pytest.approx(
        brute_force.find_best_split(x, y, criterion)[0], abs=1e-8
    )


@settings(deadline=None, database=None)
@given(
    keys=st.lists(st.integers(0, 9))
    | st.lists(st.sampled_from([0, 1, 2**59, 2**62, 2**63 - 1]))
)
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, order = stable_sort(np.array(keys, np.int64))
    assert list(zip(sorted_keys, order)) == sorted(
        (key, index) for index, key in enumerate(keys)
    )


def test_rows_reach_correct_leaves_in_unbalanced_tree():
    x = np.random.default_rng(2).integers(0, 300, (70_000, 3)).astype(float)
    y = 1.05 ** x[:, 0]
    tree = fit_in_one_task(x, y, TreeParams())
    leaf_ids = tree.leaves_from(np.zeros(len(x), np.int32), np.arange(len(x)), x)
    np.testing.assert_allclose(tree.value[leaf_ids], y)


def test_fully_grown_tree_keeps_cent_precision_despite_large_outlier(spark):
    prices = np.r_[0.11, 10 + np.arange(700) / 100, 2.0 ** np.arange(5, 20), 600_000.0]
    pdf = pd.DataFrame({"a": np.arange(prices.size, dtype=float), "label": prices})
    model = PooledTreeTrainer(to_spark(spark, pdf), ["a"]).fit(TreeParams())
    np.testing.assert_array_equal(predictions(spark, model, pdf), prices)


def test_constant_label_is_predicted_exactly(spark, table):
    pdf = table.head(50).assign(label=19.08)
    trainer = PooledTreeTrainer(to_spark(spark, pdf), FEATURE_COLUMNS)
    for params in (TreeParams(), FOREST, replace(BOOSTED, subsample=0.6, l2=1.0)):
        assert set(predictions(spark, trainer.fit(params), pdf)) == {19.08}


@pytest.mark.parametrize(
    ("recipe", "mean", "variance"),
    [(FOREST, 1, 1), (replace(BOOSTED, subsample=0.6), 0.6, 0.24)],
)
def test_rows_are_sampled_independently_per_tree(recipe, mean, variance):
    first_weights, second_weights = (
        get_sample_weights(recipe, tree_index, 100_000) for tree_index in range(2)
    )
    assert (first_weights.mean(), first_weights.var()) == pytest.approx(
        (mean, variance), rel=0.02
    )
    assert abs(np.corrcoef(first_weights, second_weights)[0, 1]) < 0.01


@pytest.mark.parametrize("criterion", ["squared_error", "poisson", "absolute_error"])
def test_distributed_tree_matches_exhaustive_search(spark, trees, table, criterion):
    expected = brute_force.fit_predict_tree(
        table[FEATURE_COLUMNS].to_numpy(), table.label.to_numpy(), 5, criterion
    )
    np.testing.assert_allclose(
        predictions(spark, trees.fit(TreeParams(criterion, max_depth=5)), table),
        expected,
    )


def test_medians_are_exact_across_many_blocks_and_passes(
    spark, scattered, table, as_if_huge
):
    expected = brute_force.fit_predict_tree(
        table[FEATURE_COLUMNS].to_numpy(), table.label.to_numpy(), 2, "absolute_error"
    )
    model = scattered.fit(TreeParams("absolute_error", max_depth=2))
    np.testing.assert_allclose(predictions(spark, model, table), expected)


def reference_forest_predictions(pdf):
    x = pdf[FEATURE_COLUMNS].to_numpy()
    y = pdf.label.to_numpy()
    fitted = []
    for tree_index in range(FOREST.n_trees):
        sample_indices = np.arange(len(y)).repeat(
            get_sample_weights(FOREST, tree_index, len(y))
        )
        prediction_lookup = dict(
            zip(
                map(tuple, x[sample_indices]),
                brute_force.fit_predict_tree(
                    x[sample_indices], y[sample_indices], FOREST.max_depth
                ),
            )
        )
        fitted.append([prediction_lookup[tuple(row)] for row in x])
    assert np.ptp(fitted, axis=0).min() > 0.01
    return np.mean(fitted, axis=0)


def test_forest_matches_reference_regardless_of_partitioning(
    spark, trees, scattered, table
):
    for trainer in (trees, scattered):
        np.testing.assert_allclose(
            predictions(spark, trainer.fit(FOREST), table),
            reference_forest_predictions(table),
        )


def test_multi_tier_upper_tree_stays_distributed_and_matches_reference(
    spark, scattered, table, as_if_huge, tmp_path
):
    scattered.fit(FOREST).save(spark, str(tmp_path))
    model = deep.DeepTrees.load(spark, str(tmp_path))
    assert (
        model.n_hops == 3
        and model.bundles.where("link IS NOT NULL").count() > 2 * FOREST.n_trees
    )
    assert model.top.trees.left.size < 2**FOREST.max_depth * FOREST.n_trees
    np.testing.assert_allclose(
        predictions(spark, model, table), reference_forest_predictions(table)
    )


def test_subtrees_are_bundled_in_bounded_groups_with_unique_stub_addresses(
    spark, monkeypatch
):
    monkeypatch.setattr(deep, "STUBS_PER_SHELF", 10)
    nodes = [
        (n, "T", "T", 502, 0.0, 0, 1.0, [(2, float(n % 3)), (500, 9.0)], 500)
        for n in range(40)
    ]
    upper_tree_df = create_local_dataframe(
        spark, nodes, f"{deep.TRUNK_SCHEMA}, bound int"
    )
    stubs = to_pandas(
        deep.assign_stub_addresses(
            upper_tree_df, deep.Tiers([500, 5], bundle_rows=1_000)
        ),
        ["bundle", "root"],
    )
    assert (
        len(stubs) == 80
        and stubs.bundle.min() > 0
        and stubs.groupby("bundle").size().max() == 10
    )
    for _, group in stubs.groupby("bundle"):
        assert (
            list(group.root) == list(range(len(group)))
            and group["mean"].is_monotonic_increasing
        )
        assert group.grove.nunique() == 1 and (group.is_crown.all() or len(group) == 1)


def test_trees_with_empty_bootstrap_sample_predict_the_mean(spark):
    pdf = pd.DataFrame({"a": [0.0, 1.0], "label": [2.0, 4.0]})
    params = replace(FOREST, n_trees=40)
    expected_by_sample_mask = {
        (0, 0): [3, 3],
        (0, 1): [4, 4],
        (1, 0): [2, 2],
        (1, 1): [2, 4],
    }
    fitted = [
        expected_by_sample_mask[tuple(get_sample_weights(params, tree_index, 2) > 0)]
        for tree_index in range(params.n_trees)
    ]
    assert [3, 3] in fitted
    model = PooledTreeTrainer(to_spark(spark, pdf), ["a"]).fit(params)
    sizes = [40, 1, 17]
    staged = to_pandas(
        model.with_staged_predictions(to_spark(spark, pdf), sizes), "a"
    ).predictions
    np.testing.assert_allclose(
        np.stack(staged).T, [np.mean(fitted[:size], axis=0) for size in sizes]
    )


@pytest.mark.parametrize("l2", [0.0, 1.0, 50.0])
def test_distributed_boosting_matches_reference(trees, table, l2):
    x = table[FEATURE_COLUMNS].to_numpy()
    y = table.label.to_numpy()
    expected = [
        brute_force.fit_predict_boosted_trees(x, y, n_trees, 2, 0.3, l2)
        for n_trees in (0, 1, 6)
    ]
    np.testing.assert_allclose(
        trees.fit(replace(BOOSTED, l2=l2)).predict(x, [0, 1, 6]), expected, rtol=1e-8
    )


def test_boosting_excludes_unsampled_rows_even_after_task_failures(
    trees, table, monkeypatch, tmp_path
):
    original_grow_stage = boosting.grow_stage

    def flaky_grow_stage(task_group, shards, stage):
        if (task_group.member, stage) in ((0, 1), (1, 5)) and not (
            tmp_path / str(stage)
        ).exists():
            (tmp_path / str(stage)).touch()
            os._exit(1)
        original_grow_stage(task_group, shards, stage)

    monkeypatch.setattr(boosting, "STAGES_PER_RUN", 3)
    monkeypatch.setattr(boosting, "grow_stage", flaky_grow_stage)
    params = replace(BOOSTED, n_trees=8, subsample=0.6)
    x = table[FEATURE_COLUMNS].to_numpy()
    y = table.label.to_numpy()
    fitted = np.full(len(y), y.mean())
    for tree_index in range(params.n_trees):
        sample_mask = get_sample_weights(params, tree_index, len(y)) > 0
        prediction_lookup = dict(
            zip(
                map(tuple, x[sample_mask]),
                brute_force.fit_predict_tree(
                    x[sample_mask], (y - fitted)[sample_mask], 2
                ),
            )
        )
        fitted += 0.3 * np.array([prediction_lookup[tuple(row)] for row in x])
    np.testing.assert_allclose(trees.fit(params).predict(x)[0], fitted)
    assert sorted(os.listdir(tmp_path)) == ["1", "5"]


def test_boosting_100_trees_runs_few_jobs_and_leaves_nothing_cached(
    spark, scattered, table, monkeypatch
):
    monkeypatch.setattr(gang, "PARTS_PER_MERGE", 2)
    params = replace(BOOSTED, n_trees=100, max_depth=3)
    x = table[FEATURE_COLUMNS].to_numpy()
    y = table.label.to_numpy()
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert count_jobs(spark, lambda: scattered.fit(params)) < 20
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    np.testing.assert_allclose(
        scattered.fit(params).predict(x)[0],
        brute_force.fit_predict_boosted_trees(x, y, 100, 3, 0.3),
    )


def test_sums_are_gathered_in_bounded_chunks_when_shared_dir_is_inaccessible(
    trees, table, monkeypatch
):
    monkeypatch.setattr(gang, "_open_with_arrow", lambda folder: None)
    monkeypatch.setattr(gang, "MAX_GATHERED_BYTES", 800)
    params = replace(BOOSTED, n_trees=1, learning_rate=0.7)
    x = table[FEATURE_COLUMNS].to_numpy()
    y = table.label.to_numpy()
    np.testing.assert_allclose(
        trees.fit(params).predict(x)[0],
        brute_force.fit_predict_boosted_trees(x, y, 1, 2, 0.7),
    )


def test_cross_validation_matches_separate_fits_per_fold(trees, table):
    two_tree_params = replace(BOOSTED, n_trees=2)
    shallow_params = TreeParams(max_depth=4)
    scores = trees.cross_validate(
        [
            two_tree_params,
            BOOSTED,
            shallow_params,
            replace(shallow_params, criterion="friedman_mse"),
        ],
        [0, 2],
    )
    assert len(scores) == 8
    for (params, fold), score in scores.items():
        train, held_out = table[table.fold != fold], table[table.fold == fold]
        x = train[FEATURE_COLUMNS].to_numpy()
        y = train.label.to_numpy()
        if params.is_boosted:
            fitted = brute_force.fit_predict_boosted_trees(x, y, params.n_trees, 2, 0.3)
        else:
            fitted = brute_force.fit_predict_tree(x, y, 4)
        prediction_lookup = dict(zip(map(tuple, x), fitted))
        predicted = [
            prediction_lookup[tuple(row)]
            for row in held_out[FEATURE_COLUMNS].to_numpy()
        ]
        assert score == pytest.approx(brute_force.r2(held_out.label, predicted))


def test_boosted_models_sharing_samples_match_separate_fits(spark, table):
    param_grid = [
        replace(BOOSTED, learning_rate=n / 10, subsample=fraction)
        for n in range(1, 10)
        for fraction in (0.5, 1)
    ]
    x = table[FEATURE_COLUMNS].to_numpy()
    df = to_spark(spark, table)
    joint_models = PooledTreeTrainer(df, FEATURE_COLUMNS).fit_boosted(param_grid)
    separate_models = PooledTreeTrainer(df, FEATURE_COLUMNS).fit_boosted(
        param_grid[-2:]
    )
    for joint_model, separate_model in zip(
        joint_models[-2:], separate_models, strict=True
    ):
        np.testing.assert_allclose(joint_model.predict(x), separate_model.predict(x))


def test_single_and_multiple_blocks_give_same_trees_and_scores(spark, trees, table):
    param_grid = [
        replace(BOOSTED, n_trees=n, subsample=fraction, seed=7)
        for n in (2, 5)
        for fraction in (0.5, 0.7, 0.9)
    ]
    single_block_trainer = PooledTreeTrainer(
        to_spark(spark, table), FEATURE_COLUMNS, block_rows=len(table)
    )
    x = table[FEATURE_COLUMNS].to_numpy()
    assert single_block_trainer.cross_validate(param_grid, [0, 1, 2]) == pytest.approx(
        trees.cross_validate(param_grid, [0, 1, 2]), rel=1e-12
    )
    for params in param_grid:
        np.testing.assert_array_equal(
            single_block_trainer.fit(params).threshold, trees.fit(params).threshold
        )
        np.testing.assert_allclose(
            single_block_trainer.fit(params).predict(x),
            trees.fit(params).predict(x),
            rtol=1e-12,
        )


def test_only_poisson_criterion_rejects_negative_labels(spark, table):
    trainer = PooledTreeTrainer(
        to_spark(spark, table.assign(label=table.label - 5)), FEATURE_COLUMNS
    )
    assert list(trainer.cross_validate([TreeParams("poisson"), BOOSTED], [0])) == [
        FitSpec(BOOSTED, 0)
    ]
    with pytest.raises(FitError, match="poisson"):
        trainer.fit(TreeParams("poisson"))


def test_bin_thresholds_isolate_outliers_without_oversized_bins(spark):
    values = np.r_[np.random.default_rng(0).lognormal(3, 1, 20_000), [600_000.0] * 3]
    grid = Grid.propose(
        to_spark(spark, pd.DataFrame({"a": values, "b": 1.0})), ["a", "b"], n_bins=64
    )
    bin_sizes = np.bincount(np.searchsorted(grid.thresholds[0], values))
    assert (
        bin_sizes[-1] == 3
        and bin_sizes.max() < 0.1 * values.size
        and bin_sizes.size <= 64
    )
    assert grid.thresholds[1].size == 0


@pytest.mark.parametrize(
    "fields",
    [
        {"criterion": "gini"},
        {"subsample": 0},
        {"criterion": "poisson", "n_trees": 2},
        {"n_bins": 1},
        {"max_depth": 0},
    ],
)
def test_invalid_tree_params_raise_value_error(fields):
    with pytest.raises(ValueError):
        TreeParams(**fields)
