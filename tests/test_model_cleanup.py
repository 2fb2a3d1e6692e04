"""Tests that trees are deleted from scratch storage once they are no longer needed."""

import numpy as np
import pandas as pd

from barlytics.models.trees.pooled import PooledTreeTrainer
from barlytics.models.trees.recipe import FitSpec, TreeParams
from tests.support import list_scratch_tables, to_spark


def list_stored_bundles(spark):
    return {name for name in list_scratch_tables(spark) if name.startswith("bundles-")}


def test_cross_validation_deletes_fold_forests_after_scoring(spark):
    train_pdf = pd.DataFrame(
        {
            "a": np.arange(60.0),
            "label": np.arange(60.0),
            "fold": np.arange(60, dtype=np.int32) % 3,
        }
    )
    params = TreeParams(n_trees=2, max_depth=1, bootstrap=True)
    bundles_before = list_stored_bundles(spark)
    assert (
        PooledTreeTrainer(to_spark(spark, train_pdf), ["a"]).cross_validate(
            [params], [0]
        )[FitSpec(params, 0)]
        > 0.6
    )
    assert list_stored_bundles(spark) == bundles_before
