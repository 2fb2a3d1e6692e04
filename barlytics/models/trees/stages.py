"""Evaluate multiple ensembles at multiple sizes in one pass. Tasks emit partial squared-error sums for Spark to merge."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.trees.ensemble import TreeEnsemble, to_feature_matrix
from barlytics.schema import LABEL


def compute_staged_errors(
    models: Sequence[TreeEnsemble], df: DataFrame, sizes: Sequence[int], by: str
) -> DataFrame:
    """Compute ``n_rows`` and ``mse`` per group, ``model`` index and ensemble size (``n_trees``) in a single scan."""
    features = models[0].features

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[by].dictionary_encode()
            group_mask = groups.indices.to_numpy()[:, None] == np.arange(
                len(groups.dictionary)
            )
            matrix, label = (
                to_feature_matrix(batch.select(features).columns),
                batch[LABEL].to_numpy(),
            )
            errors = np.array(
                [
                    (model.predict(matrix, sizes) - label) ** 2 @ group_mask
                    for model in models
                ]
            )
            model_idx, size_idx, group_idx = np.indices(errors.shape).reshape(3, -1)
            counts = group_mask.sum(axis=0)[group_idx]
            columns = [
                groups.dictionary.take(group_idx),
                model_idx,
                np.int32(sizes)[size_idx],
                counts,
                errors.ravel(),
            ]
            yield pa.record_batch(
                columns, names=[by, "model", "n_trees", "n_rows", "error"]
            )

    schema = f"{df.select(by).schema.toNullable().toDDL()}, model bigint, n_trees int, n_rows bigint, error double"
    partial_sums_df = df.select(by, *features, LABEL).mapInArrow(
        sum_squared_errors, schema
    )
    grouped = partial_sums_df.groupBy(by, "model", "n_trees")
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("error") / F.sum("n_rows")).alias("mse")
    )
