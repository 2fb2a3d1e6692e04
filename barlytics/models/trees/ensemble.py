"""In-memory representation of a fitted decision tree, forest or boosted ensemble."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.schema import PREDICTED
from barlytics.session import create_local_dataframe

ENSEMBLE_SCHEMA = (
    "features array<string>, base double, roots array<int>, feature array<int>, threshold array<double>, "
    "left array<int>, value array<double>"
)

# Traverse the trees in blocks of about this many row-tree pairs, so that each block fits in the CPU cache.
_PAIRS_PER_BLOCK = 32_768
# Advancing a row that has reached a leaf is a no-op, so finished rows are only filtered out after this many levels.
_LEVELS_PER_SWEEP = 4
# Column-wise evaluation of splits is faster with at least this many rows and at most this many nodes per tree.
_MIN_COLUMN_ROWS = 2_048
_MAX_COLUMN_NODES = 31


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees stored as flat node arrays.

    A row goes to ``left`` if its feature value is below the threshold, and to ``left + 1`` otherwise. A leaf points to
    itself and has an infinite threshold. Tree outputs are added to ``base`` (boosting), or averaged if it is None.
    """

    features: Sequence[str]
    base: float | None
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["TreeEnsemble"]) -> "TreeEnsemble":
        """Concatenate ensembles, preserving tree order."""
        offsets = np.cumsum([0, *(part.left.size for part in parts)], dtype=np.int32)
        shifted = [
            replace(p, roots=p.roots + offset, left=p.left + offset)
            for p, offset in zip(parts, offsets)
        ]
        arrays = {
            field.name: np.concatenate([getattr(p, field.name) for p in shifted])
            for field in fields(cls)[2:]
        }
        return replace(parts[0], **arrays)

    @classmethod
    def from_table(cls, table: pa.Table) -> list["TreeEnsemble"]:
        """Deserialize one ensemble per row of a table with the ``ENSEMBLE_SCHEMA`` columns."""
        rows = zip(*(table[field.name] for field in fields(cls)))
        return [
            cls(names.as_py(), base.as_py(), *(a.values.to_numpy() for a in arrays))
            for names, base, *arrays in rows
        ]

    def as_record(self) -> Mapping[str, Any]:
        """Return the ensemble as a record matching ``ENSEMBLE_SCHEMA``."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def only(self, tree_ids: Sequence[int]) -> "TreeEnsemble":
        """Return an ensemble containing only the trees at the given indices."""
        levels = [self.roots[tree_ids]]
        while (parents := levels[-1][self.left[levels[-1]] != levels[-1]]).size:
            levels.append(np.r_[self.left[parents], self.left[parents] + 1])
        selected_nodes = np.sort(np.concatenate(levels))
        old_to_new = np.empty(self.left.size, np.int32)
        old_to_new[selected_nodes] = np.arange(selected_nodes.size)
        roots = old_to_new.take(levels[0])
        left = old_to_new.take(self.left.take(selected_nodes))
        node_arrays = {
            name: getattr(self, name)[selected_nodes]
            for name in ("feature", "threshold", "value")
        }
        return replace(self, roots=roots, left=left, **node_arrays)

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in each tree, with shape ``(n_trees, n_rows)``."""
        start_nodes = np.repeat(self.roots, len(matrix)).reshape(
            self.roots.size, len(matrix)
        )
        if self._has_small_trees:
            return self.descend(start_nodes, matrix)
        row_idx = np.tile(np.arange(len(matrix)), self.roots.size)
        return self.leaves_from(start_nodes.ravel(), row_idx, matrix).reshape(
            start_nodes.shape
        )

    def descend(self, nodes: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return the leaves reached from ``nodes``, whose last axis indexes the rows of ``matrix``."""
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        flat_matrix = matrix.ravel()
        while not np.array_equal(self.left.take(nodes, mode="wrap"), nodes):
            nodes = self._children(nodes, row_offsets, flat_matrix)
        return nodes

    def leaves_from(
        self, start_nodes: np.ndarray, row_idx: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row in ``row_idx`` reaches from its start node. Suited to unbalanced trees."""
        leaves = start_nodes.astype(np.intp)
        flat_matrix = matrix.ravel()
        for active in np.split(
            np.arange(start_nodes.size),
            range(_PAIRS_PER_BLOCK, start_nodes.size, _PAIRS_PER_BLOCK),
        ):
            while active.size:
                nodes = leaves[active]
                row_offsets = row_idx[active] * matrix.shape[1]
                for _ in range(_LEVELS_PER_SWEEP):
                    nodes = self._children(nodes, row_offsets, flat_matrix)
                leaves[active] = nodes
                active = active.compress(self.left[nodes] != nodes)
        return leaves

    def predict(
        self, matrix: np.ndarray, sizes: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return one row of predictions per n in ``sizes``, using the first n trees. Defaults to all trees."""
        sizes = np.array([self.roots.size] if sizes is None else sizes)
        by_column = self._has_small_trees and len(matrix) >= _MIN_COLUMN_ROWS
        compute_sums = self._sums_by_column if by_column else self._sums_by_row
        sums = compute_sums(matrix, sizes)
        if self.base is not None:
            return self.base + sums
        return np.clip(sums / sizes[:, None], self.value.min(), self.value.max())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_feature_matrix(columns))[0])

        return df.withColumn(
            PREDICTED, predict(*(F.col(name).cast("double") for name in self.features))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as Parquet. The target directory must not already exist."""
        create_local_dataframe(
            spark, [list(self.as_record().values())], ENSEMBLE_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load a model written by :meth:`save`."""
        return cls.from_table(
            spark.read.schema(ENSEMBLE_SCHEMA).parquet(path).toArrow()
        )[0]

    @property
    def _has_small_trees(self) -> bool:
        return self.left.size <= _MAX_COLUMN_NODES * self.roots.size

    def _sums_by_row(self, matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        n_blocks = 1 + len(matrix) * self.roots.size // _PAIRS_PER_BLOCK
        block_sums = (
            np.cumsum(self.value[self.leaves(block)], axis=0)
            for block in np.array_split(matrix, n_blocks)
        )
        return (
            np.hstack([running_sum[sizes - 1] for running_sum in block_sums])
            * (sizes > 0)[:, None]
        )

    def _sums_by_column(self, matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        left = self.left.tolist()

        def traverse(node: int) -> tuple[list[int], np.ndarray]:
            """Return the leaves under ``node`` and each row's index into that list."""
            if left[node] == node:
                return [node], np.uint8(0)
            (left_leaves, left_idx), (right_leaves, right_idx) = traverse(
                left[node]
            ), traverse(left[node] + 1)
            right_offset = np.min_scalar_type(
                len(left_leaves) + len(right_leaves)
            ).type(len(left_leaves))
            goes_right = (columns[self.feature[node]] >= self.threshold[node]).view(
                np.uint8
            )
            return left_leaves + right_leaves, left_idx + goes_right * (
                right_idx + right_offset - left_idx
            )

        running_sum = np.zeros(len(matrix))
        requested_sizes = set(sizes.tolist())
        sums = {0: running_sum.copy()}
        for size, root in enumerate(self.roots[: max(requested_sizes)], 1):
            leaves, leaf_idx = traverse(root)
            running_sum += self.value[leaves].take(leaf_idx)
            if size in requested_sizes:
                sums[size] = running_sum.copy()
        return np.array([sums[size] for size in sizes])

    def _children(
        self, nodes: np.ndarray, row_offsets: np.ndarray, flat_matrix: np.ndarray
    ) -> np.ndarray:
        """Return the child node each row is routed to. ``row_offsets`` gives each row's start in ``flat_matrix``."""
        feature, threshold, left = (
            arr.take(nodes, mode="wrap")
            for arr in (self.feature, self.threshold, self.left)
        )
        return np.add(
            left, flat_matrix[row_offsets + feature] >= threshold, dtype=np.intp
        )


def to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a float matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)
