"""Training data materialized as blocks of packed arrays, which tasks read without per-row deserialization."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.trees.binning import BIN_DTYPE, Grid
from barlytics.models.trees.ensemble import to_feature_matrix
from barlytics.models.trees.packing import pack, unpack
from barlytics.schema import FOLD, LABEL
from barlytics.session import ddl_to_arrow_schema
from barlytics.sources.scratch import materialize

BLOCK_SCHEMA = "block int, tag binary, fold binary, bins binary, label binary"

MAX_BLOCK_ROWS = 65_536
_MIN_BLOCKS = 8


class Block(NamedTuple):
    """Training rows sorted by label. ``tag`` holds the row numbers; ``bins`` has shape ``(n_features, n_rows)``."""

    number: int
    tag: np.ndarray
    fold: np.ndarray
    bins: np.ndarray
    label: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Block":
        """Deserialize a block from a ``BLOCK_SCHEMA`` record."""
        row_ids = unpack(record["tag"], np.int64)
        fold = unpack(record["fold"], np.int32)
        bins = unpack(record["bins"], BIN_DTYPE).reshape(-1, row_ids.size)
        return cls(record["block"], row_ids, fold, bins, unpack(record["label"], float))

    @classmethod
    def joined(cls, block_id: int, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks in the given order."""
        return cls(
            block_id,
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in list(zip(*blocks, strict=True))[1:]
            ),
        )

    def as_record(self) -> dict[str, Any]:
        """Serialize the block to a ``BLOCK_SCHEMA`` record."""
        return {
            "block": self.number,
            **{name: pack(getattr(self, name)) for name in self._fields[1:]},
        }

    def cells(self, n_bins: int) -> np.ndarray:
        """Return the flat histogram cell index of every value, with shape ``(n_rows, n_features)``."""
        cells = self.bins.T + np.arange(len(self.bins)) * n_bins
        return np.ascontiguousarray(cells, np.min_scalar_type(len(self.bins) * n_bins))

    def only(self, indices: np.ndarray) -> "Block":
        """Return a block containing the rows at the given indices."""
        return Block(
            self.number,
            *(column.take(indices, axis=-1, mode="wrap") for column in self[1:]),
        )


@dataclass(frozen=True)
class Blocks:
    """A dataset of ``n_rows`` rows, binned with ``grid`` and stored in ``table`` as blocks of ``block_rows`` rows."""

    table: DataFrame
    grid: Grid
    n_rows: int
    block_rows: int

    @classmethod
    def store(
        cls,
        numbered_df: DataFrame,
        n_rows: int,
        grid: Grid,
        block_rows: int | None = None,
    ) -> "Blocks":
        """Split rows into blocks by their ``number`` column and materialize them. Boundaries depend only on row count.

        Rows are binned and packed map-side, so only block fragments are shuffled.
        """
        block_size = min(block_rows or math.ceil(n_rows / _MIN_BLOCKS), MAX_BLOCK_ROWS)
        schema = ddl_to_arrow_schema(BLOCK_SCHEMA)

        def pack_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_ids, fold, label = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("number", FOLD, LABEL)
                )
                rows = Block(
                    0,
                    row_ids,
                    fold,
                    grid.bins(to_feature_matrix(batch.select(grid.features).columns)).T,
                    label,
                )
                block_ids = row_ids // block_size
                fragments = (
                    rows.only(np.flatnonzero(block_ids == n))._replace(number=int(n))
                    for n in np.unique(block_ids)
                )
                yield pa.RecordBatch.from_pylist(
                    [fragment.as_record() for fragment in fragments], schema
                )

        def merge_fragments(fragments: pa.Table) -> pa.Table:
            block = Block.joined(
                fragments["block"][0].as_py(),
                list(map(Block.from_record, fragments.to_pylist())),
            )
            return pa.Table.from_pylist(
                [block.only(np.argsort(block.tag)).as_record()], schema
            )

        by_block = numbered_df.mapInArrow(pack_fragments, BLOCK_SCHEMA).groupBy("block")
        return cls(
            materialize(
                by_block.applyInArrow(merge_fragments, BLOCK_SCHEMA),
                "blocks",
                bulky=True,
            ),
            grid,
            n_rows,
            block_size,
        )

    @property
    def n_blocks(self) -> int:
        """The number of blocks."""
        return math.ceil(self.n_rows / self.block_rows)
