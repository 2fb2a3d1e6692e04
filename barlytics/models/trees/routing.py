"""Route rows through trees stored in a table, using a single lazy, stateless query plan.

1. Rows are hash-partitioned into shards (``home``). Each shard deduplicates and indexes its feature vectors, then
   routes them through the top levels of the trees.
2. When a vector reaches a leaf that links to another bundle, one request is emitted for all trees that lead there.
   A shard's requests for a bundle are sent as one compressed message. The messages for a bundle are packed into a
   payload row (``parcel``), which is joined with the bundle. Each tier of bundles takes one such hop. For trees
   trained on binned features, requests contain only the bin indices.
3. Responses are sent back as messages of integers. The originating shard sums them and attaches the results to the
   input rows, which pass through every hop.

Each step depends only on the set of rows it receives, so task retries produce the same output.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructField, StructType

from barlytics.models.trees.binning import BIN_DTYPE, Grid
from barlytics.models.trees.ensemble import TreeEnsemble, to_feature_matrix
from barlytics.models.trees.packing import (
    pack,
    pack_dictionary,
    unpack,
    unpack_dictionary,
)
from barlytics.models.trees.splits import find_run_starts, stable_sort
from barlytics.session import ddl_to_arrow_schema, get_shuffle_partitions

TREES_PER_GROVE = 16
# Number of low bits in a bundle ID reserved for a root or node index.
NODE_BITS = 20
QUESTIONS_PER_PARCEL = 200_000

_HOMES_PER_PARTITION = 4
_ROWS_PER_SLICE = 32_768
# A payload holds fewer requests if each one visits more than this many trees.
_VISITS_PER_QUESTION = 6

_ARRAYS = {
    "roots": "<i4",
    "feature": "<i4",
    "threshold": "<f8",
    "left": "<i4",
    "value": "<f8",
}
_BINARY_COLUMNS = ", ".join(f"{name} binary" for name in (*_ARRAYS, "link"))
# Models saved without ``is_packed`` store raw arrays.
BUNDLE_SCHEMA = f"bundle long, grove int, {_BINARY_COLUMNS}, is_packed boolean"

# Request messages set ``visits`` and store feature values in ``content``; response messages store their amounts there.
# ``slot`` is the minimum slot in the message, or null for a slice of input rows. Responses and input rows use a
# negative bundle ID, so they match no bundle in the join.
_TRAFFIC_SCHEMA = "bundle long, salt long, n_salts long, home int, slot long, content binary, visits binary"


class Bundle(NamedTuple):
    """A group of subtrees. A leaf's ``link`` is 0 if terminal, or else the next bundle's ID plus a root index in it."""

    trees: TreeEnsemble
    link: np.ndarray | None = None

    @classmethod
    def joined(cls, bundles: Sequence["Bundle"]) -> "Bundle":
        """Concatenate the subtrees of all bundles, preserving their order."""
        links = [
            bundle.links_of(np.arange(bundle.trees.left.size)) for bundle in bundles
        ]
        return cls(
            TreeEnsemble.joined([bundle.trees for bundle in bundles]),
            np.concatenate(links),
        )

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Bundle":
        """Deserialize a bundle from a ``BUNDLE_SCHEMA`` row."""
        link = record["link"] and np.frombuffer(record["link"], "<i8")
        if not record["is_packed"]:
            arrays = (
                np.frombuffer(record[name], dtype) for name, dtype in _ARRAYS.items()
            )
            return cls(TreeEnsemble([], None, *arrays), link)
        roots, codes, deltas = (
            unpack(record[name], "<i4") for name in ("roots", "feature", "left")
        )
        threshold = np.full(codes.size, np.inf)
        left = np.arange(codes.size, dtype=np.int32)
        splits = codes.nonzero()
        threshold[splits], left[splits] = (
            unpack_dictionary(record["threshold"]),
            deltas.cumsum(),
        )
        feature = np.maximum(codes - 1, 0)
        value = unpack_dictionary(record["value"])
        return cls(TreeEnsemble([], None, roots, feature, threshold, left, value), link)

    def as_record(self) -> dict[str, Any]:
        """Serialize to the ``BUNDLE_SCHEMA`` columns after ``grove``, omitting thresholds and children for leaves."""
        trees = self.trees
        is_split = trees.left != np.arange(trees.left.size)
        return {
            "roots": pack(trees.roots.astype("<i4")),
            "feature": pack(np.where(is_split, trees.feature + 1, 0).astype("<i4")),
            "threshold": pack_dictionary(trees.threshold[is_split]),
            "left": pack(np.diff(trees.left[is_split], prepend=0).astype("<i4")),
            "value": pack_dictionary(trees.value),
            "link": None if self.link is None else self.link.astype("<i8").tobytes(),
            "is_packed": True,
        }

    def links_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the links of the given nodes."""
        return np.zeros(nodes.size, np.int64) if self.link is None else self.link[nodes]


@dataclass(frozen=True)
class LeafAggregation:
    """An aggregation over the leaves that a row reaches in the first ``class_of_tree.size`` trees.

    ``measure`` maps each leaf's value and ID to ``width`` integers. These are summed by row and tree class, and
    ``finish`` converts the sums to the output columns declared in ``ddl``.
    """

    class_of_tree: np.ndarray
    width: int
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], list[pa.Array]]
    ddl: str

    @property
    def n_classes(self) -> int:
        """The number of tree classes."""
        return int(self.class_of_tree.max()) + 1


def route_to_leaves(
    rows: DataFrame,
    features: Sequence[str],
    top: Bundle,
    bundles: DataFrame,
    n_hops: int,
    aggregation: LeafAggregation,
    grid: Grid | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the aggregation's columns to a batch or streaming DataFrame. Each shard is part of one shuffle partition.

    If given, ``grid`` must contain all split thresholds, and ``keep`` limits the input columns carried to the output.
    """
    agg_schema = StructType.fromDDL(aggregation.ddl)
    input_df = rows.drop(*agg_schema.names)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    result_schema = StructType(
        [StructField("row", input_df.select(*keep or "*").schema), *agg_schema]
    ).toNullable()
    schemas = ddl_to_arrow_schema(_TRAFFIC_SCHEMA), to_arrow_schema(result_schema)
    router = _TreeRouter(
        aggregation, grid, len(features), n_partitions * _HOMES_PER_PARTITION, *schemas
    )

    def dispatch_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return router.depart(top, pa.Table.from_batches(batches))

    def merge_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return router.arrive(batches)

    # Include the source partition ID in the hash to spread duplicate rows across shards and reduce skew.
    hash_cols = [
        F.col("row")[field.name]
        for field in input_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    shard = F.pmod(
        F.hash(*hash_cols, F.spark_partition_id()), F.lit(router.n_homes)
    ).alias("home")
    feature_cols = [
        F.col(f"row.{name}").cast("double").alias(f"x{i}")
        for i, name in enumerate(features)
    ]
    row_col = (
        F.struct(*(f"row.{name}" for name in keep)).alias("row") if keep else "row"
    )
    sharded_df = (
        input_df.select(F.struct("*").alias("row"))
        .select(shard, "row")
        .repartition(n_partitions, "home")
    )
    df = (
        sharded_df.select("home", row_col, *feature_cols)
        .groupBy("home")
        .applyInArrow(dispatch_requests, _TRAFFIC_SCHEMA)
    )
    for _ in range(n_hops):
        payloads_df = df.groupBy("bundle", "salt").applyInArrow(
            _pack_payload, "bundle long, parcel binary"
        )
        df = payloads_df.join(bundles.drop("grove"), "bundle", "left").mapInArrow(
            router.visit, _TRAFFIC_SCHEMA
        )
    result_df = (
        df.select("home", "slot", "content")
        .groupBy("home")
        .applyInArrow(merge_responses, result_schema)
    )
    return result_df.select("row.*", *agg_schema.names)


class _Questions(NamedTuple):
    """Routing requests: feature vectors, each with its shard (``home``) and first ``slot``, and their subtree visits.

    Each visit has a vector index (``line``), a ``root`` and a tree class. ``rarity`` is the inverse sampling fraction:
    the batch holds one in ``rarity`` of all comparable vectors.
    """

    home: np.ndarray
    slot: np.ndarray
    matrix: np.ndarray
    line: np.ndarray
    root: np.ndarray
    tree_class: np.ndarray
    rarity: float

    def only(self, visits: np.ndarray) -> "_Questions":
        """Select the given visits, keeping all feature vectors."""
        return self._replace(
            line=self.line[visits],
            root=self.root[visits],
            tree_class=self.tree_class[visits],
        )


@dataclass(frozen=True)
class _TreeRouter:
    """The routing steps that run on executors."""

    reading: LeafAggregation
    grid: Grid | None
    n_features: int
    n_homes: int
    traffic_schema: pa.Schema
    result_schema: pa.Schema

    def depart(self, top: Bundle, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Emit a shard's input rows as messages, then route its distinct feature vectors through the top bundle."""
        shard = rows["home"][0].as_py()
        classes = self.reading.class_of_tree
        matrix = np.ascontiguousarray(
            self._as_sent(to_feature_matrix(rows.columns[2:]))
        )
        distinct, inverse = np.unique(
            matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
        )
        indexed_rows = pa.table({"row": rows["row"], "number": inverse})
        for start in range(0, rows.num_rows, _ROWS_PER_SLICE):
            content = [_serialize_table(indexed_rows.slice(start, _ROWS_PER_SLICE))]
            yield self._traffic(
                bundle=[-1 - shard], salt=[start], home=[shard], content=content
            )

        matrix = distinct.view(matrix.dtype).reshape(distinct.size, -1)
        for chunk in np.array_split(
            np.arange(distinct.size), 1 + distinct.size // _ROWS_PER_SLICE
        ):
            vector_fields = (
                np.full(chunk.size, shard),
                chunk * self.reading.n_classes,
                matrix[chunk],
            )
            for tree_group in np.split(
                np.arange(classes.size),
                range(TREES_PER_GROVE, classes.size, TREES_PER_GROVE),
            ):
                vector_idx = np.arange(chunk.size).repeat(tree_group.size)
                tree = np.tile(tree_group, chunk.size)
                scale = self.n_homes * distinct.size / chunk.size
                yield from self._descend(
                    top,
                    0,
                    _Questions(*vector_fields, vector_idx, tree, classes[tree], scale),
                )

    def visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each payload through its joined bundle. Payloads of responses or input rows are only unpacked."""
        for record in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            payload = pa.ipc.open_stream(record["parcel"]).read_all()
            if record["bundle"] < 0:
                yield from payload.cast(self.traffic_schema).to_batches()
                continue
            messages = payload.sort_by([("home", "ascending"), ("slot", "ascending")])
            entries, slot, sizes = _decode_messages(
                messages["content"], self._question_type
            )
            visits = np.concatenate(
                [unpack(packed, "<i4") for packed in messages["visits"].to_pylist()]
            )
            classes, root = np.divmod(visits, 1 << NODE_BITS)
            shard = messages["home"].to_numpy().repeat(sizes)
            idx = np.arange(slot.size).repeat(entries["n_visits"])
            requests = _Questions(
                shard,
                slot,
                entries["values"],
                idx,
                root,
                classes,
                messages["n_salts"].to_numpy().max(),
            )
            # Process one subtree at a time for CPU cache locality.
            requests = requests.only(stable_sort(root)[1])
            yield from self._descend(
                Bundle.from_record(record), record["bundle"], requests
            )

    def arrive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a shard's responses and yield its input rows with the resulting columns."""
        n_classes = self.reading.n_classes
        width = self.reading.width
        slices, sums = [], np.zeros((0, width), np.int64)
        for batch in batches:
            slices += batch["content"].filter(batch["slot"].is_null()).to_pylist()
            for message in (
                batch["content"].filter(batch["slot"].is_valid()).to_pylist()
            ):
                responses = unpack(message, self._answer_type)
                slot = responses["step"].cumsum()
                n_slots = (slot.max() // n_classes + 1) * n_classes
                if n_slots > len(sums):
                    sums = np.pad(sums, [(0, 2 * n_slots - len(sums)), (0, 0)])
                for column, amounts in zip(sums.T, responses["amounts"].T, strict=True):
                    np.add.at(column, slot, amounts)
        for rows in (
            rows for serialized in slices for rows in pa.ipc.open_stream(serialized)
        ):
            columns = self.reading.finish(
                sums.reshape(-1, n_classes, width)[rows["number"].to_numpy()]
            )
            yield pa.record_batch(
                [rows["row"], *columns], self.result_schema.names
            ).cast(self.result_schema)

    @property
    def _question_type(self) -> np.dtype:
        values_field = "values", BIN_DTYPE if self.grid else "<f8", (self.n_features,)
        return np.dtype([("step", "<i8"), ("n_visits", "<i4"), values_field])

    @property
    def _answer_type(self) -> np.dtype:
        return np.dtype([("step", "<i8"), ("amounts", "<i8", (self.reading.width,))])

    def _as_sent(self, matrix: np.ndarray) -> np.ndarray:
        """Encode features for the shuffle, as bins if there is a grid. Missing values go left at every split."""
        return self.grid.bins(matrix) * ~np.isnan(matrix) if self.grid else matrix

    def _descend(
        self, bundle: Bundle, bundle_id: int, requests: _Questions
    ) -> Iterator[pa.RecordBatch]:
        """Traverse a bundle, yielding responses for terminal leaves and forwarding requests for linked leaves."""
        values = (
            self.grid.lowest_values(requests.matrix) if self.grid else requests.matrix
        )
        leaf = bundle.trees.leaves_from(
            bundle.trees.roots[requests.root], requests.line, values
        )
        link = bundle.links_of(leaf)
        if (terminal := np.flatnonzero(link == 0)).size:
            amounts = self.reading.measure(
                bundle.trees.value[leaf[terminal]], bundle_id + leaf[terminal]
            )
            yield self._answers(requests.only(terminal), amounts, bundle_id)
        if (linked := np.flatnonzero(link)).size:
            yield self._passed_on(requests.only(linked), link[linked])

    def _answers(
        self, requests: _Questions, amounts: np.ndarray, bundle_id: int
    ) -> pa.RecordBatch:
        """Build one message per shard, with a response per vector and tree class. Salting keeps payloads small."""
        n_classes = self.reading.n_classes
        n_trees = self.reading.class_of_tree.size
        order, starts = _argsort_groups(requests.line * n_classes + requests.tree_class)
        first_visits = requests.only(order[starts])
        responses = np.empty(starts.size, self._answer_type)
        responses["amounts"] = np.add.reduceat(amounts[order], starts)
        shard = requests.home[first_visits.line]
        slot = requests.slot[first_visits.line] + first_visits.tree_class
        offsets = find_run_starts(shard)
        shard = shard[offsets]
        min_slot = np.minimum.reduceat(slot, offsets)
        content = _encode_messages(responses, slot, offsets)
        salt = -1 - ((bundle_id >> NODE_BITS) + min_slot) % n_trees
        return self._traffic(
            bundle=-1 - shard, salt=salt, home=shard, slot=min_slot, content=content
        )

    def _passed_on(self, requests: _Questions, link: np.ndarray) -> pa.RecordBatch:
        """Build one message per shard and target bundle, with a request for each feature vector routed there."""
        target, root = np.divmod(link, 1 << NODE_BITS)
        order, starts = _argsort_groups(target * requests.home.size + requests.line)
        visits = ((requests.tree_class << NODE_BITS) + root)[order].astype("<i4")
        vector_idx = requests.line[order[starts]]
        target = target[order[starts]]
        entries = np.empty(vector_idx.size, self._question_type)
        entries["n_visits"], entries["values"] = (
            np.diff(starts, append=visits.size),
            requests.matrix[vector_idx],
        )
        shard = requests.home[vector_idx]
        slot = requests.slot[vector_idx]
        run_starts = find_run_starts(target)
        offsets = np.union1d(run_starts, find_run_starts(shard))
        # These vectors are a random sample, so they estimate each bundle's load without a global row count.
        load = (
            np.add.reduceat(
                np.maximum(entries["n_visits"] / _VISITS_PER_QUESTION, 1), run_starts
            )
            * requests.rarity
        )
        n_salts = np.ceil(load / QUESTIONS_PER_PARCEL).astype(int)[
            np.searchsorted(run_starts, offsets, "right") - 1
        ]
        min_slot = np.minimum.reduceat(slot, offsets)
        return self._traffic(
            bundle=target[offsets] << NODE_BITS,
            salt=(shard[offsets] + min_slot // self.reading.n_classes) % n_salts,
            n_salts=n_salts,
            home=shard[offsets],
            slot=min_slot,
            content=_encode_messages(entries, slot, offsets),
            visits=list(map(pack, np.split(visits, starts[offsets[1:]]))),
        )

    def _traffic(self, **columns: Sequence) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["home"]))
        arrays = {name: columns.get(name, nulls) for name in self.traffic_schema.names}
        return pa.record_batch(arrays).cast(self.traffic_schema)


def _pack_payload(traffic: pa.Table) -> pa.Table:
    return pa.table(
        {"bundle": traffic["bundle"][:1], "parcel": [_serialize_table(traffic)]}
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _argsort_groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start offset of each run of equal keys in sorted order."""
    sorted_keys, order = stable_sort(key)
    return order, find_run_starts(sorted_keys)


def _encode_messages(
    entries: np.ndarray, slot: np.ndarray, starts: np.ndarray
) -> list[bytes]:
    """Split the entries at ``starts`` and pack each group into a message, delta-encoding the slots in ``step``."""
    entries["step"] = np.diff(slot, prepend=0)
    entries["step"][starts] = slot[starts]
    return list(map(pack, np.split(entries, starts[1:])))


def _decode_messages(
    letters: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Unpack messages and return their entries, the decoded slots, and the number of entries per message."""
    decoded = [unpack(message, dtype) for message in letters.to_pylist()]
    entries = np.concatenate([chunk.view(np.uint8) for chunk in decoded]).view(dtype)
    return (
        entries,
        np.concatenate([chunk["step"].cumsum() for chunk in decoded]),
        [chunk.size for chunk in decoded],
    )
