"""All-reduce for concurrent barrier tasks that aggregate partial sums many times within one Spark job.

Spark's ``allGather`` works everywhere, but it waits a whole second per call, and one coordinator sends every message to
every task. When Arrow can open the shared checkpoint directory, the sums are merged through small files there instead.
Like all barrier stages, these require dynamic allocation to be disabled.
"""

import base64
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark import BarrierTaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from barlytics.sources.folders import HadoopPath
from barlytics.sources.scratch import materialize, new_scratch_path

_log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4
MAX_GATHERED_BYTES = 1 << 25
PARTS_PER_MERGE = 16


class Reduction(Protocol):
    """An aggregation across barrier tasks. Partial and final results are flat arrays of doubles."""

    def merge(self, partials: Sequence[np.ndarray], /) -> np.ndarray:
        """Merge several partial results into one."""

    def decide(self, whole: np.ndarray, /) -> np.ndarray:
        """Compute the final result that every task receives from the fully merged partials."""


class SumReduction:
    """A reduction that sums all partial results."""

    def merge(self, partials: Sequence[np.ndarray]) -> np.ndarray:
        """Return the element-wise sum of the partial results."""
        return sum(partials)

    def decide(self, whole: np.ndarray) -> np.ndarray:
        """Return the merged sum unchanged."""
        return whole


class Communicator(Protocol):
    """A task's interface for collective communication within a barrier stage."""

    member: int

    def pool(
        self, partials: Sequence[np.ndarray], reductions: Sequence[Reduction]
    ) -> list[np.ndarray]:
        """Contribute one partial result to each reduction and block until the final results are available.

        Every task must call this the same number of times. A task that finalizes the n-th reduction does so on every call.
        """


BarrierTaskFn = Callable[
    [Communicator, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def get_barrier_task_count(spark: SparkSession, n_blocks: int) -> int:
    """Return the number of tasks that can run concurrently, capped at the number of blocks and at least 1."""
    context = spark.sparkContext._jsc.sc()
    slots = context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )
    return max(min(slots, n_blocks), 1)


def run_barrier_stage(
    rows: DataFrame, n_slabs: int, task_fn: BarrierTaskFn, schema: str
) -> DataFrame:
    """Partition the rows by ``slab``, run ``task_fn`` in each barrier task, and materialize the output.

    Spark does not retry a barrier stage that writes. If a task fails, the stage is resubmitted on the remaining slots.
    """
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return _run_once(rows, n_slabs, task_fn, schema)
        except (Py4JJavaError, PySparkException) as error:
            if "barrier" not in str(error).lower():
                raise
            _log.warning(
                "A barrier task failed, so its stage starts again: %.500s", error
            )
    return _run_once(rows, n_slabs, task_fn, schema)


def _run_once(
    rows: DataFrame, n_slabs: int, task_fn: BarrierTaskFn, schema: str
) -> DataFrame:
    spark = rows.sparkSession
    n_tasks = get_barrier_task_count(spark, n_slabs)
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "sums"))
    fs_and_path = _open_with_arrow(scratch_dir.uri())

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()
        return task_fn(
            (
                FileCommunicator(context.partitionId(), n_tasks, *fs_and_path)
                if fs_and_path
                else AllGatherCommunicator(context, n_tasks)
            ),
            batches,
        )

    try:
        partitioned_df = rows.repartitionById(n_tasks, "slab")
        return materialize(
            partitioned_df.mapInArrow(run_task, schema, barrier=True),
            "gang",
            bulky=True,
        )
    finally:
        scratch_dir.remove()


def _open_with_arrow(uri: str) -> tuple[fs.FileSystem, str] | None:
    try:
        filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
        filesystem.create_dir(path)
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "Arrow cannot open %s, so sums are pooled by the slower allGather: %s",
            uri,
            error,
        )
        return None
    return filesystem, path


class AllGatherCommunicator:
    """All-reduce in which every task gathers all partials, at most ``MAX_GATHERED_BYTES`` per call, and reduces locally."""

    def __init__(self, context: BarrierTaskContext, size: int):
        self.member = context.partitionId()
        self._context = context
        self._size = size

    def pool(
        self, partials: Sequence[np.ndarray], reductions: Sequence[Reduction]
    ) -> list[np.ndarray]:
        """See :meth:`Communicator.pool`."""
        unsent = (
            ",".join(
                base64.b64encode(partial.tobytes()).decode() for partial in partials
            )
            + "."
        )
        received, chunk_size = [""] * self._size, MAX_GATHERED_BYTES // self._size
        while not all(message.endswith(".") for message in received):
            received = [
                message + chunk
                for message, chunk in zip(
                    received, self._context.allGather(unsent[:chunk_size]), strict=True
                )
            ]
            unsent = unsent[chunk_size:]
        partials_by_task = (
            [
                np.frombuffer(base64.b64decode(encoded))
                for encoded in message[:-1].split(",")
            ]
            for message in received
        )
        return [
            reduction.decide(reduction.merge(gathered))
            for reduction, *gathered in zip(reductions, *partials_by_task, strict=True)
        ]


class FileCommunicator:
    """All-reduce through shared files. Partials are tree-reduced in a fixed order to one root task per reduction."""

    def __init__(self, rank: int, size: int, files: fs.FileSystem, directory: str):
        self.member = rank
        self._size = size
        self._files = files
        self._folder = directory
        self._step = 0

    def pool(
        self, partials: Sequence[np.ndarray], reductions: Sequence[Reduction]
    ) -> list[np.ndarray]:
        """See :meth:`Communicator.pool`."""
        self._step += 1
        pending, stride = dict(enumerate(partials)), 1
        # Ranks are rotated for each reduction, and the task with rotated rank 0 computes the final result.
        ranks = [(self.member - index) % self._size for index in pending]
        while stride < self._size:
            next_stride = stride * PARTS_PER_MERGE
            for index in [index for index in pending if ranks[index] % next_stride]:
                self._post(
                    self._path(self._step, index, ranks[index]), pending.pop(index)
                )
            for index, partial in pending.items():
                senders = range(
                    ranks[index] + stride,
                    min(ranks[index] + next_stride, self._size),
                    stride,
                )
                received = (
                    self._take(self._path(self._step, index, rank)) for rank in senders
                )
                pending[index] = reductions[index].merge([partial, *received])
            stride = next_stride
        for index, merged in pending.items():
            self._post(self._path(self._step, index), reductions[index].decide(merged))
            # Every task has sent a new partial, so all have read the previous result and it is safe to delete.
            if self._step > 1:
                self._files.delete_file(self._path(self._step - 1, index))
        return [
            self._await(self._path(self._step, index))
            for index in range(len(reductions))
        ]

    def _path(self, step: int, reduction_index: int, rank: int = 0) -> str:
        return f"{self._folder}/{step}-{reduction_index}-{rank}"

    def _post(self, path: str, values: np.ndarray) -> None:
        with self._files.open_output_stream(f"{path}-draft") as stream:
            stream.write(values.tobytes())
        self._files.move(f"{path}-draft", path)

    def _await(self, path: str) -> np.ndarray:
        """Poll with backoff until the file exists, then read it. If the sender fails, Spark aborts this task too."""
        start_time = time.monotonic()
        while self._files.get_file_info(path).type == fs.FileType.NotFound:
            time.sleep(min(1e-4 + (time.monotonic() - start_time) / 10, 1.0))
        with self._files.open_input_file(path) as stream:
            return np.frombuffer(stream.read())

    def _take(self, path: str) -> np.ndarray:
        values = self._await(path)
        self._files.delete_file(path)
        return values
