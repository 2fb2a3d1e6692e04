"""Scratch tables for intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import gc
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barlytics.sources.folders import HadoopPath, write_table

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "open_scope", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, grouped by application so that it is easy to expire."""
    return f"{_get_checkpoint_dir(spark)}/barlytics-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str, bulky: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table that is deleted on application exit, and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. A :class:`ScratchScope` can delete the
    table earlier.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    materialized_df = write_table(rows, path, bulky)
    table_path = HadoopPath(rows.sparkSession, path)
    table_path.remove_at_exit()
    if scope := _active_scope.get():
        scope._tables.append(table_path)
    return materialized_df


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete unreferenced shuffle files.

    Spark only detects them after a JVM garbage collection, which rarely happens on a lightly loaded driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class ScratchScope:
    """Context manager that tracks the scratch tables created by :func:`materialize` in the current thread.

    Multi-step jobs use it to keep only the latest step on disk. Tables created before entering the scope are never
    deleted by it, and tables remaining on exit are transferred to the parent scope.
    """

    def __init__(self):
        self._tables: list[HadoopPath] = []

    def __enter__(self) -> "ScratchScope":
        self._entry = _active_scope.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scope.reset(self._entry)
        if parent_scope := _active_scope.get():
            parent_scope._tables += self._tables
        self._tables = []

    def keep_newest(self, count: int = 1) -> None:
        """Delete all but the latest ``count`` tables in this scope. Deleted tables must not be read afterwards."""
        while len(self._tables) > count:
            self._tables.pop(0).remove()

    def discard(self, rows: DataFrame) -> None:
        """Delete the tables in this scope that ``rows`` reads from. They must not be read afterwards."""
        input_dir_names = {file.split("/")[-2] for file in rows.inputFiles()}
        for table in [
            table for table in self._tables if table.name() in input_dir_names
        ]:
            self._tables.remove(table)
            table.remove()

    def clear(self) -> None:
        """Delete all tables in this scope."""
        self.keep_newest(0)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlytics-"))
    return sc.getCheckpointDir()
