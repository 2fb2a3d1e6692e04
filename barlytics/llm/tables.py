"""Helpers for corpus tables and for the intermediate tables that operators checkpoint to shared storage."""

import json
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.session import setting
from barlytics.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless already configured. Batches use off-heap memory.

    Plans are evaluated lazily, so the setting is left on the session. Only predefined queries call this; operators
    never do.
    """
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, so other columns are pruned and cannot collide with an operator's columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def sample_by_id(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest ``doc_id`` hashes, sorting only about twice that many."""
    scaled_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash * df.count() <= 2 * sample_size + 20)
        .orderBy(scaled_hash, "doc_id")
        .limit(sample_size)
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow corpus-scale table, to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from tuples as a single SQL literal, bypassing Python workers and Arrow."""
    columns = StructType.fromDDL(schema_ddl).names
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema_ddl}>>"))
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each query's shuffle files are deleted as soon as the query finishes."""
    return setting(spark, _SHUFFLE_CLEANUP, "true")


def checkpoint_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and delete its upstream shuffle files.

    Downstream stages recover from the checkpoint if an executor is lost, so those files would only waste disk space.
    """
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, name)
