"""Checkpointed streaming sinks that resume after a restart without losing or duplicating rows.

Every job takes a trigger interval such as ``"1 minute"``. Without one, it processes the available data and then
stops. No job sets a watermark, because duplicates and corrections must be handled however late they arrive. State
therefore grows without bound, and is kept on disk in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlytics.session import setting

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_to_table(
    df: DataFrame, output_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the stream to the Parquet table ``name``. Spark's file sink commits each micro-batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
    return _start_query(df.sparkSession, writer, output_dir, name, trigger_interval)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], None],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to ``handler``, which must be idempotent."""
    return start_foreach_batch_with_id(
        df, lambda batch_df, _: handler(batch_df), output_dir, name, trigger_interval
    )


def start_foreach_batch_with_id(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but also pass the batch ID. Each micro-batch is cached so it is read only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        name,
        trigger_interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with setting(spark, _STATE_STORE, spark.conf.get(_STATE_STORE, _ROCKSDB)):
        return configured_writer.option(
            "checkpointLocation", f"{output_dir}/checkpoints/{name}"
        ).start()
