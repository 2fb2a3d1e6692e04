"""SparkSession creation and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def create_local_session(n_cores: int = 8, driver_memory: str = "4g") -> SparkSession:
    """Create a local session with one shuffle partition per core, tuned for many short jobs."""
    return (
        SparkSession.builder.master(f"local[{n_cores}]")
        .appName("barlytics")
        .config("spark.driver.memory", driver_memory)
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.shuffle.partitions", n_cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to partition work that scales with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used to partition work of bounded size."""
    return spark.sparkContext.defaultParallelism


def repartition_by_keys(
    df: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Hash-partition by ``keys`` with an explicit partition count, so AQE does not coalesce the partitions."""
    spark = df.sparkSession
    return df.repartition(
        max(get_shuffle_partitions(spark), tasks_per_core * get_parallelism(spark)),
        *keys,
    )


def repartition_and_group(
    df: DataFrame, *keys: str, tasks_per_core: int = 1
) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, for groups that are expensive relative to their size."""
    return repartition_by_keys(df, *keys, tasks_per_core=tasks_per_core).groupBy(*keys)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that a task's output must match."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from a few tuples, such as scores or coefficients. Reading it launches no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so stages with few tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that evaluates ``func`` lazily and caches the result for concurrent actions."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
