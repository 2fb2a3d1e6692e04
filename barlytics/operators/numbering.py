"""Consecutive row numbers without a global window, using only Spark SQL functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def assign_global_row_numbers(
    df: DataFrame, order: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Assign zero-based row numbers in ascending ``order``, with nulls last.

    Returns a DataFrame of ``row`` (a struct of all input columns) and ``number``, and the total row count. Ties are
    broken by a row hash, so only identical rows can swap numbers between runs. The sorted partitions are materialized
    before they are counted, so losing an executor cannot change their boundaries afterwards.
    """
    row = F.struct("*")
    is_hashable = not any(
        type_name in df.schema.simpleString() for type_name in ("map<", "variant")
    )
    # Break remaining ties by source partition, so that large groups of duplicates spread over several partitions.
    tie_breakers = (
        F.xxhash64(row if is_hashable else F.to_json(row)),
        F.spark_partition_id(),
    )
    sort_keys = {f"key_{i}": key for i, key in enumerate([*order, *tie_breakers])}
    sort_order = [F.asc_nulls_last(name) for name in sort_keys]
    sorted_df = materialize(
        df.select(
            row.alias("row"), *(key.alias(name) for name, key in sort_keys.items())
        )
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select("row", F.monotonically_increasing_id().alias("address")),
        "ordered",
    ).withColumn("part", F.shiftright("address", _ROW_OFFSET_BITS))
    # This unpartitioned window sees only one row per shuffle partition.
    offsets = (
        sorted_df.groupBy("part")
        .count()
        .select("part", sum_preceding_counts(Window.orderBy("part")).alias("offset"))
    )
    row_number = F.col("offset") + F.col("address") % (1 << _ROW_OFFSET_BITS)
    # Every partition has an offset, but a left join lets the optimizer drop the join when the numbers are unused.
    return (
        sorted_df.join(F.broadcast(offsets), "part", "left").select(
            "row", row_number.alias("number")
        ),
        sorted_df.count(),
    )


def sum_preceding_counts(order: WindowSpec) -> Column:
    """Return the running sum of the ``count`` column over the window, excluding the current row."""
    return F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "count"
    )
