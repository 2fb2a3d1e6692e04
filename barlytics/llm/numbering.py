"""Consecutive row numbering within arbitrarily large groups, using only built-in SQL functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators.numbering import sum_preceding_counts
from barlytics.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 3


def assign_group_row_numbers(
    df: DataFrame, group_col: Column, id_cols: Sequence[Column]
) -> DataFrame:
    """Assign zero-based row numbers within each non-null ``group_col`` value, ordered by a hash of ``id_cols``.

    Returns ``row``, a struct of all input columns, and ``number``. Each group is salted by hash range, and each range
    is numbered independently and offset by the row count of the preceding ranges. The result does not depend on the
    number of ranges. ``df`` is scanned twice.
    """
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted = df.select(
        F.struct("*").alias("row"),
        group_col.alias("group"),
        F.shiftrightunsigned(F.xxhash64(*id_cols), 1).alias("hash"),
    ).withColumn("salt", F.shiftright(F.shiftright("hash", 32) * n_salts, 31))
    offsets = (
        salted.groupBy("group", "salt")
        .count()
        .select(
            "group",
            "salt",
            sum_preceding_counts(Window.partitionBy("group").orderBy("salt")).alias(
                "offset"
            ),
        )
    )
    local_row_number = (
        F.row_number().over(Window.partitionBy("group", "salt").orderBy("hash")) - 1
    )
    return (
        salted.withColumn("place", local_row_number)
        .join(offsets, ["group", "salt"])
        .select("row", (F.col("offset") + F.col("place")).alias("number"))
    )
