"""Deterministic shuffling and sharding with a Feistel permutation of global row numbers, using only SQL functions.

The permutation depends only on the seed and the row count, so each row's shard and slot can be computed
independently (Black and Rogaway 2002, "Ciphers with arbitrary finite domains").
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.numbering import assign_global_row_numbers

FEISTEL_ROUNDS = 6


def shard_rows(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered by the ``order`` columns, nulls last, then assigned round-robin by their permuted row number.
    Shard sizes therefore differ by at most one row, and slots are contiguous from 0. Neither depends on the input
    partitioning. Tied and duplicate rows each get their own slot, and duplicate texts are shuffled like any others.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, n_rows = assign_global_row_numbers(df, [F.col(name) for name in order])
    permuted_df = numbered_df.select(
        "row", permute(F.col("number"), n_rows, seed).alias("position")
    )
    return permuted_df.select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        (F.col("position") % n_shards).cast("int").alias("shard"),
        _integer_divide(F.col("position"), n_shards).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=S/block=B`` and sorted by slot.

    Block B starts at slot ``B * rows_per_file``. Each block is a unit of work, so having a few large shards does not
    limit parallelism. An existing ``block`` column is preserved, and underscores are appended to the partition
    column's name until it is unique.
    """
    block_col = "block"
    while block_col in map(str.lower, sharded_df.columns):
        block_col += "_"
    (
        sharded_df.withColumn(block_col, _integer_divide(F.col("slot"), rows_per_file))
        .repartition("shard", block_col)
        .sortWithinPartitions("shard", block_col, "slot")
        .write.partitionBy("shard", block_col)
        .parquet(path)
    )


def permute(index: Column, size: int, seed: int = 0) -> Column:
    """Apply a seeded pseudorandom permutation to the integers in ``[0, size)``.

    The Feistel network's domain is ``size`` rounded up to a perfect square. Out-of-range results are re-encrypted
    until they fall in range (cycle walking). A walk visits each out-of-range value at most once, so the number of
    such values is a safe iteration limit.
    """
    modulus = isqrt(max(size - 1, 0)) + 1

    def feistel_round(halves: Column, round_number: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed), round_number, halves["right"]), F.lit(modulus)
        )
        return F.struct(
            halves["right"].alias("left"),
            ((halves["left"] + round_hash) % modulus).alias("right"),
        )

    def encrypt(value: Column) -> Column:
        halves = F.struct(
            _integer_divide(value, modulus).alias("left"),
            (value % modulus).alias("right"),
        )
        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
        return F.aggregate(
            rounds,
            halves,
            feistel_round,
            lambda acc: acc["left"] * modulus + acc["right"],
        )

    def cycle_walk(initial: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(initial < size, 0).otherwise(modulus * modulus - size)
        )
        return F.aggregate(
            steps,
            initial,
            lambda value, _: F.when(value < size, value).otherwise(encrypt(value)),
        )

    return F.transform(F.array(encrypt(index.cast("long"))), cycle_walk)[0]


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
