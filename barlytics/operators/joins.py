"""Join helpers for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Caps the broadcast list of hot keys. Any key beyond this limit accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. The join keys must be unique in ``lookup_df``.

    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from a shuffle, but
    ``lookup_df`` is usually aggregated on the same keys. Packing the keys into a struct forces a separate shuffle.
    Spark broadcasts the lookup table instead if it is small enough.
    """
    key_struct = F.struct(*join_keys)
    return df.join(
        lookup_df.withColumn("_key", key_struct).drop(*join_keys),
        key_struct == F.col("_key"),
        how,
    ).drop("_key")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that scales with the data, regardless of Spark's size estimate.

    Spark bases its estimate on file size. Keys and date arrays compress so well that a table of a few megabytes
    can take up gigabytes once it is exploded and hashed.
    """
    return df.hint("merge")


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides so that each salted hot key matches about ``rows_per_salt`` rows.

    Hot-key rows in ``skewed_df`` are salted by a hash of ``hash_cols``, and matching rows in ``other_df`` are replicated
    for every salt. Use this when per-row work is expensive, since AQE only considers a task's input size.
    """
    hot_keys = F.broadcast(
        skewed_df.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup_join(skewed_df, hot_keys, join_keys).withColumn(
        SALT, F.pmod(F.hash(*hash_cols), n_salts)
    )
    replicated = lookup_join(other_df, hot_keys, join_keys).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts")
