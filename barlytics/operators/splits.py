"""Train/test splits and cross-validation folds, over each symbol's daily rows or over a whole table.

Randomness comes from hashing the seed with each row's key or content. Results are deterministic across runs and task
retries, regardless of the order or partitioning of the input.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.numbers import ceil_fraction
from barlytics.functions.windows import symbol_history_window
from barlytics.operators.numbering import assign_global_row_numbers
from barlytics.schema import (
    BAR_KEY,
    EXACT_TIME_FORMATS,
    FOLD,
    SPLIT,
    SYMBOL,
    TEST,
    TRADE_DATE,
    TRAIN,
)
from barlytics.session import get_shuffle_partitions
from barlytics.sources.scratch import materialize

SEED = 42
N_FOLDS = 3

# Minimum number of rows required to fit a per-symbol model.
MIN_ROWS_PER_MODEL = 20

COPIES_PER_TASK = 100_000
# Sort keys more than this many standard deviations from the expected cutoff are accepted or rejected without ranking.
WAITING_DEVIATIONS = 6.0


def split_at_random(
    rows: DataFrame, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Randomly assign exactly ``test_share`` of each symbol's rows, rounded up, to the test split."""
    return _hold_out_last(rows, _random_order_window("split", seed), test_share)


def split_by_time(rows: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Assign the most recent ``test_share`` of each symbol's rows, rounded up, to the test split."""
    return _hold_out_last(rows, symbol_history_window(), test_share)


def split_keyless_rows(
    rows: DataFrame, test_share: float = 0.3, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split a table with no key into ``(train, test)``, holding out exactly ``test_share`` of the rows, rounded up.

    Duplicate rows are counted and numbered so that each gets its own random sort key. The rows with the smallest keys
    form the test set. The cutoff is found without a global sort (Meng 2013, "Scalable simple random sampling").
    """
    _validate_test_fraction(test_share)
    content_hash = F.unhex(F.sha2(F.to_json("row", EXACT_TIME_FORMATS), 256)).alias(
        "content"
    )
    grouped = rows.select(F.struct("*").alias("row")).groupBy(content_hash)
    row_counts = materialize(
        grouped.agg(F.first("row").alias("row"), F.count("*").alias("count")),
        "distinct-rows",
    )
    n_rows = row_counts.agg(F.sum("count")).first()[0]
    if not n_rows:
        return row_counts.select("row.*"), row_counts.select("row.*")

    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "content", "copy").alias("draw"), "content", "copy"
    ).alias("ticket")
    keyed = _explode_duplicates(row_counts).select("row", sort_key)
    cutoff = _nth_sort_key(
        keyed.select("ticket"), math.ceil(n_rows * Fraction(str(test_share))), n_rows
    )
    return keyed.filter(F.col("ticket") > cutoff).select("row.*"), keyed.filter(
        F.col("ticket") <= cutoff
    ).select("row.*")


def get_train_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.filter(F.col(SPLIT) == TRAIN)


def get_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return rows.filter(F.col(SPLIT) == TEST)


def filter_symbols_by_min_rows(
    rows: DataFrame, min_rows: int, split: str | None = None
) -> DataFrame:
    """Keep all rows of symbols that have at least ``min_rows`` rows, counting only those in ``split`` if it is set."""
    in_split = F.lit(True) if split is None else F.col(SPLIT) == split
    has_min_rows = F.count_if(in_split).over(Window.partitionBy(SYMBOL)) >= min_rows
    return rows.withColumn("_enough", has_min_rows).filter("_enough").drop("_enough")


def with_contiguous_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign each symbol's rows to contiguous, zero-based folds in date order. Earlier folds take the remainder."""
    return rows.withColumn(FOLD, F.ntile(n_folds).over(symbol_history_window()) - 1)


def with_pooled_contiguous_folds(
    rows: DataFrame, order: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign all rows to contiguous, zero-based folds in the given order. Earlier folds take the remainder."""
    numbered, n_rows = assign_global_row_numbers(rows, [F.col(name) for name in order])
    starts = [
        fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
        for fold in range(n_folds)
    ]
    return numbered.select(
        "row.*",
        (sum((F.col("number") >= start).cast("int") for start in starts) - 1).alias(
            FOLD
        ),
    )


def with_shuffled_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign each symbol's rows to folds whose sizes differ by at most one."""
    return rows.withColumn(
        FOLD, F.ntile(n_folds).over(_random_order_window("fold", seed)) - 1
    )


def with_hashed_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each row to a fold by hash, avoiding a shuffle. Fold sizes are roughly equal on a pooled table."""
    return rows.withColumn(FOLD, F.pmod(draw("fold", seed), F.lit(n_folds)).cast("int"))


def draw(namespace: str, seed: int = SEED) -> Column:
    """Return a deterministic pseudorandom 64-bit integer for each bar. Different namespaces give independent values."""
    return F.xxhash64(F.lit(seed), F.lit(namespace), *BAR_KEY)


def _random_order_window(namespace: str, seed: int) -> WindowSpec:
    return Window.partitionBy(SYMBOL).orderBy(draw(namespace, seed), TRADE_DATE)


def _hold_out_last(rows: DataFrame, window: WindowSpec, test_share: float) -> DataFrame:
    _validate_test_fraction(test_share)
    n_rows = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_test = F.row_number().over(window) > n_rows - ceil_fraction(n_rows, test_share)
    return rows.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def _validate_test_fraction(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times with a ``copy`` index, batching large counts across tasks to avoid skew."""
    is_hot_key = F.col("count") > COPIES_PER_TASK
    last_index = F.col("count") - 1
    batches = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_TASK)))
    )
    hot_batches = batches.filter(is_hot_key).repartition(
        get_shuffle_partitions(row_counts.sparkSession), "content", "first"
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + COPIES_PER_TASK - 1, last_index)
    )
    return (
        batches.filter(~is_hot_key)
        .union(hot_batches)
        .withColumn("copy", F.explode(copy_indices))
    )


def _nth_sort_key(sort_keys: DataFrame, rank: int, n_rows: int) -> Column:
    """Return the sort key with the given one-based ``rank``.

    The keys are uniformly distributed, so only the few candidates near the expected quantile need to be sorted.
    """
    quantile, n_stddevs = F.col("ticket.draw") / 2.0**64 + 0.5, WAITING_DEVIATIONS
    while True:
        lower, upper = (
            rank / n_rows + sign * n_stddevs / math.sqrt(4 * n_rows) for sign in (-1, 1)
        )
        n_accepted, n_not_rejected = sort_keys.agg(
            F.count_if(quantile < lower), F.count_if(quantile <= upper)
        ).first()
        if n_accepted < rank <= n_not_rejected:
            break
        n_stddevs *= 4
    candidates, _ = assign_global_row_numbers(
        sort_keys.filter(quantile.between(lower, upper)), [F.col("ticket")]
    )
    (sort_key,) = (
        candidates.filter(F.col("number") == rank - n_accepted - 1)
        .select("row.ticket")
        .first()
    )
    return F.struct(*map(F.lit, sort_key)).cast(sort_keys.schema["ticket"].dataType)
