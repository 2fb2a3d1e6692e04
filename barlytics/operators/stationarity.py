"""The augmented Dickey-Fuller (ADF) test (Said and Dickey 1984), with a constant and the lag chosen by AIC.

The test regresses the first differences of a series on a constant, the lagged level and lagged differences. It only
needs the triangular QR factor of the regression matrix, and these factors can be merged. A series of any length is
therefore split into chunks that are factorized in parallel, and every candidate lag is evaluated on the merged factor.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.series import Series
from barlytics.schema import SYMBOL, TRADE_DATE
from barlytics.session import ddl_to_arrow_schema, get_shuffle_partitions

SIGNIFICANCE = 0.05
STATIONARY = "stationary"
NON_STATIONARY = "non-stationary"
UNTESTABLE = "untestable"

# MacKinnon (1994), regression with a constant: the p-value is the normal CDF of a polynomial in the statistic, with
# coefficients in ascending order of degree. The left one applies up to _SWITCH_STATISTIC, the right one above it.
_LEFT_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
_RIGHT_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST_STATISTIC = -18.83
_SWITCH_STATISTIC = -1.61
_HIGHEST_STATISTIC = 2.74

CHUNK_VALUES = 16_384
FACTORS_PER_MERGE = 16

# Factorize the regression matrix in batches of rows, because its width grows with the length of the series.
_ROWS_PER_QR_BATCH = 4_096
# Keep output batches small, because a single QR factor of a long series takes most of a megabyte.
_RESULTS_PER_BATCH = 32
_MIN_VALUES = 4
# Normalized columns whose smallest singular value is below this are linearly dependent up to rounding error.
_DEPENDENCE_TOLERANCE = 1e-9
_RESULT_SCHEMA = (
    "used_lag int, n_obs bigint, statistic double, p_value double, verdict string"
)


class _ADFResult(NamedTuple):
    used_lag: int | None = None
    n_obs: int | None = None
    statistic: float | None = None
    p_value: float | None = None
    verdict: str = UNTESTABLE


def adf_per_symbol(bars: DataFrame, column: str) -> DataFrame:
    """Run the ADF test on each symbol's non-null daily values, marking constant or too short series ``untestable``."""

    @F.pandas_udf(_RESULT_SCHEMA)
    def adf_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_adf_from_values, histories), columns=_ADFResult._fields
        )

    return (
        _collect_daily_series(bars, column)
        .select(SYMBOL, adf_udf("values").alias("test"))
        .select(SYMBOL, "test.*")
    )


def find_differencing_order(bars: DataFrame, column: str) -> DataFrame:
    """Difference each symbol's values while they test as non-stationary; give the count and the last test."""

    def find_order(values: np.ndarray) -> tuple:
        n_differences = 0
        while (
            result := _adf_from_values(np.diff(values, n_differences))
        ).verdict == NON_STATIONARY:
            n_differences += 1
        return n_differences, *result

    @F.pandas_udf(f"n_differences int, {_RESULT_SCHEMA}")
    def order_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(find_order, histories), columns=["n_differences", *_ADFResult._fields]
        )

    return (
        _collect_daily_series(bars, column)
        .select(SYMBOL, order_udf("values").alias("test"))
        .select(SYMBOL, "test.*")
    )


def adf_per_series(
    series: Series, column: str, chunk_size: int = CHUNK_VALUES
) -> DataFrame:
    """Run the ADF test on the non-null values of series of any length.

    No task holds more than one chunk or a few QR factors of a series.
    """
    key_ddl = series.whole.select(series.key).schema.toNullable().toDDL()
    partial_ddl = f"{key_ddl}, n bigint, chunk bigint, factor binary, opening binary"
    result_ddl = f"{key_ddl}, {_RESULT_SCHEMA}"
    overlap = _max_lag(series.max_length) + 1
    chunk_size = max(chunk_size, overlap)

    def factorize_chunk(chunk: pa.StructScalar) -> dict:
        values = chunk["values"].values.to_numpy().astype(float)
        lag = _max_lag(chunk["n"].as_py())
        if chunk["chunk"].as_py() == 0:
            return {
                "factor": _compute_qr_factor(values, lag).tobytes(),
                "opening": values[:overlap].tobytes(),
            }
        # The overlap is sized for the longest series. Shorter ones skip the excess to avoid double-counting rows.
        return {
            "factor": _compute_qr_factor(values[overlap - lag - 1 :], lag).tobytes(),
            "opening": None,
        }

    def merge_factors(group: pa.StructScalar) -> np.ndarray:
        return _merge(
            [np.frombuffer(factor.as_py()) for factor in group["factors"]],
            _max_lag(group["n"].as_py()),
        )

    def run_adf(group: pa.StructScalar) -> dict:
        return _adf_from_factor(
            merge_factors(group),
            np.frombuffer(group["opening"].as_py()),
            group["n"].as_py(),
        )._asdict()

    partials = _map_rows(
        _build_overlapping_chunks(series, column, chunk_size, overlap),
        factorize_chunk,
        partial_ddl,
    )
    agg_exprs = (
        F.collect_list("factor").alias("factors"),
        F.first("opening", ignorenulls=True).alias("opening"),
    )
    n_partials = math.ceil(series.max_length / chunk_size)
    while n_partials > FACTORS_PER_MERGE:
        groups = partials.groupBy(
            series.key, "n", F.floor(F.col("chunk") / FACTORS_PER_MERGE).alias("chunk")
        )
        partials = _map_rows(
            groups.agg(*agg_exprs),
            lambda group: {"factor": merge_factors(group).tobytes()},
            partial_ddl,
        )
        n_partials = math.ceil(n_partials / FACTORS_PER_MERGE)
    return _map_rows(
        partials.groupBy(series.key, "n").agg(*agg_exprs), run_adf, result_ddl
    )


def p_value(statistic: float) -> float:
    """Return MacKinnon's approximate p-value for a Dickey-Fuller statistic."""
    if not _LOWEST_STATISTIC <= statistic <= _HIGHEST_STATISTIC:
        return float(statistic > _HIGHEST_STATISTIC)
    coefficients = (
        _LEFT_POLYNOMIAL if statistic <= _SWITCH_STATISTIC else _RIGHT_POLYNOMIAL
    )
    z = sum(
        coefficient * statistic**power for power, coefficient in enumerate(coefficients)
    )
    return math.erfc(-z / math.sqrt(2)) / 2


def _collect_ordered_values(order: str, column: str) -> Column:
    non_null_entry = F.when(F.col(column).isNotNull(), F.struct(order, column))
    return F.sort_array(F.collect_list(non_null_entry))[column].alias("values")


def _collect_daily_series(bars: DataFrame, column: str) -> DataFrame:
    """Collect each symbol's values into a date-ordered array, whose size is bounded by the number of dates.

    The explicit partition count keeps every core busy.
    """
    repartitioned = bars.select(SYMBOL, TRADE_DATE, column).repartition(
        get_shuffle_partitions(bars.sparkSession), SYMBOL
    )
    return repartitioned.groupBy(SYMBOL).agg(
        _collect_ordered_values(TRADE_DATE, column)
    )


def _map_rows(
    df: DataFrame, row_fn: Callable[[pa.StructScalar], dict], ddl: str
) -> DataFrame:
    """Apply ``row_fn`` to each row in Arrow memory. Columns of ``ddl`` that it omits are copied from the input."""
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESULTS_PER_BATCH):
                batch_slice = batch.slice(start, _RESULTS_PER_BATCH)
                results = list(map(row_fn, batch_slice.to_struct_array()))
                computed = {
                    name: [result[name] for result in results] for name in results[0]
                }
                columns = [
                    computed[name] if name in computed else batch_slice[name]
                    for name in schema.names
                ]
                yield pa.record_batch(columns, schema=schema)

    return df.mapInArrow(map_batches, ddl)


def _build_overlapping_chunks(
    series: Series, column: str, chunk_size: int, overlap: int
) -> DataFrame:
    """Split each series' ``n`` values into numbered chunks, each repeating the previous one's last ``overlap`` values.

    A series without values gets one empty chunk.
    """
    has_value = F.col(column).isNotNull()
    with_counts = series.with_running_sums(
        {"row_no": F.lit(1), "position": has_value.cast("int")}
    )
    numbered = with_counts.where(has_value | (F.col("row_no") == 1))
    position = F.col("position")
    n_values = F.col("position_total")

    def get_chunk_index(value_position: Column) -> Column:
        return F.floor(F.greatest(value_position - 1, F.lit(0)) / chunk_size)

    chunks = F.sequence(
        get_chunk_index(position),
        get_chunk_index(F.least(position + overlap, n_values)),
    )
    exploded = numbered.select(
        series.key,
        n_values.alias("n"),
        "position",
        column,
        F.explode(chunks).alias("chunk"),
    )
    repartitioned = exploded.repartition(
        get_shuffle_partitions(exploded.sparkSession), series.key, "chunk"
    )
    return repartitioned.groupBy(series.key, "n", "chunk").agg(
        _collect_ordered_values("position", column)
    )


def _max_lag(n_values: int) -> int:
    """Return the maximum lag to try (Schwert 1989), capped so that the regression has more rows than regressors."""
    return max(0, min(math.ceil(12 * (n_values / 100) ** 0.25), n_values // 2 - 2))


def _build_regression_matrix(values: np.ndarray, lag: int) -> np.ndarray:
    """Build one row per observation: constant, lagged level, ``lag`` lagged differences (latest first), difference."""
    if len(values) < lag + 2:
        return np.empty((0, lag + 3))
    diffs = sliding_window_view(np.diff(values), lag + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lag:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _compute_qr_factor(values: np.ndarray, lag: int) -> np.ndarray:
    factor = np.empty((0, lag + 3))
    for start in range(0, len(values) - lag - 1, _ROWS_PER_QR_BATCH):
        batch = _build_regression_matrix(
            values[start : start + _ROWS_PER_QR_BATCH + lag + 1], lag
        )
        factor = np.linalg.qr(np.vstack([factor, batch]), mode="r")
    return factor


def _merge(flat_factors: Sequence[np.ndarray], lag: int) -> np.ndarray:
    return np.linalg.qr(np.concatenate(flat_factors).reshape(-1, lag + 3), mode="r")


def _adf_from_values(values: np.ndarray) -> _ADFResult:
    return _adf_from_factor(
        _compute_qr_factor(values, _max_lag(len(values))), values, len(values)
    )


def _adf_from_factor(
    factor: np.ndarray, initial_values: np.ndarray, n_values: int
) -> _ADFResult:
    """Compute the ADF result from the maximum-lag regression's QR factor and the initial values of the series."""
    if n_values < _MIN_VALUES or _has_dependent_columns(factor):
        return _ADFResult()
    max_lag = _max_lag(n_values)
    n_common_obs = n_values - 1 - max_lag

    # Dropping trailing regressors adds their squared entries in the factor's last column to the sum of squared errors.
    squared_errors = np.cumsum(factor[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin(
            n_common_obs * np.log(squared_errors / n_common_obs)
            + 2 * np.arange(max_lag + 1)
        )
    )

    # A shorter lag makes more initial rows usable. With the level as the last regressor, its t-statistic can be
    # computed from the factor's bottom-right corner.
    rows = np.vstack(
        [
            factor[:, [*range(lag + 2), -1]],
            _build_regression_matrix(initial_values[: max_lag + 1], lag),
        ]
    )
    refit = np.linalg.qr(rows[:, [0, *range(2, lag + 2), 1, -1]], mode="r")
    n_obs = n_values - 1 - lag
    residual_std = abs(refit[-1, -1]) / math.sqrt(n_obs - lag - 2)
    statistic = float(np.sign(refit[-2, -2]) * refit[-2, -1] / residual_std)
    probability = p_value(statistic)
    return _ADFResult(
        lag,
        n_obs,
        statistic,
        probability,
        STATIONARY if probability <= SIGNIFICANCE else NON_STATIONARY,
    )


def _has_dependent_columns(factor: np.ndarray) -> bool:
    """Return whether the regressors are linearly dependent or fit the differences with zero residual."""
    norms = np.linalg.norm(factor, axis=0)
    if not (np.isfinite(norms) & (norms > 0)).all():
        return True
    return np.linalg.svd(factor / norms, compute_uv=False)[-1] < _DEPENDENCE_TOLERANCE
