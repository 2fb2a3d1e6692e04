"""Median imputation and standardization using training-set statistics.

Scaling uses the population standard deviation after imputation. Constant features get a scale of 1, and features with
no training values stay null. MLlib's ``Imputer`` and ``StandardScaler`` compute the median and deviation differently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions.numbers import (
    all_equal,
    approximate_quantiles,
    interpolate_quantile,
    collect_sorted_values,
)
from barlytics.operators.joins import lookup_join
from barlytics.operators.medians import exact_medians
from barlytics.schema import MODEL_INPUTS, SPLIT, SYMBOL, TRAIN
from barlytics.session import create_local_dataframe
from barlytics.sources.folders import HadoopPath
from barlytics.sources.scratch import materialize


class FeatureStats(NamedTuple):
    """Fitted statistics for one feature. The last three fields are ``None`` if it has no training values."""

    n_values: int = 0
    n_missing: int = 0
    fill_value: float | None = None
    mean_value: float | None = None
    scale_value: float | None = None


def scaled_name(field: str) -> str:
    """Return the name of a feature's standardized column, such as ``open_scaled`` for ``open_price``."""
    return f"{field.removesuffix('_price')}_scaled"


SCALED_INPUTS = tuple(map(scaled_name, MODEL_INPUTS))


@dataclass(frozen=True)
class Preprocessor:
    """Imputes and scales with global statistics. The transform is a projection, so it supports streaming DataFrames."""

    figures: Mapping[str, FeatureStats]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        fields: Sequence[str] = MODEL_INPUTS,
        rank_error: float = 0.0,
    ) -> "Preprocessor":
        """Compute training statistics. Medians are exact unless ``rank_error`` is nonzero, which takes fewer scans."""
        features_df = train_df.select(
            *(F.col(field).cast("double") for field in fields)
        )
        unpivoted_df = features_df.unpivot([], list(fields), "field", "value")
        value = F.col("value")
        if rank_error:
            fill = approximate_quantiles(value, [0.5], rank_error)[0]
        else:
            medians = exact_medians(unpivoted_df, ["field"], "value").items()
            fill = F.coalesce(
                *(
                    F.when(F.col("field") == field, median)
                    for (field,), median in medians
                ),
                _double_lit(None),
            )
        stats_by_field = dict(
            unpivoted_df.groupBy("field")
            .agg(_feature_stats_expr(value, fill))
            .collect()
        )
        return cls(
            {field: FeatureStats(*stats_by_field.get(field, ())) for field in fields}
        )

    def without_scaling(self) -> "Preprocessor":
        """Return an imputation-only preprocessor that keeps features in their original units."""
        identity_scaling = {"mean_value": 0.0, "scale_value": 1.0}
        return Preprocessor(
            {
                field: stats._replace(**identity_scaling)
                for field, stats in self.figures.items()
            }
        )

    @property
    def usable_inputs(self) -> tuple[str, ...]:
        """The input columns with at least one non-null training value."""
        return tuple(field for field, stats in self.figures.items() if stats.n_values)

    @property
    def usable_outputs(self) -> tuple[str, ...]:
        """The scaled columns that are never null."""
        return tuple(map(scaled_name, self.usable_inputs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns."""
        return df.withColumns(
            {
                scaled_name(field): _scaled(
                    field, _double_lit(fill), _double_lit(mean), _double_lit(scale)
                )
                for field, (_, _, fill, mean, scale) in self.figures.items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        ddl = "n_values bigint, n_missing bigint, fill_value double, mean_value double, scale_value double"
        return create_local_dataframe(
            spark,
            [(field, *stats) for field, stats in self.figures.items()],
            f"field_name string, {ddl}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a directory that does not already contain a preprocessor."""
        content = {field: stats._asdict() for field, stats in self.figures.items()}
        HadoopPath(spark, f"{path}/preprocessor.json").write_json(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        content = HadoopPath(spark, f"{path}/preprocessor.json").read_json()
        return cls({field: FeatureStats(**stats) for field, stats in content.items()})


@dataclass(frozen=True)
class GroupPreprocessors:
    """Feature statistics per value of ``by``, stored as a DataFrame because the number of groups is unbounded."""

    table: DataFrame
    by: str

    @classmethod
    def fit(
        cls, train_df: DataFrame, group_col: str, fields: Sequence[str] = MODEL_INPUTS
    ) -> "GroupPreprocessors":
        """Compute training statistics per group. Groups must be of bounded size, like a symbol's days or a file."""
        values = {field: F.col(field).cast("double") for field in fields}
        stats_exprs = [
            _feature_stats_expr(
                value, interpolate_quantile(collect_sorted_values(value), 0.5)
            ).alias(f)
            for f, value in values.items()
        ]
        return cls(
            train_df.groupBy(group_col).agg(F.struct(*stats_exprs).alias("figures")),
            group_col,
        )

    def stored(self) -> "GroupPreprocessors":
        """Return a copy with the statistics materialized, so that reuse does not recompute the fit."""
        return GroupPreprocessors(materialize(self.table, "preprocessors"), self.by)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns. They are null for groups without statistics."""
        return (
            lookup_join(df, self.table, [self.by])
            .withColumns(self.scaled_columns())
            .drop("figures")
        )

    def scaled_columns(self) -> dict[str, Column]:
        """Return the scaled column expressions for rows already joined with the statistics table."""
        stats_by_field = {
            field: F.col("figures")[field]
            for field in self.table.schema["figures"].dataType.names
        }
        return {
            scaled_name(field): _scaled(
                field, stats["fill_value"], stats["mean_value"], stats["scale_value"]
            )
            for field, stats in stats_by_field.items()
        }


def impute_per_symbol(
    bars_df: DataFrame, fields: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Impute nulls with each symbol's training median, reusing the shuffle from the preceding train/test split."""
    window = Window.partitionBy(SYMBOL)
    return bars_df.withColumns(
        {
            field: F.coalesce(field, F.median(_train_value_or_null(field)).over(window))
            for field in fields
        }
    )


def standardize_per_symbol(
    bars_df: DataFrame, fields: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Add columns standardized by each symbol's training mean and standard deviation. Nulls are not imputed."""

    def standardize(field: str) -> Column:
        agg_fns = (F.min, F.max, F.avg, F.stddev_pop)
        low, high, mean, stddev = (
            fn(_train_value_or_null(field)).over(Window.partitionBy(SYMBOL))
            for fn in agg_fns
        )
        return F.when(low == high, F.col(field) - low).otherwise(
            F.try_divide(F.col(field) - mean, stddev)
        )

    return bars_df.withColumns(
        {scaled_name(field): standardize(field) for field in fields}
    )


def _feature_stats_expr(value: Column, fill: Column) -> Column:
    """Aggregate a feature's statistics. Mean and variance are adjusted for imputation in closed form to save a pass."""
    n_missing = F.count_if(value.isNull())
    missing_fraction = F.try_divide(n_missing, F.count("*"))
    delta = fill - F.avg(value)
    variance = (1 - missing_fraction) * (
        F.var_pop(value) + missing_fraction * delta * delta
    )
    return F.struct(
        F.count(value).alias("n_values"),
        n_missing.alias("n_missing"),
        fill.alias("fill_value"),
        F.when(all_equal(value), F.min(value))
        .otherwise(F.avg(value) + missing_fraction * delta)
        .alias("mean_value"),
        F.when(all_equal(value) | (variance == 0), 1.0)
        .otherwise(F.sqrt(variance))
        .alias("scale_value"),
    )


def _scaled(field: str, fill: Column, mean: Column, scale: Column) -> Column:
    return (F.coalesce(F.col(field).cast("double"), fill) - mean) / scale


def _train_value_or_null(field: str) -> Column:
    return F.when(F.col(SPLIT) == TRAIN, F.col(field).cast("double"))


def _double_lit(value: float | None) -> Column:
    return F.lit(value).cast("double")
