"""Numeric column expressions with explicit edge-case handling."""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it; Spark would otherwise rank NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def ceil_fraction(count: Column, ratio: float) -> Column:
    """Compute ``ceil(count * ratio)``, treating the ratio as an exact decimal so that 7% of 100 is 7, not 8."""
    fraction = Fraction(str(ratio))
    return F.ceil(count * fraction.numerator / fraction.denominator)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a value with a fixed number of decimal places, preserving nulls."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))


def magnitude_bucket(value: Column, buckets_per_octave: int) -> Column:
    """Return a log-scale bucket key based on the value's sign and magnitude, or null for zero.

    Doubles span about 2,100 octaves (powers of two), so key cardinality is bounded regardless of the data.
    """
    return 2 * F.floor(F.log2(F.abs(value)) * buckets_per_octave) + (value > 0).cast(
        "int"
    )


def collect_sorted_values(value: Column) -> Column:
    """Aggregate a group's non-null values into an ascending array. The group size must be bounded."""
    return F.sort_array(F.collect_list(value))


def interpolate_quantile(sorted_values: Column, probability: float) -> Column:
    """Compute a linearly interpolated quantile from the output of :func:`collect_sorted_values`.

    Using the two together is twice as fast as ``percentile``.
    """
    position = (F.size(sorted_values) - 1) * probability
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def approximate_quantiles(
    value: Column, probabilities: Iterable[float], rank_error: float
) -> Column:
    """Estimate a group's quantiles to within the relative ``rank_error``, using a bounded-size sketch."""
    # Request twice the accuracy to allow for the error introduced by merging sketches.
    return F.percentile_approx(value, list(probabilities), math.ceil(2 / rank_error))


def all_equal(value: Column) -> Column:
    """Check whether all values in a group are equal. A merged variance can be nonzero due to rounding error."""
    return F.min(value) == F.max(value)


def sample_stddev(value: Column) -> Column:
    """Compute a group's sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(
        F.count(value) > 1,
        F.when(all_equal(value), 0.0).otherwise(F.stddev_samp(value)),
    )
