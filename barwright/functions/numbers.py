"""Price comparisons and ratios that handle NaN, infinity and floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_samp, isnan, log, stddev_samp, try_divide, when

# Floating-point error can make an average of equal prices differ from them; that is not a signal.
RELATIVE_TOLERANCE = 1e-9


def is_finite_positive(value: Column) -> Column:
    """Check whether the value is positive and finite. NaN fails: Spark sorts it above infinity."""
    return (value > 0) & (value < math.inf)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that comparisons and min/max skip it."""
    return when(~isnan(value), value)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``ln(numerator / denominator)`` for two positive values.

    The result stays finite even if the quotient overflows or underflows.
    """
    ratio = numerator / denominator
    return when(is_finite_positive(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def is_above_with_tolerance(value: Column, threshold: Column) -> Column:
    """Check whether the value is above a positive threshold by more than the relative tolerance."""
    return value - threshold > threshold * RELATIVE_TOLERANCE


def is_below_with_tolerance(value: Column, threshold: Column) -> Column:
    """Check whether the value is below a positive threshold by more than the relative tolerance."""
    return threshold - value > threshold * RELATIVE_TOLERANCE


def is_non_constant(column_name: str) -> Column:
    """Check whether the column varies within a group. Exact, unlike a test of its variance."""
    return F.min(column_name) < F.max(column_name)


def correlation(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation, or null where ``corr`` would divide by zero."""
    stddev_product = stddev_samp(left) * stddev_samp(right)
    return when(
        is_non_constant(left) & is_non_constant(right),
        try_divide(covar_samp(left, right), stddev_product),
    )
