"""Ratio, rounding and probability expressions that return null instead of failing on degenerate input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    get,
    lit,
    nanvl,
    nullif,
    rint,
    try_divide,
    when,
)

# Critical z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

QUARTILES = (25, 50, 75)

# Normal tail approximation 26.2.17 of Abramowitz and Stegun; its absolute error is below 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, count: Column | str, scale: int) -> Column:
    """Divide an exact number (at most four decimal places) by a count and round once, half away from zero.

    Spark rounds a high-precision decimal quotient to six places, so rounding it again can cause a double-rounding
    error. Subtracting the remainder first makes the division exact.
    """
    value = _to_column(numerator).cast("decimal(32,4)")
    divisor = nullif(_to_column(count), lit(0)).cast("decimal(20,0)")
    dividend = F.abs(value) * (2 * 10**scale) + divisor
    quotient = (dividend - dividend % (2 * divisor)) / (2 * divisor)
    return (when(value < 0, -quotient).otherwise(quotient) / 10**scale).cast("double")


def round_stably(value: Column, scale: int) -> Column:
    """Round a double to nine places and then to ``scale``, so that floating-point noise cannot affect halfway cases."""
    return F.round(F.round(value, 9), scale)


def to_fixed_point(score: Column | str) -> Column:
    """Convert a score to nine-place fixed point so that summation order cannot break ties. Cheaper than ``round``."""
    return rint(_to_column(score) * 1e9)


def zero_if_tiny(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace near-zero values with 0 to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def normal_tail(score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``score``."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(score))
    polynomial = lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail_probability = exp(-score * score / 2) / math.sqrt(2 * math.pi) * polynomial
    return when(score >= 0, tail_probability).otherwise(1 - tail_probability)


def quartile_columns(percentiles_col: str) -> dict[str, Column]:
    """Extract ``q1``, ``median`` and ``q3`` from an array column of the ``QUARTILES``."""
    return {
        name: get(percentiles_col, index)
        for index, name in enumerate(("q1", "median", "q3"))
    }


def is_iqr_outlier(
    value: Column, q1: Column, q3: Column, tolerance: float = 0
) -> Column:
    """Check whether ``value`` lies more than 1.5 interquartile ranges outside the quartiles. Exact for decimals."""
    margin = (q3 - q1) * expr("1.5") + tolerance
    return (value < q1 - margin) | (value > q3 + margin)
