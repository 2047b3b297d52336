"""Least-squares trend lines over monthly series.

A series is an array of ``(x, y)`` points sorted by ``x``, with at most one point per calendar month, so its size does
not grow with data volume. Storing it in one row allows a second pass over the residuals: one-pass sums of squares
suffer catastrophic cancellation when the fit is good, and depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, forall, get, lit, size, sqrt, struct, when

from tillworks.functions.numeric import Z_95, safe_divide

_DECIMAL_TYPE = "decimal(38,4)"


def point(x: Column, y: Column) -> Column:
    return struct(x.cast("int").alias("x"), y.cast(_DECIMAL_TYPE).alias("y"))


def index_sum_of_squares(count: Column) -> Column:
    """Return the sum of squared deviations of ``count`` consecutive integers from their mean."""
    n = count.cast("double")
    return n * (n * n - 1) / 12


def fit_slope(points: Column, n: Column) -> Column:
    """Fit the slope over indices 0 to ``n - 1``, treating missing points as 0."""
    moment = aggregate(
        points,
        lit(0).cast(_DECIMAL_TYPE),
        lambda acc, p: (acc + p.y * (2 * p.x - n + 1)).cast(_DECIMAL_TYPE),
    )
    return safe_divide(moment, 2 * index_sum_of_squares(n))


def fit_intercept(points: Column, n: Column, slope: Column) -> Column:
    sum_y = aggregate(
        points,
        lit(0).cast(_DECIMAL_TYPE),
        lambda acc, p: (acc + p.y).cast(_DECIMAL_TYPE),
    )
    return safe_divide(sum_y, n) - slope * (n - 1) / 2


def residual_sum_of_squares(
    points: Column, n: Column, intercept: Column, slope: Column
) -> Column:
    """Return the sum of squared residuals. Gaps are summed in closed form to avoid densifying the series."""

    def gap_rss(start: Column, stop: Column) -> Column:
        midpoint_prediction = intercept + slope * (start + stop - 1) / 2
        return (stop - start) * F.pow(
            midpoint_prediction, 2
        ) + slope * slope * index_sum_of_squares(stop - start)

    def accumulate(acc: Column, p: Column) -> Column:
        rss = (
            acc.error
            + gap_rss(acc.next, p.x)
            + F.pow(p.y.cast("double") - intercept - slope * p.x, 2)
        )
        return struct(rss.alias("error"), (p.x + 1).alias("next"))

    initial = struct(lit(0.0).alias("error"), lit(0).alias("next"))
    return aggregate(
        points, initial, accumulate, lambda acc: acc.error + gap_rss(acc.next, n)
    )


def is_constant(points: Column, n: Column) -> Column:
    expected_y = when(size(points) == n, get(points, 0).y).otherwise(0)
    return forall(points, lambda p: p.y == expected_y)


def prediction_margin(x: Column, n: Column, rss: Column) -> Column:
    """Return the half-width of the 95% prediction interval at index ``x``, or null with fewer than three months."""
    leverage = 1 / n + F.pow(x - (n - 1) / 2, 2) / index_sum_of_squares(n)
    return when(n >= 3, Z_95 * sqrt(rss / (n - 2) * (1 + leverage)))
