"""Percentiles for columns of any cardinality."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType

from tillworks.distributed.joins import null_safe_join
from tillworks.sources.scratch import materialize

# Bin ids are monotonic in the value. Initial bins are about 1.5% wide; refinement splits one into equal-width sub-bins.
_INITIAL_BIN_EXPR = "floor(signum(double(value)) * log1p(abs(double(value))) * 64)"
_REFINED_BIN_EXPR = (
    "struct(low, floor(double(value - low) / double(high - low) * 1024))"
)


class _Bin(NamedTuple):
    low: Any
    high: Any
    size: int


class _Histogram:
    """Histogram of one column within one group, with non-overlapping bins."""

    def __init__(self, bands: set[_Bin]):
        self._bands = sorted(bands)
        self._starts = [0, *accumulate(bin_.size for bin_ in self._bands)]

    def _at(self, position: int) -> Any:
        """Return the value at a sorted position if the bin bounds determine it, otherwise the containing bin."""
        index = bisect_right(self._starts, position) - 1
        bin_ = self._bands[index]
        offset = position - self._starts[index]
        if offset == 0 or bin_.low == bin_.high:
            return bin_.low
        return bin_.high if offset == bin_.size - 1 else bin_

    def _around(self, percent: int) -> tuple[Any, Any, int]:
        position, weight = divmod(percent * (self._starts[-1] - 1), 100)
        return self._at(position), self._at(position + (weight > 0)), weight

    def too_coarse(self, percents: Sequence[int]) -> set[_Bin]:
        return {
            bound
            for percent in percents
            for bound in self._around(percent)
            if isinstance(bound, _Bin)
        }

    def percentile(self, percent: int) -> Any:
        lower, upper, weight = self._around(percent)
        with localcontext() as ctx:
            ctx.prec = 50
            return lower + (upper - lower) * weight / 100


def _common_type(frame: DataFrame, columns: Sequence[str]) -> str:
    """Return a common SQL type for the columns, with two extra decimal places for interpolated values."""
    types = [frame.schema[name].dataType for name in columns]
    if any(isinstance(dtype, (DoubleType, FloatType)) for dtype in types):
        return "double"
    return f"decimal(37,{max(getattr(dtype, 'scale', 0) for dtype in types) + 2})"


def _create_local_df(template: DataFrame, rows: Sequence[Sequence]) -> DataFrame:
    records = [dict(zip(template.columns, row)) for row in rows]
    return template.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(template.schema)), template.schema
    )


def exact_percentiles(
    frame: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a ``<column>_percentiles`` array for each column. ``by`` must be low-cardinality.

    Null, NaN and infinity are skipped. Percentile p is linearly interpolated at the zero-based sorted position
    p * (n - 1) / 100, using exact arithmetic unless a column is floating-point.

    Spark's ``percentile`` holds every distinct value of a group in one buffer. This function instead builds a histogram
    and refines only the bins that contain a target position, until that position falls on a bin boundary. A few scans
    suffice at any scale; input rows are never shuffled or sorted, and only bin counts are collected.
    """
    value_type = _common_type(frame, columns)
    keys = [*by, "measure"]
    values = (
        frame.select(*by, *(col(name).cast(value_type) for name in columns))
        .unpivot(list(by), list(columns), "measure", "value")
        .where("abs(double(value)) < double('inf')")
    )
    bins_by_key: dict[tuple, set[_Bin]] = defaultdict(set)
    binned_df = values.withColumn("band", expr(_INITIAL_BIN_EXPR))
    while True:
        bin_stats = binned_df.groupBy(*keys, "band").agg(
            F.min("value"), F.max("value"), count("*")
        )
        for *key, _, low, high, size in bin_stats.collect():
            bins_by_key[tuple(key)].add(_Bin(low, high, size))
        histograms = {key: _Histogram(bins) for key, bins in bins_by_key.items()}
        coarse_bins = [
            (key, bin_)
            for key, histogram in histograms.items()
            for bin_ in histogram.too_coarse(percents)
        ]
        if not coarse_bins:
            break
        for key, bin_ in coarse_bins:
            bins_by_key[key].remove(bin_)
        # The broadcast stays small: at most two bins per percentile and group.
        bin_bounds = [(*key, bin_.low, bin_.high) for key, bin_ in coarse_bins]
        bounds_df = _create_local_df(
            values.selectExpr(*keys, "value AS low", "value AS high"), bin_bounds
        )
        in_range_df = null_safe_join(values, broadcast(bounds_df), keys).where(
            "value BETWEEN low AND high"
        )
        binned_df = in_range_df.withColumn("band", expr(_REFINED_BIN_EXPR))

    results = {
        key: [histogram.percentile(percent) for percent in percents]
        for key, histogram in histograms.items()
    }
    rows = [
        (*group, *(results.get((*group, name)) for name in columns))
        for group in {key[:-1] for key in results}
    ]
    array_exprs = [
        f"CAST(NULL AS ARRAY<{value_type}>) AS `{name}_percentiles`" for name in columns
    ]
    return _create_local_df(frame.selectExpr(*by, *array_exprs), rows)


def approximate_percentiles(
    frame: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate :func:`exact_percentiles` in one scan for any number of groups. Rank error is at most n / accuracy.

    Sketches depend on merge order, so the result is materialized to keep it stable across retries.
    """
    fractions = [percent / 100 for percent in percents]
    agg_exprs = [
        percentile_approx(name, fractions, accuracy).alias(f"{name}_percentiles")
        for name in columns
    ]
    return materialize(frame.groupBy(*by).agg(*agg_exprs))
