"""Ranking, running totals and deduplication for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillworks.distributed.joins import null_safe_join
from tillworks.sources.scratch import materialize

# Up to this rank Spark applies a per-group limit before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_MAP_SIDE_LIMIT = 1000
_NUM_SALTS = 256


def first_per_key(frame: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``sort_key``. Uses map-side partial aggregation."""
    value_cols = [name for name in frame.columns if name not in keys]
    deduplicated_df = frame.groupBy(*keys).agg(
        min_by(struct(*value_cols), sort_key).alias("_best")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_best.{name}" for name in frame.columns)
    )


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Skewed groups are pruned before they reach a single task: by Spark itself for small limits, otherwise by salting.
    """

    def rank_and_limit(
        df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)

    if limit > _MAP_SIDE_LIMIT:
        frame = rank_and_limit(
            frame, [*by, pmod(xxhash64(*frame.columns), lit(_NUM_SALTS))]
        ).drop("rank_no")
    return rank_and_limit(frame, by)


def running_totals(
    frame: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive per-group cumulative sum for each of ``totals``; ``order`` must have no ties.

    A plain window would sort each group in one task. Instead, rows are range-partitioned and each partition is summed
    independently, then offset by the preceding subtotals. The partitions are materialized because their bounds are
    sampled.
    """
    partitioned_df = materialize(
        frame.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *by,
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(partitioned_df, offsets_df, [*by, "_range"]).select(
        *frame.columns,
        *(
            (
                coalesce(f"_before_{name}", lit(0)) + F.sum(value).over(running_window)
            ).alias(name)
            for name, value in totals.items()
        ),
    )
