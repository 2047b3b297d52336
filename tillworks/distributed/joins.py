"""Join strategies that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.session import parallelism

_MAX_HOT_KEYS = 1000
_MAX_BROADCAST_KEYS = 2**20
# Target rows per task: operators that share a shuffle also share the task's memory.
_GATHERED_PER_TASK = 400_000


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to an aggregate grouped by that key.

    Adaptive query execution (AQE) broadcasts ``agg_df`` if it is small and otherwise splits skewed partitions, but only
    if both sides come directly from a shuffle. An aggregate would keep its partitioning and prevent the split, so it
    is rebalanced first. A table read from files needs only a plain join.
    """
    return rows.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on ``key``.

    ``num_keys`` is the row count of ``keys_df``. If it is small, the keys are broadcast to avoid a shuffle.
    """
    keys = keys_df.select(key)
    return rows.join(
        broadcast(keys) if num_keys <= _MAX_BROADCAST_KEYS else keys.distinct(),
        key,
        "left_semi",
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality. The key columns appear once in the result."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's statistics. Without ``by``, add the single row of ``stats_df`` to every row."""
    if by:
        # A local DataFrame is already collected, so it is small enough to broadcast. Otherwise, see ``join_aggregate``.
        hinted_df = (
            broadcast(stats_df) if stats_df.isLocal() else stats_df.hint("rebalance")
        )
        return null_safe_join(rows, hinted_df, by, "left")
    stats_struct = stats_df.select(struct(*stats_df.columns)).scalar()
    return rows.withColumn("_figures", stats_struct).select(*rows.columns, "_figures.*")


class HotKeys:
    """Detect, in a single scan, the key values that account for more than half of one task's share of ``rows``.

    AQE detects skew by size in bytes, so it misses highly compressible rows such as duplicates. This uses row counts.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._salts = 4 * parallelism(rows.sparkSession)
        top_k = min(self._salts, _MAX_HOT_KEYS)
        num_rows, *top_values_per_key = rows.selectExpr(
            "count(*)", *(f"approx_top_k({key}, {top_k})" for key in keys)
        ).first()
        self._count = num_rows
        self._hot = {
            key: [
                value
                for value, count in top_values
                if value is not None and count * self._salts > 2 * num_rows
            ]
            for key, top_values in zip(keys, top_values_per_key)
        }

    def gathered(self, rows: DataFrame, key: str) -> DataFrame:
        """Drop rows with a null ``key`` and, unless it is skewed, repartition by it so later steps share a shuffle."""
        non_null_df = rows.filter(col(key).isNotNull())
        if self._hot[key]:
            return non_null_df
        num_partitions = math.ceil(self._count / _GATHERED_PER_TASK)
        return (
            non_null_df.repartition(num_partitions, key)
            if num_partitions > parallelism(rows.sparkSession)
            else non_null_df.repartition(key)
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        row_id: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner or left join, salting hot values of the first join key.

        Rows are salted by a hash of ``row_id``, and the matching ``lookup_df`` rows are replicated for each salt.
        """
        key, *other_keys = [on] if isinstance(on, str) else on
        if not self._hot[key]:
            return rows.join(lookup_df, [key, *other_keys], how)
        num_salts = (
            when(col(key).isin(self._hot[key]), self._salts).otherwise(1).cast("long")
        )
        salted_df = rows.withColumn("_salt", pmod(xxhash64(row_id), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [key, *other_keys, "_salt"], how).drop(
            "_salt"
        )
