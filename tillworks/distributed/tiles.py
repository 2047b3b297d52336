"""Sparse matrix self-products computed in tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, greatest, lit, sqrt, struct

from tillworks.session import parallelism
from tillworks.sources.scratch import materialize

TILE_SIDE = 256
MIN_OVERSIZED_GROUP_SIZE = 1024


def co_occurrences(
    entries: DataFrame,
    group_col: str,
    member_col: str,
    extra_cols: Sequence[str] = (),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the upper-triangle terms of M'M for the sparse ``group_col`` by ``member_col`` matrix M in ``entries``.

    Each row has ``group_col`` and structs ``a`` and ``b`` of ``member_col`` and ``extra_cols``, with the lower member
    in ``a``. Aggregate the result immediately so that terms are summed in the generated code and never materialized.

    A self-join would put a large group's quadratic work in one task, which skew handling misses because it only checks
    input sizes. Instead, large groups are split into tiles of about ``tile_side`` squared terms and distributed across
    the cluster. ``entries`` is read twice and must have one row per group and member.
    """
    large_groups = (
        entries.groupBy(group_col)
        .agg(ceil(count("*") / tile_side).alias("strips"))
        .filter("strips > 1")
    )
    tile_entries = (
        entries.join(materialize(large_groups), group_col, "left")
        .select(
            group_col,
            struct(member_col, *extra_cols).alias("entry"),
            expr(f"pmod(xxhash64({member_col}), coalesce(strips, 1)) AS strip"),
            expr("explode(sequence(0, coalesce(strips, 1) - 1)) AS other"),
        )
        .selectExpr(
            group_col,
            "entry",
            "strip",
            "least(strip, other) AS low",
            "greatest(strip, other) AS high",
        )
    )
    tiles = (
        tile_entries.repartition(
            parallelism(entries.sparkSession), group_col, "low", "high"
        )
        .groupBy(group_col, "low", "high")
        .agg(
            expr("collect_list(IF(strip = low, entry, NULL)) AS down"),
            expr("collect_list(IF(strip = low, NULL, entry)) AS across"),
        )
    )
    is_ascending = f"x.{member_col} < y.{member_col}"
    return (
        tiles.selectExpr(
            group_col,
            "low = high AS diagonal",
            "IF(low = high, down, across) AS across",
            "down",
        )
        .selectExpr(group_col, "diagonal", "across", "explode(down) AS x")
        .selectExpr(group_col, "diagonal", "x", "explode(across) AS y")
        .filter(f"NOT diagonal OR {is_ascending}")
        .selectExpr(
            group_col,
            f"IF({is_ascending}, x, y) AS a",
            f"IF({is_ascending}, y, x) AS b",
        )
    )


def count_co_occurrences(entries: DataFrame, group_col: str) -> int:
    """Return the number of rows that ``co_occurrences`` would produce."""
    return (
        entries.groupBy(group_col)
        .count()
        .selectExpr("sum(count * (count - 1) div 2)")
        .first()[0]
        or 0
    )


def find_oversized_groups(
    entries: DataFrame, group_col: str, limit: int | None = None
) -> DataFrame | None:
    """Return the groups with more than ``limit`` members, or None if there are none.

    By default, a group is oversized if its pair count alone would exceed the total entry count n, making it cheaper to
    look up its members afterwards than to generate the pairs. Fewer than sqrt(n) groups can be that large.
    """
    if limit is None:
        threshold = entries.select(
            greatest(sqrt(2 * count("*")), lit(MIN_OVERSIZED_GROUP_SIZE))
        ).scalar()
    else:
        threshold = lit(limit)
    oversized = (
        entries.groupBy(group_col)
        .count()
        .filter(col("count") > threshold)
        .select(group_col)
    )
    return None if oversized.isEmpty() else materialize(oversized)
