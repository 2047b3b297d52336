"""Compute the exact top-k entries in each row of a sparse matrix product without materializing the product.

An item's score for a row is the sum, over the row's links ``via``, of the row's weight times the item's strength in
that link's list. A single popular link can list nearly every item, so the full product has rows times items entries.
This module runs the threshold algorithm of Fagin, Lotem and Naor (PODS 2001) for all rows at once:

1. Read the head of every list. An item's partial score (``seen``) is a lower bound. Its upper bound is the maximum
   contribution of the row's unread entries (``tail``) plus the item's margin over those entries (``lead``).
2. Increase the read depth only for rows where an item outside the candidate set could still reach the top k.
3. Look up exact scores for the few candidates that the bounds cannot prune.

Nearly all rows are resolved using quantized strengths (see ``screening``). Only the rest are read at full precision.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    row_number,
    sort_array,
    struct,
    when,
)

from tillworks.distributed.concurrency import run_concurrently
from tillworks.distributed.joins import filter_by_keys
from tillworks.distributed.ranking import top_n_per_group
from tillworks.distributed.screening import TIE_MARGIN, screen_candidates
from tillworks.distributed.sparse_sums import sum_given_cells
from tillworks.functions.ordering import score_desc_order
from tillworks.session import estimate_num_partitions
from tillworks.sources.scratch import materialize


class TuningConfig(NamedTuple):
    """Performance tuning parameters. None of them affects the results."""

    # Entries read per list in the first pass, and the growth factor for each subsequent pass.
    first_depth: int = 32
    depth_growth: int = 4
    # A row that reads more entries than this is split across several tasks.
    terms_per_shard: int = 1_000_000
    # Number of passes over quantized strengths; must be at least one.
    screening_passes: int = 4


def _paginate_lists(lists: DataFrame, page_size: int, growth: int) -> DataFrame:
    """Rank each list and split it into pages; ``floors`` holds the highest unread strength after each pass."""
    rank = (
        row_number().over(Window.partitionBy("via").orderBy(desc("strength"), "item"))
        - 1
    )
    pages_read = [
        growth**pass_idx for pass_idx in range(31) if growth**pass_idx < 2**31
    ]
    first_unread = when(col("page_no").isin(pages_read), col("best"))
    return (
        lists.repartition(
            estimate_num_partitions(lists.sparkSession, lists.count()), "via"
        )
        .withColumn("page_no", floor(rank / page_size))
        .groupBy("via", "page_no")
        .agg(
            collect_list(struct("item", "strength")).alias("page"),
            F.max("strength").alias("best"),
        )
        .withColumn(
            "floors",
            sort_array(
                collect_list(first_unread).over(Window.partitionBy("via")), asc=False
            ),
        )
    )


def _select_pass_pages(pages: DataFrame, pass_idx: int, growth: int) -> DataFrame:
    """Return ``(via, floor, page)`` for the pages read in a pass, where ``floor`` is the highest unread strength.

    A partially read list gets a sentinel entry with a null item that represents all of its unread entries.
    """
    page_expr = "IF(page_no = 0 AND floor > 0, page || array(struct(bigint(NULL) AS item, floor AS strength)), page)"
    pass_pages = pages.filter(col("page_no") < growth**pass_idx).withColumn(
        "floor", expr(f"coalesce(get(floors, {pass_idx}), 0)")
    )
    return pass_pages.selectExpr("via", "floor", f"{page_expr} AS page")


def _build_score_terms(
    weights: DataFrame,
    heads: DataFrame,
    excluded: DataFrame,
    wide_rows: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return ``(row, shard, item, seen, lead)`` for every entry that a row reads, partitioned by row and shard.

    Pages are shuffled whole and exploded afterwards, so each row is aggregated and ranked without another shuffle. Each
    of ``wide_rows`` is split by item into its ``shards``. Excluded items get a ``lead`` of negative infinity.
    """
    weighted_pages = weights.join(heads, "via").select("row", "weight", "floor", "page")
    exclusion_pages = excluded.selectExpr(
        "row", "1D", "0D", "array(struct(item, double('-inf') AS strength))"
    )
    page_expr = "explode(IF(shards IS NULL, array(page), transform(page, entry -> array(entry)))) AS page"
    return (
        weighted_pages.union(exclusion_pages)
        .join(wide_rows, "row", "left")
        .selectExpr("row", "weight", "floor", "shards", page_expr)
        .withColumn("shard", expr("coalesce(pmod(xxhash64(page[0].item), shards), 0)"))
        .repartition(num_partitions, "row", "shard")
        .selectExpr("row", "shard", "weight", "floor", "inline(page)")
        .withColumn("lead", expr("IF(item IS NULL, floor, strength - floor)"))
        .selectExpr(
            "row", "shard", "item", "weight * strength AS seen", "weight * lead AS lead"
        )
    )


def _count_pages_to_read(
    weights: DataFrame, pages: DataFrame, pages_per_list: int
) -> int:
    """Count total page reads across all rows when each reads up to ``pages_per_list`` pages of each of its lists."""
    reader_counts = weights.groupBy("via").agg(count("*").alias("readers"))
    page_counts = pages.filter(col("page_no") < pages_per_list).groupBy("via").count()
    return (
        reader_counts.join(page_counts, "via")
        .selectExpr("sum(readers * count)")
        .first()[0]
        or 0
    )


def _select_candidates(terms: DataFrame, limit: int, shortlist: int) -> DataFrame:
    """Return ``(row, tail, settled, listed)``. If ``settled``, ``listed`` contains the row's top ``limit`` items."""
    bounds = terms.groupBy("row", "shard", "item").agg(
        F.sum("seen").alias("seen"), F.sum("lead").alias("lead")
    )
    sentinel_first_order = [col("item").isNotNull(), *score_desc_order("lead", "item")]
    return (
        top_n_per_group(
            bounds.filter("lead >= 0"),
            ["row", "shard"],
            sentinel_first_order,
            shortlist,
        )
        .groupBy("row")
        .agg(
            expr("max(IF(item IS NULL, lead, 0)) AS tail"),
            expr(f"max(IF(rank_no = {shortlist}, lead, 0)) AS last_lead"),
            expr(
                "sort_array(collect_list(IF(item IS NULL, NULL, struct(seen, lead, item))), false) AS listed"
            ),
        )
        .withColumn(
            "to_beat",
            expr(f"coalesce(get(listed, {limit - 1}).seen, 0) - {TIE_MARGIN}"),
        )
        .withColumn("settled", expr("tail = 0 OR tail + last_lead < to_beat"))
        .withColumn(
            "listed",
            expr("filter(listed, entry -> settled AND tail + entry.lead >= to_beat)"),
        )
        .select("row", "tail", "settled", "listed")
    )


def _score_candidates(
    candidates: DataFrame, weights: DataFrame, lists: DataFrame
) -> DataFrame:
    return (
        weights.join(candidates, "row")
        .select("row", "via", "weight", explode("listed.item").alias("item"))
        .join(lists, ["via", "item"])
        .groupBy("row", "item")
        .agg(expr("sum(weight * strength) AS score"))
    )


def _compute_exact_scores(
    weights: DataFrame,
    lists: DataFrame,
    excluded: DataFrame,
    limit: int,
    effort: TuningConfig,
) -> DataFrame:
    """Return ``(row, item, score)`` for a small superset of each row's top items, even for wide rows and near ties."""
    page_size = effort.first_depth
    growth = effort.depth_growth
    pages, link_counts = run_concurrently(
        lists.sparkSession,
        lambda: materialize(_paginate_lists(lists, page_size, growth), compact=True),
        lambda: materialize(weights.groupBy("row").count()),
    )
    active_weights = weights
    active_excluded = excluded
    depth = page_size
    pass_results = []
    while not pass_results or not pass_results[-1].filter("NOT settled").isEmpty():
        num_shards = ceil(col("count") * depth / effort.terms_per_shard).alias("shards")
        wide_rows = link_counts.select("row", num_shards).filter("shards > 1")
        num_partitions = estimate_num_partitions(
            lists.sparkSession,
            page_size * _count_pages_to_read(active_weights, pages, depth // page_size),
        )
        terms = _build_score_terms(
            active_weights,
            _select_pass_pages(pages, len(pass_results), growth),
            active_excluded,
            wide_rows,
            num_partitions,
        )
        pass_results.append(
            materialize(
                _select_candidates(terms, limit, shortlist=depth + 1), compact=True
            )
        )
        unresolved, depth = pass_results[-1].filter("NOT settled"), depth * growth
        active_weights, active_excluded = (
            df.join(unresolved, "row", "left_semi") for df in (weights, excluded)
        )

    resolved = reduce(DataFrame.union, pass_results).filter("settled")
    complete_scores = (
        resolved.filter("tail = 0")
        .selectExpr("row", "inline(listed)")
        .selectExpr("row", "item", "seen AS score")
    )
    return complete_scores.union(
        _score_candidates(resolved.filter("tail > 0"), weights, lists)
    )


def top_scores(
    weights: DataFrame,
    lists: DataFrame,
    excluded: DataFrame,
    limit: int,
    effort: TuningConfig = TuningConfig(),
    symmetric: bool = False,
) -> DataFrame:
    """Return ``(row, item, score, rank_no)`` for the top ``limit`` items of each row, omitting ``excluded`` pairs.

    ``weights`` is ``(row, via, weight)``, ``lists`` is ``(via, item, strength)`` and ``excluded`` is ``(row, item)``,
    with bigint ids and positive doubles. All inputs are read several times and should be materialized. Set
    ``symmetric`` only if ``lists`` contains every entry in both directions.
    """
    effort = effort._replace(first_depth=max(effort.first_depth, 2 * limit))
    depths = [
        effort.first_depth * effort.depth_growth**pass_idx
        for pass_idx in range(effort.screening_passes)
    ]
    candidates, unresolved = screen_candidates(
        weights, lists, excluded, max(limit, 1), depths, effort.terms_per_shard
    )
    scores, unresolved = sum_given_cells(candidates, lists, symmetric), materialize(
        unresolved
    )
    if num_unresolved := unresolved.count():
        weights, excluded = (
            materialize(filter_by_keys(df, unresolved, "row", num_unresolved))
            for df in (weights, excluded)
        )
        lists = materialize(
            filter_by_keys(lists, weights, "via", weights.count()), compact=True
        )
        scores = scores.union(
            _compute_exact_scores(weights, lists, excluded, limit, effort)
        )
    return top_n_per_group(scores, ["row"], score_desc_order("score", "item"), limit)
