"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from tillworks.distributed.joins import join_group_stats
from tillworks.distributed.quantiles import exact_percentiles
from tillworks.functions.numeric import safe_divide
from tillworks.sources.scratch import materialize

MEASURES = ("recency", "frequency", "monetary")
QUINTILE_PERCENTILES = (20, 40, 60, 80)

# Minimum combined RFM score for each segment.
SEGMENT_MIN_SCORES = {"Champions": 13, "Loyal": 10, "At Risk": 7, "Lost": 3}


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate last order date, order count and net spend per ``customer_id``. Guests are grouped under null."""
    return sales.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("frequency"),
        F.sum("net_revenue").alias("monetary"),
    )


def buyers(totals: DataFrame) -> DataFrame:
    """Filter to customers who can be scored: those with a non-null id and last order date."""
    return totals.filter("customer_id IS NOT NULL AND last_order_date IS NOT NULL")


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Return buyer totals with ``recency``: days from their last order to the day after the latest order overall."""
    totals = materialize(customer_totals(sales))
    last_order_day = unix_date("last_order_date")
    max_order_day = totals.select(F.max(last_order_day)).first()[0] or 0
    return buyers(totals).withColumn("recency", max_order_day + 1 - last_order_day)


def _as_decimal(measure: str) -> Column:
    # Without this cast, a high-precision decimal with a smaller scale would round the interpolated cutoffs.
    return col(measure).cast("decimal(38,6)")


def _quintile_score(measure: str, cutoffs: Column) -> Column:
    value = _as_decimal(measure)
    return sum(
        (
            (get(cutoffs, i) <= value).cast("int")
            for i in range(len(QUINTILE_PERCENTILES))
        ),
        lit(1),
    )


def quintile_scores(
    metrics: DataFrame,
    by: Sequence[str] = (),
    percentiles: Callable[..., DataFrame] = exact_percentiles,
) -> DataFrame:
    """Add scores from 1 to 5 (best). A value equal to a cutoff falls in the higher quintile; ties score the same."""
    cutoffs = percentiles(metrics, MEASURES, QUINTILE_PERCENTILES, by)
    recency, frequency, monetary = (
        _quintile_score(measure, col(f"{measure}_percentiles")) for measure in MEASURES
    )
    return join_group_stats(metrics, cutoffs, by).select(
        *metrics.columns,
        (6 - recency).alias("r_score"),
        frequency.alias("f_score"),
        monetary.alias("m_score"),
    )


def label_segments(scored: DataFrame) -> DataFrame:
    segment = coalesce(
        *(
            when(col("rfm_score") >= cutoff, name)
            for name, cutoff in SEGMENT_MIN_SCORES.items()
        )
    )
    return scored.withColumn(
        "rfm_score", expr("r_score + f_score + m_score")
    ).withColumn("segment", segment)


def rfm_segments(
    sales: DataFrame, percentiles: Callable[..., DataFrame] = exact_percentiles
) -> DataFrame:
    return label_segments(quintile_scores(rfm_metrics(sales), percentiles=percentiles))


def segment_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(count("*").alias("customers"))


def quintile_agreement(metrics: DataFrame) -> DataFrame:
    """Measure how often the monetary score matches right-closed quantile binning with duplicate edges dropped."""
    bin_edges = col("monetary_percentiles")
    edges_below = F.filter(
        array_distinct(bin_edges), lambda edge: edge < _as_decimal("monetary")
    )
    is_match = greatest(size(edges_below), lit(1)) == _quintile_score(
        "monetary", F.slice(bin_edges, 2, len(QUINTILE_PERCENTILES))
    )
    return (
        join_group_stats(
            metrics,
            exact_percentiles(metrics, ["monetary"], [0, *QUINTILE_PERCENTILES, 100]),
        )
        .select(is_match.alias("agrees"))
        .agg(count("*").alias("customers"), count_if("agrees").alias("agreeing"))
        .withColumn("agreement", safe_divide("agreeing", "customers"))
    )


def quarterly_metrics(sales: DataFrame) -> DataFrame:
    """Compute each buyer's RFM measures as of the end of every quarter with sales, starting from their first quarter.

    Orders are pre-aggregated to one row per customer and quarter, which bounds the size of each window partition.
    """
    activity = materialize(
        sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", trunc("order_date", "quarter").alias("active_in"))
        .agg(
            F.max("order_date").alias("last"),
            count("*").alias("orders"),
            F.sum("net_revenue").alias("spend"),
        )
    )
    quarters = activity.groupBy(col("active_in").alias("quarter")).agg(
        F.max("last").alias("latest")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("active_in")
    running_totals = activity.withColumns(
        {
            "frequency": F.sum("orders").over(customer_window),
            "monetary": F.sum("spend").over(customer_window),
            "next_active_in": lead("active_in").over(customer_window),
        }
    )
    return (
        running_totals.withColumn(
            "calendar",
            quarters.select(collect_list(struct("quarter", "latest"))).scalar(),
        )
        .select(*running_totals.columns, inline("calendar"))
        .filter(
            "quarter >= active_in AND (next_active_in IS NULL OR quarter < next_active_in)"
        )
        .selectExpr(
            "customer_id",
            "quarter",
            "datediff(latest, last) + 1 AS recency",
            "frequency",
            "monetary",
        )
    )


def segment_migration(sales: DataFrame) -> DataFrame:
    """Count buyers per segment transition at each quarter end. First-time buyers transition from "New"."""
    snapshots = label_segments(
        quintile_scores(materialize(quarterly_metrics(sales)), by=["quarter"])
    )
    previous_segment = lag("segment", default="New").over(
        Window.partitionBy("customer_id").orderBy("quarter")
    )
    return (
        snapshots.select(
            "quarter",
            previous_segment.alias("from_segment"),
            col("segment").alias("to_segment"),
        )
        .groupBy("quarter", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("quarter", date_format("quarter", "yyyy-'Q'Q"))
    )
