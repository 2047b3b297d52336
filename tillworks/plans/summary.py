"""Summarize the answers to the eight business questions in a single JSON document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from tillworks.distributed.concurrency import map_concurrently
from tillworks.functions.ordering import nulls_last
from tillworks.operators import finance, insights, timeseries
from tillworks.plans.views import Parameters, Source, Views
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import Outputs

DOCUMENT = "phase4_summary"

SAVED_RESULTS = (
    "clean_order_items",
    "clean_customers",
    "category_month_revenue",
    "rfm_segments",
    "revenue_trend",
    "revenue_forecast",
    "top_stockout_risk",
)

# Headline metrics as (field path in the summary, dimension column, metric columns).
_FIGURES = (
    ("q1.segment_revenue", "segment", ("revenue",)),
    ("q1.segment_demographics", "segment", ("avg_age", "pct_female")),
    ("q2.seasonal_profile", "calendar_month", ("avg_revenue",)),
    ("q3.category_effective_margin", "category", ("effective_margin_pct",)),
    (
        "q4.rating_vs_repeat_purchase",
        None,
        ("correlation", "one_time_avg_rating", "repeat_avg_rating"),
    ),
    ("q5.device_country_conversion", "label", ("conversion_rate",)),
    ("q6.revenue_trend", None, ("r_squared",)),
    ("q6.revenue_forecast", "month_index", ("point_forecast", "lower_95", "upper_95")),
    (
        "q8.revenue_overstatement",
        None,
        ("naive_total", "cleaned_total", "pct_overstatement"),
    ),
)


def _collect_sorted_records(df: DataFrame, sort_desc_by: str | None = None) -> Column:
    """Aggregate a small DataFrame into a deterministically ordered array of structs, as a scalar subquery."""
    sort_key = nulls_last(-col(sort_desc_by)) if sort_desc_by else lit(0)
    entry = struct(sort_key.alias("rank"), struct(*df.columns).alias("record"))
    return df.select(sort_array(collect_list(entry)).getField("record")).scalar()


def write_summary(views: Views, outputs: Outputs) -> DataFrame:
    """Write the JSON summary from computed or saved views, then read it back and return it."""
    min_customers = views.parameters.min_customers
    conversion = insights.device_country_conversion(
        views.sessions, views.customers, views.orders, min_customers=min_customers
    )
    margins = finance.category_effective_margin(views.items, views.products)
    loyalty = insights.rating_vs_repeat_purchase(
        insights.buyer_ratings(views.segments, views.reviews)
    )
    questions = {
        "q1": {
            "segment_revenue": _collect_sorted_records(
                insights.segment_revenue(views.segments), "revenue"
            ),
            "segment_demographics": _collect_sorted_records(
                insights.segment_demographics(views.segments, views.cleaned_customers)
            ),
        },
        "q2": {
            "seasonal_profile": _collect_sorted_records(
                timeseries.seasonal_profile(views.monthly), "avg_revenue"
            )
        },
        "q3": {
            "category_effective_margin": _collect_sorted_records(
                margins, "effective_margin_pct"
            )
        },
        "q4": {"rating_vs_repeat_purchase": _collect_sorted_records(loyalty)},
        "q5": {
            "device_country_conversion": _collect_sorted_records(
                conversion, "conversion_rate"
            )
        },
        "q6": {
            "revenue_trend": _collect_sorted_records(views.trend),
            "revenue_forecast": _collect_sorted_records(views.forecast),
        },
        "q7": {
            "top_stockout_risk": _collect_sorted_records(
                views.top_risk, "stockout_probability"
            )
        },
        "q8": {
            "revenue_overstatement": _collect_sorted_records(
                finance.revenue_overstatement(views.items, views.orders)
            )
        },
    }
    summary_df = outputs.spark.range(1, numPartitions=1).select(
        [
            struct(*(records.alias(name) for name, records in answers.items())).alias(
                question
            )
            for question, answers in questions.items()
        ]
    )
    return outputs.publish(DOCUMENT, summary_df, "json")


def extract_headline_metrics(summary_df: DataFrame) -> DataFrame:
    """Flatten the summary's headline metrics into ``(question, metric, item, value)`` rows."""

    def build_metric_struct(
        question: str, metric: str, item_expr: str, value_expr: str
    ) -> str:
        labels = f"'{question}' AS question, '{metric}' AS metric"
        return f"struct({labels}, string({item_expr}) AS item, double({value_expr}) AS value)"

    all_literal = "'all'"
    array_exprs = [
        f"transform({field_path}, r -> {build_metric_struct(field_path[:2], metric, f'r.{dimension}' if dimension else all_literal, f'r.{metric}')})"
        for field_path, dimension, metrics in _FIGURES
        for metric in metrics
    ]
    array_exprs.append(
        f"array({build_metric_struct('q7', 'row_count', all_literal, 'size(q7.top_stockout_risk)')})"
    )
    return summary_df.selectExpr(f"inline(concat({', '.join(array_exprs)}))")


@scratch_scope()
def insight_summary_json(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    saved_dir: str | None = None,
    horizon: int = 2,
    top_n: int = 5,
    min_customers: int = 20,
) -> DataFrame:
    """Write the JSON summary of the eight business questions and return its headline metrics.

    If ``saved_dir`` is set, load the cleaning and analysis outputs from it instead of recomputing them.
    """
    views = Views(spark, source, Parameters(horizon, top_n, min_customers))
    if saved_dir:
        views.use_saved(Outputs(spark, saved_dir), *SAVED_RESULTS)
    else:
        views.share("items")
        map_concurrently(spark, views.share, ["segments", "monthly", "top_risk"])
    return extract_headline_metrics(write_summary(views, Outputs(spark, output_dir)))
