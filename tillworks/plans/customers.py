"""Customer analytics jobs: segmentation, retention, ratings and web activity."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.distributed.quantiles import approximate_percentiles
from tillworks.functions.money import as_doubles
from tillworks.operators import activity, insights, profiles, segmentation, timeseries
from tillworks.plans.views import Source, Views
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import Outputs


def rfm_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute recency, order count and net spend for each buyer."""
    return as_doubles(segmentation.rfm_metrics(Views(spark, source).sales), "monetary")


def quintile_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    scored = segmentation.quintile_scores(
        segmentation.rfm_metrics(Views(spark, source).sales)
    )
    return scored.select("customer_id", "r_score", "f_score", "m_score")


@scratch_scope()
def rfm_segments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Assign each buyer to one of four segments by RFM quintile scores and write the result."""
    return Outputs(spark, output_dir).publish(
        "rfm_segments", as_doubles(Views(spark, source).segments, "monetary")
    )


def approx_rfm_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RFM segments using approximate quintile cutoffs, each accurate to a tenth of a percentile."""
    segments = segmentation.rfm_segments(
        Views(spark, source).sales, approximate_percentiles
    )
    columns = [
        "customer_id",
        *segmentation.MEASURES,
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
    ]
    return as_doubles(segments, "monetary").select(columns)


def segment_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the buyers in each segment."""
    return segmentation.segment_sizes(Views(spark, source).segments)


def segment_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute buyer count and net revenue per segment, and flag the highest-revenue segment."""
    return insights.segment_revenue(Views(spark, source).segments)


def segment_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's mean age, most common country and share of female customers."""
    shop = Views(spark, source)
    return insights.segment_demographics(shop.segments, shop.cleaned_customers)


def quintile_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the agreement rate between monetary scores and standard right-closed quantile bins."""
    return segmentation.quintile_agreement(
        segmentation.rfm_metrics(Views(spark, source).sales)
    )


def segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute segments at each quarter end and count buyer transitions between them."""
    return segmentation.segment_migration(Views(spark, source).sales)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and net revenue for cohorts defined by first purchase month."""
    return profiles.cohort_retention(Views(spark, source).sales)


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank buyers by net spend and compute their cumulative revenue share to measure concentration."""
    return profiles.revenue_concentration(Views(spark, source).sales)


@scratch_scope()
def customer_profile(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one row per customer with segment, spend, top category, web activity and ratings."""
    shop = Views(spark, source).share_lines()
    profile = profiles.customer_profile(
        shop.customers,
        shop.segments,
        shop.matrix,
        shop.products,
        shop.sessions,
        shop.reviews,
    )
    return Outputs(spark, output_dir).publish("customer_profile", profile)


def rating_vs_repeat_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate ratings with order frequency and compare the mean ratings of one-time and repeat buyers."""
    return insights.rating_vs_repeat_purchase(Views(spark, source).rated_buyers)


def rating_frequency_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between buyers' mean ratings and order counts."""
    return rating_vs_repeat_purchase(spark, source).select("customers", "correlation")


def rating_by_repeat_group(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the customer count and mean rating for one-time and repeat buyers."""
    return insights.rating_by_repeat_group(Views(spark, source).rated_buyers)


def rating_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of per-customer mean ratings for one-time and repeat buyers."""
    return insights.rating_box_stats(Views(spark, source).rated_buyers)


def weekly_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customers with a web session per week, zero-filling weeks with no sessions."""
    return timeseries.weekly_active_customers(Views(spark, source).sessions)


def approx_active_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write daily visitor cardinality sketches and use them to estimate 1-, 7- and 28-day active customers."""
    sketches = activity.daily_visitor_sketches(Views(spark, source).sessions)
    return activity.rolling_active_customers(
        Outputs(spark, output_dir).publish("daily_visitors", sketches)
    )


def device_country_conversion(
    spark: SparkSession, source: Source, min_customers: int = 20
) -> DataFrame:
    """Return the top ten device and country combinations by visitor-to-buyer conversion rate."""
    shop = Views(spark, source)
    return insights.device_country_conversion(
        shop.sessions, shop.customers, shop.orders, min_customers=min_customers
    )


def order_session_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each completed order to the customer's last web session and its device, with a 7-day lookback."""
    shop = Views(spark, source)
    return activity.attribute_orders(shop.orders, shop.sessions)
