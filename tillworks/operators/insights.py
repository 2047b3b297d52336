"""Business metrics for segments, ratings, conversion and order status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    covar_pop,
    desc,
    greatest,
    least,
    row_number,
    stddev_pop,
    when,
)

from tillworks.distributed.joins import join_group_stats
from tillworks.distributed.quantiles import exact_percentiles
from tillworks.functions.numeric import (
    QUARTILES,
    is_iqr_outlier,
    quartile_columns,
    safe_divide,
    rounded_ratio,
)
from tillworks.functions.ordering import max_by_weight
from tillworks.operators.lines import completed_orders
from tillworks.sources.scratch import materialize


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Return the customer count and net revenue per segment, flagging the segment with the highest revenue."""
    totals = segments.groupBy("segment").agg(
        count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )
    rank = row_number().over(Window.orderBy(desc("revenue"), "segment"))
    return totals.withColumn("is_top", rank == 1).withColumn(
        "revenue", col("revenue").cast("double")
    )


def segment_demographics(
    segments: DataFrame, cleaned_customers: DataFrame
) -> DataFrame:
    """Return the mean imputed age, most common country and share of female customers (0 to 1) per segment."""
    per_country = (
        segments.select("customer_id", "segment")
        .join(cleaned_customers, "customer_id")
        .groupBy("segment", "country")
        .agg(
            count("*").alias("people"),
            F.sum(col("age").cast("decimal(11,1)")).alias("years"),
            count_if(col("gender") == "F").alias("women"),
        )
    )
    return per_country.groupBy("segment").agg(
        rounded_ratio(F.sum("years"), F.sum("people"), 2).alias("avg_age"),
        max_by_weight("country", "people").alias("top_country"),
        rounded_ratio(F.sum("women"), F.sum("people"), 2).alias("pct_female"),
    )


def buyer_ratings(buyers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the mean ``rating`` and purchase ``frequency`` of each buyer with at least one rating."""
    ratings = (
        reviews.filter("rating IS NOT NULL")
        .groupBy("customer_id")
        .agg(avg("rating").alias("rating"))
    )
    return buyers.join(ratings, "customer_id").selectExpr(
        "frequency", "rating", "frequency > 1 AS is_repeat_purchaser"
    )


def rating_vs_repeat_purchase(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating-frequency correlation and the mean ratings of one-time and repeat buyers."""
    both_vary = (F.min("rating") < F.max("rating")) & (
        F.min("frequency") < F.max("frequency")
    )
    # Spark's corr fails on a constant column when ANSI mode is on.
    correlation = safe_divide(
        covar_pop("rating", "frequency"), stddev_pop("rating") * stddev_pop("frequency")
    )
    is_repeat = col("is_repeat_purchaser")
    return ratings.agg(
        count("*").alias("customers"),
        when(both_vary, correlation).alias("correlation"),
        avg(when(~is_repeat, col("rating"))).alias("one_time_avg_rating"),
        avg(when(is_repeat, col("rating"))).alias("repeat_avg_rating"),
    )


def rating_by_repeat_group(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("is_repeat_purchaser").agg(
        count("*").alias("customers"), avg("rating").alias("avg_rating")
    )


def rating_box_stats(ratings: DataFrame) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of mean ratings for one-time and repeat buyers."""
    group_cols = ["is_repeat_purchaser"]
    ratings = materialize(ratings.select(*group_cols, "rating"))
    quartiles = exact_percentiles(ratings, ["rating"], QUARTILES, group_cols)
    is_outlier = is_iqr_outlier(col("rating"), col("q1"), col("q3"), tolerance=1e-9)
    inlier_rating = when(~is_outlier, col("rating"))
    return (
        join_group_stats(ratings, quartiles, group_cols)
        .withColumns(quartile_columns("rating_percentiles"))
        .groupBy(*group_cols, "q1", "median", "q3")
        .agg(
            count("*").alias("customers"),
            least("q1", F.min(inlier_rating)).alias("whisker_low"),
            greatest("q3", F.max(inlier_rating)).alias("whisker_high"),
            count_if(is_outlier).alias("outliers"),
        )
        .select(
            *group_cols,
            "customers",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers"
        )
    )


def device_country_conversion(
    sessions: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    min_customers: int = 20,
    limit: int = 10,
) -> DataFrame:
    """Return the top (device, country) pairs by the share of visitors with a completed order at any time."""
    purchasers = (
        completed_orders(orders)
        .selectExpr("customer_id", "true AS has_bought")
        .distinct()
    )
    customer_countries = customers.select("customer_id", "country").filter(
        "country IS NOT NULL"
    )
    return (
        sessions.select("customer_id", "device")
        .dropna()
        .distinct()
        .join(customer_countries.join(purchasers, "customer_id", "left"), "customer_id")
        .groupBy("device", "country")
        .agg(
            count("*").alias("session_customers"),
            count("has_bought").alias("purchasers"),
        )
        .filter(col("session_customers") >= min_customers)
        .withColumn("conversion_rate", safe_divide("purchasers", "session_customers"))
        .withColumn("label", concat_ws(" / ", "device", "country"))
        .orderBy(desc("conversion_rate"), "device", "country")
        .limit(limit)
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Return the percentage of orders per raw status value, excluding null statuses."""
    counts = (
        orders.filter("status IS NOT NULL")
        .groupBy("status")
        .agg(count("*").alias("num_orders"))
    )
    return counts.withColumn(
        "pct",
        safe_divide(
            100 * col("num_orders"), counts.select(F.sum("num_orders")).scalar()
        ),
    )
