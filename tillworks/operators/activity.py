"""Web session analytics: last-touch order attribution and active customer counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from tillworks.functions.money import total
from tillworks.operators.lines import completed_orders

CONVERSION_DAYS = 7


def identified_sessions(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a customer id and timestamp, and add their date as ``session_day``."""
    identified = sessions.filter("customer_id IS NOT NULL AND session_date IS NOT NULL")
    return identified.withColumn("session_day", col("session_date").cast("date"))


def attribute_orders(
    orders: DataFrame, sessions: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Attribute each completed order to the customer's last session on the order date or up to ``days`` days earlier.

    Sessions are pre-aggregated per customer and day, then range-joined using bins of ``days + 1`` days. This bounds the
    number of rows each order matches and spreads highly active customers across many join keys to reduce skew.
    """
    bin_size = days + 1
    bins = f"sequence(floor(unix_date(session_day) / {bin_size}), floor((unix_date(session_day) + {days}) / {bin_size}))"
    daily_sessions = (
        identified_sessions(sessions)
        .groupBy(col("customer_id").alias("visitor_id"), "session_day")
        .agg(
            count("*").alias("visits"),
            F.max(struct("session_date", "session_id", "device")).alias("last"),
        )
        .withColumn("block", explode(expr(bins)))
    )
    join_condition = expr(
        f"""customer_id = visitor_id AND floor(unix_date(order_date) / {bin_size}) = block
            AND datediff(order_date, session_day) BETWEEN 0 AND {days}"""
    )
    return (
        completed_orders(orders)
        .join(daily_sessions, join_condition, "left")
        .groupBy("order_id")
        .agg(
            F.max("last").alias("last"),
            F.min(datediff("order_date", "session_day")).alias("days_before"),
            total("visits").alias("sessions_before"),
        )
        .select(
            "order_id",
            "last.session_id",
            "last.device",
            "days_before",
            "sessions_before",
        )
    )


def daily_visitor_sketches(sessions: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each day's session count and a HyperLogLog sketch of its visitors (up to 16 KB by default)."""
    return (
        identified_sessions(sessions)
        .groupBy("session_day")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("customer_id", precision_bits).alias("visitors"),
        )
    )


def rolling_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing windows ending on each day, using only the daily sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("visitors")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(date_add("session_day", "age").alias("session_day"))
        .agg(
            F.sum(when(col("age") == 0, col("sessions"))).alias("sessions"), *estimates
        )
        .filter("sessions IS NOT NULL")
    )
