"""Streaming jobs over web sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.dates import week_end
from tillworks.functions.numeric import safe_divide
from tillworks.operators.activity import CONVERSION_DAYS, identified_sessions
from tillworks.operators.lines import completed_orders
from tillworks.sources.tables import KeyedTable, Outputs, Table
from tillworks.streaming.combine import pre_aggregate, first_seen
from tillworks.streaming.ledger import merge_increments
from tillworks.streaming.runner import Trigger, for_each_batch


def weekly_table(outputs: Outputs) -> Table:
    return outputs.table("weekly_activity")


def maintain_weekly_activity(
    sessions: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain exact weekly counts of distinct customers and sessions.

    Streaming does not support distinct aggregations, so customers are deduplicated per week and then counted.
    """
    dated_sessions = sessions.filter("session_date IS NOT NULL")
    visits = dated_sessions.select(
        week_end("session_date").alias("week_end"), "customer_id"
    )
    first_visits = first_seen(visits.dropna(), visits.columns).selectExpr(
        "week_end", "1 AS newcomer", "0 AS visit"
    )
    weekly = (
        first_visits.union(visits.selectExpr("week_end", "0", "1"))
        .groupBy("week_end")
        .agg(
            F.sum("newcomer").alias("active_customers"),
            F.sum("visit").alias("sessions"),
        )
    )
    table = weekly_table(outputs)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch=batch_id)

    return for_each_batch(
        weekly,
        write,
        outputs,
        "weekly_activity",
        trigger,
        output_mode="complete",
        store_first=False,
    )


def _conversion_table(outputs: Outputs) -> KeyedTable:
    keys = ["session_day", "device"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted")
        )

    return outputs.keyed_table("session_conversion", keys, sum_counts)


def maintain_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    outputs: Outputs,
    trigger: Trigger = None,
    days: int = CONVERSION_DAYS,
) -> StreamingQuery:
    """Maintain counts per day and device of sessions followed by a completed order within ``days`` days.

    A session converts in the first batch by which both it and an order in its conversion window have arrived, so it is
    counted once regardless of how many orders follow or which stream is ahead. Ledger rows with a null ``sessions``
    value represent orders.
    """
    keys = ["customer_id", "session_day", "device"]
    session_events = identified_sessions(sessions).withColumn(
        "sessions", lit(1).cast("bigint")
    )
    purchases = (
        completed_orders(orders)
        .selectExpr("customer_id", "order_date AS session_day")
        .dropna()
    )
    events = pre_aggregate(session_events, keys, {"sessions": "sum"}).unionByName(
        purchases, allowMissingColumns=True
    )

    def compute_increments(history: DataFrame, num_partitions: int) -> DataFrame:
        conversion_window = (
            Window.partitionBy("customer_id")
            .orderBy(unix_date("session_day"))
            .rangeBetween(0, days)
        )
        return (
            history.repartition(num_partitions, "customer_id", "session_day")
            .groupBy(*keys)
            .agg(
                F.sum("sessions").alias("so_far"),
                expr("sum(IF(is_new, coalesce(sessions, 0), 0)) AS sessions"),
                expr("every(IF(sessions IS NULL, is_new, NULL)) AS first_orders"),
            )
            .repartition(num_partitions, "customer_id")
            .withColumn("first_reached", F.min("first_orders").over(conversion_window))
            .withColumn(
                "converted",
                expr(
                    "CASE first_reached WHEN true THEN so_far WHEN false THEN sessions END"
                ),
            )
            .filter("sessions > 0 OR converted > 0")
            .selectExpr(
                "session_day",
                "device",
                "sessions",
                "coalesce(converted, 0) AS converted",
            )
        )

    table = _conversion_table(outputs)
    return merge_increments(
        events,
        "customer_id",
        compute_increments,
        table,
        outputs,
        "session_conversion",
        trigger,
    )


def read_conversion(outputs: Outputs) -> DataFrame:
    return (
        _conversion_table(outputs)
        .read()
        .withColumn("conversion_rate", safe_divide("converted", "sessions"))
    )
