"""Streaming jobs that replay stored tables in micro-batches until all available data is processed.

A job that is rerun with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.distributed.concurrency import map_concurrently
from tillworks.functions.money import as_doubles
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.shop import Shop
from tillworks.sources.tables import Outputs
from tillworks.streaming import sales, upserts, visits
from tillworks.streaming.sources import replay, replay_arrivals


def _replay_all(data_dir: str, outputs: Outputs, *tables: str) -> list[DataFrame]:
    return map_concurrently(
        outputs.spark, lambda table: replay(data_dir, table, outputs), tables
    )


def stream_clean_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order line stream, add the return flag and net revenue, and append the result."""
    outputs = Outputs(spark, output_dir)
    sales.append_clean_order_items(
        replay(data_dir, "order_items", outputs), outputs
    ).awaitTermination()
    return sales.read_clean_order_items(outputs)


@scratch_scope()
def stream_category_month_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain net revenue per category and month from the order line stream, handling late returns and duplicates."""
    shop = Shop.from_parquet(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    order_items_stream = replay(data_dir, "order_items", outputs)
    sales.maintain_revenue(
        order_items_stream, shop.orders, shop.products, outputs
    ).awaitTermination()
    return as_doubles(sales.revenue_table(outputs).read(), "net_revenue")


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each buyer's last order date, order count and spend from separate order and order line streams."""
    outputs = Outputs(spark, output_dir)
    orders_stream, order_items_stream = _replay_all(
        data_dir, outputs, "shop_orders", "order_items"
    )
    sales.maintain_customer_totals(
        orders_stream, order_items_stream, outputs
    ).awaitTermination()
    sales.customer_totals_table(outputs).fold()
    return as_doubles(sales.read_buyer_totals(outputs), "monetary")


@scratch_scope()
def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log an alert as soon as a product's cumulative monthly demand in the stream exceeds supplier stock."""
    shop = Shop.from_parquet(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    order_items_stream = replay(data_dir, "order_items", outputs)
    sales.raise_stock_alerts(
        order_items_stream, shop.orders, shop.catalog, outputs
    ).awaitTermination()
    return sales.read_shortfalls(outputs)


@scratch_scope()
def stream_stock_alert_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay order lines by arrival time and log each stock alert's triggering line, time and cumulative demand."""
    shop = Shop.from_parquet(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales.log_alerting_lines(
        replay_arrivals(shop, outputs), shop.orders, shop.catalog, outputs
    ).awaitTermination()
    return outputs.read("stock_alert_log")


def stream_weekly_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly active customer counts from the web session stream, including late-arriving sessions."""
    outputs = Outputs(spark, output_dir)
    visits.maintain_weekly_activity(
        replay(data_dir, "web_sessions", outputs), outputs
    ).awaitTermination()
    return visits.weekly_table(outputs).read()


def stream_session_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain conversion rates per day and device from the session and order streams.

    A session converts if it is followed by a completed order within a week.
    """
    outputs = Outputs(spark, output_dir)
    sessions_stream, orders_stream = _replay_all(
        data_dir, outputs, "web_sessions", "shop_orders"
    )
    visits.maintain_conversion(
        sessions_stream, orders_stream, outputs
    ).awaitTermination()
    return visits.read_conversion(outputs)


def stream_order_status_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain order counts per month and status from the order update stream, retracting superseded counts."""
    shop = Shop.from_parquet(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    upserts.maintain_status_mix(
        shop.orders, replay(data_dir, "order_updates", outputs), outputs
    ).awaitTermination()
    return upserts.read_status_mix(outputs)
