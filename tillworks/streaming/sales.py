"""Streaming jobs over order lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, lit, some, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillworks.distributed.joins import HotKeys
from tillworks.distributed.key_ranges import cluster_by_key, near_keys_of
from tillworks.distributed.ranking import first_per_key, running_totals
from tillworks.functions.dates import month_label
from tillworks.functions.money import as_doubles, total
from tillworks.operators import inventory, lines, segmentation, timeseries
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import KeyedTable, Outputs
from tillworks.streaming.combine import pre_aggregate, first_seen
from tillworks.streaming.ledger import merge_increments
from tillworks.streaming.runner import Trigger, for_each_batch, start
from tillworks.streaming.sources import arrival_order

_PRODUCT_MONTH = ("product_id", "order_month")
_HOT_KEY_SAMPLE = 0.01


def clean_order_item_stream(order_items: DataFrame) -> DataFrame:
    """Deduplicate the stream of order lines and add the return flag and exact net revenue."""
    deduped_df = first_seen(
        order_items, lines.LINE_DEDUP_COLUMNS, {"order_item_id": "min"}
    )
    return lines.line_net_revenue(
        deduped_df.select("order_item_id", *lines.LINE_DEDUP_COLUMNS)
    )


def append_clean_order_items(
    order_items: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Append each batch's new lines to a Parquet table; Spark's file sink commits every batch exactly once."""
    cleaned_df = as_doubles(clean_order_item_stream(order_items), "net_revenue")
    writer = cleaned_df.writeStream.format("parquet").option(
        "path", f"{outputs.path}/streamed_order_items"
    )
    return start(writer, outputs, "streamed_order_items", trigger)


def read_clean_order_items(outputs: Outputs) -> DataFrame:
    return outputs.spark.read.parquet(f"{outputs.path}/streamed_order_items")


def _build_static_lookup(rows: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Materialize a static table clustered by ``key``, and return a function that prunes it to a batch's key ranges."""
    return partial(near_keys_of, materialize(cluster_by_key(rows, key)), key=key)


def revenue_table(outputs: Outputs) -> KeyedTable:
    return outputs.keyed_table(
        "streamed_revenue", ["category", "order_month"], timeseries.add_up_cells
    )


def maintain_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    outputs: Outputs,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update revenue per category and month. ``orders`` and ``products`` are static DataFrames."""
    table = revenue_table(outputs)
    lookup_orders = _build_static_lookup(lines.completed_orders(orders), "order_id")
    lookup_products = _build_static_lookup(
        products.select("product_id", "category"), "product_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            timeseries.revenue_by_category_month(
                lines.completed_lines(batch_df, lookup_orders(batch_df)),
                lookup_products(batch_df),
            ),
            batch_id,
        )

    return for_each_batch(
        clean_order_item_stream(order_items),
        process_batch,
        outputs,
        "streamed_revenue",
        trigger,
    )


def customer_totals_table(outputs: Outputs) -> KeyedTable:
    def aggregate_totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            F.max("last_order_date").alias("last_order_date"),
            F.sum("frequency").alias("frequency"),
            total("monetary").alias("monetary"),
        )

    return outputs.keyed_table("customer_totals", ["customer_id"], aggregate_totals)


def _customer_total_increments(history: DataFrame, tasks: int) -> DataFrame:
    """Compute the increments to customer totals from the new orders and lines in ``history``."""
    deduped_lines = (
        history.filter("customer_id IS NULL")
        .repartition(tasks, *lines.LINE_DEDUP_COLUMNS)
        .groupBy(*lines.LINE_DEDUP_COLUMNS)
        .agg(every("is_new").alias("is_new"))
    )
    order_amounts = (
        lines.line_net_revenue(deduped_lines)
        .groupBy("order_id")
        .agg(
            F.sum("net_revenue").alias("amount"),
            expr("sum(IF(is_new, net_revenue, NULL)) AS new_amount"),
            some("is_new").alias("any_new"),
            every("is_new").alias("all_new"),
        )
    )
    orders = history.filter("customer_id IS NOT NULL").select(
        "order_id", "customer_id", "order_date", "is_new"
    )
    return (
        orders.join(order_amounts, "order_id")
        .filter("is_new OR any_new")
        .selectExpr(
            "customer_id",
            "order_date AS last_order_date",
            "bigint(is_new OR all_new) AS frequency",
            "CAST(IF(is_new, amount, new_amount) AS DECIMAL(38,4)) AS monetary",
        )
    )


def maintain_customer_totals(
    orders: DataFrame, order_items: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain last order date, order count and spend per customer from two streams, either of which may lag.

    Each line adds its amount, and an order's first line also increments the frequency. Lines are buffered in a ledger
    until their order arrives, then counted exactly once. Ledger rows with a non-null ``customer_id`` are orders.
    """
    order_lines = pre_aggregate(order_items, lines.LINE_DEDUP_COLUMNS)
    valid_orders = lines.completed_orders(orders).filter("customer_id IS NOT NULL")
    events = order_lines.unionByName(
        valid_orders.select("order_id", "customer_id", "order_date"),
        allowMissingColumns=True,
    )
    valid_events = events.filter("order_id IS NOT NULL")
    table = customer_totals_table(outputs)
    return merge_increments(
        valid_events,
        "order_id",
        _customer_total_increments,
        table,
        outputs,
        "customer_totals",
        trigger,
    )


def read_buyer_totals(outputs: Outputs) -> DataFrame:
    return segmentation.buyers(customer_totals_table(outputs).read())


def _demand_table(outputs: Outputs, name: str = "streamed_demand") -> KeyedTable:
    def aggregate_demand(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_PRODUCT_MONTH).agg(
            F.min("stock").alias("stock"), F.sum("units").alias("units")
        )

    return outputs.keyed_table(name, _PRODUCT_MONTH, aggregate_demand, ordered=True)


def raise_stock_alerts(
    order_items: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    outputs: Outputs,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a row to ``stock_alerts`` in the batch in which a product's monthly demand first exceeds its stock."""
    demand_table = _demand_table(outputs)
    alerts_table = outputs.table("stock_alerts")
    lookup_orders = _build_static_lookup(lines.completed_orders(orders), "order_id")
    lookup_stock = _build_static_lookup(
        inventory.stock_levels(catalog).filter("stock IS NOT NULL"), "product_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_demand = inventory.monthly_demand(
            lines.completed_lines(batch_df, lookup_orders(batch_df))
        )
        increments = materialize(
            batch_demand.join(lookup_stock(batch_df), "product_id")
        )
        prior_demand = (
            demand_table.rows_for(increments)
            if demand_table.exists()
            else increments.limit(0)
        )
        updated_demand = demand_table.combine(prior_demand.unionByName(increments))
        alerts = updated_demand.filter("units > stock").join(
            prior_demand.filter("units > stock"), list(_PRODUCT_MONTH), "left_anti"
        )
        # Write the alerts first, because they are computed from the demand table's state before this batch.
        alerts_table.append(
            alerts.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        demand_table.merge(increments, batch_id)

    return for_each_batch(
        clean_order_item_stream(lines.purchases(order_items)),
        process_batch,
        outputs,
        "stock_alerts",
        trigger,
    )


def read_shortfalls(outputs: Outputs) -> DataFrame:
    """Return the product-months that have raised an alert, with their total demand and shortfall to date."""
    demand_df = _demand_table(outputs).read()
    return demand_df.filter("units > stock").withColumn(
        "shortfall", expr("units - stock")
    )


def log_alerting_lines(
    arriving: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    outputs: Outputs,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append to ``stock_alert_log`` the order line that first pushes a product's monthly demand above its stock.

    The batches of ``arriving`` must be ordered by its ``arrived_at`` column. Only the earliest duplicate counts;
    ``dropDuplicates`` would keep an arbitrary row within a batch, so seen lines are tracked in a table instead.
    """
    demand_table = _demand_table(outputs, "alert_log_demand")
    alerts_table = outputs.table("stock_alert_log")
    seen_table = outputs.table("alert_log_lines")
    lookup_orders = _build_static_lookup(
        lines.completed_orders(orders).filter("order_date IS NOT NULL"), "order_id"
    )
    lookup_stock = _build_static_lookup(
        inventory.stock_levels(catalog).filter("stock IS NOT NULL"), "product_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_lines = batch_df.withColumn("is_new", lit(True))
        if seen_table.exists():
            seen_lines = near_keys_of(
                seen_table.read(), batch_df, "order_id"
            ).withColumn("is_new", lit(False))
            combined_lines = combined_lines.unionByName(
                seen_lines, allowMissingColumns=True
            )
        # Duplicates share an order_id, so the join's shuffle also co-locates them unless it is a hot key.
        order_months = lookup_orders(batch_df).select(
            "order_id", month_label("order_date").alias("order_month")
        )
        hot_keys = HotKeys(batch_df.sample(_HOT_KEY_SAMPLE, seed=0), "order_id")
        dated_lines = hot_keys.join(
            combined_lines.withColumn("row", xxhash64("*")),
            order_months,
            "order_id",
            "row",
        ).drop("row")
        deduped_lines = first_per_key(
            dated_lines,
            [*lines.LINE_DEDUP_COLUMNS, "order_month"],
            struct("is_new", arrival_order()),
        )
        new_lines = materialize(
            deduped_lines.filter("is_new").drop("is_new"), compact=True
        )
        batch_demand = new_lines.groupBy(*_PRODUCT_MONTH).agg(
            F.sum("quantity").alias("units")
        )
        increments = materialize(
            batch_demand.join(lookup_stock(batch_df), "product_id").select(
                *_PRODUCT_MONTH, "stock", "units"
            )
        )
        prior_demand = (
            demand_table.rows_for(increments)
            if demand_table.exists()
            else increments.limit(0)
        )
        new_shortfalls = (
            increments.join(
                prior_demand.selectExpr(*_PRODUCT_MONTH, "units AS so_far"),
                list(_PRODUCT_MONTH),
                "left",
            )
            .fillna(0, "so_far")
            .filter("so_far + units > stock AND so_far <= greatest(stock, 0)")
        )
        # Arrival order only matters for product-months whose demand first exceeds stock in this batch.
        arrivals = new_lines.select(
            *_PRODUCT_MONTH, "order_item_id", "arrived_at", "quantity"
        )
        candidates = materialize(
            arrivals.join(
                materialize(new_shortfalls.drop("units")), list(_PRODUCT_MONTH)
            ),
            compact=True,
        )
        running_demand = running_totals(
            candidates, [arrival_order()], {"added": col("quantity")}, by=_PRODUCT_MONTH
        )
        running_demand = running_demand.withColumn(
            "units_at_alert", expr("so_far + added")
        )
        alerts = running_demand.filter(
            "units_at_alert > stock AND units_at_alert - quantity <= greatest(stock, 0)"
        )
        alert_cols = [
            *_PRODUCT_MONTH,
            "stock",
            "order_item_id",
            "arrived_at AS raised_at",
            "units_at_alert",
        ]
        # Write order matters: each table is computed from the pre-batch state of the tables written after it.
        alerts_table.append(alerts.selectExpr(*alert_cols), batch_id)
        demand_table.merge(increments, batch_id)
        seen_table.append(
            new_lines.select(*lines.LINE_DEDUP_COLUMNS).sortWithinPartitions(
                "order_id"
            ),
            batch_id,
        )

    return for_each_batch(
        lines.purchases(arriving), process_batch, outputs, "stock_alert_log", trigger
    )
