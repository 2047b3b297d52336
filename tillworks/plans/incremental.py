"""Idempotent jobs that apply incremental changes to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array

from tillworks.distributed.concurrency import run_concurrently
from tillworks.distributed.joins import HotKeys, join_aggregate
from tillworks.functions.dates import month_label
from tillworks.operators import changes, lines, timeseries
from tillworks.plans import batch
from tillworks.plans.views import Source, Views
from tillworks.sources import deliveries
from tillworks.sources.schemas import BATCH_INPUTS, get_column_mapping
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.shop import Shop
from tillworks.sources.tables import Outputs, Table
from tillworks.streaming import upserts
from tillworks.streaming.sources import replay

# Maps each mutable input to its downstream published outputs.
_DEPENDENTS = {
    "orders": ("category_month_revenue", *batch.ANALYSIS_OUTPUTS),
    "catalog": ("clean_products", "stockout_risk", "top_stockout_risk"),
    "legacy": ("clean_legacy_customers",),
}


def _filter_new_keys(table: Table, rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.join(table.read().select(key).distinct(), key, "left_anti")
        if table.exists()
        else rows
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the orders table in micro-batches, handling late and duplicate updates."""
    outputs = Outputs(spark, output_dir)
    updates = replay(data_dir, "order_updates", outputs)
    upserts.merge_order_updates(
        Views(spark, data_dir).orders, updates, outputs
    ).awaitTermination()
    return changes.drop_deleted_orders(upserts.orders_table(outputs).fold().read())


def order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 order history with validity intervals for point-in-time reporting."""
    outputs = Outputs(spark, output_dir)
    updates = replay(data_dir, "order_updates", outputs)
    upserts.maintain_order_history(
        Views(spark, data_dir).orders, updates, outputs
    ).awaitTermination()
    return (
        upserts.history_table(outputs)
        .fold()
        .read()
        .filter("version_no IS NOT NULL")
        .drop("revision")
    )


def upsert_supplier_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the supplier CSV feed into the catalog table in micro-batches, keeping the latest record per SKU."""
    outputs = Outputs(spark, output_dir)
    files = replay(data_dir, "feed_files", outputs)
    upserts.merge_catalog_deliveries(
        Views(spark, data_dir).catalog, files, outputs
    ).awaitTermination()
    return upserts.catalog_table(outputs).fold().read().drop("exported_at")


def upsert_legacy_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the legacy CSV feed and upsert it by email into the cleaned table in micro-batches."""
    outputs = Outputs(spark, output_dir)
    files = replay(data_dir, "feed_files", outputs)
    upserts.merge_legacy_deliveries(
        Views(spark, data_dir).legacy, files, outputs
    ).awaitTermination()
    return upserts.legacy_table(outputs).fold().read()


def refresh_revenue_months(
    revenue_table: Table, applied_log: Table, shop: Shop
) -> list[str]:
    """Overwrite revenue partitions for the current and former months of newly updated orders, and return those months.

    Only order lines in the affected months are deduplicated and aggregated; other partitions keep their files.
    ``applied_log`` tracks processed updates. It is written last, so a retry after a failure recomputes the same months.
    """
    month = month_label("order_date")
    updates = shop.order_updates
    pending = materialize(
        _filter_new_keys(applied_log, updates, "update_id")
        .select("update_id", "order_id")
        .distinct()
    )
    base = changes.as_order_versions(shop.orders)
    versions = join_aggregate(
        base.unionByName(updates),
        pending.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    months = (
        lines.completed_orders(versions)
        .select(sort_array(collect_set(month)))
        .first()[0]
    )
    if months:
        latest = changes.latest_order_versions(
            base.filter(month.isin(months)).unionByName(updates)
        )
        orders = materialize(
            lines.completed_orders(changes.drop_deleted_orders(latest)).filter(
                month.isin(months)
            )
        )
        dates = orders.select("order_id", "order_date", month.alias("order_month"))
        dated_items = HotKeys(shop.order_items, "order_id").join(
            shop.order_items, dates, "order_id", "order_item_id"
        )
        items = lines.line_net_revenue(dated_items.drop("order_item_id").distinct())
        monthly_revenue = timeseries.revenue_by_category_month(items, shop.products)
        revenue_table.replace_partitions(monthly_revenue, "order_month", months)
    applied_log.append(pending.select("update_id"))
    return months


@scratch_scope()
def refresh_category_month_revenue(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh revenue by category and month from order updates, and report restatements.

    The table is initialized from the orders before any updates, and that version is kept as the comparison baseline.
    """
    shop = Views(spark, source)
    outputs = Outputs(spark, output_dir)
    baseline = outputs.table("revenue_as_first_reported").start_from(shop.cells).read()
    revenue_table = outputs.table("revenue_by_month").start_from(
        baseline, partition_by="order_month"
    )
    refresh_revenue_months(
        revenue_table, outputs.table("revenue_applied_changes"), shop
    )
    return changes.compare_revenue(baseline, revenue_table.read())


def _merge_inputs(
    shop: Shop, updates: DataFrame, files: DataFrame, store: Outputs
) -> Shop:
    """Idempotently merge order updates and feed files into the stored inputs, and return a shop backed by them."""
    orders = upserts.orders_table(store)
    catalog = upserts.catalog_table(store)
    legacy = store.table("legacy_feed")

    def append_new_files(table: Table, rows: DataFrame) -> None:
        table.append(_filter_new_keys(table, rows, "file_id"))

    def merge_catalog() -> None:
        initial, (records, rejects) = upserts.as_catalog_records(
            shop.catalog
        ), deliveries.parse_catalog_feed(files)
        catalog.start_from(
            catalog.combine(upserts.select_records_with_sku(initial))
        ).merge(upserts.select_records_with_sku(records))
        quarantine = store.table("catalog_quarantine").start_from(
            upserts.reject_records_without_sku(initial)
        )
        append_new_files(
            quarantine, rejects.unionByName(upserts.reject_records_without_sku(records))
        )

    def merge_legacy() -> None:
        records, rejects = deliveries.parse_legacy_feed(files)
        append_new_files(legacy, records)
        append_new_files(store.table("legacy_quarantine"), rejects)

    def merge_orders() -> None:
        orders.start_from(changes.as_order_versions(shop.orders)).merge(updates)

    def read_as_input(table: Table, feed: str) -> DataFrame:
        return table.read().select(
            [
                col(normalized).alias(raw)
                for raw, normalized in get_column_mapping(feed).items()
            ]
        )

    run_concurrently(store.spark, merge_catalog, merge_legacy, merge_orders)
    return shop.replacing(
        shop_orders=changes.drop_deleted_orders(orders.read()),
        supplier_catalog=read_as_input(catalog, "supplier_catalog"),
        legacy_customers=shop.legacy_customers.unionByName(
            read_as_input(legacy, "legacy_customers")
        ),
    )


def _publish(
    shop: Views, previous_phases: batch.Phases, names: set[str]
) -> batch.Phases:
    phases = previous_phases.after_changes(shop, only=names)
    phases.clean()
    if names & batch.ANALYSIS_OUTPUTS.keys():
        phases.analyze()
    return phases


@scratch_scope()
def update_published_analytics(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published cleaning and analysis outputs from order updates and feed files.

    Missing outputs are first built from the raw inputs. Then only outputs downstream of a changed input are rewritten.
    Returns baseline and current control totals for each output. Updates and files are marked as processed last, so a
    retry after a failure reprocesses them.
    """
    shop = Views(spark, source).require([*BATCH_INPUTS, "order_updates", "feed_files"])
    outputs = Outputs(spark, output_dir)
    controls = {**batch.CLEANING_OUTPUTS, **batch.ANALYSIS_OUTPUTS}
    store = Outputs(spark, f"{outputs.path}/updated_inputs")
    baseline, processed_updates, processed_files = map(
        store.table, ("first_figures", "done_updates", "done_files")
    )
    phases = batch.Phases(shop, outputs)
    if not baseline.exists():
        phases = _publish(
            shop,
            phases,
            {name for name in controls if not outputs.table(name).exists()},
        )
        baseline.replace(
            batch.compute_control_totals(outputs, controls).toDF(
                "output", "previous_rows", "previous_total"
            )
        )

    updates = materialize(
        _filter_new_keys(processed_updates, shop.order_updates, "update_id")
    )
    files = materialize(_filter_new_keys(processed_files, shop.feed_files, "file_id"))
    feeds = (
        files.select("feed")
        .union(updates.select(lit("orders")))
        .filter(col("feed").isin(*_DEPENDENTS))
    )
    # The first merge deduplicates the catalog by SKU, so it counts as changed even without a feed file.
    changed = {feed for (feed,) in feeds.distinct().collect()} | (
        set() if processed_files.exists() else {"catalog"}
    )
    if changed:
        updated_shop = Views(spark, _merge_inputs(shop, updates, files, store))
        _publish(
            updated_shop,
            phases,
            {name for feed in changed for name in _DEPENDENTS[feed]},
        )
        processed_updates.append(updates.select("update_id"))
        processed_files.append(files.select("file_id"))
    return baseline.read().join(
        batch.compute_control_totals(outputs, controls), "output"
    )
