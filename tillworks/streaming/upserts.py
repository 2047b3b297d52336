"""Streaming jobs that merge change logs and CSV deliveries into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.distributed.concurrency import run_concurrently
from tillworks.distributed.joins import join_aggregate, join_group_stats
from tillworks.functions.dates import month_label
from tillworks.functions.numeric import safe_divide
from tillworks.operators import changes, cleaning, legacy
from tillworks.sources import deliveries
from tillworks.sources.schemas import CATALOG_HEADERS
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import KeyedTable, Outputs
from tillworks.streaming.runner import Trigger, for_each_batch


def orders_table(
    outputs: Outputs, name: str = "orders", ordered: bool = False
) -> KeyedTable:
    """Return the table holding the latest version of each order, including deleted orders."""
    return outputs.keyed_table(
        name, ["order_id"], changes.latest_order_versions, ordered
    )


def merge_order_updates(
    orders: DataFrame, updates: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert a stream of changes into the orders table, which is initialized from ``orders``."""
    table = orders_table(outputs).start_from(changes.as_order_versions(orders))
    return for_each_batch(
        updates, table.merge, outputs, "orders", trigger, store_first=False
    )


def history_table(outputs: Outputs) -> KeyedTable:
    """Return the table holding each order's version history as of its latest ``revision``.

    ``revision`` is the ID of the last batch that touched the order. An order with change records but no versions has a
    single placeholder row with a null ``version_no``.
    """

    def keep_latest_revision(df: DataFrame) -> DataFrame:
        latest_revisions = df.groupBy("order_id").agg(
            F.max("revision").alias("revision")
        )
        return join_aggregate(
            df, latest_revisions, ["order_id", "revision"], "left_semi"
        ).select(df.columns)

    return outputs.keyed_table("order_history", ["order_id"], keep_latest_revision)


def maintain_order_history(
    orders: DataFrame, updates: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the version history of each order.

    All changes are logged, since a late-arriving change can make a previous no-op take effect.
    """
    initial_versions = changes.as_order_versions(orders)
    history = history_table(outputs)
    change_log = outputs.keyed_table(
        "order_changes", ["order_id"], changes.one_per_moment, ordered=True
    )
    metadata_exprs = [
        "changed_at AS valid_from",
        "changed_at AS valid_to",
        "-1L AS revision",
    ]
    seed = initial_versions.selectExpr(
        "order_id", "1 AS version_no", *changes.ORDER_COLUMNS[1:], *metadata_exprs
    )
    run_concurrently(
        outputs.spark,
        lambda: change_log.start_from(initial_versions),
        lambda: history.start_from(seed),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.merge(batch_df, batch_id)
        versions = changes.order_history(materialize(change_log.rows_for(batch_df)))
        unversioned_ids = batch_df.select("order_id").subtract(
            versions.filter("version_no = 1").select("order_id")
        )
        revised = versions.unionByName(unversioned_ids, allowMissingColumns=True)
        history.merge(
            materialize(revised.withColumn("revision", lit(batch_id).cast("bigint"))),
            batch_id,
        )

    return for_each_batch(
        updates, process_batch, outputs, "order_history", trigger, store_first=False
    )


def _status_counts(versions: DataFrame, sign: int = 1) -> DataFrame:
    eligible = changes.drop_deleted_orders(versions).filter("status IS NOT NULL")
    return eligible.select(
        month_label("order_date").alias("order_month"),
        "status",
        lit(sign).alias("num_orders"),
    )


def _status_table(outputs: Outputs) -> KeyedTable:
    keys = ["order_month", "status"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.sum("num_orders").alias("num_orders"))
            .filter("num_orders <> 0")
        )

    return outputs.keyed_table("status_mix", keys, sum_counts)


def maintain_status_mix(
    orders: DataFrame, updates: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain order counts per month and status by retracting each changed order's old count and adding the new."""
    counts = _status_table(outputs)
    order_state = orders_table(outputs, "status_mix_orders", ordered=True)
    initial_versions = changes.as_order_versions(orders)
    run_concurrently(
        outputs.spark,
        lambda: counts.start_from(counts.combine(_status_counts(initial_versions))),
        lambda: order_state.start_from(initial_versions),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before = materialize(order_state.rows_for(batch_df))
        after = order_state.combine(before.unionByName(batch_df))
        # Merge the counts first, because the deltas are computed from the order state before this batch.
        counts.merge(
            _status_counts(after).union(_status_counts(before, sign=-1)), batch_id
        )
        order_state.merge(batch_df, batch_id)

    return for_each_batch(
        updates, process_batch, outputs, "status_mix", trigger, store_first=False
    )


def read_status_mix(outputs: Outputs) -> DataFrame:
    counts = _status_table(outputs).read()
    monthly_totals = counts.groupBy("order_month").agg(
        F.sum("num_orders").alias("month_orders")
    )
    share = safe_divide(100 * col("num_orders"), "month_orders").alias("pct")
    return join_group_stats(counts, monthly_totals, ["order_month"]).select(
        *counts.columns, share
    )


def catalog_table(outputs: Outputs) -> KeyedTable:
    return outputs.keyed_table(
        "catalog", ["product_id"], changes.latest_catalog_records
    )


def select_records_with_sku(records: DataFrame) -> DataFrame:
    return records.filter("product_id IS NOT NULL").select(
        *CATALOG_HEADERS.values(), "file_id", "exported_at"
    )


def reject_records_without_sku(records: DataFrame) -> DataFrame:
    """Return catalog records that have no SKU, formatted as quarantine rows."""
    return records.filter("product_id IS NULL").selectExpr(
        "file_id",
        "int(NULL) AS record_no",
        "'no SKU' AS reason",
        "to_json(struct(*)) AS text",
    )


def as_catalog_records(catalog: DataFrame) -> DataFrame:
    """Convert the stored catalog to records with null delivery metadata, so any delivery overrides them."""
    null_metadata_exprs = [
        "bigint(NULL) AS file_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
    ]
    return cleaning.standardize_catalog(catalog).selectExpr("*", *null_metadata_exprs)


def merge_catalog_deliveries(
    catalog: DataFrame, feed_files: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert a stream of supplier CSV files into the catalog table and quarantine invalid records."""
    table = catalog_table(outputs)
    quarantine = outputs.table("catalog_quarantine")
    seed = as_catalog_records(catalog)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records, rejects = deliveries.parse_catalog_feed(files)
        run_concurrently(
            outputs.spark,
            lambda: table.merge(select_records_with_sku(records), batch_id),
            lambda: quarantine.append(
                rejects.unionByName(reject_records_without_sku(records)), batch_id
            ),
        )

    run_concurrently(
        outputs.spark,
        lambda: table.start_from(table.combine(select_records_with_sku(seed))),
        lambda: quarantine.start_from(reject_records_without_sku(seed)),
    )
    return for_each_batch(
        feed_files, process_batch, outputs, "catalog", trigger, store_first=False
    )


def legacy_table(outputs: Outputs) -> KeyedTable:
    return outputs.keyed_table(
        "legacy_by_email", ["email_clean"], legacy.latest_per_email
    )


def merge_legacy_deliveries(
    export: DataFrame, feed_files: DataFrame, outputs: Outputs, trigger: Trigger = None
) -> StreamingQuery:
    """Clean a stream of legacy CSV files and upsert by email; rows without an email go to a manual review table."""
    table = legacy_table(outputs)
    quarantine = outputs.table("legacy_quarantine")
    review_table = outputs.table("legacy_without_email")
    has_email = col("email_clean").isNotNull()

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records, rejects = deliveries.parse_legacy_feed(files)
        cleaned = legacy.clean_rows(records.select(*legacy.RAW_COLUMNS))
        run_concurrently(
            outputs.spark,
            lambda: table.merge(cleaned.filter(has_email), batch_id),
            lambda: review_table.append(cleaned.filter(~has_email), batch_id),
            lambda: quarantine.append(rejects, batch_id),
        )

    seed = legacy.clean_rows(export)
    run_concurrently(
        outputs.spark,
        lambda: table.start_from(table.combine(seed.filter(has_email))),
        lambda: review_table.start_from(seed.filter(~has_email)),
    )
    return for_each_batch(
        feed_files,
        process_batch,
        outputs,
        "legacy_by_email",
        trigger,
        store_first=False,
    )
