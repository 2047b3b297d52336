"""Change data capture (CDC) conflict resolution for orders and the supplier catalog.

Each rule selects a row using a total ordering of the row values, so results are unaffected by late arrivals, duplicates
or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, expr, lit, max_by, struct, when

from tillworks.distributed.ranking import first_per_key, running_totals
from tillworks.functions.money import as_doubles, total
from tillworks.functions.ordering import nulls_last
from tillworks.sources.scratch import materialize

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "payment_method")
CATALOG_TIEBREAK_COLUMNS = (
    "stock_units",
    "catalog_cost",
    "catalog_price",
    "catalog_name",
    "catalog_category",
)


def as_order_versions(orders: DataFrame) -> DataFrame:
    """Convert stored orders to the change log schema, as baseline versions that any change overrides."""
    return orders.selectExpr(
        *ORDER_COLUMNS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS update_id",
        "false AS is_deleted"
    )


def latest_order_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order. Tombstones are kept so older changes cannot restore deleted orders."""
    version = struct(*ORDER_COLUMNS[1:], "changed_at", "update_id", "is_deleted")
    latest = versions.groupBy("order_id").agg(
        max_by(version, struct("changed_at", "update_id")).alias("version")
    )
    return latest.select("order_id", "version.*")


def drop_deleted_orders(latest: DataFrame) -> DataFrame:
    return latest.filter("NOT is_deleted").select(*ORDER_COLUMNS, "changed_at")


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    return drop_deleted_orders(
        latest_order_versions(as_order_versions(orders).unionByName(updates))
    )


def one_per_moment(versions: DataFrame) -> DataFrame:
    """Deduplicate changes by order and timestamp, keeping the highest ``update_id``."""
    return first_per_key(
        versions, ["order_id", "changed_at"], nulls_last(bitwise_not("update_id"))
    )


def order_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order from the output of ``one_per_moment``, ignoring no-op changes.

    Adjacent changes are self-joined on sequence number. A window would put all of a hot order's changes in one task.
    """
    state = when(~col("is_deleted"), struct(*ORDER_COLUMNS[1:])).alias("state")

    def add_sequence_numbers(df: DataFrame) -> DataFrame:
        increments = {
            "step": lit(1),
            "version_no": col("state").isNotNull().cast("int"),
        }
        return materialize(
            running_totals(df, ["changed_at"], increments, by=["order_id"])
        )

    changes = add_sequence_numbers(versions.select("order_id", "changed_at", state))
    previous_states = changes.selectExpr(
        "order_id", "step + 1 AS step", "state AS before"
    )
    effective_changes = changes.join(
        previous_states, ["order_id", "step"], "left"
    ).filter("NOT state <=> before")
    transitions = add_sequence_numbers(
        effective_changes.select("order_id", "changed_at", "state")
    )
    end_times = transitions.selectExpr(
        "order_id", "step - 1 AS step", "changed_at AS valid_to"
    )
    intervals = transitions.filter("state IS NOT NULL").join(
        end_times, ["order_id", "step"], "left"
    )
    return intervals.selectExpr(
        "order_id", "int(version_no)", "state.*", "changed_at AS valid_from", "valid_to"
    )


def latest_catalog_records(records: DataFrame) -> DataFrame:
    """Return the latest record per SKU by export time, then highest file id. Null export times rank last."""
    exported_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', exported_at)"
    )
    sort_key = nulls_last(
        -exported_micros, bitwise_not("file_id"), *CATALOG_TIEBREAK_COLUMNS
    )
    return first_per_key(records, ["product_id"], sort_key)


def compare_revenue(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare previous and current revenue by category and month, treating a row missing from either side as 0."""
    combined = previous.withColumnRenamed(
        "net_revenue", "previous_revenue"
    ).unionByName(current, allowMissingColumns=True)
    return (
        combined.groupBy("category", "order_month")
        .agg(
            total("previous_revenue").alias("previous_revenue"),
            total("net_revenue").alias("net_revenue"),
        )
        .withColumn("restated", col("previous_revenue") != col("net_revenue"))
        .transform(as_doubles, "previous_revenue", "net_revenue")
    )
