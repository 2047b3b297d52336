"""Scalability tests for query plans: skewed keys are split, scans are pruned, and quadratic work is avoided."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from tests.helpers import assert_rows_equal, rows, task_loads
from tillworks.distributed.key_ranges import near_keys_of
from tillworks.distributed.ranking import running_totals, top_n_per_group
from tillworks.distributed.tiles import co_occurrences
from tillworks.operators import lines, similarity
from tillworks.plans.registry import JOBS
from tillworks.plans.views import Views
from tillworks.session import RECOMMENDED_SETTINGS
from tillworks.sources.shop import Shop
from tillworks.sources.tables import Outputs
from tillworks.streaming.combine import pre_aggregate

NUM_ROWS = 60_000


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def execute_and_get_plan(df):
    df.toArrow()
    return get_physical_plan(df)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and AQE size thresholds scaled down to the test data."""
    session = spark.newSession()
    settings = {
        **{key: "false" for key in RECOMMENDED_SETTINGS if "forceOptimize" in key},
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_skewed_dataset(session, skewed_column):
    """Create a dataset in which a third of the rows share one value of the foreign key ``skewed_column``."""

    def create_table(**columns):
        return session.range(NUM_ROWS, numPartitions=8).selectExpr(
            *(f"{sql} AS {name}" for name, sql in columns.items())
        )

    def build_fk_expr(column):
        return f"IF({column == skewed_column} AND id % 3 = 0, 0, pmod(xxhash64('{column}', id), {NUM_ROWS}))"

    price_expr = "pmod(xxhash64(id), 100000) / 100"
    date_expr = "DATE '2024-01-01'"
    order_fk = build_fk_expr("order_id")
    customer_fk = build_fk_expr("customer_id")
    product_fk = build_fk_expr("product_id")
    frames = {
        "customers": create_table(customer_id="id", country="id % 9"),
        "products": create_table(product_id="id", category="id % 5", cost=price_expr),
        "shop_orders": create_table(
            order_id="id",
            customer_id=customer_fk,
            order_date=date_expr,
            status="'completed'",
        ),
        "order_items": create_table(
            order_item_id="id",
            order_id=order_fk,
            product_id=product_fk,
            quantity=1,
            unit_price=price_expr,
            discount=0,
        ),
        "web_sessions": create_table(
            session_id="id",
            customer_id=customer_fk,
            session_date=date_expr,
            device="id % 3",
        ),
        "supplier_catalog": create_table(sku=product_fk, list_price_usd=price_expr),
    }
    return Shop.from_frames(frames)


def completed(shop):
    return lines.completed_lines(lines.clean_order_items(shop.order_items), shop.orders)


@pytest.fixture(scope="module")
def copies(cluster, tmp_path_factory):
    """Write a dataset in which a third of the order lines are duplicates of one line whose order has an update."""
    data_dir = tmp_path_factory.mktemp("copies")
    shop = create_skewed_dataset(cluster, "customer_id")
    duplicate_exprs = {
        name: expr(f"IF(order_item_id % 3 = 0, 1, {name})")
        for name in lines.LINE_DEDUP_COLUMNS
    }
    cdc_columns = {
        "update_id": lit(1),
        "changed_at": col("order_date"),
        "is_deleted": lit(False),
    }
    orders = shop.orders.withColumn("payment_method", lit("card"))
    tables = {
        "customers": shop.customers,
        "products": shop.products,
        "shop_orders": orders,
        "order_items": shop.order_items.withColumns(duplicate_exprs),
        "order_updates": orders.filter("order_id = 1").withColumns(cdc_columns),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job", ["refresh_category_month_revenue", "validate_order_items"]
)
def test_duplicate_order_lines_do_not_cause_task_skew(cluster, copies, job):
    """A balanced join gives each task ``NUM_ROWS / 12`` rows in total; the duplicates alone would be ``NUM_ROWS / 3``."""
    with task_loads(cluster) as task_metrics:
        JOBS[job](cluster, copies).toArrow()
    assert NUM_ROWS / 100 < max(shuffled for _, shuffled in task_metrics) < NUM_ROWS / 8


def test_line_deduplication_and_order_join_share_one_shuffle(cluster):
    with task_loads(cluster) as task_metrics:
        assert (
            len(
                Views(
                    cluster, create_skewed_dataset(cluster, "customer_id")
                ).lines.toArrow()
            )
            == NUM_ROWS
        )
    assert sum(shuffled for _, shuffled in task_metrics) < 2.1 * NUM_ROWS


def test_partition_count_scales_with_order_line_count(cluster, monkeypatch):
    monkeypatch.setattr(
        "tillworks.distributed.joins._GATHERED_PER_TASK", NUM_ROWS // 60
    )
    with task_loads(cluster) as task_metrics:
        Views(cluster, create_skewed_dataset(cluster, "customer_id")).lines.toArrow()
    assert max(shuffled for _, shuffled in task_metrics) < NUM_ROWS / 20


def test_completed_lines_of_hot_order_do_not_cause_task_skew(cluster, copies):
    with task_loads(cluster) as task_metrics:
        Views(cluster, copies).lines.toArrow()
    assert NUM_ROWS / 100 < max(shuffled for _, shuffled in task_metrics) < NUM_ROWS / 8


def test_small_batch_lookup_prunes_table_scan(cluster, tmp_path):
    table = Outputs(cluster, tmp_path).keyed_table(
        "ledger", ["key"], DataFrame.distinct, ordered=True
    )
    table.replace(
        cluster.range(10 * NUM_ROWS).selectExpr(
            "nullif(xxhash64(id), xxhash64(0L)) AS key"
        )
    )
    batch = cluster.range(3).selectExpr("nullif(xxhash64(id), xxhash64(0L)) AS key")
    with task_loads(cluster) as task_metrics:
        assert rows(table.rows_for(batch)) == rows(batch)
    assert 0 < sum(scanned for scanned, _ in task_metrics) < 2 * NUM_ROWS


def test_key_range_filter_retains_all_batch_keys(spark):
    target = spark.range(-NUM_ROWS, NUM_ROWS)
    batch = spark.range(-300, 300).selectExpr("id * abs(id) div 2 AS id")
    assert batch.subtract(near_keys_of(target, batch, "id")).isEmpty()
    assert near_keys_of(target, batch.limit(0), "id").isEmpty()


def test_co_occurrences_of_large_group_are_evenly_partitioned(cluster):
    pairs = co_occurrences(
        cluster.range(1500).selectExpr("id div 1500 AS g", "id AS m"),
        "g",
        "m",
        tile_side=64,
    )
    partition_counts = [
        count for _, count in rows(pairs.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 1500 * 1499 // 2 and max(
        partition_counts
    ) < 0.1 * sum(partition_counts)


def test_running_totals_do_not_sort_entire_group_in_one_task(cluster):
    ranked = running_totals(
        cluster.range(NUM_ROWS).selectExpr("id % 3 = 0 AS g", "id"),
        ["id"],
        {"n": lit(1)},
        ["g"],
    )
    partition_counts = rows(
        ranked.groupBy(spark_partition_id()).agg(count_if(col("n") > 0))
    )
    assert max(count for _, count in partition_counts) < NUM_ROWS / 4


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    assert ", Partial" in get_physical_plan(
        top_n_per_group(
            spark.range(99).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 20
        )
    )


def test_streaming_pre_aggregation_combines_duplicates_without_shuffle(spark):
    duplicates = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS key", "1L AS n"
    )
    aggregated = pre_aggregate(duplicates, ["key"], {"n": "sum"})
    assert aggregated.count() < NUM_ROWS / 1000 and "Exchange" not in get_physical_plan(
        aggregated
    )
    assert_rows_equal(
        aggregated.groupBy("key").sum("n"), [(None, NUM_ROWS // 2), (1, NUM_ROWS // 2)]
    )


def test_bulk_buyer_does_not_cause_pair_explosion(spark):
    """These 100,000 products form five billion pairs, so the test finishes only if the pairs are never materialized."""
    matrix = spark.range(100_000).selectExpr(
        "1L AS customer_id", "id AS product_id", "1L AS units"
    )
    neighbours = similarity.top_similar_products(matrix, limit=1)
    assert_rows_equal(
        neighbours.groupBy("neighbour_id", "similarity").count(),
        [(0, 1.0, 99_999), (1, 1.0, 1)],
    )


def test_product_families_with_bulk_buyer_do_not_materialize_edges(spark):
    """Half of the products also have a unique buyer, so they share edges only with the other half."""
    bulk_purchases = spark.range(100_000).selectExpr(
        "-1L AS customer_id", "id AS product_id", "3L AS units"
    )
    families = similarity.product_families(
        bulk_purchases.union(spark.range(50_000).selectExpr("id", "id", "4L"))
    )
    counts = families.groupBy("family_id", "family_size", "links").count()
    assert_rows_equal(
        counts, [(0, 100_000, 50_000, 50_000), (0, 100_000, 99_999, 50_000)]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(JOBS["monthly_demand"](spark, small_data))
    assert "EqualTo(status,completed)" in plan and "GreaterThan(quantity,0)" in plan
    assert not re.search(
        "ReadSchema: .*(order_item_id|payment_method|customer_id)", plan
    )
