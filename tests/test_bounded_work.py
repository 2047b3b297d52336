"""Tests that high-fan-out steps shuffle few rows and scale their task count with the workload."""

import pytest

from tests.helpers import assert_rows_equal, task_loads, write_input_tables
from tillworks import session
from tillworks.distributed import top_scores
from tillworks.distributed.key_ranges import near_keys_of
from tillworks.models import tastes
from tillworks.operators import identity, recommend, similarity
from tillworks.plans import streams
from tillworks.plans.views import Views
from tillworks.sources.tables import Outputs
from tillworks.streaming import sales

NUM_PRODUCTS = 200
NUM_PAIRS = NUM_PRODUCTS * (NUM_PRODUCTS - 1) // 2


@pytest.fixture
def matrix(spark):
    """Return a purchase matrix in which two customers each bought one unit of every product."""
    entries_df = spark.range(2 * NUM_PRODUCTS, numPartitions=2)
    return entries_df.selectExpr(
        "id % 2 AS customer_id", "id div 2 AS product_id", "1L AS units"
    )


def count_shuffled_rows(task_metrics):
    return sum(row_count for _, row_count in task_metrics)


def test_product_similarity_does_not_shuffle_every_pair(spark, matrix):
    with task_loads(spark) as task_metrics:
        assert_rows_equal(
            similarity.product_similarity(matrix).groupBy("similarity").count(),
            [(1.0, NUM_PAIRS)],
        )
    assert count_shuffled_rows(task_metrics) < NUM_PAIRS / 4


def test_preference_model_fit_does_not_shuffle_every_pair(spark, matrix):
    with task_loads(spark) as task_metrics:
        assert_rows_equal(
            tastes.fit(matrix).pairs.groupBy("similarity").count(),
            [(2 / NUM_PRODUCTS, NUM_PAIRS)],
        )
    assert count_shuffled_rows(task_metrics) < NUM_PAIRS / 4


def test_list_ranking_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    lists_df = spark.range(1000).selectExpr(
        "id % 100 AS via", "id AS item", "1D AS strength"
    )
    assert (
        top_scores._paginate_lists(lists_df, 4, 2)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 15
    )


def test_neighbour_recommendations_do_not_shuffle_every_score_contribution(spark):
    purchases_df = spark.range(1000).selectExpr(
        "id AS customer_id", "0L AS product_id", "2L AS units"
    )
    neighbours_df = spark.range(1, 21).selectExpr(
        "0L AS product_id", "id AS neighbour_id", "1 / id AS similarity"
    )
    with task_loads(spark) as task_metrics:
        recommendations_df = recommend.recommend_from_neighbours(
            purchases_df, neighbours_df
        )
        assert_rows_equal(
            recommendations_df,
            [(customer_id, [1, 2, 3], 2.0) for customer_id in range(1000)],
        )
    assert count_shuffled_rows(task_metrics) < 10_000


def test_customer_totals_do_not_use_state_store(spark, tmp_path):
    items = [(1, 1, 5, 1, 10, 0), (2, 1, 6, 2, 10, 0), (3, 1, 5, 1, 10, 0)]
    input_dir = write_input_tables(
        tmp_path / "in",
        shop_orders=[(1, 7, "2024-01-31", "completed", None)],
        order_items=items,
    )
    totals_df = streams.stream_rfm_metrics(spark, input_dir, tmp_path / "out")
    assert_rows_equal(totals_df.drop("last_order_date"), [(7, 1, 30.0)])
    assert not list((tmp_path / "out").glob("checkpoints/*/state"))


def test_evenly_spaced_keys_are_read_as_single_range(spark):
    filtered_df = near_keys_of(spark.range(10**6), spark.range(0, 10**5, 3), "id")
    assert filtered_df.count() == 10**5


def test_stock_alerts_sort_only_order_items_in_stockout_months(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_running_totals = sales.running_totals

    def running_totals_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(sales, "running_totals", running_totals_spy)
    input_dir = write_input_tables(
        tmp_path / "in",
        shop_orders=[(1, 7, "2024-01-31", "completed", None)],
        order_items=[(1, 1, 5, 3, 10, 0), (2, 1, 6, 3, 10, 0)],
        supplier_catalog=[
            {"sku": 5, "in_stock_units": 9},
            {"sku": 6, "in_stock_units": 2},
        ],
    )
    assert_rows_equal(
        streams.stream_stock_alert_log(spark, input_dir, tmp_path / "out"),
        [(6, "2024-01", 2, 2, None, 3)],
    )
    assert sum(row_counts) == 1


def test_shared_items_view_is_stored_as_zstd_parquet(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, order_items=[(1, 1, 5, 1, 10, 0)])
    files = Views(spark, input_dir).share("items").items.inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_session_conversion_does_not_use_state_store(spark, tmp_path):
    web_sessions = [
        (day, 7, f"2024-01-{day} 10:00:00", None, 1, 1) for day in (12, 13, 22)
    ]
    orders = [(day, 7, f"2024-01-{day}", "completed", None) for day in (20, 21)]
    input_dir = write_input_tables(
        tmp_path / "in", web_sessions=web_sessions, shop_orders=orders
    )
    result_df = streams.stream_session_conversion(spark, input_dir, tmp_path / "out")
    assert_rows_equal(
        result_df.selectExpr("day(session_day)", "sessions", "converted"),
        [(12, 1, 0), (13, 1, 1), (22, 1, 0)],
    )
    assert not list((tmp_path / "out").glob("checkpoints/*/state"))


def test_published_parquet_uses_zstd_compression(spark, matrix, tmp_path):
    files = Outputs(spark, tmp_path).publish("matrix", matrix).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


@pytest.mark.parametrize("buyers_per_part", [1, 1024])
def test_top_similar_products_does_not_shuffle_every_pair(
    spark, matrix, monkeypatch, buyers_per_part
):
    monkeypatch.setattr(similarity, "BUYERS_PER_PART", buyers_per_part)
    with task_loads(spark) as task_metrics:
        neighbours_df = similarity.top_similar_products(matrix, limit=1)
        assert_rows_equal(
            neighbours_df,
            [
                (product_id, 1, int(product_id == 0), 1.0, 2)
                for product_id in range(NUM_PRODUCTS)
            ],
        )
    assert count_shuffled_rows(task_metrics) < NUM_PAIRS / 4


def test_name_matching_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    # Synthetic names: 300 MD5 hashes, plus a near-duplicate of the first with one letter appended.
    name_expr = "concat(md5(string(id % 300)), IF(id = 300, 'x', '')) AS name"
    people_df = spark.range(301).selectExpr(
        name_expr, "string(NULL) AS email", "'Town' AS city"
    )
    with task_loads(spark) as task_metrics:
        assert_rows_equal(
            identity.similar_names(people_df).select("city", "distance"), [("town", 1)]
        )
    assert max(row_count for _, row_count in task_metrics) < 2000
