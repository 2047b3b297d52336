"""Streaming job results are independent of arrival order, batch boundaries, failures and restarts."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    append_stream_file,
    read_input_rows,
    rows,
    get_reference_sql,
    write_input_tables,
)
from tests.odd_shop import generate_edge_case_tables
from tillworks.plans import incremental, streams
from tillworks.plans.registry import JOBS
from tillworks.sources.tables import KeyedTable, Outputs, Table
from tillworks.streaming import sales
from tillworks.streaming.runner import start
from tillworks.streaming.sources import replay

STREAMED_TABLES = {
    "stream_category_month_revenue": ["order_items"],
    "stream_stock_alerts": ["order_items"],
    "stream_rfm_metrics": ["order_items", "shop_orders"],
    "stream_weekly_active_customers": ["web_sessions"],
    "stream_session_conversion": ["web_sessions", "shop_orders"],
    "stream_order_status_mix": ["order_updates"],
    "upsert_orders": ["order_updates"],
    "order_history": ["order_updates"],
}


def append_stream_files(input_dir, **tables):
    for name, records in tables.items():
        append_stream_file(input_dir / f"{name}.parquet", name, records)
    return str(input_dir)


def inject_commit_failure(monkeypatch, after_commit):
    """Make batch 1 fail once, just before or just after its first table commit."""
    original_commit = Table._commit
    failed_batches = []

    def failing_commit(table, df, change, batch_id, *entries, **counts):
        should_fail = batch_id == 1 and not failed_batches
        if after_commit or not should_fail:
            original_commit(table, df, change, batch_id, *entries, **counts)
        if should_fail:
            failed_batches.append(batch_id)
            raise OSError("stopped for the test")

    monkeypatch.setattr(Table, "_commit", failing_commit)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restart_processes_late_rows_and_replayed_batch_exactly_once(
    spark, odd_data, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    # The newest rows arrive first. In two-stream jobs, one stream runs far ahead of the other.
    splits = {
        name: len(tables[name]) * (1 + 3 * i) // 5
        for i, name in enumerate(STREAMED_TABLES[job])
    }
    input_dir = append_stream_files(
        tmp_path / "in",
        **{name: table[splits.get(name, 0) :] for name, table in tables.items()},
    )
    JOBS[job](spark, input_dir, tmp_path / "out")

    append_stream_files(
        tmp_path / "in",
        **{name: tables[name][:split] for name, split in splits.items()},
    )
    inject_commit_failure(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[job](spark, input_dir, tmp_path / "out")
    assert_matches_sql(
        JOBS[job](spark, input_dir, tmp_path / "out"), odd_data, get_reference_sql(job)
    )


@pytest.mark.parametrize(
    "job", ["stream_order_status_mix", "stream_stock_alerts", "stream_stock_alert_log"]
)
def test_failure_before_commit_loses_no_data_with_deferred_merges(
    spark, odd_data, tmp_path, monkeypatch, job
):
    def create_deferred_table(outputs, name, keys, combine, ordered=False):
        return KeyedTable(
            spark,
            f"{outputs.path}/{name}",
            keys,
            combine,
            rewrite_below_bytes=0,
            ordered=ordered,
        )

    monkeypatch.setattr(Outputs, "keyed_table", create_deferred_table)
    inject_commit_failure(monkeypatch, after_commit=False)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[job](spark, odd_data, tmp_path)
    assert_matches_sql(
        JOBS[job](spark, odd_data, tmp_path), odd_data, get_reference_sql(job)
    )


def test_single_file_is_replayed_in_multiple_batches(spark, small_data, tmp_path):
    outputs = Outputs(spark, tmp_path)
    query = sales.append_clean_order_items(
        replay(small_data, "order_items", outputs), outputs
    )
    query.awaitTermination()
    batch_sizes = [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == len(
        read_input_rows(small_data, "order_items")
    )


def test_max_bytes_limits_batch_size(spark, tmp_path):
    for file_index in range(6):
        input_dir = append_stream_files(
            tmp_path / "in",
            order_items=generate_edge_case_tables()["order_items"][file_index::6],
        )
    outputs = Outputs(spark, tmp_path / "out")
    query = start(
        replay(input_dir, "order_items", outputs, max_bytes=1).writeStream.format(
            "noop"
        ),
        outputs,
        "counted",
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 6


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("upsert_orders", "order_updates"),
        ("upsert_supplier_catalog", "feed_files"),
        ("upsert_legacy_customers", "feed_files"),
        ("stream_weekly_active_customers", "web_sessions"),
    ],
)
def test_overlapping_loads_with_failure_match_single_load(
    spark, small_data, tmp_path, monkeypatch, job, table
):
    source = pq.read_table(f"{small_data}/{table}.parquet")
    for name, subset in {
        "first": source[len(source) // 3 :],
        "second": source[: 2 * len(source) // 3],
    }.items():
        shutil.copytree(small_data, tmp_path / name, copy_function=shutil.copyfile)
        pq.write_table(subset, tmp_path / name / f"{table}.parquet")
    inject_commit_failure(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[job](spark, str(tmp_path / "first"), tmp_path / "out")
    incremental_df = JOBS[job](spark, str(tmp_path / "second"), tmp_path / "out")
    assert_rows_equal(
        incremental_df, rows(JOBS[job](spark, small_data, tmp_path / "at_once"))
    )
    for quarantine_dir in (tmp_path / "at_once").glob("*_quarantine"):
        assert rows(
            spark.read.parquet(f"{tmp_path}/out/{quarantine_dir.name}")
        ) == rows(spark.read.parquet(str(quarantine_dir)))


def test_late_update_can_make_noop_update_effective_or_delete_order(spark, tmp_path):
    def make_update(update_id, order_id, day, status):
        return (
            update_id,
            order_id,
            f"2025-01-0{day} 00:00:00",
            status is None,
            7,
            None,
            status,
            None,
        )

    orders = [(1, 7, None, "new", None)]
    updates = [
        make_update(1, 1, 5, "new"),
        make_update(2, 2, 1, "new"),
        make_update(3, 1, 2, "held"),
        make_update(4, 2, 1, None),
    ]
    initial_dir = write_input_tables(
        tmp_path / "a", shop_orders=orders, order_updates=updates[:2]
    )
    history = incremental.order_history(spark, initial_dir, tmp_path / "out")
    assert_rows_equal(history.select("order_id", "valid_to"), [(1, None), (2, None)])

    late_dir = append_stream_files(
        tmp_path / "b", shop_orders=orders, order_updates=updates[2:]
    )
    history = incremental.order_history(spark, late_dir, tmp_path / "out")
    versions = history.selectExpr(
        "order_id", "version_no", "status", "day(valid_from)", "day(valid_to)"
    )
    assert_rows_equal(
        versions, [(1, 1, "new", None, 2), (1, 2, "held", 2, 5), (1, 3, "new", 5, None)]
    )


def test_order_items_are_deduplicated_across_restarts(spark, odd_data, tmp_path):
    order_items = generate_edge_case_tables()["order_items"]
    for records in (order_items[600:], order_items[:600], []):
        result = streams.stream_clean_order_items(
            spark,
            append_stream_files(tmp_path / "in", order_items=records),
            tmp_path / "out",
        )
    expected_sql = f"SELECT * EXCLUDE (order_item_id) FROM ({get_reference_sql('clean_order_items')})"
    assert_matches_sql(result.drop("order_item_id"), odd_data, expected_sql)
    assert {row[:6] for row in rows(result)} <= {
        tuple(row.values()) for row in read_input_rows(odd_data, "order_items")
    }


def test_alert_is_logged_once_in_first_batch_exceeding_stock(spark, tmp_path):
    orders = [(1, 1, "2024-01-31", "completed", None)]
    catalog = [
        {"sku": sku, "in_stock_units": stock}
        for sku, stock in [(1, 5), (2, -1), (3, None)]
    ]
    input_dir = append_stream_files(
        tmp_path / "in", shop_orders=orders, supplier_catalog=catalog
    )
    batches = [[(1, 5), (2, 1), (3, 99)], [(1, 5), (1, -4), (2, 2)], [(1, 1)], [(1, 7)]]
    for batch_id, items in enumerate(batches):
        append_stream_files(
            tmp_path / "in",
            order_items=[
                (10 * batch_id + i, 1, *item, 1, 0) for i, item in enumerate(items)
            ],
        )
        result = streams.stream_stock_alerts(spark, input_dir, tmp_path / "out")
    assert_rows_equal(
        Outputs(spark, tmp_path / "out").read("stock_alerts"),
        [(2, "2024-01", -1, 1, 0), (1, "2024-01", 5, 6, 2)],
    )
    assert_rows_equal(result, [(1, "2024-01", 5, 13, 8), (2, "2024-01", -1, 3, 4)])


def test_refresh_overwrites_only_affected_month_partitions(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        products=[{"product_id": 1, "category": "Toys"}],
        shop_orders=[
            (month, 1, f"2024-0{month}-15", "completed", None) for month in (1, 2, 3)
        ],
        order_items=[
            (order_id, order_id, 1, order_id, 10, 0) for order_id in (1, 2, 3)
        ],
        order_updates=[
            (1, 2, "2025-01-02 00:00:00", False, 1, "2024-04-01", "completed", None),
            (2, 3, "2025-01-02 00:00:00", True, None, None, None, None),
            (3, 3, "2025-01-01 00:00:00", False, 1, "2024-03-15", "completed", None),
        ],
    )
    restated = [
        ("01", 10.0, 10.0, False),
        ("02", 20.0, 0.0, True),
        ("03", 30.0, 0.0, True),
        ("04", 0.0, 20.0, True),
    ]
    write_ids = set()
    for _ in range(2):
        result = incremental.refresh_category_month_revenue(
            spark, input_dir, tmp_path / "out"
        )
        assert_rows_equal(
            result,
            [("Toys", f"2024-{month}", *metrics) for month, *metrics in restated],
        )
        january, april = sorted((tmp_path / "out/revenue_by_month").glob("*/*.parquet"))
        assert january.parent.name.endswith("2024-01") and april.parent.name.endswith(
            "2024-04"
        )
        # The file name suffix after the part number identifies the write that produced it.
        write_ids.add((january.name.split("-", 2)[2], april.name.split("-", 2)[2]))
    ((initial_write_id, refresh_write_id),) = write_ids
    assert initial_write_id != refresh_write_id


def test_incremental_refresh_matches_full_rebuild(spark, odd_data, tmp_path):
    tables = generate_edge_case_tables()
    updates = tables.pop("order_updates")
    append_stream_files(tmp_path / "in", **tables)
    for records in (updates[40:], updates[:40]):
        input_dir = append_stream_files(tmp_path / "in", order_updates=records)
        result = incremental.refresh_category_month_revenue(
            spark, input_dir, tmp_path / "out"
        )
    assert_matches_sql(
        result, odd_data, get_reference_sql("refresh_category_month_revenue")
    )
