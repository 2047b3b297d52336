"""Tests that sketch-based jobs stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from tests.helpers import (
    assert_matches_sql,
    read_input_rows,
    records,
    run_sql,
    get_reference_sql,
)
from tillworks.plans import customers, revenue
from tillworks.plans.views_sql import LINES


def allowed_range(sorted_values, quantile):
    """Return the lower and upper bounds for a quantile, allowing a rank error of one percentile."""
    n = len(sorted_values)
    ranks = (math.floor((quantile - 0.01) * n), math.ceil((quantile + 0.01) * n) + 1)
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def test_approx_quintiles_are_within_one_percentile(spark, any_shop):
    result_df = customers.approx_rfm_segments(spark, any_shop)
    exact_columns = "customer_id, recency, frequency, monetary"
    assert_matches_sql(
        result_df.select(exact_columns.split(", ")),
        any_shop,
        f"SELECT {exact_columns} FROM ({get_reference_sql('rfm_metrics')})",
    )
    rfm_rows = records(result_df)
    for metric_col, score_col in [
        ("recency", "r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ]:
        scored_values = sorted(
            (
                row[metric_col],
                6 - row[score_col] if metric_col == "recency" else row[score_col],
            )
            for row in rfm_rows
        )
        bounds = [
            allowed_range([value for value, _ in scored_values], quantile)
            for quantile in (0.2, 0.4, 0.6, 0.8)
        ]
        for value, quintile in scored_values:
            assert (
                sum(high <= value for _, high in bounds)
                <= quintile - 1
                <= sum(low <= value for low, _ in bounds)
            )
        assert [quintile for _, quintile in scored_values] == sorted(
            quintile for _, quintile in scored_values
        )
        assert len(set(scored_values)) == len(dict(scored_values))


def test_active_customers_are_estimated_within_five_percent(spark, any_shop):
    visitors_by_day = defaultdict(list)
    for row in read_input_rows(any_shop, "web_sessions"):
        if row["customer_id"] is not None and row["session_date"]:
            visitors_by_day[row["session_date"].toordinal()].append(row["customer_id"])
    actual = {
        row["session_day"].toordinal(): row
        for row in records(customers.approx_active_customers(spark, any_shop))
    }
    assert {day: row["sessions"] for day, row in actual.items()} == {
        day: len(ids) for day, ids in visitors_by_day.items()
    }
    for day, row in actual.items():
        for window_days in (1, 7, 28):
            active_ids = set().union(
                *(
                    visitors_by_day.get(day - offset, [])
                    for offset in range(window_days)
                )
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                len(active_ids), rel=0.05, abs=2
            )


def test_paid_price_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, any_shop
):
    paid_prices_sql = f"""
        SELECT category, order_month, list_sort(list(price)) AS prices
        FROM (SELECT *, CAST(unit_price * (1 - discount) AS DOUBLE) AS price FROM ({LINES}))
        JOIN products USING (product_id)
        WHERE quantity > 0 AND (category || order_month || price) IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (row["category"], row["order_month"]): row["prices"]
        for row in records(run_sql(any_shop, paid_prices_sql))
    }
    actual = records(revenue.approx_paid_price_fences(spark, any_shop))
    assert len(actual) == len(prices_by_group)
    for row in actual:
        prices = prices_by_group[row["category"], row["order_month"]]
        assert row["num_lines"] == len(prices)
        for column, quantile in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            low, high = allowed_range(prices, quantile)
            assert low <= row[column] <= high
        iqr_margin = 1.5 * (row["q3"] - row["q1"])
        assert row["outliers"] == sum(
            not row["q1"] - iqr_margin <= price <= row["q3"] + iqr_margin
            for price in prices
        )
