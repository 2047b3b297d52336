import math

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    create_df,
    read_input_rows,
    records,
    run_sql,
    get_reference_sql,
)
from tillworks.operators import inventory
from tillworks.plans import inventory as jobs


def exact_probability(row):
    stock = row["stock"]
    mean = row["mean_demand"]
    stddev = row["std_demand"]
    if stock < 0 or stddev == 0:
        return float(mean > stock)
    return math.erfc((stock - mean) / stddev / math.sqrt(2)) / 2


def assert_risk_matches_stats(actual, stats):
    p, lower, upper = (actual[name] for name in inventory.RISK_COLUMNS)
    assert actual["stock"] == stats["stock"]
    if stats["stock"] is None:
        assert (p, lower, upper) == (None, None, None)
    else:
        margin = 1.96 * math.sqrt(p * (1 - p) / 5000)
        expected = (exact_probability(stats), max(p - margin, 0), min(p + margin, 1))
        assert (p, lower, upper) == pytest.approx(expected, abs=0.000_050_1)


def collect_by_product(result):
    return {row["product_id"]: row for row in records(result)}


def test_stockout_risk_matches_normal_tail_probability(spark, any_shop):
    stats = collect_by_product(run_sql(any_shop, get_reference_sql("reorder_points")))
    risk = collect_by_product(jobs.stockout_risk(spark, any_shop))
    assert risk.keys() == stats.keys()
    for product_id, actual in risk.items():
        assert_risk_matches_stats(actual, stats[product_id])
        assert (
            actual["mean_monthly_demand"]
            == math.floor(stats[product_id]["mean_demand"] * 10 + 0.5 + 1e-9) / 10
        )
        assert (
            actual["recommended_reorder_point"]
            == stats[product_id]["recommended_reorder_point"]
        )

    joined = [
        (risk[row["product_id"]], row)
        for row in read_input_rows(any_shop, "products")
        if row["product_id"] in risk
    ]
    joined.sort(
        key=lambda pair: (
            pair[0]["stock"] is None,
            -(pair[0]["stockout_probability"] or 0),
            pair[0]["product_id"],
        )
    )
    expected = [
        (*risk_row.values(), product["name"], product["category"])
        for risk_row, product in joined[:5]
    ]
    assert_rows_equal(jobs.top_stockout_risk(spark, any_shop), expected)


def test_top_demand_products_are_selected_before_stock_join(spark, any_shop):
    top_products = collect_by_product(
        run_sql(
            any_shop,
            f"FROM ({get_reference_sql('demand_stats')}) ORDER BY mean_demand DESC, product_id LIMIT 3",
        )
    )
    stock_stats = collect_by_product(
        run_sql(any_shop, get_reference_sql("reorder_points"))
    )
    actual = collect_by_product(jobs.top_demand_stockout(spark, any_shop))
    assert actual.keys() == top_products.keys() & stock_stats.keys()
    for product_id, row in actual.items():
        assert_risk_matches_stats(row, stock_stats[product_id])
        assert row["mean_monthly_demand"] == pytest.approx(
            stock_stats[product_id]["mean_demand"]
        )


def test_stockout_risk_matches_monte_carlo_simulation(spark):
    cases = [
        (100, 10, 10),
        (5, 0, 5),
        (5, 0, 4),
        (2, 1.1, 0),
        (2, 1, 3),
        (1, 50, -1),
        (30, 20, 45),
    ]
    stock_stats = create_df(
        spark, "mean_demand double, std_demand double, stock int", cases
    )
    rng = np.random.default_rng(0)
    simulated = [
        (rng.normal(mean, stddev, 400_000).clip(0) > stock).mean()
        for mean, stddev, stock in cases
    ]
    actual = [
        row.stockout_probability
        for row in inventory.with_stockout_probability(stock_stats).collect()
    ]
    assert actual == pytest.approx(simulated, abs=0.003)


def test_months_without_sales_do_not_lower_the_reorder_point(spark):
    demand = create_df(
        spark,
        "product_id bigint, order_month string, units bigint",
        [(1, "01", 2), (1, "03", 4), (2, "01", 9)],
    )
    catalog = create_df(
        spark, "sku bigint, in_stock_units int", [(1, 7), (1, None), (1, 6), (2, 1)]
    )
    reorder_points = inventory.reorder_points(
        inventory.demand_stats(demand), catalog
    ).drop("total_units")
    assert_rows_equal(reorder_points, [(1, 6, 2, 3.0, math.sqrt(2), 5.3)])
