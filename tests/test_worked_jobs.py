"""End-to-end job tests on small synthetic datasets with hand-computed results."""

import math

import pytest

from tests.helpers import assert_rows_equal, rows, write_input_tables
from tillworks.plans.registry import JOBS


@pytest.fixture
def run(spark, tmp_path):
    """Run a job with one order per sale ``(customer, day, product, quantity, price)``, plus an optional status."""

    def run_job(job, sales, duplicate_indices=(), parameters=None, **tables):
        orders = [
            (key, sale[0], sale[1], (*sale, "completed")[5], None)
            for key, sale in enumerate(sales)
        ]
        order_items = [(key, key, *sale[2:5], 0) for key, sale in enumerate(sales)]
        order_items += [
            (1000 + key, *order_items[key][1:]) for key in duplicate_indices
        ]
        input_dir = write_input_tables(
            tmp_path, shop_orders=orders, order_items=order_items, **tables
        )
        return JOBS[job](spark, input_dir, **parameters or {})

    return run_job


def test_box_plot_whiskers_end_at_last_rating_within_iqr_fence(run):
    sales = [
        (customer_id, "2024-01-01", 1, 1, 1) for customer_id in (0, 1, 2, 3, 4, 5, 5)
    ]
    ratings = [(0, 1), (1, 4), (2, 4), (2, 5), (3, 5), (4, 5), (5, 2), (8, 1)]
    reviews = [
        {"review_id": key, "customer_id": customer_id, "rating": rating}
        for key, (customer_id, rating) in enumerate(ratings)
    ]
    expected = [
        (False, 5, 4.0, 4.5, 5.0, 4.0, 5.0, 1),
        (True, 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
    ]
    assert_rows_equal(run("rating_box_stats", sales, reviews=reviews), expected)


@pytest.mark.parametrize(
    ("spends", "agreeing"), [([1, 2, 3, 4, 5, 6], 2), ([1, 2, 3, 4, 5], 5), ([7, 7], 0)]
)
def test_quintiles_and_bins_differ_only_at_bin_edges(run, spends, agreeing):
    sales = [
        (customer_id, "2024-01-01", 1, 1, spend)
        for customer_id, spend in enumerate(spends)
    ]
    assert_rows_equal(
        run("quintile_agreement", sales),
        [(len(spends), agreeing, agreeing / len(spends))],
    )


def test_sole_customer_migrates_from_loyal_to_lost_when_outranked(run):
    """The sole customer's RFM scores are 1 + 5 + 5. They drop to 1 + 1 + 1 once a new customer scores 5 + 5 + 5."""
    sales = [
        (1, "2024-01-10", 1, 1, 10),
        (2, "2024-07-01", 1, 1, 50),
        (2, "2024-08-01", 1, 1, 60),
    ]
    expected = [
        ("2024-Q1", "New", "Loyal", 1),
        ("2024-Q3", "Loyal", "Lost", 1),
        ("2024-Q3", "New", "Champions", 1),
    ]
    assert_rows_equal(run("segment_migration", sales), expected)


def test_cohort_is_active_in_month_with_only_returns(run):
    sales = [
        (1, "2023-12-31", 1, 2, 10),
        (2, "2023-12-01", 1, 1, 5),
        (1, "2024-02-01", 1, -1, 10),
    ]
    sales += [(3, "2024-01-05", 1, 1, 9, "pending"), (3, "2024-02-05", 1, 1, 4)]
    expected = [
        ("2023-12", 0, 2, 2, 1.0, 25.0),
        ("2023-12", 2, 2, 1, 0.5, -10.0),
        ("2024-02", 0, 1, 1, 1.0, 4.0),
    ]
    assert_rows_equal(run("cohort_retention", sales, duplicate_indices=[0]), expected)


def test_revenue_bridge_reconciles_gross_sales_to_net_revenue(run):
    sales = [
        (1, "2024-03-01", 1, *item)
        for item in [(3, 10), (-1, 10), (2, 4, "pending"), (-1, 4, "pending")]
    ]
    bridge = run(
        "monthly_revenue_bridge", [*sales, (1, None, 1, 1, 7)], duplicate_indices=[0, 1]
    )
    assert_rows_equal(
        bridge,
        [("2024-03", 68.0, 30.0, 14.0, 4.0, 20.0), (None, 7.0, 0.0, 0.0, 0.0, 7.0)],
    )


def test_cube_counts_distinct_customers_and_separates_nulls_from_subtotals(run):
    customers = [{"customer_id": 1, "country": "Peru"}]
    products = [{"product_id": 1, "category": "Toys", "cost": 3}]
    sales = [(1, "2024-03-01", 1, 2, 10), (1, "2024-03-02", 2, 1, 5)]
    cube = run("revenue_margin_cube", sales, customers=customers, products=products)
    categories = [
        (0, "Toys", 20.0, 14.0, 1),
        (0, None, 5.0, 5.0, 1),
        (2, None, 25.0, 19.0, 2),
    ]
    expected = [
        (category_bit + country_bit + month_bit, country, category, month, *metrics, 1)
        for category_bit, category, *metrics in categories
        for country_bit, country in [(0, "Peru"), (4, None)]
        for month_bit, month in [(0, "2024-03"), (1, None)]
    ]
    assert_rows_equal(cube, expected)


def test_demand_forecast_zero_fills_months_without_demand(run):
    """The series 6, 0, 0 fits the line 5 - 3x with residuals 1, -2, 1. The other product's series is too short."""
    forecast = run(
        "product_demand_forecast",
        [(1, "2024-10-09", 1, 6, 1), (1, "2024-12-09", 2, 1, 1)],
    )
    margins = [
        1.96 * math.sqrt(6 * (1 + 1 / 3 + distance**2 / 2)) for distance in (2, 3)
    ]
    expected = zip(("2025-01", "2025-02"), (-4.0, -7.0), margins)
    assert_rows_equal(
        forecast,
        [
            (1, month, estimate, estimate - margin, estimate + margin)
            for month, estimate, margin in expected
        ],
    )


def test_hit_rate_evaluates_only_new_purchases_and_similarity_recommends_niche_product(
    run,
):
    history = {1: [10], 2: [10, 11], 3: [1, 2, 3], 4: [1, 2, 3], 5: [1, 12]}
    sales = [
        (customer_id, "2024-09-30", product_id, 1, 1)
        for customer_id, product_ids in history.items()
        for product_id in product_ids
    ]
    sales += [
        (customer_id, "2024-10-01", product_id, 1, 1)
        for customer_id, product_id in [(1, 11), (3, 1), (5, 11), (6, 1)]
    ]
    assert_rows_equal(
        run("recommendation_hit_rate", sales),
        [("similarity", 2, 1, 0.5), ("popularity", 2, 0, 0.0)],
    )


def test_reorder_point_is_backtested_on_subsequent_months(run):
    """The reorder point is 4 after demand of 4, 4 and of 4, 4, 4. After 4, 4, 4, 8 it is 5 + 1.65 * 2."""
    sales = [
        (1, f"2024-0{month}-01", 1, units, 1)
        for month, units in [(1, 4), (2, 4), (4, 4), (5, 8), (9, 9)]
    ]
    result = run(
        "reorder_point_backtest", sales, supplier_catalog=[{"sku": 1}, {"sku": 1}]
    )
    assert rows(result) == [(1, 3, 1, 1 / 3, 4.7)]
