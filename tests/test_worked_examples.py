"""Operator tests with hand-computed results, independent of the reference SQL. All customer data is synthetic."""

import datetime
import math
from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal, create_df, rows
from tillworks.operators import (
    cleaning,
    forecasting,
    insights,
    legacy,
    lines,
    reports,
    segmentation,
    timeseries,
)


def create_legacy_customers(spark, *records):
    columns = ("customer_name", "email_addr", "signup_dt")
    return legacy.normalize_headers(
        create_df(
            spark,
            "legacy_customers",
            [dict(zip(columns, record)) for record in records],
        )
    )


def create_monthly_revenue(spark, *revenues):
    records = [
        (f"2024-{month:02d}", revenue)
        for month, revenue in enumerate(revenues, start=1)
        if revenue is not None
    ]
    return create_df(spark, "order_month string, revenue decimal(38,4)", records)


def test_padded_feed_headers_are_normalized(spark):
    feed = spark.range(1).selectExpr(
        "1 AS ` Customer Name `", "2 AS EMAIL_ADDR", "3 AS ` other.x`"
    )
    assert legacy.normalize_headers(feed).columns == ["name", "email", "other.x"]


def test_drops_test_accounts_and_keeps_rows_with_nulls(spark):
    customers = create_legacy_customers(
        spark, ("Maria Testa", "m@x"), ("Al", "TEST@x"), ("Bo", None), (None, "c@x")
    )
    assert_rows_equal(
        legacy.drop_test_accounts(customers).select("name", "email"),
        [("Bo", None), (None, "c@x")],
    )


@pytest.mark.parametrize(
    ("null_date_wins", "kept"), [(False, "1/1/2021"), (True, "someday")]
)
def test_deduplication_keeps_latest_signup_per_email(spark, null_date_wins, kept):
    customers = create_legacy_customers(
        spark,
        ("A", "a@x", "2020-12-31"),
        ("B", " A@X", "1/1/2021"),
        ("C", "a@x", "someday"),
    )
    assert rows(
        legacy.clean_legacy_customers(customers, null_date_wins=null_date_wins).select(
            "signup_dt"
        )
    ) == [(kept,)]


def test_customers_without_email_are_kept_and_duplicate_names_flagged(spark):
    customers = create_legacy_customers(
        spark, ("ann lee", None), ("ANN LEE ", " "), ("Ann  Lee", None)
    )
    assert legacy.clean_legacy_customers(customers).count() == 3
    assert (
        legacy.clean_legacy_customers(customers, collapse_null_keys=True).count() == 1
    )
    assert (
        rows(legacy.flag_name_duplicates(customers).select("name_clean", "group_size"))
        == [("Ann Lee", 2)] * 2
    )


@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        ([20, 31, None], [(20.0, False), (31.0, False), (25.5, True)]),
        ([None], [(None, True)]),
    ],
)
def test_missing_age_is_imputed_with_median(spark, ages, expected):
    assert_rows_equal(
        cleaning.impute_median(create_df(spark, "age int", [(age,) for age in ages])),
        expected,
    )


@pytest.mark.parametrize(("highest", "flagged"), [("0.70", 0), ("0.71", 1)])
def test_price_at_iqr_fence_is_not_an_outlier(spark, highest, flagged):
    prices = create_df(
        spark,
        "unit_price decimal(12,2)",
        [("0.10",), ("0.20",), ("0.30",), ("0.40",), (highest,), (None,)],
    )
    assert (
        sum(row.price_outlier for row in cleaning.flag_price_outliers(prices).collect())
        == flagged
    )


def test_reports_use_raw_sales_while_cleaning_deduplicates_and_subtracts_returns(spark):
    raw_items = create_df(
        spark,
        "order_items",
        [(2, 1, 1, 2, 10, "0.10"), (1, 1, 1, 2, 10, "0.10"), (3, 1, 1, -1, 10, "0.10")],
    )
    products = create_df(spark, "products", [{"product_id": 1, "category": "Toys"}])
    assert rows(
        lines.clean_order_items(raw_items).select("order_item_id", "net_revenue")
    ) == [(1, 18), (3, -9)]
    assert rows(reports.category_revenue(raw_items, products)) == [
        ("Toys", 1, 36.0, 36.0)
    ]


def test_net_revenue_is_exact_for_extreme_values(spark):
    raw_items = create_df(
        spark, "order_items", [(1, 1, 1, -(2**31), "9999999999.99", "-9.99")]
    )
    assert lines.clean_order_items(raw_items).first().net_revenue == -(
        2**31
    ) * Decimal("9999999999.99") * Decimal("10.99")


def test_tied_products_share_rank_and_null_prices_rank_last(spark):
    prices = [30, 30, 10, None, None]
    raw_items = create_df(
        spark,
        "order_items",
        [(key, 1, key, 1, price, 0) for key, price in enumerate(prices)],
    )
    products = create_df(spark, "products", [{"product_id": key} for key in range(5)])
    ranked = reports.product_rank_in_category(raw_items, products).select(
        "product_id", "rank_in_category"
    )
    assert rows(ranked) == [(0, 1), (1, 1), (2, 3), (3, 4), (4, 4)]


def test_active_quarters_are_relative_to_latest_order_when_since_is_none(spark):
    order_dates = {
        1: ["2019-07-01", "2019-12-31", "2020-01-05"],
        2: ["2019-06-30", "2019-12-31", "2020-01-05"],
    }
    orders = [
        {"customer_id": customer_id, "order_date": day}
        for customer_id in order_dates
        for day in order_dates[customer_id]
    ]
    assert rows(
        reports.quarterly_active_customers(
            create_df(spark, "shop_orders", orders), since=None
        )
    ) == [(1, 3)]


def test_inactive_weeks_are_zero_filled(spark):
    sessions = [
        (1, "2023-01-01 23:00:00"),
        (1, "2023-01-02 00:00:00"),
        (1, "2023-01-03 00:00:00"),
        (None, "2023-01-23 08:00:00"),
    ]
    weekly_counts = timeseries.weekly_active_customers(
        create_df(spark, "customer_id bigint, session_date timestamp_ntz", sessions)
    )
    assert_rows_equal(
        weekly_counts,
        [
            (datetime.date(2023, 1, day), n)
            for day, n in [(1, 1), (8, 1), (15, 0), (22, 0), (29, 0)]
        ],
    )


def test_rolling_mean_requires_three_months_and_peak_ties_use_earliest_month(spark):
    result = timeseries.mark_peak_and_trough(
        timeseries.rolling_revenue(create_monthly_revenue(spark, 3, 12, None, 3, 12))
    )
    expected = [
        (None, False, True),
        (None, True, False),
        (6.0, False, False),
        (9.0, False, False),
    ]
    assert [row[2:] for row in rows(result)] == expected


def test_trend_and_forecast_skip_months_without_sales(spark):
    model = forecasting.fit_trend(create_monthly_revenue(spark, 1, 3, None, 2, 4))
    assert_rows_equal(model, [(4, 1.3, 0.8, 0.64, 1.8, "2024-05")])
    margin = 1.96 * math.sqrt(0.9 * 3.7)
    assert_rows_equal(
        forecasting.forecast(model),
        [(4, 4.5, 1.56, 7.44), (5, 5.3, 5.3 - margin, 5.3 + margin)],
    )


@pytest.mark.parametrize(
    ("revenues", "fit", "next_month"),
    [
        ([], (0, None, None, None), (0, None, None, None)),
        ([5], (1, None, None, None), (1, None, None, None)),
        ([5, 7], (2, 5.0, 2.0, 1.0), (2, 9.0, None, None)),
        (["0.1"] * 3, (3, 0.1, 0.0, None), (3, 0.1, 0.1, 0.1)),
    ],
)
def test_undefined_trend_statistics_are_null(spark, revenues, fit, next_month):
    model = forecasting.fit_trend(create_monthly_revenue(spark, *revenues))
    assert_rows_equal(model.drop("squared_error", "last_month"), [fit])
    assert_rows_equal(forecasting.forecast(model, horizon=1), [next_month])


def test_perfect_fit_on_large_revenues_has_zero_width_interval(spark):
    model = forecasting.fit_trend(
        create_monthly_revenue(
            spark,
            *(Decimal("987654321.1234") + Decimal("1234567.89") * x for x in range(9)),
        )
    )
    assert all(
        row.upper_95 - row.lower_95 < 1e-5
        for row in forecasting.forecast(model).collect()
    )


@pytest.mark.parametrize(
    ("values", "scores"),
    [
        ([1, 1, 1, 1, 2, 2, 3, 4, 5, 9], [2, 2, 2, 2, 3, 3, 4, 4, 5, 5]),
        ([4, 4], [5, 5]),
        ([1, 2], [1, 5]),
    ],
)
def test_value_at_cutoff_gets_higher_quintile(spark, values, scores):
    schema = "recency int, frequency bigint, monetary decimal(38,4)"
    metrics = create_df(
        spark, schema, [(value, value, Decimal(value) / 10_000) for value in values]
    )
    scored = segmentation.quintile_scores(metrics).select(
        "recency", "r_score", "f_score", "m_score"
    )
    assert_rows_equal(
        scored,
        [(value, 6 - score, score, score) for value, score in zip(values, scores)],
    )


def test_segment_thresholds_are_7_10_and_13(spark):
    scored = create_df(
        spark,
        "r_score int, f_score int, m_score int",
        [(total, 0, 0) for total in (3, 6, 7, 9, 10, 12, 13)],
    )
    labels = [row.segment for row in segmentation.label_segments(scored).collect()]
    assert labels == [
        "Lost",
        "Lost",
        "At Risk",
        "At Risk",
        "Loyal",
        "Loyal",
        "Champions",
    ]


def test_top_country_ties_are_broken_alphabetically(spark):
    countries = ["b", "a", "a", "b", None, None, None, "c"]
    customers = create_df(
        spark,
        "customers",
        [{"customer_id": key, "country": name} for key, name in enumerate(countries)],
    )
    segments = spark.range(8).selectExpr("id AS customer_id", "'Lost' AS segment")
    assert rows(insights.segment_demographics(segments, customers)) == [
        ("Lost", None, "a", 0.0)
    ]


def test_correlation_is_null_for_constant_ratings(spark):
    ratings = create_df(
        spark,
        "frequency int, rating double, is_repeat_purchaser boolean",
        [(n, 10 / 3, True) for n in (2, 3, 9)],
    )
    assert_rows_equal(
        insights.rating_vs_repeat_purchase(ratings), [(3, None, None, 10 / 3)]
    )
