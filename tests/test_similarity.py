"""Check that skew handling for bulk buyers and oversized orders affects only performance, not results."""

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    rows,
    run_sql,
    get_reference_sql,
)
from tillworks.operators import baskets, recommend, similarity
from tillworks.plans import products
from tillworks.plans.views import Views

MATRIX_SCHEMA = "customer_id bigint, product_id bigint, units bigint"


@pytest.fixture(
    params=[("small_data", 12), ("odd_data", 10), ("odd_data", 0)],
    ids=["some", "some odd", "all"],
)
def bulk(request):
    """Return a data directory and a threshold low enough to treat some or all customers as bulk buyers."""
    fixture_name, bulk_limit = request.param
    return request.getfixturevalue(fixture_name), bulk_limit


def test_short_recommendation_lists_are_padded_with_unrelated_products(spark):
    matrix = create_df(
        spark, MATRIX_SCHEMA, [(1, 10, 3), (2, 10, 4), (2, 20, 1), (3, 30, 1)]
    )
    assert_rows_equal(similarity.product_similarity(matrix), [(10, 20, 0.8)])
    expected = [
        (1, 1, 20, 2.4),
        (1, 2, 30, 0.0),
        (2, 1, 30, 0.0),
        (3, 1, 10, 0.0),
        (3, 2, 20, 0.0),
    ]
    assert_rows_equal(recommend.recommend_products(matrix), expected)
    recommendations = recommend.recommend_from_neighbours(
        matrix, similarity.top_similar_products(matrix)
    )
    assert_rows_equal(recommendations, [(1, [20], 2.4), (2, [], None), (3, [], None)])


def test_score_rounded_to_zero_ties_with_unrelated_products(spark):
    matrix = create_df(
        spark,
        MATRIX_SCHEMA,
        [(1, 10, 1), (2, 10, 1), (2, 30, 1), (3, 30, 10**12), (4, 20, 1)],
    )
    assert_rows_equal(
        recommend.recommend_products(matrix, limit=1).filter("customer_id = 1"),
        [(1, 1, 20, 0.0)],
    )


def test_selected_customers_are_scored_from_saved_similarities(spark, small_data):
    model = similarity.SimilarityModel(products.product_similarity(spark, small_data))
    selected_customers = spark.range(-5, 30).toDF("customer_id")
    actual = recommend.recommend_products(
        Views(spark, small_data).matrix, customers=selected_customers, model=model
    )
    assert_matches_sql(
        actual,
        small_data,
        f"FROM ({get_reference_sql('recommend_products')}) WHERE customer_id < 30",
    )


def test_neighbours_are_exact_with_bulk_buyers(spark, bulk):
    data_dir, bulk_limit = bulk
    actual = similarity.top_similar_products(
        Views(spark, data_dir).matrix, bulk_limit=bulk_limit
    )
    assert_matches_sql(actual, data_dir, get_reference_sql("top_similar_products"))


def test_recommendations_are_exact_with_bulk_buyers(spark, bulk):
    data_dir, bulk_limit = bulk
    matrix = Views(spark, data_dir).share("matrix").matrix
    model = similarity.SimilarityModel.fit(matrix, bulk_limit=bulk_limit)
    assert model.bulk_weights is not None
    assert_matches_sql(
        recommend.recommend_products(matrix, model=model),
        data_dir,
        get_reference_sql("recommend_products"),
    )


def test_product_families_are_exact_with_bulk_buyers(spark, bulk):
    data_dir, bulk_limit = bulk
    actual = similarity.product_families(
        Views(spark, data_dir).matrix, bulk_limit=bulk_limit
    )
    assert_matches_sql(actual, data_dir, get_reference_sql("product_families"))


@pytest.mark.parametrize("limit", [2, 5])
def test_frequent_itemsets_are_exact_with_oversized_orders(spark, any_shop, limit):
    views = Views(spark, any_shop)
    actual = baskets.frequent_product_sets(
        views.order_items, views.orders, bulk_limit=limit
    )
    assert_matches_sql(actual, any_shop, get_reference_sql("frequent_product_sets"))


@pytest.mark.parametrize("wide", [1024, 12])
def test_approximate_pairs_have_high_recall_and_no_false_positives(
    spark, any_shop, monkeypatch, wide
):
    monkeypatch.setattr(similarity, "_WIDE_BUYER", wide)
    exact_scores = {
        (a, b): score
        for a, b, score in rows(
            run_sql(any_shop, get_reference_sql("product_similarity"))
        )
    }
    expected_pairs = {
        pair for pair, score in exact_scores.items() if round(score, 9) >= 0.5
    }
    matrix = Views(spark, any_shop).matrix
    actual = rows(similarity.approximate_strong_pairs(matrix))
    assert all(
        (a, b) in expected_pairs and score == pytest.approx(exact_scores[a, b])
        for a, b, score in actual
    )
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected_pairs)
    unrelated_purchases = spark.range(-(10**15), 100_000 - 10**15).selectExpr(
        "id", "id", "1L"
    )
    assert (
        rows(
            similarity.approximate_strong_pairs(
                matrix.union(unrelated_purchases).repartition(3)
            )
        )
        == actual
    )
