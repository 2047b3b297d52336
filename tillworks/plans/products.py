"""Product jobs: market basket analysis, recommendations, and product performance."""

import datetime
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.distributed.concurrency import run_concurrently
from tillworks.operators import (
    baskets,
    changes,
    profiles,
    recommend,
    reviews,
    similarity,
)
from tillworks.plans.views import Source, Views
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.tables import Outputs

# Table of all products covered by the saved similarity model, including those that appear in no pair.
_COVERED_PRODUCTS = "models/similarity_products"


def save_similarities(outputs: Outputs, matrix_df: DataFrame) -> DataFrame:
    matrix_df = materialize(matrix_df, compact=True)
    similarities_df, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.publish(
            "product_similarity", similarity.product_similarity(matrix_df)
        ),
        lambda: outputs.table(_COVERED_PRODUCTS).replace(
            matrix_df.select("product_id").distinct()
        ),
    )
    return similarities_df


def purchase_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sparse customer-product matrix of units purchased."""
    return Views(spark, source).matrix


@scratch_scope()
def product_similarity(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save the cosine similarity of every pair of products that share a buyer."""
    return save_similarities(Outputs(spark, output_dir), Views(spark, source).matrix)


def top_similar_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's 20 most similar products, for display on its product page."""
    return similarity.top_similar_products(Views(spark, source).matrix)


def approx_similar_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find highly similar product pairs using compact sketches instead of comparing all co-purchased pairs."""
    return similarity.approximate_strong_pairs(Views(spark, source).matrix)


def product_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into families, the connected components formed by pairs with high purchase similarity."""
    return similarity.product_families(Views(spark, source).matrix)


def _load_selected_customers(
    spark: SparkSession, customer_ids: Sequence[int] | None, customer_table: str | None
) -> DataFrame | None:
    if customer_ids is not None:
        return spark.createDataFrame(
            pa.table({"customer_id": pa.array(set(customer_ids), pa.int64())})
        )
    return (
        spark.read.parquet(str(customer_table)).select("customer_id")
        if customer_table
        else None
    )


def recommend_products(
    spark: SparkSession,
    source: Source,
    top_n: int = 3,
    customer_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend the unpurchased products most similar to past purchases, for all buyers or only ``customer_ids``."""
    return recommend.recommend_products(
        Views(spark, source).matrix,
        top_n,
        _load_selected_customers(spark, customer_ids, None),
    )


@scratch_scope()
def recommend_from_earlier_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    model_dir: str | None = None,
    top_n: int = 3,
    customer_ids: Sequence[int] | None = None,
    customer_table: str | None = None,
) -> DataFrame:
    """Write recommendations for selected customers using the similarity model from a previous run.

    Defaults to customers with order updates. Purchase histories reflect all order updates. ``model_dir`` is the
    previous run's output directory. An existing model is never refitted; if none exists, ``product_similarity`` is
    first run on the orders without updates applied.
    """
    views = Views(spark, source)
    outputs = Outputs(spark, output_dir)
    model_outputs = Outputs(spark, model_dir or outputs.path)
    if not model_outputs.has("product_similarity"):
        save_similarities(model_outputs, views.matrix)
    model = similarity.SimilarityModel(
        model_outputs.read_model("product_similarity", [*similarity.PAIR, "similarity"])
    )
    covered_products_df = model_outputs.read_model(_COVERED_PRODUCTS, ["product_id"])

    selected_df = _load_selected_customers(spark, customer_ids, customer_table)
    target_ids_df = materialize(
        (views.order_updates if selected_df is None else selected_df)
        .select("customer_id")
        .distinct()
    )
    orders_df = (
        changes.current_orders(views.orders, views.order_updates)
        if views.has("order_updates")
        else views.orders
    )
    matrix_df = Views(
        spark,
        views.replacing(
            shop_orders=orders_df.join(target_ids_df, "customer_id", "left_semi")
        ),
    ).matrix
    recommendations_df = recommend.recommend_products(
        matrix_df, top_n, model=model, candidates=covered_products_df
    )
    return outputs.publish("customer_recommendations", recommendations_df)


@scratch_scope()
def recommend_from_saved_neighbours(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save each product's 20 nearest neighbours as a compact model, reload it, and write per-buyer recommendations."""
    matrix_df = Views(spark, source).share("matrix").matrix
    outputs = Outputs(spark, output_dir)
    neighbours_df = outputs.publish(
        "product_neighbours", similarity.top_similar_products(matrix_df)
    )
    return outputs.publish(
        "recommendations", recommend.recommend_from_neighbours(matrix_df, neighbours_df)
    )


def recommendation_hit_rate(
    spark: SparkSession,
    source: Source,
    cutoff: datetime.date = recommend.HISTORY_CUTOFF,
    top_n: int = 3,
) -> DataFrame:
    """Compare the hit rate of similarity recommendations with a popularity baseline on a time-based holdout set."""
    return recommend.recommendation_hit_rate(Views(spark, source).lines, cutoff, top_n)


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two to four products that appear in at least 20 orders."""
    views = Views(spark, source)
    return baskets.frequent_product_sets(views.order_items, views.orders)


@scratch_scope()
def product_scorecard(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one row per product with sales, returns, margin, ratings, supplier stock and cost discrepancy."""
    views = Views(spark, source)
    scorecard_df = profiles.product_scorecard(
        views.products, views.lines, views.reviews, views.catalog
    )
    return Outputs(spark, output_dir).publish("product_scorecard", scorecard_df)


def review_term_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average rating associated with each review term, per product category."""
    views = Views(spark, source)
    return reviews.term_ratings(views.reviews, views.products)
