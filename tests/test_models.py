"""Evaluate the ML models on held-out data. All review texts in this module are synthetic."""

import itertools
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    create_df,
    records,
    rows,
    run_sql,
    write_input_tables,
)
from tillworks.models import clusters, repeat_purchase, tastes
from tillworks.plans import learning
from tillworks.plans.views import Views
from tillworks.plans.views_sql import LINES

BUYERS_SCHEMA = (
    "customer_id bigint, recency int, frequency bigint, monetary double, segment string"
)


def relative_squared_error(result, label_col, prediction_col):
    """Return the held-out MSE divided by that of a baseline that always predicts the training mean."""
    held_out = result[result.held_out]
    training = result[~result.held_out]
    actual = held_out[label_col].astype(float)
    return ((held_out[prediction_col] - actual) ** 2).mean() / (
        (training[label_col].mean() - actual) ** 2
    ).mean()


def test_clusters_are_stable_and_more_compact_than_rfm_segments(spark, medium_data):
    result = learning.rfm_customer_clusters(spark, medium_data)
    buyers = result.toArrow().to_pandas()
    features = buyers[["recency", "frequency", "monetary"]]
    points = np.sign(features) * np.log1p(features.abs())
    points = (points - points.mean()) / points.std(ddof=0)

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(buyers.cluster).mean()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_cluster == buyers.cluster).mean() >= 0.97
    assert compute_inertia(buyers.cluster) <= compute_inertia(buyers.segment)
    assert rows(clusters.cluster_buyers(result.drop("cluster").repartition(5))) == rows(
        result
    )


@pytest.mark.parametrize(("distinct_points", "used"), [(1, 1), (2, 2), (120, 4)])
def test_clusters_are_populated_when_all_buyers_share_one_segment(
    spark, distinct_points, used
):
    buyers = create_df(
        spark,
        BUYERS_SCHEMA,
        [(i, 5, 1, i % distinct_points - 9, "Lost") for i in range(240)],
    )
    assignments = set(
        rows(clusters.cluster_buyers(buyers).select("monetary", "cluster"))
    )
    assert len(assignments) == distinct_points
    assert len({cluster for _, cluster in assignments} & {0, 1, 2, 3}) == used


def test_learned_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, any_shop
):
    purchases_sql = f"""
        SELECT DISTINCT customer_id, product_id, order_date < '2024-10-01' FROM ({LINES})
        WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"""
    history = defaultdict(set)
    future = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, before_cutoff in rows(run_sql(any_shop, purchases_sql)):
        (history if before_cutoff else future)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *entry in sorted(
        rows(learning.learned_recommendations(spark, any_shop))
    ):
        recommendations[customer].append(entry)

    hits = baseline_hits = num_evaluated = 0
    for customer, purchased in history.items():
        best_sellers = [
            product for product in popular_products if product not in purchased
        ][:10]
        ranks, recommended, scores = zip(*recommendations.pop(customer))
        assert list(ranks) == list(range(1, len(best_sellers) + 1))
        assert len(set(recommended) & buyer_counts.keys() - purchased) == len(
            recommended
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        num_evaluated += bool(future[customer] - purchased)
        hits += bool(future[customer] & set(recommended))
        baseline_hits += bool(future[customer] & set(best_sellers))
    assert not recommendations
    assert num_evaluated < 300 or hits > 1.3 * baseline_hits


@pytest.mark.parametrize("bulk_limit", [None, 12])
def test_recommender_scores_match_numpy_reference(spark, bulk_limit):
    purchased = np.random.default_rng(2).random((60, 80)) < 0.15
    history = create_df(
        spark, "customer_id bigint, product_id bigint", np.argwhere(purchased).tolist()
    )
    transitions = purchased / purchased.sum(axis=1, keepdims=True)
    scores = np.where(
        purchased,
        0,
        transitions / (purchased.sum(axis=0) + 5) @ (transitions.T @ purchased),
    ).round(9)
    top_items = np.argsort(-scores, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (row, rank, item, scores[row, item])
        for row in range(60)
        for rank, item in enumerate(top_items[row], 1)
    ]
    assert_rows_equal(
        tastes.recommend(tastes.fit(history, bulk_limit), history), expected
    )


def test_repeat_purchase_model_beats_baseline_on_held_out_customers(spark, medium_data):
    result = learning.repeat_purchase_model(spark, medium_data).toArrow().to_pandas()
    assert relative_squared_error(result, "bought_again", "probability") <= 0.9


def test_every_buyer_before_cutoff_gets_label_and_probability(spark, odd_data):
    labels_sql = f"""
        SELECT customer_id, customer_id % 5 = 0, bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-31')
        FROM ({LINES}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(order_date) < '2024-10-01'"""
    scored = learning.repeat_purchase_model(spark, odd_data).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(scored.drop("probability"), rows(run_sql(odd_data, labels_sql)))


def test_features_do_not_leak_data_from_cutoff_onward(spark, odd_data):
    views = Views(spark, odd_data)
    pre_cutoff_examples = repeat_purchase.build_examples(
        views.sales.where("order_date < '2024-10-01'"),
        views.reviews.where("review_date < '2024-10-01'"),
        views.sessions.where("session_date < '2024-10-01'"),
    )
    full_data_examples = repeat_purchase.build_examples(
        views.sales, views.reviews, views.sessions
    )
    assert_rows_equal(
        full_data_examples.drop("bought_again"),
        rows(pre_cutoff_examples.drop("bought_again")),
    )


def test_rating_model_beats_baseline_on_held_out_reviews(spark, medium_data):
    result = learning.review_rating_model(spark, medium_data).toArrow().to_pandas()
    assert (
        relative_squared_error(
            result[result.rating.between(1, 5)], "rating", "predicted_rating"
        )
        <= 0.75
    )


def test_predicted_rating_depends_only_on_review_text(spark, tmp_path):
    texts = [
        "great box",
        "GREAT Box",
        "awful box",
        "",
        "😀",
        "filler " * 3000 + "great",
        "filler " * 3000 + "awful",
    ]

    def get_rating(review_id):
        text = texts[review_id % len(texts)]
        return (
            10
            if review_id % 11 == 0
            else 5 if ("great" in text.lower()) != (review_id % 5 == 0) else 1
        )

    reviews = [
        {"review_id": i, "rating": get_rating(i), "review_text": texts[i % len(texts)]}
        for i in range(210)
    ]
    result = records(
        learning.review_rating_model(
            spark, write_input_tables(tmp_path, reviews=[*reviews, {"review_id": -1}])
        )
    )
    predictions = {
        (texts[row["review_id"] % len(texts)].lower(), row["predicted_rating"])
        for row in result
    }
    by_text = dict(predictions)
    assert len(result) == 210 and len(predictions) == len(texts) - 1
    assert all(1 <= value <= 5 for value in by_text.values())
    assert (
        by_text[texts[0]] > 3 > by_text[texts[2]]
        and by_text[texts[-2]] > 3 > by_text[texts[-1]]
    )


def test_topic_model_recovers_topics_and_average_ratings(spark, tmp_path):
    rng = np.random.default_rng(0)
    topic_terms = [
        [f"{stem}{suffix}" for suffix in "abcdefgh"]
        for stem in ("ship", "cost", "size", "help", "wrap", "hue", "fix", "set")
    ]
    reviews = [
        {
            "review_id": i,
            "product_id": i % 2,
            "rating": 1 + i % 8 // 2,
            "review_text": "the " + " ".join(rng.choice(topic_terms[i % 8], 5)),
        }
        for i in range(1600)
    ]
    data_dir = write_input_tables(
        tmp_path, reviews=reviews, products=[{"product_id": 0, "category": "Toys"}]
    )
    report = records(learning.review_topics(spark, data_dir))
    for category in ("Toys", None):
        assert sum(
            row["share"] for row in report if row["category"] == category
        ) == pytest.approx(1)
        assert (
            sum(row["num_reviews"] for row in report if row["category"] == category)
            == 800
        )
    actual = {
        tuple(sorted(row["top_terms"])): row["avg_rating"]
        for row in report
        if row["num_reviews"]
    }
    assert actual == {
        tuple(terms): pytest.approx(1 + index // 2, abs=0.3)
        for index, terms in enumerate(topic_terms)
    }


@pytest.mark.parametrize(
    ("words", "sizes"),
    [
        (20, [600] * 4 + [400] * 4),
        (300, [1500] * 4 + [1000] * 4),
        (8, [3000] + [100] * 7),
    ],
    ids=["uneven", "2,400 words", "one dominant"],
)
def test_topic_report_covers_all_topics_and_reviews(spark, tmp_path, words, sizes):
    rng = np.random.default_rng(1)
    suffixes = ["".join(pair) for pair in itertools.product(ascii_lowercase, repeat=2)]
    stems = ["ship", "cost", "size", "help", "wrap", "tint", "mend", "plug"]
    rated_texts = [
        (
            5 if index < 4 else 1,
            " ".join(stem + suffix for suffix in rng.choice(suffixes[:words], 8)),
        )
        for index, stem in enumerate(stems)
        for _ in range(sizes[index])
    ]
    rated_texts += [(2, ""), (3, "it is the"), (4, "unparalleled")]
    reviews = [
        {"review_id": i, "rating": rating, "review_text": text}
        for i, (rating, text) in enumerate(rated_texts)
    ]
    actual = {
        "".join({term[:4] for term in row["top_terms"] or []}): (
            row["num_reviews"],
            round(row["avg_rating"]),
        )
        for row in records(
            learning.review_topics(spark, write_input_tables(tmp_path, reviews=reviews))
        )
    }
    assert actual == {
        "": (3, 3),
        **{stem: (sizes[n], 5 if n < 4 else 1) for n, stem in enumerate(stems)},
    }


def test_terms_that_never_co_occur_produce_no_topics(spark, tmp_path):
    reviews = [
        {"review_id": i, "review_text": "word" + "abcdefgh"[i % 8]} for i in range(160)
    ]
    report = learning.review_topics(
        spark, write_input_tables(tmp_path, reviews=reviews)
    )
    assert rows(report) == [(None, None, None, 160, 1.0, None)]
