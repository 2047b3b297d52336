"""Rating statistics for terms used in review text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, count, explode

from tillworks.distributed.joins import HotKeys, join_aggregate
from tillworks.functions.text import words


def term_ratings(
    reviews: DataFrame, products: DataFrame, min_reviews: int = 15
) -> DataFrame:
    """Return the mean review rating per category and frequent term, along with the category's overall mean."""
    valid_reviews = reviews.dropna(subset=["review_text", "rating"])
    categories = products.select("product_id", "category")
    categorized = HotKeys(valid_reviews, "product_id").join(
        valid_reviews, categories.dropna(), "product_id", "review_id"
    )
    term_stats = (
        categorized.select(
            "category",
            "rating",
            explode(array_distinct(words("review_text"))).alias("term"),
        )
        .groupBy("category", "term")
        .agg(count("*").alias("num_reviews"), avg("rating").alias("avg_rating"))
        .filter(col("num_reviews") >= min_reviews)
    )
    return join_aggregate(
        term_stats,
        categorized.groupBy("category").agg(avg("rating").alias("category_avg_rating")),
        "category",
    )
