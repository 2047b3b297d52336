"""Predict a review's rating from its text using ridge regression on unigrams and bigrams."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, size, stddev_pop

from tillworks.functions.text import words
from tillworks.models.holdout import is_held_out
from tillworks.operators.cleaning import reviews_with_text

LOWEST, HIGHEST = 1, 5


def examples(reviews: DataFrame) -> DataFrame:
    """Extract unigram and bigram ``terms`` from reviews with text. Bigrams distinguish "not sturdy" from "sturdy"."""
    bigrams = "transform(words, (word, place) -> concat(word, ' ', coalesce(get(words, place + 1), '')))"
    return (
        reviews_with_text(reviews)
        .select(
            "review_id",
            "rating",
            is_held_out("review_id").alias("held_out"),
            words("review_text").alias("words"),
        )
        .selectExpr("* EXCEPT (words)", f"array_union(words, {bigrams}) AS terms")
    )


def fit(
    dataset: DataFrame, width: int = 2**17, l2_penalty: float = 1.0
) -> PipelineModel:
    """Train on non-holdout examples with valid ratings. Return a constant model if they lack terms or rating variance.

    All terms are hashed into ``width`` features, so the model size is independent of the vocabulary size.
    """
    training = dataset.filter(~col("held_out") & col("rating").between(LOWEST, HIGHEST))
    count, mean_rating, rating_stddev, max_terms = training.select(
        F.count("*"), avg("rating"), stddev_pop("rating"), F.max(size("terms"))
    ).first()
    if not rating_stddev or not max_terms:
        constant = mean_rating or (LOWEST + HIGHEST) / 2
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {constant}D AS prediction FROM __THIS__"
                )
            ]
        )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="present", numFeatures=width, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LinearRegression(
            labelCol="rating",
            regParam=l2_penalty / count,
            standardization=False,
            solver="l-bfgs",
            maxIter=40,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    clipped_rating = least(greatest("prediction", lit(LOWEST)), lit(HIGHEST))
    return model.transform(dataset).select(
        "review_id", "rating", "held_out", clipped_rating.alias("predicted_rating")
    )
