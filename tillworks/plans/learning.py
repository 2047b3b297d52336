"""Model training and scoring jobs."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.distributed.concurrency import map_concurrently
from tillworks.functions.money import as_doubles
from tillworks.models import clusters, repeat_purchase, review_rating, tastes, topics
from tillworks.operators.recommend import HISTORY_CUTOFF
from tillworks.operators.segmentation import MEASURES
from tillworks.operators.similarity import purchase_matrix
from tillworks.plans.views import Source, Views
from tillworks.session import parallelism
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import Outputs


def _save_and_reload(
    outputs: Outputs, name: str, model: PipelineModel
) -> PipelineModel:
    return outputs.model(name).save(model).load()


def _materialize_training_data(rows: DataFrame, key: str) -> DataFrame:
    """Materialize training data, which is read every iteration, in even partitions independent of the input layout."""
    return materialize(
        rows.repartition(parallelism(rows.sparkSession), key).sortWithinPartitions(key)
    )


def rfm_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group buyers into four clusters by RFM metrics and return them alongside the rule-based segments."""
    segments = Views(spark, source).segments.select("customer_id", *MEASURES, "segment")
    return clusters.cluster_buyers(as_doubles(segments, "monetary"))


def learned_recommendations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime.date = HISTORY_CUTOFF,
    top_n: int = 10,
) -> DataFrame:
    """Train and save a recommender on purchases before ``cutoff``, and recommend new products to each buyer."""
    outputs = Outputs(spark, output_dir)
    history = materialize(
        purchase_matrix(
            Views(spark, source).lines.filter(col("order_date") < cutoff.isoformat())
        )
    )
    model_dfs = tastes.fit(history)._asdict()
    reloaded = map_concurrently(
        spark,
        lambda name: outputs.publish(f"taste_model/{name}", model_dfs[name]),
        model_dfs,
    )
    return tastes.recommend(tastes.RecommenderModel(*reloaded), history, top_n)


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime.date = repeat_purchase.CUTOFF,
    horizon: int = repeat_purchase.HORIZON_MONTHS,
) -> DataFrame:
    """Train and save a model of repeat purchase within ``horizon`` months after ``cutoff``, and score all buyers."""
    shop = Views(spark, source)
    examples = materialize(
        repeat_purchase.build_examples(
            shop.sales, shop.reviews, shop.sessions, cutoff, horizon
        )
    )
    model = _save_and_reload(
        Outputs(spark, output_dir),
        "repeat_purchase_model",
        repeat_purchase.fit(examples),
    )
    return repeat_purchase.score(model, examples)


def review_rating_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts ratings from review text, and score sentiment for all reviews with text."""
    examples = _materialize_training_data(
        review_rating.examples(Views(spark, source).reviews), "review_id"
    )
    model = _save_and_reload(
        Outputs(spark, output_dir), "review_rating_model", review_rating.fit(examples)
    )
    return review_rating.score(model, examples)


def review_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a topic model on review text and report each topic's share and mean rating per product category."""
    shop = Views(spark, source)
    documents = materialize(topics.documents(shop.reviews, shop.products))
    return topics.report(topics.fit(documents), documents)
