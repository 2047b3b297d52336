"""Repeat purchase prediction from a customer's orders, ratings and web activity before a cutoff date."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    datediff,
    expr,
    lit,
)

from tillworks.models.holdout import is_held_out

CUTOFF = datetime.date(2024, 10, 1)
HORIZON_MONTHS = 3

# Maps each feature to a SQL expression over the customer's history. Ages are in days before the cutoff.
FEATURES = {
    "log_orders": "ln(orders)",
    "log_orders_last_quarter": "log1p(orders_last_quarter)",
    "log_orders_last_year": "log1p(orders_last_year)",
    "log_fading_orders": "log1p(fading_orders)",
    "log_recency": "ln(recency)",
    "recency_years": "recency / 365",
    "log_tenure": "ln(tenure)",
    "log_spend": "log1p(greatest(double(spend), 0))",
    "has_rated": "double(mean_rating IS NOT NULL)",
    "rating_above_middle": "coalesce(mean_rating - 3, 0)",
    "log_sessions": "log1p(coalesce(sessions, 0))",
    "log_sessions_last_quarter": "log1p(coalesce(sessions_last_quarter, 0))",
    "log_fading_sessions": "log1p(coalesce(fading_sessions, 0))",
}


def build_examples(
    sales: DataFrame,
    reviews: DataFrame,
    sessions: DataFrame,
    cutoff: datetime.date = CUTOFF,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build one labelled example per customer who ordered before ``cutoff``.

    Only the ``bought_again`` label uses data from the cutoff date onward.
    """
    cutoff_date = lit(cutoff.isoformat()).cast("date")

    def with_age(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter("customer_id IS NOT NULL").withColumn(
            "age", datediff(cutoff_date, col(date_col).cast("date"))
        )

    in_horizon = (col("order_date") >= cutoff_date) & (
        col("order_date") < add_months(cutoff_date, horizon_months)
    )
    order_stats = (
        with_age(sales, "order_date")
        .withColumn("age", expr("IF(age > 0, age, NULL)"))
        .groupBy("customer_id")
        .agg(
            bool_or(in_horizon).alias("bought_again"),
            expr("count(age) AS orders"),
            expr("count_if(age <= 92) AS orders_last_quarter"),
            expr("count_if(age <= 365) AS orders_last_year"),
            expr("sum(exp(-age / 180)) AS fading_orders"),
            expr("min(age) AS recency"),
            expr("max(age) AS tenure"),
            expr("sum(IF(age > 0, net_revenue, 0)) AS spend"),
        )
        .filter("orders > 0")
    )
    rating_stats = (
        with_age(reviews, "review_date")
        .filter("age > 0 AND rating BETWEEN 1 AND 5")
        .groupBy("customer_id")
        .agg(avg("rating").alias("mean_rating"))
    )
    session_stats = (
        with_age(sessions, "session_date")
        .filter("age > 0")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(age <= 92) AS sessions_last_quarter"),
            expr("sum(exp(-age / 45)) AS fading_sessions"),
        )
    )
    history = order_stats.join(rating_stats, "customer_id", "left").join(
        session_stats, "customer_id", "left"
    )
    features = [expr(expression).alias(name) for name, expression in FEATURES.items()]
    return history.select(
        "customer_id",
        is_held_out("customer_id").alias("held_out"),
        "bought_again",
        *features,
    )


def fit(examples: DataFrame, regularization: float = 0.01) -> PipelineModel:
    """Fit a logistic regression on the training split, or return a constant model if either class is missing."""
    train_df = examples.filter("NOT held_out").withColumn(
        "label", col("bought_again").cast("double")
    )
    positive_rate = train_df.select(coalesce(avg("label"), lit(0.0))).first()[0]
    if positive_rate in (0, 1):
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {positive_rate}D AS probability FROM __THIS__"
                )
            ]
        )
    classifier = LogisticRegression(
        regParam=regularization, tol=1e-4, maxIter=50, probabilityCol="chances"
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            classifier,
        ]
    ).fit(train_df)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    predictions = model.transform(examples)
    if "chances" in predictions.columns:
        predictions = predictions.withColumn(
            "probability", vector_to_array("chances")[1]
        )
    return predictions.select("customer_id", "held_out", "bought_again", "probability")
