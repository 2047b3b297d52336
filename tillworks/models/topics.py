"""Extract topics from review text using the anchor-word topic model of Arora et al. (ICML 2013).

Each word has a co-occurrence profile, hashed to a fixed dimension. Each topic has an anchor word that is unique to it,
and every other word is a mixture of topics. Word profiles stay distributed: only a few vectors per topic are collected
to the driver, and the iterative steps do not rescan the reviews.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
    zip_with,
)

from tillworks.distributed.joins import HotKeys, join_group_stats
from tillworks.distributed.ranking import top_n_per_group
from tillworks.functions.numeric import safe_divide
from tillworks.functions.text import words
from tillworks.operators.cleaning import reviews_with_text
from tillworks.sources.scratch import materialize

PROFILE_DIM = 2048

_WORD_BATCH_SIZE = 512

# Pickle this module by value so that tasks can run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def documents(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each text review's rating, product category and distinct ``words``, excluding short and stop words."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    tokens = F.filter(
        array_except(words("review_text"), stop_words), lambda word: length(word) > 2
    )
    text_reviews = reviews_with_text(reviews)
    categories = products.select("product_id", "category")
    categorized = HotKeys(text_reviews, "product_id").join(
        text_reviews, categories, "product_id", "review_id", "left"
    )
    return categorized.select("review_id", "category", "rating", tokens.alias("words"))


def _profiles(corpus: DataFrame) -> DataFrame:
    """Compute each word's document frequency (``usage``), hash bucket (``slot``) and co-occurrences per bucket."""
    buckets = f"transform(words, word -> pmod(xxhash64(word), {PROFILE_DIM}))"
    return (
        corpus.selectExpr(
            f"array_append({buckets}, NULL) AS slots", "explode(words) AS word"
        )
        .selectExpr("word", "explode(slots) AS other")
        .groupBy("word", "other")
        .count()
        .groupBy("word", pmod(xxhash64("word"), lit(PROFILE_DIM)).alias("slot"))
        .agg(
            expr("max(IF(other IS NULL, count, 0)) AS usage"),
            expr(
                "collect_list(IF(other IS NULL, NULL, struct(other, count))) AS company"
            ),
        )
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1e-300)


def _fit_mixture_weights(
    profiles: np.ndarray, components: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Fit each profile as a non-negative mixture of ``components`` using multiplicative least-squares updates."""
    target = profiles @ components.T
    gram_matrix = components @ components.T
    weights = np.ones_like(target)
    for _ in range(num_iterations):
        weights *= target / np.maximum(weights @ gram_matrix, 1e-300)
    return _normalize_rows(weights)


class _Vocabulary:
    """Distributed operations on word profiles, processed in batches of a few hundred within each task.

    Each batch provides the profiles, normalized to sum to 1, and each word's mass: its document frequency minus one,
    multiplied by its weight.
    """

    def __init__(self, corpus: DataFrame, common_word_threshold: float):
        self._profiles = materialize(_profiles(corpus))
        num_docs = corpus.count()
        bucket_freq = np.zeros(PROFILE_DIM)
        for bucket, doc_freq in self._profiles.groupBy("slot").sum("usage").collect():
            bucket_freq[bucket] = doc_freq

        def weight(doc_freq: np.ndarray) -> np.ndarray:
            return 1 / (1 + (doc_freq / num_docs / common_word_threshold) ** 6)

        def unpack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
            for batch in batches:
                for chunk in (
                    batch.slice(start, _WORD_BATCH_SIZE)
                    for start in range(0, len(batch), _WORD_BATCH_SIZE)
                ):
                    doc_freq = chunk["usage"].to_numpy()
                    self_idx = (np.arange(len(chunk)), chunk["slot"].to_numpy())
                    buckets, counts = (
                        field.to_numpy()
                        for field in chunk["company"].flatten().flatten()
                    )
                    cooc = np.zeros((len(chunk), PROFILE_DIM))
                    cooc[
                        chunk["company"].value_parent_indices().to_numpy(), buckets
                    ] = counts
                    # A word always co-occurs with itself. Use its rate in the reviews of co-occurring words instead.
                    cooc[self_idx] -= doc_freq
                    cooc[self_idx] += doc_freq * (
                        _normalize_rows(cooc) * cooc / np.maximum(bucket_freq, 1)
                    ).sum(axis=1)
                    stats = chunk.select(["word", "usage"]).append_column(
                        "weight", pa.array(weight(doc_freq))
                    )
                    yield stats, _normalize_rows(cooc * weight(bucket_freq)), (
                        (doc_freq - 1) * weight(doc_freq)
                    )[:, None]

        self._unpack = unpack

    def each(self, transform_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Return ``(word, usage, weight, vector)``, where ``vector`` is the word's output row from ``transform_fn``."""
        unpack = self._unpack

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stats, profiles, _ in unpack(batches):
                yield stats.append_column(
                    "vector",
                    pa.array(list(transform_fn(profiles)), pa.list_(pa.float64())),
                )

        schema = "word string, usage bigint, weight double, vector array<double>"
        return materialize(self._profiles.mapInArrow(transform_partition, schema))

    def weighted_sums(
        self, num_sums: int, weight_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return ``num_sums`` sums of all profiles, each weighted by word mass and a column from ``weight_fn``."""
        unpack = self._unpack

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(
                    (weight_fn(profiles) * mass).T @ profiles
                    for _, profiles, mass in unpack(batches)
                )
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "value": sums[sums != 0].astype(float)}
            )

        partial_sums = self._profiles.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        indices, values = (
            column.to_numpy()
            for column in partial_sums.groupBy("cell").sum("value").toArrow().columns
        )
        return (
            np.bincount(indices, values, num_sums * PROFILE_DIM)
            .reshape(num_sums, PROFILE_DIM)
            .astype(float)
        )


def _compute_principal_components(
    vocabulary: _Vocabulary, num_components: int
) -> np.ndarray:
    """Compute the profiles' principal components by subspace iteration. The remaining directions are mostly noise."""
    basis = np.random.default_rng(0).normal(size=(2 * num_components, PROFILE_DIM))
    for _ in range(3):
        subspace = vocabulary.weighted_sums(
            len(basis), lambda profiles, basis=basis: profiles @ basis.T
        )
        _, singular_values, basis = np.linalg.svd(subspace, full_matrices=False)
    return basis[:num_components] * (singular_values[:num_components, None] > 1e-9)


def _select_anchor_vectors(
    word_vectors: DataFrame, num_topics: int
) -> list[np.ndarray]:
    """Greedily select up to ``num_topics`` word vectors by largest mass-weighted squared Gram-Schmidt residual."""
    anchors, directions = [], []
    squared_residual = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    for _ in range(num_topics):
        scored = word_vectors.withColumn(
            "score", F.round((col("usage") - 1) * col("weight") * squared_residual, 9)
        )
        best = scored.filter("score > 0").orderBy(desc("score"), "word").first()
        if best is None:
            break
        anchors.append(np.array(best.vector))
        residual = anchors[-1] - sum(
            anchors[-1] @ direction * direction for direction in directions
        )
        directions.append(residual / np.linalg.norm(residual))
        dot_terms = zip_with("vector", lit(directions[-1]), lambda x, y: x * y)
        squared_residual -= aggregate(dot_terms, lit(0.0), lambda acc, x: acc + x) ** 2
    return anchors


def fit(
    corpus: DataFrame, num_topics: int = 8, common_word_threshold: float = 0.15
) -> DataFrame:
    """Return ``(word, usage, weight, blend)`` per word, where ``blend`` is its mixture of up to ``num_topics`` topics.

    No words are dropped, but those whose share of reviews is well above ``common_word_threshold``, such as boilerplate,
    are downweighted. There are no topics if no repeated word co-occurs with another word. ``corpus`` is read twice.
    """
    vocabulary = _Vocabulary(corpus, common_word_threshold)
    basis = _compute_principal_components(vocabulary, 2 * num_topics)
    anchors = np.reshape(
        _select_anchor_vectors(
            vocabulary.each(lambda profiles: profiles @ basis.T), num_topics
        ),
        (-1, len(basis)),
    )
    topics = _normalize_rows(np.maximum(anchors @ basis, 0))
    # Re-estimate each topic from all of its words to average out the noise in its anchor.
    for _ in range(2):
        topics = _normalize_rows(
            vocabulary.weighted_sums(
                len(topics),
                lambda rows, topics=topics: _fit_mixture_weights(rows, topics) ** 4,
            )
        )
    return vocabulary.each(
        lambda profiles: _fit_mixture_weights(profiles, topics)
    ).withColumnRenamed("vector", "blend")


def report(model: DataFrame, corpus: DataFrame, num_terms: int = 8) -> DataFrame:
    """Return the top terms, review count, share and mean rating for each category and topic.

    A review's topic mixture is the weighted mean of its words' mixtures, and weights its contribution to each topic's
    share and rating. ``num_reviews`` counts it only under its dominant topic. Reviews with no topic words are reported
    under a null topic.
    """
    topic_words = model.filter("array_max(blend) > 0")
    word_shares = topic_words.selectExpr(
        "word", "usage * weight AS mass", "posexplode(blend) AS (topic, part)"
    )
    top_terms = (
        top_n_per_group(
            word_shares,
            ["topic"],
            [F.round(expr("mass * part"), 9).desc(), "word"],
            num_terms,
        )
        .groupBy("topic")
        .agg(expr("sort_array(collect_list(struct(rank_no, word))).word AS top_terms"))
    )

    review_words = corpus.select("review_id", explode("words").alias("word"))
    num_topics = model.select(F.max(size("blend"))).first()[0] or 0
    mixture = array(
        [
            expr(f"sum(weight * blend[{topic}]) / sum(weight)")
            for topic in range(num_topics)
        ]
    )
    joined = HotKeys(review_words, "word").join(
        review_words, topic_words, "word", "review_id"
    )
    topic_stats = materialize(
        corpus.join(
            joined.groupBy("review_id").agg(mixture.cast("array<double>").alias("mix")),
            "review_id",
            "left",
        )
        .selectExpr("*", "array_position(mix, array_max(mix)) - 1 AS main")
        .selectExpr(
            "category", "rating", "main", "posexplode_outer(mix) AS (topic, weight)"
        )
        .fillna({"weight": 1.0})
        .groupBy("category", "topic")
        .agg(
            expr("count_if(topic <=> main) AS num_reviews"),
            F.sum("weight").alias("weight"),
            expr(
                "try_divide(sum(weight * rating), sum(IF(rating IS NULL, 0, weight))) AS avg_rating"
            ),
        )
    )
    totals = topic_stats.groupBy("category").agg(
        F.sum("weight").alias("category_weight")
    )
    share = safe_divide("weight", "category_weight").alias("share")
    summary = join_group_stats(topic_stats, totals, ["category"]).join(
        top_terms, "topic", "left"
    )
    return summary.select(
        "category", "topic", "top_terms", "num_reviews", share, "avg_rating"
    )
