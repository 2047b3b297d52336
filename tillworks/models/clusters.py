"""K-means clustering of customers by recency, frequency and monetary value (RFM).

MLlib's k-means samples its initial centroids per partition, so results depend on partitioning, and it does not accept
custom initial centroids. Here Lloyd's algorithm starts from the rule-based segments, which it can only improve on, and
all sums are exact, so results are deterministic. The first iterations run on grid cells to save passes over the data.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    log1p,
    rint,
    signum,
    struct,
)

from tillworks.operators.segmentation import MEASURES, SEGMENT_MIN_SCORES
from tillworks.sources.scratch import materialize

NUM_CLUSTERS = len(SEGMENT_MIN_SCORES)

_FEATURE_COLUMNS = tuple(f"{measure}_axis" for measure in MEASURES)
_FIXED_POINT_SCALE = 10**6
_MAX_ITERATIONS = 200

Centroids = Sequence[Sequence[float]]


def _with_scaled_features(segments: DataFrame) -> DataFrame:
    """Add each measure's signed log, standardized over all buyers and stored as a fixed-point integer (millionths)."""
    log_df = segments.withColumns(
        {
            feature: signum(measure) * log1p(F.abs(measure))
            for feature, measure in zip(_FEATURE_COLUMNS, MEASURES)
        }
    )
    decimal_cols = [col(feature).cast("decimal(12,9)") for feature in _FEATURE_COLUMNS]
    count, *feature_sums = log_df.agg(
        F.count("*"), *(struct(F.sum(x), F.sum(x * x)) for x in decimal_cols)
    ).first()

    def standardize(feature: str, sums: Row) -> Column:
        total, sum_squares = (Fraction(value or 0) for value in sums)
        scaled_stddev = math.sqrt(count * sum_squares - total * total)
        return rint(
            (col(feature) * count - float(total))
            * (_FIXED_POINT_SCALE / scaled_stddev if scaled_stddev else 0)
        ).cast("bigint")

    return materialize(
        log_df.withColumns(
            {
                feature: standardize(feature, sums)
                for feature, sums in zip(_FEATURE_COLUMNS, feature_sums)
            }
        )
    )


def _init_centroids_from_grid(points: DataFrame) -> Centroids:
    """Run Lloyd's algorithm on per-segment grid cells (33 per dimension, each 0.25 standard deviations wide)."""
    cell_keys = [
        expr(f"least(greatest(floor({feature} * 4 / {_FIXED_POINT_SCALE}), -16), 16)")
        for feature in _FEATURE_COLUMNS
    ]
    cells = sorted(
        points.groupBy("segment", *cell_keys)
        .agg(F.count("*"), *map(F.sum, _FEATURE_COLUMNS))
        .collect()
    )
    sizes = np.array([row[-4] for row in cells])
    means = np.array([row[-3:] for row in cells]) / sizes[:, None]
    labels = np.unique([row.segment for row in cells], return_inverse=True)[1]
    for _ in range(_MAX_ITERATIONS):
        centroids = np.array(
            [
                np.average(means[labels == k], 0, sizes[labels == k])
                for k in np.unique(labels)
            ]
        )
        labels, previous_labels = ((means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1), labels
        if (labels == previous_labels).all():
            break
    return centroids.tolist()


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``cluster`` id."""

    def build_distance_expr(cluster: int, centroid: Sequence[float]) -> str:
        distance = " + ".join(
            f"pow({feature} - {x!r}D, 2)"
            for feature, x in zip(_FEATURE_COLUMNS, centroid)
        )
        return f"struct({distance} AS distance, {cluster} AS cluster)"

    return expr(
        f"array_min(array({', '.join(build_distance_expr(*indexed_centroid) for indexed_centroid in enumerate(centroids))}))"
    )


def _assign_clusters(points: DataFrame, centroids: Centroids) -> Column:
    """Assign each point to a cluster, reseeding empty clusters at the point farthest from its nearest centroid."""
    while len(centroids) < NUM_CLUSTERS:
        distance, *farthest_point = points.select(
            F.max(struct(_nearest_centroid(centroids).distance, *_FEATURE_COLUMNS))
        ).first()[0]
        if distance < 0.25:
            break
        centroids = [*centroids, [float(x) for x in farthest_point]]
    return _nearest_centroid(centroids).cluster


def cluster_buyers(segments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Add ``cluster`` (0 to 3), such that at most a ``tolerance`` fraction of buyers are closer to another centroid."""
    points = _with_scaled_features(segments)
    if points.isEmpty():
        return segments.withColumn("cluster", lit(0))
    previous = lit(-1)
    current = _assign_clusters(points, _init_centroids_from_grid(points))
    for _ in range(_MAX_ITERATIONS):
        stats_df = points.groupBy(current.alias("cluster")).agg(
            F.count("*").alias("size"),
            count_if(previous != current).alias("arrived"),
            array(
                [F.sum(feature) / F.count("*") for feature in _FEATURE_COLUMNS]
            ).alias("mean"),
        )
        cluster_stats = sorted(stats_df.collect())
        converged = sum(row.arrived for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        )
        if converged and all(row.arrived < row.size for row in cluster_stats):
            break
        previous = current
        current = _assign_clusters(points, [row.mean for row in cluster_stats])
    return points.select(*segments.columns, previous.alias("cluster"))
