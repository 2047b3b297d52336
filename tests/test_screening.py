"""Check that pruning candidates on quantized similarities shuffles far fewer rows without changing top results or scores."""

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df, task_loads
from tillworks.distributed import varints
from tillworks.operators.similarity import SimilarityModel


def test_varints_of_every_length_round_trip():
    values = np.array(
        [
            0,
            -1,
            -(2**63),
            *(2**bits - offset for bits in range(1, 63) for offset in (0, 1)),
            2**63 - 1,
        ]
    )
    assert varints.decode(varints.encode(values)[0])[0].tolist() == values.tolist()


def test_scoring_saved_similarities_does_not_shuffle_one_row_per_pair(spark):
    all_pairs = spark.range(200 * 200).selectExpr(
        "id div 200 AS product_a", "id % 200 AS product_b"
    )
    pairs = all_pairs.filter("product_a < product_b").selectExpr(
        "*", "1 / (product_b - product_a) AS similarity"
    )
    purchases = create_df(
        spark, "row bigint, product_id bigint, units bigint", [(7, 0, 2), (7, 1, 3)]
    )
    with task_loads(spark) as task_metrics:
        assert_rows_equal(
            SimilarityModel(pairs).best_additions(purchases, 1), [(7, 2, 4.0, 1)]
        )
    assert sum(shuffled for _, shuffled in task_metrics) < pairs.count() / 4
