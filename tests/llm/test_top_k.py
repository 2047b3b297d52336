import random

import pytest

from tests.helpers import rows
from tests.llm.brute_force import exact_top_k
from tests.llm.corpus import table
from tillworks.llm import top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run_top_k(spark, queries, candidates, k, **tuning_options):
    return sorted(
        rows(
            top_k.top_k(
                table(spark, VECTORS_SCHEMA, queries),
                table(spark, VECTORS_SCHEMA, candidates),
                k,
                **tuning_options
            )
        )
    )


@pytest.mark.parametrize(("spread", "bin_bits"), [(0, 8), (1, 2), (60, 5), (2**28, 16)])
def test_top_k_is_exact_across_tiles_with_ties_and_large_scores(
    spark, spread, bin_bits
):
    rng = random.Random(spread)
    vectors = [
        (n * 7 - 300, [rng.randint(-spread, spread) for _ in range(4)])
        for n in range(90)
    ]
    vectors += [(1000 + n, vectors[0][1]) for n in range(45)]
    actual = run_top_k(
        spark, vectors[::3], vectors, 7, bin_bits=bin_bits, block_rows=25
    )
    assert actual == exact_top_k(vectors[::3], vectors, 7)


def test_top_k_handles_fewer_than_k_candidates_with_short_duplicate_and_invalid_rows(
    spark,
):
    valid_rows = [(1, [2, -3]), (2, [5]), (2, [5]), (3, []), (4, [-1, -1, 9])]
    data = [*valid_rows, (None, [1, 1]), (5, None), (6, [1, None]), (7, [2**40])]
    assert run_top_k(spark, data, data, 20, block_rows=1) == exact_top_k(
        valid_rows, valid_rows, 20
    )
    assert (
        run_top_k(spark, valid_rows[:1], valid_rows[:1], 20)
        == run_top_k(spark, valid_rows, [], 20)
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    embedding = [0.5, -0.001, 0.999, float("nan"), float("-inf"), 3e38, None]
    quantized_df = table(spark, "embedding array<float>", [(embedding,)]).select(
        top_k.quantize("embedding", 64)
    )
    assert rows(quantized_df) == [([32, -1, 63, None, None, None, None],)]
