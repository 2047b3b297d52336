import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests import brute_force
from tests.helpers import assert_rows_equal, create_df, rows
from tillworks.distributed.components import connected_components
from tillworks.distributed.concurrency import map_concurrently
from tillworks.distributed.quantiles import exact_percentiles
from tillworks.distributed.ranking import running_totals, top_n_per_group
from tillworks.distributed.tiles import co_occurrences, find_oversized_groups
from tillworks.distributed.top_scores import TuningConfig, top_scores


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "one": [3.5],
        "two far apart": [-1e9, 1e9],
        "mostly tied": [7.0] * 300 + [rng.uniform(0, 9) for _ in range(100)],
        "crowded": [rng.uniform(100, 110) for _ in range(3000)],
        "one band": [1000 + rng.random() / 1000 for _ in range(101)],
        None: [rng.lognormvariate(0, 5) * rng.choice([-1, 0, 1]) for _ in range(500)],
    }
    df = create_df(
        spark,
        "g string, x double",
        [(name, x) for name, values in groups.items() for x in [*values, None]],
    )
    percentiles = [0, 1, 20, 25, 50, 99, 100]
    actual = dict(exact_percentiles(df, ["x"], percentiles, ["g"]).collect())
    assert actual == {
        name: pytest.approx(list(np.percentile(values, percentiles)))
        for name, values in groups.items()
    }


def test_decimal_percentiles_are_interpolated_exactly(spark):
    df = create_df(
        spark,
        "x decimal(38,4), n int",
        [("0.0001", 1), ("0.0002", 2), ("98765432109876543210.0003", 4)],
    )
    amounts, counts = exact_percentiles(df, ["x", "n"], [20, 75]).first()
    assert amounts == [Decimal("0.00014"), Decimal("49382716054938271605.00025")]
    assert counts == [Decimal("1.4"), 3]


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(2)
    data = [
        (rng.choice(["hot"] * 8 + ["cold", None]), key, rng.randint(-5, 9))
        for key in range(600)
    ]
    expected = []
    for group in ("hot", "cold", None):
        sorted_rows = sorted(
            (row for row in data if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        cumulative_sums = itertools.accumulate(row[2] for row in sorted_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(
                zip(sorted_rows, cumulative_sums), start=1
            )
        ]
    df = create_df(spark, "g string, id int, x int", data)
    assert_rows_equal(
        running_totals(
            df, [desc("x"), "id"], {"place": lit(1), "sum": col("x")}, ["g"]
        ),
        expected,
    )


def test_top_n_per_group_is_exact_for_large_limit(spark):
    df = spark.range(5000).selectExpr("id < 4000 AS g", "id")
    expected = [(True, key, key + 1) for key in range(1500)] + [
        (False, 4000 + key, key + 1) for key in range(1000)
    ]
    assert_rows_equal(top_n_per_group(df, ["g"], ["id"], 1500), expected)


def test_co_occurrences_emits_each_pair_once_across_tiles(spark):
    group_sizes = {1: 1, 2: 2, 3: 5, 4: 43}
    entries_df = create_df(
        spark,
        "g int, m int",
        [
            (group, member)
            for group, size in group_sizes.items()
            for member in range(size)
        ],
    )
    expected = [
        (group, *pair)
        for group, size in group_sizes.items()
        for pair in itertools.combinations(range(size), 2)
    ]
    assert_rows_equal(
        co_occurrences(entries_df, "g", "m", tile_side=4).selectExpr(
            "g", "a.m AS a", "b.m AS b"
        ),
        expected,
    )


def test_group_is_oversized_when_pair_count_exceeds_total_rows(spark):
    assert (
        find_oversized_groups(spark.range(9000).selectExpr("id div 900 AS g"), "g")
        is None
    )
    assert rows(
        find_oversized_groups(
            spark.range(9000).selectExpr("IF(id < 3000, -1, id) AS g"), "g"
        )
    ) == [(-1,)]


@pytest.mark.parametrize("edges_per_chunk", [16, 10**6])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_chunk):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(2**63 - 1, node) for node in range(1000, 1200)]
    random_edges = [(-rng.randint(1, 200), -rng.randint(1, 200)) for _ in range(90)]
    edges = chain_edges + hub_edges + random_edges + [(5000, 5000)]
    actual = rows(
        connected_components(
            create_df(spark, "src bigint, dst bigint", edges), edges_per_chunk
        )
    )
    nodes = set(itertools.chain(*edges))
    assert len(actual) == len(nodes)
    assert brute_force.group_by_label(actual) == brute_force.find_components(
        nodes, edges
    )


@pytest.mark.parametrize("levels", [2, 1000], ids=["many ties", "few ties"])
@pytest.mark.parametrize("growth", [2, 8])
def test_top_scores_match_dense_matrix_product(spark, levels, growth):
    rng = np.random.default_rng(levels)
    weights = (
        rng.integers(1, levels + 1, (40, 12)) * (rng.random((40, 12)) < 0.3) / levels
    )
    strengths = (
        rng.integers(1, levels + 1, (12, 90))
        * (rng.random((12, 90)) < rng.random((12, 1)))
        / levels
    )
    exclusion_mask = rng.random((40, 90)) < rng.random((40, 1))
    scores = np.where(exclusion_mask, 0, weights @ strengths)
    expected = [
        (row, int(item), float(scores[row, item]), rank)
        for row in range(40)
        for rank, item in enumerate(
            np.argsort(-scores[row].round(9), kind="stable")[:2], start=1
        )
        if scores[row, item] > 0
    ]

    def to_sparse_df(matrix, schema):
        return create_df(
            spark,
            schema,
            [(i, j, float(matrix[i, j])) for i, j in zip(*matrix.nonzero())],
        )

    result_df = top_scores(
        to_sparse_df(weights, "row bigint, via bigint, weight double"),
        to_sparse_df(strengths, "via bigint, item bigint, strength double"),
        to_sparse_df(exclusion_mask, "row bigint, item bigint, flag double").drop(
            "flag"
        ),
        limit=2,
        effort=TuningConfig(first_depth=4, terms_per_shard=12, depth_growth=growth),
    )
    assert_rows_equal(result_df, expected)


def test_map_concurrently_finishes_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: results.append(1 / x), range(20))
    assert len(results) == 19
