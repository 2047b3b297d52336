import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    random_words,
    table,
)
from tillworks.llm import minhash, near_duplicates


def run_near_dedup(spark, texts, width=3, threshold_pct=85):
    marked = near_duplicates.mark_near_duplicates(
        documents(spark, texts), width, threshold_pct / 100
    )
    result = collect_by_id(marked, "n_shingles", "component_id", "kept")
    assert all(
        is_kept == (doc_id == component_id)
        for doc_id, (_, component_id, is_kept) in result.items()
    )
    return {doc_id: values[:2] for doc_id, values in result.items()}


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(size):
    texts = [
        " ".join(f"{pair}-{n + shift}" for n in range(size))
        for pair in range(200)
        for shift in (0, size // 4)
    ]
    signatures = minhash.compute_signatures(
        *minhash.build_shingle_sets(pa.array(texts), 1), bins=180
    )
    assert signatures.all() and np.mean(
        signatures[::2] == signatures[1::2]
    ) == pytest.approx(0.6, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([random_text(seed, seed % 9) for seed in range(3000)])
    assert (
        minhash.sketch(texts, 3, 30)["buckets"][5:9]
        == minhash.sketch(texts[5:9], 3, 30)["buckets"]
    )


def test_handles_edge_case_texts_casing_and_threshold_boundary(spark):
    long_text = random_text(1, 250_000)
    words = [f"w{n}" for n in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a\tB ",
        "a b a",
        long_text,
        f"{long_text} more",
    ]
    texts = dict(
        enumerate([*texts, " ".join(words), " ".join(words[:19]), " ".join(words[4:])])
    )
    result = run_near_dedup(spark, texts)
    assert result == brute_force.near_duplicate_groups(texts, 3, 85)
    original, at_threshold, below_threshold = (
        result[len(texts) - offset] for offset in (3, 2, 1)
    )
    assert (original[0], at_threshold) == (20, (17, original[1])) and below_threshold[
        1
    ] != original[1]


@pytest.mark.parametrize(("width", "percent", "side"), [(3, 85, 1024), (5, 80, 4)])
def test_finds_edges_between_star_graph_leaves(
    spark, monkeypatch, width, percent, side
):
    """Edits accumulate over successive copies, so LSH buckets contain texts on both sides of the threshold."""
    monkeypatch.setattr(near_duplicates, "_SIDE_SETS", side)
    rng = random.Random(width)
    variants = [random_words(0, 150)]
    for i in range(120):
        variants.append(list(rng.choice(variants)))
        for position in rng.sample(range(150), rng.choice([1, 3, 5, 6])):
            variants[-1][position] = f"edit{i % 40}"
    texts = dict(
        zip(rng.sample(range(-500, 500), len(variants)), map(" ".join, variants))
    )
    expected = brute_force.near_duplicate_groups(texts, width, percent)
    assert 20 < len({component_id for _, component_id in expected.values()}) < 100
    assert run_near_dedup(spark, texts, width, percent) == expected


def test_large_near_duplicate_and_template_groups_need_few_comparisons(
    spark, monkeypatch
):
    verify_edges = near_duplicates._confirmed
    link_leaves = near_duplicates._links_between_tips
    comparison_counts = []

    def make_spy(compare):
        return lambda edges, *args: comparison_counts.append(edges.count()) or compare(
            edges, *args
        )

    monkeypatch.setattr(near_duplicates, "_confirmed", make_spy(verify_edges))
    monkeypatch.setattr(near_duplicates, "_links_between_tips", make_spy(link_leaves))
    similar_texts = [f"{random_text(1, 100)} copy{n}" for n in range(2000)]
    templated_texts = [
        " ".join(
            [random_text(2, 100), *(f"field{n // 2}-{i}" for i in range(12 + n % 2))]
        )
        for n in range(2000)
    ]
    component_ids = [
        component_id
        for _, (_, component_id) in sorted(
            run_near_dedup(spark, similar_texts + templated_texts).items()
        )
    ]
    assert component_ids == [0] * 2000 + [n - n % 2 for n in range(2000, 4000)]
    assert comparison_counts[0] < 20 * 4000 and comparison_counts[1:] == [0]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a = random_text(1, 60)
    text_b = random_text(2, 60)
    data = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, f"{text_a} end"),
        (5, text_b),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduplicated = near_duplicates.drop_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, data)
    )
    assert_rows_equal(
        deduplicated, [(5, text_a), (5, text_b), (None, "alone"), (8, None), (9, "")]
    )
