import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tillworks.llm import anchors, substrings


def assert_matches_brute_force(spark, texts, window, partitions=3):
    marked = substrings.mark_repeats(documents(spark, texts, partitions), window)
    expected = brute_force.remove_repeated_windows(texts, window)
    result = collect_by_id(marked, "n_words", "n_removed", "kept_text")
    assert {
        doc_id: brute_force.split_words(kept_text)
        for doc_id, (*_, kept_text) in result.items()
    } == expected
    assert all(
        n_words - n_removed == len(expected[doc_id])
        for doc_id, (n_words, n_removed, _) in result.items()
    )
    assert any(n_removed for _, n_removed, _ in result.values())


@pytest.mark.parametrize(
    ("window", "letters", "partitions"),
    [(1, 3000, 2), (2, 90, 1), (7, 5, 4), (8, 4, 40), (20, 2, 1), (20, 2, 40)],
)
def test_finds_all_repeats_when_blocks_occur_in_many_contexts(
    spark, window, letters, partitions
):
    rng = random.Random(window)
    ids = rng.sample(range(-(2**61), 2**61), 150)
    texts = {
        doc_id: " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(90)))
        for doc_id in ids
    }
    assert_matches_brute_force(spark, texts, window, partitions)


@pytest.mark.parametrize("partitions", [1, 6, 60])
def test_deduplicates_texts_spliced_from_other_documents(spark, partitions):
    rng = random.Random(partitions)
    word_lists = [[f"w{n}" for n in range(80)]]
    for i in range(200):
        word_lists.append([])
        for source in rng.choices(word_lists[:-1], k=3):
            start = rng.randrange(len(source))
            word_lists[-1] += [
                *source[start : start + rng.randint(8, 45)],
                *[f"own{i}"] * rng.randrange(3),
            ]
    assert_matches_brute_force(
        spark,
        dict(zip(rng.sample(range(999), 201), map(" ".join, word_lists))),
        20,
        partitions,
    )


def test_handles_edge_case_periodic_and_long_texts(spark):
    long_text = random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 19,
        "li " * 21,
        "ding dong " * 5000,
        long_text,
        f"new {long_text[700_000:]} end",
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), 20)


def test_repeat_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = documents(
        spark, ["a b c d e f g", "x\n\nb  c d\te f\n y  z", "c d e f", None]
    )
    assert collect_by_id(substrings.mark_repeats(docs, 4), "repeats")[1] == [
        {"start": 1, "end": 6}
    ]
    assert_rows_equal(
        substrings.remove_repeats(docs, 4),
        [(0, "a b c d e f g"), (1, "x\n\ny  z"), (3, None)],
    )


def test_handles_null_and_duplicate_ids(spark):
    data = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d e"),
        (2, "p q r s t"),
        (2, "p q r s u"),
    ]
    marked = substrings.mark_repeats(table(spark, DOCUMENTS_SCHEMA, data), 4)
    assert_rows_equal(
        marked.select("doc_id", "n_removed"),
        [(1, 0), (1, 0), (None, 4), (2, 0), (2, 4)],
    )


def test_salting_sends_one_probe_per_batch_to_hot_key_shard():
    probes = np.array([(77, doc, 0, 0) for doc in range(1000)])
    first_keys, second_keys = (
        anchors._salt_duplicate_probes(batch)[:, 0]
        for batch in (probes[:500], probes[500:])
    )
    assert np.isin(first_keys, second_keys).sum() == 1
