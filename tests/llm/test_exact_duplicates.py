import itertools

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tillworks.llm import exact_duplicates


def expected_groups(texts):
    groups = [
        [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        for text in texts
    ]
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in enumerate(groups)
    }


def run_exact_dedup(spark, texts, block_bytes):
    result = exact_duplicates.mark_exact_duplicates(
        documents(spark, texts), block_bytes
    )
    return collect_by_id(result, "keep_id", "group_size", "kept")


def test_distinguishes_all_short_texts_over_two_letter_alphabet(spark):
    """These texts share a few hot blocks and differ only in block order and count."""
    texts = [
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("aé", repeat=size)
    ]
    texts += [*texts[::3], *EDGE_CASE_TEXTS[:5]]
    assert run_exact_dedup(spark, texts, block_bytes=3) == expected_groups(texts)


def test_long_texts_differing_by_one_byte_are_not_duplicates(spark):
    text = random_text(1, 200_000)
    texts = [
        text,
        text + " ",
        text[:-1] + "!",
        text[:500_000] + "!" + text[500_001:],
        text.upper(),
        text,
    ]
    assert run_exact_dedup(spark, texts, block_bytes=2**16) == expected_groups(texts)


def test_block_ids_do_not_collide_with_single_shard(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_SHARDS", 1)
    texts = [random_text(seed % 30, 2) for seed in range(50)]
    assert run_exact_dedup(spark, texts, block_bytes=5) == expected_groups(texts)


def test_handles_null_and_duplicate_ids(spark):
    data = [(1, "abc"), (1, "abc"), (None, "abc"), (1, "abd"), (None, "x"), (None, "x")]
    docs = table(spark, DOCUMENTS_SCHEMA, data)
    expected = [
        (1, 3, True),
        (1, 3, True),
        (1, 3, False),
        (1, 1, True),
        (None, 2, True),
        (None, 2, True),
    ]
    assert_rows_equal(
        exact_duplicates.mark_exact_duplicates(docs, 2),
        [row + result for row, result in zip(data, expected)],
    )
    assert_rows_equal(
        exact_duplicates.drop_exact_duplicates(docs),
        [(1, "abc"), (1, "abd"), (None, "x")],
    )


@pytest.mark.usefixtures("many_partitions")
def test_block_id_assignment_spreads_hot_key_across_tasks_without_python_udfs(spark):
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    block_ids = exact_duplicates._assign_block_ids(docs, 1024)
    partition_counts = rows(
        block_ids.groupBy(spark_partition_id()).agg(count_if(col("name") != 0))
    )
    assert max(count for _, count in partition_counts) < 5000
    assert "Python" not in block_ids._jdf.queryExecution().executedPlan().toString()
