import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import read_input_rows, records, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
)
from tillworks.llm import byte_pairs, packing, queries
from tillworks.llm.chunks import read_vocabulary

TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\r,|'stàaé×1\u00a0\u0085\u2003\x1c", "<|endoftext|>"]
) | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return read_vocabulary(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference = Tokenizer.from_buffer(tokenizer)
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def by_word(tokenizer):
    merges = byte_pairs.build_merge_table(tokenizer)
    assert merges is not None
    return byte_pairs.make_encoder(tokenizer, merges)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1))
def test_per_word_tokenization_matches_reference_tokenizer(by_word, ids_of, texts):
    assert by_word(pa.array(texts))[0].tolist() == [
        token for text in texts for token in ids_of(text)[:-1]
    ]


def test_bpe_merges_match_reference_for_random_token_combinations(
    tokenizer, by_word, ids_of, monkeypatch
):
    monkeypatch.setattr("tillworks.llm.chunks._CACHE_BYTES", 1)
    reference = Tokenizer.from_buffer(tokenizer)
    rng = random.Random(1)
    subwords = [reference.decode([token_id]).strip() for token_id in range(50_256)] + [
        *"aaééжя×"
    ] * 3000
    for _ in range(2):
        text = " ".join(
            "".join(rng.choices(subwords, k=rng.randint(1, 4))) for _ in range(40_000)
        )
        assert by_word(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer_bytes = read_vocabulary("word_bpe_49k.json")
    text = "It's  MADE up, for\nthe test."
    sequences = records(
        packing.decompose(documents(spark, [text]), tokenizer_bytes, 7).orderBy("start")
    )
    expected = (
        Tokenizer.from_buffer(tokenizer_bytes)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(b"".join(seq["ids"] for seq in sequences), "<u4").tolist() == [
        *expected,
        7,
    ]


def test_sequence_lengths_follow_binary_decomposition_of_token_count(
    spark, tokenizer, ids_of
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 77), random_text(2, 250_000)]
    packed = records(
        packing.pack(documents(spark, texts), tokenizer, 0, max_length=64).orderBy(
            "start"
        )
    )
    for doc_id, ids in enumerate(map(ids_of, texts)):
        doc_sequences = [seq for seq in packed if seq["doc_id"] == doc_id]
        expected_lengths = [64] * (len(ids) // 64) + [
            size for size in (32, 16, 8, 4, 2, 1) if len(ids) & size
        ]
        assert [seq["length"] for seq in doc_sequences] == expected_lengths
        assert [seq["start"] for seq in doc_sequences] == [
            0,
            *np.cumsum(expected_lengths[:-1]),
        ]
        assert (
            np.frombuffer(b"".join(seq["ids"] for seq in doc_sequences), "<u4").tolist()
            == ids
        )
        assert {(seq["doc_tokens"], seq["offset"]) for seq in doc_sequences} == {
            (len(ids), 0)
        }
    sequence_ids, lengths = zip(
        *sorted((seq["sequence_id"], seq["length"]) for seq in packed)
    )
    assert list(sequence_ids) == list(range(len(packed))) and list(lengths) == sorted(
        lengths, reverse=True
    )


def test_sequence_ids_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark, tokenizer
):
    data = [
        (1, "same row"),
        (1, "same row"),
        (None, "no id"),
        *((n, random_text(n, n)) for n in range(2, 40)),
    ]
    single_partition, multi_partition = (
        rows(
            packing.pack(table(spark, DOCUMENTS_SCHEMA, data, partitions), tokenizer, 0)
        )
        for partitions in (1, 5)
    )
    assert single_partition == multi_partition and len(
        {row[5] for row in single_partition}
    ) == len(single_partition)


def test_max_length_must_be_power_of_two(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose(documents(spark, []), tokenizer, 0, max_length=1000)


def test_query_checksums_every_token_once(spark, small_data, ids_of):
    tokens = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_input_rows(small_data, "documents")
    }
    packed = rows(queries.packed_sequences(spark, small_data))
    assert all(
        zlib.crc32(tokens[doc_id][start : start + size]) == checksum
        for doc_id, start, size, checksum, *_ in packed
    )
    assert sum(seq[2] for seq in packed) == sum(map(len, tokens.values()))
