import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.helpers import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tillworks.llm import pieces, queries
from tillworks.llm.chunks import read_vocabulary

EDGE_CASE_CHARS = st.sampled_from(
    " \t\n▁ae\u0301\u00a8\u3000ｶﾞ\u1100\u1161\u11a8\x01"
) | st.characters(codec="utf-8")


def field(field_number, payload):
    size, varint_prefix = len(payload), bytearray()
    while size >= 0x80:
        varint_prefix.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([field_number << 3 | 2, *varint_prefix, size]) + payload


def variant(name):
    """Return the serialized base model (empty normalization map) or a variant with overriding settings appended."""
    model_proto = read_vocabulary(queries.PIECE_MODEL)
    if name == "as given":
        return model_proto
    if name == "no byte fallback":
        non_byte_fields = [
            (number, value)
            for number, value in pieces._iter_protobuf_fields(model_proto)
            if not value.startswith(b"\n\x06<0x")
        ]
        return b"".join(field(*entry) for entry in non_byte_fields) + field(
            2, b"\x98\x02\x00"
        )
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", escape_whitespaces=True
    ).serialized_normalizer_spec()
    whitespace_flags = {
        "nfkc": b"\x18\x01\x20\x01",
        "nfkc, all spaces": b"\x18\x01\x20\x00",
        "nfkc, bare": b"\x18\x00\x20\x01",
    }
    return model_proto + field(3, normalizer_spec + whitespace_flags[name])


@pytest.fixture(
    scope="module",
    params=["as given", "no byte fallback", "nfkc", "nfkc, all spaces", "nfkc, bare"],
)
def encoders(request):
    model_proto = variant(request.param)
    return pieces._make_encoder(
        pieces.PieceModel(model_proto), False, False
    ), SentencePieceProcessor(model_proto=model_proto)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS), max_size=12))
def test_ids_and_spans_match_sentencepiece(encoders, texts):
    encode, reference = encoders
    texts = texts + EDGE_CASE_TEXTS[1:-1]
    results = {
        name: column.to_pylist() for name, column in encode(pa.array(texts)).items()
    }
    for text, ids, starts, ends in zip(
        texts, results["ids"], results["starts"], results["ends"], strict=True
    ):
        assert ids == reference.encode(text)
        assert (
            list(zip(starts, ends))
            == reference.encode_as_offset_mapping(text.encode())["offsets"]
        )


def test_spans_refer_to_original_text_before_normalization(spark):
    text = "  Ｔｈｅ  ﬁne CAFE\u0301 "
    encoded = pieces.encode(
        documents(spark, [text]),
        pieces.PieceModel(variant("nfkc")),
        add_bos=True,
        add_eos=True,
    )
    starts, ends = collect_by_id(encoded, "starts", "ends")[0]
    span_texts = [text.encode()[start:end].decode() for start, end in zip(starts, ends)]
    assert span_texts == ["", "Ｔｈｅ", "  ﬁne", " CAFE\u0301", ""]


def test_encodes_and_decodes_edge_case_and_long_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 300_000)]
    model = pieces.PieceModel(variant("as given"))
    reference = SentencePieceProcessor(model_proto=variant("as given"))
    result = collect_by_id(
        pieces.decode(
            pieces.encode(documents(spark, texts), model, add_eos=True), model
        ),
        "ids",
        "decoded",
    )
    expected = [reference.encode(text or "", add_eos=True) for text in texts]
    assert result == {
        doc_id: (ids, reference.decode(ids)) for doc_id, ids in enumerate(expected)
    }


def test_decode_handles_null_and_out_of_range_ids(spark):
    encoded = table(
        spark,
        "doc_id long, ids array<int>",
        [(0, None), (1, []), (2, [None]), (3, [10**6])],
    )
    decoded = collect_by_id(
        pieces.decode(encoded, pieces.PieceModel(variant("as given"))), "decoded"
    )
    assert decoded == {0: "", 1: "", 2: " ⁇ ", 3: " ⁇ "}


def test_query_digests_match_sentencepiece(spark, small_data):
    reference = SentencePieceProcessor(model_proto=variant("as given"))
    expected = {}
    for row in read_input_rows(small_data, "documents"):
        ids = reference.encode(row["text"], add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        ]
        expected[row["doc_id"]] = (len(ids), *digests, len(row["text"].encode()))
    result = queries.piece_round_trip(spark, small_data)
    assert (
        collect_by_id(
            result, "n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes"
        )
        == expected
    )
