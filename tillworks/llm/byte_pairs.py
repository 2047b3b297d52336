"""Encode texts to the same ids as the ``tokenizers`` library, several times faster than passing it whole texts.

Plain byte-level BPE never merges across word boundaries, so each distinct word is encoded once. Simple words are
encoded by tiktoken using the same merge table. All other input, and every other tokenizer type, falls back to
``tokenizers``.
"""

import json
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillworks.functions.text import WHITE_SPACE
from tillworks.llm.chunks import ChunkEncoder
from tillworks.llm.words import to_list_array, sizes_to_bounds, text_bytes

# A word of Latin or Cyrillic letters, with an optional leading space or line feed.
_SIMPLE_WORD_PATTERN = r"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ɏА-я]{1,64}\z"

# Bytes that map to themselves in a byte-level vocabulary. The rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class MergeTable(NamedTuple):
    """BPE lookup tables: token to rank, rank to id, and the byte pairs that always form a token boundary."""

    ranks: dict[bytes, int]
    ids: np.ndarray
    ends_between: np.ndarray


def _is_plain_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    ]
    tokens_supported = all(
        token["content"].isascii() and set(token["content"]) & set(string.punctuation)
        for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and model["type"] == "BPE"
        and tokens_supported
        and not any(unsupported)
    )


def build_merge_table(tokenizer_json: bytes) -> MergeTable | None:
    """Build the merge table for a plain byte-level BPE where each token has one derivation; otherwise return None."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    config = json.loads(tokenizer.to_str())
    if not _is_plain_bpe(config):
        return None
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=256)
    )
    tokens = [*map(chr, byte_decoder), *map("".join, config["model"]["merges"])]
    if len(set(tokens)) < len(tokens) or {
        *map(len, map(tokenizer.model.tokenize, tokens))
    } != {1}:
        return None

    # A token ends where whitespace follows non-whitespace, and where ASCII punctuation follows a letter.
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[[space.encode()[-1] for space in WHITE_SPACE]] = False
    for content in (
        list(token["content"].encode()) for token in config["added_tokens"]
    ):
        is_boundary[content[:-1], content[1:]] = False
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    return MergeTable(
        ranks,
        np.array([config["model"]["vocab"][token] for token in tokens], np.int32),
        is_boundary,
    )


def _find_word_ends(data: np.ndarray, merges: MergeTable) -> np.ndarray:
    prev_bytes = np.roll(data, 1)
    # Lead byte 0xC3 covers U+00C0 to U+00FF. Treat these as ASCII letters, except for the symbols U+00D7 and U+00F7.
    prev_bytes[(np.roll(data, 2) == 0xC3) & (prev_bytes | 0x20 != 0xB7)] = ord("a")
    return merges.ends_between.ravel()[prev_bytes.astype(np.uint16) << 8 | data]


def make_encoder(
    tokenizer_json: bytes, merges: MergeTable | None
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts to flat token ids and per-text offsets, without adding special tokens."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_with_tokenizers(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode_with_tokenizers(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    if merges is None:
        return encode_full_texts
    word_encoder = Encoding(
        "words",
        pat_str=" ?[^ \n,]+|[\n,]",
        mergeable_ranks=merges.ranks,
        special_tokens={},
    )

    def tokenize(chunks: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ranks = word_encoder.encode_to_numpy(
            ",".join([*chunks.filter(is_simple).to_numpy(zero_copy_only=False), ""])
        )
        is_comma = ranks == merges.ranks[b","]
        simple_ids = to_list_array(
            merges.ids[ranks[~is_comma]],
            sizes_to_bounds(np.diff(np.flatnonzero(is_comma), prepend=-1) - 1),
        )
        all_ids = pa.concat_arrays(
            [simple_ids, encode_with_tokenizers(chunks.filter(~is_simple))]
        )
        return all_ids.take(
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )

    encode_chunks = ChunkEncoder(tokenize)

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        return encode_chunks(data, bounds, _find_word_ends(data, merges))

    return encode_by_word
