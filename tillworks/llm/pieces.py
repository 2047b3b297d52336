"""SentencePiece encoding that gives every piece its span in the original bytes, and decoding.

Texts are normalised here, through the model's character map, so that the alignment with the source is known. The
sentencepiece library only segments the normalised words and decodes. Nothing is shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillworks.llm.character_map import SPACE_MARK, CharacterMap
from tillworks.llm.chunks import ChunkEncoder
from tillworks.llm.frames import map_texts, with_struct_fields
from tillworks.llm.words import SPACE, to_list_array, sizes_to_bounds, text_bytes

# Field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND, _USER_DEFINED, _BYTE = 1, 3, 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_COMPILED_MAP, _LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4

# A normalizer message without a map, a leading space or squeezing. Appended to a model, it overrides those three.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_SLICE_BYTES = 2 * 2**20


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a Protocol Buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value, shift, at = value | (message[at] & 0x7F) << shift, shift + 7, at + 1
            if message[at - 1] < 0x80:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at : at + size]
            at += size


class PieceModel:
    """What tasks need of a SentencePiece model, read from the content of its file."""

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        surfaces = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        kinds = np.array([piece.get(_PIECE_KIND, 0) for piece in pieces])

        self.content = content
        self.widths = np.where(
            kinds == _BYTE, 1, [len(surface) for surface in surfaces]
        )
        self.by_word = trainer.get(_MODEL_TYPE) == _BPE and not any(
            b" " in text.lstrip(b" ") for text in surfaces
        )
        self.characters = CharacterMap(
            normalizer.get(_COMPILED_MAP, b""),
            squeeze_spaces=normalizer.get(_SQUEEZE_SPACES, True),
            leading_space=normalizer.get(_LEADING_SPACE, True),
        )
        symbols, bounds = text_bytes(pa.array(surfaces).filter(kinds == _USER_DEFINED))
        if trainer.get(_SPACE_AS_SUFFIX) or not np.array_equal(
            self.characters.replace(symbols, bounds).data, symbols
        ):
            raise ValueError(
                "Models with trailing space marks, or symbols exempt from their map, are not supported."
            )


def _insert_special_token(
    columns: dict,
    bounds: np.ndarray,
    places: np.ndarray,
    piece: int,
    offsets: np.ndarray | int,
) -> tuple[dict, np.ndarray]:
    """Insert into every text one ``piece`` with an empty span."""
    values = {"ids": piece, "starts": offsets, "ends": offsets}
    return {
        name: np.insert(columns[name], places, values[name]) for name in columns
    }, bounds + np.arange(len(bounds))


def _make_encoder(
    model: PieceModel, add_bos: bool, add_eos: bool
) -> Callable[[pa.Array], dict]:
    segmenter = SentencePieceProcessor(model_proto=model.content + _NO_NORMALISATION)
    unknown = segmenter.unk_id()

    def with_widths(word: str, ids: list[int]) -> list[int]:
        """The id of an unknown piece does not tell its width, so it comes as its negated width."""
        surfaces = (
            piece.replace(SPACE_MARK, " ").encode()
            for piece in segmenter.encode_as_pieces(word)
        )
        return [
            -len(surface) if piece == unknown else piece
            for piece, surface in zip(ids, surfaces)
        ]

    def segment(chunks: pa.Array) -> pa.ListArray:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        lists = segmenter.encode(words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(lists), np.int32)
        if unknown in ids:
            ids = np.fromiter(
                chain.from_iterable(map(with_widths, words, lists)), np.int32
            )
        return to_list_array(
            ids, sizes_to_bounds(np.fromiter(map(len, lists), np.int64))
        )

    encode_chunks = ChunkEncoder(segment)

    def encode_slice(texts: pa.Array) -> dict:
        data, source = text_bytes(texts)
        text = model.characters.normalise(data, source)
        space = text.data == SPACE
        ids, bounds = encode_chunks(
            text.data, text.bounds, space & ~np.roll(space, 1) & model.by_word
        )

        counts, sizes = np.diff(bounds), np.diff(source)
        places = sizes_to_bounds(
            np.where(ids < 0, -ids, model.widths.take(ids, mode="clip"))
        )[:-1]
        starts = (text.origins[places] - np.repeat(source[:-1], counts)).astype(
            np.int32
        )
        ends = np.roll(starts, -1)
        ends[bounds[1:][counts > 0] - 1] = (text.ends - source[:-1])[counts > 0]

        columns = {
            "ids": np.where(ids < 0, unknown, ids),
            "starts": starts,
            "ends": ends,
        }
        if add_bos:
            columns, bounds = _insert_special_token(
                columns, bounds, bounds[:-1], segmenter.bos_id(), 0
            )
        if add_eos:
            columns, bounds = _insert_special_token(
                columns, bounds, bounds[1:], segmenter.eos_id(), sizes
            )
        return {name: to_list_array(column, bounds) for name, column in columns.items()}

    return encode_slice


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model.content)

    def decode_slice(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(model.widths)), processor.unk_id(), ids)
        bounds = sizes_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())
        texts = [
            processor.decode(own) if len(own) else ""
            for own in np.split(ids, bounds[1:])[:-1]
        ]
        return pa.array(texts, pa.string())

    return decode_slice


def encode(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = False
) -> DataFrame:
    """Add ``ids``, equal to the library's, and ``starts`` and ``ends``: each piece's span in the text's UTF-8 bytes.

    Spans follow one another without gaps. Where one source character gives several pieces, the last has its span and
    the others an empty one, as have the start and end ids. A null or empty text has no ids but those two. Texts of
    any length are encoded whole, and every row on its own, whatever its id.
    """
    return with_struct_fields(
        docs,
        map_texts(
            lambda: _make_encoder(model, add_bos, add_eos),
            _ENCODED_SCHEMA,
            limit=_SLICE_BYTES,
        ),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. A null list is empty; an id that is null or out of range is unknown."""

    @arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_decoder(model), batches)

    return encoded.withColumn("decoded", to_text("ids"))


def round_trip(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = False
) -> DataFrame:
    """``encode`` and then ``decode`` in one pass, which shows what of each text a model gets to see."""

    def prepare() -> Callable[[pa.Array], dict]:
        encode_slice = _make_encoder(model, add_bos, add_eos)
        decode_slice = _make_decoder(model)

        def both(texts: pa.Array) -> dict:
            encoded = encode_slice(texts)
            return {**encoded, "decoded": decode_slice(encoded["ids"])}

        return both

    return with_struct_fields(
        docs,
        map_texts(prepare, f"{_ENCODED_SCHEMA}, decoded string", limit=_SLICE_BYTES),
    )
