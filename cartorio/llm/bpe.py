"""Byte-level BPE using a SentencePiece model built directly from a ranked vocabulary.

SentencePiece merges the adjacent pair with the highest merged score, breaking ties from the left. Mapping each byte to
a distinct character, scoring each piece by its negative rank and disabling normalisation reproduces the merge order of
a rank file. Encoding and decoding are narrow transformations and need no shuffle.
"""

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    sizes_to_offsets,
    apply_arrow_udf,
)
from cartorio.llm.columns import to_utf8_bytes, with_struct_fields
from cartorio.llm.unicode_gap import UnicodeGap
from cartorio.llm.vocabulary import SPLIT_PATTERN, Ranks

# Map byte b to U+0100 + b. SentencePiece treats none of these 256 characters as whitespace.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_UNUSED_PIECE = 5
_BPE_MODEL = 2

# Limits for the per-task token id cache: number of entries and pre-token length in bytes.
_PRE_TOKEN_CACHE_SIZE = 600_000
_MAX_CACHED_LENGTH = 64


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of the pattern separately. Null or empty text produces no tokens.

    Special tokens are encoded as ordinary text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = serialize_model(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = Codec(model, pattern)
        for batch in batches:
            yield {"token_ids": codec.encode(batch["text"])}

    return with_struct_fields(
        documents,
        apply_arrow_udf(
            encode_batches, "token_ids array<int>", text=to_utf8_bytes(text_column)
        ),
    )


def decode(df: DataFrame, ranks: Ranks, ids_column: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Null lists, null ids and unknown ids produce no bytes."""
    model = serialize_model(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(model).decode, batches)

    known_ids = F.filter(
        ids_column, lambda token_id: token_id.between(0, len(ranks) - 1)
    ).cast("array<int>")
    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(known_ids))


def round_trip(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, combining :func:`encode` and :func:`decode` in a single Python UDF."""
    model = serialize_model(ranks)

    def round_trip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = Codec(model, pattern)
        for batch in batches:
            token_ids = codec.encode(batch["text"])
            yield {"token_ids": token_ids, "decoded": codec.decode(token_ids)}

    return with_struct_fields(
        documents,
        apply_arrow_udf(
            round_trip_batches,
            "token_ids array<int>, decoded binary",
            text=to_utf8_bytes(text_column),
        ),
    )


def serialize_model(ranks: Ranks) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` with the ranks as piece ids. The required unknown piece comes last."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, text.encode())
            + _encode_proto_field(2, score)
            + _encode_proto_field(3, piece_type),
        )

    # SentencePiece rejects empty pieces, which some vocabularies use as placeholders.
    pieces = [
        (
            encode_piece(_bytes_to_chars(token), -float(rank), _NORMAL_PIECE)
            if token
            else encode_piece("<empty>", 0.0, _UNUSED_PIECE)
        )
        for rank, token in enumerate(sorted(ranks, key=ranks.get))
    ]
    trainer_spec = _encode_proto_field(3, _BPE_MODEL)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces (fields 3 to 5).
    normalizer_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, _UNKNOWN_PIECE),
            _encode_proto_field(2, trainer_spec),
            _encode_proto_field(3, normalizer_spec),
        ]
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


class Codec:
    """Per-task encoder and decoder for a serialised model."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._unicode_gap = UnicodeGap()
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        tokens = [
            b"" if piece.isascii() else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        split_texts = [
            pa.array(self._unicode_gap.matches(self._pattern, text), pa.string())
            for text in decoded
        ]
        pre_tokens = pa.concat_arrays(split_texts).view(pa.binary()).dictionary_encode()
        packed = pa.array(
            self._packed_ids(pre_tokens.dictionary.to_pylist()), pa.large_binary()
        )
        data, offsets = flatten_binary_array(packed.take(pre_tokens.indices))
        ids = data.view(np.int32)
        return to_list_array(
            ids,
            np.diff(offsets[sizes_to_offsets(list(map(len, split_texts)))])
            // ids.itemsize,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, sizes = flatten_list_array(id_lists)
        data, token_offsets = flatten_binary_array(self._tokens.take(ids))
        return to_binary_array(data, token_offsets[sizes_to_offsets(sizes)])

    def _packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's ids as packed 32-bit integers. Cache misses are encoded in a single batch."""
        packed = list(map(self._remembered.get, pre_tokens))
        uncached_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_texts = [
            _bytes_to_chars(pre_tokens[index]) for index in uncached_indices
        ]
        if len(self._remembered) >= _PRE_TOKEN_CACHE_SIZE:
            self._remembered.clear()
        for index, text, ids in zip(
            uncached_indices,
            uncached_texts,
            self._processor.encode(uncached_texts, num_threads=1),
        ):
            # A pre-token in the vocabulary maps to a single token, even if no sequence of merges produces it.
            piece_id = self._piece_ids.get(text)
            packed[index] = array(
                "i", ids if piece_id is None else [piece_id]
            ).tobytes()
            if len(text) <= _MAX_CACHED_LENGTH:
                self._remembered[pre_tokens[index]] = packed[index]
        return packed
