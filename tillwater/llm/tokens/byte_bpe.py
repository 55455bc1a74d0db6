"""Byte-level BPE using a SentencePiece model built from a tiktoken ranks file.

Each byte is mapped to one Unicode character, and each token becomes a piece whose score is its
negated rank. SentencePiece always merges the adjacent pair that forms the highest-scoring piece,
leftmost first, so merges are applied in rank order.
"""

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, sha2
from sentencepiece import SentencePieceProcessor

from tillwater.llm.arrays import Ragged
from tillwater.llm.batches import make_arrow_udf, apply_text_udf, with_struct_fields
from tillwater.llm.tables import read_documents
from tillwater.llm.tokens.memo import CHUNK_BYTES, EncodingCache, encode_ids_by_words
from tillwater.llm.tokens.vocabulary import split_pre_tokens, vocabulary_path

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Map bytes to U+0100 through U+01FF, none of which SentencePiece treats as whitespace.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def read_ranks(ranks_file: str | Path) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece model with no normalization and the ranks as piece ids."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for each byte")
    piece_by_rank = {rank: _bytes_to_piece(token) for token, rank in ranks.items()}
    n_ids = max(piece_by_rank) + 1
    # Unused ranks get ASCII placeholders, which can never match byte-mapped text.
    pieces = [
        _encode_protobuf_message(
            _PIECE_FIELDS,
            piece=piece_by_rank.get(rank) or f"<{rank}>",
            score=-float(rank),
        )
        for rank in range(n_ids)
    ]
    pieces.append(
        _encode_protobuf_message(_PIECE_FIELDS, piece="<unk>", type=_UNKNOWN_PIECE)
    )
    normalizer = _encode_protobuf_message(
        _NORMALIZER_FIELDS,
        name="identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    trainer = _encode_protobuf_message(
        _TRAINER_FIELDS, model_type=_BPE_MODEL, vocab_size=len(pieces), unk_id=n_ids
    )
    specs = _encode_protobuf_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )
    return (
        b"".join(
            _encode_protobuf_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
        )
        + specs
    )


class PieceCodec:
    """Encodes and decodes with a model from `serialize_model`."""

    def __init__(self, model: bytes):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_ids_by_words(texts, self._memo).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        data = Ragged.of_bytes(self._tokens.take(ids.values))
        return Ragged(data.values, data.offsets[ids.offsets]).to_binary()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(len(self._processor) - 1)))
        tokens = [
            b"" if piece.isascii() else _piece_to_bytes(piece) for piece in pieces
        ]
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _memo(self) -> EncodingCache:
        return EncodingCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens, offsets = split_pre_tokens(words)
        pre_token_bytes = [pre_token.encode() for pre_token in pre_tokens]
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        vocab_ids = pc.index_in(
            pa.array(pre_token_bytes, pa.large_binary()), value_set=self._tokens
        ).to_pylist()
        unmatched = [
            _bytes_to_piece(data)
            for data, token_id in zip(pre_token_bytes, vocab_ids)
            if token_id is None
        ]
        merged_ids = iter(self._processor.encode(unmatched, num_threads=1))
        id_lists = [
            next(merged_ids) if token_id is None else (token_id,)
            for token_id in vocab_ids
        ]
        ids = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            np.fromiter(map(len, id_lists), np.int64),
        )
        return Ragged(ids.values, ids.offsets[offsets]).to_lists()


def encode_texts(
    docs: DataFrame, ranks_file: str | Path, packed: bool = False
) -> DataFrame:
    """Add `token_ids`, matching tiktoken without special tokens, and their `decoded` bytes.

    Ids are an array, or little-endian uint32 bytes if `packed`. They are decoded in the same UDF
    for round-trip verification, because a separate step would need a second Python worker.
    Null or empty texts produce no ids. Each row is encoded independently and in full, with no
    shuffle, so `doc_id` may be null or duplicated.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_file)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.value.encode(texts)
        return {
            "token_ids": _pack_id_lists(ids) if packed else ids,
            "decoded": codec.value.decode(ids),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_struct_fields(
        docs, apply_text_udf(encode_and_decode, schema, CHUNK_BYTES)
    )


def decode_ids(df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode `token_ids` into `decoded` bytes, empty for a null array. Unknown ids fail the job."""
    codec = _broadcast_codec(df.sparkSession, ranks_file)
    decode_udf = make_arrow_udf(lambda id_lists: codec.value.decode(id_lists), "binary")
    return df.withColumn("decoded", decode_udf("token_ids"))


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack an array of token ids into little-endian uint32 bytes."""
    return make_arrow_udf(_pack_id_lists, "binary")(token_ids)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    encoded = encode_texts(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE), packed=True
    )
    return encoded.select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _pack_id_lists(id_lists: pa.Array) -> pa.Array:
    ids = Ragged.of_lists(id_lists)
    return Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()


def _broadcast_codec(spark: SparkSession, ranks_file: str | Path) -> Broadcast:
    return spark.sparkContext.broadcast(
        PieceCodec(serialize_model(read_ranks(ranks_file)))
    )


def _bytes_to_piece(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_protobuf_message(
    field_numbers: Mapping[str, int], **fields: int | float | str | bytes
) -> bytes:
    """Serialize fields in the protobuf wire format."""
    message = b""
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, int):
            message += _encode_varint(tag) + _encode_varint(value)
        elif isinstance(value, float):
            message += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            message += _encode_varint(tag | 2) + _encode_varint(len(data)) + data
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
