"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank file.

Each byte maps to one character, so every token can be stored as a string piece. SentencePiece
merges the highest-scoring adjacent pair, leftmost first. With the negated rank as the score and
normalization disabled, this is equivalent to byte-level BPE.
"""

import base64
import codecs
import hashlib
import struct
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattlake.llm.arrays import sizes_to_offsets
from wattlake.llm.batches import ColumnArrays, sanitize_text, with_computed_columns
from wattlake.llm.pre_tokens import SPLIT_PATTERN, split_texts

# Byte b maps to U+0100 + b. These are all letters, which SentencePiece does not treat specially.
BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# Enum values from the SentencePiece model format.
NORMAL_PIECE, UNKNOWN_PIECE, BPE_MODEL = 1, 2, 2

TOKEN_ID_DTYPE = np.dtype("<u4")
# Approximate memory limit and per-entry overhead of each task's pre-token cache.
CACHE_BYTES = 64 * 1024 * 1024
BYTES_PER_ENTRY = 160


class Tokenizer:
    """Byte-level BPE tokenizer backed by a serialized model, which each task loads lazily."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must count up from 0 without gaps.")
        self.model = serialise_model(sorted(ranks, key=ranks.get))
        self.pattern = pattern
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokenized = list(split_texts(texts, self.pattern))
        self._learn(set().union(*pre_tokenized))
        encoded = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        offsets = sizes_to_offsets(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def __getstate__(self) -> dict:
        return {
            "model": self.model,
            "pattern": self.pattern,
            "_known": {},
            "_known_bytes": 0,
        }

    def _learn(self, pre_tokens: set[str]) -> None:
        """Encode any uncached pre-tokens and cache their packed token IDs."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._known))
        pieces = [to_piece(pre_token.encode()) for pre_token in uncached]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        unk_id = self._processor.unk_id()
        # A pre-token in the vocabulary encodes as a single token, even if no merges produce it.
        for pre_token, ids, piece_id in zip(
            uncached, merged_ids, self._processor.piece_to_id(pieces)
        ):
            self._known[pre_token] = array(
                "i", ids if piece_id == unk_id else [piece_id]
            ).tobytes()
        self._known_bytes += BYTES_PER_ENTRY * len(
            uncached
        ) + TOKEN_ID_DTYPE.itemsize * sum(map(len, pieces))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by ID, decoded from the model's pieces."""
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(map(from_piece, pieces), pa.binary())


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each `text` in full, adding or replacing the `token_ids` column.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text.
    Rows are encoded independently, including duplicates, with no shuffle.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
    )


def decode_tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` to bytes, adding or replacing the `decoded` column.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    return with_computed_columns(
        rows, col("token_ids"), lambda ids: [tokenizer.decode(ids)], "decoded binary"
    )


def with_checksums(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `ids_sha256` (over the IDs as little-endian 32-bit integers) and `decoded_sha256`.

    Use this to audit the output of `encode_texts` without sending decoded text back to Spark.
    """

    def compute_checksums(token_ids: pa.ListArray) -> ColumnArrays:
        packed_ids = (ids.values.to_numpy().astype(TOKEN_ID_DTYPE) for ids in token_ids)
        columns = packed_ids, tokenizer.decode(token_ids).to_pylist()
        return [
            [hashlib.sha256(data).hexdigest() for data in column] for column in columns
        ]

    schema_ddl = "ids_sha256 string, decoded_sha256 string"
    return with_computed_columns(
        encoded_docs, col("token_ids"), compute_checksums, schema_ddl
    )


def to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_TO_CHAR)[0]


def from_piece(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "strict", CHAR_TO_BYTE)[0]


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialize a SentencePiece ModelProto, using each token's index as its piece ID."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    texts = map(to_piece, tokens)
    pieces = [
        encode_piece(text, -float(rank), NORMAL_PIECE)
        for rank, text in enumerate(texts)
    ]
    trainer_spec = _encode_protobuf_field(3, BPE_MODEL) + _encode_protobuf_field(
        4, len(tokens) + 1
    )
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    unk_piece = encode_piece("<unk>", 0.0, UNKNOWN_PIECE)
    return b"".join(
        [
            *pieces,
            unk_piece,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the protobuf wire format."""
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
