"""Tests that the SentencePiece model matches tiktoken's token ids and round-trips text."""

import base64
import hashlib
import os
import struct
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from wattlake.llm import bpe, queries
from wattlake.llm.corpus import read_table
from wattlake.operators.frames import literal_frame

SURROGATES = range(0xD800, 0xE000)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@settings(max_examples=300)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("aest' \n\x1c\x85")))
def test_encoding_matches_tiktoken(tokenizer, expected_ids, text):
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_for_all_code_points(tokenizer, expected_ids):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if code not in SURROGATES
    )
    for batch in batched(characters, 4096):
        # The apostrophe groups with a preceding symbol, but splits as "'s" after a letter or number.
        text = "'s".join(batch)
        assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, rng, tokenizer, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<unk> <|endoftext|> ▁Ā",
        "a" * 20_001,
        " " * 999,
        generate_text(rng, 200_000),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    rows = bpe.decode_tokens(bpe.encode_texts(docs, tokenizer), tokenizer).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_full_cache_does_not_affect_token_ids(monkeypatch, rng, expected_ids):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 1000)
    tokenizer = queries.load_multilingual_tokenizer()
    for text in [generate_text(rng, 50) for _ in range(5)]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_ties_merge_leftmost_and_exact_vocabulary_match_skips_merges():
    tokenizer = bpe.Tokenizer(BYTE_RANKS | {b"aa": 256, b"xyz": 257})
    ids = tokenizer.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert ids == [[256, ord("a")], [257], list(b"xyzx")]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1]]
    tokens_df = literal_frame(spark, zip(id_lists), "token_ids array<int>")
    decoded = bpe.decode_tokens(tokens_df, bpe.Tokenizer(BYTE_RANKS)).collect()
    assert [row.decoded for row in decoded] == [b"hi", b"", None, None, None, None]


def test_empty_input(spark, tokenizer):
    assert bpe.encode_texts(create_documents_df(spark, []), tokenizer).collect() == []


def test_round_trip_query_matches_tiktoken(spark, small_dir, expected_ids):
    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = expected_ids(doc.text)
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        expected.append(
            (doc.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
