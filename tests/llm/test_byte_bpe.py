"""Test that chunked BPE encoding matches unchunked encoding and decodes to the original bytes."""

import base64
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from millwatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    _find_split_points,
    decode_to_bytes,
    encode_texts,
)
from millwatch.llm.queries import BYTE_RANKS, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

# Fragments whose pre-tokens depend on their neighbours, or that can span a chunk boundary.
FRAGMENTS = [
    "'",
    "'ll",
    "l",
    "'s",
    "re",
    " ",
    "  ",
    "\n",
    " ",
    "7",
    "!",
    "é",
    "漢",
    "🙂",
    "a",
]


@pytest.fixture(scope="module")
def encoding():
    lines = map(
        bytes.split, Path(vocabulary_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(17, 16), (61, 20), (32 << 10, 256)]
)
def test_chunked_encoding_matches_unchunked(
    spark, encoding, chunk_bytes, overlap_bytes
):
    rng = random.Random(chunk_bytes)
    ranks_path = vocabulary_path(BYTE_RANKS)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=200)) for _ in range(150)),
        *(f"before {fragment * 300} after" for fragment in FRAGMENTS),
        *[" ".join(generate_words(0, 20_000))] * 2,
    ]
    encoded_df = encode_texts(
        documents(spark, texts), ranks_path, ["doc_id"], chunk_bytes, overlap_bytes
    )
    assert collect_by_id(
        encoded_df.withColumn("decoded", decode_to_bytes("ids", ranks_path))
    ) == {
        doc_id: (encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_finds_split_point_in_every_overlap_for_plain_text(spark):
    text_df = spark.range(1).select(
        lit("d").alias("digest"), lit(b"word " * 200).alias("content")
    )
    assert sorted(_find_split_points(text_df, 100, 20).first().seams) == list(
        range(104, 1000, 100)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a " * 50), (1, "a " * 50), (1, "b"), (None, "c" * 50)]]
)
def test_encodes_each_row_independently(spark, encoding, rows):
    encoded_df = encode_texts(
        documents(spark, rows), vocabulary_path(BYTE_RANKS), ["doc_id"], 32, 16
    )
    expected = [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_decoding_returns_raw_bytes_for_partial_character(spark, encoding):
    ranks_path = vocabulary_path(BYTE_RANKS)
    prefix_ids = encoding.encode_ordinary("漢")[:1]
    inputs = lit(prefix_ids), lit(None).cast("array<int>")
    decoded_prefix, decoded_null = (
        spark.range(1)
        .select(*(decode_to_bytes(ids, ranks_path) for ids in inputs))
        .first()
    )
    assert (
        0 < len(decoded_prefix) < 3
        and "漢".encode().startswith(decoded_prefix)
        and decoded_null == b""
    )
