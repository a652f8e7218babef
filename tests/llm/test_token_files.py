"""Test lossless round trips and corruption detection for the range coder and token files."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm import range_coder
from millwatch.llm.queries import WORD_TOKENIZER, vocabulary_path
from millwatch.llm.range_coder import (
    BLOCK_IDS,
    ChecksumError,
    decode_blocks,
    encode_blocks,
)
from millwatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

RNG = np.random.default_rng(0)
VOCABULARY_SIZE = range_coder.MAX_VOCABULARY
# Fragments with context-dependent tokenization, plus the writer's word separator.
FRAGMENTS = [
    *"asJ'.,-!7 \n\u030c\u00a0éΣ",
    "'ll",
    "word",
    "<|endoftext|>",
    " ",
    "ß",
    "~",
]


def measure_bits_per_id(ids):
    blocks = list(encode_blocks(ids, VOCABULARY_SIZE))
    assert np.array_equal(decode_blocks(blocks, VOCABULARY_SIZE), ids)
    return 8 * sum(len(block.code) for block in blocks) / len(ids)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, VOCABULARY_SIZE - 1])
        | st.integers(0, VOCABULARY_SIZE - 1)
    )
)
def test_arbitrary_ids_round_trip(ids):
    blocks = list(encode_blocks(np.array(ids, np.int64), VOCABULARY_SIZE))
    assert decode_blocks(blocks, VOCABULARY_SIZE).tolist() == ids


def test_compresses_patterns_at_each_context_order():
    count = 3 * BLOCK_IDS + 17
    assert measure_bits_per_id(RNG.integers(VOCABULARY_SIZE, size=100 * count)) < 18.1
    assert measure_bits_per_id(RNG.integers(16, size=count) * 1000) < 4.6
    assert measure_bits_per_id(np.resize(np.arange(50), count)) < 0.4
    # Requires order-2 context: each ID has several successors, but each pair has only one.
    assert measure_bits_per_id(np.resize([7, 7, 8, 7, 9, 8, 8, 9, 9], count)) < 0.2


def test_blocks_decode_independently_and_isolate_corruption(monkeypatch):
    monkeypatch.setattr(range_coder, "BLOCKS_AT_ONCE", 2)
    ids = RNG.integers(300, size=2 * BLOCK_IDS + 5)
    first, middle, last = encode_blocks(ids, 300)
    expected = np.concatenate([ids[-5:], ids[:-5]])
    assert np.array_equal(decode_blocks([last, first, middle], 300), expected)
    # Simulate corruption of the middle block.
    for corrupt_code in (
        middle.code[:40] + b"\xff" * 8 + middle.code[48:],
        b"\xff" * 64,
        bytes(8),
    ):
        with pytest.raises(ChecksumError, match="Block 1"):
            decode_blocks([first, middle._replace(code=corrupt_code)], 300)


@pytest.mark.parametrize("bad_id", [-1, 300])
def test_rejects_out_of_vocabulary_ids(bad_id):
    with pytest.raises(ValueError, match="vocabulary"):
        list(encode_blocks(np.array([5, bad_id]), 300))


def write(docs_df, output_dir, **options):
    write_token_files(
        docs_df, str(output_dir), vocabulary_path(WORD_TOKENIZER), end_id=2, **options
    )


@pytest.mark.parametrize("parse_special", [False, True])
def test_files_match_full_text_tokenization_in_doc_id_order(
    spark, tmp_path, parse_special
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 6000)),
        *(" ".join(generate_words(n, 90)) for n in range(30)),
    ]
    texts += ["".join(RNG.choice(FRAGMENTS[: 20 + n // 50], 60)) for n in range(60)]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    edge_case_rows = [rows[3], (rows[3][0], "lesser"), (None, "no id")]
    output_dir = tmp_path / "token files"
    options = {
        "parse_special_tokens": parse_special,
        "docs_per_shard": 40,
        "frame_ids": 1000,
    }
    write(documents(spark, rows + edge_case_rows), output_dir, **options)

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = not parse_special
    expected, start = {}, 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = start, len(ids), ids
        start += len(ids)
    assert collect_by_id(read_token_files(spark, str(output_dir))) == expected
    assert len(list(output_dir.glob("*.tok"))) == 3


def test_unicode_letter_encoding_matches_tokenizer(spark, tmp_path):
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    texts = [
        f"{x} {x}{x} a{x} {x}a {''.join(RNG.choice(letters, 4))}{x}" for x in letters
    ]
    write(documents(spark, texts), tmp_path)
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    expected = {
        doc_id: ([*encoding.ids, 2],) for doc_id, encoding in enumerate(encodings)
    }
    assert (
        collect_by_id(read_token_files(spark, str(tmp_path)).select("doc_id", "ids"))
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corrupt_file_fails_on_read_and_is_not_overwritten(spark, tmp_path):
    docs_df = documents(spark, ["some words to store"])
    write(docs_df, tmp_path)
    shard = Path(tmp_path, "part-00000.tok")
    content = bytearray(shard.read_bytes())
    content[20] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path)


def test_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="each word on its own"):
        tokenizer_path = vocabulary_path("byte_bpe_50k.json")
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), tokenizer_path, end_id=2
        )
