"""Read and write documents as range-coded token ids in binary shards, sorted by ``doc_id``.

A folder contains the shards ``part-00000.tok``, ``part-00001.tok``, ... and ``_index``, a Parquet
table with one row per frame. The index is written last, and readers ignore anything it does not
list. A shard is a sequence of independently decodable frames, each containing whole documents.
Frame layout (integers are little-endian)::

    "MWT1", vocab size, document count, block count, CRC-32 of both tables   5 x 4 bytes
    per document: doc_id, number of ids                                      2 x 8 bytes
    per block: number of ids, CRC-32 of the ids, number of bytes             3 x 4 bytes
    block payloads, encoded by :mod:`millwatch.llm.range_coder`
"""

import math
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from millwatch.llm.batches import (
    TokenCache,
    WordBatch,
    as_strings,
    lengths_to_offsets,
    release_memory,
    split_words,
)
from millwatch.llm.frames import prepare_keyed_input, prepare_input, with_offsets
from millwatch.llm.range_coder import (
    BLOCK_IDS,
    BLOCKS_AT_ONCE,
    Block,
    ChecksumError,
    decode_blocks,
    encode_blocks,
)
from millwatch.llm.shards import new_shard, open_shard
from millwatch.session import working_tables
from millwatch.sources.files import StoragePath

_MAGIC = b"MWT1"
_HEADER = "<4s4I"
_INDEX_DIR = "_index"
_FRAME_INDEX_SCHEMA = "shard int, file string, position long, n_bytes long, n_documents long, n_tokens long"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PIECE_SEPARATOR = "~"
# End of the Latin, Greek and Cyrillic blocks. Unicode normalization never merges their letters.
_SIMPLE_SCRIPTS_END = 0x530
_PROBE_TEXT = "It's a  test:\tone\n2 three, (four) É well-known e.g. end!!"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    parse_special_tokens: bool = False,
    docs_per_shard: int = 50_000,
    frame_ids: int = BLOCK_IDS * BLOCKS_AT_ONCE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to a new or empty folder.

    Null or blank text produces only ``end_id``. Special token strings are treated as ordinary text
    unless ``parse_special_tokens`` is set. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``, keeping the greatest text. Empty input produces an empty index.
    A document with more than ``frame_ids`` ids is written to its own frame.

    Each distinct word is tokenized once per shard. This requires a tokenizer that drops whitespace
    and splits letters from punctuation; other tokenizers raise ``ValueError``.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    load_tokenizer = partial(_tokenizer, definition, parse_special_tokens)
    tokenizer = load_tokenizer()
    per_word_ids = _PieceEncoder(tokenizer)(_pretokenize(pa.array([_PROBE_TEXT])).flat)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if per_word_ids.flatten().to_pylist() != expected_ids or not all(
        token.special for token in added_tokens
    ):
        raise ValueError(f"{tokenizer_path} does not tokenize each word on its own")
    target = StoragePath(spark, folder)
    target.make_empty_folder()
    texts = prepare_keyed_input(docs, "doc_id", "text")
    n_shards = max(math.ceil(texts.count() / docs_per_shard), 1)
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_partition = partial(
        _write_shard, target.uri, load_tokenizer, end_id, frame_ids
    )
    with working_tables(spark) as materialize:
        frames = materialize(
            sorted_texts.mapInArrow(write_partition, _FRAME_INDEX_SCHEMA)
        )
        index = with_offsets(frames, "n_tokens", ["shard", "position"])
        index.withColumnRenamed("offset", "start").write.parquet(
            (target / _INDEX_DIR).path
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the token stream. ``ids`` is an array, or a binary value
    of little-endian uint32s if ``packed`` is set. Frames are decoded in parallel, and a corrupt
    frame fails the job.
    """
    source = StoragePath(spark, folder)
    index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start long").parquet(
        f"{source.path}/{_INDEX_DIR}/*.parquet"
    )
    n_frames = index.count()
    n_partitions = max(
        min(n_frames, 2 * spark.sparkContext.defaultParallelism), n_frames // 16, 1
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    uri = concat(lit(f"{source.uri}/"), "file").alias("uri")
    frame_locations = prepare_input(index, uri, "position", "n_bytes", "start")
    return frame_locations.repartition(n_partitions).mapInArrow(
        partial(_read_frames, packed), schema
    )


def _tokenizer(definition: str, parse_special_tokens: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not parse_special_tokens
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pretokenize(texts: pa.Array) -> WordBatch:
    """Split texts into words, separating punctuation after a letter to reduce word cardinality."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    byte_values = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
    splits = 1 + np.flatnonzero(
        (byte_values[1:] >= ord("!")) & (byte_values[1:] <= ord("."))
    )
    prev_bytes = byte_values[splits - 1]
    splits = splits[
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & (byte_values[splits] != ord("'"))
    ]
    offsets = offsets - offsets[0]
    buffers = map(
        pa.py_buffer,
        [offsets + splits.searchsorted(offsets), np.insert(byte_values, splits, 32)],
    )
    return split_words(
        pa.Array.from_buffers(pa.large_string(), len(texts), [None, *buffers])
    )


class _PieceEncoder:
    """Encode text pieces, with a fast path for those made only of letters from simple scripts.

    Such a piece is a single pre-token, so it can be passed directly to the tokenizer's model. The
    tokenizer is probed for each letter's normalized form and whether that letter splits a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._spellings = tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
            normalized = "".join(self._pre_tokens(letter))
            if self._pre_tokens(f"a{letter}a{letter}") == [
                f"a{normalized}a{normalized}"
            ]:
                self._spellings[ord(letter)] = normalized
        self._letters = "".join(map(chr, self._spellings))

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        is_simple = (
            pc.binary_length(pc.utf8_ltrim(pieces, self._letters)).to_numpy() == 0
        )
        simple_pieces = (
            " ".join(as_strings(pieces.filter(is_simple)))
            .translate(self._spellings)
            .split()
        )
        tokenized = list(map(self._tokenizer.model.tokenize, simple_pieces))
        flat_ids = np.array(
            [token.id for tokens in tokenized for token in tokens], np.int32
        )
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, tokenized))), flat_ids
        )
        if fallback_pieces := as_strings(pieces.filter(~is_simple)):
            ids = pa.concat_arrays(
                [ids, _batch_encode_pieces(self._tokenizer, fallback_pieces)]
            )
        return ids.take(np.argsort(np.argsort(~is_simple, kind="stable")))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _batch_encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> pa.ListArray:
    """Encode pieces in separator-delimited batches, since the tokenizer is faster on long texts."""
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    separator = f" {_PIECE_SEPARATOR} "
    joined = [
        separator.join(pieces[i : i + 128]) + separator
        for i in range(0, len(pieces), 128)
    ]
    ids = np.concatenate(
        [np.array(encoding.ids, np.int32) for encoding in encode(joined)]
    )
    is_separator = np.isin(ids, encode([_PIECE_SEPARATOR])[0].ids)
    if is_separator.sum() != len(pieces):
        return pa.array([encoding.ids for encoding in encode(pieces)], _TOKEN_IDS_TYPE)
    ends = np.flatnonzero(is_separator) - np.arange(len(pieces))
    return pa.ListArray.from_arrays(np.append(0, ends), ids[~is_separator])


def _write_shard(
    folder_uri: str,
    load_tokenizer: Callable[[], Tokenizer],
    end_id: int,
    frame_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer()
    vocab_size = max(tokenizer.get_vocab_size(), end_id + 1)
    shard_id = TaskContext.get().partitionId()
    filename = f"part-{shard_id:05d}.tok"
    index_rows = []
    with new_shard(folder_uri, filename) as stream:
        for documents in _group_into_frames(
            _tokenize_documents(batches, tokenizer, end_id), frame_ids
        ):
            frame = _serialize_frame(documents, vocab_size)
            counts = {
                "n_documents": len(documents),
                "n_tokens": sum(map(len, documents.values())),
            }
            location = {
                "shard": shard_id,
                "file": filename,
                "position": stream.tell(),
                "n_bytes": len(frame),
            }
            index_rows.append(location | counts)
            stream.write(frame)
            documents.clear()
    release_memory()
    if index_rows:
        index_batch = pa.RecordBatch.from_pylist(index_rows)
        yield index_batch.set_column(0, "shard", index_batch["shard"].cast(pa.int32()))


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    token_cache = TokenCache(_PieceEncoder(tokenizer))
    for batch in batches:
        ids_per_doc = token_cache.ids(_pretokenize(batch["text"]))
        ends = ids_per_doc.offsets.to_numpy()[1:]
        ids = np.insert(ids_per_doc.values.to_numpy(), ends, end_id)
        split_points = (ends + np.arange(1, len(ends) + 1))[:-1]
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids, split_points), strict=True
        )


def _group_into_frames(
    documents: Iterable[tuple[int, np.ndarray]], frame_ids: int
) -> Iterator[dict[int, np.ndarray]]:
    frame, n_tokens = {}, 0
    for doc_id, ids in documents:
        if frame and n_tokens + len(ids) > frame_ids:
            yield frame
            frame, n_tokens = {}, 0
        frame[doc_id] = ids
        n_tokens += len(ids)
    if frame:
        yield frame


def _serialize_frame(documents: dict[int, np.ndarray], vocab_size: int) -> bytes:
    blocks = list(encode_blocks(np.concatenate(list(documents.values())), vocab_size))
    tables = (
        np.array(
            [(doc_id, len(ids)) for doc_id, ids in documents.items()], "<i8"
        ).tobytes()
        + np.array([(x.n_ids, x.crc32, len(x.code)) for x in blocks], "<u4").tobytes()
    )
    counts = vocab_size, len(documents), len(blocks)
    header = struct.pack(_HEADER, _MAGIC, *counts, zlib.crc32(tables))
    return b"".join([header, tables, *(block.code for block in blocks)])


def _deserialize_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a frame into its document ids, per-document token counts and concatenated token ids."""
    magic, vocab_size, n_documents, n_blocks, checksum = struct.unpack_from(
        _HEADER, frame
    )
    body = memoryview(frame)[struct.calcsize(_HEADER) :]
    tables_end = 16 * n_documents + 12 * n_blocks
    if magic != _MAGIC or zlib.crc32(body[:tables_end]) != checksum:
        raise ChecksumError("The head of a frame does not match its checksum")
    doc_ids, lengths = np.frombuffer(body, "<i8", 2 * n_documents).reshape(-1, 2).T
    block_table = np.frombuffer(body, "<u4", 3 * n_blocks, 16 * n_documents).reshape(
        -1, 3
    )
    byte_ranges = pairwise(tables_end + lengths_to_offsets(block_table[:, 2]))
    blocks = [
        Block(n_ids, crc32, body[start:end])
        for (n_ids, crc32, _), (start, end) in zip(
            block_table.tolist(), byte_ranges, strict=True
        )
    ]
    return doc_ids, lengths, decode_blocks(blocks, vocab_size)


def _read_frames(
    packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in (row for batch in batches for row in batch.to_pylist()):
        with open_shard(frame["uri"]) as file:
            content = file.read_at(frame["n_bytes"], frame["position"])
        if len(content) < frame["n_bytes"]:
            raise ChecksumError(f"{frame['uri']} is cut off")
        doc_ids, lengths, ids = _deserialize_frame(content)
        offsets = lengths_to_offsets(lengths)
        if packed:
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            ids_per_doc = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        else:
            ids_per_doc = pa.ListArray.from_arrays(offsets, ids.view("<i4"))
        starts = frame["start"] + offsets[:-1]
        column_names = ["doc_id", "start", "n_tokens", "ids"]
        yield pa.record_batch([doc_ids, starts, lengths, ids_per_doc], column_names)
