"""Byte-level byte-pair encoding and decoding, with long texts distributed across tasks.

A regex splits each text into pre-tokens, which are encoded independently. A long text is first
split into overlapping chunks that are pre-tokenized in parallel. A chunk may start inside a
pre-token, but the regex has no lookbehind, so once adjacent chunks share a boundary in their
overlap, all later boundaries match too. The first shared boundary becomes a split point, and the
segments between split points are encoded in parallel. If one pre-token spans an entire overlap, the
segment extends to the next split point. The token ids always match those of the unsplit text.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    collect_list,
    flatten,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from millwatch.llm.batches import (
    TokenCache,
    WordBatch,
    as_strings,
    lengths_to_offsets,
    release_memory,
)
from millwatch.llm.frames import prepare_input
from millwatch.session import materialized, working_tables

# Pre-tokens: contractions; runs of letters, digits or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    carry: Sequence[str] = ("doc_id",),
    chunk_bytes: int = 32 << 10,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Encode each row's ``text``, returning the ``carry`` columns and the token ``ids``.

    ``ranks_path`` points to a rank file in tiktoken format; there are no special tokens. Duplicate
    rows and rows with null ids are preserved. Null or empty text yields no tokens, and invalid
    UTF-8 is replaced with U+FFFD. Texts of up to ``chunk_bytes`` fit in one chunk and need no
    shuffle. Longer texts are deduplicated so that each is encoded only once.
    """
    if not 16 <= overlap_bytes < chunk_bytes:
        raise ValueError(
            "The overlap must be at least 16 bytes and shorter than a chunk"
        )
    ranks = Path(ranks_path).read_bytes()

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(ranks, batches)
        release_memory()

    input_df = prepare_input(docs, struct(*carry).alias("carried"), "text")
    content = make_valid_utf8(coalesce("text", lit(""))).cast("binary").alias("content")
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    long_df = input_df.filter(is_long).withColumn("digest", sha2("text", 256))
    with working_tables(docs.sparkSession) as store:
        texts = store(long_df.select("digest", content).dropDuplicates(["digest"]))
        split_points = store(_find_split_points(texts, chunk_bytes, overlap_bytes))
        segments = _split_at_points(texts, split_points).hint("rebalance")
        encoded_segments = segments.select(
            "digest", "start", encode_udf("content").alias("ids")
        )
        ordered_ids = sort_array(collect_list(struct("start", "ids")))["ids"]
        encoded = materialized(
            encoded_segments.groupBy("digest").agg(flatten(ordered_ids).alias("ids"))
        )
    short_df = input_df.filter(~is_long).select(
        "carried.*", encode_udf(content).alias("ids")
    )
    return short_df.union(long_df.join(encoded, "digest").select("carried.*", "ids"))


def decode_to_bytes(ids: str | Column, ranks_path: str) -> Column:
    """Decode token ids to raw bytes, which may be invalid UTF-8 if the ids were truncated.

    A null array yields empty bytes. A null or out-of-vocabulary id fails the job.
    """
    ranks = Path(ranks_path).read_bytes()

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _decode_batches(ranks, batches)
        release_memory()

    return decode_udf(ids)


def _find_split_points(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return each text's split points: the first boundary shared by both chunks of each overlap."""
    starts = sequence(lit(0), length("content") - 1, lit(chunk_bytes))

    def extract_chunk(start: Column) -> Column:
        content = substring("content", start + 1, lit(chunk_bytes + overlap_bytes))
        return struct(start.alias("start"), content.alias("content"))

    chunks = texts.select("digest", inline(transform(starts, extract_chunk))).hint(
        "rebalance"
    )
    find_boundaries = partial(_find_overlap_boundaries, chunk_bytes, overlap_bytes)
    return (
        chunks.mapInArrow(
            find_boundaries, "digest string, overlap long, boundaries array<long>"
        )
        .groupBy("digest", "overlap")
        .agg(collect_list("boundaries").alias("sides"))
        .groupBy("digest")
        .agg(
            collect_list(
                array_min(array_intersect(get("sides", 0), get("sides", 1))).cast("int")
            ).alias("seams")
        )
    )


def _find_overlap_boundaries(
    chunk_bytes: int, overlap_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize each chunk and yield the boundaries in its leading and trailing overlaps."""
    pattern = regex.compile(SPLIT_PATTERN)
    schema = pa.schema(
        {
            "digest": pa.string(),
            "overlap": pa.int64(),
            "boundaries": pa.list_(pa.int64()),
        }
    )
    for batch in batches:
        records = []
        for chunk in batch.to_pylist():
            aligned_bytes = chunk["content"].lstrip(_CONTINUATION_BYTES)
            start = chunk["start"] + len(chunk["content"]) - len(aligned_bytes)
            # The last two pre-tokens may depend on text beyond the chunk.
            pre_tokens = pattern.findall(aligned_bytes.decode(errors="ignore"))[:-2]
            ends = (
                start
                + lengths_to_offsets([len(token.encode()) for token in pre_tokens])[1:]
            )
            # How whitespace is split depends on what follows it, so a segment must not end with it.
            ends = ends[np.array([not token.isspace() for token in pre_tokens], bool)]
            for overlap in (chunk["start"], chunk["start"] + chunk_bytes):
                boundaries = ends[(ends > overlap) & (ends <= overlap + overlap_bytes)]
                records.append(
                    {
                        "digest": chunk["digest"],
                        "overlap": overlap,
                        "boundaries": boundaries,
                    }
                )
        yield pa.RecordBatch.from_pylist(records, schema)


def _split_at_points(texts: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each text into segments at its split points."""

    def extract_segment(start: Column, end: Column) -> Column:
        content = substring("content", start + 1, end - start)
        return struct(start.alias("start"), content.alias("content"))

    offsets = sort_array("seams")
    starts = array_prepend(offsets, 0)
    ends = array_append(offsets, length("content"))
    return texts.join(split_points, "digest").select(
        "digest", inline(zip_with(starts, ends, extract_segment))
    )


def _parse_ranks(ranks: bytes) -> dict[bytes, int]:
    fields = ranks.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def _encode_batches(ranks: bytes, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    pattern = regex.compile(SPLIT_PATTERN)
    cache = None
    for batch in batches:
        cache = cache or _build_token_cache(ranks)
        pre_tokens = [
            pa.array(pattern.findall(text.as_py().decode()), pa.string())
            for text in batch
        ]
        yield cache.ids(
            WordBatch(
                pa.concat_arrays(pre_tokens),
                lengths_to_offsets(list(map(len, pre_tokens))),
            )
        )


def _build_token_cache(ranks: bytes) -> TokenCache:
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=_parse_ranks(ranks),
        special_tokens={},
    )
    ids_type = pa.list_(pa.int32())
    return TokenCache(
        lambda uncached: pa.array(
            map(encoding.encode_ordinary, as_strings(uncached)), ids_type
        )
    )


def _decode_batches(ranks: bytes, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    id_to_token = {rank: token for token, rank in _parse_ranks(ranks).items()}
    vocabulary = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
    for id_lists in batches:
        pa.default_memory_pool().release_unused()
        tokens = vocabulary.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        _, token_offsets, content = tokens.buffers()
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        byte_offsets = pa.py_buffer(np.frombuffer(token_offsets, np.int32)[row_offsets])
        yield pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, byte_offsets, content]
        )
