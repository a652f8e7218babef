"""Exact substring deduplication using a compacted de Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document
is a walk. A *junction* is a node that walks enter or leave in more than one way. The graph does
not branch between junctions, so walks that share one edge of such a path share the whole path.
Joining the edges with the junctions therefore compacts each walk into a few paths, and a window is
repeated if and only if its path is. The graph is built from hashes, so each path is then verified
against its source text to prevent hash collisions from removing unique content.

Most text is unique and is filtered out with minimizers before the graph is built. Identical
windows have the same minimum n-gram hash, so a window whose minimizer occurs once in the corpus is
unique. The remaining candidate spans are deduplicated and enter the graph once, with a count.

Occurrences are counted and joined, never collected, so a passage can repeat any number of times.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    named_struct,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from millwatch.llm.batches import (
    lengths_to_offsets,
    find_run_starts,
    split_words,
    slice_by_text_bytes,
    rolling_hashes,
)
from millwatch.llm.frames import (
    broadcast_if_small,
    prepare_keyed_input,
    deduplicate_by_id,
)
from millwatch.session import Materializer, materialized, working_tables


def find_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return the word ``spans`` covered by repeated windows, for each ``doc_id`` that has any.

    A window is repeated if the same words occur at any other position, even in the same document.
    All occurrences are reported, including the first. Spans are sorted, disjoint, zero-based word
    ranges ``[start, end)``. Words are compared exactly and the whitespace between them is ignored.
    Null texts and texts shorter than a window have no spans. Rows with a null ``doc_id`` are
    dropped. Rows are first deduplicated by ``doc_id``, keeping the greatest text, so rows that
    share an id do not count as repeats of each other.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words")
    texts = prepare_keyed_input(docs, "doc_id", "text")
    with working_tables(docs.sparkSession) as materialize:
        candidates = _find_candidate_spans(texts, window_words, materialize)
        walks = materialize(
            candidates.groupBy("digest", "text")
            .agg(count("*").alias("copies"))
            .withColumn("walk", monotonically_increasing_id())
        )
        paths = _compact_walks(walks, window_words, materialize)
        path_counts = paths.groupBy("words_digest").agg(F.sum("copies").alias("uses"))
        repeated_paths = paths.join(
            materialize(path_counts.filter("uses > 1")), "words_digest", "left_semi"
        )
        spans_by_walk = repeated_paths.groupBy("walk").agg(
            _merge_spans("start", "end").alias("spans")
        )
        spans_by_digest = materialize(
            spans_by_walk.join(walks.select("walk", "digest"), "walk")
        )
        doc_spans = candidates.join(spans_by_digest, "digest").select(
            "doc_id", "first", inline("spans")
        )
        start = col("first") + col("start")
        end = col("first") + col("end")
        return materialized(
            doc_spans.groupBy("doc_id").agg(_merge_spans(start, end).alias("spans"))
        )


def remove_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove repeated spans from each ``text``, returning one row per ``doc_id``.

    ``n_removed`` is the number of words removed and ``original`` holds the full input row.
    Whitespace in the remaining text is preserved, and texts without spans, including nulls, are
    unchanged. See :func:`find_repeated_spans` for what is removed.
    """
    deduplicated = deduplicate_by_id(docs, "doc_id", ["text"])
    originals = deduplicated.select("doc_id", struct("*").alias("original"))
    text = col("original.text")
    has_spans = col("spans").isNotNull()
    # Nondeterministic so that Spark does not rerun the UDF in a second worker for a later filter.
    remove_spans_udf = arrow_udf(_remove_spans, "binary").asNondeterministic()
    cleaned_text = remove_spans_udf(when(has_spans, text.cast("binary")), "spans")
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    n_removed = aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    spans = broadcast_if_small(find_repeated_spans(docs, window_words), size("spans"))
    return originals.join(spans, "doc_id", "left").select(
        "doc_id",
        when(has_spans, cleaned_text.cast("string")).otherwise(text).alias("text"),
        zeroifnull(n_removed).alias("n_removed"),
        "original",
    )


def _merge_spans(start: str | Column, end: str | Column) -> Column:
    """Build an aggregate that merges overlapping or adjacent spans. Spans must not be nested."""

    def merge(spans: Column) -> Column:
        last = size(spans) - 1
        starts = F.filter(
            spans, lambda x, i: (i == 0) | (get(spans, i - 1).end < x.start)
        )
        ends = F.filter(
            spans, lambda x, i: (i == last) | (get(spans, i + 1).start > x.end)
        )
        return zip_with(
            starts,
            ends,
            lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
        )

    spans = collect_list(named_struct(lit("start"), start, lit("end"), end))
    return transform(array(sort_array(spans)), merge)[0]


def _find_candidate_spans(
    texts: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Return the text spans covering every window whose minimizer occurs more than once."""
    with working_tables(texts.sparkSession) as materialize_temp:
        schema = "minimizer long, doc_id long, start long, end long"
        runs = materialize_temp(
            texts.mapInArrow(partial(_minimizer_runs, width), schema)
        )
        repeated = materialize_temp(
            runs.groupBy("minimizer").count().filter("count > 1").select("minimizer")
        )
        runs_by_doc = runs.join(repeated, "minimizer", "left_semi").groupBy("doc_id")
        spans = materialize_temp(
            runs_by_doc.agg(_merge_spans("start", "end").alias("spans"))
        )
        with_spans = texts.join(broadcast_if_small(spans, size("spans")), "doc_id")
        candidates = with_spans.mapInArrow(
            _extract_span_texts, "doc_id long, first long, digest binary, text binary"
        )
        return materialize(candidates.withColumn("text", col("text").cast("string")))


def _compact_walks(
    walks: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Split the walks into paths at the graph's junctions, each with a digest of its words."""
    schema = "node long, edges long, walk long, at int"
    visits = walks.select("walk", "text").mapInArrow(
        partial(_emit_node_visits, width), schema
    )
    is_junction = (F.min("edges") != F.max("edges")).alias("branches")
    junctions = materialize(
        visits.groupBy("node").agg(is_junction).filter("branches").select("node")
    )
    junction_visits = visits.join(
        broadcast_if_small(junctions), "node", "left_semi"
    ).groupBy("walk")
    split_points = materialize(junction_visits.agg(collect_list("at").alias("cuts")))
    walks_with_splits = walks.drop("digest").join(split_points, "walk", "left")
    schema = "walk long, copies long, start long, end long, words_digest binary"
    return materialize(
        walks_with_splits.mapInArrow(partial(_split_walks_at_junctions, width), schema)
    )


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]


def _minimizer_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share a minimizer, with its word range."""
    ngram_size = width // 3 + 1
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"])
        hashes = rolling_hashes(words.hashes(), ngram_size)
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while (step := min(covered, width - ngram_size + 1 - covered)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        row_indices, windows = words.windows(width)
        min_positions = (minima[windows] & 0xFFFFFFFF).astype(np.intp)
        run_starts = find_run_starts(min_positions)
        starts = windows[run_starts] - words.offsets[row_indices[run_starts]]
        columns = {
            "minimizer": hashes[min_positions[run_starts]].view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices[run_starts]),
            "start": starts,
            "end": starts + np.diff(run_starts, append=len(windows)) + width - 1,
        }
        yield pa.record_batch(columns)


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _extract_span_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the text and digest of each span, with whitespace normalized to single spaces."""
    for batch in slice_by_text_bytes(batches):
        rows = []
        documents = batch.select(["doc_id", "spans"]).to_pylist()
        for document, content in zip(
            documents, _to_bytes_list(batch["text"]), strict=True
        ):
            words = content.split()
            for span in document["spans"]:
                text = b" ".join(words[span["start"] : span["end"]])
                rows.append((document["doc_id"], span["start"], _digest(text), text))
        yield pa.record_batch(
            list(zip(*rows, strict=True)), ["doc_id", "first", "digest", "text"]
        )


def _emit_node_visits(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node visit in each walk, with a hash of the incoming and outgoing edges."""
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        row_indices, positions = words.windows(width - 1)
        walk_positions = positions - words.offsets[row_indices]
        edges = rolling_hashes(hashes, width)
        in_edges = edges.take(positions - 1, mode="clip") * (walk_positions > 0)
        has_next = positions + width <= words.offsets[row_indices + 1]
        out_edges = edges.take(positions, mode="clip") * has_next
        columns = {
            "node": rolling_hashes(hashes, width - 1)[positions].view(np.int64),
            "edges": (3 * in_edges + out_edges).view(np.int64),
            "walk": batch["walk"].take(row_indices),
            "at": walk_positions.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _split_walks_at_junctions(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each walk at its junctions and emit the word range and digest of each path."""
    for batch in slice_by_text_bytes(batches):
        starts, ends, digests = [], [], []
        for content, split_points in zip(
            _to_bytes_list(batch["text"]), batch["cuts"], strict=True
        ):
            spaces = np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
            word_starts = np.concatenate([[0], spaces + 1, [len(content) + 1]])
            junctions = (
                split_points.values.to_numpy()
                if split_points.is_valid
                else np.empty(0, int)
            )
            nodes = np.unique(
                np.concatenate([[0, len(word_starts) - width], junctions])
            )
            starts.append(nodes[:-1])
            ends.append(nodes[1:] + width - 1)
            bounds = (
                word_starts[starts[-1]].tolist(),
                (word_starts[ends[-1]] - 1).tolist(),
            )
            digests += [
                _digest(content[start:end]) for start, end in zip(*bounds, strict=True)
            ]
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, starts)))
        walks = batch.select(["walk", "copies"]).take(row_indices)
        columns = [
            *walks.columns,
            np.concatenate(starts),
            np.concatenate(ends),
            digests,
        ]
        yield pa.record_batch(
            columns, ["walk", "copies", "start", "end", "words_digest"]
        )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each word span and its trailing whitespace from the corresponding text."""
    bounds = np.column_stack([spans.flatten().field(name) for name in ("start", "end")])
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    cleaned_texts = []
    for content, (first, last) in zip(
        contents.to_pylist(), pairwise(offsets), strict=True
    ):
        if content is not None:
            byte_values = np.frombuffer(content, np.uint8)
            is_whitespace = (byte_values == ord(" ")) | (byte_values >= ord("\t")) & (
                byte_values <= ord("\r")
            )
            word_starts = np.flatnonzero(
                ~is_whitespace & np.append(True, is_whitespace[:-1])
            )
            byte_bounds = np.append(word_starts, len(content))[
                bounds[first:last].ravel()
            ].tolist()
            retained_ranges = zip(
                [0, *byte_bounds[1::2]], [*byte_bounds[::2], len(content)], strict=True
            )
            content = b"".join(content[start:end] for start, end in retained_ranges)
        cleaned_texts.append(content)
    return pa.array(cleaned_texts, pa.binary())
