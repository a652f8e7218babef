"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature from each document's word shingles, using multiply-add-shift hashes.
   Documents with identical shingle sets are collapsed into a single node.
2. Split the signatures into LSH bands. Nodes that match on an entire band share a bucket.
3. Compare signatures within each bucket. Transitively similar nodes form candidate clusters.
4. Verify edges within each cluster on the exact shingle sets, recomputed from the texts.
5. Find connected components with alternating large-star and small-star steps.

Steps 3 and 4 use :mod:`millwatch.llm.group_links`, which handles buckets and clusters of any size
without capping them or enumerating their pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, octet_length
from xxhash import xxh3_128_digest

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
from millwatch.llm.group_links import Test, components_within_groups
from millwatch.session import Materializer, materialized, working_tables

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary, buckets array<long>"
_SHINGLES_PER_SLICE = 512
# Probability that signature verification rejects a pair exactly at the similarity threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    bands: int = 32,
    band_rows: int = 5,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= ``min_similarity``.

    Returns one row per ``doc_id`` with ``n_shingles`` (distinct shingle count), ``component_id``
    (smallest id in its component) and ``kept`` (whether the two ids are equal). Edges have no false
    positives. With the defaults, the false negative rate is about four in a million for pairs
    exactly at the threshold, and far lower for more similar pairs.

    ASCII letters are lowercased. A text shorter than one shingle yields a single shingle; a null or
    blank text yields none and matches nothing. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are resolved by keeping the maximum text.
    """
    texts = prepare_keyed_input(docs, "doc_id", "text")
    compute_signatures = partial(
        _compute_signatures, shingle_words, bands, band_rows, seed
    )
    make_signature_predicate = partial(
        _make_signature_predicate,
        _min_signature_matches(bands * band_rows, min_similarity),
    )
    make_jaccard_predicate = partial(
        _make_jaccard_predicate,
        shingle_words,
        Fraction(min_similarity).limit_denominator(),
    )
    with working_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
        )
        shingle_sets = signatures.filter("n_shingles > 0").groupBy("set_digest")
        shingle_sets = materialize(shingle_sets.agg(F.min("doc_id").alias("node")))
        nodes = signatures.withColumnRenamed("doc_id", "node").join(
            shingle_sets, "node", "left_semi"
        )

        collisions = _find_bucket_collisions(nodes, materialize)
        clusters = components_within_groups(
            collisions, make_signature_predicate, block_bytes, materialize
        )
        candidates = _build_candidate_groups(
            clusters, collisions, texts, bands * block_bytes, materialize
        )
        roots = components_within_groups(
            candidates, make_jaccard_predicate, block_bytes, materialize
        )

        roots_by_digest = materialize(shingle_sets.join(roots, "node", "left"))
        component_id = coalesce("root", "node", "doc_id")
        is_kept = (component_id == col("doc_id")).alias("kept")
        labelled = signatures.join(roots_by_digest, "set_digest", "left")
        return materialized(
            labelled.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`find_near_duplicates`."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_bucket_collisions(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, with signatures as the payload."""
    memberships = materialize(nodes.select(explode("buckets").alias("group"), "node"))
    shared_buckets = materialize(
        memberships.groupBy("group").count().filter("count > 1").select("group")
    )
    signatures = nodes.select("node", col("signature").alias("payload"))
    return materialize(
        memberships.join(shared_buckets, "group", "left_semi").join(signatures, "node")
    )


def _build_candidate_groups(
    clusters: DataFrame,
    collisions: DataFrame,
    texts: DataFrame,
    max_cluster_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Build the groups for exact Jaccard verification, with texts as the payload.

    Each cluster forms one group, so each text is shuffled only once. An oversized cluster may be a
    long chain with few candidate pairs, so it is split back into its LSH buckets, which cover all
    of those pairs.
    """
    members = clusters.union(clusters.selectExpr("root AS node", "root").distinct())
    members = materialize(
        texts.toDF("node", "payload").join(broadcast_if_small(members), "node")
    )
    cluster_sizes = members.groupBy("root").agg(
        F.sum(octet_length("payload")).alias("bytes")
    )
    oversized = materialize(cluster_sizes.filter(col("bytes") > max_cluster_bytes))
    cluster_groups = members.selectExpr("root AS group", "node", "payload")
    if oversized.isEmpty():
        return cluster_groups
    cluster_groups = cluster_groups.join(
        oversized, cluster_groups["group"] == oversized["root"], "left_anti"
    )
    bucket_groups = members.join(oversized, "root", "left_semi").join(
        collisions.drop("payload"), "node"
    )
    return materialize(cluster_groups.unionByName(bucket_groups.drop("root")))


def _min_signature_matches(num_hashes: int, similarity: float) -> int:
    """How many minima must agree: a low quantile of their number at the threshold."""
    probabilities = (
        math.comb(num_hashes, k) * similarity**k * (1 - similarity) ** (num_hashes - k)
        for k in range(num_hashes)
    )
    return sum(cdf <= _MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(probabilities))


def _compute_signatures(
    width: int, bands: int, band_rows: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, set digest, 8-bit MinHash values and LSH buckets."""
    hash_params = np.random.default_rng(seed).integers(
        1 << 64, size=(3, bands * band_rows), dtype="u8"
    )
    multipliers, addends, band_multipliers = hash_params
    hash_buffer = np.empty((_SHINGLES_PER_SLICE, len(multipliers)), np.uint64)
    for batch in slice_by_text_bytes(batches):
        minhashes = np.full((len(batch), len(multipliers)), (1 << 64) - 1, np.uint64)
        shingle_counts, digests = [], []
        for doc_minhashes, shingles in zip(
            minhashes, _shingle_hashes(batch["text"], width), strict=True
        ):
            shingle_counts.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLES_PER_SLICE):
                keys = shingles[start : start + _SHINGLES_PER_SLICE, None] >> 32
                hashes = np.multiply(keys, multipliers, out=hash_buffer[: len(keys)])
                hashes += addends
                np.minimum(doc_minhashes, hashes.min(axis=0), out=doc_minhashes)
        minhashes >>= 32
        buckets = (
            ((minhashes + 1) * band_multipliers)
            .reshape(-1, band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_counts,
            "set_digest": digests,
            "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * bands, buckets
            ),
        }
        yield pa.record_batch(columns)


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 64-bit shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            yield sorted_hashes[find_run_starts(sorted_hashes)]
        else:
            yield rolling_hashes(word_hashes[start:end], max(end - start, 1))


def _make_signature_predicate(least_agreement: int, signatures: pa.Array) -> Test:
    matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
    return (
        lambda index, candidates: (matrix[candidates] == matrix[index]).sum(axis=1)
        >= least_agreement
    )


def _make_jaccard_predicate(width: int, threshold: Fraction, texts: pa.Array) -> Test:
    """Build an exact Jaccard predicate, using dictionary-encoded shingles rather than hashes."""
    shingle_ids, offsets = _shingle_sets(texts, width)
    sizes = np.diff(offsets)
    in_query_set = np.zeros(shingle_ids.max() + 1, bool)
    shingle_sets = np.split(shingle_ids, offsets[1:-1])

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        in_query_set[shingle_sets[index]] = True
        matches = in_query_set[
            np.concatenate([shingle_sets[i] for i in candidates.tolist()])
        ]
        in_query_set[shingle_sets[index]] = False
        intersection = np.add.reduceat(
            matches, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[index] + sizes[candidates] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids, flattened, with offsets. Texts must not be blank."""
    words = split_words(pc.ascii_lower(texts))
    # Pad the end of each text so that short texts still produce one full shingle.
    word_ids = words.flat.dictionary_encode().indices.to_numpy()
    padded = np.insert(word_ids, np.repeat(words.offsets[1:], width - 1), -1)
    shingle_counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    shingle_starts = (
        np.arange(len(text_indices))
        + (text_starts - lengths_to_offsets(shingle_counts)[:-1])[text_indices]
    )
    shingle_buffer = pa.py_buffer(
        np.lib.stride_tricks.sliding_window_view(padded, width)[shingle_starts]
    )
    shingles = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingle_starts), [None, shingle_buffer]
    )
    packed_keys = np.sort(
        text_indices << 32 | shingles.dictionary_encode().indices.to_numpy()
    )
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    return packed_keys & 0xFFFFFFFF, lengths_to_offsets(
        np.bincount(packed_keys >> 32, minlength=len(texts))
    )
