"""A document quality classifier using word vectors built by random indexing.

Words are hashed into a fixed number of slots, each with a sparse random *index vector*. A word's
vector is the L2-normalised sum of its neighbours' index vectors across the corpus, so words in
similar contexts get similar vectors (Sahlgren, "An Introduction to Random Indexing", 2005). Index
vectors for the word's first and last bytes are appended to provide a signal even for rare words
with little context. Each document's word vectors are mean-pooled, and a small MLP maps the pooled
features to the probability that the document is high quality.

Only fixed-size partial sums are shuffled, and the model size is independent of the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64

from millwatch.llm.batches import WordBatch, split_words, slice_by_text_bytes
from millwatch.llm.frames import prepare_input
from millwatch.llm.network import MLPClassifier, fit_mlp

# The nonzero entries of an index vector, each assigned to a random dimension.
_INDEX_SIGNS = (1, -1, 1, -1)
_SPELLING_DIMENSIONS = 24
_WORDS_PER_SLICE = 4096


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (one per hash slot) and the classifier that scores the pooled features."""

    word_vectors: np.ndarray
    network: MLPClassifier


def fit_word_vectors(
    docs: DataFrame, num_slots: int = 1 << 15, dimensions: int = 48, seed: int = 0
) -> np.ndarray:
    """Fit unsupervised word vectors on ``text``. Words with no neighbours get a zero vector."""
    places = np.random.default_rng(seed).integers(
        dimensions, size=(len(_INDEX_SIGNS), num_slots)
    )
    sum_contexts = partial(_context_sums, places.astype(np.int16), dimensions)
    partial_sums = prepare_input(docs, "text").mapInArrow(
        sum_contexts, "slot long, sums array<long>"
    )
    totals = array(*(F.sum(col("sums")[k]) for k in range(dimensions)))
    sums = (
        partial_sums.groupBy("slot")
        .agg(totals.cast("array<float>").alias("sums"))
        .toArrow()
    )
    vectors = np.zeros((num_slots, dimensions), np.float32)
    context_vectors = (
        sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    vectors[sums["slot"].to_numpy()] = context_vectors
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> QualityModel:
    """Fit word vectors on all ``docs`` and the classifier on those with a ``quality`` label.

    The classifier is trained on at most ``max_examples`` documents, sampled by hashing ``doc_id``.
    Null ids and labels other than 0 and 1 are ignored. Duplicate ids use the minimum label and the
    maximum text. Unless both classes are present, the model predicts a constant score.
    """
    vectors = fit_word_vectors(docs, seed=seed)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .withColumn("lot", xxhash64("doc_id", lit(seed)))
        .orderBy("lot")
        .limit(max_examples)
    )
    examples = prepare_input(docs, "doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("lot", "label").agg(F.max("text").alias("text"))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            features = pa.array(list(_pool_features(batch["text"], vectors)))
            yield batch.select(["lot", "label"]).append_column("features", features)

    train_table = examples.mapInArrow(
        extract_features, "lot long, label int, features array<float>"
    ).toArrow()
    train_table = train_table.sort_by("lot")
    features = train_table["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, _feature_count(vectors))
    return QualityModel(
        vectors, fit_mlp(features, train_table["label"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] per row, including duplicates and null ids.

    Null and blank texts are all scored as documents with no words.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            scores = model.network.probabilities(
                _pool_features(batch["text"], model.word_vectors)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = prepare_input(docs, col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _context_sums(
    places: np.ndarray, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each word's neighbours, reversing the vectors of left neighbours."""
    num_slots = places.shape[1]
    sums = np.zeros(num_slots * dimensions, np.int64)
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"])
        word_slots = (words.hashes() % num_slots).astype(np.intp)
        _, bigram_starts = words.windows(2)
        left = word_slots[bigram_starts]
        right = word_slots[bigram_starts + 1]
        left_row_start = left * dimensions
        right_row_end = right * dimensions + (dimensions - 1)
        for dim_by_slot, sign in zip(places, _INDEX_SIGNS, strict=True):
            np.add.at(sums, left_row_start + dim_by_slot[right], sign)
            np.add.at(sums, right_row_end - dim_by_slot[left], sign)
    sums = sums.reshape(num_slots, dimensions)
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    slot_sums = pa.ListArray.from_arrays(
        np.arange(len(nonzero_slots) + 1) * dimensions, sums[nonzero_slots].ravel()
    )
    yield pa.record_batch({"slot": nonzero_slots, "sums": slot_sums})


def _feature_count(vectors: np.ndarray) -> int:
    return vectors.shape[1] + _SPELLING_DIMENSIONS + 3


def _spelling_sums(words: WordBatch) -> np.ndarray:
    """For each text, sum the index vectors of the first and last byte of every word."""
    sums = np.zeros((len(words.offsets) - 1, _SPELLING_DIMENSIONS))
    if len(words.flat):
        index_vectors = np.random.default_rng(0).choice(
            [-1.0, 0, 0, 1], (512, _SPELLING_DIMENSIONS)
        )
        _, byte_offsets, data = words.flat.cast(pa.large_binary()).buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(words.flat) + 1, 8 * words.flat.offset
        )
        data = np.frombuffer(data, np.uint8)
        boundary_ids = np.column_stack(
            [data[byte_offsets[:-1]], data[byte_offsets[1:] - 1] + np.intp(256)]
        )
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            sums[row] = (
                np.bincount(boundary_ids[start:end].ravel(), minlength=512)
                @ index_vectors
            )
    return sums


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors and append three document-level features.

    These are the mean cosine similarity of adjacent words, the norm of the mean vector, and the log
    word count.
    """
    words = split_words(texts)
    word_slots = (words.hashes() % len(vectors)).astype(np.intp)
    sums = np.zeros((len(texts), vectors.shape[1]))
    cosine_sums = np.zeros(len(texts))
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        for offset in range(start, end, _WORDS_PER_SLICE):
            overlapping_slice = vectors.take(
                word_slots[offset : min(offset + _WORDS_PER_SLICE + 1, end)], axis=0
            )
            sums[row] += np.einsum("ij->j", overlapping_slice[:_WORDS_PER_SLICE])
            cosine_sums[row] += np.einsum(
                "ij,ij->", overlapping_slice[:-1], overlapping_slice[1:]
            )
    word_counts = np.diff(words.offsets)
    means = np.column_stack([sums, _spelling_sums(words), cosine_sums])
    means /= np.maximum(word_counts, 1)[:, None]
    norms = np.linalg.norm(means[:, : vectors.shape[1]], axis=1)
    return np.column_stack([means, norms, np.log1p(word_counts)]).astype(np.float32)
