"""Language identification using a nearest-centroid classifier on TF-IDF character n-grams.

Text is normalized to lowercase letters and single spaces. Its n-grams of one to three characters
are hashed into a vector of sublinear term frequencies, weighted by inverse document frequency and
L2-normalized. Each language has several spherical k-means centroids to cover different styles and
lengths. The centroid with the highest cosine similarity determines the language. A text is
*rejected* if it scores much lower than that language's training texts of similar length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    xxhash64,
)

from millwatch.llm.frames import prepare_input

UNDETERMINED = "und"

_HASH_BITS = 13
_DIMENSIONS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_PROFILE_SCHEMA = (
    "lang string, centroids binary, lengths array<double>, cosines array<double>"
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights, unit-length centroids, and the language of each centroid.

    ``typical`` maps each language to reference text lengths and the median cosine at each length.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: dict[str, tuple[list[float], list[float]]]

    def typical_cosine(self, language: str, length: int) -> float:
        """Return the expected cosine for a language and length. Texts with fewer n-grams score lower."""
        lengths, cosines = self.typical[language]
        interpolated = np.interp(math.log(length), np.log(lengths), cosines)
        return interpolated * math.sqrt(min(length / lengths[0], 1))


def fit_language_model(
    labelled_df: DataFrame, centroids_per_language: int = 8, max_examples: int = 1000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are counted over all rows. Each language's centroids are fitted in a
    separate task on at most ``max_examples`` rows, sampled by a hash of ``doc_id`` and text, so
    memory use and model size do not grow with the corpus. Rows are not deduplicated.
    """
    train_df = prepare_input(labelled_df, "doc_id", "text", "lang")
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(train_df.groupBy("lang").count().collect())
    partial_counts = train_df.select("text").mapInArrow(
        _document_frequencies, "ngram long, documents long"
    )
    frequencies = np.zeros(_DIMENSIONS)
    for ngram, doc_count in partial_counts.groupBy("ngram").sum("documents").collect():
        frequencies[ngram] = doc_count
    idf = (1 + np.log((1 + sum(doc_counts.values())) / (1 + frequencies))).astype(
        np.float32
    )

    def fit_profile(examples: pa.Table) -> pa.Table:
        return _fit_language_profile(examples, idf, centroids_per_language)

    by_language = _sample_examples(train_df, doc_counts, max_examples).groupBy("lang")
    profiles = sorted(by_language.applyInArrow(fit_profile, _PROFILE_SCHEMA).collect())
    centroids = np.frombuffer(b"".join(x.centroids for x in profiles), np.float32)
    return LanguageModel(
        idf,
        centroids.reshape(-1, _DIMENSIONS),
        [
            x.lang
            for x in profiles
            for _ in range(len(x.centroids) // (4 * _DIMENSIONS))
        ],
        {x.lang: (x.lengths, x.cosines) for x in profiles},
    )


def predict_language(
    text: str | Column, model: LanguageModel, min_closeness: float = 0.5
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

    A text scoring below ``min_closeness`` times the expected cosine is rejected but still assigned
    its nearest language. Ties are broken alphabetically. If the text is null or has no letters, or
    the model has no languages, the result is ``und`` with score 0 and is marked as rejected.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = partial(_classify_text, _NgramCounter(), model, min_closeness)
        for batch in batches:
            yield pa.array([classify(text.as_py()) for text in batch], _PREDICTION_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    return predict_udf.asNondeterministic()(make_valid_utf8(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields, keeping duplicates and null ids."""
    predictions = prepare_input(
        docs, "doc_id", predict_language("text", model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


class _NgramCounter:
    """Counts hashed n-grams, caching each character's normalized form on first use."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str | None) -> tuple[np.ndarray, int]:
        """Return the n-gram counts and the normalized text length (0 if there are no letters)."""
        code_points = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)
        chars = self._folded.take(code_points)
        if not chars.all():
            for code in np.unique(code_points[chars == 0]).tolist():
                self._folded[code] = (
                    ord(chr(code).lower()[0]) if chr(code).isalpha() else _SPACE
                )
            chars = self._folded.take(code_points)
        is_letter = chars != _SPACE
        chars = chars[np.append(True, is_letter[1:] | is_letter[:-1])]
        unigrams = chars * _HASH_MULTIPLIER
        bigrams = (unigrams[:-1] + chars[1:]) * _HASH_MULTIPLIER
        trigrams = (bigrams[:-1] + chars[2:]) * _HASH_MULTIPLIER
        counts = np.bincount(
            np.concatenate([unigrams, bigrams, trigrams]) >> (32 - _HASH_BITS),
            minlength=_DIMENSIONS,
        )
        counts[unigrams[0] >> (32 - _HASH_BITS)] -= np.count_nonzero(chars == _SPACE)
        return counts, len(chars) - 1


def _normalized_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.sqrt(counts, dtype=np.float32) * idf
    return vector / np.sqrt(vector @ vector)


def _classify_text(
    counter: _NgramCounter, model: LanguageModel, min_closeness: float, text: str | None
) -> tuple[str, float, bool]:
    counts, length = counter(text)
    if not length or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = (model.centroids @ _normalized_tfidf(counts, model.idf)).round(6)
    language = model.languages[cosines.argmax()]
    score = min(float(cosines.max()), 1.0)
    return (
        language,
        score,
        bool(score < min_closeness * model.typical_cosine(language, length)),
    )


def _decode_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    return (
        text.as_py().decode(errors="replace") for text in column.cast(pa.large_binary())
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    frequencies = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for text in _decode_texts(batch["text"]):
            frequencies += counter(text)[0] > 0
    ngram_ids = np.flatnonzero(frequencies)
    yield pa.record_batch({"ngram": ngram_ids, "documents": frequencies[ngram_ids]})


def _sample_examples(
    df: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` lowest-hash rows per language, pre-filtering to reduce the shuffle."""
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    languages = lit(list(doc_counts)).cast("array<string>")
    fractions = lit([(1.2 * limit + 30) / count for count in doc_counts.values()]).cast(
        "array<double>"
    )
    candidates = df.filter(
        sample_key <= map_from_arrays(languages, fractions)[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return candidates.select("lang", "text", rank.alias("rank")).filter(
        col("rank") <= limit
    )


def _fit_language_profile(
    examples: pa.Table, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Fit one language's centroids and compute its median cosine per text-length bucket."""
    counter = _NgramCounter()
    vectors = np.empty((len(examples), _DIMENSIONS), np.float32)
    lengths = np.empty(len(examples))
    for row, text in enumerate(_decode_texts(examples.sort_by("rank")["text"])):
        counts, lengths[row] = counter(text)
        vectors[row] = _normalized_tfidf(counts, idf)
    centroids = _spherical_k_means(
        vectors, min(max_clusters, math.ceil(len(vectors) / 10))
    )
    cosines = (vectors @ centroids.T).max(axis=1)
    length_buckets = np.array_split(
        np.argsort(lengths, kind="stable"), math.ceil(len(vectors) / 40)
    )
    profile = {
        "lang": examples["lang"][0].as_py(),
        "centroids": centroids.tobytes(),
        "lengths": [float(np.median(lengths[bucket])) for bucket in length_buckets],
        "cosines": [float(np.median(cosines[bucket])) for bucket in length_buckets],
    }
    return pa.Table.from_pylist([profile])


def _spherical_k_means(
    vectors: np.ndarray, num_clusters: int, max_iter: int = 25
) -> np.ndarray:
    """Run Lloyd's algorithm on the unit sphere, seeded with the first vectors; drop empty clusters."""
    centroids, labels = vectors[:num_clusters], None
    for _ in range(max_iter):
        previous_labels = labels
        labels = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        sums = (np.unique(labels)[:, None] == labels).astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
