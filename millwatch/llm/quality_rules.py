"""Heuristic quality filters and a hashed n-gram likelihood ratio, using only Spark built-ins.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from the trusted documents and one from the whole corpus, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). A document's score is its mean
log-likelihood ratio, and it is kept if it passes the base rules and meets a fixed threshold.

The corpus is scanned twice: once to count and once to score. The model size depends only on the
number of buckets.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millwatch.llm.frames import WORD_PATTERN, broadcast_if_small, extract_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8
# Store log ratios as fixed-point integers so that their sums are order-independent.
_FIXED_POINT_SCALE = 1_000_000


def fit_log_ratios(
    docs: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = 1 << 16,
    shrinkage: float = 2.0,
) -> list[float]:
    """Return each bucket's log probability ratio of the trusted documents to all ``docs``.

    ``trusted_docs`` holds the ``doc_id`` of each trusted document. Trusted counts are shrunk towards
    their expected values under the corpus distribution by up to ``shrinkage`` standard deviations,
    so a small trusted set does not penalise every unseen word. An empty trusted set or corpus gives
    log ratios of 0. Duplicate rows in ``docs`` are counted each time they occur.
    """
    trusted_ids = broadcast_if_small(
        trusted_docs.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    ngram_hashes = _let(
        _word_hashes(extract_words("text")), lambda x: concat(x, _bigram_hashes(x))
    )
    counts = (
        docs.select("doc_id", "text")
        .join(trusted_ids, "doc_id", "left")
        .select("is_trusted", explode(ngram_hashes).alias("hash"))
        .groupBy(_bucket(col("hash"), buckets))
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
        .collect()
    )
    trusted_rate = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        expected = raw_count * trusted_rate
        margin = shrinkage * math.sqrt(raw_count * trusted_rate * (1 - trusted_rate))
        smoothed = min(max(expected, target_count - margin), target_count + margin)
        log_ratios[bucket] = math.log((smoothed + 1) / (expected + 1))
    return log_ratios


def evaluate_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_score: float = -0.08,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return ``doc_id`` and these columns for every input row, including duplicates and null ids:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: the text has too few words or too high a fraction of repeated words;
    - ``kept``: the base rules pass and ``score >= min_score``;
    - ``score``: the mean log ratio over unigrams and bigrams.

    A null text is treated as empty: all its metrics are 0 and it fails the base rules.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # One string that Spark constant-folds into an array is far cheaper than one literal per bucket.
    ratios_csv = ",".join(
        str(round(ratio * _FIXED_POINT_SCALE)) for ratio in log_ratios
    )
    scaled_ratios = split(lit(ratios_csv), ",").cast("array<long>")

    def build_metrics_struct(
        words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        total = aggregate(
            concat(unigrams, bigrams),
            lit(0).cast("long"),
            lambda acc, x: acc + get(scaled_ratios, _bucket(x, len(log_ratios))),
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _repeated_words(words, bigrams),
        }
        score = (
            total
            / _FIXED_POINT_SCALE
            / greatest(size(unigrams) + size(bigrams), lit(1))
        )
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return struct(*count_columns, score.alias("score"))

    def compute_metrics(words: Column) -> Column:
        return _let(
            _word_hashes(words),
            lambda unigrams: _let(
                _bigram_hashes(unigrams),
                lambda x: build_metrics_struct(words, unigrams, x),
            ),
        )

    # Use a generator so the metrics are computed only once, even if the caller filters on them.
    metrics = docs.select(
        "doc_id", inline(transform(array(extract_words(text)), compute_metrics))
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    is_kept = ~base_failed & (col("score") >= min_score)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _bucket(hash_value: Column, buckets: int) -> Column:
    return pmod(hash_value, lit(buckets)).cast("int")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _bigram_hashes(unigrams: Column) -> Column:
    return transform(_drop_last(unigrams, 1), lambda x, i: xxhash64(x, unigrams[i + 1]))


def _repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate window hashes, so they skip the exact string comparison.
    """

    def hash_window(bigram: Column, i: Column) -> Column:
        return xxhash64(
            bigram, *(bigrams[i + offset] for offset in range(2, _REPEAT_WINDOW, 2))
        )

    def build_window(window_hash: Column, i: Column) -> Column:
        text = concat_ws(" ", *(words[i + offset] for offset in range(_REPEAT_WINDOW)))
        return struct(window_hash.alias("hash"), text.alias("text"), i.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_text, next_text = (
                get(sorted_windows, i + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == prev_text) | (window["text"] == next_text)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_REPEAT_WINDOW))
        )

    def count_repeated_words(window_hashes: Column) -> Column:
        starts = _let(
            sort_array(transform(window_hashes, build_window)), find_duplicate_starts
        )
        return when(_count_duplicates(window_hashes) == 0, 0).otherwise(
            _let(starts, count_covered_words)
        )

    return _let(
        transform(_drop_last(bigrams, _REPEAT_WINDOW - 2), hash_window),
        count_repeated_words,
    )
