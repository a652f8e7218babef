"""Helpers for processing Arrow batches in a task: word splitting, hashing and grouping by key."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLER = 0xBF58476D1CE4E5B9


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts; text i spans ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        encoded = self.flat.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return word_hashes[encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``flat`` offset of each ``width``-word window within a text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        skipped_words = self.offsets[:-1] - lengths_to_offsets(counts)[:-1]
        return text_indices, np.arange(len(text_indices)) + skipped_words[text_indices]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return WordBatch(
        word_lists.flatten(),
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, without the overhead of an Arrow scalar per text."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash for each complete sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_GOLDEN, len(hashes)), out=prefix_sums[1:])
    window_hashes = (prefix_sums[width:] - prefix_sums[:n_windows]) * _powers(
        pow(_GOLDEN, -1, 1 << 64), n_windows
    )
    window_hashes = (window_hashes ^ (window_hashes >> 32)) * np.uint64(_SCRAMBLER)
    return window_hashes ^ (window_hashes >> 29)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // target_bytes), len(batch)]
        ):
            yield batch[start:end]
    release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices per key. Input must be sorted by non-null numeric keys."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(
                [*find_run_starts(*columns).tolist(), len(batch)]
            ):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)
    release_memory()


class TokenCache:
    """Cache of token ids for words or pre-tokens, to avoid re-encoding them within a task.

    The cache is cleared once it exceeds ``max_bytes``, bounding memory without affecting results.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 << 20
    ):
        self._encode = encode
        self._capacity = max_bytes
        self._forget()

    def ids(self, words: WordBatch) -> pa.ListArray:
        """Return the token ids of each text, concatenated in word order."""
        if self._known.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        # Arrow would otherwise retain the buffers of earlier batches.
        pa.default_memory_pool().release_unused()
        encoded = words.flat.cast(pa.string()).dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        token_ids = self._ids.take(cache_indices)
        # Arrow's take is several times faster on binary arrays than on list arrays.
        buffers = map(
            pa.py_buffer,
            [4 * token_ids.offsets.to_numpy(), token_ids.values.to_numpy()],
        )
        packed = pa.Array.from_buffers(pa.binary(), len(token_ids), [None, *buffers])
        _, offsets_buffer, data_buffer = packed.take(encoded.indices).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32)[words.offsets] // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(data_buffer, np.int32, offsets[-1])
        )

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each unique word, encoding and inserting any cache misses."""
        # Probing the batch with the cached words needs a much smaller hash table than the reverse.
        matches = pc.index_in(self._known, value_set=unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = (
            self._encode(misses[start : start + 8192])
            for start in range(0, len(misses), 8192)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._known = pa.concat_arrays([self._known, misses])
        return cache_indices

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
