"""An adaptive context-mixing range coder for token ids.

The probability of the next id is a weighted mix of four predictors:

====================  ============================================================
order 2               the id that last followed the previous two ids
order 1               the id that last followed the previous id
order 0               ids seen so far in the block, weighted by frequency
uniform               the whole vocabulary, as a fallback for unseen ids
====================  ============================================================

The mixing weights are learned online, separately for each combination of the order-2 and order-1
confidence levels and whether those predictions agree. An id is encoded in the interval of the
first predictor that covers it.

Each block starts with a fresh model and stores the CRC-32 of its ids. Blocks are independent, so
coding is vectorized with one block per lane: each NumPy operation advances every lane by one id.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from millwatch.llm.batches import lengths_to_offsets

BLOCK_IDS = 4096
BLOCKS_AT_ONCE = 1024
MAX_VOCABULARY = 1 << 18

_PREDICTORS = np.arange(4)[:, None]
# Positions in a block at which the order-0 frequency tables are rebuilt.
_RECOUNTS = tuple(20 << exponent for exponent in range(8))
_CONTEXT_BITS = np.array([[12], [10]], np.uint32)
# Four cumulative weights are packed into a uint64. Updating predictor k increments totals k to 3.
_GAINS = np.array(
    [(0x0001000100010001 << 16 * k) % (1 << 64) for k in range(4)], np.uint64
)

# Inner-loop constants are stored as arrays to avoid a NumPy conversion on every use.
_uint32 = partial(np.array, dtype=np.uint32)
_uint64 = partial(np.array, dtype=np.uint64)
_CONTEXT_MULTIPLIER = _uint32(0x9E3779B1)
_ID_BITS = _uint32(18)
_ID_MASK = _uint32(MAX_VOCABULARY - 1)
_SEEN_ONCE = _uint32(MAX_VOCABULARY)
_TAG_SHIFT = _uint32(12)
_TAG_MASK = _uint32(0xFFF << 20)
_LEAST_TAG = _uint32(1 << 20)
_ONE = _uint32(1)
_SURE_BITS = _uint32(2)
_COUNT_BITS = _uint32(16)
_COUNT_MASK = _uint32(0xFFFF)
_WEIGHT_BITS = _uint64(16)
_WEIGHT_MASK = _uint64(0xFFFF)
_LAST_TOTAL = _uint64(48)
_EVERY_TOTAL = _uint64(_GAINS[0])
_TOP_BITS = _uint64(0x800080008000)
_WORD_BITS, _WORD = _uint64(32), _uint64(1 << 32)


class Block(NamedTuple):
    """An encoded block of up to ``BLOCK_IDS`` ids, with their count and checksum."""

    n_ids: int
    crc32: int
    code: bytes


class ChecksumError(ValueError):
    """Stored data does not match its checksum."""


def encode_blocks(ids: np.ndarray, vocab_size: int) -> Iterator[Block]:
    """Encode token ids in ``[0, vocab_size)`` as consecutive blocks."""
    if (
        vocab_size > MAX_VOCABULARY
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"Ids must lie below the vocabulary's size, at most {MAX_VOCABULARY}"
        )
    for offset in range(0, len(ids), BLOCK_IDS * BLOCKS_AT_ONCE):
        chunk = ids[offset : offset + BLOCK_IDS * BLOCKS_AT_ONCE]
        lanes = np.zeros(
            (-(-len(chunk) // BLOCK_IDS), min(len(chunk), BLOCK_IDS)), "<u4"
        )
        lanes.ravel()[: len(chunk)] = chunk
        for lane, encoded in enumerate(_encode(lanes, vocab_size)):
            token_ids = lanes[lane, : len(chunk) - lane * BLOCK_IDS]
            yield Block(len(token_ids), zlib.crc32(token_ids), encoded)


def decode_blocks(blocks: Sequence[Block], vocab_size: int) -> np.ndarray:
    """Decode blocks into one array of ids. Raises :class:`ChecksumError` for a corrupt block."""
    offsets = lengths_to_offsets([block.n_ids for block in blocks])
    ids = np.empty(offsets[-1], "<u4")
    for start in range(0, len(blocks), BLOCKS_AT_ONCE):
        for i, lane in enumerate(
            _decode_lanes(blocks[start : start + BLOCKS_AT_ONCE], vocab_size), start
        ):
            token_ids = lane[: blocks[i].n_ids]
            if zlib.crc32(token_ids) != blocks[i].crc32:
                raise ChecksumError(f"Block {i} does not match its checksum")
            ids[offsets[i] : offsets[i + 1]] = token_ids
    return ids


class _ContextModel:
    """The order-2 and order-1 predictors and the mixing weights, for one block per lane.

    Each hash table entry packs a 12-bit context tag, a 2-bit confidence level and an 18-bit id.
    """

    def __init__(self, n_lanes: int):
        sizes = 1 << _CONTEXT_BITS.astype(np.int64)
        self._tables = (
            np.arange(n_lanes) * sizes + lengths_to_offsets(sizes * n_lanes)[:-1, None]
        )
        self._entries = np.zeros(sizes.sum() * n_lanes, np.uint32)
        self._slot_shift = np.repeat(32 - _CONTEXT_BITS, n_lanes, axis=1)
        self._hashes = np.zeros((2, n_lanes), np.uint32)
        self._mixers = np.arange(n_lanes) * 32
        self._weights = np.full(n_lanes * 32, _GAINS.sum())

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two predicted ids and the packed cumulative weights of the four predictors."""
        self._slots = self._tables + (self._hashes >> self._slot_shift)
        self._tags = self._hashes << _TAG_SHIFT & _TAG_MASK
        entries = self._entries.take(self._slots, mode="clip") ^ self._tags
        entries *= entries < _LEAST_TAG
        self._guesses, confidence = entries & _ID_MASK, entries >> _ID_BITS
        agree = self._guesses[0] == self._guesses[1]
        self._mixer = self._mixers + (
            (confidence[0] << _SURE_BITS | confidence[1]) << _ONE | agree
        )
        self._totals = self._weights.take(self._mixer, mode="clip")
        return self._guesses, self._totals

    def learn(self, ids: np.ndarray, predictor: np.ndarray) -> None:
        """Update the model with the observed ids and the predictors used to code them."""
        self._weights[self._mixer] = self._totals + _GAINS.take(predictor, mode="clip")
        confidence = _SEEN_ONCE << (self._guesses == ids)
        self._entries[self._slots.ravel()] = (self._tags | confidence | ids).ravel()
        self._hashes[0] = (self._hashes[1] + ids) * _CONTEXT_MULTIPLIER
        self._hashes[1] = ids * _CONTEXT_MULTIPLIER


def _predictor_interval(
    cum_weights: np.ndarray, predictor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and width of a predictor's interval in the cumulative weights."""
    shift = predictor.view(np.uint64) * _WEIGHT_BITS
    start = cum_weights << _WEIGHT_BITS >> shift & _WEIGHT_MASK
    return start, (cum_weights >> shift & _WEIGHT_MASK) - start


def _recount_intervals(n_steps: int) -> Iterator[tuple[int, int]]:
    return pairwise([0, *(step for step in _RECOUNTS if step < n_steps), n_steps])


def _build_frequency_tables(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's sorted ids and their frequency ranges as ``first_index << 16 | count``."""
    sorted_ids = np.sort(history, axis=1)
    is_first = np.ones(sorted_ids.shape, bool)
    is_first[:, 1:] = sorted_ids[:, 1:] != sorted_ids[:, :-1]
    run_starts = np.flatnonzero(is_first)
    counts = np.diff(run_starts, append=sorted_ids.size)
    freq_ranges = (run_starts % sorted_ids.shape[1] << 16 | counts).astype(np.uint32)
    return sorted_ids, np.repeat(freq_ranges, counts).reshape(sorted_ids.shape)


def _lookup_frequency_ranges(
    next_ids: np.ndarray, history: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the packed frequency range of each id, or 0 if it is not in its lane's history."""
    result = np.zeros(next_ids.shape, np.uint32)
    if history.size:
        range_by_id = np.zeros(vocab_size, np.uint32)
        for lane, (sorted_ids, freq_ranges) in enumerate(
            zip(*_build_frequency_tables(history), strict=True)
        ):
            seen_ids = sorted_ids.astype(np.intp)
            range_by_id[seen_ids] = freq_ranges
            range_by_id.take(next_ids[lane], out=result[lane], mode="clip")
            range_by_id[seen_ids] = 0
    return result


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 16):
        transposed[:, start : start + 16] = matrix[start : start + 16].T
    return transposed


def _encode(lanes: np.ndarray, vocab_size: int) -> Iterator[bytes]:
    n_lanes, n_steps = lanes.shape
    model = _ContextModel(n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, (1 << 64) - 1, np.uint64
    )
    # Each id emits at most one word. Carries into emitted words are recorded and applied last.
    words = np.zeros((n_steps + 2, n_lanes), np.uint32)
    carries = np.zeros((n_steps + 2, n_lanes), bool)
    cursor, carry = np.arange(n_lanes), np.zeros(n_lanes, bool)

    def emit_word(lane_indices: np.ndarray) -> None:
        pos = cursor[lane_indices]
        lane_low = low[lane_indices]
        words.ravel()[pos], carries.ravel()[pos] = (
            lane_low >> _WORD_BITS,
            carry[lane_indices],
        )
        cursor[lane_indices], low[lane_indices], carry[lane_indices] = (
            pos + n_lanes,
            lane_low << _WORD_BITS,
            False,
        )

    for begin, end in _recount_intervals(n_steps):
        next_ids = lanes[:, begin:end]
        next_ranges = _lookup_frequency_ranges(next_ids, lanes[:, :begin], vocab_size)
        total_freqs = np.array([1, 1, begin, vocab_size], np.uint64)
        for ids, freq_ranges in zip(
            _blocked_transpose(next_ids), _blocked_transpose(next_ranges), strict=True
        ):
            predictions, cum_weights = model.predict()
            missed = predictions != ids
            both_missed = missed[0] & missed[1]
            freq_ranges = freq_ranges * both_missed
            is_unseen = both_missed & (freq_ranges < _ONE)
            predictor = (missed[0].view(np.uint8) + both_missed + is_unseen).astype(
                np.int64
            )
            start, weight = _predictor_interval(cum_weights, predictor)
            weight_scale = width // (cum_weights >> _LAST_TOTAL)
            freq_scale = (
                weight_scale * weight // total_freqs.take(predictor, mode="clip")
            )
            increment = weight_scale * start + freq_scale * (
                freq_ranges >> _COUNT_BITS | ids * is_unseen
            )
            low += increment
            carry |= low < increment
            width = freq_scale * np.maximum(freq_ranges & _COUNT_MASK, _ONE)
            renorm_lanes = (width < _WORD).nonzero()[0]
            emit_word(renorm_lanes)
            width[renorm_lanes] <<= _WORD_BITS
            model.learn(ids, predictor)
    for _ in range(2):
        emit_word(np.arange(n_lanes))
    lengths = cursor // n_lanes
    buffers = (
        _blocked_transpose(matrix[: lengths.max()]).astype(">u4")
        for matrix in (words, carries)
    )
    for length, lane_words, lane_carries in zip(
        lengths.tolist(), *buffers, strict=True
    ):
        value, carry_bits = (
            int.from_bytes(row[:length].tobytes()) for row in (lane_words, lane_carries)
        )
        yield (value + (carry_bits << 32)).to_bytes(4 * length)


def _decode_lanes(blocks: Sequence[Block], vocab_size: int) -> np.ndarray:
    n_lanes = len(blocks)
    n_steps = max(block.n_ids for block in blocks)
    model = _ContextModel(n_lanes)
    words = np.frombuffer(b"".join(block.code for block in blocks), ">u4").astype(
        np.uint32
    )
    cursor = lengths_to_offsets([len(block.code) // 4 for block in blocks])[:-1] + 2
    value = words[cursor - 2] * _WORD + words[cursor - 1]
    width = np.full(n_lanes, (1 << 64) - 1, np.uint64)
    lanes = np.zeros((n_lanes, n_steps), "<u4")
    for begin, end in _recount_intervals(n_steps):
        sorted_ids, freq_table = _build_frequency_tables(lanes[:, : max(begin, 1)])
        row_offsets = np.arange(n_lanes) * sorted_ids.shape[1]
        total_freqs = np.array([1, 1, sorted_ids.shape[1], vocab_size], np.uint64)
        decoded = np.empty((end - begin, n_lanes), np.uint32)
        for ids in decoded:
            predictions, cum_weights = model.predict()
            weight_scale = width // (cum_weights >> _LAST_TOTAL)
            # The subtraction borrows the top bit of each field whose total exceeds the scaled value.
            reached_bits = (
                value // weight_scale * _EVERY_TOTAL | _TOP_BITS
            ) - cum_weights & _TOP_BITS
            predictor = np.bitwise_count(reached_bits).astype(np.int64)
            start, weight = _predictor_interval(cum_weights, predictor)
            freq_scale = (
                weight_scale * weight // total_freqs.take(predictor, mode="clip")
            )
            value -= weight_scale * start
            symbol_index = (value // freq_scale).astype(np.uint32)
            is_order_2, is_order_1, is_order_0, is_unseen = predictor == _PREDICTORS
            table_index = row_offsets + symbol_index * is_order_0
            freq_ranges = freq_table.take(table_index, mode="clip") * is_order_0
            unseen_ids = symbol_index * is_unseen
            ids[:] = sorted_ids.take(table_index, mode="clip") * is_order_0 | unseen_ids
            ids |= predictions[0] * is_order_2 | predictions[1] * is_order_1
            value -= freq_scale * (freq_ranges >> _COUNT_BITS | unseen_ids)
            width = freq_scale * np.maximum(freq_ranges & _COUNT_MASK, _ONE)
            renorm_lanes = (width < _WORD).nonzero()[0]
            pos = cursor[renorm_lanes]
            value[renorm_lanes] = value[renorm_lanes] << _WORD_BITS | words.take(
                pos, mode="clip"
            )
            cursor[renorm_lanes] = pos + 1
            width[renorm_lanes] <<= _WORD_BITS
            model.learn(ids, predictor)
        lanes[:, begin:end] = _blocked_transpose(decoded)
    return lanes
