"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes that are coded in lockstep, one id per lane per step, so each step is
a few vectorized operations. Each lane has its own 64-bit range; all lanes share one model, which
starts empty and is updated after every step. Integer arithmetic is used throughout, so a block
encoded on one machine can be decoded on any other.
"""

from __future__ import annotations

import numpy as np

MAX_VOCABULARY = 1 << 19

_LANE_LENGTH = 512
_ORDER0_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _ORDER0_BITS + _WEIGHT_BITS
_ORDER2_SLOTS = 1 << 18
_WORD_BITS = 32
_FULL_RANGE = np.iinfo(np.uint64).max


class _ContextMixer:
    """Models each lane's next-id distribution as a weighted sum of three predictions.

    Order 0 is the frequency of each id so far. Orders 1 and 2 each predict a single id, chosen by a
    streaming majority vote over the ids that followed the same one- or two-id context. There is a set
    of mixing weights for each combination of the two vote margins and whether the predictions agree.
    Each weight tracks its prediction's share of the probability assigned to the observed ids.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        # Each entry packs the candidate id above a two-bit margin. Order-1 entries come first in the table.
        self._votes = np.zeros(vocab_size + _ORDER2_SLOTS, np.int32)
        self._slots = np.repeat([[0], [vocab_size]], n_lanes, axis=1)
        self._credit = np.repeat(
            [[16 << _WEIGHT_BITS], [1 << _WEIGHT_BITS], [1 << _WEIGHT_BITS]], 32, axis=1
        )
        self._recount()
        self._predict()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``targets``."""
        if self._id_at is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = all_ids.repeat(self._widths)
        order1_is_greater = self._guesses[0] > self._guesses[1]
        starts = _look_up(self._starts, self._guesses) * self._weight0
        starts[0] += self._masses[1] * order1_is_greater
        starts[1] += self._masses[0] * ~order1_is_greater
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._masses)
        return _look_up(
            self._id_at,
            ((targets - mass_below[0] - mass_below[1]) / self._weight0).astype(
                np.int32
            ),
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's current interval, and update the model with the ids."""
        indices = ids.astype(np.intp)
        hits = self._guesses == ids
        mass_below = self._masses * (self._guesses < ids)
        hit_mass = self._masses * hits
        starts = (
            _look_up(self._starts, indices) * self._weight0
            + mass_below[0]
            + mass_below[1]
        )
        widths = (
            _look_up(self._widths, indices) * self._weight0 + hit_mass[0] + hit_mass[1]
        )
        self._reweigh(hits, widths)
        self._vote(ids, hits)
        self._slots[1] = len(self._counts) + (
            (self._slots[0] * 0x9E3779B1 >> 12) + indices & _ORDER2_SLOTS - 1
        )
        self._slots[0] = indices
        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _LANE_LENGTH:
            self._recount()
        self._predict()
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _predict(self) -> None:
        self._current = _look_up(self._votes, self._slots)
        self._guesses, self._margins = (
            self._current >> 2,
            self._current.astype(np.int8) & 3,
        )
        agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._state = (self._margins[0] * 8 + self._margins[1] * 2 + agree).astype(
            np.intp
        )
        state_weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        # Pack both weights into one integer, since unpacking is cheaper than a second lookup.
        packed = _look_up(
            (state_weights[0] << _WEIGHT_BITS | state_weights[1]).astype(np.int32),
            self._state,
        )
        weights = np.array([packed >> _WEIGHT_BITS, packed & (1 << _WEIGHT_BITS) - 1])
        self._weight0 = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << _ORDER0_BITS

    def _reweigh(self, hits: np.ndarray, widths: np.ndarray) -> None:
        self._credit -= self._credit >> 4
        self._credit[0] += np.bincount(self._state, minlength=32) << _WEIGHT_BITS
        for order in (1, 2):
            (hit_lanes,) = hits[order - 1].nonzero()
            masses = _look_up(self._masses[order - 1], hit_lanes).astype(np.int64)
            shares = (masses << _WEIGHT_BITS) // _look_up(widths, hit_lanes)
            credit_delta = np.bincount(
                _look_up(self._state, hit_lanes), shares, minlength=32
            ).astype(np.int64)
            self._credit[order] += credit_delta
            self._credit[0] -= credit_delta

    def _vote(self, ids: np.ndarray, hits: np.ndarray) -> None:
        misses = ~hits
        votes = self._current + (
            (hits & (self._margins < 3)).view(np.int8) - misses.view(np.int8)
        )
        votes += ((ids << 2) - votes) * (misses & (self._margins == 0))
        # When several lanes share a context, the last write wins.
        self._votes[self._slots.ravel()] = votes.ravel()

    def _recount(self) -> None:
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
        # Additive smoothing: unseen ids share a few hundred pseudocounts, and every id keeps a width of at least 1.
        smoothed = self._counts * len(self._counts) // 256 + 1
        self._widths = (
            smoothed * ((1 << _ORDER0_BITS) - len(smoothed)) // smoothed.sum() + 1
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._uncounted, self._id_at = [], None


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress a non-empty array of ids, all of which must be below ``vocab_size``."""
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    model = _ContextMixer(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE, np.uint64)
    range_updates = []
    for row in grid:
        starts, widths = model.advance(row)
        scale = ranges >> _TOTAL_BITS
        ranges, shifted_lanes = _renormalize(scale * widths)
        range_updates.append((scale * starts, shifted_lanes))

    # Sum the interval starts in reverse order to propagate all carries in one pass.
    code, words = np.zeros(n_lanes, np.uint64), []
    for increment, shifted_lanes in reversed(range_updates):
        words.append(code[shifted_lanes].astype("<u4").tobytes())
        code[shifted_lanes] >>= _WORD_BITS
        code += increment
    return code.astype("<u8").tobytes() + b"".join(reversed(words))


def decode(payload: bytes, n_ids: int, vocab_size: int) -> np.ndarray:
    """Decompress ``n_ids`` ids from a payload produced by ``encode`` with the same ``vocab_size``."""
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    code = np.frombuffer(payload, "<u8", n_lanes).astype(np.uint64)
    words = np.frombuffer(payload, "<u4", offset=code.nbytes)
    grid = np.empty((n_steps, n_lanes), np.int32)
    model = _ContextMixer(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE, np.uint64)
    for row in grid:
        scale = ranges >> _TOTAL_BITS
        row[:] = model.find((code // scale).astype(np.int32))
        starts, widths = model.advance(row)
        code -= scale * starts
        ranges, shifted_lanes = _renormalize(scale * widths)
        code[shifted_lanes] = (
            code[shifted_lanes] << _WORD_BITS | words[: len(shifted_lanes)]
        )
        words = words[len(shifted_lanes) :]
    return grid.T.astype("<u4", order="C").ravel()[:n_ids]


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. ``mode="wrap"`` is used only because it is fastest."""
    return table.take(indices, mode="wrap")


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


def _renormalize(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left-shift ranges that have become too narrow by one word. Return the ranges and the shifted lanes."""
    (narrow_lanes,) = (ranges < 1 << _WORD_BITS).nonzero()
    ranges[narrow_lanes] <<= _WORD_BITS
    return ranges, narrow_lanes
