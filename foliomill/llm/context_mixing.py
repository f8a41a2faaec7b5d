"""The arithmetic of logistic context mixing (Mahoney, 2005), on batches of texts.

A text is coded bit by bit, and ends with a byte that UTF-8 never uses. For every bit:

1. A predictor for each order looks up, under the preceding bytes and the bits of this byte so
   far, exactly how often the training texts went on with a 0 and with a 1.
2. Their log odds are summed with the set of weights that a gate picks: the bit's place in its byte,
   and how much the predictors have seen.
3. An adaptive probability map refines that sum.
4. A last mixer weighs the short contexts' share, the long ones' and the refinement. It starts
   afresh with each text, and learns from every stride of it once that has been coded.

Steps 1 to 3 depend only on a *gram*, a byte with the four before it, so they are done once for each
distinct gram.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from foliomill.llm.arrays import (
    MB,
    TextArray,
    lowercase_ascii,
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

CONTEXT_ORDERS = (0, 1, 2, 3, 4)
END_OF_TEXT = 0xFF
STRIDE = 64
PRIOR = np.float32(0.3)
HIGH_COUNT_THRESHOLD = 16
NUM_GATES = 8 * (2 * len(CONTEXT_ORDERS) + 1)
# The probability map has a knot at each whole log odds from -12 to 12, for each partial byte.
NUM_KNOTS = 25
MIXER_RATE = 0.05
MAP_RATE = 0.02
TEXT_RATE = 0.002
MINI_BATCH_SIZE = 256
NUM_SHORT_ORDERS = 3
NUM_TERMS = 3
# Strides are prepared in parts with no more than this many bytes and distinct grams.
PART_BYTES, PART_GRAMS = 5 * MB, 2**19
NGRAMS_PER_LOOKUP = 2**15
EMPTY_SENTINEL = np.uint64(2**63)


@dataclass(frozen=True)
class Counters:
    """Ascending ``keys`` as ``keys_of`` makes them, and the sum of the counts ``before`` each.

    The bytes that follow a context with the same first bits are neighbours, so the count for any
    bit is the difference of two sums, and no two contexts share one.
    """

    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "Counters":
        order = keys.argsort()
        return cls(keys[order], lengths_to_offsets(counts[order]))

    def plus(self, keys: np.ndarray, counts: np.ndarray) -> "Counters":
        return self.of(
            np.append(self.keys, keys), np.append(np.diff(self.before), counts)
        )

    def seen(self, grams: np.ndarray) -> np.ndarray:
        """For each gram and order, how often each of its bits came, and how often the opposite."""
        keys, which = np.unique(
            np.stack(build_context_keys(grams), axis=1).ravel(), return_inverse=True
        )
        counts = np.empty((2, 8, len(keys)), np.float32)
        first = keys & ~np.uint64(0xFF)
        low = self._below(first)
        high = self._below(first + np.uint64(256))
        for place in range(8):
            bit = np.uint64(0x80 >> place)
            middle = self._below(first | bit)
            is_one = keys & bit > 0
            zeros, ones = middle - low, high - middle
            counts[:, place] = np.where(is_one, ones, zeros), np.where(
                is_one, zeros, ones
            )
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            first |= keys & bit
        return counts.transpose(2, 0, 1).take(
            which.reshape(-1, len(CONTEXT_ORDERS)), axis=0
        )

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self.before[self.keys.searchsorted(keys)]


@dataclass(frozen=True)
class Mixer:
    """The gated ``weights`` of the predictors, and the probability map's ``corrections``."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        shares = np.add(CONTEXT_ORDERS, 1, dtype=np.float32) ** 2
        return cls(
            np.tile(shares / shares.sum(), (NUM_GATES, 1)).T.copy(),
            np.zeros(256 * NUM_KNOTS, "f4"),
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        weights, corrections = np.split(
            vector.astype(np.float32), [len(CONTEXT_ORDERS) * NUM_GATES]
        )
        return cls(weights.reshape(len(CONTEXT_ORDERS), NUM_GATES), corrections)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections])


def extract_ngrams(texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams at every position of the padded texts; where each text's own begin, and how many."""
    data, offsets = lowercase_ascii(texts)
    margin = max(CONTEXT_ORDERS)
    padded = np.insert(data, np.repeat(offsets, margin), END_OF_TEXT)
    padded = np.concatenate([padded, np.zeros(STRIDE, np.uint8)])
    firsts = offsets[:-1] + margin * np.arange(len(offsets) - 1)
    return sliding_uint64_windows(padded), firsts, np.diff(offsets) + 1


def count_grams(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts, and how often each occurs."""
    windows, firsts, lengths = extract_ngrams(texts)
    return np.unique(
        _windows_to_ngrams(windows[concat_ranges(firsts, lengths)]), return_counts=True
    )


def build_context_keys(grams):
    """For each order: a leading one, the context and the byte. Takes an array or a column."""
    return [grams % 256 ** (order + 1) + 256 ** (order + 1) for order in CONTEXT_ORDERS]


def train_mixer(
    seen: np.ndarray, grams: np.ndarray, counts: np.ndarray, start: Mixer
) -> Mixer:
    """Go on from ``start`` with online gradient descent (AdaGrad) through the counted grams.

    Each occurrence is predicted as if it alone had not been counted. Otherwise the longest context
    would always look right.
    """
    vector = start.to_vector()
    weights, corrections = np.split(vector, [start.weights.size])
    mixer = Mixer(weights.reshape(start.weights.shape), corrections)
    rates = np.repeat([MIXER_RATE, MAP_RATE], [len(weights), len(corrections)])
    squares = np.ones(len(vector))
    for at in range(0, len(grams), MINI_BATCH_SIZE):
        some = slice(at, at + MINI_BATCH_SIZE)
        batch, times = (
            _ForwardPass(seen[some], grams[some], mixer, left_out=1),
            counts[some, None],
        )
        error, gates = times * _sigmoid(-batch.mixed), batch.gates.ravel()
        by_order = [
            np.bincount(gates, (error * odds).ravel(), NUM_GATES) for odds in batch.odds
        ]
        error = times * _sigmoid(-batch.mixed - batch.correction) * batch.signs
        shares = np.stack([error * (1 - batch.beyond), error * batch.beyond])
        knots = np.stack([batch.knots, batch.knots + 1]).ravel()
        ascent = np.concatenate(
            [*by_order, np.bincount(knots, shares.ravel(), len(corrections))]
        )
        squares += ascent**2
        vector += rates * ascent / np.sqrt(squares)
    return mixer


def terms_of(counters: Counters, grams: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Each input of the last mixer, for each gram and bit."""
    terms = np.empty((NUM_TERMS, len(grams), 8), np.float32)
    # Neighbouring grams share contexts, and find their counters close together.
    for part in np.array_split(grams.argsort(), len(grams) // NGRAMS_PER_LOOKUP + 1):
        seen = counters.seen(grams[part])
        for at in range(0, len(part), 1024):
            some = part[at : at + 1024]
            batch = _ForwardPass(seen[at : at + 1024], grams[some], mixer)
            short, long = np.split(batch.weighted, [NUM_SHORT_ORDERS])
            terms[:, some] = short.sum(axis=0), long.sum(axis=0), batch.correction
    return terms


def compute_code_lengths(
    texts: TextArray, find_terms: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The bits that each text takes, its end included, given a way to the ``terms_of`` grams."""
    windows, firsts, lengths = extract_ngrams(texts)
    n_strides = -(-lengths // STRIDE)
    # All first strides come first, then all second ones, so that many texts advance together.
    steps = concat_ranges(0, n_strides)
    order = steps.argsort(kind="stable")
    owners = np.repeat(np.arange(len(lengths)), n_strides)[order]
    steps = steps[order]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    starts = firsts[owners] + steps * STRIDE
    remaining = lengths[owners] - steps * STRIDE

    trust = np.ones((len(lengths), NUM_TERMS), np.float32)
    # The padding of a last stride has even odds, which is 8 bits a byte.
    bits = -8.0 * (n_strides * STRIDE - lengths)
    for first, which, distinct in _iter_ngram_chunks(windows, starts, remaining):
        terms, size = find_terms(distinct), len(which)
        terms[:, distinct == EMPTY_SENTINEL] = 0
        edges = np.union1d(
            np.clip(step_offsets - first, 0, size), np.arange(0, size, 64)
        )
        for start, end in pairwise(edges.tolist()):
            own = owners[first + start : first + end]
            inputs = terms.take(which[start:end], axis=1)
            inputs = inputs.reshape(NUM_TERMS, len(own), 8 * STRIDE).swapaxes(0, 1)
            right = _sigmoid(trust[own, None, :] @ inputs)
            bits[own] -= np.log2(right).sum(axis=(1, 2))
            trust[own] += TEXT_RATE * (inputs @ (1 - right).swapaxes(1, 2))[
                :, :, 0
            ].clip(-50, 50)
    return bits


def _iter_ngram_chunks(
    windows: np.ndarray, starts: np.ndarray, remaining: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each part: its first stride, which gram each of its bytes has, and the distinct grams."""
    first, size = 0, PART_BYTES // STRIDE
    while first < len(starts):
        part = slice(first, first + size)
        grams = _windows_to_ngrams(sliding_window_view(windows, STRIDE)[starts[part]])
        grams[np.arange(STRIDE) >= remaining[part, None]] = EMPTY_SENTINEL
        which, distinct = pd.factorize(grams.ravel(), size_hint=2**17)
        if len(distinct) > PART_GRAMS:
            size //= 2
        else:
            yield first, which.reshape(grams.shape), distinct
            first += size


class _ForwardPass:
    """Steps 1 to 3 for some grams. All log odds are in favour of the bit that really comes."""

    def __init__(
        self, seen: np.ndarray, grams: np.ndarray, mixer: Mixer, left_out: int = 0
    ):
        same, other = seen.transpose(2, 1, 0, 3).copy()
        same -= left_out
        self.odds = np.log((same + PRIOR) / (other + PRIOR))
        both = same + other
        experience = ((both > 0).view(np.uint8) + (both >= HIGH_COUNT_THRESHOLD)).sum(
            axis=0, dtype=np.uint8
        )
        self.gates = 8 * experience + np.arange(8)
        self.weighted = mixer.weights.take(self.gates, axis=1) * self.odds
        self.mixed = self.weighted.sum(axis=0)

        # A leading one and the bits of the byte so far, this one included.
        paths = (grams & np.uint64(0xFF) | np.uint64(0x100)).astype(np.int32)[:, None]
        paths = paths >> np.arange(7, -1, -1, dtype=np.int32)
        self.signs = (2 * (paths & 1) - 1).astype(np.float32)
        place = np.clip(self.signs * self.mixed + NUM_KNOTS // 2, 0, NUM_KNOTS - 1.001)
        below = np.floor(place)
        self.knots = (paths >> 1) * NUM_KNOTS + below.astype(np.intp)
        self.beyond = place - below
        lower = mixer.corrections.take(self.knots)
        upper = mixer.corrections.take(self.knots + 1)
        self.correction = self.signs * (lower + (upper - lower) * self.beyond)


def _windows_to_ngrams(windows: np.ndarray) -> np.ndarray:
    return windows >> np.uint64(8 * (7 - max(CONTEXT_ORDERS)))


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-odds, 30)))
