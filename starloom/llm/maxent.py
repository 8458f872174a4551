"""NumPy kernels for a hashed maximum-entropy model with a class-factored softmax, run per task.

A symbol's probability is that of its class times that of the symbol within the class (Goodman,
2001). Classes form a tree, so the factor at each level is a softmax over only `WIDTH` children,
with the children's corpus frequencies as its prior. Every context feature adds one weight per
child, read from a slot indexed by hashing the feature with the class (Mikolov et al., 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from starloom.llm.characters import splitmix64

WIDTH, MIN_LEVELS = 16, 3
# Only add a level to the class tree if this many training tokens remain per symbol.
TOKENS_PER_SYMBOL = 256
# Lags of the context words in each feature: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))
# A slot holds one float32 weight per child class, plus its update count.
SLOT_BYTES = 4 * WIDTH + 8
MIN_SLOT_BITS = 16

BATCH_TOKENS = 16_384
# Batches are processed in tiles of this many rows so the working set stays in the CPU cache.
TILE_ROWS = 4_096
CACHE_LINE_BYTES = 64
# The per-slot learning rate is LEARNING_RATE / (DAMPING + the slot's update count).
LEARNING_RATE, DAMPING = 5.0, 40.0
# Logits are clipped to this magnitude so exp() does not overflow in float32.
MAX_LOGIT = 30.0

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_TILE_PAIR_OFFSETS = np.tile(np.arange(WIDTH // 2), TILE_ROWS)


def choose_num_levels(n_tokens: int, n_words: int) -> int:
    """Choose the class tree depth, growing it until symbols outnumber words or would be too rare."""
    levels = MIN_LEVELS
    while (
        WIDTH**levels <= n_words
        and WIDTH ** (levels + 1) * TOKENS_PER_SYMBOL <= n_tokens
    ):
        levels += 1
    return levels


def choose_slot_bits(n_tokens: int, levels: int, max_bytes: int) -> int:
    """Return log2 of the slots per feature: one per token and level, capped by ``max_bytes``."""
    max_slot_bits = (max_bytes // (len(FEATURES) * SLOT_BYTES)).bit_length() - 1
    if max_slot_bits < MIN_SLOT_BITS:
        min_bytes = len(FEATURES) * SLOT_BYTES << MIN_SLOT_BITS
        raise ValueError(
            f"The weights need at least {min_bytes} bytes, not {max_bytes}."
        )
    return min(max((n_tokens * levels).bit_length(), MIN_SLOT_BITS), max_slot_bits)


class TokenBatch(NamedTuple):
    """Word IDs, symbols and positions within their texts for a sequence of consecutive tokens."""

    words: np.ndarray
    symbols: np.ndarray
    positions: np.ndarray


def _hash_contexts(tokens: TokenBatch) -> np.ndarray:
    """Hash each context feature for each token, without crossing text boundaries."""
    keys = np.zeros((len(FEATURES), len(tokens.words)), np.int64)
    for key, lags in zip(keys, FEATURES):
        for lag in lags:
            key <<= 31
            key += np.where(tokens.positions >= lag, np.roll(tokens.words, lag) + 1, 0)
    return splitmix64(keys)


def _row_sums(odds: np.ndarray) -> np.ndarray:
    # For short rows this is faster than sum(axis=1).
    return np.einsum("ij->i", odds)


def _tile_slices(n_rows: int) -> Iterator[slice]:
    return (slice(start, start + TILE_ROWS) for start in range(0, n_rows, TILE_ROWS))


def _align_to_cache_line(weights: np.ndarray) -> np.ndarray:
    """Return a float32 copy aligned so that no slot straddles two cache lines."""
    n_bytes = 4 * weights.size
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % CACHE_LINE_BYTES
    aligned = buffer[start : start + n_bytes].view(np.float32).reshape(weights.shape)
    aligned[:] = weights
    return aligned


def _apply_gradient_steps(
    weights: np.ndarray, slots: np.ndarray, steps: np.ndarray
) -> None:
    """Scatter-add a tile's steps to their slots, two weights at a time via a complex64 view."""
    # Prefetch the slots in bulk; np.add.at would otherwise stall on each cache miss in turn.
    weights.take(slots * WIDTH)
    pair_indices = (slots * (WIDTH // 2)).repeat(WIDTH // 2)
    pair_indices += _TILE_PAIR_OFFSETS[: len(pair_indices)]
    np.add.at(
        weights.view(np.complex64).ravel(),
        pair_indices,
        steps.view(np.complex64).ravel(),
    )


@dataclass
class MaxEnt:
    """Parameters of the maximum-entropy model.

    They are stored and serialized in a compact form, with float16 weights and float32 visits.
    Training and scoring need twice that precision; see `copy` and `widen`.

    Attributes:
        levels: Depth of the class tree.
        slot_bits: Log2 of the number of slots per feature.
        frequencies: For each class, the frequency of each child.
        weights: For each slot, the weight of each child. A slot's weights share a cache line,
            which keeps lookups in large tables fast.
        visits: Number of gradient updates applied to each slot.
    """

    levels: int
    slot_bits: int
    frequencies: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, symbol_frequencies: np.ndarray, levels: int, slot_bits: int
    ) -> "MaxEnt":
        """Create a compact model with zero weights, which predicts by symbol frequency alone."""
        priors = symbol_frequencies / symbol_frequencies.sum()
        by_level = [
            priors.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
            for level in range(levels)
        ]
        frequencies = np.concatenate(by_level).astype(np.float32)
        weights = np.zeros((len(FEATURES) << slot_bits, WIDTH), np.float16)
        return cls(
            levels, slot_bits, frequencies, weights, np.zeros(len(weights), np.float32)
        )

    @property
    def n_symbols(self) -> int:
        """The number of distinct output symbols."""
        return WIDTH**self.levels

    def copy(self) -> "MaxEnt":
        """Return a full-precision copy that can be trained independently."""
        return replace(
            self,
            weights=_align_to_cache_line(self.weights),
            visits=self.visits.astype(np.float64),
        )

    def widen(self) -> None:
        """Losslessly upcast the parameters in place, dropping the compact arrays."""
        if self.weights.dtype == np.float16:
            self.weights, self.visits = _align_to_cache_line(
                self.weights
            ), self.visits.astype(np.float64)

    def _factors(
        self, tokens: TokenBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's slots, classes and target children, one entry per level and token."""
        context_hashes = _hash_contexts(tokens)
        slot_offsets = (np.arange(len(FEATURES)) << self.slot_bits)[:, None]
        hash_shift = np.uint64(64 - self.slot_bits)
        n_classes = WIDTH ** np.arange(self.levels)[:, None]
        # Classes are numbered in level order from the root, like the nodes of a heap.
        class_offsets = (n_classes - 1) // (WIDTH - 1)
        for start in range(0, len(tokens.words), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            prefixes = tokens.symbols[batch] // n_classes[::-1]
            classes = class_offsets + prefixes // WIDTH
            targets = prefixes.ravel() % WIDTH
            keys = (context_hashes[:, None, batch] + classes.view(np.uint64)).reshape(
                len(FEATURES), -1
            )
            slots = (keys * _HASH_MULTIPLIER >> hash_shift).view(
                np.int64
            ) + slot_offsets
            yield slots, classes.ravel(), targets

    def _odds(self, slots: np.ndarray, classes: np.ndarray) -> np.ndarray:
        odds = self.weights.take(slots[0], axis=0)
        for feature_slots in slots[1:]:
            odds += self.weights.take(feature_slots, axis=0)
        np.exp(odds.clip(-MAX_LOGIT, MAX_LOGIT, out=odds), out=odds)
        odds *= self.frequencies.take(classes, axis=0)
        return odds

    def log10_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding words in its text."""
        batch_factors = []
        row_offsets = np.arange(TILE_ROWS) * WIDTH
        for slots, classes, targets in self._factors(tokens):
            factors = np.empty(len(classes), np.float32)
            for tile in _tile_slices(len(classes)):
                odds = self._odds(slots[:, tile], classes[tile])
                target_indices = row_offsets[: len(odds)] + targets[tile]
                factors[tile] = odds.take(target_indices) / _row_sums(odds)
            batch_factors.append(factors.reshape(self.levels, -1))
        return np.log10(
            np.concatenate([batch.prod(axis=0, dtype=float) for batch in batch_factors])
        )

    def learn(self, tokens: TokenBatch) -> None:
        """Take a gradient step on the log-likelihood of each batch, updating active slots only."""
        gradient_buffer = np.empty((self.levels * BATCH_TOKENS, WIDTH), np.float32)
        for slots, classes, targets in self._factors(tokens):
            gradients = gradient_buffer[: len(classes)]
            for tile in _tile_slices(len(classes)):
                odds = self._odds(slots[:, tile], classes[tile])
                np.divide(odds, _row_sums(odds)[:, None], out=gradients[tile])
            gradients.ravel()[np.arange(len(targets)) * WIDTH + targets] -= 1
            for feature_slots in slots:
                np.add.at(self.visits, feature_slots, 1.0)
                visits = self.visits.take(feature_slots)
                rates = (-LEARNING_RATE / (DAMPING + visits)).astype(np.float32)
                for tile in _tile_slices(len(classes)):
                    steps = np.einsum("i,ij->ij", rates[tile], gradients[tile])
                    _apply_gradient_steps(self.weights, feature_slots[tile], steps)
