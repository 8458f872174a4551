"""Vectorized text processing on flat NumPy arrays, avoiding Python loops per word or character."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

# Character classes. Letters from caseless scripts count as lowercase.
SPACE, SIGN, DIGIT, MARK, LOWER, UPPER = range(6)

_KIND_BY_CATEGORY = {"L": LOWER, "M": MARK, "N": DIGIT}
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = map(unicodedata.category, map(chr, range(len(lowercase))))
    kinds = np.fromiter(
        (_KIND_BY_CATEGORY.get(name[0], SIGN) for name in categories), np.uint8
    )
    kinds[np.char.isspace(lowercase.view("U1"))] = SPACE
    upper_codes = np.flatnonzero(
        np.char.isupper(lowercase.view("U1")) & (kinds == LOWER)
    )
    kinds[upper_codes] = UPPER
    lowercase[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return kinds, lowercase


class CharacterBatch:
    """A batch of concatenated texts, each followed by a space.

    Attributes:
        kinds: Character class of each character.
        codes: Lowercase code point of each character.
        lengths: Length of each text in characters, including the trailing space.
        owners: Index of the text that each character belongs to.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = [f"{text} " for text in texts.to_pylist()]
        raw_codes = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.kinds, self.codes = (
            table.take(raw_codes) for table in _build_unicode_tables()
        )
        self.lengths = np.array([len(text) for text in strings])
        self.owners = np.repeat(np.arange(len(strings)), self.lengths)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected characters per text, given a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.lengths))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """A 64-bit polynomial rolling hash over arbitrary spans of a sequence, using prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, _INVERSE_HASH_BASE, np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * (values + np.uint64(1)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
