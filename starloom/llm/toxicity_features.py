"""Dense feature extraction and lexicon term hashing for the toxicity model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.characters import (
    DIGIT,
    LOWER,
    SIGN,
    UPPER,
    CharacterBatch,
    SpanHasher,
    to_list_array,
    find_runs,
)

# Common English insults, used to seed the lexicon.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool freak fuck fucking idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly worthless
"""
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
"""
# Leetspeak characters used to evade filters, and the letters they replace.
STAND_INS = "013457@$!*"
STAND_IN_LETTERS = "oieastasiu"

# Words are looked up in full and by prefixes of these lengths, to match inflected forms.
STEM_LENGTHS = (4, 5, 6)
# Lexicon features are computed at each threshold, from possibly to almost certainly toxic.
STRENGTH_THRESHOLDS = (0.45, 0.65, 0.85)
# An insult within this many words of a second-person pronoun counts as directed at the reader.
MAX_PRONOUN_DISTANCE = 4

FEATURES = (
    *(
        f"lexicon_{metric}_{threshold}"
        for metric in ("density", "hits")
        for threshold in STRENGTH_THRESHOLDS
    ),
    "insult_density",
    "second_person_density",
    "addressed_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "stand_in_rate",
    "stretched_letter_rate",
)

_DEOBFUSCATION_TABLE = np.zeros(128, np.uint8)
_DEOBFUSCATION_TABLE[list(STAND_INS.encode())] = list(STAND_IN_LETTERS.encode())


class _NormalizedWords:
    """The words in a batch of texts, lowercased and with leetspeak mapped back to letters."""

    def __init__(self, texts: pa.Array) -> None:
        self.chars = chars = CharacterBatch(texts)
        is_letter = chars.kinds >= LOWER
        # Only replace leetspeak between letters, so prices and exclamations are left alone.
        run_starts, ends = find_runs(
            _DEOBFUSCATION_TABLE.take(chars.codes, mode="clip") > 0
        )
        between_letters = is_letter[run_starts - 1] & is_letter[ends]
        lengths = (ends - run_starts)[between_letters]
        offsets = np.repeat(ends[between_letters] - np.cumsum(lengths), lengths)
        self.stand_ins = offsets + np.arange(lengths.sum())
        in_word = chars.kinds >= DIGIT
        codes = chars.codes.copy()
        in_word[self.stand_ins] = True
        codes[self.stand_ins] = _DEOBFUSCATION_TABLE[codes[self.stand_ins]]

        self.starts, ends = find_runs(in_word)
        hasher = SpanHasher(codes)
        stems = (
            hasher(self.starts, np.minimum(self.starts + n, ends)) + n
            for n in STEM_LENGTHS
        )
        self.terms = np.stack([hasher(self.starts, ends), *stems]).view(np.int64)


def to_whole_word_terms(word_list: str) -> np.ndarray:
    """Return the whole-word hash of each word in a whitespace-separated list."""
    return _NormalizedWords(pa.array([word_list])).terms[0]


def terms_of(texts: pa.Array) -> pa.ListArray:
    """Return each text's words and stems as 64-bit hashes, including duplicates."""
    words = _NormalizedWords(texts)
    return to_list_array(
        words.terms.T.ravel(), words.chars.count(words.starts) * len(words.terms)
    )


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their strengths: the estimated probability that a text with one is toxic."""

    terms: np.ndarray
    strengths: np.ndarray

    def strength_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the strength of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(
            len(self.terms)
        )
        return np.append(self.strengths, 0)[indices.to_numpy()].reshape(terms.shape)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return np.where(
        text_ids[neighbours] == text_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def features_of(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Compute `FEATURES` for each text (all 0 if it is empty). Hits count distinct words."""
    words = _NormalizedWords(texts)
    chars = words.chars
    text_ids = words.chars.owners[words.starts]
    n_words = np.maximum(chars.count(words.starts), 1)

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return chars.count(words.starts[selected_words])

    strength = lexicon.strength_of(words.terms).max(axis=0)
    matches = np.flatnonzero(strength >= STRENGTH_THRESHOLDS[0])
    _, first_indices = np.unique(
        words.terms[0, matches] + text_ids[matches], return_index=True
    )
    distinct_matches = matches[first_indices]
    densities = [
        count_per_text(matches[strength[matches] >= threshold]) / n_words
        for threshold in STRENGTH_THRESHOLDS
    ]
    hits = [
        count_per_text(distinct_matches[strength[distinct_matches] >= threshold])
        for threshold in STRENGTH_THRESHOLDS
    ]
    pronouns = np.flatnonzero(
        np.isin(words.terms[0], to_whole_word_terms(SECOND_PERSON_PRONOUNS))
    )
    distance = _distance_to_nearest(matches, pronouns, text_ids)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, text_ids[matches], 1 / (1 + distance))

    is_letter = chars.kinds >= LOWER
    is_repeated = is_letter & (chars.codes == np.roll(chars.codes, 1))
    columns = [
        *densities,
        *hits,
        count_per_text(np.isin(words.terms[0], to_whole_word_terms(INSULTS))) / n_words,
        count_per_text(pronouns) / n_words,
        count_per_text(matches[distance <= MAX_PRONOUN_DISTANCE]) / n_words,
        proximity,
        chars.count(chars.kinds == UPPER) / np.maximum(chars.count(is_letter), 1),
        chars.count(chars.kinds == SIGN) / chars.lengths,
        chars.count(chars.codes == ord("!")) / n_words,
        chars.count(words.stand_ins) / n_words,
        chars.count(is_repeated & np.roll(is_repeated, 1)) / n_words,
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(FEATURES))
    )
