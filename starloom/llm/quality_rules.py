"""Rule-based quality filters: repetition counts and divergence from typical prose in a language.

Each text has two histograms, one of character classes and one of common words. Each is compared
with the language references by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
Menus, tables, markup and all-caps text are far from every reference.

The rules use only built-in Spark expressions, and applying them needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    map_keys,
    map_values,
    median,
    regexp_count,
    regexp_replace,
    row_number,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    json_literal,
    split_on_whitespace,
    text_or_empty,
    with_struct_fields,
    words,
)
from starloom.llm.training import MAX_LANGUAGES, validate_language_count
from starloom.sources.scratch import ScratchScope, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
# Sliding window size in words for detecting repetition; must be a power of two.
REPEAT_WINDOW = 8

# Character classes other than whitespace and lowercase or caseless letters: symbols, uppercase
# letters, digits, sentence punctuation, and all other characters.
CHAR_CLASS_PATTERNS = (
    SYMBOL_PATTERN,
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[\p{P}&&[^#*%&]]",
    r"[^\p{L}\p{M}\p{N}\p{P}$|<>]",
)
N_CHAR_CLASSES = len(CHAR_CLASS_PATTERNS) + 2

# Weights are quantized to multiples of this power of two so their sums are order-independent.
_WEIGHT_STEP = 2**-20
_REFERENCES_SCHEMA = (
    "array<struct<lang: string, classes: array<double>, words: map<string, double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes and common words."""

    lang: str
    classes: Sequence[float]
    words: Mapping[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum number of words.
        max_repeat_percent: Maximum percentage of words in repeated windows.
        max_class_distance: Maximum distance for the character class histogram.
        max_word_distance: Maximum distance for the common word histogram.
        min_class_sample: The character class check is skipped for texts with fewer characters.
        min_word_sample: The common word check is skipped for texts with fewer words.
        sampling_noise: For a histogram of n items, the squared distance may exceed the squared
            threshold by this value divided by n, since short texts deviate by chance.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.2
    max_word_distance: float = 0.2
    min_class_sample: int = 200
    min_word_sample: int = 50
    sampling_noise: float = 4.0


def _count_char_classes(text: Column, raw_tokens: Column) -> Column:
    """Count whitespace, each class in `CHAR_CLASS_PATTERNS`, and lowercase or caseless letters."""

    def count_classes(remaining_text: Column) -> Column:
        pattern_counts = (
            regexp_count(remaining_text, lit(pattern))
            for pattern in CHAR_CLASS_PATTERNS
        )
        return array(size(raw_tokens) - 1, *pattern_counts)

    # One cheap pass strips most of a typical text, so the other patterns only scan the remainder.
    partial_counts = let(
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""), count_classes
    )
    return let(
        partial_counts,
        lambda counts: array_append(counts, length(text) - array_sum(counts)),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def _hash_windows(tokens: Column) -> Column:
    """Compute a 64-bit hash of each sliding window by doubling its width: 1, 2, 4, then 8 words."""

    def double_width(hashes: Column, width: int) -> Column:
        def combine_with_next(window_hash: Column, i: Column) -> Column:
            return shiftleft(window_hash, width).bitwiseXOR(get(hashes, i + width))

        return transform(hashes, combine_with_next)

    hashes = transform(tokens, lambda word: xxhash64(word))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(double_width, width=2**level))
    return F.slice(hashes, 1, size(tokens) - (REPEAT_WINDOW - 1))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return array_sum(transform(starts, count_newly_covered))

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats,
            let(
                let(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        )

    n_repeated = when(
        size(tokens) > REPEAT_WINDOW, let(_hash_windows(tokens), count_from_windows)
    )
    return coalesce(n_repeated, lit(0))


def _common_word_shares(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Map each vocabulary word found in ``tokens`` to its relative frequency."""

    def compute_frequencies(sorted_words: Column) -> Column:
        def build_map(run_ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                count = end - coalesce(get(run_ends, i - 1), lit(-1))
                return struct(sorted_words[end], count / size(tokens))

            return map_from_entries(transform(run_ends, build_entry))

        run_end_markers = transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i),
        )
        return let(F.filter(run_end_markers, isnotnull), build_map)

    return let(
        sort_array(F.filter(tokens, lambda word: word.isin(*vocabulary))),
        compute_frequencies,
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def divergence_term(a: Column, b: Column) -> Column:
        left, right = (
            when(x > 0, x * log2(2 * x / (a + b))).otherwise(0.0) for x in (a, b)
        )
        return (left + right) / 2

    return sqrt(
        greatest(array_sum(zip_with(p, q, divergence_term), "double"), lit(0.0))
    )


def _append_remainder(shares: Column) -> Column:
    def append_remaining_mass(bound_shares: Column) -> Column:
        return array_append(
            bound_shares, greatest(1 - array_sum(bound_shares, "double"), lit(0.0))
        )

    return let(shares, append_remaining_mass)


def _nearest_reference_distances(
    tokens: Column, class_counts: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return both distances to the reference that minimizes their sum, or null if there is none."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    reference_array = json_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )

    def compute_distances(profile: Column, reference: Column) -> Column:
        reference_words = reference["words"]
        observed_shares = transform(
            map_keys(reference_words), lambda w: coalesce(profile["words"][w], lit(0.0))
        )
        distances = array(
            jensen_shannon_distance(profile["classes"], reference["classes"]),
            jensen_shannon_distance(
                _append_remainder(observed_shares),
                _append_remainder(map_values(reference_words)),
            ),
        )
        lang = reference["lang"].alias("lang")
        return let(
            distances, lambda pair: struct(pair[0] + pair[1], lang, pair.alias("both"))
        )

    class_shares = let(
        array_sum(class_counts),
        lambda total: transform(class_counts, lambda n: n / total),
    )
    histograms = struct(
        class_shares.alias("classes"),
        _common_word_shares(tokens, vocabulary).alias("words"),
    )
    candidates = let(
        histograms,
        lambda profile: transform(
            reference_array, lambda entry: compute_distances(profile, entry)
        ),
    )
    return when(size(tokens) > 0, array_min(candidates))


def _compute_text_metrics(
    text: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return a struct of all count and distance metrics for a text."""

    def with_counts(raw_tokens: Column) -> Column:
        tokens = array_remove(raw_tokens, "")
        class_counts = _count_char_classes(text, raw_tokens)
        return let(
            tokens,
            lambda bound_tokens: let(
                class_counts, partial(with_distances, bound_tokens)
            ),
        )

    def with_distances(tokens: Column, class_counts: Column) -> Column:
        nearest = _nearest_reference_distances(tokens, class_counts, references)
        return let(nearest, partial(build_metrics, tokens, class_counts))

    def build_metrics(tokens: Column, class_counts: Column, nearest: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": array_sum(class_counts) - class_counts[0],
            "n_symbols": class_counts[1 + CHAR_CLASS_PATTERNS.index(SYMBOL_PATTERN)],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            nearest["lang"].alias("reference_lang"),
            nearest["both"][0].alias("class_distance"),
            nearest["both"][1].alias("word_distance"),
        )

    return let(split_on_whitespace(text), with_counts)


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances and pass/fail flags computed over each full text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` flags texts that are too
    short or repetitive. ``class_distance`` and ``word_distance`` refer to the nearest reference,
    ``reference_lang`` (ties broken by name), so a wrong or null ``lang`` has no effect.
    ``kept`` is true if the text passes all rules.

    A null text is treated as empty: its counts are 0, its distances are null, and it fails. Without
    references, all distances are null and only the count-based rules apply.
    """

    def exceeds_threshold(
        distance_col: str, threshold: float, sample_size_col: str, min_sample_size: int
    ) -> Column:
        max_divergence = threshold**2 + try_divide(
            lit(thresholds.sampling_noise), sample_size_col
        )
        return (
            (col(sample_size_col) >= min_sample_size)
            & (col(distance_col) ** 2 > max_divergence)
        ).eqNullSafe(True)

    docs_with_metrics = with_struct_fields(
        docs, _compute_text_metrics(text_or_empty(), references)
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    class_check_failed = exceeds_threshold(
        "class_distance",
        thresholds.max_class_distance,
        "word_chars",
        thresholds.min_class_sample,
    )
    word_check_failed = exceeds_threshold(
        "word_distance",
        thresholds.max_word_distance,
        "n_words",
        thresholds.min_word_sample,
    )
    passes_all_rules = ~(base_failed | class_check_failed | word_check_failed)
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    )


def _median_class_shares(texts: DataFrame, min_texts: int) -> DataFrame:
    """Compute the median share of each character class per language, which is robust to outliers.

    Shares are rounded to three decimals, so an exact median needs at most 1,001 counters.
    """
    counts = _count_char_classes(col("text"), split_on_whitespace(col("text")))
    texts_with_counts = with_struct_fields(texts, struct(counts.alias("counts")))
    shares = (
        F.round(col("counts")[i] / array_sum(col("counts")), 3)
        for i in range(N_CHAR_CLASSES)
    )
    return (
        texts_with_counts.groupBy("lang")
        .agg(array(*map(median, shares)).alias("classes"), F.count("*").alias("texts"))
        .filter((col("texts") >= min_texts) & (array_max("classes") > 0))
    )


def _find_common_words(texts: DataFrame, n_words: int, min_variety: float) -> DataFrame:
    """Return the top ``n_words`` alphabetic words per language with their relative frequencies."""
    n_tokens = size("tokens")
    n_distinct = size(array_distinct("tokens"))
    damping = least(
        try_divide(n_distinct**2, n_tokens * float(min_variety) ** 2), lit(1.0)
    )
    occurrences = (
        texts.select("lang", explode(array(words(col("text")))).alias("tokens"))
        .withColumn("weight", ceil(damping / _WEIGHT_STEP) * _WEIGHT_STEP)
        .select("lang", "weight", explode("tokens").alias("word"))
    )
    counts = materialize(
        occurrences.groupBy("lang", "word").agg(F.sum("weight").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    # Spark applies the rank limit in each task before the shuffle, so no language is a hot key.
    word_rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "word")
    )
    return (
        counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .withColumn("place", word_rank)
        .filter(col("place") <= n_words)
        .join(totals, "lang")
        .select("lang", struct("word", col("count") / col("total")).alias("entry"))
        .groupBy("lang")
        .agg(map_from_entries(collect_list("entry")).alias("words"))
    )


def fit_references(
    docs: DataFrame, n_words: int = 16, min_texts: int = 5, min_variety: float = 3.0
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_texts`` non-empty texts.

    A null ``lang`` is treated as ``und``. All texts are used, including to find the ``n_words``
    most common words. A text with d distinct words contributes at most (d / ``min_variety``)^2
    words of weight, so a word repeated thousands of times in one text does not become common. An
    empty input returns no references.
    """
    language = coalesce(col("lang").cast("string"), lit("und")).alias("lang")
    texts = docs.filter(col("text") != "").select(language, "text")
    with ScratchScope(docs.sparkSession):
        common_words = _find_common_words(texts, n_words, min_variety)
        profiles = _median_class_shares(texts, min_texts).join(common_words, "lang")
        rows = (
            profiles.orderBy("lang")
            .select("lang", "classes", "words")
            .take(MAX_LANGUAGES + 1)
        )
    validate_language_count(len(rows))
    return [
        LanguageReference(
            lang,
            [share / sum(class_shares) for share in class_shares],
            dict(sorted(word_shares.items())),
        )
        for lang, class_shares, word_shares in rows
    ]
