"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word starts as an array of single bytes. An ``aggregate`` then repeatedly merges the adjacent
pair with the lowest rank, looking up ranks in a map literal. The most frequent distinct words, up
to a limit, are pre-encoded once and broadcast; the remaining rare words are encoded inline.
Documents are therefore encoded in the task that reads them, and neither texts nor token IDs are
shuffled. Python does no merging: it only splits texts into words and looks up pre-encoded ones.
"""

import base64
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    get,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starloom.llm import bpe_words
from starloom.llm.expressions import (
    let,
    json_literal,
    literal_map,
    map_get,
    unpack_row,
    with_large_literal,
)
from starloom.llm.workers import (
    LOOKUP_CHUNK_LIMITS,
    count_tokens,
    make_text_udf,
    sanitized_text,
)
from starloom.operators.joins import estimate_size_bytes

# Pre-tokenization regex that splits text into words for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Approximate sample size for choosing the words to pre-encode. Affects speed, never token IDs.
MAX_SAMPLE_BYTES = 2**27
# Longer words are rare. They are not pre-encoded, and merge all occurrences of a pair in one step.
LONG_WORD_THRESHOLD = 48
_POSITION_BITS = (LONG_WORD_THRESHOLD + 1).bit_length()
_NO_RANK = 2**31 - 1

# During merging, each byte is represented by the character with the same code point. The bracket
# delimiters are outside the byte range, so they cannot collide with the data.
_BYTE_ENCODING = "ISO-8859-1"
_OPEN, _CLOSE = "⟨", "⟩"


@dataclass(frozen=True)
class Vocabulary:
    """A trained BPE vocabulary that maps each token's bytes to its rank, which is also its ID.

    As with all standard pre-tokenization patterns, ``pattern`` must match every character and must
    never put a space in the same word as the visible character before it.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )


def read_vocabulary(
    directory: str | None = None, file: str = RANK_FILE, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one Base64 token and its rank per line, by default in ``TOKENIZER_DIR``."""
    fields = Path(directory or os.environ["TOKENIZER_DIR"], file).read_bytes().split()
    tokens = map(base64.b64decode, fields[::2])
    ranks = map(int, fields[1::2])
    return Vocabulary(dict(zip(tokens, ranks)), pattern)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    token_ranks = {
        token.decode(_BYTE_ENCODING): rank for token, rank in vocabulary.ranks.items()
    }
    token_ranks.pop("", None)
    return literal_map(token_ranks, "int")


def _encode_short_word(word: Column, rank_map: Column) -> Column:
    """Return the token IDs of a short word. Each merge looks up only the two pairs it affects.

    The state holds one bit-packed long per token: the rank of the pair it forms with the next
    token, that pair's start and end, and the split position between the two tokens. The minimum
    value identifies the next merge.
    """

    def get_rank(start: Column, end: Column) -> Column:
        return map_get(rank_map, substr(word, start, end - start))

    def pack_pair(start: Column, end: Column, split: Column) -> Column:
        fields = (
            coalesce(get_rank(start, end), lit(_NO_RANK)).cast("long"),
            start,
            end,
            split,
        )
        return reduce(
            lambda acc, x: shiftleft(acc, _POSITION_BITS).bitwiseOR(x), fields
        )

    def unpack_positions(packed: Column) -> list[Column]:
        fields = (
            shiftright(packed, 2 * _POSITION_BITS),
            shiftright(packed, _POSITION_BITS),
            packed,
        )
        return [field.bitwiseAND(2**_POSITION_BITS - 1) for field in fields]

    def merge_pair(pairs: Column, min_pair: Column) -> Column:
        merged_start, merged_end, _ = unpack_positions(min_pair)

        def update_neighbor(pair: Column) -> Column:
            start, end, split = unpack_positions(pair)
            expr = when(split == merged_start, pack_pair(start, merged_end, split))
            return expr.when(
                split == merged_end, pack_pair(merged_start, end, split)
            ).otherwise(pair)

        merged = transform(array_remove(pairs, min_pair), update_neighbor)
        return when(min_pair < _NO_RANK << 3 * _POSITION_BITS, merged).otherwise(pairs)

    def merge_step(pairs: Column, size_if_unfinished: Column) -> Column:
        merged = let(array_min(pairs), partial(merge_pair, pairs))
        return when(F.size(pairs) == size_if_unfinished, merged).otherwise(pairs)

    def get_token_id(packed: Column) -> Column:
        start, _, split = unpack_positions(packed)
        return get_rank(start, split)

    # The last token has no successor. Its pair ends at 0, so it is empty and has no rank.
    sizes = sequence(length(word), lit(1))
    initial_pairs = transform(
        sizes,
        lambda size, i: pack_pair(i + 1, when(size > 1, i + 3).otherwise(0), i + 2),
    )
    return aggregate(
        sizes, initial_pairs, merge_step, lambda acc: transform(acc, get_token_id)
    )


def _encode_long_word(word: Column, rank_map: Column) -> Column:
    """Return the token IDs of a long word.

    Each step merges every occurrence of the lowest-ranked pair, left to right. In a trained
    vocabulary a merge only creates pairs of higher rank, so this is equivalent to merging them one
    at a time. A run of a million identical bytes then takes a few steps instead of a million.
    """

    def build_state(tokens: Column) -> Column:
        pairs = transform(tokens, lambda token, i: concat(token, get(tokens, i + 1)))
        candidates = transform(
            pairs, lambda pair, i: map_get(rank_map, pair) * 2**32 + i
        )
        merge_index = (array_min(candidates) % 2**32).cast("int")
        return struct(tokens.alias("pieces"), merge_index.alias("at"))

    def merge_all(state: Column) -> Column:
        tokens = state["pieces"]
        start = lit(_OPEN)
        end = lit(_CLOSE)
        left = tokens[state["at"]]
        right = tokens[state["at"] + 1]
        delimited = concat(start, array_join(tokens, _CLOSE + _OPEN), end)
        unmerged_pair = concat(start, left, end, start, right, end)
        merged = replace(delimited, unmerged_pair, concat(start, left, right, end))
        return let(
            F.split(btrim(merged, lit(_OPEN + _CLOSE)), _CLOSE + _OPEN), build_state
        )

    def repeat(step: Callable[[Column], Column], initial_state: Column) -> Column:
        def step_if_unfinished(state: Column, _: Column) -> Column:
            return when(state["at"].isNull(), state).otherwise(step(state))

        iterations = array_repeat(lit(0), ceil(sqrt(length(word))).cast("int"))
        return aggregate(iterations, initial_state, step_if_unfinished)

    # F.aggregate cannot exit early and copies its state on every iteration. Nesting two loops
    # allows the n steps a word may need, while a finished word costs only 2 * sqrt(n) iterations.
    final_state = repeat(
        partial(repeat, merge_all), let(F.split(word, ""), build_state)
    )
    return transform(final_state["pieces"], lambda token: map_get(rank_map, token))


def _encode_word(word: Column, rank_map: Column) -> Column:
    def encode_by_length(chars: Column) -> Column:
        if_long = when(
            length(chars) > LONG_WORD_THRESHOLD, _encode_long_word(chars, rank_map)
        )
        return if_long.otherwise(_encode_short_word(chars, rank_map))

    return let(F.decode(word.cast("binary"), _BYTE_ENCODING), encode_by_length)


def _encode_distinct_words(
    docs: DataFrame, vocabulary: Vocabulary, rank_map: Column, limit: int
) -> list[bytes]:
    fraction = min(1.0, MAX_SAMPLE_BYTES / max(estimate_size_bytes(docs), 1))
    sample_df = docs.select("text").sample(fraction, seed=0)
    split_words = partial(bpe_words.split, pattern=vocabulary.pattern)
    top_words_df = (
        count_tokens(sample_df, lambda texts: split_words(texts)[0].dictionary_decode())
        .filter(octet_length("word") <= LONG_WORD_THRESHOLD)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .select("word")
    )
    encoded_df = with_large_literal(
        top_words_df, "ids", rank_map, partial(_encode_word, col("word"))
    )
    return [
        blob
        for (blob,) in encoded_df.mapInArrow(bpe_words.pack, "pack binary").collect()
    ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int = 2**20
) -> DataFrame:
    """Tokenize each document, adding the ``token_ids`` and ``n_tokens`` columns.

    Null or empty text produces no tokens, and special tokens are treated as ordinary text. Every
    row is encoded independently, including duplicates. ``max_broadcast_words`` limits the number of
    words that are pre-encoded and broadcast.
    """
    spark = docs.sparkSession
    pattern = vocabulary.pattern
    rank_map = _build_rank_map(vocabulary)
    word_cache = spark.sparkContext.broadcast(
        _encode_distinct_words(docs, vocabulary, rank_map, max_broadcast_words)
    )
    lookup_udf = make_text_udf(
        spark,
        lambda texts: bpe_words.lookup_encoded_words(
            texts, pattern, bpe_words.deserialize_encoded_words(word_cache.value)
        ),
        "stretches array<array<int>>, unfolded array<string>",
        **LOOKUP_CHUNK_LIMITS,
    )

    def build_token_ids(ranks: Column) -> Column:
        def append_word(cached_ids: Column, word: Column) -> Column:
            return array(cached_ids, coalesce(_encode_word(word, ranks), array()))

        return flatten(
            flatten(zip_with("parts.stretches", "parts.unfolded", append_word))
        )

    parts_df = docs.select(
        struct("*").alias("row"), lookup_udf(sanitized_text()).alias("parts")
    )
    with_ids_df = with_large_literal(parts_df, "token_ids", rank_map, build_token_ids)
    encoded_df = unpack_row(with_ids_df, "row", struct("token_ids"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, into: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids`` to a binary column named ``into``, overwriting it if it exists.

    An unknown ID decodes to the Unicode replacement character, an empty array to empty bytes, and
    null to null.
    """
    by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_list = [by_rank.get(rank) for rank in range(max(by_rank) + 1)]
    # Only strings can be concatenated in a single pass. The casts do not alter the bytes.
    lookup_table = json_literal(token_list, "array<binary>").cast("array<string>")

    def decode_ids(tokens_by_id: Column) -> Column:
        tokens = transform("token_ids", lambda token_id: get(tokens_by_id, token_id))
        return array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")

    return with_large_literal(encoded_df, into, lookup_table, decode_ids)
