"""Tests for BPE parity with tiktoken and lossless encode/decode round trips."""

import random
import re
from hashlib import sha256

import pytest
import tiktoken

from starloom.llm import bpe, queries
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    edge_case_documents,
)
from tests.support import listed, get_physical_plan, collect_sorted

ALPHABET = "aaeerstln  \n\t'.!0012éßя字😀\x00\x1c\x85  ́⟨⟩"
TEXT_FRAGMENTS = [*ALPHABET, "'s", "'ll", "ing", "\r\n"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", **options, special_tokens={}).encode_ordinary


@pytest.mark.parametrize(
    ("file", "folded_ahead"),
    [(bpe.RANK_FILE, 0), (bpe.RANK_FILE, 300), ("byte_bpe_multi_50k.tiktoken", 2**20)],
)
def test_token_ids_match_tiktoken_with_and_without_precomputed_words(
    file, folded_ahead
):
    vocabulary = bpe.read_vocabulary(file=file)
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in range(200)]
    texts += [
        "".join(rng.choices("aaeerstln", k=length)) for length in (47, 48, 49, 50, 900)
    ]
    texts += [char * length for char in "a=. \n0" for length in (3, 7, 49, 1_001)]
    texts += ["<|endoftext|>"]
    encoded_df = bpe.encode(make_documents(texts).coalesce(2), vocabulary, folded_ahead)
    rows = listed(bpe.decode(encoded_df, vocabulary), "token_ids", "decoded")
    assert [ids for ids, _ in rows] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )
    assert [decoded.decode() for _, decoded in rows] == texts


def test_token_digests_match_tiktoken_without_shuffle(
    spark, duck, data_dir, vocabulary
):
    encode = make_tiktoken_encoder(vocabulary)

    def compute_digests(doc_id, text):
        ids = encode(text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in (joined_ids, text)),
        )

    texts = duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    ).fetchall()
    result_df = queries.token_digests(spark, data_dir)
    assert collect_sorted(result_df) == [compute_digests(*row) for row in texts]
    assert "Exchange " not in "".join(
        line[:40] for line in get_physical_plan(result_df).splitlines()
    )


def test_vocabulary_is_not_inlined_in_plan_or_copied_into_rows(vocabulary):
    plan = get_physical_plan(
        bpe.decode(bpe.encode(make_documents(["a text"]), vocabulary), vocabulary)
    )
    assert len(plan) < 100_000
    assert len(re.findall(r"array\(Subquery subquery#", plan)) == 2
    assert not re.search(r"\[id=#\d+\] AS ", plan)


def test_decode_keeps_partial_characters_and_replaces_unknown_ids(spark, vocabulary):
    rows = [([vocabulary.ranks[b"\xc3"]],), ([-1, 10**6],), ([],), (None,)]
    token_ids_df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    decoded_df = bpe.decode(token_ids_df, vocabulary).select("decoded")
    assert listed(decoded_df) == [
        (b"\xc3",),
        ("\ufffd\ufffd".encode(),),
        (b"",),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})


def test_handles_edge_case_documents(vocabulary):
    encoded_df = bpe.encode(edge_case_documents().coalesce(2), vocabulary)
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert [row.decoded.decode() for row in rows] == [row.text or "" for row in rows]
    assert [row.n_tokens for row in rows[:2]] == [0, 0]
    assert_preserves_extra_columns(rows)


def test_empty_input_returns_no_rows(vocabulary):
    assert bpe.encode(make_documents([]), vocabulary).isEmpty()
