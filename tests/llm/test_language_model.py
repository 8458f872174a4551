"""Tests for unigram base scores against reference SQL, and for maximum-entropy model training."""

import io
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark import Broadcast

from starloom.llm import language_model, maxent, queries
from starloom.llm.language_model import fit_language_model
from starloom.llm.maxent import TokenBatch
from tests.llm.corpus import make_documents, edge_case_documents, statement
from tests.support import collect_sorted


def patterned(seed):
    """Generate ``aN <filler> bN`` triples, a pattern that only a skip-gram feature can capture."""
    rng = random.Random(seed)
    numbers = rng.choices(range(8), k=20)
    return " ".join(f"a{number} f{rng.randrange(300)} b{number}" for number in numbers)


def mean_score(model, texts):
    return np.mean(
        [
            score
            for (score,) in collect_sorted(model.score(make_documents(texts)), "score")
        ]
    )


@pytest.fixture(scope="module")
def model():
    """Fit a model using multiple tasks and averaging steps, with most words off the shortlist."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "TOKENS_PER_TASK", 2_000)
        patch.setattr(language_model, "FAN_IN", 2)
        training_df = make_documents(map(patterned, range(400))).repartition(5)
        return fit_language_model(training_df, listed_words=100)


def test_base_scores_match_reference_sql_and_model_beats_them_on_held_out_data(
    spark, duck, data_dir
):
    rows = collect_sorted(queries.language_model_scores(spark, data_dir))
    held_out_ids = [row[0] for row in rows if zlib.crc32(b"%d" % row[0]) % 5 == 1]
    expected = duck.execute(
        statement("unigram_scores"), {"held_out_ids": held_out_ids}
    ).fetchall()
    assert np.array(rows)[:, :-1] == pytest.approx(
        np.array(sorted(expected)), rel=1e-10
    )
    base_score, score = np.array([row[-2:] for row in rows if row[1]]).sum(axis=0)
    assert 0 > score > 0.98 * base_score


def test_next_word_probabilities_sum_to_one(model):
    shortlist = model.listed
    symbols = np.unique(model.listed.symbols)
    assert symbols[-1] == model.maxent.n_symbols - 1 == 4_095
    trigram_batch = TokenBatch(
        np.tile([3, 5, 0], len(symbols)),
        np.repeat(symbols, 3),
        np.tile([0, 1, 2], len(symbols)),
    )
    symbol_log_probs = dict(
        zip(symbols, model.maxent.log10_probabilities(trigram_batch)[2::3])
    )
    entry_probs = 10 ** (
        [symbol_log_probs[symbol] for symbol in shortlist.symbols]
        + shortlist.log_shares
    )
    tail_counts = model.counts.filter(
        ~model.counts["word"].isin(shortlist.words.to_pylist())
    ).collect()
    smoothed_tail_count = sum(count + 0.5 for _, count in tail_counts) + 0.5
    assert entry_probs[:-1].sum() + entry_probs[
        -1
    ] * smoothed_tail_count == pytest.approx(1, rel=1e-5)


def test_learns_word_order_and_skip_gram_context(model):
    unseen = [patterned(seed) for seed in range(1_000, 1_010)]
    mismatched = [text.replace("b1", "b2").replace("b3", "b4") for text in unseen]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 60)) for text in unseen]
    scores = [mean_score(model, texts) for texts in (unseen, mismatched, shuffled)]
    assert scores[0] > scores[1] + 2 > scores[2] + 10


def test_words_outside_shortlist_are_counted_exactly_and_only_ascii_is_lowercased():
    fitted = fit_language_model(make_documents(["a A END É b b b"]), listed_words=1)
    (row,) = fitted.score(make_documents(["a end é b"])).collect()
    assert (fitted.n_tokens, row.n_tokens, row.n_known) == (8, 5, 4)
    assert row.base_score == pytest.approx(
        np.log10(np.array([2.5, 1.5, 0.5, 3.5, 1.5]) / 11).sum()
    )


def test_words_outside_shortlist_are_distinct_contexts():
    texts = [f"r{n % 20} {'odd' if n % 2 else 'even'}" for n in range(2_000)]
    fitted = fit_language_model(make_documents(texts), listed_words=3)
    assert (
        mean_score(fitted, ["r1 odd", "r2 even"])
        > mean_score(fitted, ["r2 odd", "r1 even"]) + 1
    )


def test_weight_table_grows_with_corpus_up_to_memory_limit(model):
    larger_df = make_documents(map(patterned, range(1_000)))
    assert (
        fit_language_model(larger_df, mixes=1).maxent.weights.size
        > model.maxent.weights.size
    )
    bounded = fit_language_model(larger_df, mixes=1, max_weight_bytes=2**25).maxent
    assert 2**24 < bounded.weights.nbytes + bounded.visits.nbytes <= 2**25


def test_driver_peak_memory_stays_below_weight_table_size():
    docs_df = make_documents(map(patterned, range(2_000)))
    tracemalloc.start()
    try:
        fitted = fit_language_model(docs_df)
        assert fitted.score(docs_df).count() == 2_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted.maxent.slot_bits == 19
    assert peak_bytes < 0.8 * fitted.maxent.weights.nbytes


def test_scoring_destroys_broadcast_and_scores_remain_readable(model, monkeypatch):
    original_destroy = Broadcast.destroy
    destroy_calls = []
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast, True)),
    )
    scored_df = model.score(make_documents(["a1 f1 b1"]))
    assert len(destroy_calls) == 1
    assert scored_df.first().n_tokens == 4


def test_updates_below_float16_precision_accumulate_across_passes(spark):
    compact_model = maxent.MaxEnt.untrained(np.ones(4_096), 3, 6)
    sums_file = io.BytesIO()
    for block, delta in [(5, 1), (2, -1), *[(5, 2**-12)] * 4]:
        update = language_model._serialize_update(
            block, 0, np.ones(3), np.full((3, 16), delta)
        )
        language_model._apply_updates(
            spark.createDataFrame(update), sums_file, compact_model
        )
    weights = np.zeros((192, 16))
    visits = np.zeros(192)
    weights[6:9], weights[15:18], visits[6:9], visits[15:18] = -1, 1 + 2**-10, 1, 5
    assert np.array_equal(compact_model.weights, weights)
    assert np.array_equal(compact_model.visits, visits)


def test_weights_and_scores_are_independent_of_tile_size(monkeypatch):
    words = np.random.default_rng(0).integers(500, size=20_000)
    tokens = TokenBatch(words, words, np.arange(len(words)) % 50)
    results = []
    for tile_rows in (maxent.TILE_ROWS, 77):
        monkeypatch.setattr(maxent, "TILE_ROWS", tile_rows)
        learner = maxent.MaxEnt.untrained(np.ones(4_096), 3, 10).copy()
        learner.learn(tokens)
        results.append((learner.weights, learner.log10_probabilities(tokens)))
    assert all(map(np.array_equal, *results))


def test_each_word_gets_its_own_symbol_given_enough_tokens(monkeypatch):
    monkeypatch.setattr(maxent, "TOKENS_PER_SYMBOL", 1, raising=False)
    fitted = fit_language_model(
        make_documents([" ".join(f"w{n}" for n in range(7_000))] * 10)
    )
    symbols = fitted.listed.symbols
    assert len(set(symbols)) == len(symbols) == 7_002
    first_words = TokenBatch(np.zeros_like(symbols), symbols, np.zeros_like(symbols))
    probabilities = 10 ** fitted.maxent.log10_probabilities(first_words)
    assert probabilities.sum() == pytest.approx(1, rel=1e-5)
    assert fitted.listed.words[probabilities.argmax()].as_py() == "w0"


def test_handles_edge_case_documents():
    scored_df = fit_language_model(edge_case_documents()).score(edge_case_documents())
    token_counts = [1, 1, 1, 121, 121, 121, 5, 150_001, 2, 121, 121]
    rows = collect_sorted(scored_df)
    assert [row[1:3] for row in rows] == [*zip(token_counts, token_counts)]
    assert all(-np.inf < row[-1] < 0 for row in rows)


def test_empty_training_set_treats_all_tokens_as_unknown(model):
    untrained = fit_language_model(make_documents([]))
    assert collect_sorted(untrained.score(make_documents(["a b"])))[0] == pytest.approx(
        (0, 3, 0, 0, 0)
    )
    assert model.score(make_documents([])).isEmpty()
