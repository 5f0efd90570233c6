"""Tests for the masked LM: normalization, gradients, and learning a synthetic grammar from bidirectional context."""

import cProfile
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sunweave.llm import queries, window_network
from sunweave.llm.masked_lm import (
    MaskedTrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from sunweave.llm.window_network import NetworkShape, WindowNetwork
from sunweave.llm.words import Words
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    normalize_rows,
    with_clashing_columns,
)

TINY_SHAPE = NetworkShape(radius=2, embedding=3, hidden=4, n_classes=3)
TRAINING_CONFIG = MaskedTrainingConfig(
    NetworkShape(n_classes=8), waves=2, windows_per_learner=4000
)


def generate_sentences(seed: int) -> str:
    """Generate sentences in which each opening word is followed by its matching closing word."""
    return " ".join(
        f"open{n} close{n} ." for n in random.Random(seed).choices(range(12), k=40)
    )


@pytest.fixture
def network() -> WindowNetwork:
    n_weights = len(
        WindowNetwork.from_counts(TINY_SHAPE, np.ones(TINY_SHAPE.n_ids), seed=0).weights
    )
    return WindowNetwork(TINY_SHAPE, np.random.default_rng(0).normal(0, 0.5, n_weights))


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [(n, generate_sentences(n)) for n in range(400)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, TRAINING_CONFIG)


def test_probabilities_sum_to_one(network):
    windows = np.array([[9, 2, 5, 0, token] for token in (4, 8, 0, 3, 7, 1, 5, 2, 6)])
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(1).integers(TINY_SHAPE.n_ids, size=(20, 5))

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_SHAPE, network.weights + delta)
            .log_probabilities(windows)
            .mean()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(windows) == pytest.approx(numerical_gradient, abs=1e-6)


def test_predicts_held_out_tokens_from_left_and_right_context(model):
    probs = np.exp(
        model.token_log_probabilities(
            Words.with_punctuation_apart(pa.array([generate_sentences(999)]))
        )
    )
    assert probs[0::3].mean() > 0.8 and probs[1::3].mean() > 0.8


def test_score_sums_token_log_probabilities_per_document(spark, model):
    shuffled = " ".join(random.Random(0).sample(generate_sentences(999).split(), 120))
    texts = [generate_sentences(999), shuffled, "open3", "never seen before"]
    actual = (
        score_pseudo_likelihood(
            make_documents_df(spark, enumerate(texts)).coalesce(1), model
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        model.token_log_probabilities(
            Words.with_punctuation_apart(pa.array([text]))
        ).sum()
        for text in texts
    ]
    assert [row.pseudo_log_likelihood for row in actual] == pytest.approx(
        expected, rel=1e-3
    )
    assert [row.n_tokens for row in actual] == [120, 120, 1, 3]
    assert 10 * actual[0].pseudo_perplexity < actual[1].pseudo_perplexity


def test_training_is_independent_of_row_order_and_averaging_fan_in(
    corpus, model, monkeypatch
):
    assert np.array_equal(
        train_masked_model(corpus.repartition(5), TRAINING_CONFIG).network.weights,
        model.network.weights,
    )
    monkeypatch.setattr("sunweave.llm.masked_lm._AVERAGED_AT_ONCE", 2)
    assert train_masked_model(corpus, TRAINING_CONFIG).network.weights == pytest.approx(
        model.network.weights, abs=1e-2
    )


def test_tokens_meeting_min_count_get_dedicated_ids(spark):
    text = " ".join(f"word{n}" for n in range(70))
    trained_model = train_masked_model(
        make_documents_df(spark, [(n, text) for n in range(100)]), TRAINING_CONFIG
    )
    assert set(trained_model.vocabulary.frequent) == set(
        Words.with_punctuation_apart(pa.array([text])).hashes
    )


def test_shared_id_probability_is_split_by_token_count(spark, no_broadcast):
    # These synthetic words are similar enough to share an id. The last one is absent from the training data.
    rare_words = ["thaaaaaa", "thbbbbbb", "thcccccc", "thdddddd"]
    text = " ".join(
        [
            *[f"word{n}" for n in range(48)] * 30,
            *[rare_words[0]] * 20,
            *[rare_words[1]] * 3,
            rare_words[2],
        ]
    )
    trained_model = train_masked_model(
        make_documents_df(spark, [(0, text)]), TRAINING_CONFIG
    )
    words = Words.with_punctuation_apart(pa.array(rare_words))
    windows = trained_model.network.shape.windows(
        trained_model.vocabulary.ids(words), words.bounds
    )
    expected = trained_model.network.log_probabilities(windows) + np.log(
        [20 / 25, 3 / 25, 1 / 25, 1 / 25]
    )
    assert trained_model.token_log_probabilities(words) == pytest.approx(expected)

    repeated_word_text = f"{rare_words[0]} word1 {rare_words[0]}"
    expected = [
        *expected,
        trained_model.token_log_probabilities(
            Words.with_punctuation_apart(pa.array([repeated_word_text]))
        ).sum(),
    ]
    actual = score_pseudo_likelihood(
        make_documents_df(
            spark,
            [(None, doc_text) for doc_text in [*rare_words, repeated_word_text] * 2],
        ),
        trained_model,
    ).collect()
    assert sorted(row.pseudo_log_likelihood for row in actual) == pytest.approx(
        sorted(expected * 2), rel=1e-4
    )


def test_each_token_is_a_training_target_once(spark, corpus, monkeypatch):
    n_targets = spark.sparkContext.accumulator(0)

    class CountingNetwork(WindowNetwork):
        def trained(self, windows, rate, seed):
            n_targets.add(len(windows))
            return self

    monkeypatch.setattr("sunweave.llm.masked_lm.WindowNetwork", CountingNetwork)
    train_masked_model(corpus, TRAINING_CONFIG)
    assert n_targets.value == 400 * 120


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_trains_and_scores_empty_and_edge_case_inputs(spark, rows):
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    actual = score_pseudo_likelihood(docs_df, train_masked_model(docs_df)).collect()
    assert normalize_rows([row.doc_id] for row in actual) == normalize_rows(
        [doc_id] for doc_id, _ in rows
    )
    assert [row[1:] for row in actual if row.doc_id in (9000, 9001, 9002)] == [
        (0, 0.0, None)
    ] * 3 * bool(rows)
    assert all(1 < row.pseudo_perplexity < np.inf for row in actual if row.n_tokens)


def test_scores_sample_corpus_without_truncation(spark, data_dir):
    scored_df = queries.pseudo_likelihoods(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert all(
        row.n_tokens >= len(row.text.split()) and row.pseudo_log_likelihood < 0
        for row in scored_df.collect()
    )


def test_learns_larger_vocabulary_without_widening_softmax(corpus):
    trained_model = train_masked_model(
        corpus, replace(TRAINING_CONFIG, shape=NetworkShape(n_classes=3))
    )
    layers = trained_model.network.shape.layers()
    assert (
        len(trained_model.vocabulary.frequent) == 25
        and layers["classes"][-1] == layers["members"][-1] == 3
    )
    probs = np.exp(
        trained_model.token_log_probabilities(
            Words.with_punctuation_apart(pa.array([generate_sentences(999)]))
        )
    )
    assert probs[0::3].mean() > 0.8 and probs[1::3].mean() > 0.8


@pytest.mark.parametrize("n_subclasses", [1, 9, 14])
def test_unbalanced_softmax_tree_is_normalized_with_correct_gradient(n_subclasses):
    shape = replace(TINY_SHAPE, embedding=2, n_subclasses=n_subclasses)
    rng = np.random.default_rng(2)
    counts = rng.integers(50, size=shape.n_ids)
    vocab_windows = np.array([[9, 2, 5, 0, token] for token in range(shape.n_ids)])
    untrained = WindowNetwork.from_counts(shape, counts, seed=0)
    unigram_probs = (counts + 0.1) / (counts + 0.1).sum()
    assert np.exp(untrained.log_probabilities(vocab_windows)) == pytest.approx(
        unigram_probs, rel=1e-5
    )

    weights = rng.normal(0, 0.5, len(untrained.weights))
    windows = rng.integers(shape.n_ids, size=(40, 5))
    assert np.exp(
        WindowNetwork(shape, weights).log_probabilities(vocab_windows)
    ).sum() == pytest.approx(1)

    def loss(delta: np.ndarray) -> float:
        return -WindowNetwork(shape, weights + delta).log_probabilities(windows).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    assert WindowNetwork(shape, weights).gradient(windows) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("n_classes, n_subclasses", [(4, 1), (4, 21), (6, 2)])
def test_grouped_softmax_is_normalized_with_correct_gradient(n_classes, n_subclasses):
    shape = NetworkShape(1, 2, 2, n_classes, n_subclasses)
    rng = np.random.default_rng(3)
    counts = rng.integers(50, size=shape.n_ids)
    vocab_windows = np.array([[9, 2, token] for token in range(shape.n_ids)])
    untrained = WindowNetwork.from_counts(shape, counts, seed=0)
    unigram_probs = (counts + 0.1) / (counts + 0.1).sum()
    assert np.exp(untrained.log_probabilities(vocab_windows)) == pytest.approx(
        unigram_probs, rel=1e-5
    )

    weights = rng.normal(0, 0.5, len(untrained.weights))
    windows = rng.integers(shape.n_ids, size=(60, 3))
    assert np.exp(
        WindowNetwork(shape, weights).log_probabilities(vocab_windows)
    ).sum() == pytest.approx(1)

    def loss(delta: np.ndarray) -> float:
        return -WindowNetwork(shape, weights + delta).log_probabilities(windows).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    assert WindowNetwork(shape, weights).gradient(windows) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_frequent_token_in_large_vocabulary_needs_few_logits(monkeypatch):
    shape = NetworkShape(n_subclasses=200)
    logit_counts = []
    original_exp = np.exp
    large_network = WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0)
    monkeypatch.setattr(
        np,
        "exp",
        lambda logits, **kwargs: logit_counts.append(logits.size)
        or original_exp(logits, **kwargs),
    )
    large_network.log_probabilities(np.array([[9, 2, 5, 0, 7]]))
    assert sum(logit_counts) == 32


def test_rare_tokens_need_fewer_updates_for_same_likelihood_gain(monkeypatch):
    shape = NetworkShape(n_subclasses=200)
    update_sizes = []
    original_adam_step = window_network._adam_step
    ids = np.random.default_rng(4).zipf(1.3, 30_000) % shape.n_ids
    windows = shape.windows(ids, np.array([0, len(ids)]))
    untrained = WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0)
    monkeypatch.setattr(
        window_network,
        "_adam_step",
        lambda params, *args: update_sizes.append(len(params))
        or original_adam_step(params, *args),
    )

    def measure_likelihood_gain() -> float:
        update_sizes.clear()
        return (
            untrained.trained(windows, 0.002, 0).log_probabilities(windows)
            - untrained.log_probabilities(windows)
        ).mean()

    baseline_gain = measure_likelihood_gain()
    baseline_updates = sum(update_sizes)
    monkeypatch.setattr(window_network, "_WINDOWS_PER_GATHERED_STEP", 16, raising=False)
    assert (
        measure_likelihood_gain() == pytest.approx(baseline_gain, rel=0.02)
        and baseline_gain > 1
    )
    assert sum(update_sizes) < baseline_updates / 2


def test_large_batch_makes_fewer_dot_calls_than_subclasses():
    shape = NetworkShape(n_subclasses=2000)
    large_network = WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0)
    with cProfile.Profile() as profile:
        large_network.gradient(
            np.random.default_rng(5).integers(shape.n_ids, size=(10_000, 5))
        )
    assert (
        0
        < sum(
            entry.callcount
            for entry in profile.getstats()
            if "'dot'" in str(entry.code)
        )
        < shape.n_subclasses
    )


@pytest.mark.parametrize(
    "n_classes, n_subclasses", [(5, 150), (6, 2), (8, 29), (4, 200), (9, 150)]
)
def test_batched_scores_and_gradient_match_per_window_results(n_classes, n_subclasses):
    shape = NetworkShape(1, 4, 3, n_classes, n_subclasses)
    rng = np.random.default_rng(6)
    n_weights = len(
        WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0).weights
    )
    large_network = WindowNetwork(shape, rng.normal(0, 0.5, n_weights))
    windows = rng.integers(shape.n_ids, size=(400, 3))
    windows[:50, -1] = shape.n_ids // 2
    expected_scores = np.concatenate(
        [large_network.log_probabilities(window) for window in windows[:, None]]
    )
    expected_gradient = np.mean(
        [large_network.gradient(window) for window in windows[:, None]], axis=0
    )
    assert (
        np.abs(large_network.log_probabilities(windows) - expected_scores).max() < 1e-12
    )
    assert np.abs(large_network.gradient(windows) - expected_gradient).max() < 1e-12


def test_shared_softmax_accumulates_gradient_from_both_ends_of_batch():
    shape = NetworkShape(n_subclasses=3)
    large_network = WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0)
    windows = np.array(
        [[9, 2, 5, 0, token] for token in (*range(0, 800, 8), shape.n_ids - 1)]
    )
    expected_gradient = sum(
        large_network.gradient(window) for window in windows[:, None]
    ) / len(windows)
    assert np.abs(large_network.gradient(windows) - expected_gradient).max() < 1e-5


@pytest.mark.filterwarnings("error")
def test_scores_are_independent_of_batch_size_with_saturated_units():
    shape = NetworkShape(n_subclasses=20)
    rng = np.random.default_rng(7)
    large_network = WindowNetwork.from_counts(shape, np.ones(shape.n_ids), seed=0)
    large_network.weights += rng.normal(0, 0.2, len(large_network.weights))
    large_network.split(large_network.weights)["hidden_bias"][:2] = -100, 100
    windows = rng.integers(shape.n_ids, size=(12_000, 5))
    expected_scores = np.concatenate(
        [large_network.log_probabilities(batch) for batch in np.split(windows, 12)]
    )
    assert (
        np.abs(large_network.log_probabilities(windows) - expected_scores).max() < 1e-5
    )


def test_windows_are_padded_at_text_boundaries():
    pad_id = TINY_SHAPE.n_ids
    assert TINY_SHAPE.windows(
        np.array([1, 2, 3, 4]), np.array([0, 0, 1, 1, 4, 4])
    ).tolist() == [
        [pad_id, pad_id, pad_id, pad_id, 1],
        [pad_id, pad_id, 3, 4, 2],
        [pad_id, 2, 4, pad_id, 3],
        [2, 3, pad_id, pad_id, 4],
    ]
