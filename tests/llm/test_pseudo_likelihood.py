import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillfold.llm.pseudo_likelihood import count_tokens, fit_masked_model
from tillfold.llm.texts import TextBlock
from tillfold.llm.window_network import WindowNetwork

NETWORK = WindowNetwork(np.arange(30.0, 0, -1) ** 3, classes=12)
WEIGHTS = NETWORK.initial_weights()
WEIGHTS += np.random.default_rng(0).normal(0, 0.3, len(WEIGHTS))


def generate_bracket_text(seed, pairs=150):
    """Generate synthetic text in which each opening token is predictable only from the next token."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [(doc_id, generate_bracket_text(doc_id)) for doc_id in range(3000)]
        + EDGE_CASE_ROWS[:4],
    )
    return fit_masked_model(docs.repartition(3))


def test_probabilities_sum_to_one():
    windows = [np.array([3, NETWORK.edge, token, 7, 29]) for token in range(30)]
    assert sum(
        math.exp(NETWORK.log_probabilities(WEIGHTS, w)[0]) for w in windows
    ) == pytest.approx(1, 1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    tokens = rng.integers(31, size=200)
    gradient = np.zeros_like(WEIGHTS)
    NETWORK.log_probabilities(WEIGHTS, tokens, gradient)
    for _ in range(5):
        step = rng.normal(0, 1e-6, len(WEIGHTS))
        loss_minus, loss_plus = (
            -NETWORK.log_probabilities(WEIGHTS + sign * step, tokens).sum()
            for sign in (-1, 1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=1e-3)


def test_counts_frequent_and_rare_tokens(spark):
    texts = [generate_text(seed) for seed in range(200)]
    expected = Counter(re.findall(r"\w+|\.", " ".join(texts).lower()))
    lexicon, rare_df = count_tokens(
        create_documents_df(spark, list(enumerate(texts))).repartition(4), 50
    )
    frequent_counts = lexicon.counts[lexicon.numbers[: len(lexicon.frequent)]].tolist()
    rare_counts = sorted((row["count"] for row in rare_df.collect()), reverse=True)
    assert frequent_counts + rare_counts == [
        count for _, count in expected.most_common()
    ]
    assert frequent_counts[-1] >= 50 > rare_counts[0]
    total_pseudocount = len(lexicon.counts) - len(frequent_counts)
    assert lexicon.counts.sum() == expected.total() + total_pseudocount


def test_hierarchical_softmax_gives_exact_probabilities_and_gradients():
    network = WindowNetwork(np.arange(90.0, 0, -1), classes=3, groups=7)
    rng = np.random.default_rng(2)
    weights, windows = network.initial_weights().astype(float), [
        np.array([3, 5, n, 7, 9]) for n in range(90)
    ]
    initial_probs = [
        math.exp(network.log_probabilities(weights, window)[0]) for window in windows
    ]
    assert initial_probs == pytest.approx(
        network.counts / network.counts.sum(), rel=1e-5
    )
    weights += rng.normal(0, 0.3, len(weights))
    assert sum(
        math.exp(network.log_probabilities(weights, w)[0]) for w in windows
    ) == pytest.approx(1)
    tokens = rng.integers(91, size=300)
    gradient = np.zeros_like(weights)
    network.log_probabilities(weights, tokens, gradient)
    step = rng.normal(0, 1e-6, len(weights))
    loss_minus, loss_plus = (
        -network.log_probabilities(weights + sign * step, tokens).sum()
        for sign in (-1, 1)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=1e-3)


@pytest.mark.parametrize("lowest", [0, 90], ids=["a long stretch", "edges alone"])
def test_training_step_updates_every_weight_by_its_gradient(lowest):
    network = WindowNetwork(np.arange(90.0, 0, -1), classes=3, groups=30)
    rng = np.random.default_rng(3)
    weights, tokens = network.initial_weights().astype(float), rng.integers(
        lowest, 91, size=5000
    )
    weights += rng.normal(0, 0.3, len(weights))
    # With squared-gradient accumulators this large, Adagrad reduces to plain gradient descent.
    updated_weights = weights.copy()
    accumulators = network.initial_squares().astype(float) * 1e12
    network.learn(updated_weights, accumulators, tokens, 1e6)
    step = rng.normal(0, 1e-6, len(weights))
    loss_minus, loss_plus = (
        -network.log_probabilities(weights + sign * step, tokens).sum()
        for sign in (-1, 1)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (weights - updated_weights) @ step, rel=1e-3
    )


def test_training_step_is_vectorized_over_classes_and_columns(monkeypatch):
    network = WindowNetwork(np.arange(900.0, 0, -1), groups=200)
    weights = network.initial_weights()
    accumulators = network.initial_squares()
    spies = {
        name: Mock(wraps=getattr(np, name))
        for name in ("exp", "exp2", "bincount", "unique")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(np, name, spy)
    network.learn(weights, accumulators, np.arange(900), 0.1)
    assert sum(spy.call_count for spy in spies.values()) < network.embedding_width


def test_vocabulary_grows_with_corpus(spark):
    text = " ".join(f"w{i}ing" for i in range(9000))
    fitted_model = fit_masked_model(
        create_documents_df(spark, [(doc_id, text) for doc_id in range(5)]), rounds=1
    )
    assert len(set(fitted_model.lexicon.encode(TextBlock([text]), 0)[0])) == 9000


def test_rare_tokens_with_same_suffix_are_weighted_by_frequency(cramped):
    common_text = " ".join(f"w{i}" for i in range(5000))
    rows = [*enumerate([common_text] * 5), (5, "singing " * 4 + "ringing")]
    fitted_model = fit_masked_model(create_documents_df(cramped, rows), rounds=1)
    rows_by_id = collect_by_id(
        fitted_model.score(
            create_documents_df(
                cramped, list(enumerate(["singing", "ringing", "winging"]))
            )
        )
    )
    seen_four_times, seen_once, unseen = (
        rows_by_id[doc_id].pseudo_log_likelihood for doc_id in range(3)
    )
    assert seen_four_times - seen_once == pytest.approx(math.log(4), rel=1e-4)
    assert unseen == pytest.approx(seen_once)


def test_held_out_text_is_predicted_from_bidirectional_context(spark, model):
    words = generate_bracket_text("held out").split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    rows_by_id = collect_by_id(model.score(create_documents_df(spark, rows)))
    # With left context only, no model could reach a perplexity below sqrt(12).
    assert (
        rows_by_id[1].pseudo_perplexity < 1.3 and rows_by_id[2].pseudo_perplexity > 24
    )


def test_score_sums_all_masked_tokens_independently_of_adjacent_documents(spark, model):
    texts = [
        generate_bracket_text("long", 5000) + " unheard",
        "",
        "open3",
        generate_bracket_text("short", 3),
    ]
    rows_by_id = collect_by_id(
        model.score(create_documents_df(spark, list(enumerate(texts))).coalesce(1))
    )
    for doc_id in (0, 2, 3):
        tokens, (token_count,), _ = model.lexicon.encode(TextBlock([texts[doc_id]]), 2)
        total_log_prob = model.network.log_probabilities(
            model.weights, tokens[: token_count + 4]
        ).sum()
        suffix_tokens = tokens[
            np.isin(tokens, model.lexicon.numbers[len(model.lexicon.frequent) :])
        ]
        expected = total_log_prob - np.log(model.lexicon.counts[suffix_tokens]).sum()
        assert rows_by_id[doc_id].n_tokens == len(texts[doc_id].split())
        assert rows_by_id[doc_id].pseudo_log_likelihood == pytest.approx(
            expected, rel=1e-4
        )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_tokens", "key", "count"
    )
    scored_df = fit_masked_model(docs, rounds=1).score(docs)
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == len(EDGE_CASE_ROWS)
    for row in map(rows_by_id.get, (9001, 9002, 9003)):
        assert (row.n_tokens, row.pseudo_log_likelihood, row.pseudo_perplexity) == (
            0,
            0,
            None,
        )
    assert all(
        1 < rows_by_id[doc_id].pseudo_perplexity < math.inf
        for doc_id in (9004, 9005, 9006, None)
    )
    assert rows_by_id[9005].n_tokens > 60_000


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert fit_masked_model(docs, rounds=1).score(docs).collect() == []
