import math
import random
from collections import Counter

import numpy as np
import pytest

from larder.llm import gru
from larder.llm.gru import EOS_TOKEN_ID, GatedNetwork, Trainer
from larder.llm.language_model import fit_language_model, score_documents
from larder.llm.queries import score_likelihoods
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


@pytest.fixture
def network() -> GatedNetwork:
    network = GatedNetwork(
        np.array([5, 90, 3, 20, 0, 7, 7, 1, 40]), hidden=4, classes=3
    )
    network.parameters = np.random.default_rng(1).normal(
        0, 0.7, len(network.parameters)
    )
    return network


def compute_reference_score(network: GatedNetwork, token_ids: list[int]) -> float:
    """Compute a document's log-likelihood with the standard GRU recurrence, one token at a time."""
    weights = network.unpack(network.parameters)
    hidden_size = network.hidden
    state, log_likelihood = np.zeros(hidden_size), 0.0
    for prev_token, token in zip([EOS_TOKEN_ID, *token_ids], token_ids, strict=False):
        input_proj = (
            weights.from_input @ weights.embedding[prev_token] + weights.gate_bias[:, 0]
        )
        hidden_proj = weights.from_state @ state
        update, reset = np.split(
            1 / (1 + np.exp(-(input_proj + hidden_proj)[: 2 * hidden_size])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2 * hidden_size :] + reset * hidden_proj[2 * hidden_size :]
        )
        class_id = int(network.token_class[token])
        class_scores, token_scores = (
            np.exp(layer @ np.append(state, 1))
            for layer in (weights.to_class, weights.to_token)
        )
        in_class_scores = token_scores[
            network.class_bounds[class_id] : network.class_bounds[class_id + 1]
        ]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[network.rank[token]]
            / in_class_scores.sum()
        )
    return log_likelihood


def test_hidden_state_carries_across_scoring_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 12)
    rng = random.Random(2)
    sequences = [
        [*rng.choices(range(1, 9), k=length), EOS_TOKEN_ID]
        for length in (3, 0, 70, 11, 11)
    ]
    scores = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(
        scores, [compute_reference_score(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    sequences = [
        [3, 1, EOS_TOKEN_ID],
        [8, 2, 4, EOS_TOKEN_ID],
        [5, 6, 7, 1, 1, 2, EOS_TOKEN_ID],
    ]
    targets = np.concatenate(sequences).reshape(2, 7).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((4, 2))
    )
    base_params = network.parameters

    def compute_loss(delta: np.ndarray) -> float:
        network.parameters = base_params + delta
        return (
            -sum(compute_reference_score(network, sequence) for sequence in sequences)
            / targets.size
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(base_params))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_training_learns_long_range_dependency():
    rng = random.Random(3)
    sequences = [[key, 3, 3, key, EOS_TOKEN_ID] for key in rng.choices([1, 2], k=4000)]
    network = GatedNetwork(np.bincount(np.concatenate(sequences)), hidden=8, classes=2)
    Trainer(network, 0.03, window=10).learn(np.concatenate(sequences))
    match_score, mismatch_score = network.log_likelihoods(
        np.array([1, 3, 3, 1, EOS_TOKEN_ID, 1, 3, 3, 2, EOS_TOKEN_ID]),
        np.array([0, 5, 10]),
    )
    assert match_score > math.log(0.3) and mismatch_score < math.log(0.05)


def compute_expected_unigram_rows(
    train_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*tokenize_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
        for doc_id, text in eval_rows
        for token_counts in [
            [counts[token] for token in [*tokenize_on_whitespace(text), None]]
        ]
    ]


def test_unigram_counts_are_exact_with_broadcast_or_join(spark, as_if_large):
    rng = random.Random(4)
    train_rows = [
        (i, generate_text(rng, 60).title()) for i in range(60)
    ] + make_edge_case_rows()
    eval_rows = train_rows + [
        (100, generate_text(rng, 50, "de")),
        (101, generate_text(rng, 50)),
    ]
    results = []
    for max_broadcast_words in (200, 100_000):
        docs_df = with_conflicting_columns(documents(spark, train_rows))
        model = fit_language_model(
            docs_df, network_words=50, shipped_words=max_broadcast_words
        )
        assert 50 < len(model.lexicon.words) <= max_broadcast_words
        results.append(
            score_documents(
                with_conflicting_columns(documents(spark, eval_rows)), model
            )
        )
        assert_same_rows(
            results[-1].drop("score"),
            compute_expected_unigram_rows(train_rows, eval_rows),
        )
    assert_same_rows(*results)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    scored_df = score_documents(
        documents(spark, make_edge_case_rows(10)),
        fit_language_model(documents(spark, [])),
    )
    assert_same_rows(
        scored_df.drop("score"),
        compute_expected_unigram_rows([], make_edge_case_rows(10)),
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    unigram_score, gru_score = (
        score_likelihoods(spark, medium_dir)
        .where("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert 0.95 * unigram_score < gru_score < 0
