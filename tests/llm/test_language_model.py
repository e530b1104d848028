"""Tests comparing the HMM with brute-force path enumeration, and document scores with token counts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.llm.hmm import HiddenMarkovModel
from examlake.llm.language_model import score_documents
from examlake.llm.ragged import lengths_to_bounds
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text

SEQUENCES = [[0], [2, 1, 1, 3], [3, 0], [1, 2, 0, 0, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = lengths_to_bounds([len(s) for s in SEQUENCES])


@pytest.fixture
def model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)),
        dirichlet(np.ones(3), 3),
        dirichlet(np.ones(4), 3).T.copy(),
    )


def path_probabilities(model, sequence):
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in zip(path, path[1:]))
        * math.prod(
            model.emission[symbol_state] for symbol_state in zip(sequence, path)
        )
        for path in itertools.product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability(model):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        path_probs = path_probabilities(model, sequence)
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (rows, path + path), prob / sum(path_probs.values()))
    assert model.expected_counts(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_long_sequence_does_not_underflow(model):
    (score,) = model.log10_likelihoods(
        np.tile([0, 1, 2, 3], 5000), np.array([0, 20_000])
    )
    assert -40_000 < score < -5_000


def test_base_scores_match_smoothed_training_counts(spark, monkeypatch):
    monkeypatch.setattr("examlake.llm.vocabulary.FREQUENT_TERM_BYTES", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 40, 300) for seed in range(30)),
        "7 8 9",
        "1 2 7",
    ]
    tokenized_docs = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 3
        for token in tokens
    )
    total = sum(counts.values())
    scores_df = score_documents(
        documents(spark, texts), F.col("doc_id") % 3 != 0, passes=1
    )
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:4] == (
            len(tokens),
            num_known,
            total,
            pytest.approx(base_score),
        )
        assert -math.inf < actual[doc_id][4] < 0


def test_scores_depend_only_on_length_without_training_data(spark):
    scores_df = score_documents(
        documents(spark, ["a b c", "x y z", ""]), F.lit(False), passes=1
    )
    actual = collect_by_id(scores_df, "train_tokens", "base_score", "score")
    assert actual[0] == pytest.approx(actual[1]) == (0, 0, 4 * actual[2][2])
