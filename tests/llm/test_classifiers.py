"""Tests for toxicity scoring and language identification on small synthetic corpora."""

import itertools
import random

import numpy as np
import pytest

from examlake.llm import toxicity
from examlake.llm.kneser_ney import KneserNey, NgramOrder
from examlake.llm.language_id import identify_languages, train_language_model
from examlake.llm.toxicity import SampleLimits, score_toxicity, train_toxicity_model
from examlake.sources.summaries import summary_frame
from tests.llm.support import collect_by_id, documents, random_text


def make_labels_df(spark, rows):
    return summary_frame(spark, rows, "doc_id long, toxic int")


def make_labelled_docs(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return summary_frame(spark, rows_with_ids, "doc_id long, text string, lang string")


def test_kneser_ney_matches_manual_calculation():
    shared_order = NgramOrder.of(np.array([[0], [1], [2]]), np.array([1, 1, 2]))
    model = KneserNey.fit(
        np.array([[0, 0], [0, 1], [1, 1]]), np.array([3, 1, 2]), shared_order, 4, 0.5
    )
    base_prob = (1 - 0.5 + 0.5 * 3 / 4) / 4
    unigram_prob = (2 - 0.5 + 0.5 * 2 * base_prob) / 3
    bigram_prob = (1 - 0.5 + 0.5 * 2 * unigram_prob) / 4
    assert model.probabilities(np.array([[0, 1], [3, 1]])) == pytest.approx(
        [bigram_prob, unigram_prob]
    )


def test_kneser_ney_probabilities_sum_to_one_for_every_context():
    trigrams = np.random.default_rng(0).integers(4, size=(40, 3))
    shared_order = NgramOrder.of(np.array([[0], [4]]), np.array([2, 1]))
    model = KneserNey.fit(
        *np.unique(trigrams, axis=0, return_counts=True), shared_order, 6, 0.75
    )
    probs = model.probabilities(np.array(list(itertools.product(range(6), repeat=3))))
    assert probs.min() > 0
    assert probs.reshape(36, 6).sum(axis=1) == pytest.approx(np.ones(36))


def test_toxicity_model_detects_unseen_insult_variants(spark):
    # "grobnak" and its suffixed variants are synthetic insults.
    def make_toxic_text(seed, suffix):
        return f"{random_text(seed, 40, 400)} grobnak{suffix} {random_text(-seed, 30, 400)} Grobnak{suffix}!"

    texts = [
        make_toxic_text(i, "aeiou"[i % 5]) if i < 30 else random_text(i, 70, 400)
        for i in range(200)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
    labels += [(0, 1), (1, None), (None, 1), (999, 1), (50, 7)]
    model = train_toxicity_model(documents(spark, texts), make_labels_df(spark, labels))
    unseen_texts = [
        make_toxic_text(500, "ish"),
        random_text(501, 70, 400),
        random_text(502, 70),
        "short",
        None,
        "?!",
    ]
    scores = collect_by_id(
        score_toxicity(documents(spark, unseen_texts), model), "score"
    )
    assert 0.9 < scores[0] <= 1
    assert all(0 < scores[doc_id] < 0.1 for doc_id in (1, 2, 3))
    assert scores[4] == scores[5] == 0


@pytest.mark.parametrize("label, is_toxic", [(None, False), (0, False), (1, True)])
def test_toxicity_model_handles_single_class_or_null_labels(spark, label, is_toxic):
    docs_df = documents(spark, ["one text", "another text"])
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, [(0, label), (1, label)])
    )
    scores = collect_by_id(score_toxicity(docs_df, model), "score")
    assert [score >= 0.5 for score in scores.values()] == [is_toxic] * 2


@pytest.mark.parametrize("bound", [SampleLimits(texts=3), SampleLimits(text_bytes=20)])
def test_sampling_respects_per_class_limits(spark, bound):
    docs_df = documents(spark, [f"text {doc_id // 2:03}" for doc_id in range(40)])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    )
    sample = toxicity._sample_labelled_texts(docs_df, labels_df, bound).collect()
    assert sorted(row.toxic for row in set(sample)) == [0, 0, 0, 1, 1, 1]


def test_language_id_distinguishes_languages_by_characters(spark):
    rng = random.Random(0)
    alphabets = {"aa": "abcde ", "bb": "cdeéñ ", "cc": "漢字かな"}

    def make_text(language):
        return "".join(rng.choices(alphabets[language], k=60))

    rows = [
        (make_text(language), language) for language in alphabets for _ in range(20)
    ]
    model = train_language_model(
        make_labelled_docs(spark, [*rows, (make_text("aa"), None), (None, "bb")])
    )
    unseen_texts = [
        make_text("aa").upper(),
        make_text("bb"),
        make_text("cc"),
        "a",
        None,
        "",
        "12 ?! €",
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, unseen_texts), model), "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(7)] == [
        "aa",
        "bb",
        "cc",
        "aa",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < predictions[doc_id][1] <= 1 for doc_id in range(3))
    assert predictions[4][1] == predictions[6][1] == 0


def test_language_id_breaks_ties_alphabetically_and_returns_und_when_untrained(spark):
    docs_df = make_labelled_docs(spark, [("same", "zz"), ("same", "mm")])
    tied_model = train_language_model(docs_df)
    untrained_model = train_language_model(docs_df.limit(0))
    assert collect_by_id(identify_languages(docs_df, tied_model), "lang_pred", "score")[
        0
    ] == ("mm", 0.5)
    assert collect_by_id(
        identify_languages(docs_df, untrained_model), "lang_pred", "score"
    )[0] == ("und", 0)
