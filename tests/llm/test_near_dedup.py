"""Tests comparing near-duplicate detection with brute-force pairwise Jaccard similarity."""

import itertools
import random
import re

import numpy as np
import pytest

from examlake.llm.minhash import CirculantMinHash
from examlake.llm.near_dedup import near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


def brute_force_near_dedup(texts):
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for text in texts]
    components = list(range(len(shingle_sets)))
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 75 * len(
            shingles_a | shingles_b
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = [
                low if component == high else component for component in components
            ]
    return {
        i: (len(shingle_sets[i]), component, i == component)
        for i, component in enumerate(components)
    }


def run_near_dedup(spark, texts):
    return collect_by_id(
        near_duplicates(documents(spark, texts)), "n_shingles", "component_id", "kept"
    )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "edit", f"edit{rng.random()}"]
        )
    return " ".join(words)


def test_minhash_coordinate_is_minimum_under_shifted_second_permutation():
    minhash = CirculantMinHash.draw(coordinates=12, seed=1, universe=64)
    members = np.array([0, 5, 17, 63])
    second_permutation = minhash.wrapped[12:]
    expected = [
        np.roll(second_permutation, shift)[minhash.scatter[members]].min()
        for shift in range(1, 13)
    ]
    assert sorted(second_permutation) == sorted(minhash.scatter) == list(range(64))
    assert minhash.signatures([members])[0].tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    members = np.random.default_rng(0).integers(1 << 62, size=4000)
    signature_a, signature_b = CirculantMinHash.draw(2000, seed=2).signatures(
        [members[:3500], members[500:]]
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.75, abs=0.04)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_text("chain", 200).split()
    chain = [" ".join(words[start : start + 39]) for start in (20, 0, 10, 15, 5)]
    below_threshold = " ".join(words[26:65])
    components = {
        doc_id: row[1]
        for doc_id, row in run_near_dedup(spark, [*chain, below_threshold]).items()
    }
    assert components == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5}


def test_matches_brute_force_on_borderline_duplicates_shared_passages_and_edge_cases(
    spark, at_either_size
):
    rng = random.Random(3)
    original = random_text("original", 110)
    passage = random_text("passage", 60)
    variants = [edited(original, rng.randint(1, 4), rng) for _ in range(150)]
    variants += [edited(rng.choice(variants), 2, rng) for _ in range(100)]
    shared_passage_texts = [
        f"{random_text(seed, rng.randint(3, 25))} {passage}" for seed in range(120)
    ]
    texts = [
        *variants,
        *shared_passage_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[random_text("copied", 30)] * 40,
    ]
    rng.shuffle(texts)
    assert run_near_dedup(spark, texts) == brute_force_near_dedup(texts)
