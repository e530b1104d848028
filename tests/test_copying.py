"""Test answer sheet similarity on skewed data, where one copying group dominates a city."""

import random
from itertools import combinations

import pytest

from examlake.operators import hamming
from examlake.plans.answers import copying
from examlake.schema import SHEET_LENGTH
from tests.support import (
    assert_rows,
    get_max_partition_share,
    make_record,
    create_records_df,
    create_source_df,
)


@pytest.fixture
def ring(spark, as_if_large, monkeypatch):
    """Return records, their answer key and the expected similar pairs, computed by brute force."""
    monkeypatch.setattr(copying, "HOLDERS_PER_LIST", 20)
    monkeypatch.setattr(hamming, "CROWDED_BUCKET", 60)
    rng = random.Random(1)

    def make_mutated_answers(num_changes):
        answers = list("BCDEB" * 9)
        for position in rng.sample(range(SHEET_LENGTH), num_changes):
            answers[position] = rng.choice("ABCDE")
        return "".join(answers)

    sheets = {
        f"{i:04}": make_mutated_answers(num_changes)
        for i, num_changes in enumerate([0] * 200 + [2, 4, 45] * 60)
    }
    exam_fields = {"co_municipio_prova": "1", "co_prova_mt": "1"}
    rows = [
        make_record(registration_id, tx_respostas_mt=answers, **exam_fields)
        for registration_id, answers in sheets.items()
    ]
    answer_key = [{"co_prova": "1", "co_posicao": 1, "co_item": 1, "tx_gabarito": "A"}]
    pairs = [
        (a, b, hamming_distance)
        for a, b in combinations(sheets, 2)
        if (hamming_distance := sum(x != y for x, y in zip(sheets[a], sheets[b]))) <= 3
    ]
    return (
        create_records_df(spark, rows),
        create_source_df(spark, "booklet_keys", answer_key),
        pairs,
    )


def test_large_group_yields_all_pairs_without_partition_skew(ring, monkeypatch):
    records_df, answer_key_df, expected = ring
    original_pair_holders = copying._pair_holders
    max_partition_shares = []

    def pair_holders_spy(*dfs):
        max_partition_shares.append(
            get_max_partition_share(pairs_df := original_pair_holders(*dfs))
        )
        return pairs_df

    monkeypatch.setattr(copying, "_pair_holders", pair_holders_spy)
    assert_rows(copying.find_similar_pairs(records_df, answer_key_df), expected)
    assert max(max_partition_shares) < 0.2


def test_large_group_forms_single_connected_component(ring):
    records_df, answer_key_df, pairs = ring
    members = {registration_id for pair in pairs for registration_id in pair[:2]}
    expected = [(registration_id, "0000", len(members)) for registration_id in members]
    assert_rows(copying.find_similar_groups(records_df, answer_key_df), expected)
