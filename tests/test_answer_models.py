"""Test the item difficulty and ability models on simulated answer sheets with known parameters."""

import numpy as np
import pytest

from examlake.plans.answers.ability import fit_response_curves, score_sheets
from examlake.plans.answers.difficulty import calibrate_questions
from examlake.schema import SHEET_LENGTH
from tests.support import assert_rows, make_record, create_records_df, create_source_df

# Item IDs by position in each booklet. Pink is blue reversed, with two items omitted.
BOOKLETS = {"blue": list(range(SHEET_LENGTH)), "pink": list(range(SHEET_LENGTH))[:1:-1]}


def logistic(logits):
    return 1 / (1 + np.exp(-logits))


def get_booklet(sheet_index):
    return "pink" if sheet_index % 3 == 0 else "blue"


def booklet_keys(spark):
    rows = [
        {
            "co_prova": booklet,
            "co_posicao": position,
            "co_item": item,
            "tx_gabarito": "A",
        }
        for booklet, items in BOOKLETS.items()
        for position, item in enumerate(items, 1)
    ]
    annulled_item = {"co_prova": "void", "co_posicao": 1, "co_item": 99}
    return create_source_df(spark, "booklet_keys", [*rows, annulled_item])


def sheets(spark, is_correct, *extra_records):
    """Create a record per row of a sheet-by-item correctness matrix, plus invalid and extra ones."""

    def make_sheet_record(index):
        choices = (
            "A" if is_correct[index, item] else "B"
            for item in BOOKLETS[get_booklet(index)]
        )
        answers = "".join(choices).ljust(SHEET_LENGTH, ".")
        return make_record(
            str(index), co_prova_mt=get_booklet(index), tx_respostas_mt=answers
        )

    invalid_records = [
        make_record("short", co_prova_mt="blue", tx_respostas_mt="AB"),
        make_record("unknown", co_prova_mt="green", tx_respostas_mt="A" * SHEET_LENGTH),
        make_record("absent"),
    ]
    return create_records_df(
        spark,
        [
            *map(make_sheet_record, range(len(is_correct))),
            *invalid_records,
            *extra_records,
        ],
    )


def test_difficulties_match_reference_fit_with_per_sheet_abilities(spark):
    rng = np.random.default_rng(1)
    probabilities = logistic(rng.normal(size=(300, 1)) - rng.normal(size=SHEET_LENGTH))
    is_correct = rng.random(probabilities.shape) < probabilities
    # Excluding item 5 gives sheet 1 a zero score; excluding that sheet makes item 6 always correct.
    is_correct[:, 6], is_correct[1], is_correct[2] = True, False, True
    is_correct[:, 5] = True

    administered = np.array(
        [np.isin(range(SHEET_LENGTH), BOOKLETS[get_booklet(i)]) for i in range(300)]
    )
    valid_sheets = [i for i in range(300) if i not in (1, 2)]
    valid_items = [item for item in range(SHEET_LENGTH) if item not in (5, 6)]
    administered, observed = (
        matrix[np.ix_(valid_sheets, valid_items)]
        for matrix in (administered, is_correct)
    )
    abilities = np.zeros((len(valid_sheets), 1))
    difficulties = np.zeros(len(valid_items))
    for _ in range(3000):
        residuals = administered * (observed - logistic(abilities - difficulties))
        abilities += 2 * residuals.mean(axis=1, keepdims=True)
        difficulties -= 2 * residuals.mean(axis=0)

    assert_rows(
        calibrate_questions(sheets(spark, is_correct), booklet_keys(spark)),
        zip(
            valid_items,
            administered.sum(axis=0).tolist(),
            500 + 100 * (difficulties - difficulties.mean()),
        ),
        tolerance=1e-7,
    )


@pytest.fixture(scope="module")
def truth():
    rng = np.random.default_rng(2)
    ability = rng.normal(size=8000)
    difficulty = rng.uniform(-1, 1.5, SHEET_LENGTH)
    discrimination = rng.uniform(0.8, 2.5, SHEET_LENGTH)
    probabilities = 0.2 + 0.8 * logistic(
        discrimination * (ability[:, None] - difficulty)
    )
    is_correct = rng.random(probabilities.shape) < probabilities
    return {
        "ability": ability,
        "difficulty": difficulty,
        "slope": discrimination,
        "right": is_correct,
    }


def test_recovers_true_item_response_parameters(spark, truth):
    curves = fit_response_curves(
        sheets(spark, truth["right"]), booklet_keys(spark)
    ).toPandas()
    curves = curves.set_index("co_item").sort_index()
    assert list(curves["responses"]) == [5333] * 2 + [8000] * 43
    assert np.abs(curves["difficulty"] - (500 + 100 * truth["difficulty"])).mean() < 8
    assert np.abs(curves["discrimination"] / truth["slope"] - 1).mean() < 0.1
    assert np.abs(curves["guessing"] - 0.2).mean() < 0.03


def test_ability_estimates_have_calibrated_standard_errors(spark, truth):
    scores = score_sheets(sheets(spark, truth["right"]), booklet_keys(spark)).toPandas()
    assert len(scores) == len(truth["ability"])
    true_scores = 500 + 100 * truth["ability"][scores["nu_inscricao"].astype(int)]
    z_scores = (scores["ability_score"] - true_scores) / scores["standard_error"]
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)
    model_corr, raw_score_corr = (
        np.corrcoef(scores[column], true_scores)[0, 1]
        for column in ("ability_score", "right_count")
    )
    assert model_corr > raw_score_corr > 0.9


def test_extreme_and_empty_sheets_get_finite_scores(spark, truth):
    all_correct = "A" * SHEET_LENGTH
    blank = "." * SHEET_LENGTH
    edge_cases = [
        make_record("perfect", co_prova_mt="blue", tx_respostas_mt=all_correct),
        make_record("blank", co_prova_mt="blue", tx_respostas_mt=blank),
        make_record(None, co_prova_mt="void", tx_respostas_mt=all_correct),
    ]
    scored_df = score_sheets(
        sheets(spark, truth["right"][:300], *edge_cases), booklet_keys(spark)
    )
    scores = {row.nu_inscricao: row.ability_score for row in scored_df.collect()}
    assert scores[None] == pytest.approx(500)
    assert 0 < scores["blank"] == min(scores.values())
    assert 1000 > scores["perfect"] == pytest.approx(max(scores.values()))
